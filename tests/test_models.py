"""Least squares against NumPy, the one-hot design, metrics and residual tools.

The rows are made up for the tests, with a planted linear signal.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tripmart.models.features import OneHotDesign, demand_features
from tripmart.plans.model_jobs import hourly_demand_forecast


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = rng.uniform(0, 50, n)
    cat = rng.choice(["a", "b", "c"], n)
    flag = rng.choice(["true", "false", None], n)
    y = 3.0 + 2.0 * x + np.where(cat == "a", 5.0, 0.0) + rng.normal(0, 1, n)
    rows = [(float(x[i]), str(cat[i]), flag[i], float(y[i]), i) for i in range(n)]
    return spark.createDataFrame(rows, "x double, cat string, flag string, y double, id int").repartition(5)


def test_unseen_level_gives_zeros(spark, planted):
    design = OneHotDesign.fit(planted.filter("cat != 'c'"), ("x",), ("cat",))
    long = design.long_form(planted.filter("cat = 'c'").limit(1), key="id").collect()
    assert {r["feature"]: r["value"] for r in long}["cat=a"] == 0.0
    assert "cat=c" not in {r["feature"] for r in long}


def test_demand_features_need_full_windows(spark):
    import datetime as dt

    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=i), 100 + i) for i in range(40)]
    series = spark.createDataFrame(days, "pickup_date date, trips bigint")
    feats = demand_features(series).orderBy("pickup_date").collect()
    assert len(feats) == 40 - 28
    first = feats[0]
    assert first["lag_1"] == 127 and first["lag_7"] == 121
    assert first["roll_mean_7"] == pytest.approx(np.mean(range(121, 128)))
    assert first["roll_mean_28"] == pytest.approx(np.mean(range(100, 128)))


def test_hourly_forecast_covers_every_hour_and_looks_only_back(spark):
    # Made-up demand: a daily and weekly pattern with noise, one borough with few trips.
    rng = random.Random(4)
    start = dt.date(2025, 1, 1)
    rows = [("yellow", start + dt.timedelta(d), h, b, n) for d in range(365) for h in range(24) for b, size in (("A", 30), ("N/A", 2))
            if (n := max(0, round(size * (1 + h % 5 + (d % 7 == 3)) / 4 + rng.gauss(0, size / 5))))]
    rows += [("green", start, 1, "G", 5), ("yellow", start, 1, None, 5), ("yellow", dt.date(2026, 1, 1), 1, "Z", 5)]
    schema = "taxi_type string, pickup_date date, pickup_hour int, borough string, trip_count bigint"
    changed = [(t, d, h, b, n * 9 if d >= dt.date(2025, 12, 1) else n) for t, d, h, b, n in rows]
    runs = [hourly_demand_forecast(spark.createDataFrame(r, schema)) for r in (rows, changed)]
    first, second = ({(r.borough, r.pickup_date, r.pickup_hour): r for r in forecast.collect()} for forecast, _ in runs)
    assert len(first) == 2 * 1464 and {b for b, *_ in first} == {"A", "N/A"}
    trips = {(b, d, h): n for t, d, h, b, n in rows if t == "yellow"}
    week = dt.timedelta(7)
    assert all((r.trips, r.naive) == (trips.get((b, d, h), 0), trips.get((b, d - week, h), 0)) for (b, d, h), r in first.items())
    assert sum((r.trips - r.prediction) ** 2 for r in first.values()) < sum((r.trips - r.naive) ** 2 for r in first.values())
    assert all(abs(r.prediction - second[k].prediction) < 1e-6 for k, r in first.items() if k[1] <= dt.date(2025, 12, 1))
    assert {r.borough: r.model_mae < r.naive_mae for r in runs[0][1].collect()} == {"A": True, "N/A": True}

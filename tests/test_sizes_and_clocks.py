"""Results that must not depend on how many rows there are or on the clock.

The deliveries and trips here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.test_raw_loads import F1, F2, _deliveries, _trips
from tripmart.functions import pct_half_up, quotient_half_up
from tripmart.operators.analyses import fare_anomaly_by_zone
from tripmart.sources import raw
from tripmart.sources.deliveries import delivery_latency


def test_percentages_near_a_tie_round_exactly(spark):
    row = spark.range(1).select(
        pct_half_up(F.lit(333351), F.lit(1000003), 2).alias("pct"),
        quotient_half_up(F.lit(1), F.lit(3), 2, scale_by=100).alias("scaled"),
        quotient_half_up(F.lit(-3690), F.lit(80), 2).alias("tie"), pct_half_up(F.lit(1), F.lit(0), 2).alias("none")).first()
    assert (float(row["pct"]), row["scaled"], row["tie"], row["none"]) == (33.33, 33.33, -46.13, None)


def test_the_last_load_counts_whatever_the_clock_says(spark, tmp_path, monkeypatch):
    trips = _trips(spark, [(F1, 1), (F1, 1), (F1, 3)])
    deliveries = _deliveries(spark, [(1, F1, True), (3, F1, True)])
    root = str(tmp_path / "raw")

    # The second load has the same time as the first, the third an earlier one.
    times = iter(dt.datetime(2025, 10, 26, 2, minute) for minute in (30, 30, 0))
    monkeypatch.setattr(raw, "_dt", SimpleNamespace(datetime=SimpleNamespace(now=lambda: next(times))))
    raw.load_month_raw(spark, trips, deliveries, root, "yellow")
    assert raw.read_raw(spark, root, "yellow").count() == 1
    raw.reload_source_file(spark, trips, deliveries, root, 1)
    assert raw.read_raw(spark, root, "yellow").count() == 2
    raw.reload_source_file(spark, trips, deliveries, root, 3)
    assert raw.read_raw(spark, root, "yellow").count() == 1


def test_good_files_load_beside_an_unfixed_one(spark, tmp_path):
    trips = _trips(spark, [(F1, 1), (F2, 2)])
    deliveries = _deliveries(spark, [(1, F1, True), (2, F2, False)])
    root = str(tmp_path / "raw")
    with pytest.raises(raw.RefusedDeliveryError):
        raw.load_month_raw(spark, trips, deliveries, root, "yellow")
    assert raw.read_raw(spark, root, "yellow").count() == 1
    assert raw.current_raw_rows(trips, deliveries, "yellow").count() == 1


def test_delivery_latency_counts_calendar_days(spark):
    # The deliveries land on 1, 2 and 3 February 2025, the first refused.
    got = {r["source_file"]: r for r in delivery_latency(_deliveries(spark, [(1, F1, False), (2, F1, True), (3, F2, False)])).collect()}
    assert got[F1][3:] == (2, 1, 2, (1 - 25) / 2, 2.0)
    assert got[F2][3:] == (1, -25, None, (1 - 25) / 2, 2.0)


def test_anomalies_by_zone_add_up(spark):
    day = dt.date(2025, 3, 9)
    rows = [(f"t{k}", "yellow", dt.datetime(2025, 3, 9, 8), day, 1 + k % 2, 1.0, 10.0 + k % 3) for k in range(40)]
    rows.append(("far", "yellow", dt.datetime(2025, 3, 9, 8), day, 7, 1.0, 500.0))
    fact = spark.createDataFrame(rows, "trip_id string, taxi_type string, pickup_datetime timestamp_ntz, pickup_date date, "
                                       "pu_location_id int, trip_distance double, fare_amount double")
    fact = fact.withColumns({c: F.col(c).cast("decimal(10,2)") for c in ("trip_distance", "fare_amount")})
    zones = spark.createDataFrame([(1, "Central", "A"), (2, "Central", "A")], "location_id int, borough string, zone string")
    got = {r["location_id"]: r for r in fare_anomaly_by_zone(fact, zones).collect()}
    assert {k: (r["trips"], r["anomalies"], r["anomaly_share_pct"]) for k, r in got.items()} == {
        1: (20, 0, 0.0), 2: (20, 0, 0.0), 7: (1, 1, 100.0)}
    assert got[7]["borough"] is None and got[7]["month"] == dt.date(2025, 3, 1)
    assert sum(r["trip_share_pct"] for r in got.values()) == pytest.approx(100)

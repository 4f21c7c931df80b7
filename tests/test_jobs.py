"""Streams, monthly runs, redeliveries, fares by route and boosted models on small inputs.

The deliveries, trips and fares here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_raw_loads import _deliveries, _trips
from tripmart.models import features
from tripmart.operators.analyses import same_route_fare_index
from tripmart.operators.redeliveries import redelivery_changes
from tripmart.plans.model_jobs import seasonal_naive_forecast
from tripmart.schemas import GREEN_SOURCE_COLUMNS
from tripmart.operators.marts import agg_daily_zone
from tripmart.operators.quality import quality_flags, trip_metrics
from tripmart.operators.staging import stg_yellow_trips
from tripmart.sources.raw import current_raw_rows

JANUARY = "landing/f/yellow/yellow_tripdata_2025-01.parquet"
FEBRUARY = "landing/f/yellow/yellow_tripdata_2025-02.parquet"
MARCH = "landing/f/yellow/yellow_tripdata_2025-03.parquet"


def _yellow(spark, rows):
    """Trips of (file, delivery, minute of pickup, tip), otherwise alike."""
    one = _trips(spark, [(JANUARY, 0)]).drop("source_file", "delivery_id", "tip_amount")
    own = spark.createDataFrame(rows, "source_file string, delivery_id bigint, minute int, tip_amount double")
    pickup = F.col("tpep_pickup_datetime") + F.make_dt_interval(mins=F.col("minute"))
    return one.crossJoin(own).withColumns({
        "tpep_pickup_datetime": pickup, "tpep_dropoff_datetime": pickup + F.expr("interval 10 minutes")}).drop("minute")


def _green(spark):
    types = {"store_and_fwd_flag": "string", "lpep_pickup_datetime": "timestamp_ntz", "lpep_dropoff_datetime": "timestamp_ntz"}
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in GREEN_SOURCE_COLUMNS)
    return spark.createDataFrame([], schema + ", source_file string, delivery_id bigint")


def test_redeliveries_are_compared_with_the_delivery_they_replace(spark):
    trips = _yellow(spark, [(JANUARY, 1, 0, 1.0), (JANUARY, 1, 1, 2.0), (JANUARY, 1, 1, 1.5), (JANUARY, 1, 2, None),
                            (JANUARY, 3, 1, 5.0), (JANUARY, 3, 2, None), (JANUARY, 3, 3, 1.0), (FEBRUARY, 2, 0, 1.0)])
    log = _deliveries(spark, [(1, JANUARY, True), (2, FEBRUARY, True), (9, JANUARY, False), (3, JANUARY, True), (4, JANUARY, True)])
    got = {r["delivery_id"]: tuple(r)[1:] for r in redelivery_changes(log, trips, _green(spark)).collect()}
    assert got == {3: (1, JANUARY, 3, 3, 1, 1, 1, Decimal("3.00")), 4: (3, JANUARY, 3, 0, 0, 3, 0, Decimal("0.00"))}


def test_fare_index_ignores_where_people_ride(spark):
    def rides(month, do, n, total, fee):
        return [("yellow", dt.date(2025, month, 3), 1, do, Decimal(total), fee and Decimal(fee))] * n

    rows = rides(1, 2, 3, 10, None) + rides(1, 3, 1, 50, None) + rides(2, 2, 1, 12, 2) + rides(2, 3, 9, 50, None) + rides(3, 9, 1, 7, None)
    fact = spark.createDataFrame(rows, "taxi_type string, pickup_date date, pu_location_id int, do_location_id int, "
                                       "total_amount decimal(10,2), cbd_congestion_fee decimal(10,2)")
    got = {r["month"].month: tuple(r)[2:] for r in same_route_fare_index(fact).collect()}
    assert got[1] == (4, 20.0, 100.0, 100.0, 100.0)
    assert got[2] == (10, 46.2, 100.0, pytest.approx(100 * 86 / 80), pytest.approx(100))
    assert got[3] == (1, 7.0, 0.0, None, None)


def test_daily_series_reports_a_gap_and_feeds_the_naive_forecast(spark):
    days = [(dt.date(2025, 10, 1) + dt.timedelta(days=k), "yellow", 100 + k) for k in range(40)]
    mart = spark.createDataFrame(days, "pickup_date date, taxi_type string, trip_count bigint")
    naive = seasonal_naive_forecast(features.demand_features(features.daily_demand_series(mart))).orderBy("pickup_date").collect()
    assert tuple(naive[0]) == (dt.date(2025, 11, 1), 131, 124, 7) and len(naive) == 9
    with pytest.raises(ValueError, match="2025-10-05"):
        features.daily_demand_series(mart.filter("trip_count != 104"))

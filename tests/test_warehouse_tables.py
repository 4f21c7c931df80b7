"""Contents of the built warehouse, its data tests, the appended fact table and the training sets.

The trips, deliveries and zones here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.test_jobs import FEBRUARY, JANUARY, _green
from tests.test_raw_loads import _deliveries
from tripmart.models.features import fare_training_set, tip_training_set, trip_feature_sample
from tripmart.operators.dims import dim_date, dim_zone
from tripmart.operators.facts import sync_fact_schema
from tripmart.sources.landing import landing_path, scan_trip_files
from tripmart.sources.raw import MissingMonthError, current_raw_rows

ZONES = "LocationID int, Borough string, Zone string, service_zone string"


def _minute():
    return F.minute("tpep_pickup_datetime")


def _raw(spark, yellow):
    log = _deliveries(spark, [(1, JANUARY, True)])
    return current_raw_rows(yellow, log, "yellow"), current_raw_rows(_green(spark), log, "green")


def test_schema_follows_the_batch(spark):
    old = spark.createDataFrame([(1, "gone", 7)], "kept int, dropped string, retyped int")
    new = spark.createDataFrame([("8", 2.5, 2)], "retyped string, added double, kept int")
    both = sync_fact_schema(old, new)
    assert both.schema == new.schema
    assert sorted(map(tuple, both.collect()), key=str) == [("7", None, 1), ("8", 2.5, 2)]


def test_latest_files_are_read_with_their_own_types(spark, tmp_path):
    log = spark.createDataFrame(
        [(k, f, dt.datetime(2025, 3, k), ["VendorID", "passenger_count"], types) for k, f, types in
         ((1, JANUARY, ["int32", "double"]), (2, FEBRUARY, ["int64", "int64"]), (3, JANUARY, ["int32", "double"]))],
        "delivery_id bigint, source_file string, delivered_at timestamp_ntz, column_names array<string>, column_types array<string>")
    for k, f, types, row in ((1, JANUARY, "int, double", (1, 9.0)), (2, FEBRUARY, "bigint, bigint", (2, 4)), (3, JANUARY, "int, double", (6, None))):
        vendor, passengers = types.split(", ")
        spark.createDataFrame([row], f"VendorID {vendor}, passenger_count {passengers}").write.parquet(landing_path(str(tmp_path), k, f))
    rows = scan_trip_files(spark, str(tmp_path), log, "yellow")
    got = rows.select("source_file", "delivery_id", "VendorID", "passenger_count", "tip_amount").collect()
    assert sorted(map(tuple, got)) == [(JANUARY, 3, 6, None, None), (FEBRUARY, 2, 2, 4.0, None)]
    with pytest.raises(MissingMonthError):
        scan_trip_files(spark, str(tmp_path), log, "yellow", "2025-07")


def test_training_sets_keep_their_bounds(spark):
    zones = spark.createDataFrame([(1, "A"), (2, "B"), (3, None)], "location_id int, borough string")
    # trip_id, zones, payment type, fare, tip percent
    trips = [("0000", 1, 2, 1, 10.0, 100.0), ("07ae", 1, 2, 1, 299.99, 100.01), ("07af", 2, 1, 2, 300.0, 5.0),
             ("ffff", 1, 3, 1, 5.0, 5.0), ("8000", 2, 2, 1, 0.0, 0.0), ("9000", 1, 1, 1, 20.0, None)]
    fact = spark.createDataFrame(
        trips, "trip_id string, pu_location_id int, do_location_id int, payment_type int, fare_amount double, tip_pct double"
    ).select("*", F.lit("yellow").alias("taxi_type"), F.lit(dt.date(2025, 3, 3)).alias("pickup_date"), F.lit(7).alias("pickup_hour"),
             F.lit(1.5).alias("trip_distance"), F.lit(9.0).alias("trip_duration_minutes"), F.lit(1).alias("passenger_count"),
             F.lit(True).alias("is_cbd_trip"))
    assert {r["trip_id"] for r in trip_feature_sample(fact, zones).collect()} == {"0000", "07ae"}
    sample = trip_feature_sample(fact, zones, 1.0)
    fares = {r["trip_id"]: r for r in fare_training_set(sample).collect()}
    assert fares.keys() == {"0000", "07ae", "9000"}
    one = fares["07ae"]
    assert (one["pu_borough"], one["do_borough"], one["day_of_week"], one["month"], one["is_cbd_trip"]) == ("A", "B", 0, 3, "true")
    assert {r["trip_id"] for r in tip_training_set(sample).collect()} == {"0000", "8000"}

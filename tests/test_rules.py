"""Boundary behaviour of the cleaning rules, keys, deduplication and checks.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from tripmart.operators.facts import dedupe_trips, fact_trips, trip_surrogate_key
from tripmart.operators.quality import quality_flags, rejected_trips, trip_metrics
from tripmart.operators.staging import stg_green_trips, stg_yellow_trips
from tripmart.schemas import raw_columns
from tripmart.sources.raw import ingest_raw

T0 = dt.datetime(2025, 3, 9, 1, 30)


def _yellow_raw(spark, rows):
    """Raw yellow rows from dicts; missing fields are null."""
    cols = raw_columns("yellow")
    types = {
        "vendor_id": "int", "tpep_pickup_datetime": "timestamp_ntz", "tpep_dropoff_datetime": "timestamp_ntz",
        "store_and_fwd_flag": "string", "pu_location_id": "int", "do_location_id": "int",
        "_source_file": "string", "_loaded_at": "timestamp_ntz",
    }
    schema = ", ".join(f"{c} {types.get(c, 'double')}" for c in cols)
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def _base(**kw):
    row = {
        "vendor_id": 1, "tpep_pickup_datetime": T0, "tpep_dropoff_datetime": T0 + dt.timedelta(minutes=120),
        "passenger_count": 1.0, "trip_distance": 1.0, "pu_location_id": 10, "do_location_id": 20,
        "payment_type": 1.0, "fare_amount": 10.0, "tip_amount": 2.0, "total_amount": 13.0,
        "cbd_congestion_fee": 0.75, "_source_file": "landing/f/yellow/yellow_tripdata_2025-03.parquet",
    }
    row.update(kw)
    return row


def test_staging_rounds_and_types(spark):
    raw = _yellow_raw(spark, [_base(passenger_count=2.5, trip_distance=1.005, fare_amount=2.675)])
    r = stg_yellow_trips(raw).first()
    assert r["passenger_count"] == 2  # half to even
    assert r["trip_distance"] == Decimal("1.01")  # half away from zero on the decimal text
    assert r["fare_amount"] == Decimal("2.68")
    assert r["trip_type"] is None and r["ehail_fee"] is None


def test_duration_ignores_daylight_saving_and_tip_pct_rounds_half_up(spark):
    raw = _yellow_raw(spark, [_base(fare_amount=8.0, tip_amount=1.0)])
    r = trip_metrics(stg_yellow_trips(raw)).first()
    assert r["trip_duration_minutes"] == 120.0
    assert r["tip_pct"] == Decimal("12.50")


def test_rule_boundaries_and_null_fail(spark):
    rows = [
        _base(),
        _base(trip_distance=0.004),  # rounds to 0.00
        _base(trip_distance=100.0),
        _base(passenger_count=7.0),
        _base(passenger_count=None),
        _base(tpep_dropoff_datetime=T0 + dt.timedelta(minutes=480)),
        _base(pu_location_id=264),
        _base(pu_location_id=999),  # unknown to the lookup but passes the zone rule
        _base(tpep_pickup_datetime=None, tpep_dropoff_datetime=None),
        _base(fare_amount=-5.0, total_amount=-6.0),
    ]
    flagged = quality_flags(trip_metrics(stg_yellow_trips(_yellow_raw(spark, rows))))
    valid = [r["is_valid_trip"] for r in flagged.collect()]
    assert valid == [True, False, False, False, False, False, False, True, False, False]
    reasons = [r["rejection_reasons"] for r in rejected_trips(flagged).collect()]
    assert ["invalid_duration", "invalid_pickup_year"] in reasons
    assert all(reasons)
    assert flagged.filter(F.col("is_valid_trip").isNull()).count() == 0


def test_surrogate_key_text_and_null_sentinel(spark):
    import hashlib

    raw = _yellow_raw(spark, [_base(vendor_id=None, fare_amount=7.5)])
    r = trip_surrogate_key(quality_flags(trip_metrics(stg_yellow_trips(raw)))).first()
    text = "-".join([
        "yellow", "landing/f/yellow/yellow_tripdata_2025-03.parquet", "2025-03-09 01:30:00", "2025-03-09 03:30:00",
        "10", "20", "_dbt_utils_surrogate_key_null_", "7.50", "1.00",
    ])
    assert r["trip_id"] == hashlib.md5(text.encode()).hexdigest()


def test_dedupe_prefers_null_tip_then_highest(spark):
    rows = [_base(tip_amount=1.0, total_amount=12.0), _base(tip_amount=None, total_amount=11.0),
            _base(tip_amount=3.0, total_amount=14.0), _base(tip_amount=3.0, total_amount=14.0)]
    flagged = quality_flags(trip_metrics(stg_yellow_trips(_yellow_raw(spark, rows))))
    fact = fact_trips(flagged).collect()
    assert len(fact) == 1 and fact[0]["tip_amount"] is None
    rows2 = [_base(tip_amount=1.0), _base(tip_amount=3.0), _base(tip_amount=3.0)]
    kept = dedupe_trips(trip_surrogate_key(quality_flags(trip_metrics(stg_yellow_trips(_yellow_raw(spark, rows2)))))).collect()
    assert len(kept) == 1 and kept[0]["tip_amount"] == Decimal("3.00")


def test_ingest_turns_nan_and_empty_text_into_null(spark):
    rows = spark.createDataFrame(
        [(1, T0, T0, float("nan"), "", 5.0, "a.parquet")],
        "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
        "passenger_count double, store_and_fwd_flag string, fare_amount double, source_file string",
    )
    for c in ("RatecodeID", "PULocationID", "DOLocationID", "trip_distance", "extra", "mta_tax", "tip_amount",
              "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type", "trip_type",
              "congestion_surcharge", "cbd_congestion_fee"):
        rows = rows.withColumn(c, F.lit(float("nan")))
    r = ingest_raw(rows, "green").first()
    assert r["passenger_count"] is None and r["store_and_fwd_flag"] is None and r["payment_type"] is None
    staged = stg_green_trips(ingest_raw(rows, "green")).first()
    assert staged["trip_type"] is None and staged["airport_fee"] is None

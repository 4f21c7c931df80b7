"""Staging: both fleets onto one 24-column trip schema, no row dropped.

Codes that arrive as doubles (passenger count, rate code, payment type) are
rounded half to even before becoming int; money and distance become
decimal(10,2), rounded half away from zero.  Rules downstream see these
rounded values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import int_half_even, money
from tripmart.schemas import STAGED_COLUMNS


def _null_money() -> F.Column:
    return F.lit(None).cast("decimal(10,2)")


def _stage(raw: DataFrame, fleet: str, pickup: str, dropoff: str, trip_type: F.Column,
           airport_fee: F.Column, ehail_fee: F.Column, keep: tuple[str, ...]) -> DataFrame:
    cols = {
        "taxi_type": F.lit(fleet),
        "vendor_id": F.col("vendor_id").cast("int"),
        "pickup_datetime": F.col(pickup).cast("timestamp_ntz"),
        "dropoff_datetime": F.col(dropoff).cast("timestamp_ntz"),
        "passenger_count": int_half_even("passenger_count"),
        "trip_distance": money("trip_distance"),
        "rate_code_id": int_half_even("rate_code_id"),
        "store_and_fwd_flag": F.col("store_and_fwd_flag").cast("string"),
        "pu_location_id": F.col("pu_location_id").cast("int"),
        "do_location_id": F.col("do_location_id").cast("int"),
        "payment_type": int_half_even("payment_type"),
        "trip_type": trip_type,
        "fare_amount": money("fare_amount"),
        "extra": money("extra"),
        "mta_tax": money("mta_tax"),
        "tip_amount": money("tip_amount"),
        "tolls_amount": money("tolls_amount"),
        "improvement_surcharge": money("improvement_surcharge"),
        "total_amount": money("total_amount"),
        "congestion_surcharge": money("congestion_surcharge"),
        "airport_fee": airport_fee,
        "ehail_fee": ehail_fee,
        "cbd_congestion_fee": money("cbd_congestion_fee"),
        "source_file": F.col("_source_file").cast("string"),
    }
    return raw.select(*[cols[c].alias(c) for c in STAGED_COLUMNS], *keep)


def stg_yellow_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw yellow rows in the staged trip schema, then ``keep``; trip type and e-hail fee are null."""
    return _stage(
        raw,
        "yellow",
        "tpep_pickup_datetime",
        "tpep_dropoff_datetime",
        trip_type=_null_money(),
        airport_fee=money("airport_fee"),
        ehail_fee=_null_money(),
        keep=keep,
    )


def stg_green_trips(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw green rows in the staged trip schema, then ``keep``; the airport fee is null."""
    return _stage(
        raw,
        "green",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        trip_type=money("trip_type"),
        airport_fee=_null_money(),
        ehail_fee=money("ehail_fee"),
        keep=keep,
    )


def union_trips(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Yellow then green staged trips, matched by name; duplicates survive."""
    return yellow.unionByName(green)

"""Derived trip measures, the six quality rules and the rejected-trip audit.

A null input fails its rule, so every flag is a non-null boolean.  Nothing is
dropped here: ``quality_flags`` keeps every staged row and ``rejected_trips``
keeps every invalid one with the ordered list of rules it failed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import wall_clock_micros
from tripmart.schemas import QUALITY_RULES


def trip_metrics(staged: DataFrame) -> DataFrame:
    """Adds ``trip_duration_minutes``, ``tip_pct`` and ``is_cbd_trip``.

    Duration is fractional wall-clock minutes with no daylight-saving
    correction and may be negative.  ``tip_pct`` is tip / fare x 100, rounded
    half away from zero to two places, when the fare is positive and the tip
    known.  ``is_cbd_trip`` is null when the central-district fee is.
    """
    micros = wall_clock_micros("pickup_datetime", "dropoff_datetime")
    tip_pct = F.when(
        (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull(),
        F.round(F.col("tip_amount") * 100 / F.col("fare_amount"), 2),
    ).cast("decimal(17,2)")
    return staged.select(
        "*",
        (micros.cast("double") / 60_000_000.0).alias("trip_duration_minutes"),
        tip_pct.alias("tip_pct"),
        (F.col("cbd_congestion_fee") > 0).alias("is_cbd_trip"),
    )


def _rule(predicate: F.Column) -> F.Column:
    return F.coalesce(predicate, F.lit(False))


def quality_flags(trips: DataFrame) -> DataFrame:
    """Adds the six rule flags and their conjunction ``is_valid_trip``."""
    unknown = [264, 265]
    flags = {
        "is_valid_fare": _rule((F.col("fare_amount") > 0) & (F.col("total_amount") > 0)),
        "is_valid_distance": _rule((F.col("trip_distance") > 0) & (F.col("trip_distance") < 100)),
        "is_valid_passenger_count": _rule(F.col("passenger_count").between(1, 6)),
        "is_valid_duration": _rule(
            (F.col("trip_duration_minutes") > 0) & (F.col("trip_duration_minutes") < 480)
        ),
        "is_known_zone": _rule(
            ~F.col("pu_location_id").isin(unknown) & ~F.col("do_location_id").isin(unknown)
        ),
        "is_valid_pickup_year": _rule(F.year("pickup_datetime").between(2024, 2026)),
    }
    out = trips.select("*", *[v.alias(k) for k, v in flags.items()])
    valid = F.lit(True)
    for name, _ in QUALITY_RULES:
        valid = valid & F.col(name)
    return out.withColumn("is_valid_trip", valid)


def rejection_reasons() -> F.Column:
    """Ordered array of the rules a flagged row failed, without nulls."""
    return F.array_compact(
        F.array(*[F.when(~F.col(flag), F.lit(reason)) for flag, reason in QUALITY_RULES])
    )


def rejected_trips(flagged: DataFrame) -> DataFrame:
    """Every invalid trip with its identifying columns and failed rules."""
    return flagged.filter(~F.col("is_valid_trip")).select(
        "taxi_type",
        "source_file",
        "pickup_datetime",
        "pu_location_id",
        "do_location_id",
        "fare_amount",
        "trip_distance",
        "trip_duration_minutes",
        "passenger_count",
        rejection_reasons().alias("rejection_reasons"),
    )

"""Aggregate marts: daily and hourly demand per zone, and data-quality summaries.

Every mart aggregates first and joins the zone dimension afterwards, so the
broadcast join touches one row per group instead of one per trip, and the
partial (map-side) aggregate absorbs hot zones before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions import mean_of, pct_half_up, wall_clock_micros


def _zone_side(zones: DataFrame, *cols: str) -> DataFrame:
    return zones.select(F.col("location_id"), *cols)


def agg_daily_zone(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup date, fleet and pickup zone: counts, revenue and unrounded means.

    ``zones`` is the zone dimension, already broadcast-safe; unknown zone ids
    keep their rows with a null borough and zone.
    """
    micros = wall_clock_micros("pickup_datetime", "dropoff_datetime")
    daily = fact.groupBy(
        "pickup_date", "taxi_type", F.col("pu_location_id").alias("location_id")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").cast("decimal(20,2)").alias("total_revenue"),
        mean_of("fare_amount").alias("avg_fare"),
        mean_of("tip_pct").alias("avg_tip_pct"),
        mean_of("trip_distance").alias("avg_trip_distance"),
        (mean_of(micros) / 60_000_000.0).alias("avg_trip_duration_minutes"),
        F.count_if(F.coalesce(F.col("is_cbd_trip"), F.lit(False))).alias("cbd_trip_count"),
    )
    return daily.join(_zone_side(zones, "borough", "zone"), "location_id", "left").select(
        "pickup_date",
        "taxi_type",
        "location_id",
        "borough",
        "zone",
        F.col("trip_count").cast("bigint"),
        "total_revenue",
        "avg_fare",
        "avg_tip_pct",
        "avg_trip_distance",
        "avg_trip_duration_minutes",
        F.col("cbd_trip_count").cast("bigint"),
    )


def agg_hourly_demand(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup date, hour, fleet and zone with trips: count, mean fare and tip percent."""
    hourly = fact.groupBy(
        "pickup_date", "pickup_hour", "taxi_type", F.col("pu_location_id").alias("location_id")
    ).agg(
        F.count(F.lit(1)).alias("trip_count"),
        mean_of("fare_amount").alias("avg_fare"),
        mean_of("tip_pct").alias("avg_tip_pct"),
    )
    return hourly.join(_zone_side(zones, "borough"), "location_id", "left").select(
        "pickup_date",
        "pickup_hour",
        "taxi_type",
        "location_id",
        "borough",
        F.col("trip_count").cast("bigint"),
        "avg_fare",
        "avg_tip_pct",
    )


def dq_summary(flagged: DataFrame) -> DataFrame:
    """Per fleet and pickup month: total, clean and rejected rows and the rejection rate.

    Counts every flagged row, duplicates included; a null pickup forms a
    null month and corrupt years are kept.
    """
    month = F.trunc(F.to_date("pickup_datetime"), "month")
    agg = flagged.groupBy("taxi_type", month.alias("month")).agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.count_if(F.col("is_valid_trip")).alias("clean_trips"),
    )
    return agg.select(
        "taxi_type",
        "month",
        F.col("total_trips").cast("bigint"),
        F.col("clean_trips").cast("bigint"),
        (F.col("total_trips") - F.col("clean_trips")).cast("bigint").alias("rejected_trips"),
        pct_half_up(F.col("total_trips") - F.col("clean_trips"), "total_trips", 2).alias("rejection_rate_pct"),
    )


def dq_rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Rejected rows per fleet and failed rule, largest first within a fleet."""
    return (
        rejected.select("taxi_type", F.explode("rejection_reasons").alias("rejection_reason"))
        .groupBy("taxi_type", "rejection_reason")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"))
        .orderBy("taxi_type", F.col("trip_count").desc(), "rejection_reason")
    )

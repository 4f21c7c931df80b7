"""Zone and calendar dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import weekday_sunday0


def dim_zone(lookup: DataFrame) -> DataFrame:
    """``location_id``, ``borough``, ``zone``, ``service_zone`` copied unchanged.

    Accepts the lookup with its delivered headers (``LocationID``, ``Borough``,
    ...) or lower-cased as read from the seed CSV.
    """
    cols = {c.lower(): c for c in lookup.columns}
    return lookup.select(
        F.col(cols["locationid"]).cast("int").alias("location_id"),
        F.col(cols["borough"]).cast("string").alias("borough"),
        F.col(cols["zone"]).cast("string").alias("zone"),
        F.col(cols["service_zone"]).cast("string").alias("service_zone"),
    )


def dim_date(spark: SparkSession, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive.

    ``month_name`` is the full English name, ``day_of_week`` counts Sunday as
    0, ``is_weekend`` marks Saturday and Sunday, ``week_of_year`` is ISO.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("date_day")
    )
    dow = weekday_sunday0("date_day")
    return days.select(
        "date_day",
        F.year("date_day").cast("int").alias("year"),
        F.month("date_day").cast("int").alias("month"),
        F.date_format("date_day", "MMMM").alias("month_name"),
        F.dayofmonth("date_day").cast("int").alias("day_of_month"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        F.weekofyear("date_day").cast("int").alias("week_of_year"),
    )


def dim_date_rows(start: str = "2025-01-01", end: str = "2025-12-31") -> int:
    """Number of calendar rows; the bound that makes the calendar safe to broadcast."""
    import datetime as dt

    return (dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days + 1

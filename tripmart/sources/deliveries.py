"""The delivery log: header checks, supersession and per-delivery profiles.

``file_deliveries`` holds one row per landed file with its header
(``column_names``), physical types and arrival time.  It grows with the number
of files, not with trip volume, so every operator here works on a small
relation; trip tables are only touched through per-delivery counts, which
aggregate map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import file_fleet, file_month
from tripmart.schemas import SOURCE_COLUMNS


def _expected_columns(fleet: F.Column) -> F.Column:
    expected = None
    for name, cols in SOURCE_COLUMNS.items():
        arr = F.array(*[F.lit(c) for c in cols])
        expected = F.when(fleet == name, arr) if expected is None else expected.when(fleet == name, arr)
    return expected.otherwise(F.array().cast("array<string>"))


def with_file_parts(deliveries: DataFrame) -> DataFrame:
    """Adds ``fleet`` and ``month`` parsed from each delivery's file name."""
    return deliveries.withColumn("fleet", file_fleet("source_file")).withColumn(
        "month", file_month("source_file")
    )


def check_source_schema(deliveries: DataFrame) -> DataFrame:
    """One row per delivery and expected column its header lacks.

    Names compare exactly (case and spaces count); extra columns and physical
    types are ignored.  An empty result means every header passes.
    """
    d = with_file_parts(deliveries)
    missing = F.array_except(_expected_columns(F.col("fleet")), F.coalesce("column_names", F.array()))
    return d.select(
        "delivery_id", "source_file", F.explode(missing).alias("missing_column")
    )


def with_header_check(deliveries: DataFrame) -> DataFrame:
    """Adds ``accepted``: the header carries every expected column of its fleet."""
    d = with_file_parts(deliveries)
    missing = F.array_except(_expected_columns(F.col("fleet")), F.coalesce("column_names", F.array()))
    return d.withColumn("accepted", F.size(missing) == 0)


def arrival_order() -> list[F.Column]:
    """Deliveries apply in arrival order; equal arrival times by delivery id."""
    return [F.col("delivered_at").asc(), F.col("delivery_id").asc()]


def classify_deliveries(deliveries: DataFrame) -> DataFrame:
    """Adds ``accepted`` and ``status``: refused, current or superseded.

    ``current`` is the latest accepted delivery of its file; earlier accepted
    deliveries of the same file are ``superseded``.
    """
    d = with_header_check(deliveries)
    latest = Window.partitionBy("source_file").orderBy(
        F.col("accepted").desc(), F.col("delivered_at").desc(), F.col("delivery_id").desc()
    )
    return d.withColumn(
        "status",
        F.when(~F.col("accepted"), F.lit("refused"))
        .when(F.row_number().over(latest) == 1, F.lit("current"))
        .otherwise(F.lit("superseded")),
    )


def rows_per_delivery(*trip_tables: DataFrame) -> DataFrame:
    """Row count per delivery id across the given trip tables."""
    counts = [t.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("rows")) for t in trip_tables]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("delivery_id").agg(F.sum("rows").cast("bigint").alias("rows"))


def delivery_audit(deliveries: DataFrame, yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Every delivery with its status (current, superseded, refused) and row count."""
    d = classify_deliveries(deliveries)
    counts = rows_per_delivery(yellow, green)
    return d.join(counts, "delivery_id", "left").select(
        "delivery_id",
        "source_file",
        "fleet",
        "month",
        "delivered_at",
        "status",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def delivery_latency(deliveries: DataFrame) -> DataFrame:
    """Per file, the days from the end of its month to its first and its current delivery.

    Refused deliveries count as deliveries but never as current.  A file name
    without a ``yyyy-MM`` month has null days.  The fleet means leave nulls out.
    """
    month_end = F.when(F.col("month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$"),
                       F.last_day(F.to_date(F.concat("month", F.lit("-01")))))
    days = lambda landed: F.datediff(F.to_date(landed), month_end)
    files = classify_deliveries(deliveries).groupBy("source_file", "fleet", "month").agg(
        F.count("*").alias("deliveries"), F.min("delivered_at").alias("first"),
        F.max(F.when(F.col("status") == "current", F.col("delivered_at"))).alias("current"),
    ).select("source_file", "fleet", "month", "deliveries", days(F.col("first")).alias("first_days"),
             days(F.col("current")).alias("current_days"))
    fleet = Window.partitionBy("fleet")  # one row per file
    return files.withColumns({f"fleet_avg_{c}": F.avg(c).over(fleet) for c in ("first_days", "current_days")})


def profile_source_files(deliveries: DataFrame, yellow: DataFrame, green: DataFrame) -> DataFrame:
    """One row per delivery and header column: row count, header length and type."""
    counts = rows_per_delivery(yellow, green)
    cols = deliveries.select(
        "delivery_id",
        "source_file",
        F.size("column_names").cast("int").alias("n_columns"),
        F.posexplode(F.arrays_zip("column_names", "column_types")).alias("pos", "col"),
    )
    return cols.join(counts, "delivery_id", "left").select(
        "source_file",
        "delivery_id",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        "n_columns",
        (F.col("pos") + 1).cast("int").alias("ordinal"),
        F.col("col.column_names").alias("column_name"),
        F.col("col.column_types").alias("dtype"),
    )

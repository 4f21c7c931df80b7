"""Scan delivered trip files from a landing folder.

Layout: ``<root>/delivery_id=<id>/<source_file>``, one Parquet file (or
folder of part files) per delivery, with the header and physical types the
delivery log records.  The same column can be int64 in one file and double in
another, which no single read schema (nor schema merging) accepts, so files
are grouped by their recorded types, each group is read with its own schema,
cast to one type per column, and the groups are unioned by name.  The number
of groups is the number of distinct headers, not the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.schemas import FLEETS, SOURCE_COLUMNS, SOURCE_TYPES
from tripmart.sources.deliveries import with_file_parts
from tripmart.sources.raw import MissingMonthError

_PATH = r"delivery_id=(\d+)/(.+?)(/part-[^/]*)?$"


def landing_path(root: str, delivery_id: int, source_file: str) -> str:
    """Where a delivery's file lands under ``root``."""
    return f"{root.rstrip('/')}/delivery_id={delivery_id}/{source_file}"


def latest_deliveries(deliveries: DataFrame, fleet: str = "both", month: str | None = None) -> DataFrame:
    """The latest delivery of every selected file, by arrival time then id."""
    d = with_file_parts(deliveries)
    fleets = FLEETS if fleet == "both" else (fleet,)
    d = d.filter(F.col("fleet").isin(list(fleets)))
    if month not in (None, "all"):
        d = d.filter(F.col("month") == month)
    w = Window.partitionBy("source_file").orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc())
    return d.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


#: Spark's types for the physical types in the delivery log.
_FILE_TYPES = {"int32": "int", "int64": "bigint", "double": "double", "string": "string", "timestamp[us]": "timestamp_ntz"}


def scan_trip_files(spark: SparkSession, landing_root: str, deliveries: DataFrame, fleet: str = "both",
                    month: str | None = None) -> DataFrame:
    """Every row of every selected file's latest delivery, plus ``source_file``.

    ``fleet`` is yellow, green or both; ``month`` is yyyy-MM or all.  A named
    month with no file raises.  Columns are the union of the selected fleets'
    source columns, each read as one type.
    """
    selected = latest_deliveries(deliveries, fleet, month).select(
        "delivery_id", "source_file", "fleet", "column_names", "column_types"
    ).collect()
    if not selected:
        if month not in (None, "all"):
            raise MissingMonthError(f"no {fleet} file delivered for month {month}")
        raise MissingMonthError(f"no {fleet} file delivered")
    groups: dict[tuple, list[str]] = {}
    for r in selected:
        sig = (r["fleet"], tuple(zip(r["column_names"], r["column_types"])))
        groups.setdefault(sig, []).append(landing_path(landing_root, r["delivery_id"], r["source_file"]))
    fleets = FLEETS if fleet == "both" else (fleet,)
    wanted = [c for f in fleets for c in SOURCE_COLUMNS[f]]
    wanted = list(dict.fromkeys(wanted))
    out = None
    for (fl, header), paths in groups.items():
        schema = ", ".join(f"`{name}` {_FILE_TYPES[kind]}" for name, kind in header)
        df = spark.read.schema(schema).parquet(*paths)
        path = F.col("_metadata.file_path")
        cols = [
            F.regexp_extract(path, _PATH, 2).alias("source_file"),
            F.regexp_extract(path, _PATH, 1).cast("bigint").alias("delivery_id"),
        ]
        cols += [F.col(c).cast(SOURCE_TYPES[c]).alias(c) for c, _ in header if c in SOURCE_TYPES]
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part, allowMissingColumns=True)
    for c in wanted:
        if c not in out.columns:
            out = out.withColumn(c, F.lit(None).cast(SOURCE_TYPES[c]))
    return out.select("source_file", "delivery_id", *wanted)

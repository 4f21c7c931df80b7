"""The raw trip table: idempotent, per-file loads of delivered trip rows.

Layout.  The raw table of a fleet is a Parquet dataset partitioned by
``_source_file`` and ``_delivery_id`` plus a small append-only load log
(``_loads``), one row per file load.  A file's current rows are those of the
delivery named by its latest log entry.  Loading writes the delivery's
partition first and appends the log row last, so readers see either the old
or the new rows of a file, never a mix, and a delivery with no rows empties
its file.  Nothing is deleted: a superseded delivery's partition simply stops
being current.  Rerunning a load rewrites the same partition with the same
rows and leaves the same current set.

Reading the current rows prunes partitions by delivery id at planning time, so
a reload of one file never scans the others.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.functions import bounded_broadcast, file_month, nan_to_null
from tripmart.schemas import RAW_RENAMES, RAW_TYPES, SOURCE_COLUMNS, raw_columns
from tripmart.sources.deliveries import classify_deliveries, with_header_check


class RefusedDeliveryError(ValueError):
    """A delivered file lacks an expected column and was not loaded."""


class MissingMonthError(ValueError):
    """A named month has no delivered file."""


def ingest_raw(rows: DataFrame, fleet: str, loaded_at: F.Column | None = None,
               keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivered rows as raw table rows.

    Selects the fleet's source columns by name, renames them to raw names,
    types them, turns NaN in doubles and empty strings into null, and adds
    ``_source_file`` and ``_loaded_at``.  ``_loaded_at`` is one value for the
    whole load (``localtimestamp`` of the query unless given).  Columns in
    ``keep`` pass through unchanged after the raw columns.
    """
    loaded_at = F.localtimestamp() if loaded_at is None else loaded_at
    floating = {f.name for f in rows.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    out = []
    for src in SOURCE_COLUMNS[fleet]:
        name = RAW_RENAMES.get(src, src)
        typ = RAW_TYPES[name]
        c = F.col(src)
        if typ == "double":
            c = nan_to_null(c.cast("double"))
        elif typ == "string":
            c = F.when(c.cast("string") == "", F.lit(None).cast("string")).otherwise(c.cast("string"))
        elif src in floating:
            c = nan_to_null(c).cast(typ)
        else:
            c = c.cast(typ)
        out.append(c.alias(name))
    out.append(F.col("source_file").cast("string").alias("_source_file"))
    out.append(loaded_at.cast("timestamp_ntz").alias("_loaded_at"))
    out.extend(F.col(k) for k in keep)
    return rows.select(*out)


def select_deliveries(deliveries: DataFrame, fleet: str, month: str | None = None) -> DataFrame:
    """Deliveries of one fleet (and month, when named), classified by status."""
    d = classify_deliveries(deliveries).filter(F.col("fleet") == fleet)
    if month not in (None, "all"):
        d = d.filter(F.col("month") == month)
    return d


def _check_refusals(selected: DataFrame, fleet: str, month: str | None) -> None:
    """Raise when a named month has no file, or a file has no accepted delivery.

    A refused delivery that a later accepted delivery of the same file fixes
    is resolved; the file loads from the fix.  A file whose deliveries are all
    refused cannot load, and that is an error naming the file.
    """
    per_file = selected.groupBy("source_file").agg(
        F.max(F.col("accepted").cast("int")).alias("any_accepted")
    )
    summary = per_file.agg(
        F.count(F.lit(1)).alias("files"),
        F.collect_list(F.when(F.col("any_accepted") == 0, F.col("source_file"))).alias("bad"),
    ).first()
    if month not in (None, "all") and summary["files"] == 0:
        raise MissingMonthError(f"no {fleet} file delivered for month {month}")
    if summary["bad"]:
        raise RefusedDeliveryError(
            f"refused {fleet} file(s), header lacks expected columns: {sorted(summary['bad'])}"
        )


def current_deliveries(deliveries: DataFrame, fleet: str, month: str | None = None,
                       strict: bool = True) -> DataFrame:
    """The current (latest accepted) delivery of every selected file."""
    selected = select_deliveries(deliveries, fleet, month)
    if strict:
        _check_refusals(selected, fleet, month)
    return selected.filter(F.col("status") == "current").select("delivery_id", "source_file")


def current_raw_rows(trips: DataFrame, deliveries: DataFrame, fleet: str,
                     month: str | None = None, strict: bool = False) -> DataFrame:
    """Raw rows of the selected files as a full load leaves them, without writing.

    Per file, exactly the rows of its latest accepted delivery, repeated rows
    kept.  A file whose deliveries were all refused has no rows yet; ``strict``
    makes that an error.  The per-file delivery list is broadcast after a size check, so the
    trip table is filtered map-side with no shuffle.
    """
    current = current_deliveries(deliveries, fleet, month, strict).select("delivery_id")
    rows = trips.join(bounded_broadcast(current), "delivery_id", "left_semi")
    return ingest_raw(rows, fleet)


# ---------------------------------------------------------------- raw table

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("delivery_id", T.LongType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
        T.StructField("rows_loaded", T.LongType(), False),
        T.StructField("load_number", T.LongType(), False),
    ]
)


def _table_path(raw_root: str, fleet: str) -> str:
    return f"{raw_root.rstrip('/')}/{fleet}"


def _log_path(raw_root: str, fleet: str) -> str:
    return f"{_table_path(raw_root, fleet)}/_loads"


def _data_path(raw_root: str, fleet: str) -> str:
    return f"{_table_path(raw_root, fleet)}/data"


def _read_log(spark: SparkSession, raw_root: str, fleet: str) -> DataFrame:
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(_log_path(raw_root, fleet))
    except Exception as exc:  # no load has happened yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], _LOG_SCHEMA)
        raise


def current_loads(spark: SparkSession, raw_root: str, fleet: str) -> DataFrame:
    """Latest load of each file: its current delivery and row count."""
    log = _read_log(spark, raw_root, fleet)
    latest = Window.partitionBy("source_file").orderBy(F.col("load_number").desc(), F.col("delivery_id").desc())
    return log.withColumn("_n", F.row_number().over(latest)).filter("_n = 1").drop("_n")


def _raw_schema(fleet: str) -> T.StructType:
    fields = [T.StructField(c, T._parse_datatype_string(RAW_TYPES[c]), True) for c in raw_columns(fleet)[:-2]]
    fields.append(T.StructField("_source_file", T.StringType(), True))
    fields.append(T.StructField("_loaded_at", T.TimestampNTZType(), True))
    return T.StructType(fields)


def read_raw(spark: SparkSession, raw_root: str, fleet: str) -> DataFrame:
    """The current rows of a fleet's raw table."""
    current = current_loads(spark, raw_root, fleet)
    ids = [r["delivery_id"] for r in current.filter("rows_loaded > 0").select("delivery_id").collect()]
    cols = raw_columns(fleet)
    if not ids:
        return spark.createDataFrame([], _raw_schema(fleet))
    data = spark.read.parquet(_data_path(raw_root, fleet))
    return data.filter(F.col("_delivery_id").isin(ids)).select(*cols)


def _write_deliveries(spark: SparkSession, raw_rows: DataFrame, raw_root: str, fleet: str) -> None:
    (
        raw_rows.withColumn("_delivery_id", F.col("delivery_id"))
        .drop("delivery_id")
        .hint("rebalance", F.col("_source_file"), F.col("_delivery_id"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("_source_file", "_delivery_id")
        .parquet(_data_path(raw_root, fleet))
    )


def _append_log(spark: SparkSession, loads: DataFrame, raw_root: str, fleet: str) -> None:
    loads.select([F.col(f.name).cast(f.dataType) for f in _LOG_SCHEMA.fields]).coalesce(1).write.mode(
        "append"
    ).parquet(_log_path(raw_root, fleet))


def load_month_raw(spark: SparkSession, trips: DataFrame, deliveries: DataFrame, raw_root: str,
                   fleet: str, month: str | None = None) -> DataFrame:
    """Load the current delivery of every selected file into the raw table.

    A named month with no file raises and writes nothing.  A file with no
    accepted delivery raises after the other files are loaded.  Each selected
    file's rows are replaced by those of its latest accepted delivery (none for a
    withdrawn file).  Returns one row per selected file: ``source_file`` and the
    number of raw rows it now holds.
    """
    selected = select_deliveries(deliveries, fleet, month)
    if month not in (None, "all") and selected.isEmpty():
        raise MissingMonthError(f"no {fleet} file delivered for month {month}")
    loads = _load(spark, trips, current_deliveries(deliveries, fleet, month, strict=False).persist(), raw_root, fleet)
    _check_refusals(selected, fleet, month)
    return loads


def _load(spark: SparkSession, trips: DataFrame, current: DataFrame, raw_root: str, fleet: str) -> DataFrame:
    loaded_at = _dt.datetime.now().replace(microsecond=0)
    # Clocks can repeat or go back, so loads are ordered by number.
    number = (_read_log(spark, raw_root, fleet).agg(F.max("load_number")).first()[0] or 0) + 1
    ids = [r["delivery_id"] for r in current.select("delivery_id").collect()]
    rows = trips.filter(F.col("delivery_id").isin(ids)) if ids else trips.limit(0)
    raw = ingest_raw(rows, fleet, F.lit(loaded_at), keep=("delivery_id",))
    _write_deliveries(spark, raw, raw_root, fleet)
    written = (
        spark.read.schema("_delivery_id bigint").parquet(_data_path(raw_root, fleet))  # there may be no file yet
        .filter(F.col("_delivery_id").isin(ids or [-1]))
        .groupBy(F.col("_delivery_id").cast("bigint").alias("delivery_id"))
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
    ) if ids and _has_data(spark, raw_root, fleet) else None
    loads = current.select(
        "source_file",
        "delivery_id",
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_at"),
    )
    if written is not None:
        loads = loads.join(written, "delivery_id", "left")
    else:
        loads = loads.withColumn("rows_loaded", F.lit(None).cast("bigint"))
    loads = loads.withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0)).cast("bigint")).withColumn("load_number", F.lit(number))
    loads = loads.select([f.name for f in _LOG_SCHEMA.fields])
    loads = spark.createDataFrame(loads.collect(), _LOG_SCHEMA) if ids else spark.createDataFrame([], _LOG_SCHEMA)
    _append_log(spark, loads, raw_root, fleet)
    current.unpersist()
    return loads.select("source_file", "rows_loaded")


def _has_data(spark: SparkSession, raw_root: str, fleet: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_data_path(raw_root, fleet))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def reload_source_file(spark: SparkSession, trips: DataFrame, deliveries: DataFrame, raw_root: str,
                       delivery_id: int) -> DataFrame:
    """Replace one file's raw rows with the rows of one delivery of that file.

    A refused delivery raises and changes nothing.  An accepted one becomes
    the file's current delivery even when it has no rows (the file is then
    empty).  Loading the same delivery twice leaves the same raw table.
    Returns ``source_file`` and the rows loaded.
    """
    d = with_header_check(deliveries).filter(F.col("delivery_id") == delivery_id).collect()
    if not d:
        raise ValueError(f"unknown delivery {delivery_id}")
    row = d[0]
    if not row["accepted"]:
        raise RefusedDeliveryError(f"delivery {delivery_id} of {row['source_file']} lacks expected columns")
    current = deliveries.filter(F.col("delivery_id") == delivery_id).select("delivery_id", "source_file")
    return _load(spark, trips, current, raw_root, row["fleet"])

"""The trip fact table: surrogate key, deduplication, full and incremental builds.

Deduplication shuffles once on ``trip_id``.  The key is an MD5 hash, so the
shuffle spreads evenly however skewed zones or files are; duplicate groups are
a handful of rows, so cutting them before the shuffle would sort every input
split whole and save nothing; rows are dealt by key first and sorted once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import surrogate_key
from tripmart.schemas import FACT_COLUMNS, TRIP_KEY_FIELDS

# Cutoff used when the fact table is empty.
EMPTY_CUTOFF = _dt.datetime(1900, 1, 1)


def trip_surrogate_key(trips: DataFrame) -> DataFrame:
    """Adds ``trip_id``: MD5 of the nine identifying fields (file name included)."""
    return trips.select(surrogate_key(*TRIP_KEY_FIELDS).alias("trip_id"), "*")


def _winner_order() -> list[F.Column]:
    # Highest tip first, an unknown tip above every number; equal tips are
    # settled by the remaining output columns so the result is repeatable.
    # The staged columns outside the fact table come last, so the whole kept
    # row is determined, not only its fact columns.
    tie_break = [c for c in FACT_COLUMNS if c not in ("trip_id", "tip_amount", "pickup_date", "pickup_hour")]
    tie_break += ["rate_code_id", "store_and_fwd_flag", "trip_type", "ehail_fee"]
    return [F.col("tip_amount").desc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tie_break]


def dedupe_trips(keyed_valid: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``trip_id`` (and ``within``): the one with the greatest tip, a null tip winning."""
    w = Window.partitionBy(*within, "trip_id").orderBy(*_winner_order())
    dealt = keyed_valid.repartition(*within, "trip_id")
    return dealt.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def _fact_columns(trips: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    return trips.withColumn("pickup_date", F.to_date("pickup_datetime")).withColumn(
        "pickup_hour", F.hour("pickup_datetime").cast("int")
    ).select(*FACT_COLUMNS, *keep)


def fact_trips(flagged: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Full rebuild: valid rows only, keyed, deduplicated, with pickup date and hour.

    ``keep`` names extra columns of the kept row to carry along (for example
    ``source_file`` for lineage reports); the fact table itself has none.
    """
    valid = trip_surrogate_key(flagged.filter(F.col("is_valid_trip")))
    return _fact_columns(dedupe_trips(valid), keep)


def fact_cutoff(existing: DataFrame) -> _dt.datetime:
    """Latest pickup in the fact table over both fleets, 1900-01-01 when empty."""
    latest = existing.agg(F.max("pickup_datetime").alias("m")).first()["m"]
    return EMPTY_CUTOFF if latest is None else latest


def new_fact_rows(flagged: DataFrame, cutoff: _dt.datetime, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows of a batch picked up strictly after ``cutoff``."""
    batch = flagged.filter(F.col("pickup_datetime") > F.lit(cutoff).cast("timestamp_ntz"))
    return fact_trips(batch, keep)


def sync_fact_schema(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Existing rows brought to the batch's columns, followed by the batch rows.

    New columns are null for old rows, removed columns are dropped, and
    changed types are cast (a value that cannot cast is an error under ANSI
    casting).  Output columns follow the batch's order.
    """
    old = set(existing.columns)
    aligned = existing.select(
        *[
            (F.col(f.name).cast(f.dataType) if f.name in old else F.lit(None).cast(f.dataType)).alias(f.name)
            for f in batch.schema.fields
        ]
    )
    return aligned.unionByName(batch.select(*batch.columns))


def corrected_duplicate_trips(flagged: DataFrame) -> DataFrame:
    """Trip keys with more than one valid row, with the winning row's tip.

    ``n_rows`` counts every valid row of the key (exact repeats included);
    ``kept_tip`` is the tip of the row ``dedupe_trips`` keeps.  One shuffle on
    ``trip_id`` serves both the count and the winner.
    """
    valid = trip_surrogate_key(flagged.filter(F.col("is_valid_trip")))
    w = Window.partitionBy("trip_id").orderBy(*_winner_order())
    ranked = valid.select(
        "trip_id",
        "tip_amount",
        F.row_number().over(w).alias("_rn"),
        F.count(F.lit(1)).over(Window.partitionBy("trip_id")).alias("n_rows"),
    )
    return ranked.filter((F.col("_rn") == 1) & (F.col("n_rows") > 1)).select(
        "trip_id", F.col("n_rows").cast("bigint"), F.col("tip_amount").alias("kept_tip")
    )

"""What a redelivered file changed against the delivery it replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.operators.facts import dedupe_trips, trip_surrogate_key
from tripmart.operators.quality import quality_flags, trip_metrics
from tripmart.operators.staging import stg_green_trips, stg_yellow_trips, union_trips
from tripmart.sources.deliveries import arrival_order, with_header_check
from tripmart.sources.raw import ingest_raw


def redelivery_changes(deliveries: DataFrame, yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Clean trips added, removed and re-tipped by each accepted delivery that follows another of its file.

    Each delivery is cleaned and deduplicated by itself.  Its trips then stand on
    the later side of its own comparison and on the earlier side of the next one,
    and both sides meet in one aggregate per trip.  A withdrawn file has no trips
    afterwards; refused deliveries are passed over.
    """
    file = Window.partitionBy("source_file").orderBy(*arrival_order())
    pairs = (with_header_check(deliveries).filter("accepted")
             .withColumn("previous_delivery_id", F.lag("delivery_id").over(file))
             .filter("previous_delivery_id is not null").select("delivery_id", "previous_delivery_id", "source_file"))
    sides = (pairs.select("delivery_id", F.col("delivery_id").alias("change"), F.lit(True).alias("later"))
             .union(pairs.select("previous_delivery_id", "delivery_id", F.lit(False))))

    keep = ("delivery_id",)
    compared = lambda trips: trips.join(sides.select("delivery_id").distinct(), "delivery_id", "left_semi")
    staged = union_trips(stg_yellow_trips(ingest_raw(compared(yellow), "yellow", keep=keep), keep),
                         stg_green_trips(ingest_raw(compared(green), "green", keep=keep), keep))
    clean = dedupe_trips(trip_surrogate_key(quality_flags(trip_metrics(staged)).filter("is_valid_trip")), within=keep)

    tip = lambda side: F.max(F.when(side, F.col("tip_amount")))
    trips = (clean.select("delivery_id", "trip_id", "tip_amount").join(sides, "delivery_id").groupBy("change", "trip_id")
             .agg(F.max(~F.col("later")).alias("before"), F.max("later").alias("after"),
                  tip(~F.col("later")).alias("old_tip"), tip(F.col("later")).alias("new_tip")))
    both = F.col("before") & F.col("after")
    difference = F.coalesce("new_tip", F.lit(0)) - F.coalesce("old_tip", F.lit(0))
    counts = {
        "trips_before": F.col("before"), "trips_after": F.col("after"), "added": ~F.col("before"), "removed": ~F.col("after"),
        "tip_changed": both & ~F.col("old_tip").eqNullSafe(F.col("new_tip")),
    }
    changes = trips.groupBy(F.col("change").alias("delivery_id")).agg(
        *(F.count_if(c).alias(name) for name, c in counts.items()), F.sum(F.when(both, difference)).alias("tip_change"))
    return pairs.join(changes, "delivery_id", "left").select(
        "delivery_id", "previous_delivery_id", "source_file", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts),
        F.coalesce("tip_change", F.lit(0)).cast("decimal(20,2)").alias("tip_change"))

"""Window analyses over the fact table and the daily zone mart.

Each window runs over data that has been aggregated first (borough x day,
fleet x weekday x hour, zone x month), so no window partition holds raw trips.
The fleet-wide z-score is an aggregate joined back to the trips rather than a
window, because a window partitioned by fleet would send almost every trip of
the largest fleet to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import cents, mean_of, quotient_half_up


def _fare_scores(fact: DataFrame, min_miles: float) -> DataFrame:
    """Trips of at least ``min_miles`` with ``_z``, the deviations of their fare per mile from the fleet's mean."""
    # Fare per mile from whole cents: the double quotient of two exact
    # integers is correctly rounded, and the reported value is rounded exactly.
    base = fact.filter(F.col("trip_distance") >= min_miles).withColumn(
        "fare_per_mile", cents("fare_amount").cast("double") / cents("trip_distance").cast("double"))
    stats = base.groupBy("taxi_type").agg(
        F.avg("fare_per_mile").alias("_mean"), F.stddev_samp("fare_per_mile").alias("_sd"))
    # One row per fleet: a bounded broadcast.
    return base.join(F.broadcast(stats), "taxi_type").withColumn(
        "_z", F.when(F.col("_sd") > 0, (F.col("fare_per_mile") - F.col("_mean")) / F.col("_sd")))


def fare_anomaly_by_zone(fact: DataFrame, zones: DataFrame, min_miles: float = 0.5, z: float = 3.0) -> DataFrame:
    """Trips and fare-per-mile outliers per pickup zone and month, with the zone's share of both.

    The outliers are those of ``fare_anomaly_zscore``.  They cluster in zones
    whose share of outliers exceeds their share of trips.
    """
    counts = (_fare_scores(fact, min_miles)
              .groupBy(F.trunc("pickup_date", "month").alias("month"), F.col("pu_location_id").alias("location_id"))
              .agg(F.count("*").alias("trips"), F.count_if(F.abs("_z") > z).alias("anomalies")))
    month = Window.partitionBy("month")  # one row per zone
    share = lambda c: F.try_divide(F.col(c) * 100.0, F.sum(c).over(month))
    return counts.join(zones.select("location_id", "borough", "zone"), "location_id", "left").select(
        "month", "location_id", "borough", "zone", "trips", "anomalies",
        (F.col("anomalies") * 100.0 / F.col("trips")).alias("anomaly_rate_pct"),
        share("trips").alias("trip_share_pct"), share("anomalies").alias("anomaly_share_pct"))


def fare_anomaly_zscore(fact: DataFrame, min_miles: float = 0.5, z: float = 3.0) -> DataFrame:
    """Trips whose fare per mile is more than ``z`` sample deviations from their fleet's mean.

    Statistics are taken over trips of at least ``min_miles``; a fleet with one
    such trip or no spread yields nothing.  The comparison uses unrounded
    values; ``fare_per_mile`` and the z-score are reported to two places.
    """
    return (
        _fare_scores(fact, min_miles).filter(F.abs("_z") > z)
        .select(
            "trip_id",
            "taxi_type",
            "pickup_datetime",
            "pu_location_id",
            "trip_distance",
            "fare_amount",
            quotient_half_up(cents("fare_amount"), cents("trip_distance"), 2).alias("fare_per_mile"),
            F.round("_z", 2).alias("fare_per_mile_zscore"),
            "_z",
        )
        .orderBy(F.col("_z").desc(), "trip_id")
        .drop("_z")
    )


def same_route_fare_index(fact: DataFrame, year: int = 2025) -> DataFrame:
    """How fares rose per fleet and month on the routes of the fleet's first month.

    A route is a pickup and a drop-off zone.  The index weights each route's mean
    fare by its trips in the first month, so it doesn't move when people only ride
    elsewhere; the second index leaves the central-district fee out.  Both are null
    when no route of the first month is ridden again.
    """
    month = F.trunc("pickup_date", "month")
    fee = F.coalesce("cbd_congestion_fee", F.lit(0))
    routes = (fact.filter(F.year("pickup_date") == year)
              .groupBy("taxi_type", month.alias("month"), "pu_location_id", "do_location_id")
              .agg(F.count("*").alias("n"), F.sum("total_amount").cast("double").alias("total"),
                   F.sum(F.col("total_amount") - fee).cast("double").alias("without_fee")))
    first = routes.groupBy("taxi_type").agg(F.min("month").alias("base"))  # one row per fleet
    route = Window.partitionBy("taxi_type", "pu_location_id", "do_location_id")  # one row per month
    in_base = lambda c: F.max(F.when(F.col("month") == F.col("base"), F.col(c))).over(route)
    matched = routes.join(F.broadcast(first), "taxi_type").withColumns(
        {f"base_{c}": in_base(c) for c in ("n", "total", "without_fee")})
    index = lambda c: F.try_divide(100 * F.sum(F.col(c) / F.col("n") * F.col("base_n")), F.sum(f"base_{c}"))
    months = matched.groupBy("taxi_type", "month", "base").agg(
        F.sum("n").alias("trips"), (F.sum("total") / F.sum("n")).alias("avg_fare"),
        F.coalesce(F.sum("base_n"), F.lit(0)).alias("matched"),
        index("total").alias("fare_index"), index("without_fee").alias("fare_index_without_cbd"))
    base_trips = F.max(F.when(F.col("month") == F.col("base"), F.col("trips"))).over(Window.partitionBy("taxi_type"))
    return months.select("taxi_type", "month", "trips", "avg_fare", (F.col("matched") * 100.0 / base_trips).alias("matched_pct"),
                         "fare_index", "fare_index_without_cbd")


def rolling_7day_demand_by_borough(fact: DataFrame, zones: DataFrame, rows: int = 7) -> DataFrame:
    """Daily trips per pickup borough with the mean of the last ``rows`` observed days.

    The frame counts rows, not calendar days: days without trips are skipped
    and the first days use a shorter frame.  The deviation is taken from the
    unrounded mean.
    """
    daily = (
        fact.groupBy("pu_location_id", "pickup_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .join(zones.select(F.col("location_id").alias("pu_location_id"), "borough"), "pu_location_id")
        .groupBy("borough", "pickup_date")
        .agg(F.sum("n").cast("bigint").alias("trip_count"))
    )
    w = Window.partitionBy("borough").orderBy("pickup_date").rowsBetween(-(rows - 1), 0)
    mean = F.avg("trip_count").over(w)
    return daily.select(
        "borough",
        "pickup_date",
        "trip_count",
        F.round(mean, 1).alias("rolling_7day_avg_trips"),
        (F.col("trip_count") - mean).alias("deviation_from_rolling_avg"),
    )


def tipping_patterns_by_hour_dow(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Card-trip tip percent per fleet, weekday (Sunday 0) and hour against the fleet benchmark.

    The benchmark is the unweighted mean of the cell means; the rank uses the
    unrounded cell mean, descending with null first and gaps after ties.  The
    calendar join limits the trips to the calendar's days.
    """
    cells = (
        fact.filter(F.col("payment_type") == 1)
        .join(calendar.select(F.col("date_day").alias("pickup_date"), "day_of_week"), "pickup_date")
        .groupBy("taxi_type", "day_of_week", "pickup_hour")
        .agg(F.count(F.lit(1)).cast("bigint").alias("trip_count"), mean_of("tip_pct").alias("_avg"))
    )
    fleet = Window.partitionBy("taxi_type")
    bench = F.avg("_avg").over(fleet)
    rank = F.rank().over(Window.partitionBy("taxi_type").orderBy(F.col("_avg").desc_nulls_first()))
    return cells.select(
        "taxi_type",
        "day_of_week",
        "pickup_hour",
        "trip_count",
        F.round("_avg", 2).alias("avg_tip_pct"),
        F.round(bench, 2).alias("taxi_type_avg_tip_pct"),
        F.round(F.col("_avg") - bench, 2).alias("tip_pct_vs_avg"),
        rank.cast("int").alias("tip_rank_within_taxi_type"),
    )


def zone_revenue_mom_growth(daily_zone: DataFrame) -> DataFrame:
    """Monthly trips and revenue per pickup zone with growth over its previous observed month.

    Growth is computed only when the previous revenue is positive; the rank
    within a month puts nulls last and leaves gaps after ties.  Zones are
    grouped by id because names repeat.
    """
    monthly = daily_zone.groupBy(
        F.trunc("pickup_date", "month").alias("month"), "location_id"
    ).agg(
        F.first("borough", ignorenulls=True).alias("borough"),
        F.first("zone", ignorenulls=True).alias("zone"),
        F.sum("trip_count").cast("bigint").alias("trip_count"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"),
    )
    prev = F.lag("revenue").over(Window.partitionBy("location_id").orderBy("month"))
    with_prev = monthly.withColumn("_prev", prev)
    growth = F.when(
        F.col("_prev") > 0,
        F.round((F.col("revenue") - F.col("_prev")) * 100 / F.col("_prev"), 2),
    ).cast("decimal(20,2)")
    ranked = with_prev.withColumn("revenue_growth_pct", growth).withColumn(
        "growth_rank_in_month",
        F.rank().over(Window.partitionBy("month").orderBy(F.col("revenue_growth_pct").desc_nulls_last())).cast("int"),
    )
    return ranked.select(
        "month", "location_id", "borough", "zone", "trip_count", "revenue", "revenue_growth_pct", "growth_rank_in_month"
    )


__all__ = [
    "fare_anomaly_zscore",
    "rolling_7day_demand_by_borough",
    "tipping_patterns_by_hour_dow",
    "zone_revenue_mom_growth",
]

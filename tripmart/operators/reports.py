"""Report tables behind the market, demand, payment and tipping charts.

Each function returns the numbers behind one table or chart as a DataFrame.
They read the marts (daily zone, hourly demand, data-quality summaries) or
one pre-aggregated tip cube, so a whole report makes one pass over the fact
table; everything after the cube works on a few thousand rows.  Reports cover
pickups in 2025 unless stated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import pct_half_up, quotient_half_up, ratio, weekday_sunday0
from tripmart.schemas import PAYMENT_LABELS

YEAR_START, YEAR_END = "2025-01-01", "2025-12-31"


def _in_year(c: str) -> F.Column:
    return F.col(c).between(F.to_date(F.lit(YEAR_START)), F.to_date(F.lit(YEAR_END)))


def dq_annual_rates(summary: DataFrame) -> DataFrame:
    """Yearly total, clean and rejected trips per fleet and the rate from those sums."""
    agg = summary.filter(_in_year("month")).groupBy("taxi_type").agg(
        F.sum("total_trips").cast("bigint").alias("total_trips"),
        F.sum("clean_trips").cast("bigint").alias("clean_trips"),
        F.sum("rejected_trips").cast("bigint").alias("rejected_trips"),
    )
    return agg.withColumn("rejection_rate_pct", pct_half_up("rejected_trips", "total_trips", 1))


def dq_reason_ranking(reasons: DataFrame, fleet: str = "yellow") -> DataFrame:
    """One fleet's rejection reasons by count, with a 1-based rank (ties by name)."""
    w = Window.orderBy(F.col("trip_count").desc(), "rejection_reason")
    return (
        reasons.filter(F.col("taxi_type") == fleet)
        .select("rejection_reason", "trip_count")
        .withColumn("rank", F.row_number().over(w).cast("int"))
    )


def monthly_market(daily_zone: DataFrame) -> DataFrame:
    """Per month and fleet: trips, revenue, revenue per trip, weighted distance, CBD trips."""
    d = daily_zone.filter(_in_year("pickup_date"))
    agg = d.groupBy(F.trunc("pickup_date", "month").alias("month"), "taxi_type").agg(
        F.sum("trip_count").cast("bigint").alias("trips"),
        F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"),
        F.sum(F.col("avg_trip_distance") * F.col("trip_count")).alias("_dist"),
        F.sum(F.when(F.col("avg_trip_distance").isNotNull(), F.col("trip_count"))).alias("_dist_n"),
        F.sum("cbd_trip_count").cast("bigint").alias("cbd_trips"),
    )
    return agg.select(
        "month",
        "taxi_type",
        "trips",
        "revenue",
        ratio("revenue", "trips").alias("avg_fare"),
        ratio("_dist", "_dist_n").alias("avg_distance"),
        "cbd_trips",
    )


def fleet_market_share(monthly: DataFrame) -> DataFrame:
    """Yearly trips per fleet and its share of all fleets' trips (unrounded percent)."""
    per_fleet = monthly.filter(_in_year("month")).groupBy("taxi_type").agg(
        F.sum("trips").cast("bigint").alias("trips")
    )
    total = F.sum("trips").over(Window.partitionBy())
    return per_fleet.select("taxi_type", "trips", (ratio("trips", total) * 100).alias("share_pct"))


def demand_heatmap(hourly: DataFrame, fleet: str = "yellow") -> DataFrame:
    """A fleet's trips by weekday (Sunday 0) and hour, long form; absent cells are zero."""
    return (
        hourly.filter((F.col("taxi_type") == fleet) & _in_year("pickup_date"))
        .groupBy(weekday_sunday0("pickup_date").alias("day_of_week"), "pickup_hour")
        .agg(F.sum("trip_count").cast("bigint").alias("trips"))
    )


def demand_peak_trough(heatmap: DataFrame) -> DataFrame:
    """Busiest and quietest pickup hour with their totals; the earliest hour wins ties."""
    by_hour = heatmap.groupBy("pickup_hour").agg(F.sum("trips").cast("bigint").alias("trips"))
    ext = by_hour.agg(
        F.max(F.struct(F.col("trips"), (-F.col("pickup_hour")).alias("neg_hour"))).alias("peak"),
        F.min(F.struct(F.col("trips"), F.col("pickup_hour"))).alias("trough"),
    )
    return ext.select(
        F.explode(
            F.array(
                F.struct(F.lit("peak").alias("kind"), (-F.col("peak.neg_hour")).alias("pickup_hour"),
                         F.col("peak.trips").alias("trips")),
                F.struct(F.lit("trough").alias("kind"), F.col("trough.pickup_hour").alias("pickup_hour"),
                         F.col("trough.trips").alias("trips")),
            )
        ).alias("r")
    ).filter(F.col("r.trips").isNotNull()).select(
        "r.kind", F.col("r.pickup_hour").cast("int").alias("pickup_hour"), "r.trips"
    )


def borough_market(daily_zone: DataFrame, ranked_fleet: str = "yellow") -> DataFrame:
    """Per fleet and pickup borough: trips, revenue, revenue per trip; one fleet ranked."""
    agg = (
        daily_zone.filter(_in_year("pickup_date") & F.col("borough").isNotNull())
        .groupBy("taxi_type", "borough")
        .agg(
            F.sum("trip_count").cast("bigint").alias("trips"),
            F.sum("total_revenue").cast("decimal(20,2)").alias("revenue"),
        )
        .withColumn("avg_fare", ratio("revenue", "trips"))
    )
    fleet = Window.partitionBy("taxi_type")
    by_trips = F.row_number().over(fleet.orderBy(F.col("trips").desc(), "borough"))
    by_fare = F.row_number().over(fleet.orderBy(F.col("avg_fare").desc(), "borough"))
    ranked = F.col("taxi_type") == ranked_fleet
    return agg.select(
        "taxi_type",
        "borough",
        "trips",
        "revenue",
        "avg_fare",
        F.when(ranked, by_trips).cast("int").alias("rank_by_trips"),
        F.when(ranked, by_fare).cast("int").alias("rank_by_fare"),
    )


def fare_cbd_trend(monthly: DataFrame, fleet: str = "yellow") -> DataFrame:
    """A fleet's monthly CBD share beside revenue per trip and distance, with first-to-last changes."""
    m = monthly.filter(F.col("taxi_type") == fleet).select(
        "month", "avg_fare", "avg_distance", (ratio("cbd_trips", "trips") * 100).alias("cbd_share_pct")
    )
    # The fleet's months form one small window (one row per month).
    span = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first_fare, last_fare = F.first("avg_fare").over(span), F.last("avg_fare").over(span)
    first_cbd, last_cbd = F.first("cbd_share_pct").over(span), F.last("cbd_share_pct").over(span)
    return m.select(
        "month",
        "avg_fare",
        "avg_distance",
        "cbd_share_pct",
        ((F.try_divide(last_fare, first_fare) - 1) * 100).alias("fare_change_pct"),
        (last_cbd - first_cbd).alias("cbd_change_pts"),
    )


def payment_label() -> F.Column:
    """Label of ``payment_type``; codes outside the list have none."""
    labels = F.create_map(*[x for k, v in PAYMENT_LABELS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(labels, F.col("payment_type"))


def payment_mix(fact: DataFrame) -> DataFrame:
    """Share of each payment label within each fleet's 2025 trips, to one place.

    Every unlabelled code, null included, is summed into one null-label row.
    """
    counts = (
        fact.filter(_in_year("pickup_date"))
        .groupBy(payment_label().alias("payment_label"), "taxi_type")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    fleet_total = F.sum("trips").over(Window.partitionBy("taxi_type"))
    return counts.withColumn("total", fleet_total).select(
        "payment_label", "taxi_type", quotient_half_up("trips", "total", 1, scale_by=100).alias("share_pct")
    )


def tip_cube(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Card trips and mean tip percent by fleet, weekday (Sunday 0), hour, borough and month.

    A plain five-key grouping over 2025 card trips.  ``trips`` counts rows with
    a null tip too.  The fact side aggregates by pickup zone first and joins
    the zone dimension afterwards.
    """
    card = fact.filter((F.col("payment_type") == 1) & _in_year("pickup_date"))
    by_zone = card.groupBy(
        "taxi_type",
        weekday_sunday0("pickup_date").alias("day_of_week"),
        "pickup_hour",
        "pu_location_id",
        F.month("pickup_date").cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("tip_pct").alias("_tip_sum"),
        F.count("tip_pct").alias("_tip_n"),
    )
    joined = by_zone.join(
        zones.select(F.col("location_id").alias("pu_location_id"), "borough"), "pu_location_id", "left"
    )
    return joined.groupBy("taxi_type", "day_of_week", "pickup_hour", "borough", "month").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.try_divide(F.sum("_tip_sum").cast("double"), F.sum("_tip_n").cast("double")).alias("avg_tip_pct"),
    )


def _weighted_tip(*keys: str) -> list[F.Column]:
    known = F.col("avg_tip_pct").isNotNull()
    return [
        F.sum("trips").cast("bigint").alias("trips"),
        F.try_divide(
            F.sum(F.when(known, F.col("avg_tip_pct") * F.col("trips"))),
            F.sum(F.when(known, F.col("trips"))).cast("double"),
        ).alias("avg_tip_pct"),
    ]


def tip_by_fleet(cube: DataFrame) -> DataFrame:
    """Trip-weighted mean tip percent and card trips per fleet."""
    return cube.groupBy("taxi_type").agg(*_weighted_tip())


def tip_by_hour(cube: DataFrame, marked_fleet: str = "yellow") -> DataFrame:
    """Weighted tip percent per hour and fleet, marking the marked fleet's lowest and highest hour."""
    by_hour = cube.groupBy("pickup_hour", "taxi_type").agg(*_weighted_tip()).drop("trips")
    # At most 24 hours per fleet: rank them within the fleet.
    fleet = Window.partitionBy("taxi_type")
    known = F.col("avg_tip_pct").isNotNull()
    low = F.row_number().over(fleet.orderBy(F.col("avg_tip_pct").asc_nulls_last(), "pickup_hour"))
    high = F.row_number().over(fleet.orderBy(F.col("avg_tip_pct").desc_nulls_last(), "pickup_hour"))
    marked = (F.col("taxi_type") == marked_fleet) & known
    return by_hour.select(
        "pickup_hour",
        "taxi_type",
        "avg_tip_pct",
        (marked & (low == 1)).alias("is_yellow_min"),
        (marked & (high == 1)).alias("is_yellow_max"),
    )


def tip_by_weekday(cube: DataFrame) -> DataFrame:
    """Weighted tip percent per weekday (Sunday 0) and fleet."""
    return cube.groupBy("day_of_week", "taxi_type").agg(*_weighted_tip()).drop("trips")


def tip_by_month(cube: DataFrame) -> DataFrame:
    """Weighted tip percent per month and fleet, with each fleet's first and last month values."""
    by_month = cube.groupBy("month", "taxi_type").agg(*_weighted_tip()).drop("trips")
    fleet = Window.partitionBy("taxi_type").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return by_month.select(
        "month",
        "taxi_type",
        "avg_tip_pct",
        F.first("avg_tip_pct").over(fleet).alias("first_month_pct"),
        F.last("avg_tip_pct").over(fleet).alias("last_month_pct"),
    )


def tip_by_borough(cube: DataFrame, fleet: str = "yellow") -> DataFrame:
    """Weighted tip percent and card trips per pickup borough of one fleet, busiest first."""
    return (
        cube.filter((F.col("taxi_type") == fleet) & F.col("borough").isNotNull())
        .groupBy("borough")
        .agg(*_weighted_tip())
        .orderBy(F.col("trips").desc(), "borough")
    )


def zero_tip_by_borough(fact: DataFrame, zones: DataFrame, by_borough: DataFrame,
                        fleet: str = "yellow") -> DataFrame:
    """Count and share of a fleet's card trips with a zero tip per pickup borough.

    A null tip is not zero.  Joined on borough to the borough tip table.
    """
    card = fact.filter(
        (F.col("taxi_type") == fleet) & (F.col("payment_type") == 1) & _in_year("pickup_date")
    )
    per_zone = card.groupBy("pu_location_id").agg(
        F.count_if(F.col("tip_amount") == 0).alias("zero"), F.count(F.lit(1)).alias("card")
    )
    per_borough = (
        per_zone.join(zones.select(F.col("location_id").alias("pu_location_id"), "borough"), "pu_location_id")
        .groupBy("borough")
        .agg(
            F.sum("zero").cast("bigint").alias("zero_tip_trips"),
            F.sum("card").cast("bigint").alias("card_trips"),
        )
    )
    return per_borough.join(by_borough, "borough").select(
        "borough",
        "zero_tip_trips",
        "card_trips",
        (ratio("zero_tip_trips", "card_trips") * 100).alias("zero_tip_pct"),
        "trips",
        "avg_tip_pct",
    )


__all__ = [
    "borough_market",
    "demand_heatmap",
    "demand_peak_trough",
    "dq_annual_rates",
    "dq_reason_ranking",
    "fare_cbd_trend",
    "fleet_market_share",
    "monthly_market",
    "payment_mix",
    "tip_by_borough",
    "tip_by_fleet",
    "tip_by_hour",
    "tip_by_month",
    "tip_by_weekday",
    "tip_cube",
    "zero_tip_by_borough",
]

"""Model inputs: a stable trip sample, fare and tip training sets, the daily
demand series and its lag features, and the one-hot design.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.functions import weekday_monday0
from tripmart.session import checkpointed

FARE_NUMERIC = ("pickup_hour", "day_of_week", "month", "trip_distance", "trip_duration_minutes", "passenger_count")
FARE_CATEGORICAL = ("taxi_type", "pu_borough", "do_borough", "is_cbd_trip")
TIP_NUMERIC = FARE_NUMERIC + ("fare_amount",)
DEMAND_FEATURES = ("day_of_week", "month", "lag_1", "lag_7", "roll_mean_7", "roll_mean_28")
HOURLY_DEMAND_FEATURES = ("day_1", "day_7", "day_14", "day_21", "day_28", "mean_7", "mean_28")
TEST_CUTOFF = "2025-11-01"


def trip_feature_sample(fact: DataFrame, zones: DataFrame, fraction: float = 0.03) -> DataFrame:
    """Fact trips kept by key, with both boroughs, month and weekday (Monday 0).

    A trip is kept when its key's first four hex digits, read as an integer
    and divided by 65536, fall below ``fraction``; the choice depends only on
    the key, never on partitioning.  ``fraction=1`` keeps everything.
    """
    kept = fact if fraction >= 1 else fact.filter(
        F.conv(F.substring("trip_id", 1, 4), 16, 10).cast("long") / 65536.0 < fraction
    )
    pu = zones.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pu_borough"))
    do = zones.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("do_borough"))
    return (
        kept.join(pu, "pu_location_id", "left")
        .join(do, "do_location_id", "left")
        .select(
            "trip_id",
            "taxi_type",
            "pickup_date",
            "pickup_hour",
            "pu_borough",
            "do_borough",
            F.month("pickup_date").cast("int").alias("month"),
            weekday_monday0("pickup_date").alias("day_of_week"),
            "trip_distance",
            "trip_duration_minutes",
            "passenger_count",
            "payment_type",
            "fare_amount",
            "tip_pct",
            "is_cbd_trip",
        )
    )


def _base_features(sample: DataFrame) -> list[Column]:
    return [
        F.col("trip_id"),
        F.col("pickup_date"),
        F.col("pickup_hour"),
        F.col("day_of_week"),
        F.col("month"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("trip_duration_minutes"),
        F.col("passenger_count"),
        F.col("taxi_type"),
        F.col("pu_borough"),
        F.col("do_borough"),
        F.col("is_cbd_trip").cast("string").alias("is_cbd_trip"),
    ]


def fare_training_set(sample: DataFrame) -> DataFrame:
    """Trips with both boroughs and 0 < fare < 300; label ``fare_amount``."""
    kept = sample.filter(
        F.col("pu_borough").isNotNull() & F.col("do_borough").isNotNull()
        & (F.col("fare_amount") > 0) & (F.col("fare_amount") < 300)
    )
    return kept.select(*_base_features(kept), F.col("fare_amount").cast("double").alias("fare_amount"))


def tip_training_set(sample: DataFrame) -> DataFrame:
    """Card trips with both boroughs and 0 <= tip percent <= 100; fare is a feature."""
    kept = sample.filter(
        (F.col("payment_type") == 1)
        & F.col("pu_borough").isNotNull() & F.col("do_borough").isNotNull()
        & F.col("tip_pct").between(0, 100)
    )
    return kept.select(
        *_base_features(kept),
        F.col("fare_amount").cast("double").alias("fare_amount"),
        F.col("tip_pct").cast("double").alias("tip_pct"),
    )


def time_split(df: DataFrame, cutoff: str = TEST_CUTOFF, date_col: str = "pickup_date") -> DataFrame:
    """Adds ``split``: 'train' before ``cutoff``, 'test' from it on (no outer bound)."""
    return df.withColumn(
        "split", F.when(F.col(date_col) < F.to_date(F.lit(cutoff)), F.lit("train")).otherwise(F.lit("test"))
    )


@dataclass(frozen=True)
class OneHotDesign:
    """Numeric columns plus one indicator per categorical level seen in training.

    A null or unseen value gives zeros in every indicator of its column.
    """

    numeric: tuple[str, ...]
    levels: tuple[tuple[str, tuple[str, ...]], ...]

    @staticmethod
    def fit(train: DataFrame, numeric: tuple[str, ...], categorical: tuple[str, ...]) -> "OneHotDesign":
        """Learn the levels: distinct non-null values of each categorical column in ``train``.

        The levels are the categories themselves (fleets, boroughs, flags), so
        the collected list is bounded by the number of categories, not rows.
        """
        pairs = (
            train.select(
                F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in categorical])).alias("p")
            )
            .filter(F.col("p.v").isNotNull())
            .distinct()
            .collect()
        )
        found: dict[str, set[str]] = {c: set() for c in categorical}
        for r in pairs:
            found[r["p"]["c"]].add(r["p"]["v"])
        return OneHotDesign(tuple(numeric), tuple((c, tuple(sorted(found[c]))) for c in categorical))

    @property
    def names(self) -> list[str]:
        return list(self.numeric) + [f"{c}={v}" for c, vals in self.levels for v in vals]

    def columns(self) -> list[Column]:
        """Design columns as double expressions, in ``names`` order."""
        cols = [F.col(c).cast("double") for c in self.numeric]
        for c, vals in self.levels:
            cols += [F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("double"), F.lit(0.0)) for v in vals]
        return cols

    def long_form(self, df: DataFrame, key: str = "trip_id") -> DataFrame:
        """One row per input row and feature: ``(key, feature, value)``."""
        items = [F.struct(F.lit(n).alias("feature"), c.alias("value")) for n, c in zip(self.names, self.columns())]
        return df.select(F.col(key), F.explode(F.array(*items)).alias("f")).select(key, "f.feature", "f.value")


def daily_demand_series(daily_zone: DataFrame, fleet: str = "yellow", start: str = "2025-01-01",
                        end: str = "2025-12-31") -> DataFrame:
    """Trips per day of one fleet; raises when a day inside the observed span is missing.

    The series has one row per day and is stored first, so the gap check (the
    span's days minus the observed days, reported by first missing date) and
    whatever uses the series read the trips only once.
    """
    series = checkpointed(
        daily_zone.filter(
            (F.col("taxi_type") == fleet)
            & F.col("pickup_date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
        )
        .groupBy("pickup_date")
        .agg(F.sum("trip_count").cast("bigint").alias("trips"))
    )
    span = series.agg(F.min("pickup_date").alias("lo"), F.max("pickup_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("pickup_date"))
    gaps = days.join(series, "pickup_date", "left_anti").agg(
        F.count(F.lit(1)).alias("n"), F.min("pickup_date").alias("first")
    ).first()
    if gaps["n"]:
        raise ValueError(f"daily {fleet} series has {gaps['n']} missing day(s), first {gaps['first']}")
    return series


def demand_features(series: DataFrame, key: tuple[str, ...] = ()) -> DataFrame:
    """Calendar, lag and trailing-mean features per day; incomplete rows dropped.

    ``roll_mean_7`` and ``roll_mean_28`` average the previous 7 and 28 rows,
    excluding the current day, and need a full window.  ``key`` partitions
    several series (for example one per fleet) so the windows scale with the
    number of series.
    """
    w = Window.partitionBy(*key).orderBy("pickup_date") if key else Window.orderBy("pickup_date")
    r7, r28 = w.rowsBetween(-7, -1), w.rowsBetween(-28, -1)
    out = series.select(
        *key,
        "pickup_date",
        weekday_monday0("pickup_date").alias("day_of_week"),
        F.month("pickup_date").cast("int").alias("month"),
        F.lag("trips", 1).over(w).cast("bigint").alias("lag_1"),
        F.lag("trips", 7).over(w).cast("bigint").alias("lag_7"),
        F.when(F.count("trips").over(r7) == 7, F.avg("trips").over(r7)).alias("roll_mean_7"),
        F.when(F.count("trips").over(r28) == 28, F.avg("trips").over(r28)).alias("roll_mean_28"),
        "trips",
    )
    return out.dropna(subset=["lag_1", "lag_7", "roll_mean_7", "roll_mean_28"])


def hourly_borough_demand(hourly_demand: DataFrame, fleet: str = "yellow", start: str = "2025-01-01",
                          end: str = "2025-12-31") -> DataFrame:
    """Trips of one fleet per pickup borough and hour, for every hour from ``start`` to ``end``.

    An hour without trips has 0.  Boroughs are those with any trip in the range; trips
    without a borough are left out.
    """
    days = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    trips = (hourly_demand.filter((F.col("taxi_type") == fleet) & F.col("pickup_date").between(*days) & F.col("borough").isNotNull())
             .groupBy("borough", "pickup_date", "pickup_hour").agg(F.sum("trip_count").alias("trips")))
    hours = (trips.select("borough").distinct().withColumn("pickup_date", F.explode(F.sequence(*days)))
             .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    return hours.join(trips, ["borough", "pickup_date", "pickup_hour"], "left").withColumn(
        "trips", F.coalesce("trips", F.lit(0)).cast("bigint"))


def hourly_demand_features(series: DataFrame) -> DataFrame:
    """What was known the day before about each borough and hour.

    ``day_n`` is the same hour's trips n days before, ``mean_n`` their mean over the
    previous n days; null where the series does not reach back that far.  ``series`` has
    a row for every day, so n rows are n days.
    """
    w = Window.partitionBy("borough", "pickup_hour").orderBy("pickup_date")
    past = {f"day_{n}": F.lag("trips", n).over(w) for n in (1, 7, 14, 21, 28)}
    means = {f"mean_{n}": F.when(F.lag("trips", n).over(w).isNotNull(), F.avg("trips").over(w.rowsBetween(-n, -1))) for n in (7, 28)}
    return series.withColumns(past | means)

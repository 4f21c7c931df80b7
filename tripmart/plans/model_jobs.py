"""Model jobs: fare and tip regressions and the daily demand forecast.

Each job builds its feature set from the fact table, splits it in time,
trains the baseline, the exact linear model and boosted trees, and reports a
test scorecard.  Training data stays distributed; only model parameters,
importances and scalar metrics reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.models import features as feat
from tripmart.models import regression as reg
from tripmart.plans.layers import stored


@dataclass
class TripModelRun:
    """Scored test rows per model, the boosted model's importances and anomalies."""

    metrics: DataFrame
    scored: dict[str, DataFrame]
    importances: DataFrame | None
    anomalies: DataFrame | None


def split_design(rows: DataFrame, numeric: tuple[str, ...], cutoff: str = feat.TEST_CUTOFF):
    """Train and test rows, stored once, and the one-hot design learned from train."""
    split = stored(feat.time_split(rows, cutoff), "model-rows")
    train = split.filter(F.col("split") == "train").drop("split")
    test = split.filter(F.col("split") == "test").drop("split")
    design = feat.OneHotDesign.fit(train, numeric, feat.FARE_CATEGORICAL)
    return train, test, design


def run_trip_models(rows: DataFrame, label: str, numeric: tuple[str, ...], gbt: reg.GbtParams | None,
                    name: str, top_k: int = 12, with_anomalies: bool = False,
                    cutoff: str = feat.TEST_CUTOFF) -> TripModelRun:
    """Mean, linear and (when ``gbt`` is given) boosted models on one training set."""
    train, test, design = split_design(rows, numeric, cutoff)
    scored = {
        "mean": reg.mean_baseline(train, test, label),
        "linear": reg.linear_model(train, test, design, label)[0],
    }
    importances = anomalies = None
    if gbt is not None:
        model = reg.fit_gbt(train, design, label, gbt)
        scored["gbt"] = stored(reg.score_gbt(model, test, design, label), "scored")
        importances = reg.feature_importance(rows.sparkSession, model, design.names, top_k, f"{name}_gbt")
        if with_anomalies:
            anomalies = reg.residual_anomalies(scored["gbt"])
    return TripModelRun(reg.regression_metrics(scored), scored, importances, anomalies)


def fare_rows(fact: DataFrame, zones: DataFrame, fraction: float = 1.0) -> DataFrame:
    return feat.fare_training_set(feat.trip_feature_sample(fact, zones, fraction))


def tip_rows(fact: DataFrame, zones: DataFrame, fraction: float = 1.0) -> DataFrame:
    return feat.tip_training_set(feat.trip_feature_sample(fact, zones, fraction))


def fare_model_job(fact: DataFrame, zones: DataFrame, gbt: reg.GbtParams = reg.FARE_GBT) -> TripModelRun:
    """Fare models on every fact trip: scorecard, top-12 importances, residual anomalies."""
    return run_trip_models(fare_rows(fact, zones), "fare_amount", feat.FARE_NUMERIC, gbt, "fare",
                           with_anomalies=True)


def tip_model_job(fact: DataFrame, zones: DataFrame, gbt: reg.GbtParams = reg.TIP_GBT) -> TripModelRun:
    """Tip-percent models on card trips: scorecard and top-12 importances."""
    return run_trip_models(tip_rows(fact, zones), "tip_pct", feat.TIP_NUMERIC, gbt, "tip")


def seasonal_naive_forecast(features: DataFrame, cutoff: str = feat.TEST_CUTOFF) -> DataFrame:
    """Same-weekday-last-week forecast on the test days."""
    test = features.filter(F.col("pickup_date") >= F.to_date(F.lit(cutoff)))
    return test.select(
        "pickup_date",
        F.col("trips").alias("actual"),
        F.col("lag_7").alias("prediction"),
        F.abs(F.col("trips") - F.col("lag_7")).cast("bigint").alias("abs_error"),
    )


def store_results(out_dir: str, scorecard: DataFrame, **tables: DataFrame) -> DataFrame:
    """Write the scorecard and the other results as tables under ``out_dir``; returns the stored scorecard."""
    for name, table in {"scorecard": scorecard, **tables}.items():
        table.write.parquet(f"{out_dir}/{name}")
    return scorecard.sparkSession.read.parquet(f"{out_dir}/scorecard")


@dataclass
class DemandRun:
    daily: DataFrame
    metrics: DataFrame
    importances: DataFrame


def demand_gbt_forecast(features: DataFrame, cutoff: str = feat.TEST_CUTOFF,
                        gbt: reg.GbtParams = reg.DEMAND_GBT) -> DemandRun:
    """Boosted one-day-ahead forecast beside the naive one, with the gain in MAPE."""
    features = stored(features, "demand-features")
    cut = F.to_date(F.lit(cutoff))
    train = features.filter(F.col("pickup_date") < cut)
    test = features.filter(F.col("pickup_date") >= cut)
    design = feat.OneHotDesign(feat.DEMAND_FEATURES, ())
    model = reg.fit_gbt(train, design, "trips", gbt)
    scored = reg.score_gbt(model, test, design, "trips", key="pickup_date").select("pickup_date", "prediction")
    daily = test.select("pickup_date", F.col("trips").alias("actual"), F.col("lag_7").alias("naive")).join(
        scored, "pickup_date"
    )
    def ape(p: F.Column) -> F.Column:
        return F.abs(F.col("actual") - p) / F.col("actual") * 100

    scores = daily.agg(
        F.avg(F.abs(F.col("actual") - F.col("prediction"))).alias("gbt_mae"),
        F.avg(ape(F.col("prediction"))).alias("gbt_mape"),
        F.avg(F.abs(F.col("actual") - F.col("naive"))).alias("naive_mae"),
        F.avg(ape(F.col("naive"))).alias("naive_mape"),
    ).first()
    gain = None if not scores["naive_mape"] else (1 - scores["gbt_mape"] / scores["naive_mape"]) * 100
    out = daily.select(
        "pickup_date", "actual", "prediction", "naive", F.lit(gain).cast("double").alias("gain_pct")
    )
    spark = features.sparkSession
    metrics = spark.createDataFrame(
        [("seasonal_naive", scores["naive_mae"], scores["naive_mape"]), ("gbt", scores["gbt_mae"], scores["gbt_mape"])],
        "model string, mae double, mape_pct double",
    )
    importances = reg.feature_importance(spark, model, list(feat.DEMAND_FEATURES), len(feat.DEMAND_FEATURES),
                                         "demand_gbt")
    return DemandRun(out, metrics, importances)


def hourly_demand_forecast(hourly_demand: DataFrame, cutoff: str = feat.TEST_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """One-day-ahead forecasts per borough and hour from ``cutoff`` on, and their errors per borough.

    One linear model over the series of all boroughs learns from the hours before
    ``cutoff``.  A forecast uses only trips of earlier days and is never negative;
    ``naive`` repeats the same hour of the week before.
    """
    features = stored(feat.hourly_demand_features(feat.hourly_borough_demand(hourly_demand)), "hourly-demand")
    known = F.col("pickup_date") < F.to_date(F.lit(cutoff))
    design = feat.OneHotDesign(feat.HOURLY_DEMAND_FEATURES, ())
    fit = reg.fit_least_squares(features.filter(known).dropna(), design, "trips")
    forecast = features.filter(~known).select(
        "borough", "pickup_date", "pickup_hour", "trips", F.col("day_7").alias("naive"),
        F.greatest(F.lit(0.0), fit.predict(design.columns())).alias("prediction"))
    errors = forecast.groupBy("borough").agg(
        *(F.avg(F.abs(F.col("trips") - F.col(c))).alias(f"{name}_mae") for name, c in (("model", "prediction"), ("naive", "naive"))))
    return forecast, errors

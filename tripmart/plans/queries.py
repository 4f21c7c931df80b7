"""Ready-to-run queries over a folder of delivered tables.

Each function takes a Spark session and the folder holding
``yellow_tripdata``, ``green_tripdata``, ``file_deliveries`` and
``taxi_zones`` (one Parquet file or folder each) and returns the query's
result as a lazy DataFrame, with the operator's default parameters.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.models import features as _feat
from tripmart.operators import analyses, facts, reports
from tripmart.operators import redeliveries as _redeliveries
from tripmart.plans import model_jobs as _jobs
from tripmart.operators.quality import trip_metrics as _trip_metrics
from tripmart.plans.layers import Warehouse, read_table, stored
from tripmart.session import new_output_dir
from tripmart.sources import deliveries as _deliveries
from tripmart.sources.raw import ingest_raw as _ingest_raw


# ------------------------------------------------------------------ sources


def check_source_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries whose header lacks an expected column, one row per missing column."""
    return _deliveries.check_source_schema(read_table(spark, tables_dir, "file_deliveries"))


def delivery_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery as current, superseded or refused, with its row count."""
    w = Warehouse(spark, tables_dir)
    return _deliveries.delivery_audit(w.deliveries, w.trips("yellow"), w.trips("green"))


def delivery_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from each file's month end to its first and its current delivery."""
    return _deliveries.delivery_latency(read_table(spark, tables_dir, "file_deliveries"))


def profile_source_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, header length and each column's physical type per delivery."""
    w = Warehouse(spark, tables_dir)
    return _deliveries.profile_source_files(w.deliveries, w.trips("yellow"), w.trips("green"))


def ingest_raw(spark: SparkSession, tables_dir: str, fleet: str = "yellow") -> DataFrame:
    """Every delivered row of one fleet as a raw table row."""
    return _ingest_raw(Warehouse(spark, tables_dir).trips(fleet), fleet)


# ------------------------------------------------------------------ staging and quality


def stg_yellow_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw yellow rows in the staged trip schema."""
    return Warehouse(spark, tables_dir).stg_yellow


def stg_green_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current raw green rows in the staged trip schema."""
    return Warehouse(spark, tables_dir).stg_green


def union_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both fleets' staged trips stacked, duplicates kept."""
    return Warehouse(spark, tables_dir).staged


def trip_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged trips with duration, tip percent and the central-district flag."""
    return _trip_metrics(Warehouse(spark, tables_dir).staged)


def quality_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every staged trip with its six rule flags and their conjunction."""
    return Warehouse(spark, tables_dir).flagged


def rejected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every invalid trip with the ordered list of rules it failed."""
    return stored(Warehouse(spark, tables_dir).rejected, "rejected-trips")


# ------------------------------------------------------------------ star schema


def trip_surrogate_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flagged trip with its surrogate key."""
    return facts.trip_surrogate_key(Warehouse(spark, tables_dir).flagged)


def dedupe_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One valid row per trip key, the highest tip (null first) winning."""
    w = Warehouse(spark, tables_dir)
    return facts.dedupe_trips(facts.trip_surrogate_key(w.flagged.filter("is_valid_trip")))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean trips that each redelivered file added, removed and re-tipped."""
    w = Warehouse(spark, tables_dir)
    return _redeliveries.redelivery_changes(w.deliveries, w.trips("yellow"), w.trips("green"))


def corrected_duplicate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip keys with several valid rows and the kept row's tip."""
    return facts.corrected_duplicate_trips(Warehouse(spark, tables_dir).flagged)


def dim_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone dimension."""
    return Warehouse(spark, tables_dir).dim_zone


def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2025 calendar dimension."""
    return Warehouse(spark, tables_dir).dim_date


def agg_daily_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trip measures per fleet and pickup zone."""
    return Warehouse(spark, tables_dir).daily_zone


def agg_hourly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly trip counts, mean fare and tip percent per fleet and pickup zone."""
    return Warehouse(spark, tables_dir).hourly_demand


def dq_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total, clean and rejected rows and rejection rate per fleet and month."""
    return Warehouse(spark, tables_dir).dq_summary


def dq_rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per fleet and failed rule."""
    return Warehouse(spark, tables_dir).dq_reasons


# ------------------------------------------------------------------ checks


# ------------------------------------------------------------------ analyses


def fare_anomaly_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips more than three deviations from their fleet's mean fare per mile."""
    return analyses.fare_anomaly_zscore(Warehouse(spark, tables_dir).fact)


def fare_anomaly_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare-per-mile outliers per pickup zone and month, with each zone's share of them."""
    w = Warehouse(spark, tables_dir)
    return analyses.fare_anomaly_by_zone(w.fact, w.zones)


def same_route_fare_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year's fare rise per fleet on unchanged routes, with and without the central-district fee."""
    return analyses.same_route_fare_index(Warehouse(spark, tables_dir).fact)


def rolling_7day_demand_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily trips per borough with the seven-observed-day mean."""
    w = Warehouse(spark, tables_dir)
    return analyses.rolling_7day_demand_by_borough(w.fact, w.zones)


def tipping_patterns_by_hour_dow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Card-trip tip percent per fleet, weekday and hour against the fleet benchmark."""
    w = Warehouse(spark, tables_dir)
    return analyses.tipping_patterns_by_hour_dow(w.fact, w.calendar)


def zone_revenue_mom_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly revenue per zone with growth over its previous observed month."""
    return analyses.zone_revenue_mom_growth(Warehouse(spark, tables_dir).daily_zone)


# ------------------------------------------------------------------ reports


def dq_annual_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dq_annual_rates(Warehouse(spark, tables_dir).dq_summary)


def dq_reason_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.dq_reason_ranking(Warehouse(spark, tables_dir).dq_reasons)


def monthly_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_market(Warehouse(spark, tables_dir).daily_zone)


def fleet_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fleet_market_share(reports.monthly_market(Warehouse(spark, tables_dir).daily_zone))


def demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_heatmap(Warehouse(spark, tables_dir).hourly_demand)


def demand_peak_trough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.demand_peak_trough(reports.demand_heatmap(Warehouse(spark, tables_dir).hourly_demand))


def borough_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.borough_market(Warehouse(spark, tables_dir).daily_zone)


def fare_cbd_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.fare_cbd_trend(reports.monthly_market(Warehouse(spark, tables_dir).daily_zone))


def payment_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.payment_mix(Warehouse(spark, tables_dir).fact)


def tip_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    return reports.tip_cube(w.fact, w.zones)


def tip_by_fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_by_fleet(tip_cube(spark, tables_dir))


def tip_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_by_hour(tip_cube(spark, tables_dir))


def tip_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_by_weekday(tip_cube(spark, tables_dir))


def tip_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_by_month(tip_cube(spark, tables_dir))


def tip_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.tip_by_borough(tip_cube(spark, tables_dir))


def zero_tip_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = Warehouse(spark, tables_dir)
    by_borough = reports.tip_by_borough(reports.tip_cube(w.fact, w.zones))
    return reports.zero_tip_by_borough(w.fact, w.zones, by_borough)




# ------------------------------------------------------------------ models



def trip_feature_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.03) -> DataFrame:
    """A stable 3% sample of fact trips with boroughs, month and weekday."""
    w = Warehouse(spark, tables_dir)
    return _feat.trip_feature_sample(w.fact, w.zones, fraction)


def fare_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare model rows over every fact trip."""
    w = Warehouse(spark, tables_dir)
    return _jobs.fare_rows(w.fact, w.zones)


def tip_training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip model rows over every card fact trip."""
    w = Warehouse(spark, tables_dir)
    return _jobs.tip_rows(w.fact, w.zones)


def time_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare model rows labelled train or test at 2025-11-01."""
    return _feat.time_split(fare_training_set(spark, tables_dir)).select("trip_id", "pickup_date", "split")


def _fare_split(spark: SparkSession, tables_dir: str, label: str = "fare_amount"):
    rows = fare_training_set(spark, tables_dir) if label == "fare_amount" else tip_training_set(spark, tables_dir)
    numeric = _feat.FARE_NUMERIC if label == "fare_amount" else _feat.TIP_NUMERIC
    return _jobs.split_design(rows, numeric)


def one_hot_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fare design in long form: one row per trip and feature."""
    rows = _feat.time_split(fare_training_set(spark, tables_dir))
    design = _feat.OneHotDesign.fit(rows.filter("split = 'train'"), _feat.FARE_NUMERIC, _feat.FARE_CATEGORICAL)
    return design.long_form(rows)


def daily_demand_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips per day of 2025, failing on a gap."""
    return _feat.daily_demand_series(Warehouse(spark, tables_dir).daily_zone)


def demand_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag and trailing-mean features of the yellow daily series."""
    return _feat.demand_features(daily_demand_series(spark, tables_dir))


def seasonal_naive_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-weekday-last-week forecast for November and December."""
    return _jobs.seasonal_naive_forecast(demand_features(spark, tables_dir))


def demand_gbt_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted one-day-ahead forecast beside the naive one."""
    return _jobs.demand_gbt_forecast(demand_features(spark, tables_dir)).daily


def hourly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yellow trips per pickup borough and hour, forecast one day ahead for November and December.

    The mean absolute errors per borough are stored beside the forecast.
    """
    forecast, errors = _jobs.hourly_demand_forecast(Warehouse(spark, tables_dir).hourly_demand)
    out = new_output_dir(spark, "hourly-forecast")
    errors.write.parquet(f"{out}/errors")
    return forecast


def fare_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare scorecard: mean, linear and boosted trees.

    The importances and residual anomalies of the boosted trees are stored beside it.
    """
    w = Warehouse(spark, tables_dir)
    run = _jobs.fare_model_job(w.fact, w.zones)
    return _jobs.store_results(new_output_dir(spark, "fare-model"), scorecard=run.metrics, importances=run.importances,
                               anomalies=run.anomalies)


def tip_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip-percent scorecard: mean, linear and boosted trees, with the importances stored beside it."""
    w = Warehouse(spark, tables_dir)
    run = _jobs.tip_model_job(w.fact, w.zones)
    return _jobs.store_results(new_output_dir(spark, "tip-model"), scorecard=run.metrics, importances=run.importances)


def demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily yellow demand scorecard: seasonal naive and boosted trees.

    The daily forecasts, with the gain over the naive one, are stored beside it.
    """
    run = _jobs.demand_gbt_forecast(demand_features(spark, tables_dir))
    return _jobs.store_results(new_output_dir(spark, "demand-model"), scorecard=run.metrics, forecast=run.daily,
                               importances=run.importances)


# ------------------------------------------------------------------ jobs


def load_month_raw(spark: SparkSession, tables_dir: str, fleet: str = "both", month: str | None = None) -> DataFrame:
    """Load every delivered file of the fleet(s) into a new raw table; rows per file."""
    from tripmart.sources.raw import load_month_raw as _load

    w = Warehouse(spark, tables_dir)
    root = new_output_dir(spark, "raw")
    fleets = ("yellow", "green") if fleet == "both" else (fleet,)
    out = None
    for f in fleets:
        part = _load(spark, w.trips(f), w.deliveries, root, f, month)
        out = part if out is None else out.unionByName(part)
    return out


def reload_source_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all files, then reload the most recently delivered accepted file twice.

    The second reload shows the load is idempotent: the same row count.
    """
    from tripmart.sources.raw import load_month_raw as _load
    from tripmart.sources.raw import reload_source_file as _reload

    w = Warehouse(spark, tables_dir)
    root = new_output_dir(spark, "raw")
    latest = (
        _deliveries.with_header_check(w.deliveries)
        .filter("accepted")
        .orderBy(F.col("delivered_at").desc(), F.col("delivery_id").desc())
        .select("delivery_id", "fleet")
        .first()
    )
    fleet = latest["fleet"]
    _load(spark, w.trips(fleet), w.deliveries, root, fleet).collect()
    _reload(spark, w.trips(fleet), w.deliveries, root, latest["delivery_id"]).collect()
    return _reload(spark, w.trips(fleet), w.deliveries, root, latest["delivery_id"])


# ------------------------------------------------------------------ streams

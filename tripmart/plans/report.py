"""The economics report: every market, demand, payment and tipping table in one run.

The marts and the tip cube are stored once and every report table but two is
derived from them; the payment mix and the zero tips read the fact table.  The
result is one long table: ``report`` names the table, ``item`` holds the row's
key columns as JSON, and each numeric column becomes a ``metric``/``value``
pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.operators import reports as R
from tripmart.plans.layers import stored


def _long(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    metrics = [c for c, t in df.dtypes if c not in keys and t not in ("string", "date", "boolean")]
    flags = [c for c, t in df.dtypes if c not in keys and t == "boolean"]
    items = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics]
    items += [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in flags]
    item = F.to_json(F.struct(*[F.col(k).cast("string").alias(k) for k in keys])) if keys else F.lit("{}")
    return df.select(F.lit(name).alias("report"), item.alias("item"), F.explode(F.array(*items)).alias("m")).select(
        "report", "item", "m.metric", "m.value"
    )


def economics_report(fact: DataFrame, zones: DataFrame, daily: DataFrame, hourly: DataFrame,
                     dq: DataFrame, reasons: DataFrame) -> DataFrame:
    """All report tables as one long DataFrame."""
    daily, hourly, dq, reasons = (stored(d, "mart") for d in (daily, hourly, dq, reasons))
    cube = stored(R.tip_cube(fact, zones), "tip-cube")
    monthly = R.monthly_market(daily)
    heat = R.demand_heatmap(hourly)
    by_borough = R.tip_by_borough(cube)
    parts = [
        _long("dq_annual_rates", R.dq_annual_rates(dq), ["taxi_type"]),
        _long("dq_reason_ranking", R.dq_reason_ranking(reasons), ["rejection_reason"]),
        _long("monthly_market", monthly, ["month", "taxi_type"]),
        _long("fleet_market_share", R.fleet_market_share(monthly), ["taxi_type"]),
        _long("demand_heatmap", heat, ["day_of_week", "pickup_hour"]),
        _long("demand_peak_trough", R.demand_peak_trough(heat), ["kind"]),
        _long("borough_market", R.borough_market(daily), ["taxi_type", "borough"]),
        _long("fare_cbd_trend", R.fare_cbd_trend(monthly), ["month"]),
        _long("payment_mix", R.payment_mix(fact), ["payment_label", "taxi_type"]),
        _long("tip_by_fleet", R.tip_by_fleet(cube), ["taxi_type"]),
        _long("tip_by_hour", R.tip_by_hour(cube), ["pickup_hour", "taxi_type"]),
        _long("tip_by_weekday", R.tip_by_weekday(cube), ["day_of_week", "taxi_type"]),
        _long("tip_by_month", R.tip_by_month(cube), ["month", "taxi_type"]),
        _long("tip_by_borough", by_borough, ["borough"]),
        _long("zero_tip_by_borough", R.zero_tip_by_borough(fact, zones, by_borough), ["borough"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

"""Jobs read their input once, in code that the JVM compiles, and leave no shuffle files behind.

The rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import time
from decimal import Decimal

from pyspark.sql import functions as F

from tripmart.functions import money, nan_to_null
from tripmart.llm.components import _step, connected_components
from tripmart.models.features import daily_demand_series
from tripmart.operators.facts import dedupe_trips
from tripmart.plans.layers import Warehouse
from tripmart.schemas import FACT_COLUMNS
from tripmart.session import WorkTables, free_shuffles


def test_duplicates_are_found_with_one_sort(spark):
    names = dict.fromkeys([*FACT_COLUMNS, "rate_code_id", "store_and_fwd_flag", "trip_type", "ehail_fee"])
    trips = spark.range(9).select(*[F.col("id").cast("string").alias(c) for c in names])
    plan = dedupe_trips(trips)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [") == 1 and plan.count("Exchange ") == 1


def test_wide_trip_rows_run_as_compiled_code(spark):
    Warehouse(spark, "unused")
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
    row = spark.sql("select double('NaN') a, 1.5D b, double(null) c").select(*[nan_to_null(c).alias(c) for c in "abc"])
    assert tuple(row.first()) == (None, 1.5, None)


def test_the_daily_series_is_computed_once(spark):
    mart = spark.createDataFrame([("yellow", dt.date(2025, 1, d), d) for d in (1, 2, 2, 3)], "taxi_type string, pickup_date date, trip_count bigint")
    series = daily_demand_series(mart)
    assert "Aggregate" not in series._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, series.collect())) == [(dt.date(2025, 1, 1), 1), (dt.date(2025, 1, 2), 4), (dt.date(2025, 1, 3), 3)]


def test_shuffle_files_of_ended_queries_go(spark):
    def files() -> set[str]:
        manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {f for f in manager.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}

    before = files()
    spark.range(1000).repartition(7).write.format("noop").mode("overwrite").save()
    left = files() - before
    assert left
    free_shuffles(spark)
    for _ in range(100):
        if not left & files():
            return
        time.sleep(0.1)
    raise AssertionError("shuffle files are still there")


def test_whole_cents_become_money_without_their_text(spark):
    values = [0.0, -0.0, 1.005, 2.675, -2.675, 0.1 + 0.2, 12.35, -7.5, 99999999.99, 1e-9, 33.335, float("nan"), None]
    values += [k / 100 for k in range(-300, 3000, 7)] + [k / 1000 for k in range(-300, 3000, 7)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    got = rows.select(money("v").alias("m"), nan_to_null("v").cast("decimal(10,2)").alias("want"))
    assert got.schema["m"].dataType.simpleString() == "decimal(10,2)"
    assert all(r["m"] == r["want"] for r in got.collect())
    assert rows.select(money("v")).collect()[6][0] == Decimal("12.35")
    assert "CASE WHEN" in got._jdf.queryExecution().analyzed().toString()


def test_a_task_sorts_a_partition_of_bounded_size(spark):
    Warehouse(spark, "unused")
    rows = spark.range(1_000_000).select(F.md5(F.col("id").cast("string")).alias("k"))
    plan = rows.repartition("k")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(k" in plan and int(plan.split("hashpartitioning(k")[1].split(", ")[1].split(")")[0]) >= 1000


def test_only_own_tables_are_removed(spark, tmp_path):
    tables = WorkTables(spark)
    own = tables.store("numbers", lambda: spark.range(3), lambda: spark.range(2))
    spark.range(4).write.parquet(f"{tmp_path}/other")
    other = spark.read.parquet(f"{tmp_path}/other")
    assert own.count() == 5
    tables.remove(other)
    assert other.count() == 4
    folder = own.inputFiles()[0].rsplit("/", 1)[0]
    tables.remove(own)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def test_a_dense_group_soon_has_an_edge_for_each_node(spark):
    edges = spark.range(40).withColumnRenamed("id", "b").join(spark.range(40).withColumnRenamed("id", "a"), F.expr("a > b"))
    assert _step(edges).count() < 40
    assert {tuple(r) for r in connected_components(edges.union(edges)).collect()} == {(n, 0) for n in range(40)}

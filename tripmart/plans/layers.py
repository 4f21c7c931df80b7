"""Lazily derived warehouse layers over a folder of delivered tables.

``Warehouse`` reads ``yellow_tripdata``, ``green_tripdata``, ``file_deliveries``
and ``taxi_zones`` from one folder and exposes every layer (raw, staged,
flagged, fact, dimensions, marts) as a lazy DataFrame.  Nothing is computed
until an action runs, so a query that needs only the fact table plans only
that lineage, and Catalyst prunes the columns it does not use all the way
down to the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.functions import bounded_broadcast
from tripmart.operators.dims import dim_date, dim_zone
from tripmart.operators.facts import fact_trips
from tripmart.operators.marts import agg_daily_zone, agg_hourly_demand, dq_rejection_reasons, dq_summary
from tripmart.operators.quality import quality_flags, rejected_trips, trip_metrics
from tripmart.operators.staging import stg_green_trips, stg_yellow_trips, union_trips
from tripmart.session import new_output_dir
from tripmart.sources.raw import current_raw_rows

_FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
TRIP_TABLES = {"yellow": "yellow_tripdata", "green": "green_tripdata"}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One delivered table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session's parallelism.

    A Parquet file splits only at row-group boundaries, so one large file with
    a single row group is read, staged and hashed by one task.  Below the
    session's default parallelism the rows are redistributed round-robin (one
    cheap shuffle of the raw rows); a scan of many files is left as it is.
    Filters on the scan still push down below the redistribution.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table under the shared folder and read back.

    Used where one query reads the same intermediate several times.  Unlike a
    cached table it outlives lost executors, is read by column, and fills no
    executor's memory or disk after the query.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


class Warehouse:
    """The warehouse layers derived from one folder of delivered tables."""

    def __init__(self, spark: SparkSession, tables_dir: str, calendar: tuple[str, str] = ("2025-01-01", "2025-12-31")):
        self.spark = spark
        self.tables_dir = tables_dir
        self.calendar_range = calendar
        # The JVM interprets methods of over 8000 bytes instead of compiling them.  Where the code
        # of a whole stage of wide trip rows is longer, Spark then uses shorter methods.
        spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
        # A task sorts one shuffle partition.  From many small ones Spark puts together partitions of
        # the advised size; from few it can't, and a task's memory would grow with the trips.
        if spark.conf.get(_FIRST_PARTITIONS, None) is None:
            spark.conf.set(_FIRST_PARTITIONS, str(max(1000, int(spark.conf.get("spark.sql.shuffle.partitions")))))

    # -- inputs
    def trips(self, fleet: str) -> DataFrame:
        return spread(read_table(self.spark, self.tables_dir, TRIP_TABLES[fleet]))

    @cached_property
    def deliveries(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "file_deliveries")

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "taxi_zones")

    # -- raw and staging
    def raw(self, fleet: str, month: str | None = None) -> DataFrame:
        """Current raw rows of a fleet, as a full load of the delivered files leaves them."""
        return current_raw_rows(self.trips(fleet), self.deliveries, fleet, month)

    @cached_property
    def stg_yellow(self) -> DataFrame:
        return stg_yellow_trips(self.raw("yellow"))

    @cached_property
    def stg_green(self) -> DataFrame:
        return stg_green_trips(self.raw("green"))

    @cached_property
    def staged(self) -> DataFrame:
        return union_trips(self.stg_yellow, self.stg_green)

    @cached_property
    def metrics(self) -> DataFrame:
        return trip_metrics(self.staged)

    @cached_property
    def flagged(self) -> DataFrame:
        return quality_flags(self.metrics)

    @cached_property
    def rejected(self) -> DataFrame:
        return rejected_trips(self.flagged)

    # -- star schema
    @cached_property
    def fact(self) -> DataFrame:
        return fact_trips(self.flagged)

    @cached_property
    def dim_zone(self) -> DataFrame:
        return dim_zone(self.zone_lookup)

    @cached_property
    def zones(self) -> DataFrame:
        """The zone dimension marked for broadcast after a size check."""
        return bounded_broadcast(self.dim_zone)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(self.spark, *self.calendar_range)

    @cached_property
    def calendar(self) -> DataFrame:
        """The calendar marked for broadcast; its size is the number of days in range."""
        return F.broadcast(self.dim_date)

    # -- marts
    @cached_property
    def daily_zone(self) -> DataFrame:
        return agg_daily_zone(self.fact, self.zones)

    @cached_property
    def hourly_demand(self) -> DataFrame:
        return agg_hourly_demand(self.fact, self.zones)

    @cached_property
    def dq_summary(self) -> DataFrame:
        return dq_summary(self.flagged)

    @cached_property
    def dq_reasons(self) -> DataFrame:
        return dq_rejection_reasons(self.rejected)

"""Session settings and shared working folders."""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    When a local session names none, a fresh local folder is created and set as
    the checkpoint folder.  On a cluster that is an error, as executors could not
    read each other's files there.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="tripmart-")
        sc.setCheckpointDir(path)
        path = sc.getCheckpointDir() or path
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one job's output under the shared folder."""
    return f"{shared_dir(spark)}/tripmart/{name}-{uuid.uuid4().hex[:12]}"


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of ended queries that nothing refers to any more.

    Spark does so once the driver's JVM collects garbage.  During a long chain of
    jobs that may come only after the executors' disks have filled up.
    """
    for _ in range(2):  # the JVM learns only after the first round what Python has let go
        gc.collect()
        spark.sparkContext._jvm.System.gc()


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, stored in the shared folder and cut off from the plan that made them."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


class WorkTables:
    """Tables that one job stores between its steps and removes once no step reads them any more."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[int, tuple[DataFrame, str]] = {}

    def store(self, name: str, *parts: Callable[[], DataFrame], compression: str = "snappy") -> DataFrame:
        """The rows of all parts as one table; the shuffle files of each of several parts go before the next."""
        path = new_output_dir(self._spark, name)
        for part in parts:
            part().write.mode("append").option("compression", compression).parquet(path)
            if len(parts) > 1:
                free_shuffles(self._spark)
        table = self._spark.read.parquet(path)
        self._folders[id(table)] = table, path
        return table

    def remove(self, table: DataFrame) -> None:
        """Delete a table that ``store`` wrote; others stay."""
        own = self._folders.pop(id(table), None)
        if own is not None:
            path = self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(own[1])
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

"""The zone lookup seed: a quoted CSV with a header row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ZONE_SEED_SCHEMA = "locationid int, borough string, zone string, service_zone string"


def load_zone_seed(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read the zone CSV with lower-cased headers and an int id.

    Text stays as written: ``N/A`` is the text N/A, a quoted empty field is an
    empty string, and only an unquoted empty field is null.
    """
    return (
        spark.read.schema(ZONE_SEED_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .csv(csv_path)
    )

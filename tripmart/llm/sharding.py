"""Deal documents into shards of nearly equal size, equal texts together.

Longest-processing-time scheduling: groups of documents that must stay together
are taken from the largest to the smallest, and each goes to the shard that has
the least so far, which a heap names.  Only how often each group size occurs
passes through that heap: n different sizes need at least n * n / 2 bytes of text,
so 100 TB have at most 14 million, and in practice far fewer.  Spark does the
rest: it sizes the groups, numbers those of one size, and numbers each shard's
documents.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmart.session import new_output_dir

SHARDS = 8


def longest_first(sizes: list[int], counts: list[int], shards: int) -> list[list[int]]:
    """How many groups of each size every shard gets.

    ``sizes`` come in descending order, each with its number of groups.  Many
    groups of one size are dealt together up to a level that the heap would also
    fill; the heap places the others one by one.
    """
    loads = [(0, k) for k in range(shards)]
    dealt = []
    for size, count in zip(sizes, counts):
        got = [0] * shards
        if count > 2 * shards:
            low, high = loads[0][0], loads[0][0] + (count // shards + 1) * size
            for load, _ in loads:
                high = max(high, load)
            while low < high:  # the highest level below which there are at most ``count`` groups
                level = (low + high + 1) // 2
                if sum(max(0, -(-(level - load) // size)) for load, _ in loads) <= count:
                    low = level
                else:
                    high = level - 1
            for load, k in loads:
                got[k] = max(0, -(-(low - load) // size))
            loads = [(load + got[k] * size, k) for load, k in loads]
            heapq.heapify(loads)
        for _ in range(count - sum(got)):
            load, k = loads[0]
            heapq.heapreplace(loads, (load + size, k))
            got[k] += 1
        dealt.append(got)
    return dealt


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows as a table, each with the ``part`` that wrote it."""
    path = new_output_dir(rows.sparkSession, name)
    rows.withColumn("part", F.spark_partition_id()).write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def numbered(stored: DataFrame, by: str, order: str, name: str) -> DataFrame:
    """Number the rows of each value of ``by`` from 0 without gaps.

    Rows are numbered within their part, after those of earlier parts, so a value
    that most rows share still spreads over as many tasks as there are parts.
    """
    counts = stored.groupBy(by, "part").agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(by).orderBy("part")) - F.col("_rows")
    within = F.row_number().over(Window.partitionBy(by, "part").orderBy(order)) - 1
    return (stored.withColumn("_within", within).join(counts.select(by, "part", earlier.alias("_earlier")), [by, "part"])
            .withColumn(name, F.col("_earlier") + F.col("_within")).drop("_within", "_earlier"))


def shard_documents(documents: DataFrame, shards: int = SHARDS, together: Column | None = None) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every document.

    ``size`` is the text's length in UTF-8 bytes plus one, ``text_crc32`` its
    unsigned checksum, ``slot`` the place in the shard, from 0 without gaps.
    Documents whose ``together`` is equal, by default the text, are in one shard;
    a null counts as the empty string, like a null text.  A group larger than an
    even share fills a shard of its own, and the others stay even.  Repeated rows
    each have a slot.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    key = text if together is None else F.coalesce(together.cast("string"), F.lit(""))
    rows = _stored(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(key)).alias("key")), "sized")
    groups = _stored(rows.groupBy("key").agg(F.sum("size").alias("total")), "groups")
    sizes = groups.groupBy("total").agg(F.count("*").alias("groups")).orderBy(F.desc("total")).toArrow()
    dealt = longest_first(sizes["total"].to_pylist(), sizes["groups"].to_pylist(), shards)
    limits = spark.createDataFrame(pa.table({"total": sizes["total"].cast(pa.int64()), "dealt": pa.array(dealt, pa.list_(pa.int64()))}))
    # A group's number among those of its size tells its shard: the first ones go to shard 0, and so on.
    start = F.struct(F.col("number").alias("left"), F.lit(0).alias("shard"))
    walk = lambda at, n: F.when(at["left"] >= 0, F.struct(
        (at["left"] - n).alias("left"), (at["shard"] + (at["left"] >= n).cast("int")).alias("shard"))).otherwise(at)
    placed = numbered(groups, "total", "key", "number").join(limits, "total").select(
        "key", F.aggregate("dealt", start, walk, lambda at: at["shard"]).alias("shard"))
    sharded = _stored(rows.drop("part").join(placed, "key").drop("key"), "sharded")
    return numbered(sharded, "shard", "doc_id", "slot").select("doc_id", "size", "text_crc32", "shard", "slot")

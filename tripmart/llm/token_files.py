"""Token ids of a corpus as ORC files that can be read in parts.

ORC stores integers in run-length encoded stripes.  Every stripe has a row index
and a Bloom filter on the document ids, so a reader looking for some documents
skips the others by the metadata alone, and large files are read by many tasks,
each taking its own stripes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tokens import tokenized

STRIPE_BYTES = 16 << 20
INDEX_ROWS = 1000


def write_token_files(documents: DataFrame, tokenizer: str, path: str, end_id: int,
                      stripe_bytes: int = STRIPE_BYTES, index_rows: int = INDEX_ROWS) -> None:
    """Tokenize the documents and write them to the new folder ``path`` in ascending ``doc_id`` order.

    ``tokenizer`` is the tokenizer's JSON definition.  Columns: ``doc_id``,
    ``first`` (ids before the document in its file) and ``ids``, closed by
    ``end_id``.  A null text is only the end id; null document ids come first;
    rows that share an id are ordered by their text.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    key = documents.select("doc_id").schema[0].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch, ids, offsets in tokenized(batches, shared.value, end_id):
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(before + offsets[:-1]), lists], ["doc_id", "first", "ids"])
            before += int(offsets[-1])

    (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"doc_id {key}, first long, ids array<int>")
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.stripe.size", stripe_bytes)
     .option("orc.row.index.stride", index_rows).option("orc.create.index", "true").orc(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: Sequence | None = None) -> DataFrame:
    """``doc_id``, ``first`` and ``ids`` of all documents, or of those named, whose stripes alone are read."""
    tokens = spark.read.orc(path)
    return tokens if doc_ids is None else tokens.filter(F.col("doc_id").isin(*doc_ids))


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the whole corpus: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum is that of
    the ids as little-endian unsigned 32-bit integers.
    """
    tokens = read_tokens(spark, path).withColumn("file", F.input_file_name())
    key = tokens.select("doc_id").schema[0].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ids, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            checks = [zlib.crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "file", "first")), pa.array(np.diff(at).astype(np.int64)),
                 pa.array(checks, pa.int64())], ["doc_id", "file", "first", "n_tokens", "ids_crc32"])

    measured = tokens.select("doc_id", "file", "first", "ids").mapInArrow(
        measure, f"doc_id {key}, file string, first long, n_tokens long, ids_crc32 long")
    sizes = tokens.groupBy("file").agg(F.min("doc_id").alias("least"), F.sum(F.size("ids")).alias("size"))
    before = Window.orderBy(F.col("least").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("file", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    return measured.join(bases, "file").select(
        "doc_id", (F.col("base") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")

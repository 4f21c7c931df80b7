"""Pack tokenized documents into training sequences of a fixed length.

Each partition is read once and keeps a fixed number of open windows, so memory
does not grow with the data.  A piece goes to the window it fills best.  When it
fits in none, the fullest window is filled up with its beginning and emitted.
The windows still open at the end of each partition are merged with those of
other partitions, which leaves one short sequence per ``MERGED_PARTITIONS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.tokens import tokenized
from tripmart.session import new_output_dir

SEQUENCE_TOKENS = 1024
OPEN_WINDOWS = 16
MERGED_PARTITIONS = 256
_IDS = 33  # bits for the sequences of one partition


class OpenWindows:
    """At most ``limit`` partly filled sequences of ``length`` ids."""

    def __init__(self, length: int, limit: int) -> None:
        self.length, self.limit = length, limit
        self.windows: list[tuple[int, list[tuple]]] = []

    def add(self, document: tuple, ids: np.ndarray, before: int = 0) -> Iterator[list[tuple]]:
        """Place ids of a document, of which ``before`` came earlier; yields the sequences that became full.

        A sequence is a list of (document, start, ids).
        """
        start = len(ids) - len(ids) % self.length
        for k in range(0, start, self.length):
            yield [(document, before + k, ids[k:k + self.length])]
        while start < len(ids):
            size = len(ids) - start
            fits = [k for k, (used, _) in enumerate(self.windows) if used + size <= self.length]
            if fits:
                k = max(fits, key=lambda k: self.windows[k][0])
            elif len(self.windows) < self.limit:
                k = len(self.windows)
                self.windows.append((0, []))
            else:
                k = max(range(self.limit), key=lambda k: self.windows[k][0])
            used, pieces = self.windows[k]
            size = min(size, self.length - used)
            pieces.append((document, before + start, ids[start:start + size]))
            start += size
            self.windows[k] = used + size, pieces
            if used + size == self.length:
                yield self.windows.pop(k)[1]

    def rest(self) -> list[list[tuple]]:
        """What is left in the open windows."""
        return [pieces for _, pieces in self.windows]


def _rows(sequences: list[tuple[int | None, list[tuple]]], part: int, key: pa.DataType) -> pa.RecordBatch:
    """One row per piece; a sequence without a number is still open."""
    rows = []
    for number, pieces in sequences:
        offset = 0
        for (doc_id, tokens), start, ids in pieces:
            rows.append((doc_id, start, len(ids), tokens, number, offset, part, ids.astype("<u4").tobytes()))
            offset += len(ids)
    types = [key, *[pa.int64()] * 6, pa.binary()]
    columns = [pa.array(list(c), t) for c, t in zip(zip(*rows) if rows else [[]] * 8, types)]
    return pa.RecordBatch.from_arrays(
        columns, ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "part", "ids"])


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS,
                   open_windows: int = OPEN_WINDOWS) -> DataFrame:
    """Every piece of every document with its place in a training sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``,
    ``offset`` (in the sequence, without gaps) and ``ids`` (little-endian
    unsigned 32-bit).  ``tokenizer`` is the tokenizer's JSON definition.  A null
    or empty text is the end id alone.  Repeated rows are packed each for itself.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer)
    name = documents.select("doc_id").schema[0].dataType.simpleString()
    schema = (f"doc_id {name}, start long, length long, doc_tokens long, sequence_id long, offset long, "
              "part long, ids binary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = OpenWindows(length, open_windows)
        part, number, key = TaskContext.get().partitionId(), 0, pa.int64()
        for batch, ids, offsets in tokenized(batches, shared.value, end_id):
            key = batch.column("doc_id").type
            full = []
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), offsets[:-1], offsets[1:]):
                for sequence in windows.add((doc_id, int(b - a)), ids[a:b].copy()):
                    full.append(((part << _IDS) + number, sequence))
                    number += 1
            yield _rows(full, part, key)
        yield _rows([(None, pieces) for pieces in windows.rest()], part, key)

    def merge(group: tuple, table: pa.Table) -> pa.Table:
        windows, number, full = OpenWindows(length, 1), 0, []
        base = (1 << 62) + (group[0].as_py() << _IDS)
        rows = table.sort_by([("part", "ascending"), ("doc_id", "ascending"), ("start", "ascending"), ("ids", "ascending")])
        for row in rows.to_pylist():
            ids = np.frombuffer(row["ids"], "<u4")
            for sequence in windows.add((row["doc_id"], row["doc_tokens"]), ids, row["start"]):
                full.append((base + number, sequence))
                number += 1
        full += [(base + number, pieces) for pieces in windows.rest()]
        return pa.Table.from_batches([_rows(full, -1, table.schema.field("doc_id").type)])

    path = new_output_dir(spark, "packed")
    documents.select("doc_id", "text").mapInArrow(pack, schema).write.option("compression", "zstd").parquet(path)
    packed = spark.read.parquet(path)
    # The end of a partition goes to one task with those of MERGED_PARTITIONS - 1 others: a few MB.
    rest = (packed.filter("sequence_id is null").withColumn("merge", F.expr(f"part div {MERGED_PARTITIONS}"))
            .groupBy("merge").applyInArrow(merge, schema))
    return packed.filter("sequence_id is not null").union(rest).drop("part")

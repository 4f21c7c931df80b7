"""Remove long passages that occur more than once anywhere in the corpus.

A suffix array of every byte of a large corpus would not fit anywhere.  But two
equal passages of ``length`` bytes also hold the same anchor: the sequence of
``ANCHOR_BYTES`` with the smallest hash.  So only what surrounds anchors is
compared, and only where the same anchor occurs again.

Surroundings that are equal as a whole are counted by Spark.  The rest, where
repeated passages begin and end, is sorted by task: to a shallow depth by a
multikey sort over eight bytes at a time, and the groups with longer common
prefixes by blind tries.  The common prefixes of neighbours, to the right of the
anchor and to its left, tell exactly which passages are equal.  An anchor with
very many different surroundings is not gathered in one task; fingerprints of its
passages are counted instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.flat_text import RangeHash, flat_bytes, owners, text_slices
from tripmart.session import new_output_dir

PASSAGE_BYTES = 400
ANCHOR_BYTES = 128
#: Different surroundings of one anchor that are sorted together, at most about 3 MB.
SORTED_SURROUNDINGS = 4000
SORTED_BYTES = 16 << 20
#: Text in which anchors are searched at once; that takes over a hundred times its size.
ANCHOR_SLICE_BYTES = 1 << 20
_SHALLOW_WORDS = 4
_PLACE = np.uint64((1 << 24) - 1)


def anchors(flat: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of passages with the same anchor: first and last start, the anchor, and hashes of anchor and surroundings."""
    starts = np.arange(max(0, len(flat) - ANCHOR_BYTES + 1))
    hashed = RangeHash(flat)
    values = hashed(starts, starts + ANCHOR_BYTES)
    # The place breaks ties, so the leftmost of equal anchors is taken.
    keys = (values & ~_PLACE) | (starts.astype(np.uint64) & _PLACE)
    width = length - ANCHOR_BYTES + 1
    rows = -(-len(keys) // width) + 1
    table = np.full(rows * width, np.iinfo(np.uint64).max)
    table[:len(keys)] = keys
    table = table.reshape(rows, width)
    ahead = np.minimum.accumulate(table, 1).ravel()
    behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].ravel()
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    owner = owners(sizes)
    first = np.arange(len(owner)) - (np.cumsum(sizes) - sizes)[owner] + offsets[:-1][owner]
    least = np.minimum(behind[first], ahead[first + width - 1])
    anchor = first + ((least - first.astype(np.uint64)) & _PLACE).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])])[:len(anchor)])
    last = np.append(new[1:], len(anchor))[:len(new)] - 1
    return owner[new], first[new], first[last], anchor[new], values[anchor[new]], hashed(first[new], first[last] + length)


def common_prefix(a: bytes, b: bytes) -> int:
    """How many bytes two strings have in common at their beginning."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def _trie_order(texts: list[bytes], rows: list[int]) -> Iterator[int]:
    """Rows in the order of their texts, by a trie that stores only where texts part.

    Going down, a new text looks only at the bytes of the branches; one comparison
    with the text found there tells where it truly parts.
    """
    byte = lambda text, at: text[at] if at < len(text) else -1
    root: tuple | list = [rows[0]]  # a list is a leaf of equal texts, a tuple (depth, branches) a fork
    for row in rows[1:]:
        text, node = texts[row], root
        while isinstance(node, tuple):
            node = node[1].get(byte(text, node[0])) or next(iter(node[1].values()))
        other = texts[node[0]]
        depth = common_prefix(text, other)
        if depth == len(text) == len(other):
            node.append(row)
            continue
        above, node = None, root
        while isinstance(node, tuple) and node[0] < depth:
            above, node = node, node[1][byte(text, node[0])]
        if isinstance(node, tuple) and node[0] == depth:
            node[1][byte(text, depth)] = [row]
            continue
        fork = depth, {byte(text, depth): [row], byte(other, depth): node}
        if above:
            above[1][byte(text, above[0])] = fork
        else:
            root = fork
    waiting = [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, tuple):
            waiting += [node[1][k] for k in sorted(node[1], reverse=True)]
        else:
            yield from node


def deep_shallow_sort(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The order of the texts and how much each has in common with the one before it."""
    size = 8 * _SHALLOW_WORDS
    words = np.frombuffer(b"".join(t[:size].ljust(size, b"\0") for t in texts), ">u8").reshape(-1, _SHALLOW_WORDS)
    order = np.lexsort(words.T[::-1])
    tied = np.concatenate([[False], (words[order][1:] == words[order][:-1]).all(1), [False]])
    begins, ends = np.flatnonzero(~tied[:-1] & tied[1:]), np.flatnonzero(tied[:-1] & ~tied[1:]) + 1
    for a, b in zip(begins.tolist(), ends.tolist()):
        order[a:b] = list(_trie_order(texts, order[a:b].tolist()))
    rows = order.tolist()
    common = [0, *(common_prefix(texts[a], texts[b]) for a, b in zip(rows, rows[1:]))]
    return order, np.array(common, np.int64)


def repeated_passages(parts: list[bytes], at: np.ndarray, length: int) -> np.ndarray:
    """For each part, with its anchor at ``at``, which passages are repeated, by their distance before the anchor."""
    right, left = [p[a:] for p, a in zip(parts, at)], [p[:a][::-1] for p, a in zip(parts, at)]
    (right_order, right_common), (left_order, left_common) = deep_shallow_sort(right), deep_shallow_sort(left)
    after, before = (np.fromiter(map(len, x), np.int64, len(x)) for x in (right, left))
    found = np.zeros((len(parts), length - ANCHOR_BYTES + 2), bool)
    group, other = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
    for back in range(length - ANCHOR_BYTES + 1):
        valid = np.flatnonzero((before >= back) & (after >= length - back))
        group[right_order] = np.cumsum(right_common < length - back)
        other[left_order] = np.cumsum(left_common < back)
        keys = group[valid] * (len(parts) + 1) + other[valid]
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        found[valid[order[1:][same]], back] = found[valid[order[:-1][same]], back] = True
    return found


def _repeated_ranges(documents: DataFrame, length: int) -> DataFrame:
    """``row``, ``start`` and ``end`` of repeated bytes; ranges of a row may overlap."""
    spark = documents.sparkSession

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=ANCHOR_SLICE_BYTES):
            flat, offsets = flat_bytes(batch.column("text"))
            owner, first, last, anchor, value, whole = anchors(flat, offsets, length)
            row = batch.column("row").to_numpy()[owner]
            small = [(x - offsets[owner]).astype(np.int32) for x in (first, last, anchor)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row), *map(pa.array, small), pa.array(value.view(np.int64)), pa.array(whole.view(np.int64))],
                ["row", "first", "last", "at", "anchor", "whole"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            for row, text, runs in zip(*(batch.column(c).to_pylist() for c in ("row", "text", "runs"))):
                raw = text.encode()
                rows += [(row, r["anchor"], r["kinds"], r["first"], r["at"] - r["first"], raw[r["first"]:r["last"] + length])
                         for r in runs]
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()]
            columns = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "anchor", "kinds", "first", "at", "part"])

    def compare(table: pa.Table) -> pa.Table:
        first, at = table.column("first").to_numpy().astype(np.int64), table.column("at").to_numpy().astype(np.int64)
        found = repeated_passages(table.column("part").to_pylist(), at, length)
        edges = np.diff(found.astype(np.int8), axis=1, prepend=0)
        (part, least), (_, beyond) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        place = first[part] + at[part]
        return pa.table({"row": table.column("row").to_numpy()[part], "start": (place - beyond + 1).astype(np.int32),
                         "end": (place - least + length).astype(np.int32)})

    def fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_pylist()
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            owner = owners(sizes - length + 1)
            inside = np.arange(len(owner)) - (np.cumsum(sizes - length + 1) - (sizes - length + 1))[owner]
            places = (np.cumsum(sizes) - sizes)[owner] + inside
            hashes = RangeHash(np.frombuffer(b"".join(parts), np.uint8))(places, places + length)
            start = batch.column("first").to_numpy()[owner] + inside
            yield pa.RecordBatch.from_arrays(
                [pa.array(batch.column("row").to_numpy()[owner]), pa.array(start.astype(np.int32)),
                 pa.array(hashes.view(np.int64))], ["row", "start", "passage"])

    path = new_output_dir(spark, "anchors")
    documents.mapInArrow(find, "row long, first int, last int, at int, anchor long, whole long").write.option(
        "compression", "zstd").parquet(path)
    runs = spark.read.parquet(path)
    kinds = runs.groupBy("anchor", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("row", "first", "last", "at")).alias("one"))
    path = new_output_dir(spark, "surroundings")
    (kinds.join(kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).filter("all > 1"), "anchor")
     .drop("all").write.option("compression", "zstd").parquet(path))
    shared = spark.read.parquet(path)
    equal = (runs.join(shared.filter("n > 1").select("anchor", "whole"), ["anchor", "whole"])
             .select("row", F.col("first").alias("start"), (F.col("last") + length).alias("end")))

    wanted = (shared.filter("kinds > 1").select("one.*", "anchor", "kinds").groupBy("row")
              .agg(F.collect_list(F.struct("first", "last", "at", "anchor", "kinds")).alias("runs")))
    path = new_output_dir(spark, "parts")
    documents.join(wanted, "row").mapInArrow(
        cut, "row long, anchor long, kinds long, first int, at int, part binary").write.option(
        "compression", "zstd").parquet(path)
    parts = spark.read.parquet(path)
    bins = int(parts.agg(F.sum(F.octet_length("part"))).first()[0] or 0) // SORTED_BYTES + 1
    near = (parts.filter(F.col("kinds") <= SORTED_SURROUNDINGS)
            .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(bins)).alias("bin"))
            .applyInArrow(compare, "row long, start int, end int"))
    passages = parts.filter(F.col("kinds") > SORTED_SURROUNDINGS).mapInArrow(
        fingerprint, "row long, start int, passage long")
    again = passages.groupBy("passage").count().filter("count > 1").select("passage")
    far = passages.join(again, "passage").select("row", "start", (F.col("start") + length).alias("end"))
    return equal.union(near).union(far)


def remove_repeated(documents: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Each text without the bytes of any ``length``-byte passage that also begins elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``removed`` (array of start and end, in bytes
    of the original text, in order and apart) and ``kept`` (the other bytes, which
    may begin or end within a character).  All copies of a passage go, also within
    one text; passages are judged on the original texts and never cross from one to
    the next.  A null text is empty.  Each repeated row is a document of its own.
    """
    key = documents.select("doc_id").schema[0].dataType.simpleString()
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    ranges = (_repeated_ranges(texts.select("row", "text"), length).groupBy("row")
              .agg(F.collect_set(F.struct("start", "end")).alias("ranges")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            sizes, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
                raw, runs, rest, done = text.encode(), [], [], 0
                for r in sorted(ranges or (), key=lambda r: r["start"]):
                    if runs and r["start"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], r["end"])
                    else:
                        runs.append(r)
                for r in runs:
                    rest.append(raw[done:r["start"]])
                    done = r["end"]
                sizes.append(len(raw))
                removed.append(runs)
                kept.append(b"".join([*rest, raw[done:]]))
            spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, spans), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "removed", "kept"])

    return texts.join(ranges, "row", "left").select("doc_id", "text", "ranges").mapInArrow(
        remove, f"doc_id {key}, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")

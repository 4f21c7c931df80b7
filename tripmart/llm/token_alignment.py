"""Align two tokenizers: which of their tokens cover the same bytes, and how firmly they belong together.

Both tokenizers cut the same bytes.  Where both cut, a group of tokens ends; where the
ranges of two tokens overlap, they are linked.  A pair of ids counts as often as
documents link it, over the whole corpus, and a document is described by the counts of
its own links.

The counts come from an external count of spilled records.  Each block of texts writes
its records of pair and document as compressed runs, parted by the first tokenizer's
id and sorted by pair.  Runs of one part are merged through a heap, a bounded number at
a time, which adds up equal pairs.  As pairs of one first id follow each other, its
highest count is known at once.  The counts then go back over the runs, and what each
pair contributes is added to its documents.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.flat_text import text_slices
from tripmart.llm.tokens import WordTokenizer
from tripmart.session import new_output_dir

#: Parts of the pairs, by the first tokenizer's id.  One task merges a part; larger corpora can take more.
PARTS = 16
#: Texts whose pairs are counted together before they are spilled.
BLOCK_BYTES = 2 << 20
#: Runs merged at once.
FAN_IN = 64
_ID_BITS, _ROW_BITS = 22, 20
_CODEC = "zstd"
_ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
_CROSSING = re.compile("[A-Za-z][.,;:!?]|[^▁]▁")


class AlignedTokenizer(WordTokenizer):
    """A tokenizer whose tokens stand for bytes; a word that they do not spell has the id -1.

    ``encode`` gets words that begin with a space or with a punctuation mark.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], spelling: list[bytes]) -> None:
        def checked(words: list[str], add_special_tokens: bool) -> list[SimpleNamespace]:
            return [SimpleNamespace(ids=ids if b"".join(spelling[i] for i in ids) == word.encode() else [-1])
                    for word, ids in zip(words, encode(words))]

        self._tokenizer = SimpleNamespace(encode_batch_fast=checked)
        self.lengths = np.array([*map(len, spelling), 0])
        self._forget()


@lru_cache(maxsize=2)
def byte_level_tokenizer(definition: str) -> AlignedTokenizer:
    """A byte-level tokenizer of the ``tokenizers`` library, from its definition in JSON."""
    whole = WordTokenizer(definition)._tokenizer
    # Its alphabet shows visible Latin-1 characters as themselves and other bytes as the characters from 256 on.
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    alphabet = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
    spelling = [b""] * whole.get_vocab_size()
    for token, number in whole.get_vocab(with_added_tokens=False).items():
        spelling[number] = bytes(alphabet[c] for c in token)
    return AlignedTokenizer(lambda words: [e.ids for e in whole.encode_batch_fast(words, add_special_tokens=False)], spelling)


@lru_cache(maxsize=2)
def piece_tokenizer(model: bytes) -> AlignedTokenizer:
    """A ``sentencepiece`` tokenizer that puts a space before each text, from its model file's content."""
    from sentencepiece import SentencePieceProcessor

    whole = SentencePieceProcessor(model_proto=model)
    pieces = [whole.id_to_piece(number) for number in range(whole.get_piece_size())]
    if any(_CROSSING.search(piece) for piece in pieces):
        raise ValueError("the model has pieces that cross the borders of words")
    spelling = [bytes([int(piece[3:5], 16)]) if whole.is_byte(number) else
                b"" if whole.is_control(number) or whole.is_unknown(number) else piece.replace("▁", " ").encode()
                for number, piece in enumerate(pieces)]

    def encode(words: list[str]) -> list[list[int]]:
        # The model adds a space.  Before a mark there is none: a line feed, always a piece of its own, takes it.
        found = whole.encode([word[1:] if word[0] == " " else "\n" + word for word in words], num_threads=1)
        return [ids if word[0] == " " else ids[2:] for word, ids in zip(words, found)]

    return AlignedTokenizer(encode, spelling)


@lru_cache(maxsize=2)
def _numerals(count: int) -> pa.Array:
    """Each number followed by a comma, then each followed by a bar, then by a semicolon."""
    return pa.array([f"{n}{mark}" for mark in ",|;" for n in range(count)], pa.large_string())


def _packed(*columns: np.ndarray) -> bytes:
    data = b"".join([np.int64(len(columns[0])).tobytes(), *(column.tobytes() for column in columns)])
    return np.int64(len(data)).tobytes() + pa.Codec(_CODEC).compress(data, asbytes=True)


def _unpacked(data: bytes, *types: str) -> list[np.ndarray]:
    raw = pa.Codec(_CODEC).decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)
    count, at, columns = int.from_bytes(raw[:8], "little"), 8, []
    for kind in types:
        columns.append(np.frombuffer(raw, kind, count, at))
        at += columns[-1].nbytes
    return columns


class Alignment:
    """The tokens of several texts under two tokenizers.

    Each text gets a space in front.  A text that is null or empty, or that either
    tokenizer does not spell exactly, has no tokens.
    """

    def __init__(self, texts: pa.Array, first: AlignedTokenizer, second: AlignedTokenizer) -> None:
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        none, space = pa.scalar("", texts.type), pa.scalar(" ", texts.type)
        texts = pc.if_else(pc.equal(texts, none), none, pc.binary_join_element_wise(space, texts, none))
        while True:
            (self.a, self.a_at), (self.b, self.b_at) = first.encode(texts), second.encode(texts)
            wrong = np.zeros(len(texts), bool)
            for ids, at in ((self.a, self.a_at), (self.b, self.b_at)):
                wrong |= np.diff(np.concatenate([[0], np.cumsum(ids < 0)])[at]) > 0
            if not wrong.any():
                break
            texts = pc.if_else(pa.array(wrong), none, texts)
        self.a_ends, self.b_ends = np.cumsum(first.lengths[self.a]), np.cumsum(second.lengths[self.b])
        ends = np.sort(np.concatenate([self.a_ends, self.b_ends]), kind="stable")
        again = np.diff(ends, prepend=-1) == 0
        self.groups = ends[again]
        self.links = ends[~again]  # each overlap of two tokens ends where one of them does
        self.text_ends = np.concatenate([[0], self.a_ends])[self.a_at[1:]]

    def per_text(self, ends: np.ndarray) -> np.ndarray:
        """How many of the places ``ends`` lie in each text."""
        return np.diff(np.searchsorted(ends, self.text_ends, "right"), prepend=0)

    def digests(self) -> list[str]:
        """The digest of each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        a_group, b_group = np.searchsorted(self.groups, self.a_ends), np.searchsorted(self.groups, self.b_ends)
        count = 1 << int(max(self.a.max(initial=0), self.b.max(initial=0))).bit_length()
        order = np.zeros(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + np.searchsorted(b_group, a_group)] = self.a + count * (np.diff(a_group, append=-1) != 0)
        order[np.arange(len(self.b)) + np.searchsorted(a_group, b_group, "right")] = self.b + 2 * count * (np.diff(b_group, append=-1) != 0)
        written = _numerals(count).take(pa.array(order))
        _, offsets, data = written.buffers()
        at = np.frombuffer(offsets, np.int64)[self.a_at + self.b_at].tolist() if len(order) else [0] * len(self.a_at)
        view = memoryview(data or b"")
        return [hashlib.sha256(view[start:end - 1]).hexdigest() if end > start else "" for start, end in zip(at, at[1:])]

    def records(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Linked pairs of ids in order, each with a text and the number of its links there."""
        text = np.searchsorted(self.text_ends, self.links)
        a, b = (ids[np.searchsorted(ends, self.links)].astype(np.int64) for ids, ends in ((self.a, self.a_ends), (self.b, self.b_ends)))
        keys = np.sort((a << _ID_BITS | b) << _ROW_BITS | text)
        begins = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, links = keys[begins], np.diff(begins, append=len(keys))
        return keys >> _ROW_BITS, (keys & (1 << _ROW_BITS) - 1).astype(np.int32), links.astype(np.int32)


def _merged(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of several sorted runs in order, with their numbers of documents added up."""
    pairs, counts, latest = [], [], -1
    columns = [_unpacked(run, "i8", "i8") for run in runs]
    for pair, count in heapq.merge(*(zip(pairs.tolist(), counts.tolist()) for pairs, counts in columns)):
        if pair == latest:
            counts[-1] += count
        else:
            pairs.append(pair)
            counts.append(count)
            latest = pair
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def _merge_runs(key: tuple, table: pa.Table) -> pa.Table:
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "run": pa.array([key[1].as_py()], pa.int64()),
                     "pairs": pa.array([_packed(*_merged(table["pairs"].to_pylist()))], pa.binary())})


def _contributions(key: tuple, runs: pa.Table, counted: pa.Table) -> pa.Table:
    """What the pairs of some runs add to their documents."""
    pairs, counts = _unpacked(counted["pairs"][0].as_py(), "i8", "i8")
    first = np.flatnonzero(np.diff(pairs >> _ID_BITS, prepend=-1))
    highest = np.maximum.reduceat(counts, first) if len(first) else counts
    best = counts == np.repeat(highest, np.diff(first, append=len(pairs)))
    out = []
    for block, records in zip(runs["block"].to_pylist(), runs["records"].to_pylist()):
        pair, row, links = _unpacked(records, "i8", "i4", "i4")
        at = np.searchsorted(pairs, pair)
        sums, bests = np.zeros(row.max(initial=-1) + 1, np.int64), np.zeros(row.max(initial=-1) + 1, np.int64)
        np.add.at(sums, row, links * counts[at])
        np.add.at(bests, row, links * best[at])
        rows = np.flatnonzero(sums)
        out.append(pa.table({"block": np.full(len(rows), block), "row": rows, "count_sum": sums[rows], "n_best": bests[rows]}))
    return pa.concat_tables(out)


def align_tokens(documents: DataFrame, byte_level: str, pieces: bytes, parts: int = PARTS) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a piece tokenizer (B) meet in each document.

    Columns: ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, of groups and of
    links; ``n_best``, the links whose pair has the highest count of its A id, ties
    included; ``count_sum``, the counts of all links; ``groups_sha256``, the digest of
    the groups.  ``byte_level`` is a definition in JSON, ``pieces`` a model file's
    content.  Texts without tokens, see ``Alignment``, have zeros and an empty digest.
    Repeated rows count as documents of their own.  A task's memory grows with its
    longest text, by about 100 bytes a byte.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast((byte_level, pieces))
    name = documents.select("doc_id").schema[0].dataType.simpleString()
    totals = ["n_a", "n_b", "n_groups", "n_links"]
    schema = (f"doc_id {name}, block long, row long, {', '.join(f'{c} long' for c in totals)}, groups_sha256 string, "
              "part int, pairs binary, records binary")

    def spill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_tokenizer(shared.value[0]), piece_tokenizer(shared.value[1])
        block = TaskContext.get().partitionId() << 33
        for batch in text_slices(batches, max_bytes=BLOCK_BYTES):
            aligned = Alignment(batch.column("text"), first, second)
            columns = {"doc_id": batch.column("doc_id"), "block": np.full(batch.num_rows, block), "row": np.arange(batch.num_rows),
                       "n_a": np.diff(aligned.a_at), "n_b": np.diff(aligned.b_at), "n_groups": aligned.per_text(aligned.groups),
                       "n_links": aligned.per_text(aligned.links), "groups_sha256": pa.array(aligned.digests(), pa.string())}
            pair, row, links = aligned.records()
            runs = []
            for part in range(parts):
                own = (pair >> _ID_BITS) % parts == part
                begins = np.flatnonzero(np.diff(pair[own], prepend=-1))
                runs.append((_packed(pair[own][begins], np.diff(begins, append=own.sum())), _packed(pair[own], row[own], links[own])))
            spilled = {"block": np.full(parts, block), "part": pa.array(range(parts), pa.int32()),
                       "pairs": pa.array([r[0] for r in runs], pa.binary()), "records": pa.array([r[1] for r in runs], pa.binary())}
            kinds = {field: batch.schema.field("doc_id").type if field == "doc_id" else _ARROW[kind]
                     for field, kind in (column.split() for column in schema.split(", "))}
            for rows, size in ((columns, batch.num_rows), (spilled, parts)):
                yield pa.RecordBatch.from_pydict({field: rows.get(field, pa.nulls(size, kind)) for field, kind in kinds.items()}, pa.schema(kinds))
            block += 1

    path = new_output_dir(spark, "aligned")
    documents.select("doc_id", "text").mapInArrow(spill, schema).write.option("compression", "zstd").parquet(path)
    stored = spark.read.parquet(path)
    spilled = stored.filter("part is not null")
    blocks = spilled.filter("part = 0").count()
    groups = max(1, -(-blocks // FAN_IN))
    share = F.pmod(F.xxhash64("block"), F.lit(groups)).alias("run")
    runs, left = spilled.select("part", share, "pairs"), groups
    while True:
        runs = runs.groupBy("part", "run").applyInArrow(_merge_runs, "part int, run long, pairs binary")
        if left == 1:
            break
        left = -(-left // FAN_IN)
        runs = runs.withColumn("run", F.pmod(F.xxhash64("run"), F.lit(left)))
    counted = runs.select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).alias("run"), "pairs")
    added = (spilled.select("part", share, "block", "records").groupBy("part", "run").cogroup(counted.groupBy("part", "run"))
             .applyInArrow(_contributions, "block long, row long, count_sum long, n_best long")
             .groupBy("block", "row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))
    return (stored.filter("part is null").join(added, ["block", "row"], "left")
            .select("doc_id", *totals, *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_best", "count_sum")), "groups_sha256"))

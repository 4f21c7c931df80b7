"""Find and remove documents that contain passages of benchmark items.

Texts are normalised to lower-case words.  One Aho-Corasick automaton holds
every window of consecutive words of every benchmark item, and each document is
scanned once, whatever the number of windows.  Word positions are mapped back to
the original text, so the passages can be shown or cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.session import checkpointed

#: ASCII letters become lower case, digits and all non-ASCII bytes stay, the rest separates words.
_NORMAL = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in bytes(range(256)).lower())
WINDOW_WORDS = 10
#: Text of the benchmark items in one automaton, which takes a few hundred times its size at most.
MAX_AUTOMATON_BYTES = 1 << 20


def _words(text: str | None) -> tuple[bytes, list[bytes]]:
    normal = (text or "").encode().translate(_NORMAL)
    return normal, normal.split()


def _windows(items: list[tuple[str, str | None]], width: int) -> dict[str, tuple[int, set[str]]]:
    """Each window's text with its number of words and the items that hold it."""
    found: dict[str, tuple[int, set[str]]] = {}
    for item, text in items:
        words = _words(text)[1]
        for k in range(max(1, len(words) - width + 1) if words else 0):
            window = words[k:k + width]
            found.setdefault(f" {b' '.join(window).decode('latin-1')} ", (len(window), set()))[1].add(item)
    return found


@lru_cache(maxsize=1)
def _automaton(items: tuple[tuple[str, str | None], ...], width: int) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for window, value in _windows(list(items), width).items():
        automaton.add_word(window, value)
    automaton.make_automaton()
    return automaton


def _scan(text: str | None, automaton: ahocorasick.Automaton) -> tuple[int, np.ndarray, set[str], bytes]:
    """Number of words, which of them are hit, the items found, and the normalised text."""
    normal, words = _words(text)
    hit, items = np.zeros(len(words) + 1, np.int64), set()
    if words and len(automaton):
        found = list(automaton.iter(f" {b' '.join(words).decode('latin-1')} "))
        if found:
            ends = np.cumsum([len(w) + 1 for w in words])
            last = np.searchsorted(ends, [end for end, _ in found])
            for k, (_, (width, names)) in zip(last, found):
                hit[k - width + 1] += 1
                hit[k + 1] -= 1
                items |= names
    return len(words), np.cumsum(hit)[:-1] > 0, items, normal


def _spans(text: str, normal: bytes, hit: np.ndarray) -> list[dict[str, int]]:
    """The runs of hit words as character positions of the original text."""
    bounds = [m.span() for m in re.finditer(rb"[^ ]+", normal)]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
    raw = text.encode()
    at = lambda position: len(raw[:position].decode())
    return [{"start": at(bounds[a][0]), "end": at(bounds[b - 1][1])} for a, b in edges.reshape(-1, 2)]


def _item_blocks(benchmark: DataFrame, max_bytes: int) -> list:
    """Benchmark items in blocks that each make an automaton of bounded size."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // max_bytes) or 1
    spark = benchmark.sparkSession
    for k in range(n):
        block = items if n == 1 else items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k)
        yield spark.sparkContext.broadcast(tuple((r.item, r.text) for r in block.collect()))


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                       max_automaton_bytes: int = MAX_AUTOMATON_BYTES) -> DataFrame:
    """Which words of each document belong to a window of a benchmark item.

    Returns one row per document row: ``doc_id``, ``n_words``, ``n_hit`` (words
    inside any occurrence), ``items`` (sorted ids of the items found) and
    ``spans`` (character positions of the runs of hit words).  An item of fewer
    words than ``window`` is one window; an item or text without words, or null,
    matches nothing.  Repeated document rows are judged each for itself; repeated
    item ids count once, and a null item id is the empty text.

    The benchmark is collected in blocks of at most ``max_automaton_bytes`` of
    text.  A benchmark that needs several blocks scans the documents once per
    block and joins the word hits of the blocks.
    """
    hits = "n_words long, hit array<int>, items array<string>"
    out = documents.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"),
                           F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items"))
    key = documents.select("doc_id").schema[0].dataType.simpleString()
    blocks = list(_item_blocks(benchmark, max_automaton_bytes))
    for n, block in enumerate(blocks):
        last = n == len(blocks) - 1
        schema = f"doc_id {key}, n_words long, n_hit long, items array<string>, spans array<struct<start:int,end:int>>"

        def scan(batches: Iterator[pa.RecordBatch], block=block, last=last) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(block.value, window)
            for batch in batches:
                rows = []
                for text, before, names in zip(*(batch.column(c).to_pylist() for c in ("text", "hit", "items"))):
                    n_words, hit, items, normal = _scan(text, automaton)
                    hit[before] = True
                    items = sorted(items.union(names))
                    if last:
                        rows.append((n_words, int(hit.sum()), items, _spans(text, normal, hit) if hit.any() else []))
                    else:
                        rows.append((n_words, np.flatnonzero(hit).tolist(), items))
                columns = [batch.column("doc_id")] + ([] if last else [batch.column("text")])
                types = [pa.int64(), pa.int64() if last else pa.list_(pa.int32()), pa.list_(pa.string()),
                         pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))]
                columns += [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
                names = ["doc_id", "n_words", "n_hit", "items", "spans"] if last else ["doc_id", "text", "n_words", "hit", "items"]
                yield pa.RecordBatch.from_arrays(columns, names)

        out = out.mapInArrow(scan, schema if last else f"doc_id {key}, text string, {hits}")
        if not last:
            out = checkpointed(out)
    return out


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                      max_automaton_bytes: int = MAX_AUTOMATON_BYTES) -> DataFrame:
    """The documents, with all their columns, that hold no window of any benchmark item."""
    for block in _item_blocks(benchmark, max_automaton_bytes):

        def clean(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            automaton = _automaton(block.value, window)
            for batch in batches:
                keep = [not _scan(text, automaton)[1].any() for text in batch.column("text").to_pylist()]
                yield batch.filter(pa.array(keep, pa.bool_()))

        documents = documents.mapInArrow(clean, documents.schema)
    return documents

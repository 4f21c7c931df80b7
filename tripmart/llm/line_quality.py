"""Decide by their lines which documents are worth keeping.

A linear-chain conditional random field labels each line of a document as
content or boilerplate from what the line looks like and from the lines around
it; Viterbi decoding finds the most likely sequence.  A document stays when
enough of its characters lie in content lines.  The field is trained on a bounded
sample of documents with a known quality, whose lines all take that label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.flat_text import WORD_BYTES, RangeHash, byte_table, flat_bytes, mixed, owners, runs, text_slices, window_hashes

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
#: Bound of the training sample: documents per label, and lines per document.
SAMPLE_DOCUMENTS = 1000
SAMPLE_LINES = 1000

SYMBOLS = byte_table(b"#*$%&|<>")
_CLASSES = (SYMBOLS, byte_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"), byte_table(b"0123456789"), byte_table(b"!|"),
            byte_table(b".,;:?"), byte_table(b" \t"))
_STEPS = (0.0, 0.03, 0.1, 0.3, 0.6)
_REPEAT_STEPS = (0.0, 0.1, 0.3, 0.6)
_LENGTH_STEPS = (2, 5, 10, 30)


@dataclass
class Texts:
    """What is counted in each text and each of its lines with a word."""

    counts: dict[str, np.ndarray]
    line_counts: np.ndarray
    line_chars: np.ndarray
    features: np.ndarray


def _repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For values within one owner: which occur twice or more, and which equal an earlier one."""
    keys = values ^ mixed(owner.astype(np.uint64) + np.uint64(1))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    many, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    many[order[1:][same]] = many[order[:-1][same]] = later[order[1:][same]] = True
    return many, later


def _within(table: np.ndarray, flat: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(table[flat], dtype=np.int64)])
    return sums[ends] - sums[starts]


def read_texts(column: pa.Array) -> Texts:
    """Count words, symbols and repetition in each text, and describe its lines."""
    flat, offsets = flat_bytes(column)
    hashed = RangeHash(flat)
    starts, ends = runs(WORD_BYTES[flat], offsets)
    first = np.searchsorted(starts, offsets)
    n_words = np.diff(first)
    words = hashed(starts, ends)

    windows = window_hashes(words, REPEAT_WINDOW)
    owner = owners(n_words)
    whole = np.flatnonzero(owner[:len(windows)] == owner[REPEAT_WINDOW - 1:]) if len(windows) else np.zeros(0, np.int64)
    found = whole[_repeated(windows[whole], owner[whole])[0]]
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, found, 1)
    np.add.at(cover, found + REPEAT_WINDOW, -1)
    in_repeat = np.concatenate([[0], np.cumsum(np.cumsum(cover)[:-1] > 0)])

    line_starts, line_ends = runs(flat != 10, offsets)
    word_first, word_end = np.searchsorted(starts, line_starts), np.searchsorted(starts, line_ends)
    real = word_end > word_first
    line_starts, line_ends, word_first, word_end = (x[real] for x in (line_starts, line_ends, word_first, word_end))
    line_counts = np.diff(np.searchsorted(line_starts, offsets))
    line_owner = owners(line_counts)
    again = _repeated(hashed(line_starts, line_ends), line_owner)[1]

    characters = (np.arange(256) & 0xC0) != 0x80
    line_chars = _within(characters, flat, line_starts, line_ends)
    size, line_words = np.maximum(line_ends - line_starts, 1), word_end - word_first
    echo = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[:len(words)])])
    shares = [(_within(table, flat, line_starts, line_ends) / size, _STEPS) for table in _CLASSES]
    shares += [((in_repeat[word_end] - in_repeat[word_first]) / line_words, _REPEAT_STEPS),
               ((echo[word_end] - echo[word_first]) / line_words, _REPEAT_STEPS), (line_words, _LENGTH_STEPS)]
    features = [np.ones(len(size), bool), again] + [share > step for share, steps in shares for step in steps]

    per_text = lambda sums: sums[first[1:]] - sums[first[:-1]]
    counts = {
        "n_words": n_words,
        "word_chars": _within(characters & WORD_BYTES, flat, offsets[:-1], offsets[1:]),
        "n_symbols": _within(SYMBOLS, flat, offsets[:-1], offsets[1:]),
        "n_dup_lines": np.bincount(line_owner, again, len(n_words)).astype(np.int64),
        "n_repeat_words": per_text(in_repeat),
    }
    return Texts(counts, line_counts, line_chars, np.stack(features, 1).astype(np.uint8))


@dataclass
class LineField:
    """Weights of the chain: ``emission`` scores content against boilerplate, ``moves`` each change of label."""

    emission: np.ndarray
    moves: np.ndarray

    def decode(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The most likely label of each line (1: content), for many texts at once."""
        score = np.zeros((len(features), 2))
        score[:, 1] = features @ self.emission
        back = np.zeros((len(features), 2), np.int8)
        order, begin = _by_length(counts)
        for step, at in _steps(order, begin, counts):
            if step:
                ways = score[at - 1][:, :, None] + self.moves
                back[at] = ways.argmax(1)
                score[at] += ways.max(1)
        labels = np.zeros(len(features), np.int8)
        last = (begin + counts - 1)[counts > 0]
        labels[last] = score[last].argmax(1)
        for step, at in reversed(list(_steps(order, begin, counts))):
            if step:
                labels[at - 1] = back[at, labels[at]]
        return labels


def _by_length(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.argsort(-counts, kind="stable"), np.cumsum(counts) - counts


def _steps(order: np.ndarray, begin: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Line positions 0, 1, ... with the lines of all texts that reach so far."""
    lengths = -counts[order]
    for step in range(int(counts.max(initial=0))):
        yield step, begin[order[:np.searchsorted(lengths, -step)]] + step


def train_field(features: np.ndarray, counts: np.ndarray, labels: np.ndarray,
                rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> LineField:
    """Fit the chain by gradient ascent on the likelihood of ``labels``, one per line.

    Without any lines every weight is zero but the first, so that all lines are content.
    """
    width = features.shape[1] if features.ndim == 2 else 1
    weights, moves = np.zeros(width), np.zeros((2, 2))
    if not len(features):
        return LineField(np.eye(1, width)[0], moves)
    features = features.astype(np.float64)
    order, begin = _by_length(counts)
    steps = list(_steps(order, begin, counts))
    inner = np.concatenate([at for step, at in steps if step] or [np.zeros(0, np.int64)])
    seen = np.zeros((2, 2))
    np.add.at(seen, (labels[inner - 1], labels[inner]), 1)
    mean, square = np.zeros(width + 4), np.zeros(width + 4)
    for turn in range(1, rounds + 1):
        local = np.stack([np.zeros(len(features)), features @ weights], 1)
        ahead, behind = local.copy(), np.zeros_like(local)
        for step, at in steps:
            if step:
                ahead[at] += np.logaddexp.reduce(ahead[at - 1][:, :, None] + moves, 1)
        for step, at in reversed(steps):
            if step:
                behind[at - 1] = np.logaddexp.reduce((local[at] + behind[at])[:, None, :] + moves, 2)
        total = np.logaddexp.reduce(ahead + behind, 1)
        share = np.exp(ahead[:, 1] + behind[:, 1] - total)
        pairs = np.exp(ahead[inner - 1][:, :, None] + moves + (local + behind)[inner][:, None, :] - total[inner][:, None, None])
        slope = np.concatenate([features.T @ (labels - share), (seen - pairs.sum(0)).ravel()]) / len(features)
        slope -= decay * np.concatenate([weights, moves.ravel()])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        step = rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        weights, moves = weights + step[:width], moves + step[width:].reshape(2, 2)
    return LineField(weights, moves)


def fit_line_field(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS,
                   sample_lines: int = SAMPLE_LINES) -> LineField:
    """Train on the lines of ``sample_documents`` good and as many bad documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; others are ignored).
    The sample is the first in hash order, so it is the same in every run.
    Documents of more than ``sample_lines`` lines are left out of training.
    """
    known = labels.filter("doc_id is not null").select("doc_id", "quality").distinct()
    order = F.xxhash64(F.col("doc_id").cast("string"))
    picked = [known.filter(F.col("quality") == k).orderBy(order, "doc_id").limit(sample_documents) for k in (0, 1)]
    sample = documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = read_texts(batch.column("text"))
            at = np.concatenate([[0], np.cumsum(texts.line_counts)])
            rows = [texts.features[a:b].tobytes() if b - a <= sample_lines else b"" for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality").cast(pa.int32()), pa.array(rows, pa.binary())], ["quality", "lines"])

    rows = sample.mapInArrow(describe, "quality int, lines binary").collect()
    width = read_texts(pa.array([""])).features.shape[1]
    lines = [np.frombuffer(r.lines, np.uint8).reshape(-1, width) for r in rows]
    counts = np.array([len(x) for x in lines], np.int64)
    return train_field(np.concatenate([np.zeros((0, width), np.uint8), *lines]), counts,
                       np.repeat(np.array([r.quality for r in rows], np.int64), counts))


def judge_quality(documents: DataFrame, field: LineField, min_content_share: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Counts, line labels and verdict of each document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``content_lines`` (a
    flag for each line with a word), ``content_share`` (of the characters of
    those lines) and ``kept``.  A document of few words or much repetition fails
    whatever its lines say; so does a null or empty text.  Repeated rows are
    judged each for itself.
    """
    key = documents.select("doc_id").schema[0].dataType.simpleString()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = read_texts(batch.column("text"))
            labels = field.decode(texts.features, texts.line_counts)
            owner, n = owners(texts.line_counts), batch.num_rows
            size = np.bincount(owner, texts.line_chars, n)
            share = np.bincount(owner, texts.line_chars * labels, n) / np.maximum(size, 1)
            words = texts.counts["n_words"]
            failed = (words < MIN_WORDS) | (100 * texts.counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words)
            at = np.concatenate([[0], np.cumsum(texts.line_counts)]).astype(np.int32)
            flags = pa.ListArray.from_arrays(pa.array(at), pa.array(labels > 0))
            columns = [batch.column("doc_id"), *(pa.array(texts.counts[c].astype(np.int64)) for c in names),
                       pa.array(failed), flags, pa.array(share), pa.array(~failed & (share >= min_content_share))]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", *names, "base_failed", "content_lines", "content_share", "kept"])

    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {key}, {', '.join(f'{c} long' for c in names)}, base_failed boolean, "
               "content_lines array<boolean>, content_share double, kept boolean")

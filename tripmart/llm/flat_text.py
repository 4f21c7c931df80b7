"""Texts of an Arrow batch as one flat byte array.

NumPy then works on all texts of a batch at once instead of looping over words
in Python.  Word, line and window hashes come from one running sum, so the hash
of any byte range costs the same however long it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_BASE = 0x9E3779B97F4A7C15
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES, max_rows: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``max_rows`` texts of ``max_bytes``, or one longer text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start, done = np.cumsum(sizes, dtype=np.int64), 0, 0
        while start < batch.num_rows:
            end = max(start + 1, min(start + max_rows, int(np.searchsorted(ends, done + max_bytes, "right"))))
            yield batch.slice(start, end - start)
            start, done = end, int(ends[end - 1])


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts end to end as bytes, and where each begins (one more entry than texts).

    A null text is empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data and at[-1] > at[0] else np.zeros(0, np.uint8)
    return flat, at - at[0]


def byte_table(inside: bytes) -> np.ndarray:
    """A look-up table that is true for the given byte values."""
    table = np.zeros(256, bool)
    table[list(inside)] = True
    return table


#: Everything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD_BYTES = ~byte_table(b" \t\n\v\f\r")
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true bytes; no run crosses from one text to the next."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edges = offsets[(offsets > 0) & (offsets < len(inside))]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edges] = inside[edges]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    ends[edges - 1] = inside[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.random.default_rng(20250101).integers(1, 1 << 63, 256, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX[1]
    return values ^ (values >> np.uint64(31))


class RangeHash:
    """64-bit hashes of byte ranges; equal ranges have equal hashes in every batch."""

    def __init__(self, flat: np.ndarray) -> None:
        size = 1 << max(12, int(len(flat)).bit_length())
        self._sums = np.zeros(len(flat) + 1, np.uint64)
        np.cumsum(_letters()[flat] * _powers(_BASE, size)[:len(flat)], out=self._sums[1:])
        self._undo = _powers(pow(_BASE, -1, 1 << 64), size)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._undo[starts])


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """The hash of each ``width`` consecutive values, by the index of the first."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    out = np.zeros(len(values) - width + 1, np.uint64)
    for k in range(width):
        out = out * np.uint64(_BASE) + values[k:k + len(out)]
    return mixed(out)


def owners(counts: np.ndarray) -> np.ndarray:
    """The text that each of the counted things belongs to."""
    return np.repeat(np.arange(len(counts)), counts)

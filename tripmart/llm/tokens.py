"""Token ids of many texts, each distinct word tokenized once.

Byte-pair merges never cross the borders that a tokenizer's own split pattern
sets, so a text's ids are the ids of its words put together.  Words repeat far
more often than new ones appear; a worker keeps the ids of those it has seen.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tripmart.llm.flat_text import RangeHash, byte_table, flat_bytes, text_slices

#: Words that a worker remembers before it starts afresh; about 50 MB.
REMEMBERED_WORDS = 1_500_000
#: Text that is cut into words at once; that takes about twenty times its size.
_SLICE_BYTES = 1 << 20
_ENCODED_WORDS = 10_000  # at once: the tokenizer's results take about a kilobyte a word

_VISIBLE = np.array([0x20 < b < 0x7F for b in range(256)])
_TWO_BYTE_LETTER = np.array([0xC3 <= b <= 0xDF for b in range(256)])
_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
_MARKS = byte_table(b".,;:!?")


def word_starts(flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a text can be cut without changing its tokens.

    These are each text's beginning, a single space between two visible
    characters, and a punctuation mark after an ASCII letter.  Near any other
    kind of character the text stays whole, which is always right.
    """
    cut = np.zeros(len(flat) + 1, bool)
    if len(flat) > 2:
        before, here, after = flat[:-2], flat[1:-1], flat[2:]
        closed = _VISIBLE[before]
        closed[1:] |= _TWO_BYTE_LETTER[flat[:-3]]
        cut[1:-2] = (here == 32) & closed & (_VISIBLE[after] | _TWO_BYTE_LETTER[after])
    if len(flat) > 1:
        cut[1:-1] |= _MARKS[flat[1:]] & _ASCII_LETTER[flat[:-1]]
        ends = offsets[(offsets > 0) & (offsets < len(flat))]
        cut[ends - 1] &= flat[ends - 1] != 32
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    return np.flatnonzero(cut[:-1])


class WordTokenizer:
    """A ``tokenizers`` tokenizer with a memory of words."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self._hashes, self._entries = np.zeros(0, np.uint64), np.zeros(0, np.int32)  # in order of hash
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)  # in order of arrival

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Add new words, given in order of their hashes."""
        ids, sizes = [self._ids], []
        for k in range(0, len(words), _ENCODED_WORDS):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(words[k:k + _ENCODED_WORDS], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter((i for f in found for i in f), np.int32))
        place = np.searchsorted(self._hashes, hashes)
        entries = np.arange(len(words), dtype=np.int32) + len(self._ends) - 1
        self._hashes = np.insert(self._hashes, place, hashes)
        self._entries = np.insert(self._entries, place, entries)
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes, dtype=np.int64)])
        self._ids = np.concatenate(ids)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text begins (one more entry than texts)."""
        flat, offsets = flat_bytes(column)
        starts = word_starts(flat, offsets)
        ends = np.append(starts[1:], len(flat))
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        hashes, first, which = np.unique(RangeHash(flat)(starts, ends), return_index=True, return_inverse=True)
        if len(self._hashes) > REMEMBERED_WORDS:
            self._forget()
        new = np.flatnonzero(np.searchsorted(self._hashes, hashes) == np.searchsorted(self._hashes, hashes, "right"))
        if len(new):
            raw, at = flat.tobytes(), first[new]
            self._learn(hashes[new], [raw[a:b].decode() for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        entry = self._entries[np.searchsorted(self._hashes, hashes)][which]
        sizes = self._ends[entry + 1] - self._ends[entry]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ids = self._ids[np.repeat(self._ends[entry] - total[:-1], sizes) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for a definition in JSON."""
    return WordTokenizer(definition)


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def tokenized(batches: Iterator[pa.RecordBatch], definition: str,
              end_id: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches, each with its texts' ids, closed by ``end_id``, and where each text begins.

    Small slices keep a task's memory low, whatever the size of a batch.
    """
    words = word_tokenizer(definition)
    for batch in text_slices(batches, max_bytes=_SLICE_BYTES):
        yield batch, *with_end(*words.encode(batch.column("text")), end_id)


def read_definition(path: str) -> str:
    """A tokenizer file's content, which the driver sends to all workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()

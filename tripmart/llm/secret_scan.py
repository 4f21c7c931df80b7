"""Find credentials in texts that mix prose, source code and configuration.

Three fixed patterns find credentials by their own form.  Beyond those, an
assignment lexer reads ``name = literal`` pairs of source and configuration
syntax, carries constants through later assignments (``k = "..."`` and then
``password = k``), and scores each literal by the names it ends up in.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "value")
_BASE = (
    ("assign", re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                          re.ASCII | re.IGNORECASE), lambda m: len(m[2]) >= 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), lambda m: True),
)

#: How strongly a part of a variable name says that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.9, "apikey": 1.0, "private": 0.5, "auth": 0.5, "key": 0.5, "access": 0.3,
    "signing": 0.4, "encryption": 0.4, "api": 0.4, "session": 0.3, "bearer": 0.8, "salt": 0.4,
}
#: Values that stand for a secret without being one.
PLACEHOLDERS = frozenset("changeme example placeholder password secret token none null true false undefined".split())
THRESHOLD = 1.2

_SEPARATOR = re.compile(r":=|=>|[=:]")
_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_.-")
_ATOM = re.compile(r"[ \t]*+(?:\"((?:[^\"\\\n]|\\.)*)\"|'((?:[^'\\\n]|\\.)*)'|\$?\{?([A-Za-z0-9_][A-Za-z0-9_./+\-]*)\}?)")
_PLUS = re.compile(r"[ \t]*+[+.][ \t]*+(?=[\"'$A-Za-z_])")
_NAME_PARTS = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
#: Longer values are known by their characters alone.
_SPELT_OUT = 200


def name_weight(name: str) -> float:
    """How sensitive a variable name is: 1 or more for names such as ``dbPassword`` or ``API_KEY``."""
    return sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in set(_NAME_PARTS.findall(name)))


def literal_weight(value: str | Counter) -> float:
    """How much a literal looks generated: entropy per character, with a bonus for mixed classes.

    Of a long value, the number of each character is enough.
    """
    counts = Counter(value)
    length = sum(counts.values())
    if length < 6 or isinstance(value, str) and value.lower() in PLACEHOLDERS or len(counts) < 4:
        return 0.0
    shares = [n / length for n in counts.values()]
    entropy = -sum(share * math.log2(share) for share in shares if share)
    classes = sum(any(f(c) for c in counts) for f in (str.isdigit, str.islower, str.isupper))
    return min(1.0, entropy / 5) * (0.4 + 0.3 * classes)


class Sources:
    """Where a value comes from: places of literals, and the sources of constants in it."""

    def __init__(self) -> None:
        self.places: list[tuple[int, int]] = []
        self.constants: list[Sources] = []

    def all_places(self, seen: set[int]) -> Iterator[tuple[int, int]]:
        """All places that do not come from sources in ``seen``, to which these are added."""
        waiting = [self]
        while waiting:
            source = waiting.pop()
            if id(source) not in seen:
                seen.add(id(source))
                waiting += source.constants
                yield from source.places


def _joined(value: str | Counter, more: str | Counter) -> str | Counter:
    if isinstance(value, str) and isinstance(more, str) and len(value) + len(more) <= _SPELT_OUT:
        return value + more
    return Counter(value) + Counter(more)


def _name_before(text: str, done: int, end: int) -> str:
    """The variable name that ends at ``end``, before blanks, quotes and brackets."""
    while end > done and text[end - 1] in " \t":
        end -= 1
    for _ in range(2):
        end -= end > done and text[end - 1] in "\"']"
    start = end
    while start > done and text[start - 1] in _NAME_CHARACTERS:
        start -= 1
    return text[start:end].lstrip("0123456789.-")


def assignments(text: str) -> Iterator[tuple[str, str | Counter, Sources]]:
    """Each assigned name with its value and where that comes from.

    Names on the right-hand side are replaced by the constants assigned to them
    earlier in the text, and parts joined by ``+`` or ``.`` are put together.  A value
    too long to be spelt out is given as the number of each of its characters, so
    constants that double line by line take no memory.
    """
    known: dict[str, tuple[str | Counter, Sources]] = {}
    done = 0
    for separator in _SEPARATOR.finditer(text):
        if separator.start() < done:
            continue
        name = _name_before(text, done, separator.start())
        atom = name and _ATOM.match(text, separator.end())
        if not atom:
            continue
        value, sources = "", Sources()
        while atom:
            kind = next((k for k in (1, 2) if atom[k] is not None), 3)
            if kind == 3 and atom[3] in known:
                constant, origin = known[atom[3]]
                value = _joined(value, constant)
                sources.constants.append(origin)
            else:
                value = _joined(value, atom[kind])
                sources.places.append(atom.span(kind))
            done = atom.end()
            joined = _PLUS.match(text, done)
            atom = joined and _ATOM.match(text, joined.end())
        known[name] = value, sources
        yield name, value, sources


def secret_spans(text: str | None, threshold: float = THRESHOLD) -> list[tuple[int, str, int]]:
    """Start, kind and end of each finding, the fixed patterns' first and then the lexer's."""
    if not text:
        return []
    found = [(m.start(), kind, m.end()) for kind, pattern, holds in _BASE for m in pattern.finditer(text) if holds(m)]
    if "=" in text or ":" in text:
        taken = [(start, end) for start, _, end in found]
        values, seen, kept = set(), set(), []
        for name, value, sources in assignments(text):
            weight = name_weight(name)
            if weight and weight + literal_weight(value) >= threshold and literal_weight(value):
                values.update(sources.all_places(seen))
                kept.append(sources)  # an id in ``seen`` stays that of the same object
        found += [(a, "value", b) for a, b in values if b > a and not any(s <= a and b <= e for s, e in taken)]
    return sorted(found, key=lambda x: (x[0], KINDS.index(x[1]), x[2]))


def find_secrets(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every credential in each document: ``doc_id`` and ``spans`` of (start, kind, end).

    Positions count characters, ends exclusive; spans are ordered by start and
    kind.  ``value`` spans are literals that reach a sensitive name and that no
    fixed pattern covers entirely.  A null or empty text has no spans, and each repeated
    row is scanned for itself.
    """
    key = documents.select("doc_id").schema[0].dataType.simpleString()
    kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("start", "kind", "end"), s)) for s in secret_spans(text, threshold)]
                     for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {key}, spans array<struct<start:int,kind:string,end:int>>")

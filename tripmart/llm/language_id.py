"""Identify the language of a text in two steps: its family, then the language.

Closely related languages share most letter sequences, so a single classifier
confuses them.  Here linear support vector machines first separate the families
and then, one machine for each pair, the languages within the family.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripmart.llm.flat_text import LOWER, flat_bytes, mixed, owners, text_slices
from tripmart.session import new_output_dir

#: Families of common languages; any other language is a family of its own.
FAMILIES = {
    "en": "germanic", "de": "germanic", "nl": "germanic", "sv": "germanic", "da": "germanic", "no": "germanic",
    "es": "romance", "fr": "romance", "it": "romance", "pt": "romance", "ro": "romance", "ca": "romance",
    "pl": "slavic", "cs": "slavic", "ru": "slavic", "uk": "slavic", "bg": "slavic",
}
UNKNOWN = "und"
#: Bound of the training sample: documents per language.
SAMPLE_DOCUMENTS = 500
BUCKETS = 4096
_ROWS = 1000
_COUNTED_ROWS = 250  # texts whose letters are counted at once, about 40 MB
_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])


def letter_features(column: pa.Array) -> np.ndarray:
    """How often each hashed sequence of two and three bytes occurs, scaled to length one per text.

    ASCII letters count in lower case; everything else in ASCII is one separator.
    """
    return np.concatenate([_counted(column.slice(k, _COUNTED_ROWS)) for k in range(0, max(1, len(column)), _COUNTED_ROWS)])


def _counted(column: pa.Array) -> np.ndarray:
    flat, offsets = flat_bytes(column)
    text = np.where(_LETTER[flat], LOWER[flat], 32).astype(np.uint64)
    owner, n = owners(np.diff(offsets)), len(column)
    out = np.zeros(n * BUCKETS)
    for width in (2, 3):
        if len(text) < width:
            continue
        last = len(text) - width + 1
        grams = np.full(last, width, np.uint64)
        for k in range(width):
            grams = (grams << np.uint64(8)) | text[k:k + last]
        whole = owner[:last] == owner[width - 1:]
        bucket = (mixed(grams) % np.uint64(BUCKETS)).astype(np.int64)
        out += np.bincount((owner[:last] * BUCKETS + bucket)[whole], minlength=n * BUCKETS)
    out = np.sqrt(out.reshape(n, BUCKETS))
    return (out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1)).astype(np.float32)


def has_letter(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    return np.array([any(map(str.isalpha, text or "")) for text in column.to_pylist()], bool)


def linear_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-4, rounds: int = 300) -> np.ndarray:
    """Weights, the last for a constant, of a linear machine with squared hinge loss; ``y`` is -1 or 1."""
    x = np.hstack([x, np.ones((len(x), 1), x.dtype)])
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(x.dtype)
    now = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        after = ahead - 0.25 * (penalty * ahead - 2 * x.T @ (weight * y * slack))
        ahead, now = after + k / (k + 3) * (after - now), after
    return now


@dataclass
class LanguageModel:
    """One machine for each pair of families and each pair of languages of a family."""

    families: dict[str, list[str]]
    machines: dict[tuple[str, str], np.ndarray] = field(default_factory=dict)

    def _choose(self, x: np.ndarray, names: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The name that wins most pairs, margins breaking ties, and how sure its closest pair was."""
        votes, least = np.zeros((len(x), len(names))), np.full((len(x), len(names)), np.inf)
        for i, j in combinations(range(len(names)), 2):
            w = self.machines[names[i], names[j]]
            margin = x @ w[:-1] + w[-1]
            sure = np.tanh(margin)
            votes[:, i] += (margin > 0) + sure / len(names) / 2
            votes[:, j] += (margin <= 0) - sure / len(names) / 2
            least[:, i], least[:, j] = np.minimum(least[:, i], margin), np.minimum(least[:, j], -margin)
        best = votes.argmax(1)
        return best, 1 / (1 + np.exp(-3 * np.clip(least[np.arange(len(x)), best], -20, 20)))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The language of each row and a score from 0 to 1."""
        names = sorted(self.families)
        language, score = np.full(len(x), UNKNOWN, object), np.zeros(len(x))
        if not names:
            return language, score
        family, sure = self._choose(x, names)
        for k, name in enumerate(names):
            rows = np.flatnonzero(family == k)
            inside, closer = self._choose(x[rows], self.families[name])
            language[rows] = np.array(self.families[name], object)[inside]
            score[rows] = sure[rows] * closer
        return language, score


def fit_language_model(documents: DataFrame, families: Mapping[str, str] = FAMILIES,
                       sample_documents: int = SAMPLE_DOCUMENTS) -> LanguageModel:
    """Learn from the texts and ``lang`` of at most ``sample_documents`` documents per language.

    The sample is the first in hash order of ``doc_id``, and each pair's machine is
    trained by one task from the sample of its languages.  Rows without text,
    language or id teach nothing; without any rows the model answers ``und``.
    """
    place = F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 1)
    known = (documents.filter("lang is not null and text is not null and doc_id is not null")
             .select("doc_id", "text", "lang", place.alias("place"), F.length(F.bin(place)).alias("bits")))
    # Counts by the hash's length tell how far to read, so that only about twice the sample is ranked.
    before = Window.partitionBy("lang").orderBy("bits").rowsBetween(Window.unboundedPreceding, -1)
    early = (known.groupBy("lang", "bits").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0)))
             .filter(F.col("before") < sample_documents).select("lang", "bits"))
    order = Window.partitionBy("lang").orderBy("place", "doc_id", F.xxhash64("text"))
    picked = (known.join(F.broadcast(early), ["lang", "bits"]).withColumn("rank", F.row_number().over(order))
              .filter(F.col("rank") <= sample_documents))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_rows=_ROWS):
            rows = [x.tobytes() for x in letter_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("rank"), pa.array(rows, pa.binary())], ["lang", "rank", "x"])

    def train(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lang", "ascending"), ("rank", "ascending")])
        x = np.frombuffer(b"".join(rows["x"].to_pylist()), np.float32).reshape(-1, BUCKETS)
        weights = linear_svm(x, rows["side"].to_numpy().astype(np.float32)).astype(np.float32)
        return pa.table({"machine": pa.array([key[0].as_py()], pa.int32()), "weights": pa.array([weights.tobytes()], pa.binary())})

    spark = documents.sparkSession
    path = new_output_dir(spark, "languages")
    picked.select("lang", "rank", "text").mapInArrow(describe, "lang string, rank int, x binary").write.parquet(path)
    sample = spark.read.parquet(path)
    languages = sorted(row.lang for row in sample.select("lang").distinct().collect())
    groups: dict[str, list[str]] = {}
    for name in languages:
        groups.setdefault(families.get(name, name), []).append(name)
    # Each machine learns in a task of its own; only its weights come back.
    pairs = [*combinations(sorted(groups), 2), *(pair for names in groups.values() for pair in combinations(names, 2))]
    across = len(list(combinations(groups, 2)))
    sides = [(lang, machine, side) for machine, pair in enumerate(pairs) for side, name in zip((1, -1), pair)
             for lang in (groups[name] if machine < across else [name])]
    model = LanguageModel(groups)
    if sides:
        lessons = sample.join(F.broadcast(spark.createDataFrame(sides, "lang string, machine int, side int")), "lang")
        for row in lessons.groupBy("machine").applyInArrow(train, "machine int, weights binary").collect():
            model.machines[pairs[row.machine]] = np.frombuffer(row.weights, np.float32)
    return model


def _identify(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    language, score = model.predict(letter_features(column))
    silent = ~has_letter(column)
    language[silent], score[silent] = UNKNOWN, 0
    return language, score


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of each document by its text alone: ``doc_id``, ``lang_pred``, ``score`` (0 to 1).

    A text that is null or has no letter is ``und`` with score 0.  Repeated rows
    are judged each for itself.
    """
    key = documents.select("doc_id").schema[0].dataType.simpleString()
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_rows=_ROWS):
            language, score = _identify(batch.column("text"), shared.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(language, pa.string()), pa.array(score, pa.float64())],
                ["doc_id", "lang_pred", "score"])

    return documents.select("doc_id", "text").mapInArrow(identify, f"doc_id {key}, lang_pred string, score double")


def keep_identified(documents: DataFrame, model: LanguageModel, languages: Collection[str] | None = None) -> DataFrame:
    """The documents, with all their columns, whose text is in a language at all.

    Where ``lang`` is null, it becomes the predicted language.  With ``languages``,
    only documents predicted to be in one of these stay.  Without, only texts that are
    null or have no letter are dropped, also when the model knows no language; ``lang``
    then stays null.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def known(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_rows=_ROWS):
            language, _ = _identify(batch.column("text"), shared.value)
            kept = has_letter(batch.column("text")) if languages is None else np.isin(language.astype(str), list(languages))
            if "lang" in batch.schema.names:
                at = batch.schema.get_field_index("lang")
                filled = pc.coalesce(batch.column(at), pa.array(np.where(language == UNKNOWN, None, language), pa.string()))
                batch = batch.set_column(at, batch.schema.field(at), filled.cast(batch.schema.field(at).type))
            yield batch.filter(pa.array(kept, pa.bool_()))

    return documents.mapInArrow(known, documents.schema)

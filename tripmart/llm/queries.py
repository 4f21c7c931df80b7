"""Ready-made corpus jobs: each reads its whole tables and returns one row per document, page or piece."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_contamination
from tripmart.llm.language_id import fit_language_model, identify_language
from tripmart.llm.line_quality import fit_line_field, judge_quality
from tripmart.llm.packing import pack_documents
from tripmart.llm.pii import find_personal_data
from tripmart.llm.secret_scan import find_secrets
from tripmart.llm.sharding import shard_documents
from tripmart.llm.suffix_dedup import remove_repeated
from tripmart.llm.token_alignment import align_tokens
from tripmart.llm.token_files import token_index, write_token_files
from tripmart.llm.tokens import read_definition
from tripmart.llm.url_filter import filter_urls
from tripmart.session import new_output_dir

#: Which sites and languages the corpus takes; the longest fitting rule decides.
URL_RULES = (
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
)


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """A tokenizer file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return read_definition(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json"))


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    text = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return F.array_join(text, ",")


def _span_counts(kinds: tuple[str, ...]) -> list[Column]:
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return [count(kind).alias(f"n_{kind}") for kind in kinds]


def _base_digest(kinds: tuple[str, ...]) -> Column:
    return F.sha2(_span_text(F.filter("spans", lambda s: s["kind"].isin(*kinds))), 256)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and how many of their words are affected."""
    found = find_contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"), "spans")


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each crawled page may enter the corpus, by its address and its aliases."""
    return filter_urls(_table(spark, tables, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, tables: str) -> DataFrame:
    """Credentials in each document: counts per fixed pattern, their digest, and all spans."""
    kinds = ("assign", "access", "hex")
    return find_secrets(_table(spark, tables, "documents")).select(
        "doc_id", *_span_counts(kinds), _base_digest(kinds).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"))


def held_out() -> Column:
    """The fifth of the documents, by id, that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, learnt from the labelled documents that are not held out."""
    documents = _table(spark, tables, "documents")
    model = fit_language_model(documents.filter(~held_out()))
    return identify_language(documents, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts of repetition and symbols in each document, and whether it is worth keeping."""
    documents = _table(spark, tables, "documents")
    judged = judge_quality(documents, fit_line_field(documents, _table(spark, tables, "labels")))
    return judged.drop("content_lines")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The pieces of each document in training sequences of at most 1024 tokens."""
    packed = pack_documents(_table(spark, tables, "documents"), tokenizer_definition("byte_bpe_50k"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def tokenized_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token files and read back where each document lies."""
    path = new_output_dir(spark, "tokens")
    write_token_files(_table(spark, tables, "documents"), tokenizer_definition("word_bpe_49k"), path, end_id=1)
    return token_index(spark, path)


def personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in each document: counts per known form, their digest, and all spans."""
    kinds = ("email", "ip", "card", "phone")
    return find_personal_data(_table(spark, tables, "documents")).select(
        "doc_id", *_span_counts(kinds), _base_digest(kinds).alias("base_sha256"), _span_text(F.col("spans")).alias("spans"))


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes that occur elsewhere too."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return remove_repeated(_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Eight shards of nearly equal size, with equal texts in one shard."""
    return shard_documents(_table(spark, tables, "documents")).withColumns(
        {"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how common its linked tokens are."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return align_tokens(_table(spark, tables, "documents"), tokenizer_definition("byte_bpe_50k"), pieces)

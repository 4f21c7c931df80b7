"""From crawled documents to training sequences.

Each stage takes the documents that the one before it kept and returns documents
with the same columns; the last returns packed pieces.  Every stage's result is
written as Parquet and read again, so a stage never runs twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripmart.llm.decontamination import drop_contaminated
from tripmart.llm.jaccard_join import one_of_each_group
from tripmart.llm.language_id import fit_language_model, keep_identified
from tripmart.llm.packing import pack_documents
from tripmart.llm.pii import mask_personal_data
from tripmart.llm.queries import tokenizer_definition
from tripmart.session import new_output_dir


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are in no language, and name the language of those without a label."""
    return keep_identified(docs, fit_language_model(docs))


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return one_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data in the texts."""
    return mask_personal_data(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into training sequences."""
    return pack_documents(docs, tokenizer_definition("byte_bpe_50k"), end_id=0)


STAGES = [
    ("identify languages", identified),
    ("remove near duplicates", distinct),
    ("remove benchmark passages", uncontaminated),
    ("mask personal data", private),
    ("pack sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in the folder ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_output_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

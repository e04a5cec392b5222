"""Prepares a corpus for language-model training in five stages.

Each stage works on all documents that the one before kept: toxic documents go, one document of each group of near
duplicates stays, documents with benchmark passages go, personal data is redacted, and the rest becomes tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vectorlake.catalog import read_table
from vectorlake.llm import bpe, decontamination, near_duplicates, personal_data, toxicity
from vectorlake.session import apply_session_defaults, scratch_path

NEAR_DUPLICATE_PERCENT = 80  # documents at least this similar count as copies of each other


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that are not toxic; the classifier learns from the labels of these documents."""
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs, NEAR_DUPLICATE_PERCENT)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents without passages of benchmark items."""
    return decontamination.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    return bpe.token_columns(docs, bpe.vocabulary_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", redact_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; each stage's result is saved to the shared folder and read again."""
    apply_session_defaults(spark)
    docs, folder = read_table(spark, sf_dir, "documents"), scratch_path(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

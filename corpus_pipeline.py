"""Prepare a corpus for training: from raw documents to packed token sequences.

Each stage takes the documents that the one before it left and returns those that stay,
with the same columns.  The last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtopics.llm import mixing, near_copies, packing, quality, secrets
from jobtopics.llm.tables import read_documents, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(docs, quality.fit_ratios(docs, quality.trusted_documents(spark, sf_dir)))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_copies.one_of_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blank out secrets in the texts."""
    return secrets.without_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, in training order."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of equal length."""
    return packing.pack_documents(docs, packing.read_vocabulary(), with_ids=True)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", without_near_copies),
    ("secrets", without_secrets),
    ("source weights", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each stored before the next one reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

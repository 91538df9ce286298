"""Shuffle a corpus into shards with a permutation that can be computed for any row.

Rows are numbered by document id.  A Feistel network permutes the numbers below a power
of four; numbers that land beyond the last row are permuted again until they do not
(cycle walking).  What is left is a permutation of the row numbers, so the shard and the
slot of any row follow from its number, the number of rows and the seed alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.llm.tables import read_documents, restored, row_numbered, set_aside
from jobtopics.llm.words import mix

SHARDS = 40
SEED = 7
ROUNDS = 6


def permute(numbers: np.ndarray, n: int, seed: int = SEED) -> np.ndarray:
    """Where a shuffle of ``n`` rows puts the rows with these numbers; no two meet."""
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.random.default_rng(seed).integers(0, 2**63, ROUNDS, dtype=np.uint64)
    placed = numbers.astype(np.uint64)
    walking = np.arange(len(placed))
    while len(walking):
        left, right = placed[walking] >> half, placed[walking] & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        placed[walking] = left << half | right
        walking = walking[placed[walking] >= n]
    return placed.astype(np.int64)


def sharded(docs: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in it, without gaps) to the rows of ``docs``.

    Shard sizes differ by one row at most.  The same rows get the same places in every run;
    rows that are equal in all columns may swap theirs.  Null ids come first.  Columns
    named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    columns = docs.columns
    numbered = row_numbered(set_aside(docs, ["doc_id"]), "doc_id", "_others", name="_row")
    n = numbered.count()

    @F.arrow_udf("long")
    def place(row: pa.Array) -> pa.Array:
        return pa.array(permute(row.to_numpy(zero_copy_only=False), n, seed))

    placed = numbered.withColumn("_place", place("_row"))
    return placed.select(*restored(columns, ["doc_id"]), (F.col("_place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("_place") / shards).alias("slot"))


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document, with its size in bytes and a checksum."""
    text = F.coalesce("text", F.lit(""))
    docs = read_documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharded(docs).select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                                F.lit(None).cast("int").alias("grown_shard"))

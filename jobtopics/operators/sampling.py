"""Reproducible samples: uniform top-n by a seeded hash, and per-stratum quotas.

Rows are ordered by the lower-case hex MD5 of '<seed>:<id>' (ties by id), so a
sample depends only on the ids and the seed, never on partitioning, and a
larger n keeps every row of a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SEED = 42

# Digits of the hash read as a number for the cutoff: 15 hex digits fit a long.
_PREFIX_DIGITS = 15

# Buckets per doubling of the hash prefix in the cutoff histogram: the rows kept
# for the final sort exceed n by at most one bucket, about 9 % in expectation.
_BUCKETS_PER_DOUBLING = 8


def hash_order(key: str = "position_id", seed: int = SEED) -> Column:
    """Lower-case hex MD5 of '<seed>:<key>'."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def _prefix(h: Column) -> Column:
    return F.conv(F.substring(h, 1, _PREFIX_DIGITS), 16, 10).cast("long")


def _bucket(prefix: Column) -> Column:
    """Log-scale bucket of a hash prefix; never decreases as the prefix grows."""
    return F.floor(F.log2(prefix.cast("double") + F.lit(1.0)) * _BUCKETS_PER_DOUBLING).cast("int")


def top_n_by_hash(df: DataFrame, n: int, key: str = "position_id", seed: int = SEED) -> DataFrame:
    """The ``n`` rows of ``df`` first in hash order (all when fewer).

    A global ``orderBy().limit(n)`` would send n rows from every task to one
    task.  Instead one aggregate counts the rows per log-scale bucket of the
    hash prefix (at most about 500 buckets, so the histogram is small on the
    driver); the fewest leading buckets that hold n rows give the cut, and only
    the rows up to that cut are sorted.  The bucket never decreases as the hash
    grows, so the kept rows are a prefix of the hash order and contain every row
    of the true top n: the result is exact.  The input is read twice.  Rows
    with a null key have no hash and are left out.
    """
    hashed = df.withColumn("_h", hash_order(key, seed)).withColumn("_b", _bucket(_prefix(F.col("_h"))))
    counts = hashed.groupBy("_b").count().collect()
    if sum(r["count"] for r in counts if r["_b"] is not None) <= n:
        return df.filter(F.col(key).isNotNull())
    cut, seen = None, 0
    for b, c in sorted((r["_b"], r["count"]) for r in counts if r["_b"] is not None):
        cut, seen = b, seen + c
        if seen >= n:
            break
    if n <= 0 or cut is None:
        return df.filter(F.lit(False))
    return hashed.filter(F.col("_b") <= F.lit(cut)).orderBy("_h", key).limit(n).drop("_h", "_b")


def per_stratum_top(df: DataFrame, stratum: str, quota: int, key: str = "position_id",
                    seed: int = SEED) -> DataFrame:
    """Up to ``quota`` rows per ``stratum``, first in hash order.

    ``row_number() <= quota`` lets Spark keep at most ``quota`` rows per stratum
    in each map task before the shuffle, so a stratum holding a third of all
    rows sends only quota rows per task.
    """
    w = Window.partitionBy(stratum).orderBy(hash_order(key, seed), F.col(key))
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= quota).drop("_rank"))


def strata_report(sample: DataFrame, stratum: str, quota: int) -> DataFrame:
    """Roles, roles at quota, roles below, and min / median / max rows per role."""
    sizes = sample.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"))
    return sizes.agg(
        F.count(F.lit(1)).alias("n_roles"),
        F.count(F.when(F.col("n") >= quota, 1)).alias("n_full"),
        F.count(F.when(F.col("n") < quota, 1)).alias("n_below"),
        F.min("n").alias("min_n"),
        F.percentile(F.col("n"), F.lit(0.5)).alias("median_n"),
        F.max("n").alias("max_n"))

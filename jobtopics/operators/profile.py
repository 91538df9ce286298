"""Profiles of the position table: distinct roles per level, positions per role."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtopics.sources.tables import ROLE_COLUMNS

# Quantiles reported for positions per fine role.
ROLE_SIZE_QUANTILES = [0.25, 0.5, 0.9, 0.99]


def _non_empty_value(c: str):
    return F.when(F.col(c).isNotNull() & (F.col(c) != ""), F.col(c))


def _as_rows(wide: DataFrame, cols, value: str) -> DataFrame:
    return wide.unpivot([], list(cols), "level", value)


def level_cardinality(positions: DataFrame, cols=ROLE_COLUMNS) -> DataFrame:
    """Exact distinct non-empty values of each role column, one row per column."""
    wide = positions.agg(*[F.count_distinct(_non_empty_value(c)).alias(c) for c in cols])
    return _as_rows(wide, cols, "n_distinct")


def approx_level_cardinality(positions: DataFrame, cols=ROLE_COLUMNS, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts per role column: one pass, fixed-size sketches
    merged map-side, no shuffle of the values themselves."""
    wide = positions.agg(*[F.approx_count_distinct(_non_empty_value(c), rsd).alias(c)
                           for c in cols])
    return _as_rows(wide, cols, "n_distinct")


def positions_per_role(positions: DataFrame, col: str = "role_k10000") -> DataFrame:
    return (positions.filter(F.col(col).isNotNull() & (F.col(col) != ""))
            .groupBy(col).agg(F.count(F.lit(1)).alias("n_positions")))


def approx_role_size_quantiles(positions: DataFrame, qs=ROLE_SIZE_QUANTILES,
                               accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of positions per fine role (Greenwald–Khanna sketch,
    rank error at most 1/accuracy of the number of roles); values are actual counts."""
    sizes = positions_per_role(positions)
    q = sizes.agg(F.percentile_approx("n_positions", [float(x) for x in qs], accuracy).alias("_v"))
    return q.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(x)) for x in qs]).alias("q"),
                                           F.col("_v").alias("value"))).alias("_z")) \
        .select(F.col("_z.q").alias("q"), F.col("_z.value").cast("bigint").alias("value"))

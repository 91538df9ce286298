"""Embedding vectors: reading the table, telling usable ones, and numpy matrices of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.sources.tables import table_path


def read_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "embeddings"))


def all_below(vector: Column, limit: float = float("inf")) -> Column:
    """Whether a vector is there and each component is a number smaller than ``limit`` in size."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(limit))), F.lit(False))


def width(vectors: DataFrame, column: str) -> int:
    """The length of the longest vector."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0


def matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors of a list column as rows of doubles; shorter ones end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    lengths = np.asarray(lists.value_lengths(), dtype=np.int64)
    values = np.asarray(lists.flatten(), dtype=np.float64)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    rows = np.zeros((len(lengths), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows

"""Shared inputs of the jobs: tables by name and the clean position set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StructField, StructType

from jobtopics.operators.positions import clean_positions, filter_years, with_start_year
from jobtopics.session import checkpoint_root
from jobtopics.sources.tables import POSITIONS_SCHEMA, read_table

#: Session setting with the folder of the stored clean positions.
POSITIONS_PATH = "spark.jobtopics.positions.path"
CLEAN_SCHEMA = StructType(POSITIONS_SCHEMA.fields + [StructField("start_year", IntegerType(), True)])


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean positions (universe firms, latest version) with ``start_year``.

    If the session sets ``POSITIONS_PATH``, they are read from the table that
    ``load_positions`` has written there, where years are folders, instead of being
    cleaned again from the raw rows.
    """
    stored = spark.conf.get(POSITIONS_PATH, None)
    if stored:
        return spark.read.schema(CLEAN_SCHEMA).parquet(stored).select(CLEAN_SCHEMA.fieldNames())
    return with_start_year(clean_positions(table(spark, base_dir, "job_positions"),
                                           table(spark, base_dir, "firm_links")))


def window_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean positions that started in the analysis window (2007 to 2025)."""
    return filter_years(clean(spark, base_dir))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a plan reads the same costly intermediate twice (for example a
    keyword-matched table feeding both the counts and the firm list of a
    balanced panel): later uses read the stored rows from the session's shared
    checkpoint folder instead of repeating the work, and a lost executor does
    not send Spark back to the source tables.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

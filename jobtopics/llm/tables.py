"""Reading the text tables and storing intermediate results in the shared folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.session import run_folder
from jobtopics.sources.tables import table_path

_FILE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "documents"))


@contextmanager
def _shuffle_files_dropped(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of a query as soon as the query has ended."""
    before = spark.conf.get(_FILE_CLEANUP, None)
    spark.conf.set(_FILE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FILE_CLEANUP)
        else:
            spark.conf.set(_FILE_CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the checkpoint folder and read it back.

    Every executor can read the files, so losing one costs no recomputation.  The
    folder is deleted when the session ends.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    schema = df.schema
    with _shuffle_files_dropped(spark):
        df.write.parquet(path)
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(schema).parquet(path)


def set_aside(docs: DataFrame, read: list[str]) -> DataFrame:
    """Pack all columns that are not in ``read`` into one, so that their names clash with no others."""
    others = [c for c in docs.columns if c not in read]
    packed = F.struct(*others) if others else F.lit(0)
    return docs.select(*[c for c in docs.columns if c in read], packed.alias("_others"))


def restored(columns: list[str], read: list[str]) -> list[Column]:
    """The columns that a table had before ``set_aside``, in their order."""
    return [F.col(c) if c in read else F.col("_others")[c].alias(c) for c in columns]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_numbered(df: DataFrame, *order: Column | str, name: str = "row_number") -> DataFrame:
    """Number the rows 0, 1, 2 ... in the given order, without one task seeing them all.

    Rows are sorted into ranges and numbered inside each; the start of a range is
    the number of rows before it.  Rows equal in ``order`` may swap numbers between
    runs, so the order should name every column that matters.
    """
    spark = df.sparkSession
    ranged = (df.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
              .withColumn("_id", F.monotonically_increasing_id()))
    ranged = stored(ranged.withColumn("_range", F.shiftright("_id", 33))
                    .withColumn("_at", F.col("_id").bitwiseAND(F.lit(2**33 - 1))).drop("_id"),
                    "row_numbers")
    sizes = {r["_range"]: r["n"] for r in ranged.groupBy("_range").agg(F.count("*").alias("n")).collect()}
    starts, total = [], 0
    for part in range(max(sizes, default=0) + 1):
        starts.append(total)
        total += sizes.get(part, 0)
    start = F.get(F.lit(starts), F.col("_range").cast("int")).cast("long")
    return ranged.withColumn(name, start + F.col("_at")).drop("_range", "_at")

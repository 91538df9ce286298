"""Session helpers: a tuned SparkSession and run folders under the checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "jobtopics", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a SparkSession with adaptive execution on and the UI off.

    On a cluster the master and resources come from ``spark-submit``; ``master``
    is only for local runs.  AQE coalesces small shuffle partitions, splits skewed
    join partitions and turns a shuffle join into a broadcast when the measured
    side is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Read from the session; raises when it is not set, since a machine-local
    folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder "
            "(for example with spark.sparkContext.setCheckpointDir)")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or set ``fallback`` when none is set."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        spark.sparkContext.setCheckpointDir(fallback)
        return checkpoint_root(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/jobtopics/{job}/{uuid.uuid4().hex}"


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path in it; a path without a scheme is
    looked up on the default file system, as Spark's readers and writers do."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), folder


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, folder = _file_system(spark, path)
    return fs.exists(folder)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, folder = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Have a folder that this session made deleted when the session's JVM ends."""
    fs, folder = _file_system(spark, path)
    fs.deleteOnExit(folder)

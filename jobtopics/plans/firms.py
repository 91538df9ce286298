"""Relations between firms: ids that mean one firm, and where topic jobs find their people."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.operators.graphs import linked_groups, source_scores
from jobtopics.plans.common import table
from jobtopics.plans.hires import topic_hires

#: Identifiers that no two firms share.
SHARED_IDENTIFIERS = ["cusip", "isin", "gvkey"]


def merged_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firm ids that belong together because they share an identifier, directly or through others.

    ``group_rcid`` is the smallest id of the group.  All rows of a firm count, also those with
    former names; blanks around an identifier don't, and empty ones link nothing.
    """
    firms = table(spark, base_dir, "firm_links")
    marks = F.array(*[F.struct(F.lit(name).alias("kind"), F.trim(name).alias("value")) for name in SHARED_IDENTIFIERS])
    holders = (firms.select(F.col("rcid").alias("node"), F.explode(marks).alias("mark"))
               .where("node is not null and mark.value <> ''"))
    groups = firms.where("rcid is not null").select("rcid").distinct().join(
        linked_groups(holders).withColumnRenamed("node", "rcid"), "rcid", "left")
    groups = groups.select("rcid", F.coalesce("group", "rcid").alias("group_rcid"))
    sizes = groups.groupBy("group_rcid").agg(F.count("*").alias("n_firms"))
    return groups.join(sizes, "group_rcid").select("rcid", "group_rcid", "n_firms")


def topic_talent_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank firms by how much they feed topic jobs elsewhere.

    People who move from one firm to a topic job at another speak for the first firm, the more
    so the better a source the hiring firm is itself.
    """
    moves = (topic_hires(spark, base_dir).where("earlier.rcid <> rcid")
             .groupBy(F.col("earlier.rcid").alias("source"), F.col("rcid").alias("target")).agg(F.count("*").alias("n")))
    return source_scores(moves.checkpoint()).withColumnRenamed("node", "rcid")

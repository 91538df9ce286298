"""Classifier results: validated category lists from raw replies, unions per role."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtopics.functions.replies import parse_reply_columns
from jobtopics.sources.tables import ROLE_TRIPLE

def empty_list() -> "F.Column":
    """An empty array<string> literal."""
    return F.array().cast("array<string>")


def role_results(replies: DataFrame) -> DataFrame:
    """One row per role reply: row_position, triple, validated list, confidence, parsed."""
    return replies.select("row_position", *ROLE_TRIPLE, *parse_reply_columns("reply"))


def merge_shards(shards: DataFrame) -> DataFrame:
    """Shard outputs merged in ``row_position`` order."""
    return shards.orderBy("row_position")


def position_id_from_text(col: str = "position_id") -> "F.Column":
    """BIGINT from trimmed integer text; anything else gives null."""
    t = F.trim(F.col(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def description_results(replies: DataFrame) -> DataFrame:
    """One validated category list per position from its latest replies.

    The rows of a position with its greatest ``replied_at`` are combined: the
    list is the sorted distinct union of their valid categories; ``parsed`` is
    true when any of them is null (an empty description, not sent) or parses.
    """
    parsed = replies.select(position_id_from_text("position_id").alias("position_id"),
                            "replied_at", F.col("reply").isNull().alias("_null_reply"),
                            *parse_reply_columns("reply"))
    parsed = parsed.filter(F.col("position_id").isNotNull())
    w = Window.partitionBy("position_id")
    latest = (parsed.withColumn("_latest", F.max("replied_at").over(w))
              .filter(F.col("replied_at") == F.col("_latest")))
    return (latest.select("position_id", "_null_reply", "parsed",
                          F.explode_outer("sasb_categories").alias("category"))
            .groupBy("position_id")
            .agg(F.array_sort(F.collect_set("category")).alias("sasb_categories"),
                 F.bool_or(F.col("_null_reply") | F.col("parsed")).alias("parsed")))


def union_categories(results: DataFrame, key: str = "role_k10000",
                     list_col: str = "sasb_categories") -> DataFrame:
    """Sorted distinct union of the lists of all rows of each key.

    Lists are exploded first, so each group holds at most 26 distinct names;
    keys whose lists are all empty keep ``[]``.
    """
    return (results.select(key, F.explode_outer(list_col).alias("_cat"))
            .groupBy(key).agg(F.array_sort(F.collect_set("_cat")).alias(list_col)))


def role_category_union(results: DataFrame) -> DataFrame:
    """Per fine role (not null, not ''): the union of its lists, and its source."""
    roles = results.filter(F.col("role_k10000").isNotNull() & (F.col("role_k10000") != ""))
    union = union_categories(roles)
    return union.withColumn("source", F.when(F.size("sasb_categories") > 0, F.lit("gemma_role"))
                            .otherwise(F.lit("unmatched")))


def categories_seen(*results: DataFrame) -> DataFrame:
    """Distinct categories occurring in any list of the given result tables."""
    parts = [r.select(F.explode("sasb_categories").alias("category")) for r in results]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def category_counts(results: DataFrame) -> DataFrame:
    """Occurrences of each category over all lists (repeats within a list count)
    and their percentage of the number of result rows."""
    total = results.select(F.count(F.lit(1))).scalar()
    return (results.select(F.explode("sasb_categories").alias("category"))
            .groupBy("category").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("pct", F.col("n") * 100.0 / total))


def list_length_distribution(results: DataFrame) -> DataFrame:
    """Number of rows per list length, with its percentage of all rows."""
    total = results.select(F.count(F.lit(1))).scalar()
    return (results.groupBy(F.size("sasb_categories").cast("int").alias("n_categories"))
            .agg(F.count(F.lit(1)).alias("n_positions"))
            .withColumn("pct", F.col("n_positions") * 100.0 / total))

"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtopics.llm.tables import stored


def _link_to_least(links: DataFrame) -> DataFrame:
    """Link every member of a node's neighbourhood to the least node in it.

    ``links`` holds ``node`` and ``other``.  The least neighbour is an aggregate and the
    members are joined to it, so a node with very many links is never gathered in one place.
    """
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.withColumn("least", F.least("node", "least")), "node")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` with ``component``, the least node that it can reach.

    ``links`` holds pairs ``a``, ``b`` in any order; loops and repeated pairs are allowed.
    Two steps alternate until nothing changes: larger neighbours move to the least
    neighbour of a node, then smaller ones do.  Both keep the components as they are, and
    the number of rounds grows with the logarithm of their size.
    """
    links = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .where("node <> other").distinct(), "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select("node", F.col("other").alias("component")).unionByName(
                links.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct())
        before = state
        both = links.union(links.select("other", "node"))
        larger = (_link_to_least(both).where("other > node")
                  .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        smaller = _link_to_least(larger)
        links = stored(
            smaller.select(F.col("other").alias("node"), F.col("least").alias("other"))
            .union(smaller.select("node", F.col("least").alias("other")))
            .where("node <> other").distinct(), "components")

"""Frequent sequences: items that many lists have in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_sequences(lists: DataFrame, least: int) -> DataFrame:
    """Sequences that at least ``least`` lists of a group contain, with or without items between.

    ``lists`` has ``group`` and ``items``.  Returns ``group``, ``path`` and ``n``, how many lists hold it.

    Sequences grow by one item a round.  For each list, only what follows the first place of a
    sequence is kept, and equal rests are counted together.  A sequence is continued only if it
    is frequent itself, since no longer one can be in more lists.
    """
    open_ = lists.select("group", F.array().cast("array<string>").alias("path"), F.col("items").alias("rest")).groupBy(
        "group", "path", "rest").agg(F.count("*").alias("n"))
    found = None
    while True:
        grown = open_.select("group", "path", "rest", "n", F.explode(F.array_distinct("rest")).alias("item"))
        after = F.slice("rest", F.array_position("rest", F.col("item")).cast("int") + 1, F.size("rest"))
        grown = (grown.select("group", F.concat("path", F.array("item")).alias("path"), after.alias("rest"), "n")
                 .groupBy("group", "path", "rest").agg(F.sum("n").alias("n")))
        grown = grown.checkpoint()
        frequent = grown.groupBy("group", "path").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
        found = frequent if found is None else found.union(frequent)
        open_ = grown.where(F.size("rest") > 0).join(frequent.select("group", "path"), ["group", "path"], "left_semi")
        if open_.isEmpty():
            return found

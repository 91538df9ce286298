"""Graphs as tables of links: groups that hang together, and scores passed along links.

Both repeat a join and an aggregate until nothing changes.  Each round is stored in the shared
checkpoint folder, so plans stay short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The share of a score that is passed on along links.
DAMPING = 0.85
#: Largest relative error of a score.
SCORE_ERROR = 2e-5
#: Times that scores are passed on before they are stored.
_STEPS = 4


def linked_groups(holders: DataFrame) -> DataFrame:
    """The group of each ``node``: the smallest node linked to it through shared marks.

    ``holders`` has ``node`` and ``mark``; nodes with a common mark are linked, however many there
    are.  Every round a node takes the smallest group among the holders of its marks, and then the
    group of that node, so groups grow together in about as many rounds as their size has digits.
    """
    holders = holders.distinct().checkpoint()
    groups = holders.select("node").distinct().withColumn("group", F.col("node"))
    while True:
        least = holders.join(groups, "node").groupBy("mark").agg(F.min("group").alias("least"))
        nearest = holders.join(least, "mark").groupBy("node").agg(F.min("least").alias("near"))
        # The name of a group is a node, which may itself have moved on.
        further = nearest.select(F.col("node").alias("near"), F.col("near").alias("next"))
        moved = (groups.join(nearest, "node").join(further, "near")
                 .select("node", F.col("next").alias("group"), (F.col("next") != F.col("group")).alias("moved"))).checkpoint()
        groups = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return groups


def source_scores(moves: DataFrame) -> DataFrame:
    """Score nodes by what they send: a node passes its score to those it received from.

    ``moves`` has ``source``, ``target`` and ``n``, one row for each pair.  Each node divides
    ``DAMPING`` of its score among its sources by their moves, or among all nodes if it received
    none; the rest comes from all nodes alike.  Returns ``node``, ``n_sent``, ``n_received`` and
    ``score``; scores sum to 1.

    What goes to all nodes alike only scales the scores, so the smaller system
    ``y = 1 + DAMPING * passed(y)`` is solved and scaled at the end.  If one more step changes no
    value by more than ``SCORE_ERROR``, no value is off by a larger share.
    """
    node = lambda name, sign: F.struct(F.col(name).alias("node"), F.when(F.lit(sign), F.col("n")).otherwise(0).alias("n_sent"),
                                       F.when(F.lit(sign), 0).otherwise(F.col("n")).alias("n_received"))
    nodes = (moves.select(F.inline(F.array(node("source", True), node("target", False)))).groupBy("node")
             .agg(F.sum("n_sent").alias("n_sent"), F.sum("n_received").alias("n_received"))).checkpoint()
    received = nodes.select(F.col("node").alias("target"), "n_received")
    shares = moves.join(received, "target").select(
        "source", F.col("target").alias("node"), (DAMPING * F.col("n") / F.col("n_received")).alias("share")).checkpoint()
    scores, growth_before = nodes.select("node", F.lit(1.0).alias("score")), None
    while True:
        for _ in range(_STEPS):
            passed = (shares.join(scores.select("node", "score"), "node").groupBy("source")
                      .agg(F.sum(F.col("share") * F.col("score")).alias("passed")).withColumnRenamed("source", "node"))
            scores = (scores.select("node", F.col("score").alias("before")).join(passed, "node", "left")
                      .select("node", "before", (1 + F.coalesce("passed", F.lit(0.0))).alias("score")))
        scores = scores.checkpoint()
        change = F.col("score") - F.col("before")
        largest, growth, total = scores.agg(F.max(F.abs(change)), F.sum(change), F.sum("score")).first()
        if largest is None or largest <= SCORE_ERROR:
            return nodes.join(scores, "node").select("node", "n_sent", "n_received", (F.col("score") / F.lit(total)).alias("score"))
        # Later steps change the scores by ever less, at a steady rate; go there at once.
        if growth_before and 0 < growth / growth_before < 1:
            rate = (growth / growth_before) ** (1 / _STEPS)
            scores = scores.withColumn("score", F.col("score") + change * min(rate, DAMPING) / (1 - min(rate, DAMPING)))
            growth_before = None
        else:
            growth_before = growth

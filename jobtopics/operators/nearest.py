"""Nearest texts: labels within a few typing errors, and names that share telling words."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def cleaned(text: str) -> Column:
    """Text without outer spaces, with single inner ones, and A to Z in lower case."""
    return F.translate(F.regexp_replace(F.trim(text), " +", " "), UPPER, LOWER)


def within_edits(texts: DataFrame, labels: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of ``text`` and ``label`` at most ``edits`` characters apart, with their ``distance``.

    A label is cut into one part more than there may be edits.  Then at least one part stands
    unchanged in the text, moved by no more than the number of edits, so pairs are found by
    equal parts instead of comparing all texts with all labels.
    """
    parts = edits + 1
    # Part i of a text of n characters begins at i * n / parts, rounded down.
    begin = lambda part, length: F.floor(part * length / parts).cast("int")
    number = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part")
    first, last = begin(F.col("part"), F.col("length")), begin(F.col("part") + 1, F.col("length"))
    held = (labels.select("label", F.length("label").alias("length"), number)
            .select("label", "length", "part", F.substring("label", first + 1, last - first).alias("piece")))
    size = F.length("text")
    tried = (texts.select("text", F.explode(F.sequence(F.greatest(size - edits, F.lit(0)), size + edits)).alias("length"))
             .select("text", "length", number).select("*", F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("moved"))
             .where((first + F.col("moved") >= 0) & (last + F.col("moved") <= size))
             .select("text", "length", "part", F.substring("text", first + F.col("moved") + 1, last - first).alias("piece")).distinct())
    return (tried.join(held, ["length", "part", "piece"]).select("text", "label").distinct()
            .withColumn("distance", F.levenshtein("text", "label", edits)).where("distance >= 0"))


def similar_by_words(rows: DataFrame, known: DataFrame, n: int) -> DataFrame:
    """For each name of ``rows``, the ``n`` names of ``known`` whose words are most alike.

    Both have a column ``name``, without repeats.  Names are compared by the cosine of their
    weighted words, rounded to six decimals; a word weighs more the fewer names have it.  Only names
    with a common word meet.  Returns ``name``, ``other``, ``similarity`` and ``rank``.
    """
    both = rows.select("name", F.lit(False).alias("known")).union(known.select("name", F.lit(True)))
    total = both.count()
    words = F.array_distinct(F.filter(F.split(F.translate("name", UPPER, LOWER), " "), lambda word: word != ""))
    words = both.select("name", "known", F.explode(words).alias("word"))
    weights = words.groupBy("word").agg(F.log(1 + F.lit(total) / F.count("*")).alias("weight"))
    index = words.join(weights, "word")
    lengths = index.groupBy("name", "known").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
    index = index.join(lengths, ["name", "known"]).select("name", "known", "word", (F.col("weight") / F.col("length")).alias("share")).checkpoint()
    others = index.where("known").select("word", F.col("name").alias("other"), F.col("share").alias("other_share"))
    best = Window.partitionBy("name").orderBy(F.desc("similarity"), "other")
    return (index.where("not known").join(others, "word").groupBy("name", "other")
            .agg(F.round(F.sum(F.col("share") * F.col("other_share")), 6).alias("similarity")).where("similarity > 0")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n))

"""Mix sources to target weights with a curriculum: weights that change during training.

Each source has a schedule, its weight at equally spaced times of training.  The
integral of the schedule up to a time is the demand for the source's words by then.
A document that begins after a given number of its source's words is due when the
demand reaches that number, so inverting the demand gives its position in training,
and sorting all documents by position mixes the sources as scheduled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from jobtopics.llm.tables import read_documents, restored, row_numbered, set_aside, shuffle_partitions, stored
from jobtopics.llm.words import column_slices, find_words, text_bytes

#: Most times that a source is repeated to reach its target.
MAX_REPEATS = 3
#: Mean weights of the sources in order of their names, repeating.
WEIGHTS = (1.0, 2.0, 3.0)
#: What is known of a document's place in its source, beside its size.
_ADDED = ["source_size", "target", "schedule", "before", "taken"]
#: How far weights change: from (1 - RAMP) to (1 + RAMP) times the mean, or back.
RAMP = 0.5


@F.arrow_udf(LongType())
def count_words(text: pa.Array) -> pa.Array:
    counts = [np.diff(find_words(*text_bytes(part), hashed=False).first) for part in column_slices(text)]
    return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))


def ramped_schedules(sources: DataFrame) -> DataFrame:
    """Schedules with the mean ``WEIGHTS``: every other source fades in, the rest fade out.

    Sources are ordered by name in code points, null last.  There is one row per source,
    so numbering them in one task is cheap.
    """
    rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    mean = F.get(F.lit(list(WEIGHTS)), rank % len(WEIGHTS))
    ramp = F.when(rank % 2 == 0, F.lit(RAMP)).otherwise(F.lit(-RAMP))
    return sources.select("source", F.array(mean * (1 - ramp), mean, mean * (1 + ramp)).alias("schedule"))


def _mean_weight(schedule: Column) -> Column:
    """The integral of a schedule over training, which lasts from 0 to 1."""
    inner = F.aggregate(schedule, F.lit(0.0), lambda total, weight: total + weight)
    ends = (F.element_at(schedule, 1) + F.element_at(schedule, -1)) / 2
    return (inner - ends) / (F.size(schedule) - 1)


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target``, the words that each source is to give.

    Targets share all words by mean weight.  None is above ``max_repeats`` times the
    source's size; what is cut off goes to the others by weight, until none is above.
    That fixed point is ``least(limit, level * weight)``; the level is the highest share
    per weight that is left when sources reach their limits in turn.
    """
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    fill = limit / F.col("weight")
    filled = W.orderBy(fill, F.col("source").asc_nulls_last())
    every = W.partitionBy()
    before = filled.rowsBetween(W.unboundedPreceding, -1)
    left = F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(filled.rowsBetween(0, W.unboundedFollowing))
    return (sources.withColumn("weight", _mean_weight(F.col("schedule")))
            .withColumn("level", left / weight_left)
            .withColumn("target", F.least(limit, F.max("level").over(every) * F.col("weight")))
            .drop("weight", "level"))


def _due(schedule: Column, share: Column) -> Column:
    """When a source's demand reaches ``share`` of its total, from 0 to 1."""
    n = F.size(schedule) - 1
    area = lambda i: (F.get(schedule, i) + F.get(schedule, i + 1)) / 2
    reached = F.transform(F.sequence(F.lit(0), n), lambda i: F.aggregate(
        F.slice(F.transform(F.sequence(F.lit(0), n - 1), area), 1, i), F.lit(0.0), lambda a, b: a + b))
    # Let-bindings: each step names what the next one uses.
    bind = lambda value, then: F.get(F.transform(F.array(value), then), 0)
    return bind(reached, lambda sums: bind(
        share * F.element_at(sums, -1), lambda wanted: bind(
            F.least(n - 1, F.size(F.filter(sums, lambda s: s <= wanted)) - 1), lambda i: bind(
                F.struct((wanted - F.get(sums, i)).alias("rest"), F.get(schedule, i).alias("a"),
                         F.get(schedule, i + 1).alias("b")),
                lambda x: (i + F.coalesce(F.try_divide(2 * x["rest"], x["a"] + F.sqrt(F.greatest(
                    F.lit(0.0), x["a"] * x["a"] + 2 * (x["b"] - x["a"]) * x["rest"]))), F.lit(0.0))) / n))))


def place_in_sources(docs: DataFrame, schedules=ramped_schedules, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add to each row where it stands in its source and how much of the source is taken.

    New columns, which replace any of the same name: ``size`` (words of the text, 0 for
    null), ``source_size``, ``target``, ``schedule``, ``before`` (words of the source ahead
    of the document, in an order drawn by a hash) and ``taken`` (words that
    the mix takes from the document, repeats counted).  A null source is a source.  Texts are
    taken whole: the last one that a source gives is taken if more than half of it is wanted.

    Sources are dealt to parts of about equal size, so a source that holds most rows is
    spread over many tasks.
    """
    spark = docs.sparkSession
    docs, read = docs.drop("size", *_ADDED), ["doc_id", "source", "text"]
    columns, docs = docs.columns, set_aside(docs, read)
    counts = stored(docs.groupBy("source").agg(F.count("*").alias("_rows")), "source_rows")
    total = counts.agg(F.sum("_rows")).first()[0] or 1
    parts = F.ceil(F.col("_rows") * (4 * shuffle_partitions(spark)) / total)
    counts = counts.select(F.col("source").alias("_source"), parts.alias("_parts"))
    draw = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1)
    dealt = (docs.withColumn("size", count_words("text"))
             .join(counts, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
             .withColumn("_draw", draw)
             .withColumn("_part", F.floor(F.col("_draw") / 2.0**63 * F.col("_parts"))))

    sums = stored(dealt.groupBy("source", "_part").agg(F.sum("size").alias("_size")), "source_parts")
    sizes = sums.groupBy("source").agg(F.sum("_size").alias("source_size"))
    weighed = schedules(sizes.select("source")).withColumnRenamed("source", "_source")
    targets = source_targets(sizes.join(weighed, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"),
                             max_repeats)
    ahead = F.sum("_size").over(W.partitionBy("source").orderBy("_part")) - F.col("_size")
    starts = sums.select(F.col("source").alias("_source"), F.col("_part").alias("_at"), ahead.alias("_ahead"))
    starts = stored(starts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("source"), "source_starts")

    order = W.partitionBy("source", "_part").orderBy("_draw", "doc_id", "size")
    placed = (dealt.withColumn("_sum", F.sum("size").over(order.rowsBetween(W.unboundedPreceding, 0)))
              .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_at")))
              .withColumn("before", F.col("_ahead") + F.col("_sum") - F.col("size")))
    words = F.round("target").cast("long")
    whole = F.coalesce(F.try_divide(words, F.col("source_size")).cast("long"), F.lit(0))
    rest = words - whole * F.col("source_size") - F.col("before")
    return (placed.withColumn("taken", F.col("size") * (whole + F.when(2 * rest > F.col("size"), 1).otherwise(0)))
            .select(*restored(columns, read), "size", *_ADDED))


def _copies(placed: DataFrame) -> DataFrame:
    """One row for each time that the mix takes a document, and one for each that it leaves out.

    Adds ``copy``, ``ahead`` (words that the source gives before) and ``due``, the time in training at
    which the source's demand reaches them, from 0 to 1; null for documents left out.
    """
    times = F.coalesce(F.try_divide("taken", "size").cast("int"), F.lit(0))
    copies = (placed.withColumn("copy", F.explode(F.sequence(F.lit(0), F.greatest(times, F.lit(1)) - 1)))
              .withColumn("ahead", F.col("copy") * F.col("source_size") + F.col("before")))
    return copies.withColumn("due", F.when(F.col("taken") > 0, _due(F.col("schedule"), F.least(
        F.lit(1.0), F.col("ahead") / F.col("target")))))


def mixed_documents(docs: DataFrame, schedules=ramped_schedules, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents in training order, with the columns of ``docs``.

    A document appears whole, once for each time that the mix takes it.  Texts without words
    are left out.
    """
    read = ["doc_id", "source", "text"]
    copies = _copies(place_in_sources(set_aside(docs, read), schedules, max_repeats)).where("taken > 0")
    return (copies.repartitionByRange("due", "source", "ahead").sortWithinPartitions("due", "source", "ahead")
            .select(restored(docs.columns, read)))


def training_positions(docs: DataFrame, schedules=ramped_schedules, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """What the mix takes from each document, and its first ``position`` in training order, from 0.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Returns ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` and ``position``, one row per row; the position is null if the document is left out.
    """
    found = _copies(place_in_sources(docs.select("doc_id", "source", "text"), schedules, max_repeats)).select(
        "doc_id", "source", "size", "source_size", "target", "taken", "copy", "due", "ahead")
    numbered = row_numbered(found, F.col("due").asc_nulls_last(), F.col("source"), F.col("ahead"), F.col("doc_id"), name="position")
    return numbered.where("copy = 0").select("doc_id", "size", "source_size", "target", "taken",
                                             F.when(F.col("taken") > 0, F.col("position")).alias("position"))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the mix takes from every document, and where it comes in training."""
    return training_positions(read_documents(spark, base_dir))

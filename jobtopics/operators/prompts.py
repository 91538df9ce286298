"""Role triples, readable labels, prompts, row positions, shards and token budgets.

The classifier inputs are the distinct role triples of clean positions.  They
get a dense 0-based ``row_position`` in a fixed sort order, which numbers the
batches and shards of a classification run and makes a stopped run resumable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtopics.sources.tables import ROLE_TRIPLE

# Prompt template of the role-title classifier; '{role}' is the placeholder.
ROLE_TEMPLATE = "Role: {role}\nReturn JSON with sasb_categories and confidence."
ROLE_PLACEHOLDER = "{role}"

# Rows per multi-row prompt and output tokens budgeted per batch.
BATCH_SIZE = 10
OUTPUT_TOKENS_PER_BATCH = 500

# A token: a maximal run of letters and digits, or one other non-blank character.
TOKEN_PATTERN = r"(?U)[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"


def non_empty(col: str) -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def role_combinations(clean: DataFrame, cols=ROLE_TRIPLE) -> DataFrame:
    """Distinct triples where no level is null or ''; values compared exactly.

    ``distinct`` aggregates partially before the shuffle, so each task sends one
    row per triple it saw, however many positions share it.
    """
    cond = non_empty(cols[0])
    for c in cols[1:]:
        cond = cond & non_empty(c)
    return clean.select(*cols).filter(cond).distinct()


def role_label(a: str = "role_k1500", b: str = "role_k5000", c: str = "role_k10000") -> Column:
    """Join the three levels with ' - ', dropping a level equal to the one before it."""
    parts = F.array(F.col(a),
                    F.when(F.col(b) != F.col(a), F.col(b)),
                    F.when(F.col(c) != F.col(b), F.col(c)))
    return F.array_join(parts, " - ")


def with_role_label(triples: DataFrame) -> DataFrame:
    return triples.withColumn("role_label", role_label())


def render_prompt(label: Column, template: str = ROLE_TEMPLATE,
                  placeholder: str = ROLE_PLACEHOLDER) -> Column:
    """``template`` with every ``placeholder`` replaced by ``label`` in one pass
    (a placeholder inside the label is not expanded again)."""
    return F.replace(F.lit(template), F.lit(placeholder), label)


def with_row_position(df: DataFrame, order_cols, name: str = "row_position") -> DataFrame:
    """Add a dense 0-based rank in ``order_cols`` order without a single-partition window.

    The sorted rows are checkpointed (a range-partitioned sort, lineage cut in
    the session's checkpoint folder), so partition contents are fixed.  Each
    row's rank is the number of rows in earlier partitions plus its index in its
    own partition; the per-partition counts are one row per partition.
    """
    spark = df.sparkSession
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    counts = sorted(tuple(r) for r in tagged.groupBy("_pid").count().collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets.append((pid, total))
        total += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (tagged.join(F.broadcast(off), on="_pid", how="left")
            .select(*df.columns, (F.col("_offset") + index).alias(name)))


def shard_rows(positioned: DataFrame, k: int) -> DataFrame:
    """Strided shards: shard = row_position mod k."""
    return positioned.withColumn("shard", F.pmod(F.col("row_position"), F.lit(k)).cast("int"))


def batch_prompts(labelled: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Numbered multi-row prompts: ``size`` labels per group, lines '<i>. <label>'.

    A group holds at most ``size`` rows, so its lines are gathered in one task
    and ordered by row_position there.
    """
    g = F.floor(F.col("row_position") / size).cast("bigint")
    lines = (labelled.select(g.alias("group_id"), "row_position", "role_label")
             .groupBy("group_id")
             .agg(F.array_sort(F.collect_list(F.struct("row_position", "role_label"))).alias("_rows")))
    numbered = F.transform(F.col("_rows"), lambda r, i: F.concat(
        (i + 1).cast("string"), F.lit(". "), r["role_label"]))
    return lines.select("group_id", F.size("_rows").cast("int").alias("n_rows"),
                        F.array_join(numbered, "\n").alias("prompt"))


def token_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(TOKEN_PATTERN))


def token_budget(prompts: DataFrame, output_per_batch: int = OUTPUT_TOKENS_PER_BATCH) -> DataFrame:
    """Batches, input tokens of all prompts, budgeted output tokens and their sum."""
    agg = prompts.agg(F.count(F.lit(1)).alias("n_batches"),
                      F.coalesce(F.sum(token_count(F.col("prompt"))), F.lit(0)).cast("bigint")
                      .alias("input_tokens"))
    out = (F.col("n_batches") * output_per_batch).cast("bigint")
    return agg.select("n_batches", "input_tokens", out.alias("output_tokens"),
                      (F.col("input_tokens") + out).alias("total_tokens"))


def pending(inputs: DataFrame, done: DataFrame, keys) -> DataFrame:
    """Input rows without any done row of the same keys (exact equality)."""
    return inputs.join(done.select(*keys).distinct(), on=list(keys), how="left_anti")


def distinct_report(triples: DataFrame, cols=ROLE_TRIPLE) -> DataFrame:
    """Per column: number of distinct values and the line
    '<column> (<n> values): "a", "b", ...' with values in code-point order.

    One line per column is the report's format, so each line gathers that
    column's distinct values (bounded by the role vocabulary of the level).
    """
    parts = [triples.select(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols]
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    grouped = (values.distinct().groupBy("column")
               .agg(F.array_sort(F.collect_list("value")).alias("_values")))
    n = F.size("_values").cast("bigint")
    quoted = F.transform("_values", lambda v: F.concat(F.lit('"'), v, F.lit('"')))
    line = F.concat(F.col("column"), F.lit(" ("), n.cast("string"), F.lit(" values): "),
                    F.array_join(quoted, ", "))
    return grouped.select("column", n.alias("n_values"), line.alias("line"))

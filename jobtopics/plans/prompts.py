"""Jobs preparing and running the role-title classifier, and role profiles.

The classifier input is the set of distinct role triples of clean positions,
numbered in sort order; prompts, batches, shards and the resume set all hang
off that numbering.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.operators import classify as cl
from jobtopics.operators import profile
from jobtopics.operators import prompts as pr
from jobtopics.plans.common import clean, table
from jobtopics.plans.sql_common import CLEAN_POSITIONS_CTE
from jobtopics.session import run_folder
from jobtopics.sources.sinks import write_parquet, write_text_lines
from jobtopics.sources.tables import ROLE_COLUMNS, ROLE_TRIPLE

# Strided shards of a classification run.
SHARDS = 6


def triples(spark: SparkSession, base_dir: str) -> DataFrame:
    return pr.role_combinations(clean(spark, base_dir))


def positioned_triples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triples with their 0-based row_position in sort order and their label."""
    return pr.with_role_label(pr.with_row_position(triples(spark, base_dir), ROLE_TRIPLE))


def role_combinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct role triples of clean positions: the classifier's inputs."""
    return triples(spark, base_dir)


def role_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Readable label of each triple, consecutive repeats dropped."""
    return pr.with_role_label(triples(spark, base_dir))


def render_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One filled prompt per triple."""
    return role_labels(spark, base_dir).select(
        *ROLE_TRIPLE, pr.render_prompt(F.col("role_label")).alias("prompt"))


def shard_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triples with their row_position and strided shard (k = 6)."""
    return pr.shard_rows(pr.with_row_position(triples(spark, base_dir), ROLE_TRIPLE), SHARDS) \
        .select(*ROLE_TRIPLE, "row_position", "shard")


def batch_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels ten at a time as numbered multi-row prompts."""
    return pr.batch_prompts(positioned_triples(spark, base_dir))


def token_budget(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens a classification run of all triples would send and receive."""
    return pr.token_budget(batch_prompts(spark, base_dir))


def resume_pending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Triples with no reply row yet (a null or unparsed reply counts as done)."""
    return pr.pending(triples(spark, base_dir), table(spark, base_dir, "role_replies"), ROLE_TRIPLE)


def role_title_classification(spark: SparkSession, base_dir: str, out_path: str | None = None,
                              model=None, shards: int = SHARDS) -> DataFrame:
    """Classify every triple's prompt with ``model`` (default: the offline
    category-name model), in strided shards, appending replies to ``out_path``.

    Rerunning with the same ``out_path`` sends only triples without a reply row.
    Output: row_position, the triple, shard, reply, replied_at.
    """
    path = out_path or run_folder(spark, "role_replies")
    inputs = positioned_triples(spark, base_dir).select(
        "row_position", *ROLE_TRIPLE, pr.render_prompt(F.col("role_label")).alias("prompt"))
    stored = cl.classify(inputs, "prompt", model or cl.CategoryNameModel(), path,
                         key=ROLE_TRIPLE, shards=shards, backoff=1.0)
    return stored.select("row_position", *ROLE_TRIPLE, "reply", "replied_at", "shard")


def distinct_report(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Distinct values of each classifier input column, as a table and as text lines."""
    path = out_path or run_folder(spark, "distinct_report")
    write_parquet(pr.distinct_report(triples(spark, base_dir)), f"{path}/table")
    stored = spark.read.parquet(f"{path}/table")
    write_text_lines(stored.orderBy("column"), f"{path}/lines")
    return stored


def level_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct non-empty roles at each of the eight granularities."""
    return profile.level_cardinality(clean(spark, base_dir))


def approx_level_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct roles per granularity (HyperLogLog++)."""
    return profile.approx_level_cardinality(clean(spark, base_dir))


def approx_jobs_per_role_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of positions per fine role."""
    return profile.approx_role_size_quantiles(clean(spark, base_dir))


# ---- SQL restatements -------------------------------------------------------------

_TRIPLES_CTE = CLEAN_POSITIONS_CTE + """,
triples AS (
  SELECT DISTINCT role_k1500, role_k5000, role_k10000 FROM clean
  WHERE role_k1500 IS NOT NULL AND role_k1500 <> '' AND role_k5000 IS NOT NULL
    AND role_k5000 <> '' AND role_k10000 IS NOT NULL AND role_k10000 <> ''),
labelled AS (
  SELECT *, concat_ws(' - ', role_k1500,
                      CASE WHEN role_k5000 <> role_k1500 THEN role_k5000 END,
                      CASE WHEN role_k10000 <> role_k5000 THEN role_k10000 END) AS role_label,
         row_number() OVER (ORDER BY role_k1500, role_k5000, role_k10000) - 1 AS row_position
  FROM triples),
batches AS (
  SELECT row_position // 10 AS group_id, CAST(count(*) AS INTEGER) AS n_rows,
         string_agg(CAST(row_position % 10 + 1 AS VARCHAR) || '. ' || role_label, chr(10)
                    ORDER BY row_position) AS prompt
  FROM labelled GROUP BY 1)"""

ROLE_COMBINATIONS_SQL = "WITH " + _TRIPLES_CTE + " SELECT * FROM triples"
ROLE_LABELS_SQL = ("WITH " + _TRIPLES_CTE
                   + " SELECT role_k1500, role_k5000, role_k10000, role_label FROM labelled")
RENDER_PROMPTS_SQL = "WITH " + _TRIPLES_CTE + """ SELECT role_k1500, role_k5000, role_k10000,
  replace('Role: {role}' || chr(10) || 'Return JSON with sasb_categories and confidence.',
          '{role}', role_label) AS prompt FROM labelled"""
SHARD_ROWS_SQL = "WITH " + _TRIPLES_CTE + """ SELECT role_k1500, role_k5000, role_k10000,
  row_position, CAST(row_position % 6 AS INTEGER) AS shard FROM labelled"""
BATCH_PROMPTS_SQL = "WITH " + _TRIPLES_CTE + " SELECT * FROM batches"
TOKEN_BUDGET_SQL = "WITH " + _TRIPLES_CTE + r""" SELECT count(*) AS n_batches,
  coalesce(sum(len(regexp_extract_all(prompt, '[\pL\pN]+|[^\pL\pN\s]'))), 0) AS input_tokens,
  500 * count(*) AS output_tokens,
  coalesce(sum(len(regexp_extract_all(prompt, '[\pL\pN]+|[^\pL\pN\s]'))), 0) + 500 * count(*) AS total_tokens
FROM batches"""
RESUME_PENDING_SQL = "WITH " + _TRIPLES_CTE + """ SELECT * FROM triples t WHERE NOT EXISTS (
  SELECT 1 FROM role_replies r WHERE r.role_k1500 = t.role_k1500 AND r.role_k5000 = t.role_k5000
    AND r.role_k10000 = t.role_k10000)"""
DISTINCT_REPORT_SQL = "WITH " + _TRIPLES_CTE + """, vals AS (
  SELECT DISTINCT 'role_k1500' AS col, role_k1500 AS v FROM triples
  UNION ALL SELECT DISTINCT 'role_k5000', role_k5000 FROM triples
  UNION ALL SELECT DISTINCT 'role_k10000', role_k10000 FROM triples)
SELECT col AS "column", count(*) AS n_values,
       col || ' (' || count(*) || ' values): ' || string_agg('"' || v || '"', ', ' ORDER BY v) AS line
FROM vals GROUP BY col"""
LEVEL_CARDINALITY_SQL = "WITH " + CLEAN_POSITIONS_CTE + " " + " UNION ALL ".join(
    f"SELECT '{c}' AS level, count(DISTINCT nullif({c}, '')) AS n_distinct FROM clean"
    for c in ROLE_COLUMNS)

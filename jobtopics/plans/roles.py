"""Jobs on classifier results and the two-step role mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.functions.categories import CATEGORIES
from jobtopics.operators import mapping as mp
from jobtopics.operators import results as res
from jobtopics.operators.positions import clean_positions
from jobtopics.plans.common import materialize, table
from jobtopics.plans.sql_common import CLEAN_POSITIONS_CTE
from jobtopics.session import run_folder
from jobtopics.sources.sinks import write_csv, write_parquet
from jobtopics.sources.tables import read_csv_table

SETTINGS = mp.DEFAULT_SETTINGS


def role_results_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return res.role_results(table(spark, base_dir, "role_replies"))


def description_results_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return res.description_results(table(spark, base_dir, "description_replies"))


def role_results(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge the sharded role-classifier outputs in row order and validate each reply.

    The merged results are stored as CSV with lists as JSON text, and returned.
    """
    merged = res.merge_shards(role_results_of(spark, base_dir))
    path = out_path or run_folder(spark, "role_results")
    write_csv(merged, path)
    schema = ("row_position bigint, role_k1500 string, role_k5000 string, role_k10000 string, "
              "sasb_categories string, confidence string, parsed boolean")
    stored = read_csv_table(spark, path, schema)
    return stored.withColumn("sasb_categories",
                             F.from_json("sasb_categories", "array<string>"))


def description_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """One validated category list per position from its latest description replies."""
    return description_results_of(spark, base_dir)


def role_union(spark: SparkSession, base_dir: str) -> DataFrame:
    return res.role_category_union(role_results_of(spark, base_dir))


def role_category_union(spark: SparkSession, base_dir: str) -> DataFrame:
    """Union of the title classifier's categories per fine role, with its source."""
    return role_union(spark, base_dir)


def categories_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct categories produced by any classifier output."""
    return res.categories_seen(role_results_of(spark, base_dir),
                               description_results_of(spark, base_dir))


def category_hit_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each category in the title classifier's validated replies."""
    return res.category_counts(role_results_of(spark, base_dir))


def ncats_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distribution of the number of categories per description-classified position."""
    return res.list_length_distribution(description_results_of(spark, base_dir))


def sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description-classified jobs with their fine role, materialized once.

    Only the classified positions are needed, so the raw rows are cut to their
    ids before the latest-version step (which is keyed by position_id, so the
    result is the same) instead of cleaning the whole position table.  The
    table is bounded by the classifier output and feeds the rates, sizes and
    job counts of the mapping, so it is stored once rather than recomputed by
    each of them.
    """
    results = description_results_of(spark, base_dir)
    raw = table(spark, base_dir, "job_positions").join(
        results.select("position_id"), on="position_id", how="left_semi")
    positions = clean_positions(raw, table(spark, base_dir, "firm_links"))
    return materialize(mp.sampled_jobs(results, positions))


def unmatched_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sampled jobs whose fine role the title classifier left without categories."""
    return mp.unmatched_jobs(sampled(spark, base_dir), role_union(spark, base_dir))


def rates_and_sizes(spark: SparkSession, base_dir: str):
    return mp.category_rates(sampled(spark, base_dir), role_union(spark, base_dir))


def category_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per unmatched role and category: share of its sampled jobs tagged with it."""
    return rates_and_sizes(spark, base_dir)[0]


def top_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most frequent description category of each unmatched role, with its rate."""
    rates, sizes = rates_and_sizes(spark, base_dir)
    return mp.top_category(rates, sizes)


def fallback(spark: SparkSession, base_dir: str, settings: mp.MappingSettings = SETTINGS) -> DataFrame:
    rates, sizes = rates_and_sizes(spark, base_dir)
    return mp.assign_fallback(rates, sizes, settings)


def assign_fallback(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories for unmatched roles by description hit rate (min sample size, rate threshold)."""
    return fallback(spark, base_dir)


def mapping_of(spark: SparkSession, base_dir: str, settings: mp.MappingSettings = SETTINGS,
               jobs: DataFrame | None = None) -> DataFrame:
    """The final role mapping as a plan over the (stored) sampled jobs."""
    jobs = jobs if jobs is not None else sampled(spark, base_dir)
    union = role_union(spark, base_dir)
    rates, sizes = mp.category_rates(jobs, union)
    return mp.role_mapping(union, mp.assign_fallback(rates, sizes, settings), mp.jobs_per_role(jobs))


def role_mapping(spark: SparkSession, base_dir: str, out_path: str | None = None,
                 settings: mp.MappingSettings = SETTINGS) -> DataFrame:
    """Write the final role mapping and return the stored table.

    The count of unmatched roles without any sampled job (left out of the
    mapping) is written beside it as ``unmatched_without_jobs``.
    """
    path = out_path or run_folder(spark, "role_mapping")
    jobs = sampled(spark, base_dir)
    write_parquet(mapping_of(spark, base_dir, settings, jobs), f"{path}/mapping")
    union = role_union(spark, base_dir)
    _, sizes = mp.category_rates(jobs, union)
    write_parquet(mp.unmatched_without_jobs(union, sizes).agg(F.count(F.lit(1)).alias("n_roles")),
                  f"{path}/unmatched_without_jobs")
    return spark.read.parquet(f"{path}/mapping")


def threshold_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched roles the fallback would map at each cutoff 0.1..0.8 (MIN_N 10)."""
    fb = fallback(spark, base_dir, mp.MappingSettings(min_n=10, min_rate=SETTINGS.min_rate))
    union = role_union(spark, base_dir)
    n_title = union.filter(F.col("source") == "gemma_role").select(F.count(F.lit(1))).scalar()
    return mp.threshold_sweep(fb, n_title, min_n=10)


def near_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unmatched roles that just missed the threshold (top rate >= 0.40)."""
    return mp.near_threshold(fallback(spark, base_dir))


def mapping_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tally of the final mapping by source."""
    return mp.mapping_report(mapping_of(spark, base_dir))


def fallback_top_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty description-mapped roles with the highest top rate."""
    return mp.top_fallback_roles(fallback(spark, base_dir), 20)


def jobs_per_role_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many fine roles have each number of sampled jobs."""
    return (mp.jobs_per_role(sampled(spark, base_dir))
            .groupBy("n_jobs").agg(F.count(F.lit(1)).alias("n_roles")))


def jobs_per_role_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of sampled jobs per fine role.

    Quantiles are exact (linear interpolation) and are taken over the
    distribution of counts weighted by frequency, so the final step reads one
    row per distinct count, not one per role.
    """
    counts = mp.jobs_per_role(sampled(spark, base_dir))
    dist = counts.groupBy("n_jobs").agg(F.count(F.lit(1)).alias("freq"))
    qs = F.percentile("n_jobs", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("freq"))
    moments = counts.agg(F.count(F.lit(1)).alias("n_roles"), F.avg("n_jobs").alias("mean"),
                         F.stddev_samp("n_jobs").alias("std"), F.min("n_jobs").alias("min"),
                         F.max("n_jobs").alias("max"))
    quant = dist.agg(qs.alias("_q"))
    return (moments.join(quant, how="left")
            .select("n_roles", "mean", "std", "min", F.col("_q")[0].alias("q25"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q75"), "max"))


# ---- SQL restatements -------------------------------------------------------------

_VALID_SQL = "[" + ", ".join("'" + c + "'" for c in CATEGORIES) + "]"

# Reply parsing restated: strip fences, decode first '{' .. last '}', else the whole rest.
_REPLY_PARSE_SQL = """
  SELECT *, CASE WHEN json_type(dec_) = 'OBJECT' THEN true ELSE false END AS ok_ FROM (
    SELECT *, CASE WHEN braced_ IS NOT NULL AND json_valid(braced_) THEN braced_::JSON
                   WHEN json_valid(rest_) THEN rest_::JSON END AS dec_ FROM (
      SELECT *, CASE WHEN strpos(rest_, '{') > 0 AND strpos(reverse(rest_), '}') > 0
                      AND length(rest_) - strpos(reverse(rest_), '}') + 1 >= strpos(rest_, '{')
                     THEN substr(rest_, strpos(rest_, '{'),
                                 length(rest_) - strpos(reverse(rest_), '}') + 2 - strpos(rest_, '{'))
                END AS braced_ FROM (
        SELECT *, regexp_replace(reply, '```(json)?', '', 'g') AS rest_ FROM {src})))"""

_CATS_SQL = """CASE WHEN ok_ AND json_type(json_extract(dec_, '$.sasb_categories')) = 'ARRAY' THEN
  list_filter(list_transform(CAST(json_extract(dec_, '$.sasb_categories') AS JSON[]),
      lambda x: CASE WHEN json_type(x) = 'VARCHAR' THEN json_extract_string(x, '$') END),
    lambda y: list_contains(""" + _VALID_SQL + """, y))
  ELSE CAST([] AS VARCHAR[]) END"""

_CONF_SQL = """CASE WHEN ok_ AND json_type(json_extract(dec_, '$.confidence')) = 'VARCHAR'
       AND json_extract_string(dec_, '$.confidence') IN ('high', 'medium', 'low')
  THEN json_extract_string(dec_, '$.confidence') ELSE 'low' END"""

ROLE_RESULTS_CTE = """role_results AS (
  SELECT row_position, role_k1500, role_k5000, role_k10000, """ + _CATS_SQL + """ AS sasb_categories,
         """ + _CONF_SQL + """ AS confidence, ok_ AS parsed
  FROM (""" + _REPLY_PARSE_SQL.replace("{src}", "role_replies") + """))"""

DESCRIPTION_RESULTS_CTE = """desc_parsed AS (
  SELECT CASE WHEN regexp_full_match(trim(position_id), '[+-]?[0-9]+')
              THEN TRY_CAST(trim(position_id) AS BIGINT) END AS pid_,
         replied_at, reply IS NULL AS null_reply_, """ + _CATS_SQL + """ AS cats_, ok_
  FROM (""" + _REPLY_PARSE_SQL.replace("{src}", "description_replies") + """)),
description_results AS (
  SELECT pid_ AS position_id,
         list_sort(list_distinct(flatten(list(cats_)))) AS sasb_categories,
         bool_or(null_reply_ OR ok_) AS parsed
  FROM (SELECT *, max(replied_at) OVER (PARTITION BY pid_) AS latest_ FROM desc_parsed
        WHERE pid_ IS NOT NULL)
  WHERE replied_at = latest_ GROUP BY pid_)"""

ROLE_UNION_CTE = """role_union AS (
  SELECT role_k10000, list_sort(list_distinct(flatten(list(sasb_categories)))) AS sasb_categories
  FROM role_results WHERE role_k10000 IS NOT NULL AND role_k10000 <> '' GROUP BY role_k10000),
sampled AS (
  SELECT d.position_id, d.sasb_categories, c.role_k10000
  FROM description_results d JOIN clean c USING (position_id)),
unmatched AS (SELECT role_k10000 FROM role_union WHERE len(sasb_categories) = 0),
sizes AS (
  SELECT role_k10000, count(*) AS n_jobs FROM sampled
  WHERE role_k10000 IN (SELECT role_k10000 FROM unmatched) GROUP BY role_k10000),
rates AS (
  SELECT s.role_k10000, cat AS category, z.n_jobs, count(*) AS hits, count(*) / z.n_jobs AS rate
  FROM (SELECT role_k10000, unnest(list_distinct(sasb_categories)) AS cat FROM sampled
        WHERE role_k10000 IN (SELECT role_k10000 FROM unmatched)) s
  JOIN sizes z USING (role_k10000) GROUP BY s.role_k10000, cat, z.n_jobs),
top AS (
  SELECT z.role_k10000, z.n_jobs,
         coalesce(b.category, (SELECT min(category) FROM rates)) AS top_cat,
         round_even(coalesce(b.rate, 0.0), 4) AS top_rate
  FROM sizes z LEFT JOIN (
    SELECT role_k10000, arg_min(category, (-rate, category)) AS category, max(rate) AS rate
    FROM rates GROUP BY role_k10000) b USING (role_k10000)),
fallback AS (
  SELECT t.role_k10000, t.n_jobs,
         CASE WHEN t.n_jobs >= {min_n} THEN coalesce(p.cats, CAST([] AS VARCHAR[]))
              ELSE CAST([] AS VARCHAR[]) END AS sasb_categories,
         CASE WHEN t.n_jobs < {min_n} THEN 'too_few_samples'
              WHEN len(coalesce(p.cats, [])) > 0 THEN 'gemma_desc' ELSE 'below_threshold' END AS source,
         t.top_cat, t.top_rate
  FROM top t LEFT JOIN (
    SELECT role_k10000, list_sort(list(category)) AS cats FROM rates
    WHERE rate >= {min_rate} GROUP BY role_k10000) p USING (role_k10000)),
all_sizes AS (
  SELECT role_k10000, count(*) AS n_jobs FROM sampled
  WHERE role_k10000 IS NOT NULL AND role_k10000 <> '' GROUP BY role_k10000),
mapping AS (
  SELECT u.role_k10000, a.n_jobs, u.sasb_categories, 'gemma_role' AS source
  FROM role_union u LEFT JOIN all_sizes a USING (role_k10000) WHERE len(u.sasb_categories) > 0
  UNION ALL
  SELECT role_k10000, n_jobs, sasb_categories, source FROM fallback)"""

_MAPPING_WITH = ("WITH " + CLEAN_POSITIONS_CTE + ", " + ROLE_RESULTS_CTE + ", "
                 + DESCRIPTION_RESULTS_CTE + ", "
                 + ROLE_UNION_CTE.replace("{min_n}", str(SETTINGS.min_n)).replace("{min_rate}", str(SETTINGS.min_rate)) + " ")

# The WITH clause of every role statement; other statements extend it.
ROLE_SQL_WITH = _MAPPING_WITH

ROLE_RESULTS_SQL = _MAPPING_WITH + "SELECT * FROM role_results"
DESCRIPTION_RESULTS_SQL = _MAPPING_WITH + "SELECT * FROM description_results"
ROLE_CATEGORY_UNION_SQL = _MAPPING_WITH + """SELECT role_k10000, sasb_categories,
  CASE WHEN len(sasb_categories) > 0 THEN 'gemma_role' ELSE 'unmatched' END AS source FROM role_union"""
CATEGORIES_SEEN_SQL = _MAPPING_WITH + """SELECT DISTINCT category FROM (
  SELECT unnest(sasb_categories) AS category FROM role_results
  UNION ALL SELECT unnest(sasb_categories) FROM description_results)"""
CATEGORY_HIT_RATE_SQL = _MAPPING_WITH + """SELECT category, count(*) AS n,
  count(*) * 100.0 / (SELECT count(*) FROM role_results) AS pct
FROM (SELECT unnest(sasb_categories) AS category FROM role_results) GROUP BY category"""
NCATS_DISTRIBUTION_SQL = _MAPPING_WITH + """SELECT CAST(len(sasb_categories) AS INTEGER) AS n_categories,
  count(*) AS n_positions, count(*) * 100.0 / (SELECT count(*) FROM description_results) AS pct
FROM description_results GROUP BY 1"""
UNMATCHED_JOBS_SQL = _MAPPING_WITH + """SELECT position_id, role_k10000, sasb_categories FROM sampled
WHERE role_k10000 IN (SELECT role_k10000 FROM unmatched)"""
CATEGORY_RATES_SQL = _MAPPING_WITH + "SELECT * FROM rates"
TOP_CATEGORY_SQL = _MAPPING_WITH + "SELECT * FROM top"
ASSIGN_FALLBACK_SQL = _MAPPING_WITH + "SELECT * FROM fallback"
ROLE_MAPPING_SQL = _MAPPING_WITH + "SELECT * FROM mapping"
THRESHOLD_SWEEP_SQL = _MAPPING_WITH + """, cuts AS (
  SELECT unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8])::DOUBLE AS min_rate),
elig AS (SELECT * FROM fallback WHERE n_jobs >= 10)
SELECT c.min_rate, count(e.role_k10000) AS desc_assigned,
       count(e.role_k10000) + (SELECT count(*) FROM role_union WHERE len(sasb_categories) > 0) AS total_mapped,
       CASE WHEN (SELECT count(*) FROM elig) > 0
            THEN round(count(e.role_k10000) * 100.0 / (SELECT count(*) FROM elig), 1) END AS pct_of_unmatched
FROM cuts c LEFT JOIN elig e ON e.top_rate >= c.min_rate GROUP BY c.min_rate"""
NEAR_THRESHOLD_SQL = _MAPPING_WITH + """SELECT role_k10000, n_jobs, top_cat, top_rate FROM fallback
WHERE source = 'below_threshold' AND top_rate >= 0.40"""
MAPPING_REPORT_SQL = _MAPPING_WITH + """SELECT source, count(*) AS n_roles,
  count(*) FILTER (WHERE len(sasb_categories) > 0) AS n_mapped,
  round(count(*) * 100.0 / (SELECT count(*) FROM mapping), 1) AS pct_roles
FROM mapping GROUP BY source"""
FALLBACK_TOP_ROLES_SQL = _MAPPING_WITH + """SELECT CAST(row_number() OVER (ORDER BY top_rate DESC, role_k10000) AS INTEGER) AS rank,
  role_k10000, n_jobs, top_cat, top_rate FROM fallback WHERE source = 'gemma_desc'
ORDER BY top_rate DESC, role_k10000 LIMIT 20"""
JOBS_PER_ROLE_DISTRIBUTION_SQL = _MAPPING_WITH + """SELECT n_jobs, count(*) AS n_roles FROM all_sizes GROUP BY n_jobs"""
JOBS_PER_ROLE_SUMMARY_SQL = _MAPPING_WITH + """SELECT count(*) AS n_roles, avg(n_jobs) AS mean,
  stddev_samp(n_jobs) AS std, min(n_jobs) AS min, quantile_cont(n_jobs, 0.25) AS q25,
  quantile_cont(n_jobs, 0.5) AS median, quantile_cont(n_jobs, 0.75) AS q75, max(n_jobs) AS max
FROM all_sizes"""

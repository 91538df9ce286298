"""Keyword method: dictionary, hits, blocklist, deduplicated hits and firm panels.

All categories, both match modes and every start year are tagged by one job
(one scan of the positions, one match per text), not one query per category,
mode and year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from jobtopics.functions.categories import CATEGORIES
from jobtopics.functions.dates import month_of
from jobtopics.operators import keywords as kw
from jobtopics.operators import panel
from jobtopics.operators.positions import firm_identifiers, require_parsed_dates
from jobtopics.plans.common import clean, materialize, table, window_positions
from jobtopics.plans.sql_common import CLEAN_POSITIONS_CTE
from jobtopics.session import run_folder
from jobtopics.sources.sinks import write_partitioned

# Matching engine used by the jobs: "automaton" (one multi-pattern pass per
# text), "join" (broadcast nested-loop join on contains / rlike) or "auto"
# (chosen by the size of the dictionary).
ENGINE = "auto"


def _match_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cleaned_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.clean_dictionary(table(spark, base_dir, "keyword_dictionary"))


def mode_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return kw.dictionary_modes(cleaned_dictionary(spark, base_dir),
                               table(spark, base_dir, "word_keywords"))


def dictionary_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (category, keyword) pairs of the raw keyword dictionary."""
    return cleaned_dictionary(spark, base_dir)


DICTIONARY_CLEAN_SQL = """
SELECT DISTINCT category, keyword FROM (
  SELECT replace(trim(category), ' ', '_') AS category,
         replace(trim(item), '_', ' ') AS keyword
  FROM (SELECT category, unnest(string_split(coalesce(keywords, ''), ',')
                               || string_split(coalesce(generated_keywords, ''), ',')) AS item
        FROM keyword_dictionary))
WHERE keyword <> ''"""

_WORD_PAIRS_SQL = """SELECT DISTINCT replace(trim(category), ' ', '_') AS category,
       replace(trim(keyword), '_', ' ') AS keyword
FROM word_keywords WHERE replace(trim(keyword), '_', ' ') <> ''"""

DICTIONARY_MODES_SQL = """
WITH d AS (""" + DICTIONARY_CLEAN_SQL + """), w AS (""" + _WORD_PAIRS_SQL + """)
SELECT category, keyword, 'word' AS match_mode FROM w
UNION ALL
SELECT category, keyword, 'substring' FROM d
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.category = d.category AND w.keyword = d.keyword)"""


def dictionary_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned pairs with their match mode ('word' or 'substring')."""
    return mode_pairs(spark, base_dir)


def _hits(spark: SparkSession, base_dir: str, pairs: DataFrame) -> DataFrame:
    return kw.keyword_hits(window_positions(spark, base_dir), pairs, engine=ENGINE,
                           partitions=_match_partitions(spark))


def keyword_hits_substring(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose text contains a substring-mode keyword (no blocklist)."""
    pairs = mode_pairs(spark, base_dir).filter(F.col("match_mode") == "substring")
    return _hits(spark, base_dir, pairs)


def keyword_hits_word(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose text holds a whole-word keyword (no blocklist)."""
    pairs = mode_pairs(spark, base_dir).filter(F.col("match_mode") == "word")
    return _hits(spark, base_dir, pairs)


def blocked_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits removed because their keyword is blocked for their category."""
    _, blocked = kw.split_blocked(mode_pairs(spark, base_dir),
                                  table(spark, base_dir, "keyword_blocklist"))
    return _hits(spark, base_dir, blocked)


def allowed_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of both modes minus blocked keywords."""
    allowed, _ = kw.split_blocked(mode_pairs(spark, base_dir),
                                  table(spark, base_dir, "keyword_blocklist"))
    return allowed


def tagged_hits(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Hits of both modes minus blocked keywords.

    With ``hits_path`` (a folder written by :func:`keyword_tagging`) the stored
    hits are read instead of matching the positions again, so a run that tags
    once can build every count, panel and report from the stored table; filters
    on category or start year then prune its folders.
    """
    if hits_path:
        return stored_hits(spark, hits_path)
    return _hits(spark, base_dir, allowed_pairs(spark, base_dir))


def categories_of(spark: SparkSession, base_dir: str, positions: DataFrame) -> DataFrame:
    """Sorted distinct keyword categories of the given clean window positions.

    For a subset such as a sample, only those positions' texts are matched, so
    the cost follows the subset, not the whole table.  Positions without a hit
    have no row.
    """
    hits = kw.keyword_hits(positions, allowed_pairs(spark, base_dir), engine=ENGINE,
                           partitions=_match_partitions(spark))
    return (hits.groupBy("position_id")
            .agg(F.array_sort(F.collect_set("category")).alias("categories")))


HITS_SCHEMA = StructType([f for f in kw.HIT_SCHEMA.fields
                          if f.name not in ("category", "start_year")]
                         + [StructField("category", StringType(), True),
                            StructField("start_year", IntegerType(), True)])


def keyword_tagging(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Tag positions with categories by the cleaned dictionary in both modes,
    drop blocked keywords, and store the hits partitioned by category and
    start_year.  Returns the stored hits."""
    path = out_path or run_folder(spark, "keyword_hits")
    write_partitioned(tagged_hits(spark, base_dir), path, ["category", "start_year"], "position_id")
    return stored_hits(spark, path)


def stored_hits(spark: SparkSession, path: str) -> DataFrame:
    """Hits stored by :func:`keyword_tagging`, columns in their fixed order."""
    return spark.read.schema(HITS_SCHEMA).parquet(path).select(*kw.HIT_COLUMNS)


def hits_dedup_of(hits: DataFrame) -> DataFrame:
    """One row per (position, category), whatever keywords matched."""
    return (hits.select("position_id", "category", "rcid", "start_year", "startdate", "weight")
            .dropDuplicates(["position_id", "category"])
            .select("position_id", "category", "rcid", "start_year",
                    month_of("startdate").alias("start_month"), "weight"))


def hits_dedup(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Keyword hits reduced to one row per position and category."""
    return hits_dedup_of(tagged_hits(spark, base_dir, hits_path))


def position_categories(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Sorted distinct category list of each tagged position."""
    return (tagged_hits(spark, base_dir, hits_path).groupBy("position_id")
            .agg(F.array_sort(F.collect_set("category")).alias("categories")))


def keyword_frequency(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Hits per keyword and year, averaged over the years in which it fires."""
    yearly = (tagged_hits(spark, base_dir, hits_path)
              .groupBy("category", "keyword", "start_year").agg(F.count(F.lit(1)).alias("n")))
    return (yearly.groupBy("category", "keyword")
            .agg(F.count(F.lit(1)).cast("int").alias("n_years"),
                 F.sum("n").alias("total_hits"))
            .withColumn("mean_hits", F.col("total_hits") / F.col("n_years")))


def long_year_keyword(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Weighted count of tagged positions per firm, start year and category."""
    return panel.count_by_category(
        hits_dedup(spark, base_dir, hits_path).withColumnRenamed("start_year", "year"),
        ["rcid", "year", "category"])


def long_month_keyword(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Weighted count of tagged positions per firm, start month and category."""
    return panel.count_by_category(hits_dedup(spark, base_dir, hits_path),
                                   ["rcid", "start_month", "category"])


def panel_keyword_year(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Balanced yearly panel: firms with any tagged job x 2007..2025, 26 weighted
    counts (0 when none) and the firm's identifiers.

    The long counts feed both the values and the firm list, so they are
    materialized once rather than matching every position twice."""
    long = materialize(long_year_keyword(spark, base_dir, hits_path))
    wide = panel.pivot_categories(long, ["rcid", "year"])
    grid = panel.year_grid(long.select("rcid").distinct())
    balanced = panel.balance(grid, wide, ["rcid", "year"])
    ids = firm_identifiers(table(spark, base_dir, "firm_links"))
    return panel.attach_identifiers(balanced, ids)


def panel_keyword_month(spark: SparkSession, base_dir: str, hits_path: str | None = None,
                        require_dates: bool = False) -> DataFrame:
    """Balanced monthly panel: firms with any tagged job x 228 months, 26 counts, identifiers.

    The long counts are materialized once (see ``panel_keyword_year``).  Positions without a
    readable start date are left out; with ``require_dates`` they stop the job instead."""
    if require_dates:
        require_parsed_dates(clean(spark, base_dir))
    long = materialize(long_month_keyword(spark, base_dir, hits_path))
    wide = panel.pivot_categories(long, ["rcid", "start_month"])
    grid = panel.month_grid(long.select("rcid").distinct())
    balanced = panel.balance(grid, wide, ["rcid", "start_month"])
    ids = firm_identifiers(table(spark, base_dir, "firm_links"))
    return panel.attach_identifiers(balanced, ids)


def firms_with_jobs(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Firms with at least one keyword-tagged job of positive weight, per year 2007..2025.

    A yearly panel row has a category above 0 exactly when the firm's weighted
    count in that year and category is above 0, so the count is taken from the
    long table; the fixed year list gives 0 for years without such firms.
    """
    long = long_year_keyword(spark, base_dir, hits_path)
    per_year = (long.filter(F.col("job_weighted_count") > 0)
                .groupBy("year").agg(F.count_distinct("rcid").alias("n_firms")))
    years = spark.createDataFrame([(y,) for y in panel.PANEL_YEARS], "year int")
    return (years.join(per_year, on="year", how="left")
            .select("year", F.coalesce("n_firms", F.lit(0)).cast("bigint").alias("n_firms")))


def keyword_year_totals(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Quality check of the yearly keyword panel: per start year 2007..2025 and
    each of the 26 categories, the weighted count summed over all firms (0 when
    none).  Summed exactly from the deduplicated hits, which equals summing the
    panel's category column over its rows of that year."""
    dedup = hits_dedup(spark, base_dir, hits_path).withColumnRenamed("start_year", "year")
    sums = dedup.groupBy("year", "category").agg(panel.weighted_sum("weight").alias("total"))
    grid = spark.range(1).select(
        F.explode(F.array(*[F.lit(y) for y in panel.PANEL_YEARS])).alias("year"),
    ).select("year", F.explode(F.array(*[F.lit(c) for c in CATEGORIES])).alias("category"))
    return (grid.join(sums, on=["year", "category"], how="left")
            .select(F.col("year").cast("int").alias("year"), "category",
                    F.coalesce("total", F.lit(0.0)).alias("total")))


def shares_active(spark: SparkSession, base_dir: str, hits_path: str | None = None) -> DataFrame:
    """Keyword monthly shares on firm-months with any new job (2007-01..2025-12):
    26 counts, the all-jobs denominator, 26 ``pct_`` shares, identifiers.

    Only firm-months with a new job are kept, and every firm-month with a
    tagged job has one, so the sparse category counts are joined straight to
    the denominators (counts 0 where none); the balanced grid of the monthly
    panel is not built, since all its other rows would be dropped again."""
    from jobtopics.plans.panels import new_jobs_month
    keys = ["rcid", "start_month"]
    wide = panel.pivot_categories(long_month_keyword(spark, base_dir, hits_path), keys)
    den = new_jobs_month(spark, base_dir).filter(F.col("start_month").isin(panel.PANEL_MONTHS))
    out = panel.shares(wide, den, keys, how="right")
    ids = firm_identifiers(table(spark, base_dir, "firm_links"))
    return panel.attach_identifiers(out, ids)


# SQL restatements of the keyword jobs.  Window positions, mode pairs, and the
# match rules restated in SQL: contains for substring, a boundary regex for word.
_WINDOW_CTE = CLEAN_POSITIONS_CTE + """,
docs AS (
  SELECT position_id, rcid, start_year, startdate, weight,
         CASE WHEN description IS NOT NULL AND description <> '' THEN 1 ELSE 0 END AS has_description,
         concat_ws(chr(1), title_raw, role_k50, role_k150, role_k500, role_k1000, role_k1500,
                   role_k5000, role_k10000, role_k15000, onet_title, description) AS text,
         start_month
  FROM clean WHERE start_year BETWEEN 2007 AND 2025),
modes AS (""" + DICTIONARY_MODES_SQL + """),
blocked AS (SELECT DISTINCT replace(trim(category), ' ', '_') AS category,
                   lower(replace(trim(keyword), '_', ' ')) AS kw_lower FROM keyword_blocklist),
all_hits AS (
  SELECT d.position_id, d.rcid, d.start_year, d.startdate, d.weight, m.category, m.keyword,
         m.match_mode, d.has_description
  FROM docs d JOIN modes m
    ON contains(d.text, m.keyword)
   AND (m.match_mode = 'substring'
        OR regexp_matches(d.text, '(^|[^A-Za-z])' || regexp_escape(m.keyword) || '([^A-Za-z]|$)'))),
tagged AS (
  SELECT * FROM all_hits h WHERE NOT EXISTS (
    SELECT 1 FROM blocked b WHERE b.category = h.category AND b.kw_lower = lower(h.keyword))),
dedup AS (
  SELECT DISTINCT t.position_id, t.category, t.rcid, t.start_year, c.start_month, t.weight
  FROM tagged t JOIN clean c USING (position_id))"""

# The keyword CTEs after the clean-position CTE, for statements that extend them.
KEYWORD_SQL_CTES = _WINDOW_CTE[len(CLEAN_POSITIONS_CTE) + 2:]

KEYWORD_HITS_SUBSTRING_SQL = "WITH " + _WINDOW_CTE + \
    " SELECT * FROM all_hits WHERE match_mode = 'substring'"
KEYWORD_HITS_WORD_SQL = "WITH " + _WINDOW_CTE + " SELECT * FROM all_hits WHERE match_mode = 'word'"
BLOCKED_KEYWORDS_SQL = "WITH " + _WINDOW_CTE + """ SELECT * FROM all_hits h WHERE EXISTS (
    SELECT 1 FROM blocked b WHERE b.category = h.category AND b.kw_lower = lower(h.keyword))"""
KEYWORD_TAGGING_SQL = "WITH " + _WINDOW_CTE + " SELECT * FROM tagged"
HITS_DEDUP_SQL = "WITH " + _WINDOW_CTE + " SELECT * FROM dedup"
POSITION_CATEGORIES_SQL = "WITH " + _WINDOW_CTE + """
SELECT position_id, list_sort(list(DISTINCT category)) AS categories FROM tagged GROUP BY position_id"""
KEYWORD_FREQUENCY_SQL = "WITH " + _WINDOW_CTE + """
SELECT category, keyword, CAST(count(*) AS INTEGER) AS n_years, sum(n) AS total_hits,
       sum(n) / count(*) AS mean_hits
FROM (SELECT category, keyword, start_year, count(*) AS n FROM tagged GROUP BY ALL)
GROUP BY category, keyword"""
LONG_YEAR_KEYWORD_SQL = "WITH " + _WINDOW_CTE + """
SELECT rcid, start_year AS year, category,
       coalesce(CAST(sum(CAST(weight AS DECIMAL(38,12))) AS DOUBLE), 0) AS job_weighted_count
FROM dedup GROUP BY rcid, start_year, category"""
LONG_MONTH_KEYWORD_SQL = "WITH " + _WINDOW_CTE + """
SELECT rcid, start_month, category,
       coalesce(CAST(sum(CAST(weight AS DECIMAL(38,12))) AS DOUBLE), 0) AS job_weighted_count
FROM dedup GROUP BY rcid, start_month, category"""
FIRMS_WITH_JOBS_SQL = "WITH " + _WINDOW_CTE + """,
long AS (SELECT rcid, start_year AS year, category, sum(CAST(weight AS DECIMAL(38,12))) AS w
         FROM dedup GROUP BY ALL)
SELECT CAST(y.year AS INTEGER) AS year, count(DISTINCT l.rcid) AS n_firms
FROM range(2007, 2026) y(year) LEFT JOIN long l ON l.year = y.year AND l.w > 0
GROUP BY y.year"""
KEYWORD_YEAR_TOTALS_SQL = "WITH " + _WINDOW_CTE + """,
sums AS (SELECT start_year AS year, category,
                CAST(sum(CAST(weight AS DECIMAL(38,12))) AS DOUBLE) AS total
         FROM dedup GROUP BY ALL),
cats AS (SELECT unnest([""" + ", ".join("'" + c.replace("'", "''") + "'" for c in CATEGORIES) + """]) AS category)
SELECT CAST(y.year AS INTEGER) AS year, c.category, coalesce(s.total, 0.0) AS total
FROM range(2007, 2026) y(year) CROSS JOIN cats c
LEFT JOIN sums s ON s.year = y.year AND s.category = c.category"""

"""Firm-month panels: denominators, grids, role-based counts, shares and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.functions.categories import CATEGORIES
from jobtopics.operators import mapping as mp
from jobtopics.operators import panel
from jobtopics.operators.positions import (filter_years, firm_identifiers, in_universe, with_start_month,
                                           with_start_year)
from jobtopics.plans.common import clean, materialize, table, window_positions
from jobtopics.plans.positions import DELIVERY_CUTOFF
from jobtopics.plans.sql_common import CLEAN_POSITIONS_CTE
from jobtopics.session import run_folder
from jobtopics.sources.sinks import read_finished_partitions, write_missing_partitions

#: Counts that differ by no more than this are the same.
REVISION_MARGIN = 1e-6


def new_jobs_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted count of all new jobs per firm and start month, all years."""
    return panel.all_new_jobs(with_start_month(clean(spark, base_dir)))


def all_new_jobs_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The denominator of category shares: weighted new jobs per firm and month."""
    return new_jobs_month(spark, base_dir)


ALL_NEW_JOBS_MONTH_SQL = "WITH " + CLEAN_POSITIONS_CTE + """
SELECT rcid, start_month,
       coalesce(CAST(sum(CAST(weight AS DECIMAL(38,12))) AS DOUBLE), 0) AS all_new_jobs_weighted
FROM clean WHERE start_month IS NOT NULL GROUP BY rcid, start_month"""


def panel_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firms with any new job (any year) x the 228 months 2007-01..2025-12."""
    firms = new_jobs_month(spark, base_dir).select("rcid").distinct()
    return panel.month_grid(firms)


PANEL_GRID_SQL = "WITH " + CLEAN_POSITIONS_CTE + """
SELECT f.rcid, strftime(m.d, '%Y-%m') AS start_month
FROM (SELECT DISTINCT rcid FROM clean WHERE start_month IS NOT NULL) f,
     (SELECT unnest(generate_series(DATE '2007-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d) m"""


# ---- Role-based panels ------------------------------------------------------------

def positions_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Window positions whose fine role maps to at least one category, with the list."""
    from jobtopics.plans.roles import mapping_of
    positions = with_start_month(window_positions(spark, base_dir))
    return mp.positions_by_role(positions, mapping_of(spark, base_dir)).select(
        "position_id", "rcid", "start_month", "role_k10000", "weight", "sasb_categories")


def long_month_role(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted job counts per firm, start month and category under the role mapping."""
    return panel.count_by_category(panel.explode_categories(positions_by_role(spark, base_dir)),
                                   ["rcid", "start_month", "category"])


def panel_revisions(spark: SparkSession, base_dir: str, cutoff: str = DELIVERY_CUTOFF) -> DataFrame:
    """What rows loaded from ``cutoff`` on change in the counts of ``long_month_role``.

    One row for each firm, month and category whose count moves, with the count before the
    delivery and the count with it; both use the mapping made from all rows.  One aggregate
    finds the latest version of a position with and without the delivery.
    """
    from jobtopics.plans.roles import mapping_of
    raw = in_universe(table(spark, base_dir, "job_positions"), table(spark, base_dir, "firm_links"))
    version = F.struct("rcid", "startdate", "weight", "role_k10000")
    earlier = F.when(F.col("loaded_at") < F.to_timestamp(F.lit(cutoff)), F.col("loaded_at"))
    versions = raw.groupBy("position_id").agg(F.max_by(version, earlier).alias("old"),
                                              F.max_by(version, "loaded_at").alias("new"))
    # Positions that the delivery leaves as they are do count, since totals are reported.
    state = lambda name: F.struct(F.lit(name).alias("state"), F.col(name).alias("row"))
    rows = (versions.select(F.inline(F.array(state("old"), state("new")))).filter("row is not null")
            .select("state", "row.*"))
    rows = with_start_month(filter_years(with_start_year(rows)))
    tagged = panel.explode_categories(mp.positions_by_role(rows, mapping_of(spark, base_dir)))
    weight = lambda name: F.when(F.col("state") == name, F.col("weight"))
    counts = (tagged.withColumns({"_old": weight("old"), "_new": weight("new")})
              .groupBy("rcid", "start_month", "category")
              .agg(panel.weighted_sum("_old").alias("old_count"), panel.weighted_sum("_new").alias("new_count")))
    return counts.filter(F.abs(F.col("new_count") - F.col("old_count")) > REVISION_MARGIN)


def role_firm_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per firm-month with any new job: all new jobs and the 26 role-mapped counts.

    One pass over the clean positions, stored once (reliable checkpoint): the
    panel's firm list, its counts and its share denominator all read these rows,
    so the positions are shuffled once however many branches the panel has.
    """
    from jobtopics.plans.roles import mapping_of
    positions = with_start_month(clean(spark, base_dir)).select(
        "rcid", "start_year", "start_month", "weight", "role_k10000")
    return materialize(panel.firm_month_totals(positions, mp.mapped_roles(mapping_of(spark, base_dir))))


def _balanced_role_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every firm with any new job x 228 months, left-joined to its firm-month
    totals (counts 0 and denominator null where the firm-month has no new job)."""
    keys = ["rcid", "start_month"]
    monthly = role_firm_months(spark, base_dir)
    grid = panel.month_grid(monthly.select("rcid").distinct())
    joined = grid.join(monthly, on=keys, how="left")
    return joined.select(*keys, *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(c) for c in CATEGORIES],
                         "all_new_jobs_weighted")


def role_panel_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Balanced role-based monthly panel: every firm with any new job x 228 months,
    26 weighted counts (0 when none) and the firm's identifiers."""
    balanced = _balanced_role_months(spark, base_dir).drop("all_new_jobs_weighted")
    return panel.attach_identifiers(balanced, firm_identifiers(table(spark, base_dir, "firm_links")))


def role_shares_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Role-based panel with the all-jobs denominator and 26 ``pct_`` shares on
    every panel row (0 when the firm-month has no new job)."""
    balanced = panel.attach_identifiers(_balanced_role_months(spark, base_dir),
                                        firm_identifiers(table(spark, base_dir, "firm_links")))
    return panel.with_shares(balanced, ["rcid", "start_month"])


def category_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of each category column of the role-based monthly panel.

    Months without jobs add nothing, so the firm-month totals are summed as they are.
    """
    months = role_firm_months(spark, base_dir).filter(F.col("start_month").isin(panel.PANEL_MONTHS))
    wide = months.agg(*[F.coalesce(F.sum(F.col(f"`{c}`")), F.lit(0.0)).alias(c) for c in CATEGORIES])
    return wide.unpivot([], CATEGORIES, "category", "total")


def panel_nonzero_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows of the role-based monthly panel, rows with any tagged job, and their firms.

    The panel has a row for each firm and month, so its size follows from the number of firms.
    """
    tagged = panel.any_category_positive() & F.col("start_month").isin(panel.PANEL_MONTHS)
    return role_firm_months(spark, base_dir).agg(
        (F.count_distinct("rcid") * len(panel.PANEL_MONTHS)).alias("n_rows"),
        F.count(F.when(tagged, 1)).alias("n_nonzero"),
        F.count_distinct(F.when(tagged, F.col("rcid"))).alias("n_firms"))


def coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions the role mapping tags, and categories per tagged position."""
    from jobtopics.plans.roles import mapping_of
    return mp.coverage(window_positions(spark, base_dir), mapping_of(spark, base_dir))


INCREMENTAL_COLUMNS = ["position_id", "rcid", "startdate", "role_k10000", "weight", "start_year"]


def incremental_years(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Write role-tagged window positions into one partition per start year,
    skipping years already written; returns the stored table.

    The mapping uses the same threshold setting as ``role_mapping``.  Years
    found under ``out_path`` are left untouched, so a stopped run resumes with
    the missing years and a rerun after success writes nothing.
    """
    from jobtopics.plans.roles import mapping_of
    path = out_path or run_folder(spark, "positions_by_year")
    rows = mp.positions_by_role(window_positions(spark, base_dir), mapping_of(spark, base_dir))
    rows = rows.select(*INCREMENTAL_COLUMNS)
    write_missing_partitions(spark, rows, path, "start_year")
    return read_finished_partitions(spark, rows.schema, path, "start_year")


# ---- SQL restatements of the role-based panels -------------------------------------

def _role_sql():
    from jobtopics.plans.roles import ROLE_SQL_WITH
    return ROLE_SQL_WITH.rstrip() + """,
pbr AS (
  SELECT c.position_id, c.rcid, c.start_month, c.role_k10000, c.weight, m.sasb_categories,
         c.startdate, c.start_year
  FROM clean c JOIN mapping m ON m.role_k10000 = c.role_k10000
  WHERE c.start_year BETWEEN 2007 AND 2025 AND len(m.sasb_categories) > 0),
lmr AS (
  SELECT rcid, start_month, cat AS category,
         coalesce(CAST(sum(CAST(weight AS DECIMAL(38,12))) AS DOUBLE), 0) AS job_weighted_count
  FROM (SELECT rcid, start_month, weight, unnest(sasb_categories) AS cat FROM pbr)
  GROUP BY rcid, start_month, cat),
grid AS (
  SELECT f.rcid, strftime(m.d, '%Y-%m') AS start_month
  FROM (SELECT DISTINCT rcid FROM clean WHERE start_month IS NOT NULL) f,
       (SELECT unnest(generate_series(DATE '2007-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d) m)
"""


POSITIONS_BY_ROLE_SQL = _role_sql() + """SELECT position_id, rcid, start_month, role_k10000, weight,
  sasb_categories FROM pbr"""
LONG_MONTH_ROLE_SQL = _role_sql() + "SELECT * FROM lmr"
CATEGORY_TOTALS_SQL = _role_sql() + """SELECT c.category, coalesce(sum(l.job_weighted_count), 0.0) AS total
FROM (SELECT unnest(""" + "[" + ", ".join("'" + c + "'" for c in CATEGORIES) + "]" + """) AS category) c
LEFT JOIN lmr l ON l.category = c.category AND (l.rcid, l.start_month) IN (SELECT (rcid, start_month) FROM grid)
GROUP BY c.category"""
PANEL_NONZERO_ROWS_SQL = _role_sql() + """SELECT (SELECT count(*) FROM grid) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT g.rcid, g.start_month FROM grid g
                         JOIN lmr l USING (rcid, start_month) WHERE l.job_weighted_count > 0)) AS n_nonzero,
  (SELECT count(DISTINCT g.rcid) FROM grid g JOIN lmr l USING (rcid, start_month)
   WHERE l.job_weighted_count > 0) AS n_firms"""
COVERAGE_SQL = _role_sql() + """SELECT count(*) AS n_positions, count(m.role_k10000) AS n_tagged,
  CASE WHEN count(*) > 0 THEN count(m.role_k10000) * 100.0 / count(*) END AS pct_tagged,
  avg(len(m.sasb_categories)) AS mean_categories
FROM clean c LEFT JOIN (SELECT * FROM mapping WHERE len(sasb_categories) > 0) m USING (role_k10000)
WHERE c.start_year BETWEEN 2007 AND 2025"""
INCREMENTAL_YEARS_SQL = _role_sql() + """SELECT position_id, rcid, startdate, role_k10000, weight,
  start_year FROM pbr"""
PANEL_REVISIONS_SQL = _role_sql() + ", " + CLEAN_POSITIONS_CTE.replace("clean AS", "clean_before AS").replace(
    "FROM job_positions p", f"FROM (SELECT * FROM job_positions WHERE loaded_at < TIMESTAMP '{DELIVERY_CUTOFF}') p") + """,
lmr_before AS (
  SELECT rcid, start_month, cat AS category, sum(CAST(weight AS DECIMAL(38,12))) AS w
  FROM (SELECT c.rcid, c.start_month, c.weight, unnest(m.sasb_categories) AS cat
        FROM clean_before c JOIN mapping m USING (role_k10000) WHERE c.start_year BETWEEN 2007 AND 2025)
  GROUP BY ALL)
SELECT * FROM (
  SELECT rcid, start_month, category, coalesce(CAST(b.w AS DOUBLE), 0) AS old_count,
         coalesce(a.job_weighted_count, 0) AS new_count
  FROM lmr_before b FULL JOIN lmr a USING (rcid, start_month, category))
WHERE abs(new_count - old_count) > 0.000001"""

"""Studies of topic jobs: jobs open per month, the selection of a sample, pay, and bounds of shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtopics.functions.categories import CATEGORIES
from jobtopics.functions.dates import parse_date
from jobtopics.operators import mapping as mp
from jobtopics.operators.breaks import series_breaks
from jobtopics.operators.panel import PANEL_MONTHS, WEIGHT_DECIMAL
from jobtopics.operators.positions import FIRST_YEAR, LAST_YEAR, filter_years, with_start_month
from jobtopics.plans.common import clean, materialize, table
from jobtopics.plans.panels import role_firm_months
from jobtopics.plans.roles import ROLE_SQL_WITH, mapping_of
from jobtopics.plans.sql_common import PARSED_DATE_SQL


def with_categories(positions: DataFrame, spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions with the category list of their fine role, null where the mapping has none."""
    return positions.join(mp.mapped_roles(mapping_of(spark, base_dir)), "role_k10000", "left")


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def open_topic_jobs_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jobs open per firm, month and category, beside the weight of all the firm's open jobs.

    A job adds to its start month and takes the same away in the month after its last one.
    Running sums of these changes give the open jobs, so a job is handled twice however long
    it lasts, and each firm and category keeps at most one row for each month.
    """
    first, last = FIRST_YEAR * 12, LAST_YEAR * 12 + 11
    start, end = parse_date("startdate"), parse_date("enddate")
    jobs = clean(spark, base_dir).select("rcid", "role_k10000", F.coalesce("weight", F.lit(0)).cast(WEIGHT_DECIMAL).alias("weight"),
                                         _month_number(start).alias("start"),
                                         (_month_number(F.greatest(start, end)) + 1).alias("end"), end.isNull().alias("still"))
    jobs = jobs.where((F.col("start") <= last) & (F.col("still") | (F.col("end") > first)))
    # The empty category stands for all jobs of the firm.
    listed = F.explode(F.concat(F.coalesce("sasb_categories", mp.empty_list()), F.array(F.lit(""))))
    change = lambda month, sign: F.struct(month.alias("month"), F.lit(sign).alias("sign"))
    changes = F.array(change(F.greatest("start", F.lit(first)), 1),
                      change(F.when(~F.col("still") & (F.col("end") <= last), F.col("end")), -1))
    moved = (with_categories(jobs, spark, base_dir).select("rcid", "weight", listed.alias("category"), changes.alias("changes"))
             .select("rcid", "category", "weight", F.inline("changes")).where("month is not null")
             .groupBy("rcid", "category", "month")
             .agg(F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("weight")).alias("weight")))
    series = Window.partitionBy("rcid", "category").orderBy("month")
    until = F.coalesce(F.lead("month").over(series), F.lit(last + 1)) - 1
    open_ = (moved.select("rcid", "category", "month", until.alias("until"), F.sum("n").over(series).alias("n_open"),
                          F.sum("weight").over(series).cast("double").alias("weighted_open"))
             .where("n_open > 0").withColumn("month", F.explode(F.sequence("month", "until"))))
    of_firm = F.max(F.when(F.col("category") == "", F.col("weighted_open"))).over(Window.partitionBy("rcid", "month"))
    return open_.withColumn("all_weighted_open", of_firm).where("category <> ''").select(
        "rcid", F.get(F.lit(PANEL_MONTHS), F.col("month") - first).alias("month"), "category", "n_open", "weighted_open",
        "all_weighted_open")


OPEN_TOPIC_JOBS_MONTH_SQL = ROLE_SQL_WITH + """,
spells AS (
  SELECT rcid, role_k10000, coalesce(weight, 0) AS weight, date_trunc('month', start_date) AS first,
         date_trunc('month', CASE WHEN end_date IS NULL THEN DATE '9999-01-01' ELSE greatest(start_date, end_date) END) AS last
  FROM (SELECT *, """ + PARSED_DATE_SQL.format(c="enddate") + """ AS end_date FROM clean) WHERE start_date IS NOT NULL),
open_jobs AS (
  SELECT s.*, m.d FROM spells s JOIN (
    SELECT unnest(generate_series(DATE '2007-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS d) m
  ON m.d BETWEEN s.first AND s.last),
totals AS (SELECT rcid, d, sum(CAST(weight AS DECIMAL(38,12))) AS w FROM open_jobs GROUP BY ALL)
SELECT o.rcid, strftime(o.d, '%Y-%m') AS month, o.category, count(*) AS n_open,
       CAST(sum(CAST(o.weight AS DECIMAL(38,12))) AS DOUBLE) AS weighted_open, CAST(any_value(t.w) AS DOUBLE) AS all_weighted_open
FROM (SELECT rcid, d, weight, unnest(sasb_categories) AS category FROM open_jobs JOIN mapping USING (role_k10000)) o
JOIN totals t ON t.rcid = o.rcid AND t.d = o.d GROUP BY o.rcid, o.d, o.category"""


#: What each step of the sample selection keeps; the first two work on delivered rows.
SELECTION_STEPS = ["delivered", "universe", "latest", "dated", "window", "with_role", "topic"]


def sample_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every cleaning and matching step leaves: rows, positions, people, firms and weight.

    Each step keeps part of the one before, so a row is known by the last step it passes, and a
    position, person or firm by the last step of any of its rows.  One aggregate by id thus
    counts distinct ids for all steps.
    """
    raw = table(spark, base_dir, "job_positions").select("position_id", "user_id", "rcid", "weight")
    firms = table(spark, base_dir, "firm_links").where("rcid is not null").select("rcid", F.lit(True).alias("known")).distinct()
    delivered = raw.join(firms, "rcid", "left").select(
        "position_id", "user_id", "rcid", "weight", F.lit(1).alias("first"), F.when(F.col("known"), 2).otherwise(1).alias("last"))
    window = F.col("start_year").between(FIRST_YEAR, LAST_YEAR)
    reached = (F.when(F.col("start_year").isNull(), 3).when(~window, 4).when(~mp.non_empty_role(), 5)
               .when(F.col("sasb_categories").isNull(), 6).otherwise(7))
    latest = with_categories(clean(spark, base_dir).select("position_id", "user_id", "rcid", "weight", "start_year", "role_k10000"),
                             spark, base_dir)
    latest = latest.select("position_id", "user_id", "rcid", "weight", F.lit(3).alias("first"),
                           F.coalesce(reached, F.lit(5)).alias("last"))
    rows = materialize(delivered.union(latest))

    ids = {"n_positions": "position_id", "n_people": "user_id", "n_firms": "rcid"}
    listed = F.array(*[F.struct(F.lit(name).alias("kind"), F.col(column).alias("id")) for name, column in ids.items()])
    distinct = (rows.select("last", F.inline(listed)).where("id is not null").groupBy("kind", "id").agg(F.max("last").alias("last"))
                .groupBy("kind", "last").agg(F.count("*").alias("n"))
                .select("kind", F.lit(1).alias("first"), "last", "n", F.lit(0).cast(WEIGHT_DECIMAL).alias("weight")))
    counted = rows.groupBy("first", "last").agg(F.count("*").alias("n"), F.sum(F.col("weight").cast(WEIGHT_DECIMAL)).alias("weight"))
    passed = (counted.select(F.lit("n_rows").alias("kind"), "first", "last", "n", "weight").union(distinct)
              .withColumn("step", F.explode(F.sequence("first", "last"))))
    of = lambda name: F.coalesce(F.sum(F.when(F.col("kind") == name, F.col("n"))), F.lit(0)).alias(name)
    sums = passed.groupBy("step").agg(*map(of, ["n_rows", *ids]), F.sum("weight").cast("double").alias("total_weight"))
    steps = spark.createDataFrame(list(enumerate(SELECTION_STEPS, 1)), "step int, name string")
    return steps.join(sums, "step", "left").fillna(0)


SAMPLE_SELECTION_SQL = ROLE_SQL_WITH + """,
steps AS (
  SELECT 1 AS step, 'delivered' AS name, position_id, user_id, rcid, weight FROM job_positions
  UNION ALL SELECT 2, 'universe', position_id, user_id, rcid, weight FROM job_positions WHERE rcid IN (SELECT rcid FROM firm_links)
  UNION ALL SELECT 3, 'latest', position_id, user_id, rcid, weight FROM clean
  UNION ALL SELECT 4, 'dated', position_id, user_id, rcid, weight FROM clean WHERE start_date IS NOT NULL
  UNION ALL SELECT 5, 'window', position_id, user_id, rcid, weight FROM clean WHERE start_year BETWEEN 2007 AND 2025
  UNION ALL SELECT 6, 'with_role', position_id, user_id, rcid, weight FROM clean
            WHERE start_year BETWEEN 2007 AND 2025 AND role_k10000 <> ''
  UNION ALL SELECT 7, 'topic', position_id, user_id, rcid, weight FROM clean WHERE start_year BETWEEN 2007 AND 2025
            AND role_k10000 <> '' AND role_k10000 IN (SELECT role_k10000 FROM mapping WHERE len(sasb_categories) > 0))
SELECT step, name, count(*) AS n_rows, count(DISTINCT position_id) AS n_positions, count(DISTINCT user_id) AS n_people,
       count(DISTINCT rcid) AS n_firms, coalesce(CAST(sum(CAST(weight AS DECIMAL(38,12))) AS DOUBLE), 0) AS total_weight
FROM steps GROUP BY step, name"""


def topic_salary_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more topic jobs pay than plain jobs of the same occupation and start year.

    Positions are summed once per year, occupation and category, plain jobs under none.  The
    gaps then follow from these few sums, since the mean of plain jobs is the same for a whole cell.
    """
    jobs = filter_years(clean(spark, base_dir)).where((F.col("weight") > 0) & (F.col("salary") > 0) & mp.non_empty_role("role_k150"))
    none = F.array(F.lit(None).cast("string"))
    cells = materialize(
        with_categories(jobs.select("start_year", "role_k150", "role_k10000", "weight", F.log("salary").alias("pay")), spark, base_dir)
        .withColumn("category", F.explode(F.coalesce("sasb_categories", none))).groupBy("start_year", "role_k150", "category")
        .agg(F.count("*").alias("n"), F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("pay")).alias("pay")))
    plain = cells.where("category is null").select("start_year", "role_k150", (F.col("pay") / F.col("weight")).alias("usual"))
    return (cells.where("category is not null").join(plain, ["start_year", "role_k150"])
            .groupBy(F.col("start_year").alias("year"), "category")
            .agg(F.sum("n").alias("n_jobs"),
                 (F.sum(F.col("pay") - F.col("weight") * F.col("usual")) / F.sum("weight")).alias("salary_gap")))


TOPIC_SALARY_GAP_SQL = ROLE_SQL_WITH + """,
jobs AS (
  SELECT c.start_year, c.role_k150, c.weight, ln(c.salary) AS pay, coalesce(m.sasb_categories, []) AS cats
  FROM clean c LEFT JOIN mapping m USING (role_k10000)
  WHERE c.start_year BETWEEN 2007 AND 2025 AND c.weight > 0 AND c.salary > 0 AND c.role_k150 <> ''),
plain AS (
  SELECT start_year, role_k150, sum(weight * pay) / sum(weight) AS usual FROM jobs WHERE len(cats) = 0 GROUP BY ALL)
SELECT year, category, count(*) AS n_jobs, sum(weight * gap) / sum(weight) AS salary_gap FROM (
  SELECT start_year AS year, unnest(cats) AS category, weight, pay - usual AS gap FROM jobs JOIN plain USING (start_year, role_k150))
GROUP BY year, category"""


#: Half the width of a 95 % interval of the normal distribution.
INTERVAL_Z = 1.96


def share_bounds(share: Column, n: Column, z: float = INTERVAL_Z) -> tuple[Column, Column]:
    """Wilson's interval of a share among ``n`` draws; a share of 0 or 1 is itself a bound."""
    middle = share + z**2 / (2 * n)
    spread = z * F.sqrt(share * (1 - share) / n + z**2 / (4 * n * n))
    scale = 1 + z**2 / n
    return (F.when(share == 0, 0.0).otherwise(F.least(share, (middle - spread) / scale)),
            F.when(share == 1, 1.0).otherwise(F.greatest(share, (middle + spread) / scale)))


def share_bounds_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """The share of each category in a firm's new jobs of a month, with a 95 % interval.

    Weights make a month tell less than its number of jobs, so the interval is that of the
    effective number.  All categories are summed in one pass over the positions.
    """
    jobs = with_start_month(filter_years(clean(spark, base_dir))).where("weight > 0").select("rcid", "start_month", "role_k10000", "weight")
    weight = F.col("weight")
    has = {c: F.coalesce(F.array_contains("sasb_categories", c), F.lit(False)) for c in CATEGORIES}
    months = with_categories(jobs, spark, base_dir).groupBy("rcid", "start_month").agg(
        F.count("*").alias("n"), F.sum("weight").alias("total"), F.sum(weight * weight).alias("squares"),
        *[F.struct(F.count_if(has[c]).alias("n"), F.sum(F.when(has[c], weight)).alias("weight")).alias(c) for c in CATEGORIES])
    each = F.array(*[F.struct(F.lit(c).alias("category"), F.col(f"`{c}`.n").alias("tagged"), F.col(f"`{c}`.weight").alias("weight"))
                     for c in CATEGORIES])
    # Exact ends come from the counts, whatever the order of the sums.
    share = F.when(F.col("tagged") == 0, 0.0).when(F.col("tagged") == F.col("n"), 1.0).otherwise(F.col("weight") / F.col("total"))
    shares = (months.select("rcid", "start_month", "n", "total", (F.col("total") * F.col("total") / F.col("squares")).alias("n_effective"),
                            F.inline(each)).withColumn("share", share))
    low, high = share_bounds(F.col("share"), F.col("n_effective"))
    return shares.select("rcid", "start_month", "category", "share", "n_effective", low.alias("low"), high.alias("high"))


SHARE_BOUNDS_MONTH_SQL = ROLE_SQL_WITH + """,
jobs AS (
  SELECT c.rcid, c.start_month, c.weight, coalesce(m.sasb_categories, []) AS cats
  FROM clean c LEFT JOIN mapping m USING (role_k10000) WHERE c.start_year BETWEEN 2007 AND 2025 AND c.weight > 0),
shares AS (
  SELECT rcid, start_month, category, sum(weight) FILTER (WHERE list_contains(cats, category)) AS tagged,
         coalesce(tagged, 0) / sum(weight) AS p, sum(weight) * sum(weight) / sum(weight * weight) AS n
  FROM jobs, (SELECT unnest([""" + ", ".join(f"'{c}'" for c in CATEGORIES) + """]) AS category) GROUP BY ALL)
SELECT rcid, start_month, category, p AS share, n AS n_effective,
       CASE WHEN p = 0 THEN 0 ELSE (p + 3.8416 / (2 * n) - 1.96 * sqrt(greatest(p * (1 - p), 0) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) END AS low,
       CASE WHEN p >= 1 THEN 1 ELSE (p + 3.8416 / (2 * n) + 1.96 * sqrt(greatest(p * (1 - p), 0) / n + 3.8416 / (4 * n * n))) / (1 + 3.8416 / n) END AS high
FROM shares"""


def share_breaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a firm's share of a category moves to a new level.

    The series hold the months in which the firm had new jobs, as the monthly shares do.
    """
    months = role_firm_months(spark, base_dir).where(F.col("start_month").isin(PANEL_MONTHS) & (F.col("all_new_jobs_weighted") > 0))
    shares = months.select("rcid", "start_month", *[(F.col(f"`{c}`") / F.col("all_new_jobs_weighted")).alias(c) for c in CATEGORIES])
    return series_breaks(shares, "rcid", "start_month", CATEGORIES).select(
        "rcid", F.col("series").alias("category"), F.col("start_month").alias("break_month"), "mean_before", "mean_after")

"""Where firms find people for topic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtopics.functions.dates import parse_date
from jobtopics.operators import mapping as mp
from jobtopics.operators.panel import weighted_sum
from jobtopics.operators.positions import filter_years
from jobtopics.plans.common import clean, materialize
from jobtopics.plans.roles import ROLE_SQL_WITH, mapping_of


def earlier_jobs(jobs: DataFrame) -> DataFrame:
    """For each ``user_id`` and ``day`` on which jobs began, the person's job before that day.

    ``earlier`` is the job of the latest earlier day, the one with the greatest id if there
    are several; null if there is none.  Jobs are first reduced to one for each day, so the
    rows that are sorted for one person are at most as many as there are days.
    """
    last = F.max(F.struct("position_id", "rcid", "role_k10000")).alias("last")
    days = jobs.filter("day is not null").groupBy("user_id", "day").agg(last)
    before = Window.partitionBy("user_id").orderBy("day")
    return days.select("user_id", "day", F.lag("last").over(before).alias("earlier"))


def topic_hires(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hires for topic jobs in the window, with the ``earlier`` job and the categories it had (``known``)."""
    jobs = materialize(clean(spark, base_dir).select(
        "user_id", "position_id", "rcid", "role_k10000", "weight", "start_year", parse_date("startdate").alias("day")))
    mapped = materialize(mp.mapped_roles(mapping_of(spark, base_dir)))
    before = mapped.select(F.col("role_k10000").alias("_role"), F.col("sasb_categories").alias("known"))
    return (mp.positions_by_role(filter_years(jobs), mapped)
            .join(earlier_jobs(jobs), ["user_id", "day"], "left")
            .join(before, F.col("earlier.role_k10000") == F.col("_role"), "left"))


def topic_hire_origins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hires for topic jobs per year, category and origin.

    A hire comes from no earlier job ('first'), from the same firm or from another one.
    ``n_experienced`` counts hires whose earlier job had the category too.
    """
    origin = (F.when(F.col("earlier").isNull(), "first")
              .when(F.col("earlier.rcid") == F.col("rcid"), "same_firm").otherwise("other_firm"))
    return (topic_hires(spark, base_dir).select(F.col("start_year").alias("year"), F.explode("sasb_categories").alias("category"),
                                                origin.alias("origin"), "weight", "known")
            .groupBy("year", "category", "origin")
            .agg(F.count(F.lit(1)).alias("n_hires"), weighted_sum("weight").alias("weighted_hires"),
                 F.count_if(F.array_contains("known", F.col("category"))).alias("n_experienced")))


TOPIC_HIRE_ORIGINS_SQL = ROLE_SQL_WITH + """,
hires AS (
  SELECT c.*, m.sasb_categories AS cats FROM clean c JOIN mapping m USING (role_k10000)
  WHERE c.start_year BETWEEN 2007 AND 2025 AND len(m.sasb_categories) > 0),
earlier AS (
  SELECT h.position_id, e.rcid AS from_rcid, coalesce(m.sasb_categories, []) AS known
  FROM hires h JOIN clean e ON e.user_id = h.user_id AND e.start_date < h.start_date
  LEFT JOIN mapping m ON m.role_k10000 = e.role_k10000
  QUALIFY row_number() OVER (PARTITION BY h.position_id ORDER BY e.start_date DESC, e.position_id DESC) = 1)
SELECT year, category, origin, count(*) AS n_hires,
       coalesce(CAST(sum(CAST(weight AS DECIMAL(38,12))) AS DOUBLE), 0) AS weighted_hires,
       count(*) FILTER (WHERE list_contains(known, category)) AS n_experienced
FROM (SELECT h.start_year AS year, unnest(h.cats) AS category, h.weight, e.known,
             CASE WHEN e.position_id IS NULL THEN 'first' WHEN e.from_rcid = h.rcid THEN 'same_firm'
                  ELSE 'other_firm' END AS origin
      FROM hires h LEFT JOIN earlier e USING (position_id))
GROUP BY year, category, origin"""

"""Jobs on positions: load and clean, merge deliveries, validate dates, firm lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.operators import positions as pos
from jobtopics.plans.common import CLEAN_SCHEMA, clean, table
from jobtopics.plans.sql_common import CLEAN_POSITIONS_CTE, POSITION_COLUMNS_SQL, PARSED_DATE_SQL
from jobtopics.session import run_folder
from jobtopics.sources.sinks import write_parquet, write_partitioned
from jobtopics.sources.tables import POSITIONS_SCHEMA, POSITION_COLUMNS, read_table



def load_positions(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Read raw positions with the fixed schema (a missing column raises), keep
    universe firms, keep the latest version of each position, add start_year and
    write a table partitioned by start_year with rows sorted by user_id in files.

    Returns the stored table.
    """
    path = out_path or run_folder(spark, "positions")
    cleaned = clean(spark, base_dir).select(*POSITION_COLUMNS, "start_year")
    write_partitioned(cleaned, path, "start_year", "user_id")
    return spark.read.schema(CLEAN_SCHEMA).parquet(path).select(*CLEAN_SCHEMA.fieldNames())


LOAD_POSITIONS_SQL = ("WITH " + CLEAN_POSITIONS_CTE + " SELECT " + POSITION_COLUMNS_SQL
                      + ", start_year FROM clean")

# The loaded_at that splits job_positions into a stored table and a new delivery.
DELIVERY_CUTOFF = "2024-01-01 00:00:00"


def upsert_positions(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge a new delivery (rows loaded from 2024 on) into the stored table of
    earlier rows: per position the latest delivered version wins.

    The stored table is written first, the merged table is written as its next
    version; merging the same delivery again gives the same rows.
    """
    root = out_path or run_folder(spark, "upsert_positions")
    raw = table(spark, base_dir, "job_positions")
    cutoff = F.to_timestamp(F.lit(DELIVERY_CUTOFF))
    stored_path, merged_path = f"{root}/v0", f"{root}/v1"
    write_parquet(pos.latest_version(raw.filter(F.col("loaded_at") < cutoff)), stored_path)
    return merge_positions(spark, stored_path, raw.filter(F.col("loaded_at") >= cutoff), merged_path)


def merge_positions(spark: SparkSession, stored_path: str, delivery: DataFrame, out_path: str) -> DataFrame:
    """Write the next version of a stored positions table, with a delivery merged into it."""
    stored = spark.read.schema(POSITIONS_SCHEMA).parquet(stored_path)
    write_parquet(pos.merge_delivery(stored, delivery), out_path)
    return spark.read.schema(POSITIONS_SCHEMA).parquet(out_path)


UPSERT_POSITIONS_SQL = """
SELECT """ + POSITION_COLUMNS_SQL + """ FROM (
  SELECT *, row_number() OVER (PARTITION BY position_id ORDER BY loaded_at DESC) AS rn_
  FROM job_positions) WHERE rn_ = 1"""


def quarantine_bad_dates(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean positions whose start date does not read, with the reason, written
    to a quarantine table; panels use only the parsed rows."""
    path = out_path or run_folder(spark, "quarantine")
    write_parquet(pos.bad_dates(clean(spark, base_dir)), path)
    return spark.read.parquet(path)


QUARANTINE_BAD_DATES_SQL = "WITH " + CLEAN_POSITIONS_CTE + """
SELECT position_id, rcid, startdate,
       CASE WHEN startdate IS NULL THEN 'null' WHEN trim(startdate) = '' THEN 'empty'
            ELSE 'invalid' END AS reason
FROM clean WHERE start_date IS NULL"""


def date_parse_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean positions and their weight by how the start date reads."""
    return pos.date_report(clean(spark, base_dir))


_DAY_FORMS = ("regexp_full_match(trim(startdate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR "
              "regexp_full_match(trim(startdate), '[0-9]{4}/[0-9]{2}/[0-9]{2}') OR "
              "regexp_full_match(trim(startdate), "
              "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')")

DATE_PARSE_REPORT_SQL = "WITH " + CLEAN_POSITIONS_CTE + """
SELECT outcome, count(*) AS n_positions,
       coalesce(CAST(sum(CAST(weight AS DECIMAL(38,12))) AS DOUBLE), 0) AS total_weight
FROM (SELECT weight,
        CASE WHEN startdate IS NULL THEN 'null'
             WHEN trim(startdate) = '' THEN 'empty'
             WHEN start_date IS NULL THEN 'invalid'
             WHEN """ + _DAY_FORMS + """ THEN 'day'
             WHEN regexp_full_match(trim(startdate), '[0-9]{4}-[0-9]{2}') THEN 'month'
             ELSE 'year' END AS outcome
      FROM clean)
GROUP BY outcome"""


def universe_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw position rows of universe firms, repeats kept, all columns unchanged."""
    return pos.in_universe(table(spark, base_dir, "job_positions"),
                           table(spark, base_dir, "firm_links")).select(*POSITION_COLUMNS)


UNIVERSE_POSITIONS_SQL = ("SELECT " + POSITION_COLUMNS_SQL + " FROM job_positions "
                          "WHERE rcid IN (SELECT rcid FROM firm_links WHERE rcid IS NOT NULL)")


def active_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Firms of the link table with at least one position."""
    return pos.active_firms(table(spark, base_dir, "firm_links"),
                            table(spark, base_dir, "job_positions"))


ACTIVE_FIRMS_SQL = """SELECT DISTINCT rcid FROM firm_links
WHERE rcid IN (SELECT rcid FROM job_positions WHERE rcid IS NOT NULL)"""


def firm_identifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One identifier row per firm, copied whole from one of its link rows."""
    return pos.firm_identifiers(table(spark, base_dir, "firm_links"))

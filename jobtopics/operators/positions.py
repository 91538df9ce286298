"""Position cleaning: firm universe, latest version per position, dates, firm identifiers.

Raw deliveries repeat rows and re-deliver corrected positions with a later
``loaded_at``.  A *clean* position is the latest delivered version of a
position whose firm is in the universe of the firm link table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtopics.functions.dates import bad_date_reason, date_outcome, month_of, year_of
from jobtopics.sources.tables import FIRM_LINK_COLUMNS

# Start years of the analysis window of the panels and samples.
FIRST_YEAR = 2007
LAST_YEAR = 2025


def in_universe(positions: DataFrame, firms: DataFrame) -> DataFrame:
    """Positions whose rcid occurs in ``firms`` (a semi-join: repeated firm rows do
    not multiply positions; a null rcid never matches).

    No broadcast hint: the firm list grows with the data, so the planner and AQE
    broadcast it only while its measured size is under the broadcast threshold
    and fall back to a shuffle join beyond it.
    """
    return positions.join(firms.select("rcid"), on="rcid", how="left_semi")


def active_firms(firms: DataFrame, positions: DataFrame) -> DataFrame:
    """Distinct rcid of ``firms`` that have at least one position."""
    # Distinct first: a firm with very many positions is then one row in the join.
    return firms.select("rcid").distinct().join(positions.select("rcid").distinct(), on="rcid", how="left_semi")


def latest_version(df: DataFrame, key: str = "position_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``order``.

    Rows equal in key and order are identical copies, so any of them is the
    answer.  ``row_number() = 1`` lets Spark insert a partial group limit before
    the shuffle, so copies inside a map task never cross the network.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).desc())
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def clean_positions(positions: DataFrame, firms: DataFrame) -> DataFrame:
    """Latest version of each position of a universe firm, all columns unchanged."""
    return latest_version(in_universe(positions, firms))


def with_start_year(df: DataFrame) -> DataFrame:
    """Add ``start_year`` (INT, null when startdate does not parse)."""
    return df.withColumn("start_year", year_of("startdate"))


def with_start_month(df: DataFrame) -> DataFrame:
    """Add ``start_month`` ('YYYY-MM', null when startdate does not parse)."""
    return df.withColumn("start_month", month_of("startdate"))


def filter_years(df: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR,
                 col: str = "start_year") -> DataFrame:
    """Rows whose year lies in [first, last]; unparsed dates drop out.

    On a table partitioned by ``start_year`` this becomes a partition filter.
    """
    return df.filter(F.col(col).between(first, last))


def date_report(clean: DataFrame) -> DataFrame:
    """Count clean positions and sum their weight by how the start date reads."""
    return (clean.select(date_outcome("startdate").alias("outcome"),
                         F.col("weight").cast("decimal(38,12)").alias("w"))
            .groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("n_positions"),
                 F.coalesce(F.sum("w"), F.lit(0)).cast("double").alias("total_weight")))


def bad_dates(clean: DataFrame) -> DataFrame:
    """Clean positions whose start date does not parse, with the reason."""
    return (clean.select("position_id", "rcid", "startdate",
                         bad_date_reason("startdate").alias("reason"))
            .filter(F.col("reason").isNotNull()))


def require_parsed_dates(clean: DataFrame) -> None:
    """Raise ValueError if any position has a start date that does not parse.

    Panels leave such positions out.  A run that must not lose any calls this first; it
    reads the dates only.
    """
    found = bad_dates(clean).groupBy("reason").count().orderBy("reason").collect()
    if found:
        reasons = ", ".join(f"{r['count']} {r['reason']}" for r in found)
        raise ValueError(f"{sum(r['count'] for r in found)} positions have no readable start date ({reasons})")


def first_row_per_key(df: DataFrame, key: str, order_cols=None) -> DataFrame:
    """One row per ``key``, all columns from the same row.

    With ``order_cols`` the first row in that order is kept; without, the order
    is all other columns, so the choice is deterministic.
    """
    others = order_cols or [c for c in df.columns if c != key]
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in others])
    return (df.withColumn("_first_rank", F.row_number().over(w))
            .filter(F.col("_first_rank") == 1).drop("_first_rank"))


def firm_identifiers(firms: DataFrame) -> DataFrame:
    """One identifier row per rcid, copied whole from one of its link rows."""
    return first_row_per_key(firms.select(*FIRM_LINK_COLUMNS), "rcid")


def merge_delivery(stored: DataFrame, delivery: DataFrame, key: str = "position_id",
                   order: str = "loaded_at") -> DataFrame:
    """Merge a delivery into a stored table: per key the row with the latest ``order`` wins.

    ``stored`` has one row per key.  The delivery is cut to its latest rows that are newer
    than the stored ones; the stored rows they replace are left out and the others pass
    through, neither sorted nor grouped.  Merging a delivery again changes nothing, and
    deliveries may be merged in any order or grouping.
    """
    latest = latest_version(delivery.select(*stored.columns), key, order)
    known = stored.join(latest.select(key).hint("shuffle_hash"), key, "left_semi").select(key, F.col(order).alias("_stored"))
    newer = (latest.join(known, key, "left").filter(F.col("_stored").isNull() | (F.col(order) > F.col("_stored")))
             .select(*stored.columns))
    kept = stored.join(newer.select(key).hint("shuffle_hash"), key, "left_anti")
    return kept.select(*stored.columns).union(newer)

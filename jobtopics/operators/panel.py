"""Firm panels: weighted counts per firm, period and category; pivot; balance; shares.

Weights are summed as DECIMAL so totals do not depend on how rows are
partitioned or ordered; they are cast to DOUBLE at the end.  A null weight adds
nothing and a group of only null weights sums to 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtopics.functions.categories import CATEGORIES
from jobtopics.functions.dates import month_range
from jobtopics.operators.positions import FIRST_YEAR, LAST_YEAR

WEIGHT_DECIMAL = "decimal(38,12)"

# Months of the balanced monthly panel: 2007-01 to 2025-12 (228 months).
PANEL_MONTHS = month_range(f"{FIRST_YEAR}-01", f"{LAST_YEAR}-12")
PANEL_YEARS = list(range(FIRST_YEAR, LAST_YEAR + 1))


def weighted_sum(col: str = "weight") -> Column:
    """Exact sum of a weight column as DOUBLE; nulls add nothing, empty gives 0."""
    return F.coalesce(F.sum(F.col(col).cast(WEIGHT_DECIMAL)),
                      F.lit(0).cast(WEIGHT_DECIMAL)).cast("double")


def count_by_category(df: DataFrame, keys: list[str], out: str = "job_weighted_count") -> DataFrame:
    """Weighted count per ``keys`` (which include ``category``) of the rows of ``df``."""
    return df.groupBy(*keys).agg(weighted_sum("weight").alias(out))


def explode_categories(df: DataFrame, list_col: str = "sasb_categories") -> DataFrame:
    """One row per (row, category of its list); rows with an empty list drop out."""
    return df.withColumn("category", F.explode(list_col)).drop(list_col)


def all_new_jobs(clean: DataFrame) -> DataFrame:
    """Weighted count of all new jobs per rcid and start month (parsed dates only)."""
    return (clean.filter(F.col("start_month").isNotNull())
            .groupBy("rcid", "start_month")
            .agg(weighted_sum("weight").alias("all_new_jobs_weighted")))


def firm_month_totals(positions: DataFrame, mapped: DataFrame) -> DataFrame:
    """Per rcid and start month, in one aggregate: the weighted count of all new
    jobs and, for each of the 26 categories, of the window-year jobs whose fine
    role maps to it.

    ``positions`` has rcid, start_year, start_month, weight and role_k10000;
    ``mapped`` has one row per role with a duplicate-free ``sasb_categories``
    list (sorted distinct unions, grouped fallback categories), so a job adds its
    weight to a category at most once, as exploding the list would.  The mapping
    is bounded by the role vocabulary and joins without shuffling the positions
    while it is under the broadcast threshold.  Because the denominator and the
    category counts come from the same rows, a panel and its shares need a
    single pass over the positions instead of one per branch.
    """
    rows = (positions.filter(F.col("start_month").isNotNull())
            .join(mapped, on="role_k10000", how="left"))
    w = F.col("weight").cast(WEIGHT_DECIMAL)
    zero = F.lit(0).cast(WEIGHT_DECIMAL)
    in_window = F.col("start_year").between(FIRST_YEAR, LAST_YEAR)

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), zero).cast("double")

    return rows.groupBy("rcid", "start_month").agg(
        total(w).alias("all_new_jobs_weighted"),
        *[total(F.when(in_window & F.array_contains("sasb_categories", c), w)).alias(c)
          for c in CATEGORIES])


def pivot_categories(long: DataFrame, keys: list[str], value: str = "job_weighted_count") -> DataFrame:
    """Long (keys, category, value) to wide: one column per category, 0 when absent.

    The category list is fixed, so Spark needs no extra job to find the values
    and every one of the 26 columns exists even when no row holds it.
    """
    wide = long.groupBy(*keys).pivot("category", CATEGORIES).agg(F.sum(value))
    return wide.select(*keys, *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(c)
                                for c in CATEGORIES])


def month_grid(firms: DataFrame, months: list[str] = PANEL_MONTHS) -> DataFrame:
    """Every firm crossed with a fixed month calendar, by a generator (no join)."""
    return firms.select("rcid", F.explode(F.array(*[F.lit(m) for m in months])).alias("start_month"))


def year_grid(firms: DataFrame, years: list[int] = PANEL_YEARS) -> DataFrame:
    """Every firm crossed with a fixed year calendar, by a generator (no join)."""
    return firms.select("rcid", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))


def balance(grid: DataFrame, wide: DataFrame, keys: list[str]) -> DataFrame:
    """Left-join the sparse wide counts onto the grid and fill missing counts with 0."""
    joined = grid.join(wide, on=keys, how="left")
    return joined.select(*keys, *[F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(c)
                                  for c in CATEGORIES])


def attach_identifiers(df: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Left-join one identifier row per rcid (deduplicated first, so rows never multiply)."""
    return df.join(identifiers, on="rcid", how="left")


def any_category_positive() -> Column:
    """True when any of the 26 category columns is above 0."""
    return F.greatest(*[F.col(f"`{c}`") for c in CATEGORIES]) > 0


def shares(panel: DataFrame, denominators: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Add the denominator and 26 ``pct_`` share columns (0 when the denominator is 0 or missing).

    ``how='left'`` keeps every panel row; ``how='right'`` keeps only rows with a
    denominator (firm-months with any new job), category counts then filled with 0.
    """
    return with_shares(panel.join(denominators, on=keys, how=how), keys)


def with_shares(joined: DataFrame, keys: list[str]) -> DataFrame:
    """26 ``pct_`` shares of rows that already carry ``all_new_jobs_weighted``
    (0 when it is 0 or missing), after the keys, counts and other columns."""
    rest = joined.drop("all_new_jobs_weighted")
    den = F.col("all_new_jobs_weighted")
    counts = [F.coalesce(F.col(f"`{c}`"), F.lit(0.0)).alias(c) for c in CATEGORIES]
    pct = [F.when(den > 0, F.coalesce(F.col(f"`{c}`"), F.lit(0.0)) / den).otherwise(F.lit(0.0))
           .alias(f"pct_{c}") for c in CATEGORIES]
    others = [c for c in rest.columns if c not in keys and c not in CATEGORIES]
    return joined.select(*keys, *counts, *[F.col(c) for c in others],
                         den.alias("all_new_jobs_weighted"), *pct)

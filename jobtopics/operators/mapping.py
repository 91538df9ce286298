"""Two-step role mapping: title classification first, description hit rates as fallback.

Roles the title classifier left empty ("unmatched") get the categories whose
hit rate among the role's sampled, description-classified jobs reaches a
threshold, provided the role has enough sampled jobs.  Rates are computed in
exploded form (one row per role and category hit), never as a dense
role x category table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def empty_list() -> "F.Column":
    """An empty array<string> literal."""
    return F.array().cast("array<string>")

# Rate cutoffs of the threshold sweep.
SWEEP_CUTOFFS = [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8]


@dataclass(frozen=True)
class MappingSettings:
    """The one threshold setting shared by the mapping and everything built on it."""

    min_n: int = 10
    min_rate: float = 0.5


DEFAULT_SETTINGS = MappingSettings()


def non_empty_role(col: str = "role_k10000") -> "F.Column":
    return F.col(col).isNotNull() & (F.col(col) != "")


def sampled_jobs(results: DataFrame, positions: DataFrame) -> DataFrame:
    """Description results joined to positions on position_id: id, fine role, list."""
    return (results.select("position_id", "sasb_categories")
            .join(positions.select("position_id", "role_k10000"), on="position_id", how="inner"))


def unmatched_roles(union: DataFrame) -> DataFrame:
    """Fine roles whose title-classifier union is empty."""
    return union.filter(F.size("sasb_categories") == 0).select("role_k10000")


def unmatched_jobs(jobs: DataFrame, union: DataFrame) -> DataFrame:
    """Sampled jobs whose fine role is unmatched."""
    return (jobs.join(unmatched_roles(union), on="role_k10000", how="left_semi")
            .select("position_id", "role_k10000", "sasb_categories"))


def jobs_per_role(jobs: DataFrame) -> DataFrame:
    """Sampled jobs per fine role (null and '' are not roles)."""
    return (jobs.filter(non_empty_role()).groupBy("role_k10000")
            .agg(F.count(F.lit(1)).alias("n_jobs")))


def category_rates(jobs: DataFrame, union: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rates, sizes) for unmatched roles.

    ``sizes``: unmatched role, n_jobs.  ``rates``: one row per (role, category)
    with at least one hit; hits counts jobs whose list holds the category
    (repeats in one list count once); rate = hits / n_jobs.
    """
    mine = jobs.filter(non_empty_role()).join(unmatched_roles(union), on="role_k10000",
                                              how="left_semi")
    sizes = mine.groupBy("role_k10000").agg(F.count(F.lit(1)).alias("n_jobs"))
    hits = (mine.select("role_k10000", F.explode(F.array_distinct("sasb_categories"))
                        .alias("category"))
            .groupBy("role_k10000", "category").agg(F.count(F.lit(1)).alias("hits")))
    rates = (hits.join(sizes, on="role_k10000")
             .select("role_k10000", "category", "n_jobs", "hits",
                     (F.col("hits") / F.col("n_jobs")).alias("rate")))
    return rates, sizes


def top_category(rates: DataFrame, sizes: DataFrame) -> DataFrame:
    """Per unmatched role with jobs: the category of highest rate (ties: first in
    code-point order) and the rate rounded half-to-even to 4 decimals.

    A role without any hit gets the first category found in any unmatched role's
    jobs, with rate 0 (null when no category was found at all).
    """
    first_seen = rates.select(F.min("category")).scalar()
    best = (rates.groupBy("role_k10000")
            .agg(F.min(F.struct((-F.col("rate")).alias("neg_rate"), "category")).alias("_best")))
    return (sizes.join(best, on="role_k10000", how="left")
            .select("role_k10000", "n_jobs",
                    F.coalesce(F.col("_best.category"), first_seen).alias("top_cat"),
                    F.bround(F.coalesce(-F.col("_best.neg_rate"), F.lit(0.0)), 4).alias("top_rate")))


def assign_fallback(rates: DataFrame, sizes: DataFrame,
                    settings: MappingSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Categories by description hit rate for unmatched roles with sampled jobs.

    n_jobs >= min_n: categories with (unrounded) rate >= min_rate, sorted;
    source 'gemma_desc' if any, else 'below_threshold'.  Otherwise [] and
    'too_few_samples'.  With top_cat and top_rate of :func:`top_category`.
    """
    passing = (rates.filter(F.col("rate") >= settings.min_rate)
               .groupBy("role_k10000")
               .agg(F.array_sort(F.collect_list("category")).alias("_passing")))
    top = top_category(rates, sizes)
    enough = F.col("n_jobs") >= settings.min_n
    cats = F.when(enough, F.coalesce(F.col("_passing"), empty_list())).otherwise(empty_list())
    source = (F.when(~enough, F.lit("too_few_samples"))
              .when(F.size(cats) > 0, F.lit("gemma_desc"))
              .otherwise(F.lit("below_threshold")))
    return (top.join(passing, on="role_k10000", how="left")
            .select("role_k10000", "n_jobs", cats.alias("sasb_categories"), source.alias("source"),
                    "top_cat", "top_rate"))


def role_mapping(union: DataFrame, fallback: DataFrame, job_counts: DataFrame) -> DataFrame:
    """Final mapping: title-classified roles (source 'gemma_role', n_jobs its sampled
    jobs or null) plus every fallback row.  Unmatched roles without sampled jobs
    are left out (see :func:`unmatched_without_jobs`)."""
    titled = (union.filter(F.size("sasb_categories") > 0)
              .join(job_counts, on="role_k10000", how="left")
              .select("role_k10000", "n_jobs", "sasb_categories", F.lit("gemma_role").alias("source")))
    return titled.unionByName(fallback.select("role_k10000", "n_jobs", "sasb_categories", "source"))


def unmatched_without_jobs(union: DataFrame, sizes: DataFrame) -> DataFrame:
    """Unmatched roles that had no sampled job, so no fallback could be computed."""
    return unmatched_roles(union).join(sizes, on="role_k10000", how="left_anti")


def threshold_sweep(fallback: DataFrame, n_title_mapped, min_n: int = 10,
                    cutoffs=SWEEP_CUTOFFS) -> DataFrame:
    """Roles the fallback would map at each cutoff (rounded top_rate >= cutoff).

    Each eligible role emits the cutoffs it passes (a generator over a fixed
    list), so no cross join is needed.
    """
    spark = fallback.sparkSession
    eligible = fallback.filter(F.col("n_jobs") >= min_n)
    n_eligible = eligible.select(F.count(F.lit(1))).scalar()
    cut_arr = F.array(*[F.lit(float(c)) for c in cutoffs])
    passed = (eligible.select(F.explode(F.filter(cut_arr, lambda c: F.col("top_rate") >= c))
                              .alias("min_rate"))
              .groupBy("min_rate").agg(F.count(F.lit(1)).alias("desc_assigned")))
    cuts = spark.createDataFrame([(float(c),) for c in cutoffs], "min_rate double")
    desc = F.coalesce(F.col("desc_assigned"), F.lit(0)).cast("bigint")
    return (cuts.join(passed, on="min_rate", how="left")
            .select("min_rate", desc.alias("desc_assigned"),
                    (desc + n_title_mapped).cast("bigint").alias("total_mapped"),
                    F.when(n_eligible > 0, F.round(desc * 100.0 / n_eligible, 1))
                    .alias("pct_of_unmatched")))


def near_threshold(fallback: DataFrame, floor: float = 0.40) -> DataFrame:
    """Roles below the threshold whose top rate is at least ``floor``."""
    return (fallback.filter((F.col("source") == "below_threshold") & (F.col("top_rate") >= floor))
            .select("role_k10000", "n_jobs", "top_cat", "top_rate"))


def mapping_report(mapping: DataFrame) -> DataFrame:
    """Roles per source, roles with a non-empty list, and share of all mapping roles."""
    total = mapping.select(F.count(F.lit(1))).scalar()
    return (mapping.groupBy("source")
            .agg(F.count(F.lit(1)).alias("n_roles"),
                 F.count(F.when(F.size("sasb_categories") > 0, 1)).alias("n_mapped"))
            .withColumn("pct_roles", F.round(F.col("n_roles") * 100.0 / total, 1)))


def top_fallback_roles(fallback: DataFrame, k: int = 20) -> DataFrame:
    """The k description-mapped roles with the highest top rate, ranked from 1.

    A top-k report: ``orderBy().limit()`` keeps k rows per task before the single
    final merge; ranks are then numbered over those k rows only.
    """
    top = (fallback.filter(F.col("source") == "gemma_desc")
           .orderBy(F.col("top_rate").desc(), F.col("role_k10000").asc()).limit(k))
    w = Window.orderBy(F.col("top_rate").desc(), F.col("role_k10000").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "role_k10000", "n_jobs", "top_cat", "top_rate")


def mapped_roles(mapping: DataFrame) -> DataFrame:
    """Mapping rows with a non-empty category list."""
    return mapping.filter(F.size("sasb_categories") > 0).select("role_k10000", "sasb_categories")


def positions_by_role(positions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Positions whose fine role maps to at least one category, with that list.

    The mapping has one row per role, so it is bounded by the role vocabulary;
    the planner broadcasts it while it is under the broadcast threshold.
    """
    return positions.join(mapped_roles(mapping), on="role_k10000", how="inner")


def coverage(positions: DataFrame, mapping: DataFrame) -> DataFrame:
    """Positions tagged by the mapping and mean list length among tagged ones."""
    tagged = positions.select("role_k10000").join(mapped_roles(mapping), on="role_k10000",
                                                  how="left")
    n = F.count(F.lit(1))
    n_tagged = F.count("sasb_categories")
    return tagged.agg(n.alias("n_positions"), n_tagged.alias("n_tagged"),
                      F.when(n > 0, n_tagged * 100.0 / n).alias("pct_tagged"),
                      F.avg(F.when(F.col("sasb_categories").isNotNull(), F.size("sasb_categories")))
                      .alias("mean_categories"))

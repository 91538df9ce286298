"""Samples for the classifiers and the comparison of tagging methods.

Samples are chosen on narrow columns; the wide text columns are fetched for the
chosen ids only.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.functions.categories import CATEGORIES
from jobtopics.functions.dates import year_of
from jobtopics.operators import classify as cl
from jobtopics.operators import mapping as mp
from jobtopics.operators import prompts as pr
from jobtopics.operators import results as res
from jobtopics.operators import sampling as smp
from jobtopics.operators.positions import clean_positions, filter_years, with_start_year
from jobtopics.plans import keywords, roles
from jobtopics.plans.common import materialize, table, window_positions
from jobtopics.plans.sql_common import CLEAN_POSITIONS_CTE
from jobtopics.session import run_folder
from jobtopics.sources.sinks import write_parquet
from jobtopics.sources.tables import ROLE_TRIPLE

RANDOM_SAMPLE_SIZE = 100_000
STRATUM_QUOTA = 1_000

RANDOM_SAMPLE_COLUMNS = ["position_id", "startdate", "enddate", "rcid", "title_raw", "description",
                         *ROLE_TRIPLE]
STRATIFIED_COLUMNS = ["position_id", "title_raw", *ROLE_TRIPLE, "description"]

# Prompt template of the description classifier; '{description}' is the placeholder.
DESCRIPTION_TEMPLATE = ("Job description:\n{description}\n"
                        "Return JSON with sasb_categories and confidence.")


def sampled_positions(spark: SparkSession, base_dir: str, n: int = RANDOM_SAMPLE_SIZE) -> DataFrame:
    """Clean window positions of the uniform sample, all columns.

    The sample is drawn on ids alone.  Its last hash then cuts the raw rows while they are
    scanned: the condition reads the id only, the key of the latest-version window, so
    Spark applies it before any shuffle, and only sampled rows carry their texts.
    """
    positions = window_positions(spark, base_dir)
    ids = smp.top_n_by_hash(positions.select("position_id"), n)
    last = ids.agg(F.max(smp.hash_order())).first()[0]
    return positions.filter(smp.hash_order() <= F.lit(last))


def random_sample_of(spark: SparkSession, base_dir: str, n: int = RANDOM_SAMPLE_SIZE) -> DataFrame:
    return sampled_positions(spark, base_dir, n).select(*RANDOM_SAMPLE_COLUMNS)


def random_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """100,000 positions started 2007..2025, first in seeded hash order."""
    return random_sample_of(spark, base_dir)


def stratified_of(spark: SparkSession, base_dir: str, quota: int = STRATUM_QUOTA) -> DataFrame:
    """Up to ``quota`` described positions per fine role, with their texts.

    Ids are chosen on narrow columns, with a mark for described rows in place of the text.
    Raw rows are then cut to each role's last chosen hash while they are scanned, so only
    the texts of chosen positions, and few others, are shuffled.  That table has one row
    per role, so Spark broadcasts it while it is small.
    """
    raw, firms = table(spark, base_dir, "job_positions"), table(spark, base_dir, "firm_links")
    described = F.col("description").isNotNull() & (F.col("description") != "")
    narrow = with_start_year(clean_positions(raw.select(
        "position_id", "rcid", "startdate", "role_k10000", "loaded_at", described.alias("described")), firms))
    candidates = filter_years(narrow).filter(
        F.col("described") & F.col("role_k10000").isNotNull() & (F.col("role_k10000") != ""))
    ids = materialize(smp.per_stratum_top(candidates.select("position_id", "role_k10000"), "role_k10000", quota))
    texts = materialize(rows_up_to(raw, ids))
    return clean_positions(texts.join(ids.select("position_id"), "position_id", "left_semi"), firms) \
        .select(*STRATIFIED_COLUMNS)


def rows_up_to(raw: DataFrame, ids: DataFrame) -> DataFrame:
    """Raw rows whose hash is not beyond the last chosen one of their role.

    The limits are one short row per fine role, so they go to every task and no text is shuffled.
    """
    last = ids.groupBy("role_k10000").agg(F.max(smp.hash_order()).alias("_last"))
    return raw.join(F.broadcast(last), "role_k10000").filter(smp.hash_order() <= F.col("_last")).drop("_last")


def stratified_sample(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Up to 1,000 positions per fine role, with descriptions, written as a table."""
    path = out_path or run_folder(spark, "stratified_sample")
    write_parquet(stratified_of(spark, base_dir), path)
    return spark.read.parquet(path).select(*STRATIFIED_COLUMNS)


def strata_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the stratified sample fills its per-role quota."""
    return smp.strata_report(stratified_of(spark, base_dir), "role_k10000", STRATUM_QUOTA)


def sample_with_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stratified sample joined to the description results on position_id (bigint)."""
    sample = stratified_of(spark, base_dir).drop("description")
    return sample.join(roles.description_results_of(spark, base_dir).select(
        "position_id", "sasb_categories"), on="position_id", how="inner")


def description_classification(spark: SparkSession, base_dir: str, out_path: str | None = None,
                               model=None) -> DataFrame:
    """Classify the stratified sample's descriptions with ``model`` (default: the
    offline category-name model), appending replies to ``out_path``; empty
    descriptions are not sent and get a null reply.  Rerunning with the same
    folder sends only positions without a reply row.

    Output: row_position, position_id (text, as the classifier stores it), reply, replied_at.
    """
    path = out_path or run_folder(spark, "description_replies")
    sample = pr.with_row_position(stratified_of(spark, base_dir).select("position_id", "description"),
                                  ["position_id"])
    prompt = F.when(F.col("description").isNotNull() & (F.col("description") != ""),
                    pr.render_prompt(F.col("description"), DESCRIPTION_TEMPLATE, "{description}"))
    inputs = sample.select("row_position", F.col("position_id").cast("string").alias("position_id"),
                           prompt.alias("prompt"))
    stored = cl.classify(inputs, "prompt", model or cl.CategoryNameModel(), path,
                         key="position_id", backoff=1.0)
    return stored.select("row_position", "position_id", "reply", "replied_at")


def role_lists(spark: SparkSession, base_dir: str, rates: tuple[float, ...]) -> list[DataFrame]:
    """The categories of each fine role by every method that goes by roles, one table each.

    ``role_categories`` come from the title classifier, ``description_categories`` are all that
    the description classifier gave to positions of the role, and ``two_step_05_categories``
    is the mapping at the least rate 0.5; there is one for each of ``rates``.
    """
    jobs = roles.sampled(spark, base_dir)
    lists = [res.union_categories(roles.role_results_of(spark, base_dir)).withColumnRenamed(
                 "sasb_categories", "role_categories"),
             res.union_categories(jobs).withColumnRenamed("sasb_categories", "description_categories")]
    for rate in rates:
        mapping = roles.mapping_of(spark, base_dir, replace(roles.SETTINGS, min_rate=rate), jobs)
        lists.append(mapping.select("role_k10000", F.col("sasb_categories").alias(
            f"two_step_{round(rate * 10):02d}_categories")))
    return [found.filter(mp.non_empty_role()) for found in lists]


def with_lists(positions: DataFrame, by_role: list[DataFrame]) -> DataFrame:
    """Positions with the lists of their fine role, null where it has none."""
    for lists in by_role:
        positions = positions.join(lists, "role_k10000", "left")
    return positions


def method_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far each two tagging methods agree on each category, over all window positions.

    ``n_a`` and ``n_b`` count the positions that a method gives the category, ``n_both`` those
    that both do; ``jaccard`` is the share of the positions of either that both have.
    """
    positions = window_positions(spark, base_dir)
    keyword = keywords.categories_of(spark, base_dir, positions)
    found = with_lists(positions.select("position_id", "role_k10000").join(keyword, "position_id", "left"),
                       role_lists(spark, base_dir, (0.5,)))
    lists = {"description": "description_categories", "keyword": "categories", "role": "role_categories",
             "two_step": "two_step_05_categories"}
    given = found.select(*[F.coalesce(column, mp.empty_list()).alias(name) for name, column in lists.items()])
    each = given.withColumn("category", F.explode(F.array_distinct(F.flatten(F.array(*lists)))))
    has = {name: F.array_contains(name, F.col("category")) for name in lists}
    pairs = list(combinations(lists, 2))
    counts = each.groupBy("category").agg(*[F.count_if(has[name]).alias(name) for name in lists],
                                          *[F.count_if(has[a] & has[b]).alias(f"{a}+{b}") for a, b in pairs])
    every = spark.createDataFrame([(c,) for c in CATEGORIES], "category string")
    number = lambda name: F.coalesce(F.col(name), F.lit(0))
    rows = F.array(*[F.struct(F.lit(a).alias("method_a"), F.lit(b).alias("method_b"), number(a).alias("n_a"),
                              number(b).alias("n_b"), number(f"{a}+{b}").alias("n_both")) for a, b in pairs])
    return (every.join(counts, "category", "left").select("category", F.inline(rows))
            .withColumn("jaccard", F.try_divide("n_both", F.col("n_a") + F.col("n_b") - F.col("n_both"))))


#: The methods that vote on a category, and how often their errors are estimated anew.
VOTERS = ["keyword", "role", "description"]
CONSENSUS_ROUNDS = 50


def vote_probabilities(counts: np.ndarray, total: int, rounds: int = CONSENSUS_ROUNDS) -> np.ndarray:
    """How likely a position has a category, for each set of methods that give it the category.

    ``counts[s]`` positions are given it by the set ``s`` of methods, one bit for each method; the
    rest of ``total`` by none.  Each round takes the probabilities as they are, estimates how often
    each method finds a category and how often it gives a wrong one, and weighs the votes by that.
    """
    sets = np.arange(len(counts))
    votes = sets[:, None] >> np.arange(len(VOTERS)) & 1
    n = counts.astype(float)
    n[0] = total - n[1:].sum()
    p = votes.mean(1)
    for _ in range(rounds):
        prior = n @ p / total
        likely = []
        for share in (p, 1 - p):
            rate = (1 + (n * share) @ votes) / (2 + n @ share)
            likely.append(np.where(votes, rate, 1 - rate).prod(1))
        p = prior * likely[0] / (prior * likely[0] + (1 - prior) * likely[1])
    return p


def consensus_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """One probability for each position and category that any method gives it.

    Positions that the same methods give a category are alike, so the errors of the methods are
    estimated on counts: at most eight numbers for each category, whatever the number of positions.
    """
    positions = window_positions(spark, base_dir)
    keyword = keywords.categories_of(spark, base_dir, positions).withColumnRenamed("categories", "keyword_categories")
    found = with_lists(positions.select("position_id", "role_k10000").join(keyword, "position_id", "left"),
                       role_lists(spark, base_dir, ()))
    given = found.select("position_id", *[F.coalesce(f"{name}_categories", mp.empty_list()).alias(name) for name in VOTERS])
    votes = sum((F.array_contains(name, F.col("category")).cast("int") * 2**i for i, name in enumerate(VOTERS)), F.lit(0))
    given = materialize(given)
    each = (given.withColumn("category", F.explode(F.array_distinct(F.flatten(F.array(*VOTERS)))))
            .select("position_id", "category", votes.alias("votes")))
    total, seen = given.count(), {}
    for row in each.groupBy("category", "votes").count().collect():
        seen.setdefault(row.category, np.zeros(2**len(VOTERS)))[row.votes] = row["count"]
    known = [(category, votes, float(p)) for category, counts in seen.items()
             for votes, p in enumerate(vote_probabilities(counts, total))]
    known = spark.createDataFrame(known, "category string, votes int, probability double")
    return each.join(known, ["category", "votes"]).select(
        "position_id", "category", F.bit_count("votes").alias("n_methods"), "probability")


def method_comparison(spark: SparkSession, base_dir: str, out_path: str | None = None,
                      rates: tuple[float, ...] = (0.5, 0.3)) -> DataFrame:
    """Each position of the random sample with the categories that every method gives it.

    The keyword list is the position's own.  The others belong to its fine role: those of
    the title classifier, all that the description classifier gave to positions of the role,
    and the two-step mapping at each least rate of ``rates``.  ``end_year`` is the year of
    the end date.  Lists are sorted and never null.  The table is written and read back.
    """
    path = out_path or run_folder(spark, "method_comparison")
    positions = materialize(sampled_positions(spark, base_dir))
    keyword = keywords.categories_of(spark, base_dir, positions).withColumnRenamed("categories", "keyword_categories")
    by_role = role_lists(spark, base_dir, rates)
    names = ["keyword_categories", *[lists.columns[-1] for lists in by_role]]
    found = with_lists(positions.join(keyword, "position_id", "left"), by_role)
    listed = [F.array_sort(F.array_distinct(F.coalesce(name, mp.empty_list()))).alias(name) for name in names]
    before = RANDOM_SAMPLE_COLUMNS[:RANDOM_SAMPLE_COLUMNS.index("enddate") + 1]
    after = RANDOM_SAMPLE_COLUMNS[len(before):]
    write_parquet(found.select(*before, year_of("enddate").alias("end_year"), *after, *listed), path)
    return spark.read.parquet(path)


TOTAL_LABEL = "TOTAL (any category)"


def method_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sampled position, its category list under each of the three methods.

    The sampled positions (at most the sample size) are stored once; the
    keyword matcher reads only their texts, not the whole position table.
    """
    sampled = materialize(sampled_positions(spark, base_dir))
    sample = sampled.select("position_id", *ROLE_TRIPLE)
    kw = keywords.categories_of(spark, base_dir, sampled).withColumnRenamed("categories", "keyword")
    by_triple = (roles.role_results_of(spark, base_dir)
                 .select(*ROLE_TRIPLE, F.explode_outer("sasb_categories").alias("_c"))
                 .groupBy(*ROLE_TRIPLE).agg(F.array_sort(F.collect_set("_c")).alias("role_title")))
    mapping = roles.mapping_of(spark, base_dir).select(
        "role_k10000", F.col("sasb_categories").alias("two_step"))
    return (sample.join(kw, on="position_id", how="left")
            .join(by_triple, on=ROLE_TRIPLE, how="left")
            .join(mapping, on="role_k10000", how="left")
            .select("position_id", "keyword", "role_title", "two_step"))


def hit_rate_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions hit and hit rate per category and method on the random sample,
    with a per-method total of positions with any category.

    The per-position lists (one row per sampled position) are materialized
    once, so the sample size, the category counts and the totals all read the
    stored rows instead of re-running the three tagging methods."""
    lists = materialize(method_lists(spark, base_dir))
    size = F.lit(lists.count())
    methods = ["keyword", "role_title", "two_step"]
    long = lists.select("position_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("method"),
                 F.coalesce(F.array_distinct(F.col(m)), F.array().cast("array<string>")).alias("cats"))
        for m in methods])).alias("_m")).select("position_id", "_m.method", "_m.cats")
    per_cat = (long.select("method", F.explode("cats").alias("category"))
               .groupBy("category", "method").agg(F.count(F.lit(1)).alias("n")))
    totals = (long.groupBy("method")
              .agg(F.count(F.when(F.size("cats") > 0, 1)).alias("n"))
              .select(F.lit(TOTAL_LABEL).alias("category"), "method", "n"))
    seen = per_cat.select("category").distinct()
    grid = seen.select("category", F.explode(F.array(*[F.lit(m) for m in methods])).alias("method"))
    full = (grid.join(per_cat, on=["category", "method"], how="left")
            .select("category", "method", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))
            .unionByName(totals.select("category", "method", F.col("n").cast("bigint"))))
    return full.withColumn("rate_pct", F.round(F.col("n") * 100.0 / size, 3))


# ---- SQL restatements -------------------------------------------------------------

_WINDOW_CTE = CLEAN_POSITIONS_CTE + """,
win AS (SELECT * FROM clean WHERE start_year BETWEEN 2007 AND 2025)"""

RANDOM_SAMPLE_SQL = "WITH " + _WINDOW_CTE + """
SELECT position_id, startdate, enddate, rcid, title_raw, description, role_k1500, role_k5000, role_k10000
FROM win ORDER BY md5('42:' || CAST(position_id AS VARCHAR)), position_id LIMIT 100000"""

_STRATIFIED_CTE = _WINDOW_CTE + """,
strat AS (
  SELECT position_id, title_raw, role_k1500, role_k5000, role_k10000, description FROM (
    SELECT *, row_number() OVER (PARTITION BY role_k10000
                                 ORDER BY md5('42:' || CAST(position_id AS VARCHAR)), position_id) AS rk
    FROM win WHERE description IS NOT NULL AND description <> ''
      AND role_k10000 IS NOT NULL AND role_k10000 <> '') WHERE rk <= 1000)"""

STRATIFIED_SAMPLE_SQL = "WITH " + _STRATIFIED_CTE + " SELECT * FROM strat"
STRATA_REPORT_SQL = "WITH " + _STRATIFIED_CTE + """
SELECT count(*) AS n_roles, count(*) FILTER (WHERE n >= 1000) AS n_full,
       count(*) FILTER (WHERE n < 1000) AS n_below, min(n) AS min_n,
       quantile_cont(n, 0.5) AS median_n, max(n) AS max_n
FROM (SELECT role_k10000, count(*) AS n FROM strat GROUP BY role_k10000)"""

_RS_SQL = """rs AS (
  SELECT position_id, startdate, enddate, rcid, title_raw, description, role_k1500, role_k5000,
         role_k10000
  FROM win ORDER BY md5('42:' || CAST(position_id AS VARCHAR)), position_id LIMIT 100000)"""

_FULL_WITH = (roles.ROLE_SQL_WITH.rstrip() + ",\n"
              + _STRATIFIED_CTE[len(CLEAN_POSITIONS_CTE) + 2:] + ",\n" + _RS_SQL + ",\n"
              + keywords.KEYWORD_SQL_CTES + " ")

SAMPLE_WITH_RESULTS_SQL = _FULL_WITH + """
SELECT s.position_id, s.title_raw, s.role_k1500, s.role_k5000, s.role_k10000, d.sasb_categories
FROM strat s JOIN description_results d USING (position_id)"""

HIT_RATE_SUMMARY_SQL = _FULL_WITH + """,
kw AS (SELECT position_id, list(DISTINCT category) AS cats FROM tagged GROUP BY position_id),
rt AS (SELECT role_k1500, role_k5000, role_k10000, list_distinct(flatten(list(sasb_categories))) AS cats
       FROM role_results GROUP BY role_k1500, role_k5000, role_k10000),
long AS (
  SELECT rs.position_id, 'keyword' AS method, coalesce(kw.cats, []) AS cats
  FROM rs LEFT JOIN kw USING (position_id)
  UNION ALL
  SELECT rs.position_id, 'role_title', coalesce(rt.cats, [])
  FROM rs LEFT JOIN rt ON rs.role_k1500 = rt.role_k1500 AND rs.role_k5000 = rt.role_k5000
                      AND rs.role_k10000 = rt.role_k10000
  UNION ALL
  SELECT rs.position_id, 'two_step', coalesce(list_distinct(m.sasb_categories), [])
  FROM rs LEFT JOIN mapping m USING (role_k10000)),
percat AS (SELECT c AS category, method, count(*) AS n
           FROM (SELECT method, unnest(cats) AS c FROM long) GROUP BY c, method),
methods AS (SELECT * FROM (VALUES ('keyword'), ('role_title'), ('two_step')) t(method))
SELECT s.category, m.method, coalesce(p.n, 0) AS n,
       round(coalesce(p.n, 0) * 100.0 / (SELECT count(*) FROM rs), 3) AS rate_pct
FROM (SELECT DISTINCT category FROM percat) s CROSS JOIN methods m
LEFT JOIN percat p ON p.category = s.category AND p.method = m.method
UNION ALL
SELECT 'TOTAL (any category)', method, count(*) FILTER (WHERE len(cats) > 0),
       round(count(*) FILTER (WHERE len(cats) > 0) * 100.0 / (SELECT count(*) FROM rs), 3)
FROM long GROUP BY method"""

METHOD_AGREEMENT_SQL = _FULL_WITH + """,
by_description AS (SELECT role_k10000, flatten(list(sasb_categories)) AS cats FROM sampled GROUP BY role_k10000),
given AS (
  SELECT DISTINCT position_id, 'keyword' AS method, category FROM tagged
  UNION ALL
  SELECT DISTINCT w.position_id, r.method, r.category FROM win w JOIN (
    SELECT role_k10000, 'description' AS method, unnest(cats) AS category FROM by_description
    UNION ALL SELECT role_k10000, 'role', unnest(sasb_categories) FROM role_union
    UNION ALL SELECT role_k10000, 'two_step', unnest(sasb_categories) FROM mapping) r USING (role_k10000)
  WHERE w.role_k10000 <> ''),
single AS (SELECT method, category, count(*) AS n FROM given GROUP BY ALL),
double AS (
  SELECT a.method AS method_a, b.method AS method_b, a.category, count(*) AS n
  FROM given a JOIN given b ON a.position_id = b.position_id AND a.category = b.category AND a.method < b.method
  GROUP BY ALL),
methods AS (SELECT unnest(['description', 'keyword', 'role', 'two_step']) AS method),
grid AS (
  SELECT c.category, a.method AS method_a, b.method AS method_b
  FROM (SELECT unnest([""" + ", ".join(f"'{c}'" for c in CATEGORIES) + """]) AS category) c, methods a, methods b
  WHERE a.method < b.method)
SELECT *, CASE WHEN n_a + n_b > n_both THEN n_both / (n_a + n_b - n_both) END AS jaccard FROM (
  SELECT g.category, g.method_a, g.method_b, coalesce(a.n, 0) AS n_a, coalesce(b.n, 0) AS n_b, coalesce(d.n, 0) AS n_both
  FROM grid g LEFT JOIN single a ON a.category = g.category AND a.method = g.method_a
  LEFT JOIN single b ON b.category = g.category AND b.method = g.method_b
  LEFT JOIN double d ON d.category = g.category AND d.method_a = g.method_a AND d.method_b = g.method_b)"""

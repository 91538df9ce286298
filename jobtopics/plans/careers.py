"""What titles and roles mean, and which careers lead to topic jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.functions.dates import parse_date
from jobtopics.operators import mapping as mp
from jobtopics.operators.nearest import cleaned, similar_by_words, within_edits
from jobtopics.operators.positions import filter_years
from jobtopics.operators.sequences import frequent_sequences
from jobtopics.plans.common import clean, materialize
from jobtopics.plans.roles import ROLE_SQL_WITH, mapping_of
from jobtopics.plans.sql_common import CLEAN_POSITIONS_CTE

#: Typing errors that a title may have.
TITLE_EDITS = 2
#: Decided roles that an undecided one takes its categories from.
NEIGHBOURS = 5
#: People who must have a path in common.
LEAST_PEOPLE = 10


def title_roles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fine role that each typed title means: the nearest role name within two typing errors.

    Titles that are a role name need no search; the others are matched by unchanged parts.
    """
    jobs = materialize(clean(spark, base_dir).select(cleaned("title_raw").alias("title"), "role_k10000")
                       .groupBy("title", "role_k10000").agg(F.count("*").alias("n")))
    titles = jobs.where("title <> ''").groupBy("title").agg(F.sum("n").alias("n_positions"))
    names = (jobs.select("role_k10000", cleaned("role_k10000").alias("label")).where("label <> ''")
             .groupBy("label").agg(F.min("role_k10000").alias("role_k10000")))
    exact = titles.join(names.withColumnRenamed("label", "title"), "title", "left")
    exact = materialize(exact)
    typed = within_edits(exact.where("role_k10000 is null").select(F.col("title").alias("text")), names.select("label"), TITLE_EDITS)
    nearest = (typed.join(names, "label").groupBy(F.col("text").alias("title"))
               .agg(F.min(F.struct("distance", "role_k10000")).alias("nearest")))
    known = F.col("role_k10000").isNotNull()
    return exact.join(nearest, "title", "left").select(
        "title", F.coalesce("role_k10000", "nearest.role_k10000").alias("role_k10000"),
        F.when(known, 0).otherwise(F.col("nearest.distance")).cast("int").alias("distance"), "n_positions")


_CLEANED_SQL = ("translate(regexp_replace(trim({c}, ' '), ' +', ' ', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', "
                "'abcdefghijklmnopqrstuvwxyz')")

TITLE_ROLES_SQL = "WITH " + CLEAN_POSITIONS_CTE + """,
titles AS (SELECT """ + _CLEANED_SQL.format(c="title_raw") + """ AS title, count(*) AS n_positions FROM clean GROUP BY 1),
labels AS (SELECT DISTINCT role_k10000, """ + _CLEANED_SQL.format(c="role_k10000") + """ AS label FROM clean),
near AS (
  SELECT title, levenshtein(title, label) AS distance, role_k10000 FROM titles, labels
  WHERE title <> '' AND label <> '' AND abs(length(title) - length(label)) <= 2 AND levenshtein(title, label) <= 2
  QUALIFY row_number() OVER (PARTITION BY title ORDER BY distance, role_k10000) = 1)
SELECT t.title, n.role_k10000, CAST(n.distance AS INTEGER) AS distance, t.n_positions
FROM titles t LEFT JOIN near n USING (title) WHERE t.title <> ''"""


def inferred_role_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories for roles that the mapping could not decide, from the most similar decided roles.

    A category is taken over if at least half of the ``neighbours`` have it.
    """
    decided = materialize(mapping_of(spark, base_dir).where("source <> 'too_few_samples'")
                          .select(F.col("role_k10000").alias("name"), "sasb_categories"))
    roles = clean(spark, base_dir).where(mp.non_empty_role()).select(F.col("role_k10000").alias("name")).distinct()
    rows = materialize(roles.join(decided, "name", "left_anti"))
    near = materialize(similar_by_words(rows, decided, NEIGHBOURS))
    listed = (near.groupBy("name").agg(F.array_sort(F.collect_list(F.struct("rank", "other"))).alias("near"))
              .select("name", F.col("near.other").alias("neighbours")))
    votes = (near.join(decided.withColumnRenamed("name", "other"), "other")
             .select("name", F.explode(F.array_distinct("sasb_categories")).alias("category")).groupBy("name", "category")
             .agg(F.count("*").alias("votes")).join(listed, "name").where(2 * F.col("votes") >= F.size("neighbours"))
             .groupBy("name").agg(F.array_sort(F.collect_list("category")).alias("categories")))
    return rows.join(listed, "name", "left").join(votes, "name", "left").select(
        F.col("name").alias("role_k10000"), F.coalesce("neighbours", mp.empty_list()).alias("neighbours"),
        F.coalesce("categories", mp.empty_list()).alias("categories"))


INFERRED_ROLE_CATEGORIES_SQL = ROLE_SQL_WITH + """,
decided AS (SELECT role_k10000 AS name, sasb_categories FROM mapping WHERE source <> 'too_few_samples'),
undecided AS (
  SELECT DISTINCT role_k10000 AS name FROM clean
  WHERE role_k10000 <> '' AND role_k10000 NOT IN (SELECT name FROM decided)),
names AS (SELECT name, true AS known FROM decided UNION ALL SELECT name, false FROM undecided),
words AS (
  SELECT DISTINCT name, known, unnest(string_split(translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ' ')) AS word
  FROM names),
weighed AS (
  SELECT w.*, ln(1 + (SELECT count(*) FROM names) / count(*) OVER (PARTITION BY word)) AS weight FROM words w WHERE word <> ''),
lengths AS (SELECT name, sqrt(sum(weight * weight)) AS size FROM weighed GROUP BY name),
near AS (
  SELECT a.name, b.name AS other, round(sum(a.weight * b.weight) / any_value(x.size * y.size), 6) AS similarity
  FROM weighed a JOIN weighed b ON a.word = b.word AND b.known AND NOT a.known
  JOIN lengths x ON x.name = a.name JOIN lengths y ON y.name = b.name GROUP BY a.name, b.name
  QUALIFY row_number() OVER (PARTITION BY a.name ORDER BY similarity DESC, b.name) <= 5),
listed AS (SELECT name, list(other ORDER BY similarity DESC, other) AS neighbours FROM near GROUP BY name),
votes AS (
  SELECT n.name, n.category, count(*) AS votes
  FROM (SELECT near.name, unnest(sasb_categories) AS category FROM near JOIN decided d ON d.name = near.other) n GROUP BY ALL)
SELECT u.name AS role_k10000, coalesce(l.neighbours, []) AS neighbours, coalesce(v.categories, []) AS categories
FROM undecided u LEFT JOIN listed l USING (name) LEFT JOIN (
  SELECT name, list_sort(list(category)) AS categories FROM votes JOIN listed USING (name)
  WHERE 2 * votes >= len(neighbours) GROUP BY name) v USING (name)"""


def careers_before_topic_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each person and category of their first job with it, the occupations before that job, in order."""
    jobs = materialize(clean(spark, base_dir).select("user_id", "position_id", "role_k10000", "role_k50", "start_year",
                                                     parse_date("startdate").alias("day")))
    entries = (mp.positions_by_role(filter_years(jobs), mapping_of(spark, base_dir))
               .select("user_id", F.explode("sasb_categories").alias("category"), "day", "position_id")
               .groupBy("user_id", "category").agg(F.min("day").alias("entered")))
    careers = (jobs.where(F.col("day").isNotNull() & mp.non_empty_role("role_k50")).groupBy("user_id")
               .agg(F.array_sort(F.collect_list(F.struct("day", "position_id", "role_k50"))).alias("career")))
    before = F.filter("career", lambda job: job["day"] < F.col("entered"))
    return entries.join(careers, "user_id", "left").select(
        "category", F.coalesce(F.transform(before, lambda job: job["role_k50"]), mp.empty_list()).alias("career"))


def paths_into_topic_jobs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occupations that people had in common, in this order, before their first job with a category.

    ``share`` is the part of all people with such a job, those without an earlier job included.
    """
    careers = materialize(careers_before_topic_jobs(spark, base_dir))
    entries = careers.groupBy("category").agg(F.count("*").alias("entries"))
    paths = frequent_sequences(careers.select(F.col("category").alias("group"), F.col("career").alias("items")), LEAST_PEOPLE)
    return paths.withColumnRenamed("group", "category").join(entries, "category").select(
        "category", "path", F.col("n").alias("n_people"), (F.col("n") / F.col("entries")).alias("share"))

"""Jobs that learn from the description classifier's replies which phrases mark a category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.operators import phrases as ph
from jobtopics.operators.positions import clean_positions
from jobtopics.plans import keywords, roles
from jobtopics.plans.common import clean, materialize, table
from jobtopics.plans.sql_common import CLEAN_POSITIONS_CTE

#: A phrase is proposed as a keyword if at least so many descriptions hold it, and so large
#: a share of them has the category.
CANDIDATE_MIN_N = 10
CANDIDATE_MIN_RATE = 0.5

#: A phrase tags a description if its share of the category is as high after so many
#: descriptions without the category are added, which rules out chance among rare phrases.
RULE_MIN_RATE = 0.5
RULE_PRIOR = 4

_DESCRIBED = "description is not null and description <> ''"


def labelled_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """``position_id``, ``description`` and the classifier's list, for replies that parse.

    Raw rows are cut to the classified positions before the latest version is chosen, so
    only their texts are shuffled.
    """
    results = roles.description_results_of(spark, base_dir).filter("parsed").select("position_id", "sasb_categories")
    raw = table(spark, base_dir, "job_positions").join(results.select("position_id"), "position_id", "left_semi")
    positions = clean_positions(raw, table(spark, base_dir, "firm_links")).filter(_DESCRIBED)
    return positions.select("position_id", "description").join(results, "position_id")


def keyword_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Phrases for extending the keyword dictionary.

    These are phrases whose descriptions the classifier mostly gives one category, and that
    the dictionary does not have for it yet, whatever the case of its letters.
    """
    rate = F.col("hits") / F.col("n_positions")
    counts = ph.phrase_counts(labelled_descriptions(spark, base_dir)).withColumn("rate", rate)
    known = keywords.cleaned_dictionary(spark, base_dir).select("category", ph.lower_ascii("keyword").alias("phrase"))
    return (counts.filter((F.col("n_positions") >= CANDIDATE_MIN_N) & (F.col("rate") >= CANDIDATE_MIN_RATE))
            .join(known, ["category", "phrase"], "left_anti"))


def held_out(position_id: str = "position_id") -> Column:
    """Whether a labelled position is kept from training: three sixteenths are, by a seeded hash."""
    digest = F.md5(F.concat(F.lit("42:"), F.col(position_id).cast("string")).cast("binary"))
    return F.substring(digest, 1, 1).isin("0", "1", "2")


def description_model_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Categories of every described position, by a model that reads the description alone.

    The model is a list of phrases that mark a category, learned from the classified
    positions that are not held out.  Its size follows the classified sample, not the
    positions, so it mostly goes to every task; otherwise phrases are joined to it.
    """
    labelled = materialize(labelled_descriptions(spark, base_dir))
    counts = ph.phrase_counts(labelled.filter(~held_out()))
    rules = counts.filter(F.col("hits") >= RULE_MIN_RATE * (F.col("n_positions") + RULE_PRIOR))
    marks = labelled.filter(held_out()).select("position_id", F.lit(True).alias("held_out"))
    tagged = ph.tag_by_phrases(clean(spark, base_dir).filter(_DESCRIBED), materialize(rules.select("category", "phrase")),
                               ["position_id"])
    return tagged.join(marks, "position_id", "left").select(
        "position_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "predicted_categories")


KEYWORD_CANDIDATES_SQL = "WITH " + CLEAN_POSITIONS_CTE + ", " + roles.DESCRIPTION_RESULTS_CTE + """,
docs AS (
  SELECT c.position_id, d.sasb_categories,
         translate(c.description, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM clean c JOIN description_results d USING (position_id) WHERE d.parsed AND c.description <> ''),
runs AS (SELECT position_id, unnest(regexp_split_to_array(text, '[^a-z0-9 ]+|  +')) AS run FROM docs),
words AS (SELECT position_id, list_filter(string_split(run, ' '), lambda w: w <> '') AS w FROM runs),
phrases AS (
  SELECT DISTINCT position_id, array_to_string(w[i:i + k - 1], ' ') AS phrase
  FROM (SELECT position_id, w, unnest(range(1, len(w) + 1)) AS i FROM words), range(1, 4) t(k)
  WHERE i + k - 1 <= len(w)),
totals AS (SELECT phrase, count(*) AS n_positions FROM phrases GROUP BY phrase HAVING count(*) >= 10),
hits AS (
  SELECT category, phrase, count(*) AS hits
  FROM (SELECT phrase, unnest(sasb_categories) AS category FROM phrases JOIN docs USING (position_id))
  GROUP BY ALL),
known AS (""" + keywords.DICTIONARY_CLEAN_SQL + """)
SELECT category, phrase, n_positions, hits, hits / n_positions AS rate
FROM hits JOIN totals USING (phrase)
WHERE hits / n_positions >= 0.5 AND (category, phrase) NOT IN (
  SELECT (category, translate(keyword, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) FROM known)"""

"""Phrases of one to three words, and which categories they stand for.

Capital letters A to Z count as small ones.  A word is a longest run of a-z and 0-9, and
the words of a phrase have exactly one space between them.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobtopics.functions.categories import CATEGORIES

#: Upper bound on the rules shipped whole to every task.
MAX_RULES_IN_TASKS = 200_000


def lower_ascii(text: Column | str) -> Column:
    """The text with A to Z in lower case; all other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def phrases_of(text: Column | str) -> Column:
    """The distinct phrases of a text; null gives null."""
    # Inside a run, words have single spaces between them.
    runs = F.split(lower_ascii(text), "[^a-z0-9 ]+| {2,}")
    words = F.transform(runs, lambda run: F.array_remove(F.split(run, " "), ""))

    def starting_at(run: Column):
        def phrases(word: Column, i: Column) -> Column:
            two = F.concat(word, F.lit(" "), F.get(run, i + 1))
            return F.array(word, two, F.concat(two, F.lit(" "), F.get(run, i + 2)))
        return phrases

    found = F.flatten(F.flatten(F.transform(words, lambda run: F.transform(run, starting_at(run)))))
    return F.array_distinct(F.array_compact(found))


def phrase_counts(texts: DataFrame) -> DataFrame:
    """``category``, ``phrase``, ``n_positions`` (texts with the phrase) and ``hits`` (those in the category).

    ``texts`` has ``description`` and its categories in ``sasb_categories``; combinations
    without hits are left out.  All categories are counted in one aggregate, so texts are
    shuffled as partial counts only.
    """
    hits = [F.count_if(F.array_contains("sasb_categories", c)).alias(c) for c in CATEGORIES]
    counts = (texts.select(F.explode(phrases_of("description")).alias("phrase"), "sasb_categories")
              .groupBy("phrase").agg(F.count(F.lit(1)).alias("n_positions"), *hits))
    return (counts.unpivot(["phrase", "n_positions"], [F.col(f"`{c}`") for c in CATEGORIES], "category", "hits")
            .filter("hits > 0").select("category", "phrase", "n_positions", "hits"))


def tag_by_phrases(texts: DataFrame, rules: DataFrame, keys: list[str], max_rules: int = MAX_RULES_IN_TASKS) -> DataFrame:
    """The ``keys`` of each text and the sorted categories of all rules that its description meets.

    ``rules`` has ``category`` and ``phrase``.  The key columns together name one row.  Texts that
    meet no rule stay, with an empty list.  Up to ``max_rules`` rules go to every task, which looks
    up the phrases of a text as it reads it; with more, phrases are joined to the rules.
    """
    few = rules.select("phrase", "category").limit(max_rules + 1).collect()
    if len(few) > max_rules:
        return _tag_by_join(texts, rules, keys)
    return texts.select(*keys, _categories_by(few)("description").alias("predicted_categories"))


def _categories_by(rules: list) -> Callable[[str], Column]:
    """A function that gives the sorted categories of the (phrase, category) rules a text meets."""
    categories: dict[str, set[str]] = {}
    for phrase, category in rules:
        categories.setdefault(phrase, set()).add(category)
    # Longer phrases are only put together after a beginning that some rule has.
    beginnings = {phrase.rsplit(" ", n)[0] for phrase in categories for n in (1, 2) if phrase.count(" ") >= n}
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

    def met(text: str | None) -> list[str]:
        # Two spaces leave an empty word between the words beside them, which ends a phrase.
        words = re.sub("[^a-z0-9 ]", "  ", (text or "").translate(lower)).split(" ")
        found = set()
        for i, phrase in enumerate(words):
            found.update(categories.get(phrase, ()))
            for word in words[i + 1:i + 3]:
                if not word or phrase not in beginnings:
                    break
                phrase = f"{phrase} {word}"
                found.update(categories.get(phrase, ()))
        return sorted(found)

    @F.pandas_udf("array<string>")
    def tags(texts: pd.Series) -> pd.Series:
        return pd.Series([met(text) for text in texts], dtype=object)

    return tags


def _tag_by_join(texts: DataFrame, rules: DataFrame, keys: list[str]) -> DataFrame:
    """``tag_by_phrases`` for any number of rules; an empty phrase stands for the text itself."""
    phrases = F.concat(F.array(F.lit("")), F.coalesce(phrases_of("description"), F.array().cast("array<string>")))
    found = (texts.select(*keys, F.explode(phrases).alias("phrase")).join(rules, "phrase", "left")
             .filter("category is not null or phrase = ''"))
    return found.groupBy(*keys).agg(F.array_sort(F.collect_set("category")).alias("predicted_categories"))

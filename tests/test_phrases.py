"""Phrases of descriptions, and the tags of a model that learns from classified ones."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import data_root
from jobtopics.operators.phrases import phrases_of, tag_by_phrases
from jobtopics.plans import phrases, roles


def expected_phrases(text: str) -> set[str]:
    text = re.sub("[A-Z]", lambda m: m.group().lower(), text)
    words = [(m.start(), m.end()) for m in re.finditer("[a-z0-9]+", text)]
    found = set()
    for i in range(len(words)):
        for j in range(i, min(i + 3, len(words))):
            if all(text[words[k][1]:words[k + 1][0]] == " " for k in range(i, j)):
                found.add(text[words[i][0]:words[j][1]])
    return found


@pytest.mark.parametrize("text", [
    "", " ", "One", "Water use, waste  and Air", " led a b c d ", "café bar", "Kelvin K2 İx", "a\tb\nc d",
    "a a a a", "x-y z.", "end .", "a\0b c", "One\x7ftwo\\n three", "A b\n c d é e  f g"])
def test_phrases_keep_single_spaces_only(spark, text):
    found = spark.createDataFrame([(text,)], "text string").select(phrases_of("text")).first()[0]
    assert len(found) == len(set(found))
    assert set(found) == expected_phrases(text)


@pytest.mark.parametrize("max_rules", [0, 100])
def test_tags_are_the_categories_of_all_phrases_met(spark, max_rules):
    rules = [("Air", "clean air"), ("Air", "air"), ("Water", "use of water"), ("Energy", "air"), ("Food", "b c d")]
    texts = ["Clean AIR", "clean  air", "use of water", "Use of, water", "a b c d é", "b c\0d", "", None, "water"]
    rows = spark.createDataFrame(list(enumerate(texts)), "id long, description string")
    tags = tag_by_phrases(rows, spark.createDataFrame(rules, "category string, phrase string"), ["id"], max_rules)
    want = {i: sorted({c for c, p in rules if p in expected_phrases(t or "")}) for i, t in enumerate(texts)}
    assert {r.id: r.predicted_categories for r in tags.collect()} == want
    assert ("Generate" in tags._jdf.queryExecution().executedPlan().toString()) == (max_rules == 0)


def _held_out(position_id: int) -> bool:
    return hashlib.md5(f"42:{position_id}".encode()).hexdigest()[0] in "012"


def test_model_agrees_with_labels_it_has_not_seen(spark):
    """Micro-averaged F1 on held-out positions; equal descriptions get equal lists."""
    base_dir = os.path.join(data_root(), "sf0.1")
    tags = phrases.description_model_tags(spark, base_dir)
    labels = phrases.labelled_descriptions(spark, base_dir)
    rows = tags.join(labels, "position_id").collect()
    assert all(r["held_out"] == _held_out(r["position_id"]) for r in rows)
    test = [(set(r["predicted_categories"]), set(r["sasb_categories"])) for r in rows if r["held_out"]]
    both = sum(len(a & b) for a, b in test)
    assert 2 * both >= 0.8 * sum(len(a) + len(b) for a, b in test)
    lists = {}
    for r in rows:
        assert lists.setdefault(r["description"], r["predicted_categories"]) == r["predicted_categories"]


def test_replies_of_held_out_positions_change_no_tag(spark, sf0001, monkeypatch):
    before = {r["position_id"]: r["predicted_categories"]
              for r in phrases.description_model_tags(spark, sf0001).collect()}
    results = roles.description_results_of
    other = F.when(phrases.held_out(), F.array(F.lit("Air_Quality"))).otherwise(F.col("sasb_categories"))
    monkeypatch.setattr(roles, "description_results_of",
                        lambda *args: results(*args).withColumn("sasb_categories", other))
    after = {r["position_id"]: r["predicted_categories"]
             for r in phrases.description_model_tags(spark, sf0001).collect()}
    assert before == after

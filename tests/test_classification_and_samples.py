"""Classification jobs with and without rows, and the plan of the uniform sample."""

from __future__ import annotations

import os
import re

import pytest

from jobtopics.functions.categories import CATEGORIES
from jobtopics.plans import prompts, roles, samples
from jobtopics.sources.tables import SCHEMAS


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    """A folder that holds every table without rows."""
    folder = str(tmp_path_factory.mktemp("empty"))
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("job", [prompts.role_title_classification, samples.description_classification])
def test_classification_of_no_rows_gives_an_empty_table(spark, empty_dir, sf0001, tmp_path, job):
    none = job(spark, empty_dir, out_path=str(tmp_path / "none"))
    some = job(spark, sf0001, out_path=str(tmp_path / "some"))
    assert none.collect() == []
    assert [(f.name, f.dataType) for f in none.schema] == [(f.name, f.dataType) for f in some.schema]
    assert some.count() > 0


def test_role_titles_are_classified_once_each(spark, sf0001, tmp_path):
    path = str(tmp_path / "replies")
    wanted = {tuple(r) for r in prompts.role_combinations(spark, sf0001).collect()}
    for _ in range(2):  # a second run finds every triple done
        rows = prompts.role_title_classification(spark, sf0001, out_path=path).collect()
        assert len(rows) == len(wanted)
        assert {(r.role_k1500, r.role_k5000, r.role_k10000) for r in rows} == wanted
    assert any(c in r.reply for r in rows for c in CATEGORIES) or all("[]" in r.reply for r in rows)


def test_role_results_return_texts_unchanged(spark, empty_dir, tmp_path):
    # Made-up role names that a CSV file could change.
    rows = [(0, " Analyst", "a\nb", "C ", '{"sasb_categories": [], "confidence": "high"}', None, 0),
            (1, "\\N", 'x "y"', "\\", None, None, 1), (2, "", None, "é, z", "[]", None, 2)]
    schema = SCHEMAS["role_replies"]
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "role_replies.parquet"))
    found = roles.role_results(spark, str(tmp_path), out_path=str(tmp_path / "out")).collect()
    assert sorted((r.row_position, r.role_k1500, r.role_k5000, r.role_k10000) for r in found) == [
        row[:4] for row in rows]


def test_only_sampled_texts_are_shuffled(spark, sf0001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        sample = samples.sampled_positions(spark, sf0001, 20)
        assert sample.count() == 20
        plan = sample._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # The cut by hash stands below every join and window, right above the scan.
    lines = plan.splitlines()
    depth = {word: max(len(re.match(r"[\s:+-]*", x)[0]) for x in lines if word in x) for word in ("Window", "Join", "md5")}
    assert depth["md5"] > depth["Window"] and depth["md5"] > depth["Join"]

"""Keyword jobs built from hits stored once equal the same jobs matching again."""

from __future__ import annotations

import os
import tempfile

import pytest

from compare import _close, _key, spark_rows
from jobtopics.plans import keywords

DERIVED = [keywords.hits_dedup, keywords.position_categories, keywords.keyword_frequency,
           keywords.long_year_keyword, keywords.long_month_keyword, keywords.panel_keyword_year,
           keywords.panel_keyword_month, keywords.firms_with_jobs, keywords.keyword_year_totals,
           keywords.shares_active]


@pytest.fixture(scope="module", params=["sf0001", "odd_dir"])
def tagged(request, spark):
    base = request.getfixturevalue(request.param)
    path = os.path.join(tempfile.mkdtemp(prefix="jobtopics-hits-"), "hits")
    keywords.keyword_tagging(spark, base, out_path=path)
    return base, path


@pytest.mark.parametrize("job", DERIVED, ids=lambda f: f.__name__)
def test_job_from_stored_hits_equals_recomputed(spark, tagged, job):
    base, path = tagged
    fresh = job(spark, base)
    stored = job(spark, base, hits_path=path)
    assert stored.columns == fresh.columns
    got = sorted(spark_rows(stored), key=_key)
    want = sorted(spark_rows(fresh), key=_key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)

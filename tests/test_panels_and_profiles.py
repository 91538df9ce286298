"""Jobs without a plain-SQL restatement, checked against brute-force pandas
versions built from already-verified long tables, or against exact counts."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow.parquet as pq
import pytest

from jobtopics.functions.categories import CATEGORIES
from jobtopics.operators.panel import PANEL_MONTHS, PANEL_YEARS
from jobtopics.plans import keywords, panels, positions, prompts


def _pdf(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _wide_from_long(long: pd.DataFrame, keys: list[str], grid: pd.DataFrame) -> pd.DataFrame:
    """Brute-force balanced panel: pivot the long counts, put them on the grid, fill 0."""
    wide = long.pivot_table(index=keys, columns="category", values="job_weighted_count",
                            aggfunc="sum", fill_value=0.0)
    wide = wide.reindex(columns=CATEGORIES, fill_value=0.0).reset_index()
    out = grid.merge(wide, on=keys, how="left")
    out[CATEGORIES] = out[CATEGORIES].fillna(0.0)
    return out.sort_values(keys).reset_index(drop=True)


def _assert_frames_close(got: pd.DataFrame, want: pd.DataFrame, cols: list[str]):
    assert len(got) == len(want)
    for c in cols:
        for a, b in zip(got[c].tolist(), want[c].tolist()):
            assert math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9), (c, a, b)


@pytest.fixture(scope="module")
def base(sf0001):
    return sf0001


def test_role_panel_month_equals_brute_force(spark, base):
    got = _pdf(panels.role_panel_month(spark, base)).sort_values(["rcid", "start_month"])
    got = got.reset_index(drop=True)
    long = _pdf(panels.long_month_role(spark, base))
    grid = _pdf(panels.panel_grid(spark, base))[["rcid", "start_month"]]
    want = _wide_from_long(long, ["rcid", "start_month"], grid)
    assert got[["rcid", "start_month"]].values.tolist() == want[["rcid", "start_month"]].values.tolist()
    _assert_frames_close(got, want, CATEGORIES)
    assert got.columns.tolist()[:2 + len(CATEGORIES)] == ["rcid", "start_month", *CATEGORIES]


def test_role_shares_month_divides_by_all_new_jobs(spark, base):
    got = _pdf(panels.role_shares_month(spark, base))
    den = _pdf(panels.all_new_jobs_month(spark, base))
    merged = got.drop(columns=["all_new_jobs_weighted"]).merge(
        den, on=["rcid", "start_month"], how="left")
    d = merged["all_new_jobs_weighted"].fillna(0.0)
    for c in CATEGORIES:
        want = [x / y if y > 0 else 0.0 for x, y in zip(merged[c], d)]
        for a, b in zip(merged[f"pct_{c}"], want):
            assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    assert len(got) == panels.role_panel_month(spark, base).count()


def test_keyword_month_panel_equals_brute_force(spark, base):
    got = _pdf(keywords.panel_keyword_month(spark, base)).sort_values(["rcid", "start_month"])
    got = got.reset_index(drop=True)
    long = _pdf(keywords.long_month_keyword(spark, base))
    firms = sorted(long["rcid"].unique().tolist())
    grid = pd.DataFrame([(f, m) for f in firms for m in PANEL_MONTHS], columns=["rcid", "start_month"])
    want = _wide_from_long(long[long["start_month"].isin(PANEL_MONTHS)], ["rcid", "start_month"], grid)
    assert len(got) == len(firms) * len(PANEL_MONTHS)
    _assert_frames_close(got, want, CATEGORIES)


def test_keyword_month_panel_can_insist_on_readable_dates(spark, odd_dir):
    with pytest.raises(ValueError, match="no readable start date"):
        keywords.panel_keyword_month(spark, odd_dir, require_dates=True)


def test_keyword_year_panel_equals_brute_force(spark, base):
    got = _pdf(keywords.panel_keyword_year(spark, base)).sort_values(["rcid", "year"])
    got = got.reset_index(drop=True)
    long = _pdf(keywords.long_year_keyword(spark, base))
    firms = sorted(long["rcid"].unique().tolist())
    grid = pd.DataFrame([(f, y) for f in firms for y in PANEL_YEARS], columns=["rcid", "year"])
    want = _wide_from_long(long, ["rcid", "year"], grid)
    _assert_frames_close(got, want, CATEGORIES)


def test_keyword_shares_keep_only_firm_months_with_new_jobs(spark, base):
    got = _pdf(keywords.shares_active(spark, base))
    den = _pdf(panels.all_new_jobs_month(spark, base))
    den = den[den["start_month"].isin(PANEL_MONTHS)]
    assert sorted(map(tuple, got[["rcid", "start_month"]].values.tolist())) == \
        sorted(map(tuple, den[["rcid", "start_month"]].values.tolist()))
    for c in CATEGORIES:
        for x, y, p in zip(got[c], got["all_new_jobs_weighted"], got[f"pct_{c}"]):
            assert math.isclose(p, x / y if y > 0 else 0.0, rel_tol=1e-9, abs_tol=1e-12)
    long = _pdf(keywords.long_month_keyword(spark, base))
    want = _wide_from_long(long, ["rcid", "start_month"], got[["rcid", "start_month"]])
    _assert_frames_close(got.sort_values(["rcid", "start_month"]).reset_index(drop=True), want,
                         CATEGORIES)


def test_firm_identifiers_one_existing_row_per_firm(spark, base):
    got = _pdf(positions.firm_identifiers(spark, base))
    links = pq.read_table(f"{base}/firm_links.parquet").to_pandas()
    assert sorted(got["rcid"].tolist()) == sorted(links["rcid"].dropna().unique().tolist())
    rows = {tuple(None if pd.isna(v) else v for v in r)
            for r in links[got.columns.tolist()].itertuples(index=False)}
    for r in got.itertuples(index=False):
        assert tuple(None if pd.isna(v) else v for v in r) in rows


def test_firm_identifiers_on_odd_tables(spark, odd_dir):
    got = _pdf(positions.firm_identifiers(spark, odd_dir))
    assert got["rcid"].is_unique


def test_approx_level_cardinality_within_five_percent(spark, base):
    exact = {r["level"]: r["n_distinct"] for r in prompts.level_cardinality(spark, base).collect()}
    approx = {r["level"]: r["n_distinct"] for r in prompts.approx_level_cardinality(spark, base).collect()}
    assert set(exact) == set(approx)
    for level, n in exact.items():
        assert abs(approx[level] - n) <= 0.05 * n, (level, approx[level], n)


def test_approx_role_quantiles_rank_within_one_percent(spark, base):
    clean = positions.load_positions(spark, base)
    counts = (clean.filter("role_k10000 IS NOT NULL AND role_k10000 <> ''")
              .groupBy("role_k10000").count().collect())
    sizes = sorted(r["count"] for r in counts)
    n = len(sizes)
    got = {r["q"]: r["value"] for r in prompts.approx_jobs_per_role_quantiles(spark, base).collect()}
    assert sorted(got) == [0.25, 0.5, 0.9, 0.99]
    for q, v in got.items():
        assert v in sizes
        lo = sum(1 for s in sizes if s < v)
        hi = sum(1 for s in sizes if s <= v)
        target = q * n
        # some rank of v among the sorted counts is within 1 % of n from q * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (q, v, lo, hi, target)

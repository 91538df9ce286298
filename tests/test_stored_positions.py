"""Jobs that read stored clean positions, samples that fetch texts late, the comparison of methods."""

from __future__ import annotations

import re

from jobtopics.plans import common, panels, positions, prompts, roles, samples


def test_jobs_give_equal_rows_from_stored_positions(spark, odd_dir, tmp_path):
    jobs = [panels.all_new_jobs_month, prompts.role_labels, panels.coverage]
    before = [sorted(map(str, job(spark, odd_dir).collect())) for job in jobs]
    positions.load_positions(spark, odd_dir, f"{tmp_path}/clean")
    spark.conf.set(common.POSITIONS_PATH, f"{tmp_path}/clean")
    try:
        assert [sorted(map(str, job(spark, odd_dir).collect())) for job in jobs] == before
        plan = common.window_positions(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
        assert "Window" not in plan and re.search(r"PartitionFilters: \[[^\]]*start_year", plan)
    finally:
        spark.conf.unset(common.POSITIONS_PATH)


def test_texts_are_shuffled_only_after_the_cut(spark, sf0001):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        raw = common.table(spark, sf0001, "job_positions")
        ids = raw.select("position_id", "role_k10000").limit(50)
        lines = samples.rows_up_to(raw, ids)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set(threshold, before)
    depth = [re.match(r"[ :+\-*()0-9]*", line).end() for line in lines]
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "description#" in line)
    above = [lines[k] for k in range(scan) if all(depth[k] < depth[j] for j in range(k + 1, scan + 1))]
    assert any("BroadcastHashJoin" in line for line in above)
    assert not any("Exchange" in line for line in above)


def test_method_comparison_keeps_its_laws(spark, odd_dir):
    rows = samples.method_comparison(spark, odd_dir).collect()
    sample = {r.position_id: r for r in samples.random_sample(spark, odd_dir).collect()}
    listed = {r.role_k10000: set(r.sasb_categories) for r in roles.role_category_union(spark, odd_dir).collect()}
    assert {r.position_id for r in rows} == set(sample) and len(rows) == len(sample)
    by_role: dict = {}
    for r in rows:
        assert all(r[c] == sample[r.position_id][c] for c in samples.RANDOM_SAMPLE_COLUMNS)
        of_role = (r.role_categories, r.description_categories, r.two_step_05_categories, r.two_step_03_categories)
        assert by_role.setdefault(r.role_k10000, of_role) == of_role
        assert set(r.role_categories) == listed.get(r.role_k10000, set())
        assert set(r.role_categories) <= set(r.two_step_05_categories) <= set(r.two_step_03_categories)
        assert all(x == sorted(set(x)) for x in (*of_role, r.keyword_categories))
        assert r.end_year is None or str(r.end_year) == r.enddate.strip()[:4]
    assert any(r.description_categories for r in rows) and any(r.end_year for r in rows)

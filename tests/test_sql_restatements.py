"""Each job equals its plain-SQL restatement, run on DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same
from jobtopics.plans import careers, hires, keywords, panels, phrases, positions, prompts, roles, samples, topics

CASES = [
    (positions.load_positions, positions.LOAD_POSITIONS_SQL),
    (positions.upsert_positions, positions.UPSERT_POSITIONS_SQL),
    (positions.quarantine_bad_dates, positions.QUARANTINE_BAD_DATES_SQL),
    (positions.date_parse_report, positions.DATE_PARSE_REPORT_SQL),
    (positions.universe_positions, positions.UNIVERSE_POSITIONS_SQL),
    (positions.active_firms, positions.ACTIVE_FIRMS_SQL),
    (panels.all_new_jobs_month, panels.ALL_NEW_JOBS_MONTH_SQL),
    (panels.panel_grid, panels.PANEL_GRID_SQL),
    (keywords.dictionary_clean, keywords.DICTIONARY_CLEAN_SQL),
    (keywords.dictionary_modes, keywords.DICTIONARY_MODES_SQL),
    (keywords.keyword_hits_substring, keywords.KEYWORD_HITS_SUBSTRING_SQL),
    (keywords.keyword_hits_word, keywords.KEYWORD_HITS_WORD_SQL),
    (keywords.blocked_keywords, keywords.BLOCKED_KEYWORDS_SQL),
    (keywords.keyword_tagging, keywords.KEYWORD_TAGGING_SQL),
    (keywords.hits_dedup, keywords.HITS_DEDUP_SQL),
    (keywords.position_categories, keywords.POSITION_CATEGORIES_SQL),
    (keywords.keyword_frequency, keywords.KEYWORD_FREQUENCY_SQL),
    (keywords.long_year_keyword, keywords.LONG_YEAR_KEYWORD_SQL),
    (keywords.long_month_keyword, keywords.LONG_MONTH_KEYWORD_SQL),
    (keywords.firms_with_jobs, keywords.FIRMS_WITH_JOBS_SQL),
    (keywords.keyword_year_totals, keywords.KEYWORD_YEAR_TOTALS_SQL),
    (roles.role_results, roles.ROLE_RESULTS_SQL),
    (roles.description_results, roles.DESCRIPTION_RESULTS_SQL),
    (roles.role_category_union, roles.ROLE_CATEGORY_UNION_SQL),
    (roles.categories_seen, roles.CATEGORIES_SEEN_SQL),
    (roles.category_hit_rate, roles.CATEGORY_HIT_RATE_SQL),
    (roles.ncats_distribution, roles.NCATS_DISTRIBUTION_SQL),
    (roles.unmatched_jobs, roles.UNMATCHED_JOBS_SQL),
    (roles.category_rates, roles.CATEGORY_RATES_SQL),
    (roles.top_category, roles.TOP_CATEGORY_SQL),
    (roles.assign_fallback, roles.ASSIGN_FALLBACK_SQL),
    (roles.role_mapping, roles.ROLE_MAPPING_SQL),
    (roles.threshold_sweep, roles.THRESHOLD_SWEEP_SQL),
    (roles.near_threshold, roles.NEAR_THRESHOLD_SQL),
    (roles.mapping_report, roles.MAPPING_REPORT_SQL),
    (roles.fallback_top_roles, roles.FALLBACK_TOP_ROLES_SQL),
    (roles.jobs_per_role_distribution, roles.JOBS_PER_ROLE_DISTRIBUTION_SQL),
    (roles.jobs_per_role_summary, roles.JOBS_PER_ROLE_SUMMARY_SQL),
    (prompts.role_combinations, prompts.ROLE_COMBINATIONS_SQL),
    (prompts.role_labels, prompts.ROLE_LABELS_SQL),
    (prompts.render_prompts, prompts.RENDER_PROMPTS_SQL),
    (prompts.shard_rows, prompts.SHARD_ROWS_SQL),
    (prompts.batch_prompts, prompts.BATCH_PROMPTS_SQL),
    (prompts.token_budget, prompts.TOKEN_BUDGET_SQL),
    (prompts.resume_pending, prompts.RESUME_PENDING_SQL),
    (prompts.distinct_report, prompts.DISTINCT_REPORT_SQL),
    (prompts.level_cardinality, prompts.LEVEL_CARDINALITY_SQL),
    (samples.random_sample, samples.RANDOM_SAMPLE_SQL),
    (samples.stratified_sample, samples.STRATIFIED_SAMPLE_SQL),
    (samples.strata_report, samples.STRATA_REPORT_SQL),
    (samples.sample_with_results, samples.SAMPLE_WITH_RESULTS_SQL),
    (samples.hit_rate_summary, samples.HIT_RATE_SUMMARY_SQL),
    (panels.positions_by_role, panels.POSITIONS_BY_ROLE_SQL),
    (panels.long_month_role, panels.LONG_MONTH_ROLE_SQL),
    (panels.category_totals, panels.CATEGORY_TOTALS_SQL),
    (panels.panel_nonzero_rows, panels.PANEL_NONZERO_ROWS_SQL),
    (panels.coverage, panels.COVERAGE_SQL),
    (panels.incremental_years, panels.INCREMENTAL_YEARS_SQL),
    (panels.panel_revisions, panels.PANEL_REVISIONS_SQL),
    (samples.method_agreement, samples.METHOD_AGREEMENT_SQL),
    (hires.topic_hire_origins, hires.TOPIC_HIRE_ORIGINS_SQL),
    (phrases.keyword_candidates, phrases.KEYWORD_CANDIDATES_SQL),
    (topics.open_topic_jobs_month, topics.OPEN_TOPIC_JOBS_MONTH_SQL),
    (topics.sample_selection, topics.SAMPLE_SELECTION_SQL),
    (topics.topic_salary_gap, topics.TOPIC_SALARY_GAP_SQL),
    (topics.share_bounds_month, topics.SHARE_BOUNDS_MONTH_SQL),
    (careers.title_roles, careers.TITLE_ROLES_SQL),
    (careers.inferred_role_categories, careers.INFERRED_ROLE_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_smallest_scale(spark, sf0001, job, sql):
    assert_same(job(spark, sf0001), sql, sf0001)

"""Graph, sequence, series and text operators against plain restatements on made-up rows."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobtopics.functions.dates import parse_date
from jobtopics.operators.breaks import CUT_PRICE, level_cuts, series_breaks
from jobtopics.operators.graphs import linked_groups, source_scores
from jobtopics.operators.nearest import within_edits
from jobtopics.operators.sequences import frequent_sequences
from jobtopics.plans import careers, firms, hires, roles, samples
from jobtopics.plans.common import clean
from jobtopics.sources.tables import FIRM_LINK_COLUMNS, FIRM_LINKS_SCHEMA


def groups_of(links) -> dict:
    """Smallest member of each linked group, by repeated merging."""
    group = {x: x for pair in links for x in pair}
    for _ in group:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return group


def test_linked_groups_match_merging(spark):
    draw = random.Random(4)
    # Chains, a mark that many share, loose nodes and repeated rows.
    holders = [(i, f"chain{i // 30}-{k}") for i in range(90) for k in (i, i + 1)]
    holders += [(i, "hub") for i in range(200, 400)] + [(draw.randrange(400, 600), f"m{draw.randrange(150)}") for _ in range(200)]
    found = dict(linked_groups(spark.createDataFrame(holders + holders[:50], "node long, mark string")).collect())
    marks = {}
    for node, mark in holders:
        marks.setdefault(mark, []).append(node)
    assert found == groups_of([(nodes[0], node) for nodes in marks.values() for node in nodes])


def test_merged_firms_by_any_identifier(spark, tmp_path):
    # Made-up firms: 1-2 share an isin, 2-3 a cusip in another row, 4 holds 3's cusip as a gvkey.
    rows = [(1, "A", {"isin": " X1 "}), (2, "B", {"isin": "X1"}), (2, "B old", {"cusip": "C9"}), (3, "C", {"cusip": "C9", "gvkey": ""}),
            (4, "D", {"gvkey": "C9"}), (5, "E", {"isin": "x1", "cusip": "  "}), (6, "F", {"gvkey": ""}), (6, "F", {"gvkey": ""})]
    full = [tuple({"rcid": i, "company": name, **marks}.get(column) for column in FIRM_LINK_COLUMNS) for i, name, marks in rows]
    spark.createDataFrame(full, FIRM_LINKS_SCHEMA).write.parquet(f"{tmp_path}/firm_links.parquet")
    found = sorted(tuple(r) for r in firms.merged_firms(spark, str(tmp_path)).collect())
    assert found == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]


@pytest.mark.parametrize("shape", ["random", "ring"])
def test_source_scores_match_power_iteration(spark, shape):
    draw = random.Random(6)
    if shape == "ring":  # nothing leaves the ring, so scores settle slowly
        moves = {(i, (i + 1) % 6): 1 + i % 2 for i in range(6)} | {(7, 0): 3}
    else:
        moves = {(draw.randrange(40), draw.randrange(60)): draw.randint(1, 9) for _ in range(150)}
        moves = {pair: n for pair, n in moves.items() if pair[0] != pair[1]}
    nodes = sorted({x for pair in moves for x in pair})
    at = {x: i for i, x in enumerate(nodes)}
    passed = np.zeros((len(nodes), len(nodes)))
    for (source, target), n in moves.items():
        passed[at[source], at[target]] = n
    received, sent = passed.sum(0), passed.sum(1)
    passed = np.where(received > 0, passed / np.maximum(received, 1), 1 / len(nodes))
    score = np.full(len(nodes), 1 / len(nodes))
    for _ in range(400):
        score = 0.15 / len(nodes) + 0.85 * passed @ score
    found = {r.node: r for r in source_scores(spark.createDataFrame(
        [(a, b, n) for (a, b), n in moves.items()], "source long, target long, n long")).collect()}
    assert sorted(found) == nodes
    for i, node in enumerate(nodes):
        assert (found[node].n_sent, found[node].n_received) == (sent[i], received[i])
        assert abs(found[node].score / score[i] - 1) < 1e-4


def test_talent_sources_count_each_move_once(spark, sf0001):
    hired = hires.topic_hires(spark, sf0001).where("earlier.rcid <> rcid").count()
    rows = firms.topic_talent_sources(spark, sf0001).collect()
    assert sum(r.n_sent for r in rows) == sum(r.n_received for r in rows) == hired
    assert abs(sum(r.score for r in rows) - 1) < 1e-9


def test_level_cuts_match_every_way_of_cutting():
    draw = np.random.default_rng(3)
    for n in [*range(1, 15)] * 3:
        values = np.round(draw.normal(size=n) * 0.3 + np.repeat(draw.integers(0, 3, 5), 3)[:n], 1)
        penalty = CUT_PRICE * np.mean(np.diff(values)**2) / 2 * np.log(n) if n > 1 else 0
        ways = []
        for k in range(n // 3):
            for cuts in itertools.combinations(range(1, n), k):
                edges = [0, *cuts, n]
                runs = [values[a:b] for a, b in zip(edges, edges[1:])]
                if min(map(len, runs)) >= 3 or not cuts:
                    ways.append((sum(((run - run.mean())**2).sum() for run in runs) + k * penalty, k, list(cuts)))
        found = level_cuts(values, shortest=3)
        least = min((way[0] for way in ways), default=0)
        fewest = min((way[1] for way in ways if way[0] <= least + 1e-9), default=0)
        assert len(found) == fewest
        assert found == [] or any(way[2] == found and way[0] <= least + 1e-8 for way in ways)


def test_breaks_of_steps_and_constant_series(spark):
    months = [f"{2007 + i // 12}-{i % 12 + 1:02d}" for i in range(60)]
    rows = [(1, m, float(i >= 20), 0.5, 0.0 if i % 2 else 0.1) for i, m in enumerate(months)]
    rows += [(2, m, float(i >= 12), 0.5, 0.1) for i, m in enumerate(months[:23])]
    found = series_breaks(spark.createDataFrame(rows, "id long, month string, step double, flat double, noise double").repartition(5),
                          "id", "month", ["step", "flat", "noise"]).collect()
    assert [tuple(r) for r in found] == [(1, "step", months[20], 0.0, 1.0)]


def test_frequent_sequences_match_counting_all(spark):
    draw = random.Random(2)
    lists = [(group, draw.choices("abcd", k=draw.randint(0, 6))) for group in "xy" for _ in range(60)]
    expected = {}
    for group, items in lists:
        held = {c for k in range(1, len(items) + 1) for c in itertools.combinations(items, k)}
        for path in held:
            expected[group, path] = expected.get((group, path), 0) + 1
    found = frequent_sequences(spark.createDataFrame(lists, "group string, items array<string>"), 4).collect()
    assert {(r.group, tuple(r.path)): r.n for r in found} == {key: n for key, n in expected.items() if n >= 4}
    assert max(len(r.path) for r in found) > 2


def test_paths_before_the_first_topic_job(spark, sf0001):
    jobs = clean(spark, sf0001).select("*", parse_date("startdate").alias("day")).where("day is not null").collect()
    lists = {r.role_k10000: r.sasb_categories for r in roles.mapping_of(spark, sf0001).collect()}
    people = {}
    for job in sorted(jobs, key=lambda job: (job.day, job.position_id)):
        people.setdefault(job.user_id, []).append(job)
    expected = []
    for own in people.values():
        for category in {c for job in own for c in lists.get(job.role_k10000) or []}:
            first = [job for job in own if 2007 <= job.start_year <= 2025 and category in (lists.get(job.role_k10000) or [])]
            if first:
                expected.append((category, tuple(job.role_k50 for job in own if job.day < first[0].day and job.role_k50)))
    found = careers.careers_before_topic_jobs(spark, sf0001).collect()
    assert sorted((r.category, tuple(r.career)) for r in found) == sorted(expected)
    assert any(career for _, career in expected)


def edits(a: str, b: str) -> int:
    """The edit distance by its table of prefixes."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_pairs_match_all_distances(spark):
    draw = random.Random(9)
    words = {"".join(draw.choices("abé😀 ", k=draw.randint(1, 9))) for _ in range(160)}
    texts, labels = sorted(words)[::2], sorted(words)[1::2]
    frame = lambda name, values: spark.createDataFrame([(v,) for v in values], f"{name} string")
    found = {(r.text, r.label): r.distance for r in within_edits(frame("text", texts), frame("label", labels)).collect()}
    assert found == {(a, b): edits(a, b) for a in texts for b in labels if edits(a, b) <= 2}


def test_votes_recover_known_error_rates():
    draw = np.random.default_rng(0)
    truth = draw.random(200_000) < 0.2
    hit, false = np.array([0.9, 0.8, 0.6]), np.array([0.02, 0.05, 0.1])
    given = draw.random((len(truth), 3)) < np.where(truth[:, None], hit, false)
    votes = given @ [1, 2, 4]
    found = samples.vote_probabilities(np.bincount(votes, minlength=8), len(truth))
    share = np.array([truth[votes == v].mean() for v in range(8)])
    assert np.abs(found - share).max() < 0.05


def test_consensus_repeats_the_rounds_over_all_positions(spark, sf0001):
    found = samples.consensus_tags(spark, sf0001).collect()
    by_category = {}
    for r in found:
        by_category.setdefault(r.category, []).append(r)
    assert all(0 <= r.probability <= 1 and 1 <= r.n_methods <= 3 for r in found)
    agreement = {r.method_a: r for r in samples.method_agreement(spark, sf0001).where(
        F.col("category") == found[0].category).where("method_b = 'role'").collect()}
    votes = sum(r.n_methods for r in by_category[found[0].category])
    assert votes == agreement["description"].n_a + agreement["keyword"].n_a + agreement["keyword"].n_b

"""Operators on small hand-built rows, each compared with a brute-force version.

All rows here are made up for the tests, including the odd ones (nulls, empty
text, regex characters, repeated keys, malformed classifier replies).
"""

from __future__ import annotations

import datetime
import hashlib
import json
import re
from functools import reduce

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from jobtopics.functions.dates import bad_date_reason, date_outcome, month_of, year_of
from jobtopics.functions.replies import parse_reply_columns
from jobtopics.operators import classify as cl
from jobtopics.operators import keywords as kw
from jobtopics.operators import positions as pos
from jobtopics.operators import prompts as pr
from jobtopics.operators import sampling as smp
from jobtopics.sources.tables import TEXT_COLUMNS

# ---- keyword matching -------------------------------------------------------------

POS_SCHEMA = StructType(
    [StructField("position_id", LongType()), StructField("rcid", LongType()),
     StructField("start_year", IntegerType()), StructField("startdate", StringType()),
     StructField("weight", DoubleType())]
    + [StructField(c, StringType()) for c in TEXT_COLUMNS])


def _pos(pid, title=None, description=None, role=None):
    texts = {c: None for c in TEXT_COLUMNS}
    texts["title_raw"], texts["description"], texts["role_k50"] = title, description, role
    return (pid, 7, 2020, "2020-01-01", 1.5, *[texts[c] for c in TEXT_COLUMNS])


POSITIONS = [
    _pos(1, "Senior Data Engineer", "Builds pipelines for carbon accounting"),
    _pos(2, "Carbonate chemist", ""),            # 'carbon' only inside a word
    _pos(3, None, None),                          # no text at all
    _pos(4, "ESG analyst (a+b)", "air quality; AIR QUALITY"),
    _pos(5, "water", "waste-water treatment"),   # word hits at text edges and next to '-'
    _pos(6, "Energy", "energy2energy"),          # digits bound words
    _pos(7, "Ca", "rbon"),                        # no match across two columns
    _pos(8, "Café manager", "caféteria"),         # non-ASCII letters bound words
    _pos(8, "Café manager", "caféteria"),         # repeated row
]

PAIRS = [
    ("Climate", "carbon", "substring"),
    ("Climate", "carbon", "word"),
    ("Climate_2", "carbon", "word"),              # same keyword, two categories
    ("Ethics", "(a+b)", "substring"),             # regex characters taken literally
    ("Air", "air quality", "word"),
    ("Water", "water", "word"),
    ("Energy", "energy", "word"),
    ("Energy", "Energy", "word"),
    ("Food", "caf", "word"),
    ("Food", "Caf", "word"),
    ("Across", "Carbon", "substring"),
]


def _brute_force_hits(rows, pairs):
    sep = kw.SEPARATOR
    out = set()
    for r in rows:
        pid = r[0]
        text = sep.join(t for t in r[5:] if t is not None)
        for cat, word, mode in pairs:
            if mode == "substring":
                ok = word in text
            else:
                ok = re.search(r"(^|[^A-Za-z])" + re.escape(word) + r"([^A-Za-z]|$)", text) is not None
            if ok:
                out.add((pid, cat, word, mode))
    return out


@pytest.mark.parametrize("engine", ["join", "automaton"])
def test_keyword_engines_equal_brute_force(spark, engine):
    positions = spark.createDataFrame(POSITIONS, POS_SCHEMA).dropDuplicates()
    pairs = spark.createDataFrame(PAIRS, "category string, keyword string, match_mode string")
    hits = kw.keyword_hits(positions, pairs, engine=engine, partitions=3)
    got = {(r.position_id, r.category, r.keyword, r.match_mode) for r in hits.collect()}
    assert hits.count() == len(got)
    assert got == _brute_force_hits(set(POSITIONS), PAIRS)


def test_keyword_hits_carry_position_columns(spark):
    positions = spark.createDataFrame(POSITIONS[:2], POS_SCHEMA)
    pairs = spark.createDataFrame(PAIRS, "category string, keyword string, match_mode string")
    rows = kw.keyword_hits(positions, pairs, engine="automaton").collect()
    assert rows and all(r.rcid == 7 and r.weight == 1.5 and r.start_year == 2020 for r in rows)
    assert {r.position_id: r.has_description for r in rows} == {1: 1, 2: 0}


@pytest.mark.parametrize("engine", ["join", "automaton"])
def test_keyword_hits_keep_missing_values(spark, engine):
    rows = [(None, None, 2020, None, None), (2**60 + 1, 2**60 + 1, None, "2020-01", float("nan"))]
    positions = spark.createDataFrame([r + ("water",) + (None,) * (len(POSITIONS[0]) - 6) for r in rows], POS_SCHEMA)
    pairs = spark.createDataFrame([("Water", "water", "word")], "category string, keyword string, match_mode string")
    hits = kw.keyword_hits(positions, pairs, engine=engine).collect()
    got = {str((r.position_id, r.rcid, r.start_year, r.startdate, r.weight)) for r in hits}
    assert got == {str(r) for r in rows}


def test_dictionary_cleaning_and_modes(spark):
    raw = spark.createDataFrame(
        [(" Air Quality ", "smog, air_pollution ,,smog", None),
         ("Water", "water", " water , drought_risk")],
        "category string, keywords string, generated_keywords string")
    words = spark.createDataFrame([("Water ", " water")], "category string, keyword string")
    pairs = kw.clean_dictionary(raw)
    assert sorted(tuple(r) for r in pairs.collect()) == [
        ("Air_Quality", "air pollution"), ("Air_Quality", "smog"),
        ("Water", "drought risk"), ("Water", "water")]
    modes = sorted(tuple(r) for r in kw.dictionary_modes(pairs, words).collect())
    assert ("Water", "water", "word") in modes and ("Water", "water", "substring") not in modes


def test_blocklist_ignores_case(spark):
    modes = spark.createDataFrame([("Ethics", "Bribery", "substring"), ("Ethics", "fraud", "substring"),
                                   ("Other", "bribery", "substring")],
                                  "category string, keyword string, match_mode string")
    block = spark.createDataFrame([("Ethics", "BRIBERY")], "category string, keyword string")
    allowed, blocked = kw.split_blocked(modes, block)
    assert sorted(r.keyword for r in blocked.collect()) == ["Bribery"]
    assert sorted((r.category, r.keyword) for r in allowed.collect()) == [("Ethics", "fraud"),
                                                                         ("Other", "bribery")]


@pytest.fixture(scope="module")
def punctuated(spark):
    """Texts and word keywords with characters that mean something in patterns."""
    words = ["c++", "(a+b)", "r.d", "x$y", "a\\b", "[q]*"]
    texts = [f"uses {w} daily" for w in words] + ["uses cc rxd xy ab q daily", "xc++y"]
    positions = spark.createDataFrame([(i, 1, 2020, "2020-01-01", 1.0, t) for i, t in enumerate(texts)],
                                      "position_id long, rcid long, start_year int, startdate string, weight double, "
                                      "description string")
    for name in TEXT_COLUMNS:
        if name != "description":
            positions = positions.withColumn(name, F.lit(None).cast("string"))
    pairs = spark.createDataFrame([("A", w, "word") for w in words], "category string, keyword string, match_mode string")
    return positions, pairs, {(i, w) for i, w in enumerate(words)}


@pytest.mark.parametrize("engine", ["join", "automaton"])
def test_word_keywords_are_literal_text(punctuated, engine):
    positions, pairs, expected = punctuated
    assert {(r.position_id, r.keyword) for r in kw.keyword_hits(positions, pairs, engine).collect()} == expected


def test_large_dictionaries_are_matched_in_parts(punctuated, monkeypatch):
    positions, pairs, expected = punctuated
    parts, n = kw.pair_parts(pairs, limit=2)
    assert n == 6 and len(parts) == 6 and sum(p.count() for p in parts) == 6
    monkeypatch.setattr(kw.pair_parts, "__defaults__", (2,))
    assert {(r.position_id, r.keyword) for r in kw.keyword_hits(positions, pairs).collect()} == expected


# ---- replies -----------------------------------------------------------------------

@pytest.mark.parametrize("reply, parsed", [
    ('{"sasb_categories": ["Air_Quality"]}', True),
    ('```json\n{"sasb_categories": []}\n```', True),
    ('Here it is: {"sasb_categories": []} as asked', True),
    ('{"sasb_categories": ["Air_Quality"]} or {"sasb_categories": []}', False),
    ('{"sasb_categories": []}}', False),
    ('{"sasb_categories": []}],[{"a": 1}', False),
    ('{"sasb_categories": []},"b":{"a": 1}', False),
    ('{"confidence": "low", "confidence": "high"}', False),
    ('["Air_Quality"]', False), ("", False), (None, False)])
def test_a_reply_must_hold_one_object(spark, reply, parsed):
    row = spark.createDataFrame([(reply,)], "reply string").select(*parse_reply_columns()).first()
    assert row.parsed is parsed


# ---- dates -------------------------------------------------------------------------

DATES = [None, "", "   ", "2021-03-04", " 2021-03-04 ", "2021/03/04", "2021-03-04T10:11:12",
         "2021-03", "2021", "2021-02-30", "2021-13", "21-03-04", "March 2021", "2021-3-4",
         "2021-03-04 10:11:12", "0001", "1999-12-31x"]


def _brute_date(s):
    if s is None:
        return None
    t = s.strip()
    forms = [(r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}/\d{2}/\d{2}", "%Y/%m/%d"),
             (r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}", "%Y-%m-%dT%H:%M:%S"),
             (r"\d{4}-\d{2}", "%Y-%m"), (r"\d{4}", "%Y")]
    for shape, fmt in forms:
        if re.fullmatch(shape, t):
            try:
                return datetime.datetime.strptime(t, fmt).date()
            except ValueError:
                return None
    return None


def test_dates_read_like_brute_force(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "s string")
    rows = df.select("s", year_of("s").alias("y"), month_of("s").alias("m"),
                     date_outcome("s").alias("o"), bad_date_reason("s").alias("r")).collect()
    for r in rows:
        want = _brute_date(r.s)
        assert r.y == (want.year if want else None), r
        assert r.m == (f"{want.year:04d}-{want.month:02d}" if want else None), r
        if want is None:
            assert r.r in ("null", "empty", "invalid") and r.o in ("null", "empty", "invalid"), r
        else:
            assert r.r is None and r.o in ("day", "month", "year"), r


def test_unreadable_dates_stop_a_run_that_asks_for_it(spark):
    dates = lambda *texts: spark.createDataFrame([(i, 1, t) for i, t in enumerate(texts)],
                                                 "position_id long, rcid long, startdate string")
    pos.require_parsed_dates(dates("2010-01-05", "2011", " 2012-03 "))
    pos.require_parsed_dates(dates())
    with pytest.raises(ValueError, match=r"^4 positions .*\(1 empty, 2 invalid, 1 null\)$"):
        pos.require_parsed_dates(dates("2010-01-05", "soon", "", None, "2010-13-01"))


# ---- classifier replies ------------------------------------------------------------

REPLIES = [  # made-up classifier replies
    ('{"sasb_categories": ["Air_Quality", "Nope"], "confidence": "high"}',
     ["Air_Quality"], "high", True),
    ('```json\n{"sasb_categories": ["Water_&_Wastewater_Management"], "confidence": "medium"}\n```',
     ["Water_&_Wastewater_Management"], "medium", True),
    ('Sure! Here it is: {"sasb_categories": ["Air_Quality", "Air_Quality"]} Thanks.',
     ["Air_Quality", "Air_Quality"], "low", True),
    ('{"sasb_categories": "Air_Quality", "confidence": "very"}', [], "low", True),
    ('{"sasb_categories": [1, {"a": 2}, "Air_Quality"]}', ["Air_Quality"], "low", True),
    ('["Air_Quality"]', [], "low", False),
    ('{"sasb_categories": ["Air_Qual', [], "low", False),
    ("", [], "low", False),
    (None, [], "low", False),
]


def test_reply_parsing(spark):
    df = spark.createDataFrame([(r[0],) for r in REPLIES], "reply string")
    got = df.select("reply", *parse_reply_columns("reply")).collect()
    want = {r[0]: r[1:] for r in REPLIES}
    for row in got:
        cats, conf, parsed = want[row.reply]
        assert (list(row.sasb_categories), row.confidence, row.parsed) == (cats, conf, parsed), row


def test_align_batch_replies(spark):
    rows = spark.createDataFrame([(0, i) for i in range(3)] + [(1, 10)],
                                 "group_id long, row_position long")
    replies = spark.createDataFrame(  # made-up multi-row replies
        [(0, '```json\n[{"sasb_categories": ["Air_Quality"], "confidence": "high"}, '
             '{"sasb_categories": []}]\n```'),
         (1, "not json")], "group_id long, reply string")
    got = {r.row_position: (list(r.sasb_categories), r.confidence, r.error)
           for r in cl.align_batch_replies(rows, replies).collect()}
    assert got == {0: (["Air_Quality"], "high", False), 1: ([], "low", False),
                   2: ([], "error", True), 10: ([], "error", True)}


# ---- labels, prompts, tokens -------------------------------------------------------

def test_role_label_drops_consecutive_repeats(spark):
    df = spark.createDataFrame([("a", "a", "b"), ("a", "b", "a"), ("a", "a", "a"), ("", "", "x"),
                                ("a", "", "")], "role_k1500 string, role_k5000 string, role_k10000 string")
    got = [r[0] for r in df.select(pr.role_label()).collect()]
    assert got == ["a - b", "a - b - a", "a", " - x", "a - "]


def test_render_prompt_does_not_expand_twice(spark):
    df = spark.createDataFrame([("x {role} y",)], "label string")
    got = df.select(pr.render_prompt(F.col("label"), "<{role}|{role}>")).first()[0]
    assert got == "<x {role} y|x {role} y>"


def test_row_positions_are_dense_and_ordered(spark):
    df = spark.createDataFrame([(k,) for k in [5, 3, 9, 1, 7, 3]], "k long").repartition(4)
    got = sorted((r.row_position, r.k) for r in pr.with_row_position(df, ["k"]).collect())
    assert [p for p, _ in got] == list(range(6))
    assert [k for _, k in got] == sorted([5, 3, 9, 1, 7, 3])


def test_batch_prompts_number_rows(spark):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(23)], "row_position long, role_label string")
    got = {r.group_id: r for r in pr.batch_prompts(df, 10).collect()}
    assert sorted(got) == [0, 1, 2] and got[2].n_rows == 3
    assert got[1].prompt.split("\n")[0] == "1. r10" and got[1].prompt.split("\n")[9] == "10. r19"


# ---- samples -----------------------------------------------------------------------

def _md5_rank(ids, seed=smp.SEED):
    return sorted(ids, key=lambda i: (hashlib.md5(f"{seed}:{i}".encode()).hexdigest(), i))


@pytest.mark.parametrize("n", [0, 1, 17, 200, 500])
def test_top_n_by_hash_equals_full_sort(spark, n):
    ids = list(range(1, 301))
    df = spark.createDataFrame([(i,) for i in ids], "position_id long").repartition(5)
    got = sorted(r.position_id for r in smp.top_n_by_hash(df, n).collect())
    assert got == sorted(_md5_rank(ids)[:n])


@pytest.mark.parametrize("n", [1, 999, 5_000, 19_999])
def test_top_n_by_hash_cut_spans_many_buckets(spark, n):
    ids = list(range(10_000, 30_000))
    df = spark.range(10_000, 30_000).withColumnRenamed("id", "position_id").repartition(7)
    got = sorted(r.position_id for r in smp.top_n_by_hash(df, n).collect())
    assert got == sorted(_md5_rank(ids)[:n])


def test_per_stratum_top_with_a_hot_stratum(spark):
    rows = [(i, "hot") for i in range(1, 401)] + [(i, f"s{i % 7}") for i in range(401, 450)] \
        + [(450, None)]
    df = spark.createDataFrame(rows, "position_id long, role string").repartition(6)
    got = {}
    for r in smp.per_stratum_top(df, "role", 25).collect():
        got.setdefault(r.role, []).append(r.position_id)
    by = {}
    for i, s in rows:
        by.setdefault(s, []).append(i)
    assert {k: sorted(v) for k, v in got.items()} == \
        {k: sorted(_md5_rank(v)[:25]) for k, v in by.items()}


# ---- classification runs -----------------------------------------------------------

class _Flaky:
    """A model that fails on its first call, then answers with the offline model."""

    def __init__(self):
        self.inner = cl.CategoryNameModel()
        self.calls = 0

    def __call__(self, prompts):
        self.calls += 1
        if self.calls == 1:
            raise RuntimeError("transient")
        return self.inner(prompts)


def test_retries_are_bounded():
    def _always_fails(prompts):
        raise RuntimeError("down")

    waits = []
    assert cl.call_with_retries(_always_fails, ["a", "b"], 3, 1.0, sleep=waits.append) == [None, None]
    assert waits == [1.0, 2.0]
    flaky = _Flaky()
    got = cl.call_with_retries(flaky, ["air quality"], 3, 0.0)
    assert got == cl.CategoryNameModel()(["air quality"]) and flaky.calls == 2


def test_classify_resumes_without_repeating_rows(spark, tmp_path):
    df = spark.createDataFrame(
        [(i, p) for i, p in enumerate(["Air quality engineer", "", None, "Water management lead",
                                       "Data privacy officer"])],
        "row_position long, prompt string")
    out = str(tmp_path / "replies")
    model = cl.CategoryNameModel()
    first = cl.classify(df.filter("row_position < 2"), "prompt", model, out, shards=2, backoff=0.0)
    assert first.count() == 2
    full = cl.classify(df, "prompt", model, out, shards=2, backoff=0.0, wave_rows=2)
    rows = {r.row_position: r.reply for r in full.collect()}
    assert full.count() == 5 and sorted(rows) == [0, 1, 2, 3, 4]
    assert rows[1] is None and rows[2] is None
    assert rows[0] == model(["Air quality engineer"])[0]
    assert rows[3] == model(["Water management lead"])[0]
    assert json.loads(rows[4])["confidence"] == "low"
    again = cl.classify(df, "prompt", model, out, shards=2, backoff=0.0)
    assert again.count() == 5


def test_classify_gives_null_replies_when_the_model_is_down(spark, tmp_path):
    def _always_fails(prompts):
        raise RuntimeError("down")

    df = spark.createDataFrame([(0, "x"), (1, "y")], "row_position long, prompt string")
    got = cl.classify(df, "prompt", _always_fails, str(tmp_path / "r"), shards=1,
                      attempts=2, backoff=0.0)
    assert [r.reply for r in got.collect()] == [None, None]


def test_one_failing_prompt_leaves_its_neighbours_alone(spark, tmp_path):
    def fails_on_bad(prompts):
        if "bad" in prompts:
            raise RuntimeError("down")
        return [p.upper() for p in prompts]

    df = spark.createDataFrame([(i, p) for i, p in enumerate(["a", "bad", "c", "d"])], "row_position long, prompt string")
    got = cl.classify(df, "prompt", fails_on_bad, str(tmp_path / "r"), shards=1, attempts=2, backoff=0.0)
    assert {r.row_position: r.reply for r in got.collect()} == {0: "A", 1: None, 2: "C", 3: "D"}


def test_a_row_added_between_runs_is_sent_once(spark, tmp_path):
    def run(names):
        df = spark.createDataFrame([(i, n, n) for i, n in enumerate(sorted(names))], "row_position long, role string, prompt string")
        return cl.classify(df, "prompt", lambda prompts: prompts, str(tmp_path / "r"), key="role", shards=2, backoff=0.0)

    run(["b", "c", "d"])
    assert sorted(r.role for r in run(["a", "b", "c", "d"]).collect()) == ["a", "b", "c", "d"]


def test_merging_deliveries_is_repeatable_and_free_of_order(spark):
    schema = "position_id long, loaded_at int, weight double"
    stored = spark.createDataFrame([(1, 5, 1.0), (2, 5, 2.0), (3, 5, 3.0)], schema)
    first = spark.createDataFrame([(1, 7, 1.5), (1, 6, 9.0), (2, 4, 9.0), (4, 1, 4.0), (4, 1, 4.0)], schema)
    second = spark.createDataFrame([(1, 6, 9.0), (3, 8, 3.5), (5, 2, 5.0)], schema)
    merged = lambda *deliveries: sorted(tuple(r) for r in reduce(pos.merge_delivery, deliveries, stored).collect())
    assert merged(first) == merged(first, first) == [(1, 7, 1.5), (2, 5, 2.0), (3, 5, 3.0), (4, 1, 4.0)]
    assert merged(first, second) == merged(second, first) == merged(first.union(second))

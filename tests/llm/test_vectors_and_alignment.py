"""Vector operators and token alignment against plain restatements on made-up rows."""

from __future__ import annotations

import collections
import hashlib
import math
import os

import numpy as np
import pytest

from jobtopics.llm import alignment, hard_negatives, vector_copies

SCHEMA = "vec_id long, embedding array<float>, label int, vector string, node int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors, groups of near and exact copies, and odd ones."""
    draw = np.random.default_rng(8)
    loose = draw.normal(size=(250, 12))
    centers = draw.normal(size=(6, 12))
    near = centers[draw.integers(0, 6, 150)] * draw.uniform(0.5, 2, (150, 1)) + draw.normal(size=(150, 12)) * 0.12
    vectors = [*loose.tolist(), *near.tolist(), *[near[0].tolist()] * 30, *(near[:40] * 3).tolist()]
    odd = [None, [], [0.0] * 12, [1.0] * 11 + [math.nan], [1.0] * 11 + [math.inf], [None] + [1.0] * 11, [1.0, 2.0],
           [1.0, 2.0] + [0.0] * 10]
    order = draw.permutation(len(vectors) + len(odd))
    made = [(int(i) * 5, v if v is None else [None if x is None else float(np.float32(x)) for x in v],
             int(draw.integers(0, 3)), "kept", 1) for i, v in zip(order, vectors + odd)]
    return made + [(3, [1.0] * 12, None, None, None), (None, [1.0] * 12, 1, None, None)]


def usable(vector) -> bool:
    return vector is not None and all(x is not None and math.isfinite(x) for x in vector)


def padded(vector) -> np.ndarray:
    return np.array(vector + [0.0] * (12 - len(vector)))


@pytest.mark.parametrize("tile", [vector_copies.TILE, 40])
def test_vector_groups_match_all_pairs(spark, rows, tile):
    found = {r.vec_id: r for r in vector_copies.vector_groups(spark.createDataFrame(rows, SCHEMA), 0.98, tile).collect()}
    assert len(found) == len(rows)
    unit = {i: padded(v) / np.linalg.norm(padded(v)) for i, v, label, *_ in rows
            if i is not None and label is not None and usable(v) and any(v)}
    label = {i: x for i, _, x, *_ in rows}
    links = {i: [j for j in unit if j != i and label[i] == label[j] and unit[i] @ unit[j] >= 0.98] for i in unit}
    group = {i: i for i in found}
    for _ in range(10):
        for i in links:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    assert {i: (r.n_links, r.component_id) for i, r in found.items()} == {
        i: (len(links.get(i, [])), group[i]) for i in found}
    assert max(map(len, links.values())) > 20


def test_one_vector_of_each_group_stays(spark, rows):
    frame = spark.createDataFrame(rows, SCHEMA)
    groups = {r.vec_id: r.component_id for r in vector_copies.vector_groups(frame).collect()}
    kept = vector_copies.one_of_each(frame)
    assert kept.columns == frame.columns
    assert sorted(r.vec_id for r in kept.where("vec_id is not null").collect()) == sorted(
        i for i, group in groups.items() if i == group and i is not None)
    assert kept.where("vec_id is null").count() == 1


def test_a_group_too_large_for_all_pairs_is_counted_whole(spark):
    draw = np.random.default_rng(1)
    points = np.ones((20_000, 8)) + draw.normal(size=(20_000, 8)) * 1e-3
    tree, order = vector_copies.cover_tree(vector_copies.unit(points))
    weight = np.ones(len(points), np.int64)
    (own, _), (a, b) = vector_copies.linked_points(tree, tree, weight, weight)
    assert (own == 20_000).all() and len(a) < 40_000


@pytest.mark.parametrize("tile", [hard_negatives.TILE, 25])
def test_hard_negatives_match_a_full_search(spark, rows, tile, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", tile)
    monkeypatch.setattr(hard_negatives, "ANCHORS", tile)
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), 20, 5, 10).collect()
    scaled = {i: np.floor(padded(v) * 256).astype(int) for i, v, label, *_ in rows
              if i is not None and label is not None and usable(v)}
    label, expected = {i: x for i, _, x, *_ in rows}, []
    for anchor in (i for i in scaled if i % 20 == 0):
        ranked = sorted((-int(scaled[anchor] @ scaled[i]), i) for i in scaled if i != anchor)
        for p, positive in [r for r in ranked if label[r[1]] == label[anchor]][:5]:
            fit = [r for r in ranked if label[r[1]] != label[anchor] and 30 * -p <= 100 * -r[0] <= 90 * -p][:10]
            expected += [(anchor, positive, k, i, -p, -s) for k, (s, i) in enumerate(fit, 1)]
    assert sorted(tuple(r) for r in found) == sorted(expected)
    assert len(expected) > 500


def test_the_search_tree_passes_over_far_leaves():
    draw = np.random.default_rng(2)
    rows = draw.normal(size=(30, 6))[draw.integers(0, 30, 3000)] * 10 + draw.normal(size=(3000, 6)) * 0.1
    nodes, n_leaves = hard_negatives.grow(rows[:500], 30)
    for number, i, j, low, high in hard_negatives.ranges_of(nodes, rows):
        nodes[number].low[i, j], nodes[number].high[i, j] = low, high
    leaf = hard_negatives.leaves_of(nodes, rows)
    near, far = np.full(50, 5.0), np.full(50, 12.0)
    who, met = hard_negatives.reachable(nodes, rows[:50], near, far)
    visited = set(zip(who.tolist(), met.tolist()))
    apart = np.linalg.norm(rows[:50, None] - rows, axis=2)
    assert {(i, int(leaf[j])) for i, j in zip(*np.nonzero((apart >= 5) & (apart <= 12)))} <= visited
    assert len(visited) < 50 * n_leaves / 2


def test_vector_operators_without_rows(spark, rows):
    none = spark.createDataFrame(rows, SCHEMA).limit(0)
    assert vector_copies.vector_groups(none).collect() == []
    assert hard_negatives.hard_negatives(none).collect() == []


TEXTS = [None, "", "The quick brown fox, isn't it?", "  two  blanks\n\nand lines \n x", "été 中文 😀 naïve", "a▁b kept out",
         "<|endoftext|> and </s> are text", "x" * 300 + " " + "12345 " * 900, "The quick brown fox, isn't it?", " ", "\n",
         "tab\tand\x1cmore space", "word " * 3000 + "end", "é decomposed ﬁ ligature"]


def plain_alignment(text: str | None, a, b, bytes_a, bytes_b):
    """Tokens, groups and links of one text, found by comparing byte ranges."""
    ids = (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)) if text else ([], [])
    parts = [[table[i] for i in own] for table, own in zip((bytes_a, bytes_b), ids)]
    if not text or any(b"".join(x) != b" " + text.encode() for x in parts):
        return [], [], [], ""
    ends = [np.cumsum([len(x) for x in side]).tolist() for side in parts]
    common = sorted(set(ends[0]) & set(ends[1]))
    starts = [[0, *side[:-1]] for side in ends]
    links = [(ids[0][i], ids[1][j]) for i in range(len(ids[0])) for j in range(len(ids[1]))
             if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]] if len(ids[0]) < 2000 else None
    groups = ";".join("|".join(",".join(str(i) for i, end in zip(ids[k], ends[k]) if low < end <= high) for k in (0, 1))
                      for low, high in zip([0, *common[:-1]], common)) if len(common) < 2000 else None
    return *ids, links, groups


@pytest.mark.parametrize("pairs_at_once", [alignment.PAIRS_AT_ONCE, 40])
def test_alignment_matches_byte_ranges(spark, pairs_at_once):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES_FILE))
    byte = alignment.byte_of_character()
    assert sorted(byte.values()) == list(range(256))
    bytes_a = {i: bytes(byte[c] for c in token) for token, i in a.get_vocab().items() if set(token) <= set(byte)}
    bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
               for i, p in enumerate(map(b.id_to_piece, range(b.get_piece_size())))]

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, pairs string")
    found = {r.doc_id: r for r in alignment.aligned_texts(docs, alignment.read_tokenizers(), pairs_at_once).collect()}
    assert len(found) == len(TEXTS)
    plain = [plain_alignment(t, a, b, bytes_a, bytes_b) for t in TEXTS]
    small = [i for i, p in enumerate(plain) if p[2] is not None]
    assert {i for i, p in enumerate(plain) if p[2] is None} == {12}
    for i, (ids_a, ids_b, links, groups) in enumerate(plain):
        r = found[i]
        assert (r.n_a, r.n_b) == (len(ids_a), len(ids_b)), i
        if groups is not None:
            assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else ""), i
            assert r.n_groups == (groups.count(";") + 1 if groups else 0)
        if links is not None:
            assert r.n_links == len(links)

    # Counts over the texts that are short enough to be restated alone.
    some = spark.createDataFrame([(i, TEXTS[i]) for i in small], "doc_id long, text string")
    counts = collections.Counter(pair for i in small for pair in set(plain[i][2]))
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(best.get(x, 0), n)
    for r in alignment.aligned_texts(some, alignment.read_tokenizers(), pairs_at_once).collect():
        links = plain[r.doc_id][2]
        assert r.n_best == sum(counts[pair] == best[pair[0]] for pair in links)
        assert r.count_sum == sum(counts[pair] for pair in links)


def test_alignment_of_odd_rows(spark, odd_rows, no_rows):
    files = alignment.read_tokenizers()
    assert alignment.aligned_texts(no_rows, files).collect() == []
    found = alignment.aligned_texts(odd_rows, files).collect()
    assert len(found) == odd_rows.count()
    assert all(r.n_a == 0 and r.groups_sha256 == "" for r in found if r.doc_id in (2, 3))

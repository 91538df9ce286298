"""Near copies by SimHash, found by exact comparison of all fingerprints in tiles.

Equal fingerprints are merged first.  The others are dealt to tiles that hold a
single population count (number of set bits).  Two fingerprints within a radius of
``r`` bits differ by at most ``r`` in their counts, so only tiles whose counts are
that close are compared, with exclusive-or and bit counts in numpy.  No link is missed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.llm.components import connected_components
from jobtopics.llm.tables import read_documents, stored
from jobtopics.llm.words import LOWER, column_slices, text_bytes

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Fingerprints in a tile, on average; two tiles are compared in one task.
TILE = 1 << 16
_BLOCK = 1 << 21


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a lower-cased text: a bit is set if more than half the shingles set it.

    A text with fewer words than a shingle counts as one shingle; one without words gives 0.
    """
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    last = ends[min(shingle_words, len(words)) - 1:]
    first = (ends - lengths)[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())),
                         np.uint64, len(last))
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        part = hashes[at:at + (1 << 14)]
        total += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.uint32)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view("<u8")[0])


def simhash_column(shingle_words: int = SHINGLE_WORDS):
    """A function that gives the SimHash of a text column as a signed long; null counts as empty."""
    @F.arrow_udf("long")
    def run(text: pa.Array) -> pa.Array:
        found = []
        for part in column_slices(text):
            data, offsets = text_bytes(part)
            raw = LOWER[data].tobytes()
            found += [simhash(raw[a:b], shingle_words) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        return pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return run


def _forest(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the same ``n`` nodes as the links ``a``-``b`` do, fewer than ``n`` of them."""
    parent = np.arange(n)
    while True:
        up_a, up_b = parent[a], parent[b]
        open_ = up_a != up_b
        if not open_.any():
            child = np.flatnonzero(parent != np.arange(n))
            return child, parent[child]
        a, b = a[open_], b[open_]
        np.minimum.at(parent, np.maximum(up_a, up_b)[open_], np.minimum(up_a, up_b)[open_])
        while (parent != parent[parent]).any():
            parent = parent[parent]


def _quarter_counts(prints: np.ndarray) -> np.ndarray:
    """How many bits are set in each 16 bits of the fingerprints, one row for each."""
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)


def close_pairs(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at most ``max_bits`` apart, thinned to a forest.

    Both sides are grouped by the population counts of their four quarters.  The differences
    of these counts add up to a lower bound of the distance, so most groups need not meet.
    """
    nodes = np.concatenate([left, right])
    kinds, kind = np.unique(_quarter_counts(left), axis=0, return_inverse=True)
    others, other = np.unique(_quarter_counts(right), axis=0, return_inverse=True)
    order = np.argsort(kind, kind="stable")
    begins = np.searchsorted(kind[order], np.arange(len(kinds) + 1))
    found_a, found_b, pending = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for k, counts in enumerate(kinds):
        near = np.abs(others - counts).sum(1) <= max_bits
        met = np.flatnonzero(near[other])
        if not len(met):
            continue
        block = right[met]
        rows = max(1, _BLOCK // 8 // len(block))
        for at in range(begins[k], begins[k + 1], rows):
            own = order[at:min(at + rows, begins[k + 1])]
            apart = np.bitwise_count(left[own, None] ^ block[None, :])
            i, j = np.divmod(np.flatnonzero(apart <= max_bits), len(block))
            found_a.append(own[i])
            found_b.append(met[j] + len(left))
            pending += len(i)
            if pending > _BLOCK:
                a, b = _forest(np.concatenate(found_a), np.concatenate(found_b), len(nodes))
                found_a, found_b, pending = [a], [b], 0
    a, b = _forest(np.concatenate(found_a), np.concatenate(found_b), len(nodes))
    return nodes[a], nodes[b]


def _compare_tiles(max_bits: int):
    def compare(tiles: pa.Table) -> pa.Table:
        sides = [np.asarray(x.values).view(np.uint64) for x in tiles.column("prints")]
        a, b = close_pairs(sides[0], sides[-1], max_bits)
        other = a != b
        return pa.table({"a": a[other].view(np.int64), "b": b[other].view(np.int64)})

    return compare


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct values of ``simhash``.  A chain of links joins every close
    pair; pairs that a chain already joins are left out.
    """
    counted = prints.withColumn("ones", F.bit_count("simhash"))
    sizes = {r["ones"]: r["n"] for r in counted.groupBy("ones").agg(F.count("*").alias("n")).collect()}
    n_tiles = [-(-sizes.get(ones, 0) // tile) for ones in range(65)]
    tiles = (counted.withColumn("part", F.pmod(F.xxhash64("simhash"),
                                               F.greatest(F.get(F.lit(n_tiles), F.col("ones")), F.lit(1))))
             .groupBy("ones", "part").agg(F.collect_list("simhash").alias("prints")))

    # The other tiles that each tile meets, one row for each pair on either side.
    first = [sum(n_tiles[:ones]) for ones in range(66)]
    own = F.get(F.lit(first), F.col("ones")) + F.col("part")
    low = F.get(F.lit(first), F.greatest(F.col("ones") - max_bits, F.lit(0)))
    high = F.get(F.lit(first), F.least(F.col("ones") + max_bits + 1, F.lit(65))) - 1
    pairs = (tiles.withColumn("own", own).withColumn("met", F.explode(F.sequence(low.cast("long"), high.cast("long"))))
             .select(F.least("own", "met").alias("x"), F.greatest("own", "met").alias("y"), "prints"))
    return pairs.groupBy("x", "y").applyInArrow(_compare_tiles(max_bits), "a long, b long")


def _groups(prints: DataFrame, max_bits: int) -> DataFrame:
    """Each ``simhash`` with ``component``, a name of its group, and ``first``.

    ``prints`` holds ``doc_id`` and ``simhash``; ``first`` is the row of the group with the
    smallest id, null ids last.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "simhash")
    distinct = stored(prints.groupBy("simhash").agg(F.min(row).alias("first")), "distinct_fingerprints")
    parts = connected_components(linked_fingerprints(distinct.select("simhash"), max_bits))
    placed = (distinct.join(parts.withColumnRenamed("node", "simhash"), "simhash", "left")
              .select("simhash", "first", F.coalesce("component", "simhash").alias("component")))
    first = placed.groupBy("component").agg(F.min("first").alias("first"))
    return stored(placed.drop("first").join(first, "component"), "near_copy_groups")


def near_copy_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document with its fingerprint and the smallest id in its group of near copies.

    Returns ``doc_id``, ``simhash`` and ``component_id``, one row per row of ``docs``.
    Documents are in one group if a chain of fingerprints, each at most ``max_bits`` from
    the next, joins them.  Empty and null texts share the fingerprint 0, linked like any
    other.  A group without ids has a null ``component_id``.
    """
    prints = stored(docs.select("doc_id", simhash_column(shingle_words)("text").alias("simhash")), "fingerprints")
    groups = _groups(prints, max_bits).select("simhash", F.col("first.doc_id").alias("component_id"))
    return prints.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of each group of near copies, with all its columns."""
    found = simhash_column(shingle_words)("text").alias("simhash")
    rows = stored(docs.select(F.struct(*docs.columns).alias("row"), found), "fingerprinted_texts")
    prints = rows.select(F.col("row")["doc_id"].alias("doc_id"), "simhash")
    kept = _groups(prints, max_bits).select(F.struct("first.doc_id", "first.simhash").alias("key")).distinct()
    return (rows.withColumn("key", F.struct(F.col("row")["doc_id"].alias("doc_id"), "simhash"))
            .join(kept, "key", "left_semi").dropDuplicates(["key"]).select([F.col("row")[c].alias(c) for c in docs.columns]))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_copy_groups(read_documents(spark, base_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")

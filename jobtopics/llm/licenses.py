"""Find license notices inside texts.

MinHash signatures of overlapping windows retrieve the notices that a text may hold; the
windows come in sizes, so that every notice fills a good part of some window.  Whatever is
retrieved is then checked exactly: the share of the notice's shingles that occur close
together in the text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from jobtopics.llm.license_wordings import all_wordings
from jobtopics.llm.tables import read_documents
from jobtopics.llm.words import LOWER, find_words, in_one_document, slices, text_bytes, window_hashes

#: Four words hold the shortest notices, such as "SPDX-License-Identifier: MIT".
SHINGLE_WORDS = 4
MIN_SHARE = 0.8
#: Bands of one hash each.  A window that holds 0.8 of a notice's shingles is at most five
#: times as long, so they have 0.15 of all shingles in common, and some band agrees with a
#: probability of at least 1 - 0.85 ** 64 = 0.99997.
BANDS = 64

#: Notices by which a text is put under a license, by SPDX identifier.
NOTICES = all_wordings(SHINGLE_WORDS)

#: Letters, digits and bytes of other scripts stay; punctuation parts words.
_PLAIN = np.where(np.char.isalnum(np.array([chr(i) for i in range(256)])) | (np.arange(256) > 127), LOWER, 32).astype(np.uint8)
_FACTORS = np.random.default_rng(11).integers(0, 2**63, BANDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: A mask for the bits by which least hashes are looked up.
_LAST_BITS = (1 << 13) - 1

FOUND = "license string, start long, end long, share double"


def _shingles(column: pa.Array):
    """The words of texts, a hash for each run of ``SHINGLE_WORDS``, and whether it lies in one text."""
    data, offsets = text_bytes(column)
    words = find_words(_PLAIN[data], offsets)
    return words, window_hashes(words.hashes, SHINGLE_WORDS, seed=3), in_one_document(words, SHINGLE_WORDS)


class _Notice(NamedTuple):
    license: str
    #: Its distinct shingles in order of their hashes.
    shingles: np.ndarray
    #: How many it has with repeats.
    length: int
    #: A place that holds the notice has at most so many shingles.
    block: int


def _catalog(notices: Mapping[str, list[str]]) -> tuple[list[_Notice], np.ndarray]:
    """All notices, and a row of least hashes for each."""
    catalog, signatures = [], []
    for license_, texts in notices.items():
        for text in texts:
            _, hashes, _ = _shingles(pa.array([text]))
            if not len(hashes):
                raise ValueError(f"a notice needs {SHINGLE_WORDS} words: {text!r}")
            # Room for as many words put in between as may be missing.
            block = 1 << (math.ceil(len(hashes) / MIN_SHARE) - 1).bit_length()
            catalog.append(_Notice(license_, np.unique(hashes), len(hashes), block))
            signatures.append(((hashes * _FACTORS[:, None]) >> np.uint64(1)).min(axis=1))
    return catalog, np.array(signatures)


class _Index:
    """Retrieves the notices that share a least hash with two neighbouring blocks of shingles.

    Two neighbouring blocks always hold a whole place, wherever it starts.
    """

    def __init__(self, catalog: list[_Notice], signatures: np.ndarray):
        blocks = np.array([notice.block for notice in catalog])
        self.largest = int(blocks.max())
        self.tables = {}
        for block in np.unique(blocks).tolist():
            fitting = np.flatnonzero(blocks == block)
            for band in range(BANDS):
                order = np.argsort(signatures[fitting, band], kind="stable")
                least = signatures[fitting[order], band]
                # Most values are ruled out by their last bits.
                maybe = np.zeros(_LAST_BITS + 1, dtype=bool)
                maybe[least & np.uint64(_LAST_BITS)] = True
                self.tables[block, band] = maybe, least, fitting[order]

    def near(self, hashes: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of a notice and the first shingle of two blocks that may hold it."""
        found = set()
        for band, factor in enumerate(_FACTORS):
            values, block = (hashes * factor) >> np.uint64(1), 1
            while block <= self.largest:
                if (block, band) in self.tables:
                    maybe, least, notices = self.tables[block, band]
                    both = values.copy()
                    np.minimum(values[:-1], values[1:], out=both[:-1])
                    at = np.flatnonzero(maybe[both & np.uint64(_LAST_BITS)])
                    begin, end = (np.searchsorted(least, both[at], side) for side in ("left", "right"))
                    for i in np.flatnonzero(begin < end).tolist():
                        found.update((n, int(at[i]) * block) for n in notices[begin[i]:end[i]].tolist())
                if len(values) % 2:
                    values = np.append(values, values[-1])
                values, block = np.minimum(values[::2], values[1::2]), block * 2
        return sorted(found)


def license_notices(docs: DataFrame, notices: Mapping[str, list[str]] = NOTICES, min_share: float = MIN_SHARE) -> DataFrame:
    """Each place where a text holds ``min_share`` of a notice's shingles or more.

    Returns ``doc_id``, ``license``, ``start`` and ``end`` (code points, end exclusive) and
    ``share``, one row per place; a text without notices gives no row.  Where notices overlap,
    the one that fits best is given.  Letter case and punctuation do not matter.  A null text counts as empty; repeated rows give repeated
    places.  All texts are searched whole.
    """
    catalog, signatures = _catalog(notices)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _Index(catalog, signatures)
        for batch in slices(batches):
            words, hashes, inside = _shingles(batch.column("text"))
            documents = words.documents()
            found = set()
            for notice, start in index.near(hashes) if len(hashes) else ():
                found |= _places(catalog[notice], start, hashes, inside, documents, min_share)
            yield _rows(batch, words, _best(found))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {id_type}, {FOUND}")


def _places(notice: _Notice, start: int, hashes, inside, documents, min_share) -> set[tuple]:
    """Check two blocks exactly: (share, first shingle, last shingle, license, fit).

    A stretch of up to ``notice.block`` shingles is tried from every shingle of the notice on,
    and the distinct ones in it are counted, so phrases that come again do no harm.  The fit is that count less the
    shingles in between that are not the notice's.
    """
    stop = min(start + 2 * notice.block, len(hashes))
    which = np.minimum(np.searchsorted(notice.shingles, hashes[start:stop]), len(notice.shingles) - 1)
    held = np.flatnonzero((notice.shingles[which] == hashes[start:stop]) & inside[start:stop])
    least = min_share * len(notice.shingles)
    if len(held) < least:
        return set()
    which, at, n = which[held], held + start, len(held)
    order = np.argsort(which, kind="stable")
    again = np.flatnonzero(which[order][1:] == which[order][:-1])
    since = np.zeros(n, dtype=np.int64)
    since[order[again + 1]] = order[again] + 1
    # A shingle is new to the stretches that start after its last occurrence, near enough and in its text.
    since = np.maximum(since, np.searchsorted(at, at - notice.block, side="right"))
    since = np.maximum(since, np.searchsorted(documents[at], documents[at]))
    distinct = np.cumsum(np.bincount(since, minlength=n) - np.bincount(np.arange(1, n), minlength=n))
    found = set()
    for i in np.flatnonzero(distinct >= least).tolist():
        end = np.searchsorted(at, at[i] + notice.block)
        last = i + int(np.flatnonzero(since[i:end] <= i)[-1])
        # The end of a notice may repeat what it said before.
        while last + 1 < n and at[last + 1] == at[last] + 1 < at[i] + notice.length:
            last += 1
        others = int(at[last] - at[i]) - (last - i)
        found.add((int(distinct[i]) / len(notice.shingles), int(at[i]), int(at[last]), notice.license,
                   int(distinct[i]) - others))
    return found


def _best(found: set[tuple]) -> list[tuple]:
    """Of places that overlap, the one that fits best; the shorter one if several do."""
    kept: list[tuple] = []
    taken = np.zeros(max((place[2] for place in found), default=0) + 1, dtype=bool)
    for place in sorted(found, key=lambda p: (-p[4], -p[0], p[2] - p[1], p[1:])):
        _, first, last, _, _ = place
        if not taken[first:last + 1].any():
            taken[first:last + 1] = True
            kept.append(place)
    return sorted(kept, key=lambda p: p[1:])


def _rows(batch: pa.RecordBatch, words, found: list[tuple]) -> pa.RecordBatch:
    data, offsets = text_bytes(batch.column("text"))
    points = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=points[1:])
    first = np.array([f[1] for f in found], dtype=np.int64)
    last = np.array([f[2] for f in found], dtype=np.int64) + SHINGLE_WORDS - 1
    document = np.searchsorted(words.first, first, side="right") - 1
    begin = points[offsets[document]]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id").take(pa.array(document)), pa.array([f[3] for f in found], pa.string()),
         pa.array(points[words.starts[first]] - begin), pa.array(points[words.ends[last]] - begin),
         pa.array([f[0] for f in found], pa.float64())], ["doc_id", "license", "start", "end", "share"])


def licensed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All license notices in the documents."""
    return license_notices(read_documents(spark, base_dir))

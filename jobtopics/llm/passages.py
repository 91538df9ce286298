"""Remove passages that occur more than once, found by difference-cover anchors.

A difference cover modulo v is a set of residues such that any two positions can be
shifted by the same amount, less than v, to land both on the set.  So if a run of words
occurs in two places, some part of it starts at a cover position in both.  Only these
parts, the anchors, are compared over the whole corpus.  Around anchors that occur twice,
all windows of full length are compared, which settles exactly which words are repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.llm.tables import read_documents, stored
from jobtopics.llm.words import Words, covered, find_words, in_one_document, slices, text_bytes, window_hashes

#: Words of a passage that counts as repeated.
WINDOW = 35
#: Residues that are a difference cover modulo ``PERIOD``.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)


def _places(words: Words) -> np.ndarray:
    """The position of each word in its document."""
    return np.arange(len(words.hashes)) - np.repeat(words.first[:-1], np.diff(words.first))


def _run_starts(places: pa.ListArray, words: Words, size: int) -> np.ndarray:
    """The words at the given places of each text, if a run of ``size`` words fits there."""
    document = np.repeat(np.arange(len(places)), np.asarray(places.value_lengths()))
    at = np.asarray(places.flatten()).astype(np.int64)
    fits = at + size <= np.diff(words.first)[document]
    return (at + words.first[document])[fits]


def _anchors(window: int):
    """Hashes of the word runs at cover positions, short enough to lie in every window there."""
    size = window - PERIOD + 1
    on_cover = np.zeros(PERIOD, dtype=bool)
    on_cover[list(COVER)] = True

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(*text_bytes(batch.column("text")))
            hashes, places, documents = window_hashes(words.hashes, size), _places(words), words.documents()
            at = np.flatnonzero(in_one_document(words, size) & on_cover[places[:len(hashes)] % PERIOD]
                                & (np.diff(words.first)[documents[:len(hashes)]] >= window))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), batch.column("key").take(pa.array(documents[at])),
                 pa.array(places[at].astype(np.int32))], ["hash", "key", "place"])

    return run


def _windows(window: int):
    """Hashes of all windows of a text that hold one of its repeated anchors."""
    size = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = find_words(*text_bytes(batch.column("text")))
            at = _run_starts(batch.column("places"), words, size)
            # A window holds an anchor if it starts up to window - size words before it.
            reach = window - size
            near = covered(at, reach + 1, len(words.hashes) + reach)[reach:]
            hashes = window_hashes(words.hashes, window, seed=2)
            at = np.flatnonzero(near[:len(hashes)] & in_one_document(words, window))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[at].view(np.int64)), batch.column("key").take(pa.array(words.documents()[at])),
                 pa.array(_places(words)[at].astype(np.int32))], ["hash", "key", "place"])

    return run


def _repeated_places(found: DataFrame) -> DataFrame:
    """For each ``key`` the ``places`` whose hash occurs more than once in the corpus.

    Repeated hashes are stored before the join, so both of its sides are plain shuffles and
    Spark can split the partition of a passage that very many documents share.
    """
    twice = stored(found.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "repeated_hashes")
    return found.join(twice, "hash").groupBy("key").agg(F.collect_set("place").alias("places"))


def _removal(window: int):
    """Texts without the words that repeated windows cover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            words = find_words(data, offsets, hashed=False)
            places = batch.column("places").fill_null(pa.scalar([], batch.column("places").type))
            gone = covered(_run_starts(places, words, window), window, len(words.starts))
            raw, kept, removed = data.tobytes(), [], []
            for a, b in zip(words.first[:-1], words.first[1:]):
                stay = ~gone[a:b]
                kept.append(b" ".join([raw[x:y] for x, y in zip(words.starts[a:b][stay].tolist(),
                                                              words.ends[a:b][stay].tolist())]).decode())
                removed.append(int(b - a - stay.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return run


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Drop every word covered by a run of ``window`` words that also occurs elsewhere.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the remaining words joined
    by single spaces, one row per row of ``docs``.  Runs in the same document count, also if
    they overlap, and all occurrences go, the first included.  Runs are judged on the texts
    as they are given.  A null text has no words.  Texts are told apart by a 64-bit hash of id and text, so
    different texts may share an id.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("key", F.xxhash64("doc_id", "text"))
    found = "hash long, key long, place int"
    anchored = stored(_repeated_places(docs.mapInArrow(_anchors(window), found)), "anchors")
    # Only texts with repeated anchors are needed again.
    suspects = stored(docs.join(anchored, "key", "left"), "anchored_texts")
    windows = suspects.where("places is not null").select("key", "text", "places").mapInArrow(_windows(window), found)
    repeated = stored(_repeated_places(windows), "repeated_windows")
    marked = suspects.drop("places").join(repeated, "key", "left")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return marked.select("doc_id", "text", "places").mapInArrow(
        _removal(window), f"doc_id {id_type}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left once repeated passages are gone."""
    return without_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

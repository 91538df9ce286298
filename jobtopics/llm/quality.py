"""Quality rules: a likelihood ratio of hashed n-grams, and counts of common faults.

Two multinomials over hashed byte n-grams are counted: one over documents that a
reviewer trusts, one over the whole corpus.  A document's score is the mean log
ratio of the two over its n-grams, so its length does not matter.  Every document
with a score of at least ``THRESHOLD`` passes; nothing is drawn at random.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.llm.tables import read_documents
from jobtopics.llm.words import (LOWER, SPACE, covered, find_words, in_one_document, mix, slices,
                                 text_bytes, window_hashes)
from jobtopics.sources.tables import table_path

GRAM_BYTES = 3
BUCKET_BITS = 16
#: Added to the counts of both multinomials, so that rare n-grams say little.
SMOOTHING = 10.0
#: Least mean log ratio of a document that passes.
THRESHOLD = -0.5
#: Most trusted documents that the target multinomial is counted on.
MAX_TRUSTED = 20_000
#: Scores are summed as whole multiples of this, so sums do not depend on row order.
_UNIT = 2.0 ** -20

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

_CONTINUES = (np.arange(256) & 0xC0) == 0x80
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True

SIGNALS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, score double, kept boolean")


def _grams(data: np.ndarray) -> np.ndarray:
    """The bucket of the n-gram at each byte; letter case and kinds of white space are ignored."""
    data = np.where(SPACE[data], 32, LOWER[data]).astype(np.uint32)
    n = max(0, len(data) - GRAM_BYTES + 1)
    value = np.zeros(n, dtype=np.uint32)
    for k in range(GRAM_BYTES):
        value = (value << np.uint32(8)) | data[k:k + n]
    return (value * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)


def _per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def _gram_ends(offsets: np.ndarray, n_grams: int) -> np.ndarray:
    """Offsets (begin, end) of the n-grams that lie inside each document."""
    ends = np.maximum(offsets[:-1], offsets[1:] - GRAM_BYTES + 1)
    return np.minimum(np.stack([offsets[:-1], ends]), n_grams)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((2, 1 << BUCKET_BITS), dtype=np.int64)
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        grams = _grams(data)
        begin, end = _gram_ends(offsets, len(grams))
        steps = np.bincount(begin, minlength=len(grams) + 1) - np.bincount(end, minlength=len(grams) + 1)
        inside = np.cumsum(steps[:len(grams)]) > 0
        counts[0] += np.bincount(grams[inside], minlength=counts.shape[1])
        trusted = batch.column("trusted").to_numpy(zero_copy_only=False)
        inside &= np.repeat(trusted, np.diff(offsets))[:len(grams)]
        counts[1] += np.bincount(grams[inside], minlength=counts.shape[1])
    seen = np.flatnonzero(counts[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])],
                                     ["bucket", "corpus", "target"])


def fit_ratios(docs: DataFrame, trusted: DataFrame, max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """Log ratio of the trusted to the corpus multinomial for each bucket, in units of ``_UNIT``.

    The corpus is counted over all ``docs``.  The target is counted over documents whose
    ``doc_id`` is in ``trusted``, of which at most ``max_trusted`` are used, chosen by a
    hash of the id.  Without trusted documents every ratio is 0 and all documents pass.
    """
    chosen = (trusted.select("doc_id").dropna().distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_trusted)
              .withColumn("trusted", F.lit(True)))
    flagged = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left")
               .select("text", F.coalesce("trusted", F.lit(False)).alias("trusted")))
    counts = (flagged.mapInArrow(_count_grams, "bucket long, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus").alias("corpus"), F.sum("target").alias("target"))
              .toPandas())
    ratios = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
    if counts["target"].sum():
        expected = counts["corpus"] * (counts["target"].sum() / counts["corpus"].sum())
        logs = np.log((counts["target"] + SMOOTHING) / (expected + SMOOTHING))
        ratios[counts["bucket"]] = np.round(logs / _UNIT).astype(np.int64)
    return ratios


def _repeated_lines(data: np.ndarray, offsets: np.ndarray) -> list[int]:
    found = []
    raw = data.tobytes()
    for begin, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        lines = [line for line in raw[begin:end].split(b"\n") if line.strip()]
        found.append(len(lines) - len(set(lines)))
    return found


def signals(batch: pa.RecordBatch, ratios: np.ndarray, threshold: float = THRESHOLD) -> dict[str, np.ndarray]:
    """The columns of ``SIGNALS`` for the texts of a batch."""
    data, offsets = text_bytes(batch.column("text"))
    words = find_words(data, offsets)
    n_words = np.diff(words.first)

    windows = window_hashes(words.hashes, REPEAT_WINDOW)
    at = np.flatnonzero(in_one_document(words, REPEAT_WINDOW))
    keys = mix(windows[at] + words.documents()[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(at), dtype=bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    repeated = covered(at[twice], REPEAT_WINDOW, len(words.hashes))

    grams = _grams(data)
    begin, end = _gram_ends(offsets, len(grams))
    sums = np.zeros(len(grams) + 1, dtype=np.int64)
    np.cumsum(ratios[grams], out=sums[1:])
    score = (sums[end] - sums[begin]) * _UNIT / np.maximum(end - begin, 1)

    n_repeat = _per_document(repeated, words.first)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEAT_PERCENT * n_words)
    return {"n_words": n_words,
            "word_chars": _per_document(~SPACE[data] & ~_CONTINUES[data], offsets),
            "n_symbols": _per_document(_SYMBOL[data], offsets),
            "n_dup_lines": np.array(_repeated_lines(data, offsets), dtype=np.int64),
            "n_repeat_words": n_repeat, "base_failed": failed, "score": score,
            "kept": ~failed & (score >= threshold)}


def quality_signals(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``doc_id``, the counts, the score and the verdict ``kept``.

    A null text counts as empty; a text without words fails for its length.  Repeated
    rows are judged alike.  Other columns of ``docs`` are not read.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = signals(batch, ratios, threshold)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, found.values())],
                                             ["doc_id", *found])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {id_type}, {SIGNALS}")


def keep_good(docs: DataFrame, ratios: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text passes, unchanged and with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield batch.filter(pa.array(signals(batch, ratios, threshold)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def trusted_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ids of the documents that reviewers found good and not toxic."""
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    return labels.where("quality = 1 and toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document with a model fitted on the reviewed ones."""
    docs = read_documents(spark, base_dir)
    return quality_signals(docs, fit_ratios(docs, trusted_documents(spark, base_dir)))

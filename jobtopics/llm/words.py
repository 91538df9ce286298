"""Words of text columns in bulk: numpy over the raw UTF-8 bytes of an Arrow column.

A word is a longest run of characters other than space, tab, newline, vertical
tab, form feed and carriage return.  These six are single bytes in UTF-8, so
words are found and hashed on bytes, for many documents at once, without making
a Python string for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE_VALUES[SPACE] = 0
_SLICE = 1 << 19
_powers: dict[str, np.ndarray] = {}


class Words(NamedTuple):
    """Words of consecutive documents; those of document i are ``first[i]:first[i + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def documents(self) -> np.ndarray:
        """The document number of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each hold about ``max_bytes``, one document at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = text_bytes(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def column_slices(column: pa.Array) -> Iterator[pa.Array]:
    """A string column in parts of bounded size, like ``slices``."""
    for batch in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])])):
        yield batch.column("text")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows in them; null counts as empty."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all bits of the input."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64, ``n`` at least."""
    if len(_powers.get("up", ())) < n:
        size = max(n, _SLICE + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + _SLICE, side="right")))
        low, high = int(starts[i]), int(ends[j - 1])
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[low:high]] * up[:high - low], out=sums[1:])
        hashes[i:j] = (sums[ends[i:j] - low] - sums[starts[i:j] - low]) * down[starts[i:j] - low]
        i = j
    return mix(hashes)


def find_words(data: np.ndarray, offsets: np.ndarray, hashed: bool = True) -> Words:
    """The words of documents that lie one after another in ``data``."""
    inside = ~SPACE[data]
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(len(offsets), np.int64))
    before = np.empty_like(inside)
    before[0], before[1:] = False, inside[:-1]
    before[offsets[offsets < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1], after[:-1] = False, inside[1:]
    after[offsets[offsets > 0] - 1] = False
    ends = np.flatnonzero(inside & ~after) + 1
    hashes = _hash_words(data, starts, ends) if hashed else np.zeros(0, np.uint64)
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, size: int, seed: int = 1) -> np.ndarray:
    """One hash for each run of ``size`` consecutive words (none if there are fewer).

    Runs are put together from runs of 1, 2, 4 ... words, so the work grows with
    the logarithm of ``size``.
    """
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    factor = np.uint64((seed * 0x9FB21C651E98DF25 + 0x632BE59BD9B4E019) % 2**64 | 1)
    run, length, done, covered = hashes, 1, None, 0
    while True:
        if size & length:
            part = run[covered:covered + n]
            done = part if done is None else mix(done * factor + part)
            covered += length
        if covered == size:
            return done if size > 1 else mix(done * factor)
        run = mix(run[:-length] * factor + run[length:])
        length *= 2


def in_one_document(words: Words, size: int) -> np.ndarray:
    """For each run of ``size`` words, whether it lies in a single document."""
    documents = words.documents()
    n = len(documents) - size + 1
    return documents[:n] == documents[size - 1:] if n > 0 else np.zeros(0, dtype=bool)


def covered(at: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a run of ``size`` words that starts at one of ``at``."""
    steps = np.bincount(at, minlength=total + 1) - np.bincount(at + size, minlength=total + 1)
    return np.cumsum(steps[:total]) > 0

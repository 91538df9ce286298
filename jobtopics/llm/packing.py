"""Pack token sequences into windows of fixed length by multiway number partitioning.

Documents are cut at every full window; the remainders are packed together.  The
differencing method of Karmarkar and Karp keeps partial partitions into k windows and
always merges the two that are most uneven, the fullest windows of one with the
emptiest of the other.  The windows come out nearly equal.  If one is above capacity,
the number of windows rises and the method starts again.
"""

from __future__ import annotations

import heapq
import json
import os
import sys
import zlib
from array import array
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from jobtopics.llm.tables import read_documents, stored
from jobtopics.llm.words import LOWER, SPACE, slices, text_bytes

CAPACITY = 4096
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
#: Remainders that are packed together, on average.
GROUP = 4096
#: Words whose ids a task remembers at most.
_REMEMBERED = 1_000_000
#: Words that are encoded as one text.
_LINE = 64
#: Bytes of text that are encoded at once.
_SLICE = 1 << 22
#: Lower-case letters and digits of ASCII.
_PLAIN = np.zeros(256, dtype=bool)
_PLAIN[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1)]] = True


def partition(sizes: np.ndarray, k: int) -> np.ndarray:
    """Deal ``sizes`` to ``k`` windows with nearly equal sums; returns the window of each."""
    n = len(sizes)
    if k <= 1:
        return np.zeros(n, dtype=np.int64)
    heap: list = []
    for i in range(n):
        # A partial partition: its fullest windows first, and the bundle of items in each.
        heap.append((-int(sizes[i]), i, np.array([sizes[i]]), np.array([i])))
    heapq.heapify(heap)
    merges, bundles = [], n
    while len(heap) > 1:
        _, _, sums_a, held_a = heapq.heappop(heap)
        _, tie, sums_b, held_b = heapq.heappop(heap)
        sums, held = np.zeros(k, np.int64), np.full(k, -1)
        sums[:len(sums_a)], held[:len(sums_a)] = sums_a, held_a
        other = np.full(k, -1)
        other[k - len(sums_b):] = held_b[::-1]
        sums[k - len(sums_b):] += sums_b[::-1]
        both = np.flatnonzero((held >= 0) & (other >= 0))
        new = np.arange(bundles, bundles + len(both))
        merges.append((new, held[both], other[both]))
        held = np.maximum(held, other)
        held[both] = new
        bundles += len(both)
        order = np.argsort(-sums, kind="stable")
        sums, held = sums[order] - sums[order[-1]], held[order]
        used = int(np.flatnonzero(held >= 0)[-1]) + 1 if sums[-1] == 0 and held[-1] < 0 else k
        heapq.heappush(heap, (-int(sums[0]), tie, sums[:used], held[:used]))
    window = np.full(bundles, -1)
    held = heap[0][3]
    window[held[held >= 0]] = np.flatnonzero(held >= 0)
    for new, a, b in reversed(merges):
        window[a] = window[new]
        window[b] = window[new]
    return window[:n]


def pack(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The window of each size; none of the windows holds more than ``capacity``."""
    total = int(sizes.sum())
    k = max(1, -(-total // capacity))
    while True:
        window = partition(sizes, k)
        fullest = int(np.bincount(window, sizes, minlength=k).max())
        if fullest <= capacity:
            return window
        # With more windows the mean falls; it must fall by what the fullest is too large.
        k = max(k + 1, -(-total // max(1, capacity - (fullest - total // k))))


def _parted(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts in lower case, with a space before each full stop or comma that ends a word.

    The vocabulary ignores case, and such a mark is a token of its own, so the ids stay
    the same while there are fewer different words.
    """
    data = LOWER[data]
    marks = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    marks = marks[(marks > 0) & (marks < len(data) - 1)]
    marks = marks[_PLAIN[data[marks - 1]] & SPACE[data[marks + 1]]]
    return np.insert(data, marks, ord(" ")), offsets + np.searchsorted(marks, offsets)


class _Encoder:
    """Token ids of texts.  White space parts tokens, so ids are looked up word by word."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}
        # Ids that end a word, if the vocabulary marks them.
        mark = json.loads(vocabulary)["model"].get("end_of_word_suffix")
        self.last = np.zeros(self.tokenizer.get_vocab_size(), dtype=bool)
        if mark:
            self.last[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(mark)]] = True

    def encode(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit numbers."""
        data, offsets = _parted(*text_bytes(texts))
        column = pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        split = pc.ascii_split_whitespace(column)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.cast(pa.large_binary()).to_pylist()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = [word for word in words if word not in self.known]
        self.known.update(zip(new, self._encode_words([word.decode() for word in new])))
        ids = pa.array([self.known[word] for word in words], pa.large_binary()).take(coded.indices)
        _, ends, found = ids.buffers()
        raw = found.to_pybytes() if found else b""
        bounds = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        return [raw[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each word.

        Words of letters only are encoded many at a time and parted at the ids that end a
        word; in others a word may end more than once.
        """
        letters = [i for i, word in enumerate(words) if word.isalpha()]
        lines = [" ".join(words[i] for i in letters[at:at + _LINE]) for at in range(0, len(letters), _LINE)]
        ids = array("I")
        for x in self.tokenizer.encode_batch_fast(lines, add_special_tokens=False):
            ids.extend(x.ids)
        ends = (np.flatnonzero(self.last[np.asarray(ids)]) + 1) * 4
        found: list = [None] * len(words)
        if len(ends) == len(letters):
            raw = ids.tobytes()
            for i, a, b in zip(letters, [0, *ends[:-1].tolist()], ends.tolist()):
                found[i] = raw[a:b]
        rest = [i for i, x in enumerate(found) if x is None]
        for i, x in zip(rest, self.tokenizer.encode_batch_fast([words[i] for i in rest], add_special_tokens=False)):
            found[i] = array("I", x.ids).tobytes()
        return found


def _encoder(vocabulary: str) -> _Encoder:
    """An encoder that the worker process keeps for its next tasks, with the words it knows.

    The functions of this package come anew with each task, so what is to outlast a task
    is kept in a module of its own.
    """
    kept = sys.modules.setdefault("_kept_encoders", ModuleType("_kept_encoders")).__dict__
    name = str(zlib.crc32(vocabulary.encode()))
    if name not in kept:
        kept[name] = _Encoder(vocabulary)
    return kept[name]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Token ids of every text followed by ``END_ID``, cut into pieces of at most ``capacity``.

    Returns ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens`` and, if asked
    for, ``ids`` (little-endian 32-bit numbers).  A null text counts as empty and gives the
    end id alone.  ``vocabulary`` is the JSON of a tokenizer whose tokens hold no white space.
    """
    schema = StructType([docs.schema["doc_id"]] + [StructField(name, LongType()) for name in
                                                  ("start", "length", "ids_crc32", "doc_tokens")]
                        + [StructField("ids", BinaryType())] * with_ids)
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in slices(batches, max_bytes=_SLICE):
            rows, cells = [], []
            for row, ids in enumerate(encoder.encode(batch.column("text"))):
                ids += end
                for at in range(0, len(ids), 4 * capacity):
                    piece = ids[at:at + 4 * capacity]
                    rows.append(row)
                    cells.append((at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4)
                                 + (piece,) * with_ids)
            columns = [pa.array(values) for values in zip(*cells)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), *columns], schema.names)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def packed_pieces(pieces: DataFrame, capacity: int = CAPACITY, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces: the window of each and its place there.

    Full pieces get a window of their own.  The others are dealt at random to groups of
    about ``group`` pieces, each packed in one task.
    """
    full = (pieces.where(F.col("length") == capacity)
            .withColumns({"sequence_id": F.monotonically_increasing_id() * 2, "offset": F.lit(0).cast("long")}))
    rest = pieces.where(F.col("length") < capacity)
    groups = -(-rest.count() // group)

    def place(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        sizes = table.column("length").to_numpy()
        window = pack(sizes, capacity)
        order = np.argsort(window, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.flatnonzero(np.diff(window[order], prepend=-1))
        begin = np.repeat((ends - sizes[order])[first], np.diff(np.append(first, len(order))))
        table = table.take(pa.array(order))
        number = (table.column("_group").to_numpy() << 32 | window[order]) * 2 + 1
        return (table.drop_columns("_group").append_column("sequence_id", pa.array(number))
                .append_column("offset", pa.array(ends - sizes[order] - begin)))

    # Dealt by row, groups are equally large even if many rows share an id or have none.
    dealt = rest.withColumn("_row", F.monotonically_increasing_id())
    dealt = dealt.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(max(groups, 1)))).drop("_row")
    return full.unionByName(dealt.groupBy("_group").applyInArrow(place, full.schema))


def read_vocabulary(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack all texts: one row per piece, with its window and place."""
    return packed_pieces(stored(token_pieces(docs, vocabulary, capacity, with_ids), "token_pieces"), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(read_documents(spark, base_dir), read_vocabulary())

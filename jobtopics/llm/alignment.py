"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut the same bytes, so two tokens belong together where their byte ranges
overlap.  A pointer into either token list moves along each text; the one whose token ends
first steps on.  The pointers of all texts of a batch are kept in two arrays and move
together: every step links the current tokens of each text, and cuts where both end at the
same byte.  Texts that are done leave the arrays.  Long texts are entered at several places
where both tokenizers end a token, so that they don't outlast the others.

How many texts link a pair of tokens is counted over the whole corpus and then looked up for
every link: a text is aligned well if its links are the usual ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobtopics.llm.tables import read_documents, stored
from jobtopics.llm.words import slices

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
#: Token pairs whose counts are sent to every task at once (17 bytes each).
PAIRS_AT_ONCE = 4_000_000
#: Tokens after which a long text is entered again, and how far on a common end is looked for.
_SPAN, _LOOK = 512, 32
#: Words whose ids a task remembers at most.
_REMEMBERED = 400_000
#: No token of either tokenizer reaches over a space between two other characters.
_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class Tokenizers(NamedTuple):
    """The files of a byte-level tokenizer (JSON) and of a tokenizer of pieces (model)."""

    byte_level: str
    pieces: bytes


def read_tokenizers(folder: str | None = None) -> Tokenizers:
    """Both tokenizer files from ``folder``, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as a, open(os.path.join(folder, PIECES_FILE), "rb") as b:
        return Tokenizers(a.read(), b.read())


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the other bytes for characters from 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


class _Encoders:
    """Both tokenizers, with the bytes of each of their tokens."""

    def __init__(self, files: Tokenizers):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer
        self.a = Tokenizer.from_str(files.byte_level)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_proto=files.pieces)
        byte = byte_of_character()
        entries = [self.a.id_to_token(i) or "" for i in range(self.a.get_vocab_size())]
        self.bytes_a = [bytes(map(byte.__getitem__, x)) if all(c in byte for c in x) else x.encode() for x in entries]
        self.bytes_b = [bytes([int(self.b.id_to_piece(i)[3:-1], 16)]) if self.b.is_byte(i)
                        else self.b.id_to_piece(i).replace("▁", " ").encode() for i in range(self.b.get_piece_size())]
        self.ids_a: dict[str, bytes] = {}
        self.ids_b: dict[str, bytes] = {}
        self.changed: set[str] = set()

    def encode(self, texts: list[str]) -> tuple[list[bytes], list[bytes]]:
        """Token ids of each text by either tokenizer, as 32-bit numbers.

        There are none where the bytes of the tokens don't give the text back.
        """
        split = [_BETWEEN_WORDS.split(text) if text else [] for text in texts]
        if len(self.ids_a) > _REMEMBERED:
            self.ids_a, self.ids_b, self.changed = {}, {}, set()
        self._learn(list(set().union(*split).difference(self.ids_a)))
        split = [words if self.changed.isdisjoint(words) else [] for words in split]
        return tuple([b"".join(map(known.__getitem__, words)) for words in split] for known in (self.ids_a, self.ids_b))

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words with a space before them."""
        a = [x.ids for x in self.a.encode_batch_fast([" " + word for word in words], add_special_tokens=False)]
        b = self.b.encode(words, num_threads=1)
        for word, own_a, own_b in zip(words, a, b):
            if not (b"".join(map(self.bytes_a.__getitem__, own_a)) == b" " + word.encode()
                    == b"".join(map(self.bytes_b.__getitem__, own_b))):
                self.changed.add(word)
            self.ids_a[word], self.ids_b[word] = array("i", own_a).tobytes(), array("i", own_b).tobytes()


class _Tokens(NamedTuple):
    """Tokens of consecutive texts: ids, the texts they belong to, and where they end.

    Ends count bytes from the start of the first text, so they rise through all texts.
    """

    ids: np.ndarray
    text: np.ndarray
    end: np.ndarray
    first: np.ndarray


def _tokens(ids: list[bytes], lengths: np.ndarray) -> _Tokens:
    n = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    flat = np.frombuffer(b"".join(ids), np.int32).astype(np.int64)
    return _Tokens(flat, np.repeat(np.arange(len(ids)), n), np.cumsum(lengths[flat]), np.concatenate([[0], np.cumsum(n)]))


def _entries(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray]:
    """The tokens at which texts are entered: their first ones, and more in long texts."""
    n = np.diff(a.first)
    begin_a, begin_b = a.first[:-1][n > 0], b.first[:-1][n > 0]
    further = (np.arange(len(a.ids)) - a.first[a.text]) % _SPAN < _LOOK
    further &= np.arange(len(a.ids)) - a.first[a.text] >= _SPAN
    tried = np.flatnonzero(further)
    met = np.searchsorted(b.end, a.end[tried])
    common = b.end[met] == a.end[tried]
    tried, met = tried[common], met[common]
    # The first common end after each multiple of the span; the next tokens begin a new stretch.
    new = np.diff((tried - a.first[a.text[tried]]) // _SPAN + a.text[tried] * len(a.ids), prepend=-1) != 0
    tried, met = tried[new] + 1, met[new] + 1
    inside = tried < a.first[a.text[tried - 1] + 1]
    return np.sort(np.concatenate([begin_a, tried[inside]])), np.sort(np.concatenate([begin_b, met[inside]]))


def lockstep(a: _Tokens, b: _Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Linked tokens of both sides, and the tokens of either side that end where one of the other does."""
    at_a, at_b = _entries(a, b)
    stop = np.append(at_a[1:], len(a.ids))
    none = [np.zeros(0, np.int64)]
    links_a, links_b, cuts_a, cuts_b = list(none), list(none), list(none), list(none)
    while len(at_a):
        end_a, end_b = a.end[at_a], b.end[at_b]
        links_a.append(at_a)
        links_b.append(at_b)
        cut = end_a == end_b
        cuts_a.append(at_a[cut])
        cuts_b.append(at_b[cut])
        at_a, at_b = at_a + (end_a <= end_b), at_b + (end_b <= end_a)
        # A stretch ends at a cut, for both sides at once.
        open_ = at_a < stop
        if not open_.all():
            at_a, at_b, stop = at_a[open_], at_b[open_], stop[open_]
    return tuple(map(np.concatenate, (links_a, links_b, cuts_a, cuts_b)))


def _listed(a: _Tokens, b: _Tokens, cuts_a: np.ndarray, cuts_b: np.ndarray, names: list[np.ndarray]) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2``, given the ids with each of the signs after them."""
    last_a, last_b = np.zeros(len(a.ids), bool), np.zeros(len(b.ids), bool)
    last_a[cuts_a], last_b[cuts_b] = True, True
    # A group's tokens of the first side stand before those of the second.
    group_a, group_b = np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b
    sizes_a, sizes_b = np.bincount(group_a, minlength=1), np.bincount(group_b, minlength=1)
    place_a = np.arange(len(a.ids)) + (np.cumsum(sizes_b) - sizes_b)[group_a]
    place_b = np.arange(len(b.ids)) + np.cumsum(sizes_a)[group_b]
    parts = np.empty(len(a.ids) + len(b.ids), dtype=object)
    parts[place_a] = np.where(last_a, names[1][a.ids], names[0][a.ids])
    parts[place_b] = np.where(last_b, names[2][b.ids], names[0][b.ids])
    ends = a.first + b.first
    return ["".join(parts[i:j].tolist())[:-1] for i, j in zip(ends[:-1].tolist(), ends[1:].tolist())]


_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


def _align(files: Tokenizers, schema: StructType):
    """Align each text: counts, a digest of its groups, and its different links with their numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _Encoders(files)
        lengths_a, lengths_b = (np.array(list(map(len, x))) for x in (encoders.bytes_a, encoders.bytes_b))
        most = max(len(lengths_a), len(lengths_b))
        names = [np.array([f"{i}{sign}" for i in range(most)], dtype=object) for sign in ",|;"]
        for batch in slices(batches):
            ids_a, ids_b = encoders.encode([text or "" for text in batch.column("text").to_pylist()])
            a, b = _tokens(ids_a, lengths_a), _tokens(ids_b, lengths_b)
            links_a, links_b, cuts_a, cuts_b = lockstep(a, b)
            n, text = batch.num_rows, a.text[links_a]
            pair = a.ids[links_a] * len(lengths_b) + b.ids[links_b]
            n_pairs = len(lengths_a) * len(lengths_b)
            seen, times = np.unique(text * n_pairs + pair, return_counts=True)
            first = pa.array(np.searchsorted(seen, np.arange(n + 1) * n_pairs).astype(np.int32))
            groups = [hashlib.sha256(x.encode()).hexdigest() if x else "" for x in _listed(a, b, cuts_a, cuts_b, names)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (
                    np.diff(a.first), np.diff(b.first), np.bincount(a.text[cuts_a], minlength=n), np.bincount(text, minlength=n),
                    groups)), pa.ListArray.from_arrays(first, pa.array(seen % n_pairs)),
                 pa.ListArray.from_arrays(first, pa.array(times.astype(np.int32)))], schema.names)

    return run


def _look_up(counts):
    """Add what a part of the pair counts says about the links of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n_texts, best = counts.value
        for batch in batches:
            lists, times = batch.column("pairs"), np.asarray(batch.column("times").flatten()).astype(np.int64)
            text = np.repeat(np.arange(batch.num_rows), np.asarray(lists.value_lengths()))
            own = np.asarray(lists.flatten())
            at = np.minimum(np.searchsorted(pairs, own), len(pairs) - 1)
            here = pairs[at] == own
            text, times, at = text[here], times[here], at[here]
            sums = []
            for name, value in (("n_best", times * best[at]), ("count_sum", times * n_texts[at])):
                total = np.zeros(batch.num_rows, np.int64)
                np.add.at(total, text, value)
                sums.append(pa.array(np.asarray(batch.column(name)) + total))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], *sums], batch.schema.names)

    return run


def aligned_texts(docs: DataFrame, files: Tokenizers, pairs_at_once: int = PAIRS_AT_ONCE) -> DataFrame:
    """Align two tokenizations of every text; one row per row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``.  Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups`` (stretches that no token of either side leaves), ``n_links`` (overlapping pairs),
    ``n_best`` (links that join a token to its most usual partner in the corpus), ``count_sum``
    (for all links together, how many texts have them) and ``groups_sha256``.  Texts that are null or
    empty, or that one of the tokenizers changes, have no tokens and an empty digest.
    """
    spark = docs.sparkSession
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(_COLUMNS).fields])
    texts = stored(docs.select("doc_id", "text").mapInArrow(_align(files, schema), schema), "aligned_texts")

    n_pieces = _Encoders(files).b.get_piece_size()
    usual = Window.partitionBy((F.col("pair") / n_pieces).cast("long"))
    counts = stored(texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
                    .withColumn("best", F.col("n") == F.max("n").over(usual)), "pair_counts")
    parts = -(-counts.count() // pairs_at_once)
    found = texts.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        table = counts.where(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow()
        pair, n, best = (table.column(name).to_numpy() for name in ("pair", "n", "best"))
        order = np.argsort(pair)
        if len(pair):
            found = found.mapInArrow(_look_up(spark.sparkContext.broadcast((pair[order], n[order], best[order]))), found.schema)
            found = stored(found, "looked_up") if part + 1 < parts else found
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two common tokenizers match in every document."""
    return aligned_texts(read_documents(spark, base_dir), read_tokenizers())

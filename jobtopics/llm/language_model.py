"""Score texts with a class-based bigram model (Brown clustering by exchange).

Words are put into classes so that neighbouring classes predict each other well.  The
probability of a word is that of its class after the class before it, times that of the
word within its class.

A first clustering covers a fixed number of word groups: the most frequent words alone, and
all others by their ending.  Then every word of the corpus is placed by itself: Spark counts
the classes next to each word, and in each round all words move at once to the class whose
neighbours are most like theirs.  Only the class-by-class table goes through the driver.
Word counts and classes are joined to the texts' words; only the most frequent ones are sent
to all tasks.  As a neighbour, every word counts by its own class, looked up by a part of its
hash; of words that share this part, the most frequent one decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

from jobtopics.llm.tables import read_documents, stored
from jobtopics.llm.words import LOWER, find_words, slices, text_bytes

#: Fewest and most classes; in between, their number grows with the vocabulary.
CLASSES = 32
MOST_CLASSES = 128
#: Words that are a group of their own, and groups of endings for the others.
LEADERS = 512
ENDINGS = 512
#: Frequent words whose counts are sent to every task (16 bytes each).
FREQUENT = 1 << 17
#: Bits of a word's hash by which its class is looked up: one byte for each value in every task.
LOOKUP_BITS = 24
#: Every tenth document, by a checksum of its id, is held out of training.
FOLDS = 10
#: Added to each count of the base score; the smoothing of class transitions.
ADDED = 0.1
TRANSITION_PRIOR = 50.0
ROUNDS = 8
#: Times that the classes next to all words are counted, and rounds of moves for each.
COUNTS = 2
MOVES = 4

#: The hash of the token that ends each text.  No word has it but by chance.
END = np.uint64(0x51ED270B9F6AE5D3)
_GATHERED = 1 << 21
#: Contexts in a bucket of words, repeats counted.
_BUCKET = 1 << 19
#: Numbers packed for many words at once, and how many words are placed together.
_PACKED = {"hashes": "<i8", "sizes": "<i4", "contexts": "<i2", "counts": "<i8"}
_WORDS = 4096


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of lower-cased words and an end for each text; their endings; text offsets."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    words = find_words(data, offsets)
    last = data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, data[np.maximum(words.ends - 2, 0)], 0)
    endings = (last * 31 + before * 7) % (ENDINGS - 1) + 1
    at = words.first[1:]
    first = words.first + np.arange(len(words.first))
    return np.insert(words.hashes, at, END), np.insert(endings, at, 0).astype(np.int16), first


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token occurs in the texts that a task has seen."""
    def summed(parts):
        hashes, endings, counts = map(np.concatenate, zip(*parts))
        order = np.argsort(hashes, kind="stable")
        hashes = hashes[order]
        begin = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        return hashes[begin], endings[order][begin], np.add.reduceat(counts[order], begin)

    def row(part):
        return pa.RecordBatch.from_arrays([pa.array(part[0].view(np.int64)), pa.array(part[1]), pa.array(part[2])],
                                          ["hash", "ending", "n"])

    parts = []
    for batch in slices(batches):
        hashes, endings, _ = _tokens(batch.column("text"))
        parts.append(summed([(hashes, endings, np.ones(len(hashes), np.int64))]))
        if sum(len(part[0]) for part in parts) > _GATHERED:
            parts = [summed(parts)]
            if len(parts[0][0]) > _GATHERED // 2:
                yield row(parts.pop())
    if parts:
        yield row(summed(parts))


class _Groups:
    """The group of each token: its own for leading words, that of its ending for others."""

    def __init__(self, leaders: np.ndarray):
        self.order = np.argsort(leaders)
        self.leaders = leaders[self.order]

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        if not len(self.leaders):
            return endings.astype(np.int64)
        at = np.minimum(np.searchsorted(self.leaders, hashes), len(self.leaders) - 1)
        return np.where(self.leaders[at] == hashes, ENDINGS + self.order[at], endings)


def _count_neighbours(groups: _Groups):
    """How often each group follows each other one; a text begins after an end."""
    size = ENDINGS + LEADERS

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size * size, dtype=np.int64)
        for batch in slices(batches):
            hashes, endings, _ = _tokens(batch.column("text"))
            group = groups.of(hashes, endings)
            before = np.concatenate([group[-1:], group[:-1]])
            counts += np.bincount(before * size + group, minlength=len(counts))
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["pair", "n"])

    return run


def exchange_classes(counts: np.ndarray, n_classes: int = CLASSES, rounds: int = ROUNDS) -> np.ndarray:
    """Put groups into classes so that classes of neighbours tell most about each other.

    ``counts[a, b]`` says how often b follows a.  Groups are dealt to classes by frequency;
    then each one, the most frequent first, moves to the class that raises the likelihood of
    the counts most, until none moves or ``rounds`` are over.
    """
    n = len(counts)
    counts = counts.astype(np.float64)
    by_size = np.argsort(-counts.sum(0), kind="stable")
    class_of = np.empty(n, dtype=np.int64)
    class_of[by_size] = np.arange(n) % n_classes
    log = lambda x: x * np.log(np.maximum(x, 1))
    member = np.eye(n_classes)[class_of]
    for _ in range(rounds):
        moved = 0
        for group in by_size[:np.count_nonzero(counts.sum(0) + counts.sum(1))]:
            own = counts[group, group]
            after, before = counts[group] @ member, counts[:, group] @ member
            old = class_of[group]
            member[group, old] = 0
            after[old] -= own
            before[old] -= own
            if not moved and group == by_size[0]:
                pairs = member.T @ counts @ member
            else:
                pairs[old] -= after
                pairs[:, old] -= before
                pairs[old, old] -= own
            left, right = pairs.sum(1) + before, pairs.sum(0) + after
            # The change of each row and column of the pair counts if the group joins a class.
            gain = (log(pairs + after) - log(pairs)).sum(1) + (log(pairs.T + before) - log(pairs.T)).sum(1)
            corner = np.diagonal(pairs)
            gain += log(corner + after + before + own) - log(corner + after) - log(corner + before) + log(corner)
            gain -= log(left + after.sum() + own) - log(left) + log(right + before.sum() + own) - log(right)
            new = int(gain.argmax())
            moved += new != old
            class_of[group], member[group, new] = new, 1
            pairs[new] += after
            pairs[:, new] += before
            pairs[new, new] += own
        if not moved:
            break
    return class_of


class _Classes:
    """The class of each token as a neighbour: its own, or that of its ending if it is not known."""

    _UNKNOWN = 255

    def __init__(self, places: np.ndarray, classes: np.ndarray, of_endings: np.ndarray):
        self.table = np.full(1 << LOOKUP_BITS, self._UNKNOWN, dtype=np.uint8)
        self.table[places] = classes
        self.of_endings = of_endings

    @staticmethod
    def place(hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(64 - LOOKUP_BITS)

    def of(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        found = self.table[self.place(hashes)].astype(np.int64)
        unknown = np.flatnonzero(found == self._UNKNOWN)
        found[unknown] = self.of_endings[endings[unknown]]
        return found


def _count_contexts(classes: _Classes, n_classes: int, n_buckets: int):
    """How often each class stands before a word (0, 1 ...) and after it (``n_classes`` ...).

    Words are dealt to buckets by their hash; a row holds many words of a bucket, packed.
    """
    def summed(parts):
        hashes, contexts, counts = map(np.concatenate, zip(*parts))
        order = np.lexsort((contexts, hashes))
        hashes, contexts = hashes[order], contexts[order]
        new = (hashes[1:] != hashes[:-1]) | (contexts[1:] != contexts[:-1])
        begin = np.flatnonzero(np.concatenate([[True], new]))
        return hashes[begin], contexts[begin], np.add.reduceat(counts[order], begin)

    def row(part):
        # Buckets are ranges of hashes, and the words are sorted.
        bucket = (part[0] >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
        begin = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]]))
        columns = []
        for name, x in zip(("hashes", "contexts", "counts"), part):
            size = np.dtype(_PACKED[name]).itemsize
            raw, ends = x.astype(_PACKED[name]).tobytes(), np.append(begin, len(x)) * size
            columns.append(pa.array([raw[a:b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary()))
        return pa.RecordBatch.from_arrays([pa.array(bucket[begin].astype(np.int64)), *columns], ["bucket", "hashes", "contexts", "counts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in slices(batches):
            hashes, endings, _ = _tokens(batch.column("text"))
            class_ = classes.of(hashes, endings)
            words, which = np.unique(hashes, return_inverse=True)
            keys = which * (2 * n_classes)
            seen, counts = np.unique(np.concatenate([keys + np.roll(class_, 1), keys + n_classes + np.roll(class_, -1)]),
                                     return_counts=True)
            parts.append((words[seen // (2 * n_classes)], seen % (2 * n_classes), counts))
            if sum(len(part[0]) for part in parts) > _GATHERED // 2:
                parts = [summed(parts)]
                if len(parts[0][0]) > _GATHERED // 4:
                    yield row(parts.pop())
        if parts:
            yield row(summed(parts))

    return run


def _gather_contexts(bucket: pa.Table) -> pa.Table:
    """Add up the contexts of all words of a bucket; many words stay packed in one row.

    A row holds the hashes of words, how many contexts each has, and these with their counts, as
    bytes of numbers.  Rounds that read all words thus handle few rows.
    """
    hashes, contexts, counts = (np.frombuffer(b"".join(bucket.column(name).to_pylist()), _PACKED[name])
                                for name in ("hashes", "contexts", "counts"))
    order = np.argsort(hashes, kind="stable")
    word = np.empty(len(order), dtype=np.int64)
    word[order] = np.cumsum(np.diff(hashes[order], prepend=hashes[order[:1]]) != 0)
    wide = int(contexts.max()) + 1
    pairs = word * wide + contexts
    order = np.argsort(pairs)
    begin = np.flatnonzero(np.diff(pairs[order], prepend=-1))
    hashes, contexts, word = (column[order[begin]] for column in (hashes, contexts, word))
    sizes, first = np.bincount(word), np.flatnonzero(np.diff(word, prepend=-1))
    packed = zip(_PACKED.items(), (hashes[first], sizes, contexts, np.add.reduceat(counts[order], begin)))
    return pa.table({name: pa.array([x.astype(kind).tobytes()], pa.binary()) for (name, kind), x in packed})


def _place_words(table: np.ndarray):
    """The best class of each word, given how often each class has each context."""
    n_classes = len(table)
    size = table[:, :n_classes].sum(1, keepdims=True)
    fit = np.log((table + ADDED) / (size + ADDED * n_classes)).T.astype(np.float32)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
        """Words, their contexts (the word's place among them, context, count), and their classes."""
        # Most words are rare and always stand between the same two classes.
        between = np.stack([(fit[c] + fit[n_classes:]).argmax(1) for c in range(n_classes)])
        for batch in batches:
            for packed in zip(*(batch.column(name) for name in _PACKED)):
                hashes, sizes, contexts, n = (np.frombuffer(x.as_buffer(), kind) for x, kind in zip(packed, _PACKED.values()))
                contexts, first = contexts.astype(np.int64), np.cumsum(sizes) - sizes
                word = np.repeat(np.arange(len(hashes)), sizes)
                after = np.minimum(first + 1, len(contexts) - 1)
                plain = (sizes == 2) & (n[first] == n[after]) & (contexts[first] < n_classes) & (contexts[after] >= n_classes)
                class_ = np.zeros(len(hashes), dtype=np.int64)
                class_[plain] = between[contexts[first[plain]], contexts[after[plain]] - n_classes]
                others = np.flatnonzero(~plain)
                row = np.cumsum(~plain) - 1
                rest = np.flatnonzero(~plain[word])
                ends = np.cumsum(sizes[others])
                for at in range(0, len(others), _WORDS):
                    last = min(at + _WORDS, len(others))
                    own = rest[ends[at] - sizes[others[at]]:ends[last - 1]]
                    counts = np.zeros((last - at, len(fit)), dtype=np.float32)
                    counts[row[word[own]] - at, contexts[own]] = n[own]
                    class_[others[at:last]] = (counts @ fit).argmax(1)
                yield hashes, word, contexts, n, class_

    return placed


def _move_words(table: np.ndarray):
    """Move all words to their best classes; returns the contexts that each class then has."""
    placed = _place_words(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new = np.zeros(table.size)
        for _, word, context, n, class_ in placed(batches):
            new += np.bincount(class_[word] * table.shape[1] + context, n, len(new))
        seen = np.flatnonzero(new)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(new[seen].astype(np.int64))], ["pair", "n"])

    return run


def _word_classes(table: np.ndarray):
    """The count and the class of each word."""
    placed = _place_words(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, word, context, n, class_ in placed(batches):
            total = np.bincount(word, n * (context < len(table)), len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(total), pa.array(class_.astype(np.int32))],
                                             ["hash", "n", "class"])

    return run


def _summed(found: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """A table from the counts of its cells."""
    cells = found.groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(shape[0] * shape[1], dtype=np.int64)
    table[cells["pair"]] = cells["n"]
    return table.reshape(shape)


class Model(NamedTuple):
    """A fitted model: small tables for every task, and the counts and classes of all words in Spark."""

    words: DataFrame
    train_tokens: int
    n_words: int
    neighbours: _Classes
    frequent: np.ndarray
    frequent_counts: np.ndarray
    frequent_classes: np.ndarray
    #: Log probability of a class after the class before it.
    transitions: np.ndarray
    #: Log share of a class that a word has for each of its occurrences.
    known: np.ndarray
    #: Log probability of an unknown word after each class.
    unknown: np.ndarray


def fit(docs: DataFrame) -> Model:
    """Fit a model on all texts of ``docs``; null texts count as empty."""
    counts = stored(docs.select("text").mapInArrow(_count, "hash long, ending short, n long")
                    .groupBy("hash").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word_counts")
    total, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "hash").limit(FREQUENT).toPandas()
    hashes = top["hash"].to_numpy(np.int64).view(np.uint64)
    leaders = hashes[hashes != END][:LEADERS]

    size = ENDINGS + LEADERS
    neighbours = _summed(docs.select("text").mapInArrow(_count_neighbours(_Groups(leaders)), "pair long, n long"),
                         (size, size))
    n_classes = int(np.clip(round(n_words ** (1 / 3)), CLASSES, MOST_CLASSES))
    class_of = exchange_classes(neighbours, n_classes)
    member = np.eye(n_classes)[class_of]
    after = member.T @ neighbours @ member
    table = np.hstack([after.T, after])

    # The most frequent word comes last, so that it decides where words share a place.
    classes = _Classes(_Classes.place(leaders)[::-1], class_of[ENDINGS:ENDINGS + len(leaders)][::-1], class_of[:ENDINGS])
    n_buckets = -(-2 * total // _BUCKET) or 1
    for count in range(COUNTS):
        contexts = stored(docs.select("text").mapInArrow(
            _count_contexts(classes, n_classes, n_buckets), "bucket long, hashes binary, contexts binary, counts binary")
            .groupBy("bucket").applyInArrow(_gather_contexts, ", ".join(f"{name} binary" for name in _PACKED)), "word_contexts")
        for _ in range(MOVES):
            table = _summed(contexts.mapInArrow(_move_words(table), "pair long, n long"), table.shape)
        words = stored(contexts.mapInArrow(_word_classes(table), "hash long, n long, class int"), "word_classes")
        if count == COUNTS - 1:
            break
        chosen = (words.groupBy(F.shiftrightunsigned("hash", 64 - LOOKUP_BITS).alias("place"))
                  .agg(F.max_by("class", F.struct("n", "hash")).alias("class")).toArrow())
        classes = _Classes(chosen["place"].to_numpy(), chosen["class"].to_numpy(), class_of[:ENDINGS])
    top = words.orderBy(F.desc("n"), "hash").limit(FREQUENT).toPandas()
    hashes, own = top["hash"].to_numpy(np.int64).view(np.uint64), top["class"].to_numpy(np.int64)

    # The classes before each word, and the classes that words have in the end.
    placed = words.groupBy("class").agg(F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).toPandas()
    tokens = np.bincount(placed["class"], placed["n"], n_classes)
    # Words that occur once say how likely a class is to hold unknown words.
    once = np.bincount(placed["class"], placed["once"], n_classes) + ADDED
    unknown = once / (tokens + once)
    before = _summed(contexts.mapInArrow(_move_words(table), "pair long, n long"), table.shape)[:, :n_classes].T
    share = (tokens + ADDED) / (tokens + ADDED).sum()
    transitions = (before + TRANSITION_PRIOR * share) / (before.sum(1, keepdims=True) + TRANSITION_PRIOR)
    return Model(words, total, n_words, classes, hashes, top["n"].to_numpy(np.int64), own, np.log10(transitions),
                 np.log10((1 - unknown) / np.maximum(tokens, 1)), np.log10(transitions @ unknown))


def _score(model: Model, schema: StructType):
    """What frequent words give each text, and the other words in it with the classes before them."""
    order = np.argsort(model.frequent)
    frequent, n_frequent = model.frequent[order], np.log10(np.maximum(model.frequent_counts[order], 1))
    base = np.log10(model.frequent_counts[order] + ADDED)
    own = model.frequent_classes[order]
    neighbours, transitions, known = model.neighbours, model.transitions, model.known

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in slices(batches):
            hashes, endings, first = _tokens(batch.column("text"))
            n = batch.num_rows
            document = np.repeat(np.arange(n), np.diff(first))
            before = np.roll(neighbours.of(hashes, endings), 1)
            score, first_base, common = np.zeros(len(hashes)), np.zeros(len(hashes)), np.zeros(len(hashes), bool)
            if len(frequent):
                at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                common = frequent[at] == hashes
                score = np.where(common, transitions[before, own[at]] + known[own[at]] + n_frequent[at], 0)
                first_base = np.where(common, base[at], 0)

            rare = np.flatnonzero(~common)
            rare = rare[np.lexsort((before[rare], hashes[rare], document[rare]))]
            new = np.ones(len(rare), bool)
            new[1:] = np.any([part[rare][1:] != part[rare][:-1] for part in (hashes, before, document)], axis=0)
            begin = np.flatnonzero(new)
            words = pa.StructArray.from_arrays(
                [pa.array(hashes[rare][begin].view(np.int64)), pa.array(before[rare][begin].astype(np.int32)),
                 pa.array(np.diff(np.append(begin, len(rare))).astype(np.int32))], ["hash", "before", "n"])
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(document[rare][begin], np.arange(n + 1)).astype(np.int32)), words)
            yield pa.RecordBatch.from_arrays(
                [pa.array(row + np.arange(n)), batch.column("doc_id"), batch.column("held_out"),
                 pa.array(np.diff(first)), pa.array(np.bincount(document[common], minlength=n)),
                 pa.array(np.bincount(document, first_base, n)), pa.array(np.bincount(document, score, n)), lists],
                schema.names)
            row += n

    return run


def _word_score(model: Model):
    """The log probability of a word after a class; a word without a class is unknown."""
    transitions, known, unknown = model.transitions, model.known, model.unknown

    @F.arrow_udf(DoubleType())
    def score(before: pa.Array, class_: pa.Array, n: pa.Array) -> pa.Array:
        seen = np.asarray(class_.is_valid())
        before, class_, n = (np.asarray(part.fill_null(0)) for part in (before, class_, n))
        return pa.array(np.where(seen, transitions[before, class_] + known[class_] + np.log10(np.maximum(n, 1)),
                                 unknown[before]))

    return score


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """The log10 probability of each text, one row per row of ``docs``.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``.  Adds ``n_tokens``, ``n_known`` (tokens
    that occur in training), ``base_score`` (words by their smoothed counts alone) and
    ``score`` (the class model).  Each text ends with a token of its own, so a null or empty
    text has one token.
    """
    schema = StructType([StructField("row", LongType()), docs.schema["doc_id"], StructField("held_out", BooleanType()),
                         StructField("n_tokens", LongType()), StructField("n_known", LongType()),
                         StructField("base_score", DoubleType()), StructField("score", DoubleType()),
                         StructField("rare", ArrayType(StructType([
                             StructField("hash", LongType()), StructField("before", IntegerType()),
                             StructField("n", IntegerType())])))])
    texts = stored(docs.select("doc_id", "text", "held_out").mapInArrow(_score(model, schema), schema), "scored_texts")
    rare = texts.select("row", F.inline("rare")).withColumnRenamed("n", "times")
    seen = F.col("n").isNotNull()
    emitted = _word_score(model)("before", "class", "n")
    sums = (rare.join(model.words, "hash", "left").withColumn("_emitted", emitted).groupBy("row").agg(
        F.sum(F.when(seen, F.col("times")).otherwise(0)).alias("_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(ADDED))).alias("_base"),
        F.sum(F.col("times") * F.col("_emitted")).alias("_score")))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    scale = float(np.log10(model.train_tokens + ADDED * (model.n_words + 1)))
    return texts.drop("rare").join(sums, "row", "left").select(
        "doc_id", "held_out", "n_tokens", plus("n_known", "_known").alias("n_known"),
        (plus("base_score", "_base") - F.col("n_tokens") * scale).alias("base_score"),
        plus("score", "_score").alias("score"))


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all documents with a model fitted on nine tenths of them."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS
    docs = read_documents(spark, base_dir).withColumn("held_out", fold == 0)
    model = fit(docs.where("not held_out"))
    return score_texts(docs, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score", "score")

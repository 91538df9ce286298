"""Hard negatives for training embeddings: rows of another label that score close below a positive.

Scores are inner products.  One more component makes all vectors equally long, so that a higher
score is a smaller distance and a window of scores is an annulus around the anchor.

The search tree divides space among several split points at each node; a row belongs to the
nearest.  Each split point keeps the least and greatest distance to the rows of every sibling.
An anchor skips a sibling if, by the triangle inequality from any split point, none of its rows
can lie in the anchor's annulus.  Leaves that remain are searched in full, so results are exact.
The split points come from a sample of bounded size; the distances are taken over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtopics.llm.tables import stored
from jobtopics.llm.vectors import all_below, matrix, read_vectors, width

#: Components are multiplied by this and rounded down, so that scores are integers.
SCALE = 256
#: Scaled components must be smaller, so that doubles hold sums of 128 products exactly.
_LARGEST = 2.0**23
ANCHOR_STEP = 100
POSITIVES = 5
NEGATIVES = 10
#: A negative's score in hundredths of the positive's.
LEAST_SHARE, MOST_SHARE = 30, 90

#: Rows that the split points are chosen from, split points of a node, and leaves at most.
SAMPLE = 8192
FANOUT = 16
MOST_LEAVES = 1024
#: Rows of a leaf, and anchors, that one task compares.
TILE, ANCHORS = 8192, 16384
_SLACK = 1e-6
_BLOCK = 1 << 20
_WINDOWS = "array<struct<positive_id: long, positive_score: long, low: double, high: double>>"


class Split:
    """A node of the search tree: split points, and below each a node or the number of a leaf."""

    def __init__(self, points: np.ndarray, below: list[Split | int]):
        self.points, self.below = points, below
        # Distances from split point i to the rows below split point j.
        self.low = np.full((len(points), len(points)), np.inf)
        self.high = np.full((len(points), len(points)), -np.inf)

    def distances(self, rows: np.ndarray) -> np.ndarray:
        squares = (rows**2).sum(1)[:, None] + (self.points**2).sum(1) - 2 * rows @ self.points.T
        return np.sqrt(np.maximum(squares, 0))


def _spread(rows: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` different rows far from each other: each is the farthest from those before it."""
    chosen, apart = [0], ((rows - rows[0])**2).sum(1)
    while len(chosen) < n and apart.max() > 0:
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, ((rows - rows[chosen[-1]])**2).sum(1))
    return rows[chosen]


def grow(sample: np.ndarray, n_leaves: int) -> tuple[list[Split], int]:
    """Split nodes, the root first, with about ``n_leaves`` leaves over a sample of rows."""
    nodes, leaves = [], 0

    def divide(rows: np.ndarray, share: float) -> Split | int:
        nonlocal leaves
        points = _spread(rows, min(FANOUT, round(share))) if round(share) > 1 and len(rows) > 1 else rows[:1]
        if len(points) < 2 and nodes:
            leaves += 1
            return leaves - 1
        node = Split(points, [])
        nodes.append(node)
        nearest = node.distances(rows).argmin(1)
        for i in range(len(points)):
            own = rows[nearest == i]
            node.below.append(divide(own, share * len(own) / len(rows)))
        return node

    divide(sample, n_leaves)
    return nodes, leaves


def _descend(nodes: list[Split], rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Send rows down the tree: for each node its number, the rows, their distances and branches."""
    number = {id(node): i for i, node in enumerate(nodes)}
    waiting = [(nodes[0], np.arange(len(rows)))]
    while waiting:
        node, held = waiting.pop()
        apart = node.distances(rows[held])
        branch = apart.argmin(1)
        yield number[id(node)], held, apart, branch
        waiting += [(below, held[branch == i]) for i, below in enumerate(node.below) if isinstance(below, Split)]


def leaves_of(nodes: list[Split], rows: np.ndarray) -> np.ndarray:
    """The leaf that each row belongs to."""
    leaf = np.zeros(len(rows), dtype=np.int64)
    for number, held, _, branch in _descend(nodes, rows):
        leaf[held] = np.array([-1 if isinstance(x, Split) else x for x in nodes[number].below])[branch]
    return leaf


def ranges_of(nodes: list[Split], rows: np.ndarray) -> list[tuple[int, int, int, float, float]]:
    """Least and greatest distance from each split point to the rows below each of its siblings."""
    found = []
    for number, held, apart, branch in _descend(nodes, rows):
        for j in np.unique(branch):
            own = apart[branch == j]
            found += [(number, i, int(j), low, high)
                      for i, (low, high) in enumerate(zip(own.min(0).tolist(), own.max(0).tolist()))]
    return found


def reachable(nodes: list[Split], anchors: np.ndarray, near: np.ndarray, far: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchors and the leaves that may hold rows between ``near`` and ``far`` from them."""
    who, leaves = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    waiting = [(nodes[0], np.arange(len(anchors)))]
    while waiting:
        node, held = waiting.pop()
        if not len(held):
            continue
        apart = node.distances(anchors[held])
        for j, below in enumerate(node.below):
            closest = np.maximum(apart - node.high[:, j], node.low[:, j] - apart).max(1)
            farthest = (apart + node.high[:, j]).min(1)
            met = held[(closest <= far[held] + _SLACK) & (farthest >= near[held] - _SLACK)]
            if isinstance(below, Split):
                waiting.append((below, met))
            else:
                who.append(met)
                leaves.append(np.full(len(met), below))
    return np.concatenate(who), np.concatenate(leaves)


class _Tree:
    """The search tree with what tasks need to use it."""

    def __init__(self, n_dims: int, longest: float):
        self.n_dims, self.longest, self.nodes = n_dims, longest, []

    def lift(self, rows) -> np.ndarray:
        """Rows with the component that makes them as long as the longest."""
        square = np.asarray(rows["square"], dtype=np.float64)
        return np.column_stack([matrix(rows["vector"], self.n_dims), np.sqrt(np.maximum(self.longest - square, 0))])

    def ranges(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*ranges_of(self.nodes, self.lift(batch)))],
                                                 ["node", "i", "j", "low", "high"])

    def leaves(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each anchor and leaf that may hold a row in one of the anchor's windows."""
        for batch in batches:
            if not batch.num_rows:
                continue
            anchors = matrix(batch.column("vector"), self.n_dims)
            windows = batch.column("windows")
            own = np.repeat(np.arange(len(anchors)), np.asarray(windows.value_lengths()))
            low, high = (np.asarray(windows.flatten().field(name)) for name in ("low", "high"))
            total = (anchors**2).sum(1)[own] + self.longest
            near, far = (np.sqrt(np.maximum(total - 2 * score, 0)) for score in (high, low))
            who, leaf = reachable(self.nodes, np.column_stack([anchors, np.zeros(len(anchors))])[own], near, far)
            pairs = np.unique(np.stack([own[who], leaf]), axis=1)
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(pairs[0])).columns, pa.array(pairs[1].astype(np.int32))],
                                             [*batch.schema.names, "leaf"])


class _Index:
    """All rows by leaf, cut into tiles of bounded size, and the tree that leads to them."""

    def __init__(self, rows: DataFrame):
        n, longest = rows.agg(F.count("*"), F.max("square")).first()
        self.tree = tree = _Tree(width(rows, "vector"), float(longest or 0))
        sample = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector", "square").toArrow()
        tree.nodes, n_leaves = grow(tree.lift(sample) if n else np.zeros((1, 1)), min(MOST_LEAVES, -(-n // TILE)))
        measured = (rows.select("vector", "square").mapInArrow(tree.ranges, "node long, i long, j long, low double, high double")
                    .groupBy("node", "i", "j").agg(F.min("low").alias("low"), F.max("high").alias("high")))
        for row in measured.collect():
            node = tree.nodes[row.node]
            node.low[row.i, row.j], node.high[row.i, row.j] = row.low, row.high

        @F.arrow_udf("int")
        def leaf(vector: pa.Array, square: pa.Array) -> pa.Array:
            return pa.array(leaves_of(tree.nodes, tree.lift({"vector": vector, "square": square})).astype(np.int32))

        self.rows = stored(rows.withColumn("leaf", leaf("vector", "square")), "vectors_by_leaf")
        sizes = {row.leaf: row["count"] for row in self.rows.groupBy("leaf").count().collect()}
        self.tiles = [-(-sizes.get(i, 0) // TILE) for i in range(n_leaves)]

    def search(self, anchors: DataFrame, same_label: bool, n: int, own_leaf: bool = False) -> DataFrame:
        """The ``n`` rows of highest score in each window of each anchor, ties by id.

        ``anchors`` has ``vec_id``, ``label``, ``vector`` and ``windows``; with ``own_leaf``, also the
        ``leaf`` that alone is searched.  Finds rows of the anchor's label, or of others.
        """
        columns = f"vec_id long, label {anchors.schema['label'].dataType.simpleString()}, vector array<int>, windows {_WINDOWS}"
        names = ["vec_id", "label", "vector", "windows"]
        placed = (anchors.select(*names, "leaf") if own_leaf
                  else anchors.select(names).mapInArrow(self.tree.leaves, f"{columns}, leaf int"))
        parts = max(1, -(-anchors.count() // ANCHORS))
        tiles = F.get(F.lit(self.tiles or [0]), F.col("leaf"))
        asked = (placed.where(tiles > 0).withColumn("tile", F.explode(F.sequence(F.lit(0), (tiles - 1).cast("int"))))
                 .withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts))))
        held = (self.rows.withColumn("tile", F.pmod(F.xxhash64("vec_id"), tiles).cast("int"))
                .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))
        # Both sides stem from one table; new names keep their columns apart.
        held = held.select(F.col("leaf").alias("_leaf"), F.col("tile").alias("_tile"), F.col("part").alias("_part"),
                           F.col("vec_id").alias("row_id"), F.col("label").alias("row_label"), F.col("vector").alias("row"))
        found = asked.groupBy("leaf", "tile", "part").cogroup(held.groupBy("_leaf", "_tile", "_part")).applyInArrow(
            _best_of_tile(self.tree.n_dims, same_label, n),
            "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
        best = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)


def _best_of_tile(n_dims: int, same_label: bool, n: int):
    """Compare anchors with the rows of a tile: the best ``n`` in each window."""
    names = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        none = pa.table({name: pa.array([], pa.int64()) for name in names})
        if not anchors.num_rows or not rows.num_rows:
            return none
        ids, points = rows.column("row_id").to_numpy(), matrix(rows.column("row"), n_dims)
        labels = pa.concat_arrays([column.combine_chunks() for column in (anchors.column("label"), rows.column("row_label"))])
        codes = np.asarray(labels.dictionary_encode().indices)
        own_label, label = codes[:anchors.num_rows], codes[anchors.num_rows:]
        windows = anchors.column("windows").combine_chunks()
        lengths = np.asarray(windows.value_lengths())
        windows = windows.flatten()
        low, high = (np.asarray(windows.field(name)) for name in ("low", "high"))
        anchor, begins = anchors.column("vec_id").to_numpy(), np.concatenate([[0], np.cumsum(lengths)])
        step, found = max(1, _BLOCK // len(ids) // max(1, int(lengths.max()))), [none]
        for at in range(0, anchors.num_rows, step):
            block = slice(at, at + step)
            scores = matrix(anchors.column("vector").slice(at, step), n_dims) @ points.T
            allowed = (own_label[block, None] == label) == same_label
            allowed &= anchor[block, None] != ids
            asked = np.arange(begins[at], begins[min(at + step, anchors.num_rows)])
            own = np.repeat(np.arange(len(scores)), lengths[block])
            scores = np.where(allowed, scores, -np.inf)[own]
            scores[(scores < low[asked, None]) | (scores > high[asked, None])] = -np.inf
            least = np.partition(scores, -n, axis=1)[:, -n] if len(ids) > n else np.full(len(scores), -np.inf)
            window, row = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
            order = np.lexsort((ids[row], -scores[window, row], window))
            window, row = window[order], row[order]
            rank = np.arange(len(window)) - np.searchsorted(window, window)
            window, row = window[rank < n], row[rank < n]
            chosen = windows.take(pa.array(asked[window]))
            found.append(pa.table([pa.array(anchor[block][own[window]]), chosen.field("positive_id"), chosen.field("positive_score"),
                                   pa.array(ids[row]), pa.array(scores[window, row].astype(np.int64))], names))
        return pa.concat_tables(found)

    return run


def _window(low: Column, high: Column, positive: Column | None = None, score: Column | None = None) -> Column:
    """A window of scores, both ends included, and the positive that it belongs to."""
    none = F.lit(None)
    return F.struct((positive if positive is not None else none).cast("long").alias("positive_id"),
                    (score if score is not None else none).cast("long").alias("positive_score"),
                    low.cast("double").alias("low"), high.cast("double").alias("high"))


def hard_negatives(vectors: DataFrame, anchor_step: int = ANCHOR_STEP, positives: int = POSITIVES,
                   negatives: int = NEGATIVES) -> DataFrame:
    """Positives and hard negatives for every anchor, a row whose id ``anchor_step`` divides.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  An anchor's positives are the rows of
    its label with the highest scores; the negatives of each are the rows of other labels that score
    highest within 30 to 90 % of the positive's score.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``.  Rows without an id or label take no part, nor do vectors that are null or have a
    null or non-finite component, or one of 32,768 or more in size.  A vector shorter than others
    counts as ending in zeros.  Of rows that share an id, the first by label and vector takes part.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_below(F.col("embedding"), _LARGEST / SCALE)
    rows = (vectors.where(usable).groupBy("vec_id").agg(F.min(F.struct("label", scaled.alias("vector"))).alias("row"))
            .select(F.col("vec_id").cast("long").alias("vec_id"), "row.label", "row.vector"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    index = _Index(stored(rows.withColumn("square", square), "scaled_vectors"))

    anchors = index.rows.where(F.col("vec_id") % anchor_step == 0)
    everything = F.array(_window(F.lit(float("-inf")), F.lit(float("inf"))))
    # The anchor's own leaf bounds the score of its last positive; then other leaves are searched.
    first = index.search(anchors.withColumn("windows", everything), True, positives, own_leaf=True)
    bound = first.where(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("bound"))
    bounded = anchors.join(bound, "vec_id", "left").withColumn(
        "windows", F.array(_window(F.coalesce("bound", F.lit(float("-inf"))), F.lit(float("inf")))))
    found = index.search(stored(bounded, "bounded_anchors"), True, positives)

    score = F.col("score")
    wanted = _window(score * LEAST_SHARE / 100, score * MOST_SHARE / 100, F.col("vec_id"), score)
    windows = found.groupBy("anchor_id").agg(F.collect_list(wanted).alias("windows"))
    asked = stored(anchors.join(windows.withColumnRenamed("anchor_id", "vec_id"), "vec_id"), "score_windows")
    return index.search(asked, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives from labelled embeddings; every seventh row is given the next of ten labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_vectors(spark, base_dir).withColumn("label", label))

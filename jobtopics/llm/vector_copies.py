"""Groups of nearly equal vectors, found exactly by traversing pairs of cover trees.

A cover tree is a nest of balls: the points of a node are covered by smaller balls
around some of them, with radii that halve from level to level.  Two nodes are compared
at once.  If their balls are too far apart, no pair of their points is a link; if they
are close enough, every pair is one, and they are only counted.  Otherwise their
children meet.

Vectors are grouped by label and cut into tiles of bounded size along the first levels
of a tree over a sample.  Each tile gets its own tree, and only tiles whose balls come close
enough meet.  Equal vectors stand in the trees once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtopics.llm.components import connected_components
from jobtopics.llm.near_copies import _forest
from jobtopics.llm.tables import stored
from jobtopics.llm.vectors import all_below, matrix, read_vectors, width

LEAST_COSINE = 0.98
#: Different vectors in a tile, on average.
TILE = 8192
#: Vectors that the shared first levels are built on, and the most cells they make.
SAMPLE = 4096
CELLS = 512
#: Nodes with so few points, or so small a ball, are not divided further.
_LEAF, _POINT = 8, 1e-6
#: Added to distances where a bound must hold in spite of rounding.
_SLACK = 1e-6
_BLOCK = 1 << 20


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to length 1; none may be zero."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distance(cosine: np.ndarray) -> np.ndarray:
    """The distance of two points of the unit sphere."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def net(points: np.ndarray, radius: float) -> list[np.ndarray]:
    """Cover points by balls: each list holds a center and the points given to it.

    The first point that no ball holds becomes the next center, so centers are more than
    ``radius`` apart, and the first point is always one.
    """
    least, free, balls = 1 - radius**2 / 2, np.ones(len(points), bool), []
    rows = max(1, min(256, _BLOCK // len(points)))
    for at in range(0, len(points), rows):
        if not free[at:at + rows].any():
            continue
        near = points[at:at + rows] @ points.T >= least
        for i in range(len(near)):
            if free[at + i]:
                near[i, at + i] = True
                ball = np.flatnonzero(near[i] & free)
                free[ball] = False
                balls.append(ball)
    return balls


class Tree(NamedTuple):
    """A cover tree.  Node i holds ``points[first[i]:last[i]]``, its center first.

    Its children are the nodes from ``child[i]`` on, ``children[i]`` of them.
    """

    points: np.ndarray
    first: np.ndarray
    last: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def cover_tree(points: np.ndarray) -> tuple[Tree, np.ndarray]:
    """The cover tree of points on the unit sphere, and the order in which it holds them."""
    order = np.arange(len(points))
    first, last, level = [0], [len(points)], [2.0]
    radius, child, children = [], [], []
    for i, begin in enumerate(first):
        held = order[begin:last[i]]
        radius.append(float(_distance(points[held] @ points[held[0]]).max()) if len(held) > 1 else 0.0)
        child.append(len(first))
        children.append(0)
        if len(held) <= _LEAF or radius[i] <= _POINT:
            continue
        # Levels that would not divide the node are passed over.
        smaller = level[i] / 2
        while smaller >= radius[i]:
            smaller /= 2
        balls = net(points[held], smaller)
        order[begin:last[i]] = held[np.concatenate(balls)]
        ends = begin + np.cumsum([len(ball) for ball in balls])
        first += [begin, *ends[:-1].tolist()]
        last += ends.tolist()
        level += [smaller] * len(balls)
        children[i] = len(balls)
    return Tree(points[order], *map(np.array, (first, last, radius, child, children))), order


def _pairs(first_a: np.ndarray, n_a: np.ndarray, first_b: np.ndarray, n_b: np.ndarray) -> Iterator[tuple]:
    """All pairs of a member of range i of one side and one of range i of the other, in blocks."""
    ends = np.cumsum(n_a * n_b)
    at = 0
    while at < len(ends):
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + _BLOCK // 8, side="right")))
        n = (n_a * n_b)[at:stop]
        which = np.repeat(np.arange(at, stop), n)
        i, j = np.divmod(np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n), n_b[which])
        yield first_a[which] + i, first_b[which] + j
        at = stop


class _Meeting:
    """Links between the points of two trees: how many each point has, and who belongs together."""

    def __init__(self, a: Tree, b: Tree, weight_a: np.ndarray, weight_b: np.ndarray, least_cosine: float):
        self.trees, self.least = (a, b), least_cosine
        self.reach = float(_distance(np.float64(least_cosine)))
        self.sums = [np.concatenate([[0], np.cumsum(weight)]) for weight in (weight_a, weight_b)]
        #: Changes of the link count from one point to the next, for either side.
        self.steps = [np.zeros(len(tree.points) + 1, np.int64) for tree in (a, b)]
        self.joined = [np.zeros(len(tree.first), bool) for tree in (a, b)]
        self.links_a, self.links_b, self.pending = [], [], 0

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        """Note that points belong together; those of the second tree count on after the first's."""
        self.links_a.append(a)
        self.links_b.append(b)
        self.pending += len(a)
        if self.pending > _BLOCK:
            self.links()

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Links that join the points that belong together, fewer than there are points."""
        none = [np.zeros(0, np.int64)]
        a, b = _forest(np.concatenate(none + self.links_a), np.concatenate(none + self.links_b),
                       sum(len(tree.points) for tree in self.trees))
        self.links_a, self.links_b, self.pending = [a], [b], 0
        return a, b

    def _all_linked(self, a: np.ndarray, b: np.ndarray) -> None:
        """Count the links of nodes whose points are all linked to each other."""
        shift = len(self.trees[0].points)
        nodes = (a, b)
        for side in (0, 1):
            tree, other = self.trees[side], self.trees[1 - side]
            met = self.sums[1 - side][other.last[nodes[1 - side]]] - self.sums[1 - side][other.first[nodes[1 - side]]]
            np.add.at(self.steps[side], tree.first[nodes[side]], met)
            np.add.at(self.steps[side], tree.last[nodes[side]], -met)
            for node in np.unique(nodes[side][~self.joined[side][nodes[side]]]):
                held = np.arange(tree.first[node], tree.last[node]) + shift * side
                self._join(held, np.full(len(held), held[0]))
                self.joined[side][node] = True
        self._join(self.trees[0].first[a], self.trees[1].first[b] + shift)

    def _compare(self, a: np.ndarray, b: np.ndarray) -> None:
        """Compare the points of nodes that have no children."""
        left, right = self.trees
        for i, j in _pairs(left.first[a], left.last[a] - left.first[a], right.first[b], right.last[b] - right.first[b]):
            linked = np.einsum("ij,ij->i", left.points[i], right.points[j]) >= self.least
            i, j = i[linked], j[linked]
            for side, own, other in ((0, i, j), (1, j, i)):
                met = np.diff(self.sums[1 - side])[other]
                np.add.at(self.steps[side], own, met)
                np.add.at(self.steps[side], own + 1, -met)
            self._join(i, j + len(left.points))

    def _meet(self, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """The children of each pair of nodes that come close enough, with their distances."""
        left, right = self.trees
        sides = []
        for tree, node in ((left, a), (right, b)):
            inner = tree.children[node] > 0
            sides += [np.where(inner, tree.child[node], node), np.where(inner, tree.children[node], 1)]
        first_a, n_a, first_b, n_b = sides
        large = n_a * n_b > 4096
        for x, n, y, m in zip(first_a[large], n_a[large], first_b[large], n_b[large]):
            others = right.points[right.first[y:y + m]]
            rows = max(1, _BLOCK // m)
            for at in range(x, x + n, rows):
                own = np.arange(at, min(at + rows, x + n))
                apart = _distance(left.points[left.first[own]] @ others.T)
                near = apart <= self.reach + _SLACK + left.radius[own][:, None] + right.radius[y:y + m]
                i, j = np.nonzero(near)
                yield own[i], y + j, apart[i, j]
        for i, j in _pairs(first_a[~large], n_a[~large], first_b[~large], n_b[~large]):
            apart = _distance(np.einsum("ij,ij->i", left.points[left.first[i]], right.points[right.first[j]]))
            near = apart <= self.reach + _SLACK + left.radius[i] + right.radius[j]
            yield i[near], j[near], apart[near]

    def run(self) -> None:
        """Compare the trees from their roots down."""
        left, right = self.trees
        waiting = [(np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            for a, b, apart in self._meet(*waiting.pop()):
                whole = apart + left.radius[a] + right.radius[b] <= self.reach - _SLACK
                self._all_linked(a[whole], b[whole])
                ends = ~whole & (left.children[a] == 0) & (right.children[b] == 0)
                self._compare(a[ends], b[ends])
                rest = ~whole & ~ends
                if rest.any():
                    waiting.append((a[rest], b[rest]))


def linked_points(a: Tree, b: Tree, weight_a: np.ndarray, weight_b: np.ndarray,
                  least_cosine: float = LEAST_COSINE) -> tuple[list[np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """The summed weight of the points linked with each point of either tree, and joining links."""
    meeting = _Meeting(a, b, weight_a, weight_b, least_cosine)
    meeting.run()
    return [np.cumsum(steps[:-1]) for steps in meeting.steps], meeting.links()


_TREE = "points binary, nodes binary, radius binary, ids binary, weight binary"


def _grow(n_dims: int):
    """The cover tree of a tile as one row."""
    def run(tile: pa.Table) -> pa.Table:
        tree, order = cover_tree(unit(matrix(tile.column("vector"), n_dims)))
        nodes = np.stack([tree.first, tree.last, tree.child, tree.children])
        ids, weight = (tile.column(name).to_numpy()[order] for name in ("node", "n"))
        return pa.table({"label": tile.column("label")[:1], "center": pa.array([tree.points[0].tolist()]),
                         "reach": pa.array([tree.radius[0]])}
                        | {name: pa.array([x.tobytes()], pa.binary()) for name, x in (
                            ("points", tree.points), ("nodes", nodes), ("radius", tree.radius), ("ids", ids),
                            ("weight", weight))})

    return run


def _read_tree(row: dict) -> tuple[Tree, np.ndarray, np.ndarray]:
    ids, weight = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["weight"], np.int64)
    first, last, child, children = np.frombuffer(row["nodes"], np.int64).reshape(4, -1)
    points = np.frombuffer(row["points"], np.float64).reshape(len(ids), -1)
    return Tree(points, first, last, np.frombuffer(row["radius"], np.float64), child, children), ids, weight


def _compare_tiles(least_cosine: float):
    """Links of two tiles, or within one: counts for each vector, and links that join groups."""
    def run(tiles: pa.Table) -> pa.Table:
        trees = [_read_tree(row) for row in tiles.to_pylist()]
        (a, ids_a, weight_a), (b, ids_b, weight_b) = trees[0], trees[-1]
        counts, (x, y) = linked_points(a, b, weight_a, weight_b, least_cosine)
        ids = np.concatenate([ids_a, ids_b])
        # Within one tile each vector also meets itself.
        counts = np.concatenate(counts) if len(trees) == 2 else counts[0] - weight_a
        some, other = np.flatnonzero(counts), ids[x] != ids[y]
        return pa.table({"node": np.concatenate([ids[some], ids[x][other]]),
                         "n": np.concatenate([counts[some], np.zeros(other.sum(), np.int64)]),
                         "other": pa.array(np.concatenate([ids[some], ids[y][other]]))})

    return run


def _cells(distinct: DataFrame, n_dims: int, n_cells: int) -> np.ndarray:
    """Centers of the finest level of a cover tree with at most ``n_cells`` balls, over a sample."""
    sample = distinct.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).toArrow()
    points = unit(matrix(sample.column("vector"), n_dims))
    centers, radius = points[:1], 1.0
    while n_cells > 1:
        balls = net(points, radius)
        if len(balls) > n_cells:
            break
        centers, radius = points[[ball[0] for ball in balls]], radius / 2
        if radius < _POINT:
            break
    return centers


def _links(distinct: DataFrame, n_dims: int, least_cosine: float, tile: int) -> DataFrame:
    """Link counts (``node``, ``n``) of different vectors, and links (``node``, ``other``)."""
    n_cells = min(CELLS, distinct.count() // tile)
    centers = _cells(distinct, n_dims, n_cells) if n_cells > 1 else None

    @F.arrow_udf("int")
    def cell(vector: pa.Array) -> pa.Array:
        return pa.array((unit(matrix(vector, n_dims)) @ centers.T).argmax(1).astype(np.int32))

    placed = distinct.withColumn("cell", F.lit(0) if centers is None else cell("vector"))
    sizes = placed.groupBy("label", "cell").agg(F.ceil(F.count("*") / tile).alias("parts"))
    trees = (placed.join(sizes, ["label", "cell"])
             .withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts")))
             .groupBy("label", "cell", "part")
             .applyInArrow(_grow(n_dims), f"label {distinct.schema['label'].dataType.simpleString()}, "
                                          f"center array<double>, reach double, {_TREE}"))
    trees = stored(trees.withColumn("tile", F.monotonically_increasing_id()), "cover_trees")

    one, two = (trees.select("label", F.col("tile").alias(name), F.col("center").alias(f"{name}_center"),
                             F.col("reach").alias(f"{name}_reach")) for name in ("x", "y"))
    apart = F.sqrt(F.aggregate(F.zip_with("x_center", "y_center", lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                               lambda total, x: total + x))
    limit = float(_distance(np.float64(least_cosine))) + _SLACK
    near = (one.join(two, "label").where("x < y").where(apart <= F.col("x_reach") + F.col("y_reach") + limit)
            .select("x", "y"))
    pairs = near.union(trees.select(F.col("tile").alias("x"), F.col("tile").alias("y")))
    sides = pairs.select("x", "y", F.explode(F.array_distinct(F.array("x", "y"))).alias("tile"))
    return (sides.join(trees.select("tile", *[part.split()[0] for part in _TREE.split(", ")]), "tile")
            .groupBy("x", "y").applyInArrow(_compare_tiles(least_cosine), "node long, n long, other long"))


def vector_groups(vectors: DataFrame, least_cosine: float = LEAST_COSINE, tile: int = TILE) -> DataFrame:
    """Each vector with its number of links and the smallest id in its group.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  Two rows are linked if their labels
    are equal and the cosine of their vectors, in double precision, is ``least_cosine`` or more.
    Returns ``vec_id``, ``n_links`` and ``component_id``, one row per row.  Rows without an id or
    label, and vectors that are null, zero or hold a null or non-finite component, link with
    nothing; their group is their own id.  A vector shorter than others counts as ending in
    zeros.  Different rows that share an id share their links and group.
    """
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & all_below(F.col("embedding"))
              & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector"))
    distinct = stored(rows.where("vector is not null").groupBy("label", "vector")
                      .agg(F.min("vec_id").alias("node"), F.count("*").alias("n")), "distinct_vectors")
    found = stored(_links(distinct, width(distinct, "vector"), least_cosine, tile), "vector_links")
    groups = connected_components(found.where("node <> other").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("node").agg(F.sum("n").alias("links"))
    named = (distinct.join(counts, "node", "left").join(groups, "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def one_of_each(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """The vectors that stay when one of each group is kept, by id; rows without an id all stay."""
    kept = vector_groups(vectors, least_cosine).where("vec_id = component_id").select("vec_id").distinct()
    return vectors.join(kept, "vec_id", "left_semi").select(vectors.columns).union(vectors.where("vec_id is null"))


def vector_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near copies among all embeddings, and which vector of each group is kept."""
    return vector_groups(read_vectors(spark, base_dir)).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))

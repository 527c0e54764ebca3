"""Hard negatives: for pairs of like vectors, the vectors of other labels that come close, but not too close.

All vectors are dealt into blocks, and each block grows a tree. A node has some split
points, and every vector below it goes to the nearest one. For each split point, the node
knows the range of its distances to the vectors of every branch. A search has a window of
scores, which is an annulus around the anchor: neither too near nor too far. Branches
whose ranges cannot meet that annulus are skipped; leaves are compared exactly. So no
result is lost, however little the trees can skip.

Anchors visit every block. Both sides come in portions of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from tablescope.llm.integers import matrix, whole_components
from tablescope.llm.workspace import saved, ship

ship(__name__)

#: Vectors of a tree, anchors that search it at once, vectors of a leaf, and split points of a node.
BLOCK = 8192
PORTION = 4096
LEAF = 512
WAYS = 12
#: Distances must differ by this share to count as apart, which is far above their rounding errors.
MARGIN = 1e-9
_NONE = np.iinfo(np.int64).min
_FOUND = "anchor long, positive long, positive_score long, id long, score long"


class Node(NamedTuple):
    """Split points, the nearest and farthest vector of each branch (column) to each of them (row), and the branches."""

    points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    branches: list


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt((a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T)


def grow(vectors: np.ndarray, members: np.ndarray) -> Node | np.ndarray:
    """A tree over some rows of ``vectors``; a leaf is the array of its rows."""
    if len(members) <= LEAF:
        return members
    # Split points lie far from each other: each is the candidate farthest from those before it.
    candidates = vectors[members[:: max(1, len(members) // (4 * WAYS))]]
    chosen, gap = [0], _distances(candidates, candidates[:1])[:, 0]
    while len(chosen) < WAYS and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, _distances(candidates, candidates[chosen[-1:]])[:, 0])
    away = _distances(vectors[members], candidates[chosen])
    home = away.argmin(axis=1)
    size = np.bincount(home, minlength=len(chosen))
    if size.max() > 0.9 * len(members):  # mostly copies, which no split can part
        return members
    chosen, size = np.array(chosen)[size > 0], size[size > 0]
    parts = np.split(np.argsort(home, kind="stable"), np.cumsum(size)[:-1])
    away, squares = away[:, np.unique(home)], (vectors[members] ** 2).sum(axis=1)
    return Node(
        candidates[chosen],
        np.stack([away[part].min(axis=0) for part in parts], axis=1),
        np.stack([away[part].max(axis=0) for part in parts], axis=1),
        np.array([squares[part].min() for part in parts]),
        np.array([squares[part].max() for part in parts]),
        [grow(vectors, np.sort(members[part])) for part in parts],
    )


class Search:
    """The best ``count`` vectors for each of many windows, gathered over a tree.

    ``allowed(searches, rows)`` tells which vectors may be found. ``best`` holds scores and rows as one number, the
    higher the better: of equal scores the earlier row.
    """

    def __init__(self, vectors: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, count: int, allowed: Callable):
        self.vectors, self.anchors, self.low, self.high, self.allowed = vectors, anchors, low, high, allowed
        self.squares = (anchors**2).sum(axis=1)
        self.best = np.full((len(anchors), count), _NONE)

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(search, row, score) of everything found."""
        search, place = np.nonzero(self.best != _NONE)
        score, row = np.divmod(self.best[search, place], len(self.vectors))
        return search, len(self.vectors) - 1 - row, score

    def visit(self, tree: Node | np.ndarray, searches: np.ndarray) -> None:
        """Search a tree: first the branch where each anchor itself belongs, then those that can still add something."""
        if not isinstance(tree, Node):
            return self._compare(tree, searches)
        away = _distances(self.anchors[searches], tree.points)
        home = away.argmin(axis=1)
        for own in (True, False):
            for j, branch in enumerate(tree.branches):
                these = np.flatnonzero((home == j) == own)
                these = these[self._meets(tree, j, searches[these], away[these])]
                if len(these):
                    self.visit(branch, searches[these])

    def _meets(self, tree: Node, j: int, searches: np.ndarray, away: np.ndarray) -> np.ndarray:
        """Whether a branch can hold vectors within the annulus of each search."""
        floor = np.maximum(self.low[searches], self.best[searches].min(axis=1) // len(self.vectors))
        outer = self.squares[searches] + tree.longest[j] - 2.0 * floor
        inner = self.squares[searches] + tree.shortest[j] - 2.0 * self.high[searches]
        slack = MARGIN * (1 + away.max(axis=1))
        nearest = np.maximum(tree.nearest[:, j] - away, away - tree.farthest[:, j]).max(axis=1) - slack
        farthest = (away + tree.farthest[:, j]).min(axis=1) + slack
        return (outer >= 0) & (nearest <= np.sqrt(np.maximum(outer, 0))) & (farthest >= np.sqrt(np.maximum(inner, 0)))

    def _compare(self, rows: np.ndarray, searches: np.ndarray) -> None:
        count, total = self.best.shape[1], len(self.vectors)
        for start in range(0, len(rows), LEAF):
            some = rows[start : start + LEAF]
            scores = (self.anchors[searches] @ self.vectors[some].T).astype(np.int64)
            fits = (scores >= self.low[searches, None]) & (scores <= self.high[searches, None]) & self.allowed(searches, some)
            ranked = np.where(fits, scores * total + (total - 1 - some), _NONE)
            self.best[searches] = np.partition(np.c_[self.best[searches], ranked], -count, axis=1)[:, -count:]


def _searched(count: int, alike: bool):
    def run(rows: pa.Table, windows: pa.Table) -> pa.Table:
        columns = ["anchor", "positive", "positive_score"]
        if not len(rows) or not len(windows):
            empty = pa.array([], pa.int64())
            return pa.table([empty] * 5, names=[*columns, "id", "score"])
        rows = rows.sort_by("id")
        ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
        anchors, wanted = windows.column("anchor").to_numpy(), windows.column("label").to_numpy()

        def allowed(searches: np.ndarray, some: np.ndarray) -> np.ndarray:
            same = wanted[searches, None] == labels[some]
            return (same if alike else ~same) & (anchors[searches, None] != ids[some])

        vectors = matrix(rows.column("v"))
        low, high = windows.column("low").to_numpy(), windows.column("high").to_numpy()
        search = Search(vectors, matrix(windows.column("v")), low, high, count, allowed)
        search.visit(grow(vectors, np.arange(len(ids))), np.arange(len(anchors)))
        searches, row, score = search.found()
        found = windows.select(columns).take(pa.array(searches))
        return found.append_column("id", pa.array(ids[row])).append_column("score", pa.array(score))

    return run


def _best(points: DataFrame, windows: DataFrame, count: int, alike: bool) -> DataFrame:
    """For each window (anchor, positive, positive_score, label, v, low, high), the ``count`` best vectors within it."""
    blocks, portions = max(1, -(-points.count() // BLOCK)), max(1, -(-windows.count() // PORTION))

    def dealt(rows: DataFrame, own: str, key: Column, parts: int, other: str, others: int) -> DataFrame:
        everywhere = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        # Both sides come from one table; columns under new names keep them apart.
        columns = [F.col(c).alias(c) for c in rows.columns]
        return rows.select(*columns, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias(own), F.size("v").alias("size"), everywhere)

    keys = ["size", "block", "portion"]
    left = dealt(points, "block", F.col("id"), blocks, "portion", portions).groupBy(*keys)
    right = dealt(windows, "portion", F.struct("anchor", "positive"), portions, "block", blocks).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_searched(count, alike), _FOUND)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """The best negatives of every anchor for each of its positives.

    The score of two vectors is their inner product after each component x became floor(``scale`` * x). Higher scores
    come first, and of equal ones the smaller id. ``anchor`` says which rows are anchors. An anchor's positives are
    the first ``positives`` other rows of its label. Its negatives for a positive are the first ``negatives`` rows of
    other labels with a score within ``window``, in percent of the positive's score.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null id, label or vector take no part, nor do vectors that are empty, hold null or non-finite
    components, or have components too large for exact products. Of rows with one id, the one with the smallest label
    and vector counts. Vectors of different sizes never meet. Anchors without positives, and positives without
    negatives, give no rows. Labels are whole numbers. Other columns don't matter.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.struct(F.col(label_col).cast("long").alias("label"), whole_components(vector_col, scale).alias("v")).alias("row"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor"),
    ).filter("id is not null and row.label is not null and size(row.v) > 0")
    single = rows.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
    points = saved(single.select("id", "row.label", "row.v", "is_anchor"), "labelled-vectors")
    anchors = points.filter("is_anchor").select(F.col("id").alias("anchor"), "label", "v")
    points = points.drop("is_anchor")

    no_score, widest = F.lit(0).cast("long").alias("positive_score"), F.lit(2**60)
    any_score = anchors.select("anchor", F.col("anchor").alias("positive"), no_score, "label", "v", (-widest).alias("low"), widest.alias("high"))
    pairs = _best(points, any_score, positives, alike=True)
    pairs = saved(pairs.select("anchor", F.col("id").alias("positive"), F.col("score").alias("positive_score")), "positives")

    # The least and greatest whole score within the window; remainders are taken from below, as scores can be negative.
    least, most = (F.col("positive_score") * F.lit(share) for share in window)
    low, high = ((least + F.pmod(-least, F.lit(100))) / 100).cast("long"), ((most - F.pmod(most, F.lit(100))) / 100).cast("long")
    windows = pairs.join(anchors, "anchor").select("anchor", "positive", "positive_score", "label", "v", low.alias("low"), high.alias("high"))
    return _best(points, windows.filter("low <= high"), negatives, alike=False).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )

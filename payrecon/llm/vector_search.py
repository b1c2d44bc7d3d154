"""Nearest neighbours by inner product with one vantage-point tree per shard.

A further coordinate, which brings all vectors of a shard to the same length, makes the order
by inner product the order by distance, so the triangle inequality can rule out branches.
``relax`` multiplies its lower bounds: at 1 the search is exact, above it skips more.

Vectors that are null, zero, or hold a null or non-finite component take no part, nor do those
whose length differs from the commonest one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8_192
QUERY_BLOCK_ROWS = 16_384
LEAF_ROWS = 256
DEFAULT_RELAX = 2.0


@dataclass
class Node:
    """Rows ``start`` to ``end`` of the tree's order; an inner node's two halves lie around its vantage point."""

    start: int
    end: int
    vantage: np.ndarray | None = None
    near_most: float = 0.0
    far_least: float = 0.0
    near: Node | None = None
    far: Node | None = None


class VantagePointTree:
    """Distinct vectors, each with its smallest ``keep`` ids, for searches of fewer than ``keep`` neighbours."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, keep: int):
        order = np.argsort(ids, kind="stable")
        self.vectors, group = np.unique(vectors[order], axis=0, return_inverse=True)
        by_vector = np.argsort(group.ravel(), kind="stable")
        counts = np.bincount(group.ravel())
        self.ids = [part[:keep] for part in np.split(ids[order][by_vector], np.cumsum(counts)[:-1])]
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.square = squares.max()
        lifted = np.sqrt(np.maximum(self.square - squares, 0))
        self.points = np.column_stack([self.vectors, lifted])
        self.order = np.arange(len(self.points))
        self.root = self._grow(0, len(self.points))
        self.sorted = np.ascontiguousarray(self.vectors[self.order])

    def _grow(self, start: int, end: int) -> Node:
        if end - start <= LEAF_ROWS:
            return Node(start, end)
        rows = self.order[start:end]
        centre = self.points[rows].mean(axis=0)
        vantage = self.points[rows[np.argmax(((self.points[rows] - centre) ** 2).sum(axis=1))]]
        distance = np.sqrt(((self.points[rows] - vantage) ** 2).sum(axis=1))
        by_distance, half = np.argsort(distance, kind="stable"), (end - start) // 2
        self.order[start:end] = rows[by_distance]
        near_most, far_least = distance[by_distance[half - 1]], distance[by_distance[half]]
        middle = start + half
        return Node(start, end, vantage, near_most, far_least, self._grow(start, middle), self._grow(middle, end))

    def search(self, queries: np.ndarray, k: int, relax: float) -> tuple[np.ndarray, np.ndarray]:
        """Inner products and positions of the ``k`` best distinct vectors found for each query."""
        k = min(k, len(self.order))
        best, found = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        lengths = np.einsum("ij,ij->i", queries, queries)

        def reach(rows: np.ndarray) -> np.ndarray:
            worst = np.maximum(lengths[rows] + self.square - 2 * best[rows].min(axis=1), 0)
            return np.sqrt(worst) * (1 + 1e-9) + 1e-9

        def visit(node: Node, rows: np.ndarray) -> None:
            if not len(rows):
                return
            if node.vantage is None:
                scores = np.hstack([best[rows], queries[rows] @ self.sorted[node.start : node.end].T])
                places = np.hstack([found[rows], np.broadcast_to(self.order[node.start : node.end], (len(rows), node.end - node.start))])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                best[rows], found[rows] = np.take_along_axis(scores, top, 1), np.take_along_axis(places, top, 1)
                return
            gap = lengths[rows] + self.square - 2 * (queries[rows] @ node.vantage[:-1])
            distance = np.sqrt(np.maximum(gap, 0))
            inside = distance <= (node.near_most + node.far_least) / 2
            for side in (True, False):  # first the half that a query lies in, then the other if it may hold more
                for home in (True, False):
                    here = rows[inside == side]
                    d = distance[inside == side]
                    child = node.near if side == home else node.far
                    least = d - node.near_most if child is node.near else node.far_least - d
                    visit(child, here[relax * np.maximum(least, 0) <= reach(here)])

        visit(self.root, np.arange(len(queries)))
        return best, found


def _with_ties(tree: VantagePointTree, query: np.ndarray, scores: np.ndarray, places: np.ndarray) -> np.ndarray:
    """``places``, or, if the two last of them tie, those of all vectors that are as near: the search keeps any of these."""
    if len(places) == len(tree.order):
        return places
    last, before = np.sort(scores)[:2]
    rounding = 1e-12 * np.sqrt(tree.square * (query @ query))
    return places if before - last > rounding else np.flatnonzero(tree.vectors @ query >= last - rounding)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int, relax: float = DEFAULT_RELAX, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank, vec_id, score.

    Both tables have ``vec_id`` and ``embedding``.  A query never finds rows with its own id.
    Equal scores go to the smaller id.  The queries meet the shards in blocks, so each task
    holds one shard and one block, whatever the tables' sizes.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("v", lambda x: x != 0)
    both = [t.select("vec_id", values.alias("v")).where(F.col("v").isNotNull()).where(usable) for t in (vectors, queries)]
    n, width = both[0].agg(F.count("*"), F.mode(F.size("v"))).first()
    n_queries = both[1].count()
    shards, blocks = max(1, -(-n // shard_rows)), max(1, -(-n_queries // QUERY_BLOCK_ROWS))
    rows, asked = (t.where(F.size("v") == F.lit(width)) for t in both)
    dealt = lambda count: F.pmod(F.xxhash64("vec_id", "v"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows = rows.withColumn("shard", dealt(shards)).withColumn("block", every(blocks))
    asked = asked.withColumn("block", dealt(blocks)).withColumn("shard", every(shards))

    def search(shard: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(block):
            tree = VantagePointTree(shard["vec_id"].to_numpy(), np.stack(shard["v"]), k + 1)
            asked_for = np.stack(block["v"])
            # one for the query itself, and one more that shows whether others tie with the last place
            for query_id, query, *hit in zip(block["vec_id"], asked_for, *tree.search(asked_for, k + 2, relax)):
                places = _with_ties(tree, query, *hit)
                exact = np.einsum("ij,ij->i", tree.vectors[places], np.broadcast_to(query, (len(places), width)))
                hits = sorted((-s, i) for s, p in zip(exact.tolist(), places) for i in tree.ids[p].tolist() if i != query_id)
                out["query_id"] += [query_id] * len(hits[:k])
                out["vec_id"] += [i for _, i in hits[:k]]
                out["score"] += [-s for s, _ in hits[:k]]
        return pd.DataFrame(out)

    keys = ("shard", "block")
    found = rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

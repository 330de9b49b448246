"""Nearest neighbours by cosine, with one vantage-point tree per shard of the vectors.

On unit vectors the largest cosine is the smallest Euclidean distance, for which the triangle
inequality holds. Each inner node of a tree splits its vectors by distance from one of them,
the vantage point, and remembers the range of distances on both sides. A side can't hold a
better neighbour when the query's distance from that range exceeds the distance of the worst
neighbour kept; ``relax`` scales the former, so a factor of 1 is exact and larger ones skip
more. Every query meets every shard, and the best of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LEAF = 128
SHARD_ROWS = 8192
#: Slack for rounding when cosines are compared.
SLACK = 1e-9
#: The same for distances: near zero, the square root turns an error of 1e-16 into one of 1e-8.
DISTANCE_SLACK = 1e-6


def unit(vectors: np.ndarray) -> np.ndarray:
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / largest
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def cosines(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Row by row, in an order of summing that depends on the vectors alone."""
    return (unit(one) * unit(other)).sum(axis=1)


@dataclass
class Node:
    """A leaf (rows only), or a vantage point with two sides and their ranges of distance."""

    rows: np.ndarray
    sides: tuple[Node, Node] | None = None
    ranges: np.ndarray | None = None


class Nearest:
    """The ``k`` best (cosine, then smaller id) found so far for every query of a batch."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.ids, self.vectors, self.k = ids, vectors, k
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)
        self.scores = np.full((len(ids), k), -np.inf)

    def reach(self, queries: np.ndarray) -> np.ndarray:
        worst = self.scores[queries, -1]
        return np.where(np.isfinite(worst), np.sqrt(np.maximum(2 - 2 * worst, 0)), np.inf) + DISTANCE_SLACK

    def offer(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        rough = self.vectors[queries] @ vectors.T
        of, row = np.nonzero((rough >= self.scores[queries, -1:] - SLACK) & (ids != self.ids[queries, None]))
        if not len(of):
            return
        if len(of) > len(queries) * self.k:
            self._trim(rough, of, row, ids, queries, vectors)
            return
        self._merge(queries, of, ids[row], (self.vectors[queries[of]] * vectors[row]).sum(axis=1))

    def _trim(self, rough, of, row, ids, queries, vectors) -> None:
        """Of many candidates per query, score only those that can be among the ``k`` best."""
        order = np.lexsort((ids[row], -rough[of, row], of))
        of, row = of[order], row[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        last = np.minimum(np.searchsorted(of, of) + self.k, np.searchsorted(of, of, "right")) - 1
        near = (place < self.k) | (rough[of, row] >= rough[of[last], row[last]] - SLACK)
        of, row = of[near], row[near]
        self._merge(queries, of, ids[row], (self.vectors[queries[of]] * vectors[row]).sum(axis=1))

    def _merge(self, queries: np.ndarray, of: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        touched = np.unique(of)
        of = np.concatenate([of, np.repeat(touched, self.k)])
        ids = np.concatenate([ids, self.found[queries[touched]].ravel()])
        scores = np.concatenate([scores, self.scores[queries[touched]].ravel()])
        order = np.lexsort((ids, -scores, of))
        of = of[order]
        place = np.arange(len(of)) - np.searchsorted(of, of)
        kept = place < self.k
        self.found[queries[of[kept]], place[kept]] = ids[order[kept]]
        self.scores[queries[of[kept]], place[kept]] = scores[order[kept]]


class VantageTree:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, relax: float, seed: int = 5):
        self.ids, self.vectors, self.relax = ids, unit(vectors), relax
        self.draw = np.random.default_rng(seed)
        self.root = self._grow(np.arange(len(ids)))

    def _grow(self, rows: np.ndarray) -> Node:
        if len(rows) <= LEAF:
            return Node(rows)
        point = rows[self.draw.integers(len(rows))]
        away = np.sqrt(np.maximum(2 - 2 * self.vectors[rows] @ self.vectors[point], 0))
        order = np.argsort(away, kind="stable")
        half = len(rows) // 2
        near, far = order[:half], order[half:]
        ranges = np.array([[away[x[0]], away[x[-1]]] for x in (near, far)])
        return Node(np.array([point]), (self._grow(rows[near]), self._grow(rows[far])), ranges)

    def search(self, best: Nearest) -> None:
        self._visit(self.root, np.arange(len(best.ids)), best)

    def _visit(self, node: Node, queries: np.ndarray, best: Nearest) -> None:
        """Every query goes first to the side whose range it is nearer to, then to the other."""
        if not len(queries):
            return
        if node.sides is None:
            best.offer(queries, self.ids[node.rows], self.vectors[node.rows])
            return
        away = np.sqrt(np.maximum(2 - 2 * best.vectors[queries] @ self.vectors[node.rows[0]], 0))
        gap = np.maximum(np.maximum(node.ranges[:, :1] - away, away - node.ranges[:, 1:]), 0)
        inner = away <= (node.ranges[0, 1] + node.ranges[1, 0]) / 2
        for side, chosen in ((0, inner), (1, ~inner), (1, inner), (0, ~inner)):
            open_ = chosen & (gap[side] * self.relax <= best.reach(queries))
            self._visit(node.sides[side], queries[open_], best)


def usable(vector: str) -> Column:
    """Whether a vector has a direction: no null or non-finite part, and one that isn't zero."""
    part = F.col(vector)
    fine = F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(part, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, relax: float = 1.0, key: str = "vec_id",
            vector: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest other vectors of every query, by largest cosine, ties to smaller keys.

    Both inputs have an integer ``key`` and an array ``vector`` of one common length. Returns
    (query_id, rank from 1, ``key``, score). Vectors that are null, zero, or hold null or
    non-finite parts take no part. Queries pass a shard's tree in batches, so a task holds one
    shard and one batch at a time, however many queries there are.
    """

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, tree, ids, parts = None, None, [], []
        for batch in batches:
            change = np.flatnonzero(np.diff(batch["shard"].to_numpy() * 2 + batch["asks"].to_numpy())) + 1
            for a, b in zip([0, *change], [*change, len(batch)], strict=True):
                rows = batch.slice(a, b - a)
                if not len(rows):
                    continue
                held = rows["vector"].flatten().to_numpy().reshape(len(rows), -1)
                if shard != rows["shard"][0].as_py():
                    shard, tree, ids, parts = rows["shard"][0].as_py(), None, [], []
                if not rows["asks"][0].as_py():
                    ids.append(rows["id"].to_numpy())
                    parts.append(held)
                    continue
                if not ids:
                    continue
                tree = tree or VantageTree(np.concatenate(ids), np.concatenate(parts), relax)
                for at in range(0, len(rows), 2000):
                    best = Nearest(rows["id"].to_numpy()[at:at + 2000], unit(held[at:at + 2000]), k)
                    tree.search(best)
                    of, place = np.nonzero(np.isfinite(best.scores))
                    yield pa.record_batch([pa.array(best.ids[of]), pa.array(best.found[of, place]), pa.array(best.scores[of, place])],
                                          ["query_id", "key", "score"])

    def plain(df: DataFrame) -> DataFrame:
        return df.where(usable(vector)).select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))

    shards = max(1, -(-vectors.count() // shard_rows))
    stored = plain(vectors).select(F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), F.lit(0).alias("asks"), "id", "vector")
    asked = plain(queries).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
                                  F.lit(1).alias("asks"), "id", "vector")
    found = (stored.union(asked).repartition(shards, "shard").sortWithinPartitions("shard", "asks")
             .mapInArrow(searched, "query_id long, key long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "key")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("key").alias(key), "score"))

"""Approximate nearest neighbours with a forest of random-projection trees."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideclass.llm.vector_blocks import Search, best_of, lifted, nearest_in_blocks, usable

TREES = 16
LEAF = 128
TRIALS = 64  # vectors of each block whose true neighbours tell when a search may stop
RECALL = 0.95  # of the trials' true neighbours


class Forest:
    """Trees that halve the points by random directions until a leaf holds few of them.

    Nodes have numbers from 0; a negative number ``n`` stands for leaf ``~n``.
    """

    def __init__(self, points: np.ndarray, trees: int = TREES, leaf: int = LEAF, seed: int = 0):
        self.points, self.leaf = points, leaf
        self.random = np.random.default_rng(seed)
        self.normals: list[np.ndarray] = []
        self.cuts: list[float] = []
        self.sides: list[tuple[int, int]] = []
        self.leaves: list[np.ndarray] = []
        self.roots = [self._grow(np.arange(len(points))) for _ in range(trees)]

    def _grow(self, members: np.ndarray) -> int:
        if len(members) <= self.leaf:
            self.leaves.append(members)
            return ~(len(self.leaves) - 1)
        # The direction between two members, as it follows how the points lie.
        a, b = self.points[self.random.choice(members, 2, replace=False)]
        normal = a - b if (a != b).any() else self.random.normal(size=len(a))
        normal = normal / np.linalg.norm(normal)
        along = self.points[members] @ normal
        order = np.argsort(along, kind="stable")
        half = len(order) // 2
        low, high = self._grow(members[order[:half]]), self._grow(members[order[half:]])
        self.normals.append(normal)
        self.cuts.append(float(along[order[half - 1]] + along[order[half]]) / 2)
        self.sides.append((low, high))
        return len(self.sides) - 1

    def leaves_near(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Leaves of all trees from one queue, those behind the nearest cuts first."""
        queue = [(0.0, root) for root in self.roots]
        while queue:
            away, node = heapq.heappop(queue)
            while node >= 0:
                margin = float(self.normals[node] @ query) - self.cuts[node]
                low, high = self.sides[node]
                node, other = (high, low) if margin > 0 else (low, high)
                heapq.heappush(queue, (max(away, abs(margin)), other))
            yield self.leaves[~node]


def points_needed(forest: Forest, vectors: np.ndarray, ids: np.ndarray, k: int) -> int:
    """How many points a search has to look at to meet :data:`RECALL` of the true neighbours.

    Measured on :data:`TRIALS` of the block's own vectors, so it follows the
    data and not the number of vectors.
    """
    if len(ids) <= k + 1:
        return len(ids)
    needed = []
    for own in np.random.default_rng(1).permutation(len(ids))[:TRIALS]:
        scores = vectors @ vectors[own]
        scores[own] = -np.inf
        nearest = best_of(scores, ids, k)
        met = np.zeros(len(ids), np.int64)
        count = 0
        for leaf in forest.leaves_near(np.append(vectors[own], 0)):
            new = leaf[met[leaf] == 0]
            count += len(new)
            met[new] = count
            if met[nearest].all():
                break
        needed.append(met[nearest])
    return max(k + 1, int(np.quantile(np.concatenate(needed), RECALL, method="higher")))


def forest_index(vectors: np.ndarray, ids: np.ndarray, k: int) -> Search:
    """A search that takes points leaf by leaf and ranks those it has met exactly."""
    forest = Forest(lifted(vectors)[0])
    enough = points_needed(forest, vectors, ids, k)

    def best(query: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        met = np.zeros(len(ids), bool)
        looked = 0
        for leaf in forest.leaves_near(np.append(query, 0)):
            looked += len(leaf) - np.count_nonzero(met[leaf])
            met[leaf] = True
            if looked >= enough:
                break
        found = np.flatnonzero(met & (ids != own))
        scores = vectors[found] @ query
        places = best_of(scores, ids[found], k)
        return found[places], scores[places]

    return lambda queries, query_ids: [best(*pair) for pair in zip(queries, query_ids)]


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """About the ``k`` largest inner products of every query with all other vectors.

    Every vector is indexed, in a forest per block of the input, which is
    searched until about :data:`RECALL` of the neighbours are met. ``is_query``
    is a condition on ``id``; further columns are ignored. Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``, the inner product in double precision. Vectors that are null,
    empty, zero or hold null or non-finite components take no part, nor do null
    ids; a repeated id stands for one vector and is never its own neighbour.
    """
    rows = usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    return nearest_in_blocks(rows, is_query, k, forest_index, "double")

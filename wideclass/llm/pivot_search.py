"""Exact largest inner products, with candidates ruled out by distances to pivots."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideclass.llm.vector_blocks import Search, best_of, lifted, nearest_in_blocks, usable

PIVOTS = 32
STEP = 2048  # candidates evaluated between two looks at the bound
SLACK = 1e-5  # relative; far above the rounding of the distances


def pivot_index(vectors: np.ndarray, ids: np.ndarray, k: int) -> Search:
    """A search that evaluates candidates by their lower bounds until none can enter the best k.

    By the triangle inequality a candidate is at least as far from the query
    as their distances to any pivot differ.
    """
    points, square = lifted(vectors)
    chosen = np.argsort(ids)[:: max(1, len(ids) // PIVOTS)][:PIVOTS]
    table = np.sqrt(np.maximum(2 * square - 2 * points[chosen] @ points.T, 0)).astype(np.float32)

    def best(query: np.ndarray, own: int) -> tuple[np.ndarray, np.ndarray]:
        length = query @ query
        to_pivots = np.sqrt(np.maximum(length + square - 2 * vectors[chosen] @ query, 0))
        bounds = np.abs(table - to_pivots[:, None].astype(np.float32)).max(axis=0)
        order = np.argsort(bounds)
        order = order[ids[order] != own]
        kept, scores = order[:0], np.zeros(0)
        for low in range(0, len(order), STEP):
            if len(kept) == k:
                reach = np.sqrt(max(length + square - 2 * scores[-1], 0))
                if bounds[order[low]] > reach * (1 + SLACK) + SLACK:
                    break
            new = order[low : low + STEP]
            kept, scores = np.append(kept, new), np.append(scores, vectors[new] @ query)
            places = best_of(scores, ids[kept], k)
            kept, scores = kept[places], scores[places]
        return kept, scores

    return lambda queries, query_ids: [best(*pair) for pair in zip(queries, query_ids)]


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    scale: int = 64,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` highest integer inner products of every query with all other vectors.

    Components are scaled and rounded down first. ``is_query`` is a condition
    on ``id``. Returns ``query_id``, ``rank``, ``vec_id`` and ``score``; fewer
    than ``k`` rows if there are fewer candidates. Vectors that are null, empty
    or hold null or non-finite components take no part, nor do null ids; a
    repeated id stands for one vector and is never its own neighbour.
    """
    rows = usable(vectors, id_col, vector_col)
    rows = rows.withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double")))
    return nearest_in_blocks(rows, is_query, k, pivot_index, "bigint")

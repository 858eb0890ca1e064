"""Search a set of query vectors against all vectors, block by block."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideclass.session import new_run_dir, write_table

BLOCK_VECTORS = 1 << 14

# (query vectors, their ids) -> per query: places in the block and scores
Search = Callable[[np.ndarray, np.ndarray], list[tuple[np.ndarray, np.ndarray]]]
# (vectors of a block, their ids, k) -> a search of that block
Index = Callable[[np.ndarray, np.ndarray, int], Search]


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of rows with an id and finite components only.

    Of rows that repeat an id, the one with the smallest vector counts.
    """
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), vector.alias("vector"))
    rows = rows.where(vectors[id_col].isNotNull() & (F.size(vector) > 0) & finite)
    return rows.groupBy("id").agg(F.min("vector").alias("vector"))


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    values = batch.column("vector").flatten().to_numpy(zero_copy_only=False)
    return values.reshape(batch.num_rows, -1)


def runs_of(batch: pa.RecordBatch, names: list[str]) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Stretches of rows that agree in the named columns, with their values there."""
    columns = [batch.column(name).to_numpy(zero_copy_only=False) for name in names]
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    edges = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
    for low, high in zip(edges, edges[1:]):
        if high > low:
            yield tuple(column[low] for column in columns), batch.slice(low, high - low)


def nearest_in_blocks(rows: DataFrame, is_query: Column, k: int, index: Index, score_type: str) -> DataFrame:
    """The ``k`` highest scores of every query, from one index per block of vectors.

    ``rows`` has ``id`` and ``vector``. Each vector is dealt to one block; the
    queries come to every block behind its vectors and stream past the index,
    which passes on ``k`` rows a query. Vectors of different lengths are never
    compared. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller id.
    """
    rows = write_table(rows, os.path.join(new_run_dir(rows.sparkSession, "vectors"), "usable"))
    parts = -(-rows.count() // BLOCK_VECTORS) or 1
    rows = rows.select("id", "vector", F.size("vector").alias("size"))
    part = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    dealt = rows.select("*", part.alias("part"), F.lit(False).alias("asks")).unionByName(
        rows.where(is_query).select("*", every.alias("part"), F.lit(True).alias("asks"))
    )
    dealt = dealt.repartitionById(parts, "part").sortWithinPartitions("part", "size", "asks", "id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held, search = None, [], None
        for batch in batches:
            for (*own, asks), some in runs_of(batch, ["part", "size", "asks"]):
                if own != block:
                    block, held, search = own, [], None
                if not asks:
                    held.append((as_matrix(some), some.column("id").to_numpy()))
                    continue
                if search is None and held:
                    vectors, ids = (np.concatenate(column) for column in zip(*held))
                    search, held = index(vectors, ids, k), []
                if search is None:  # no vector of this length is in the block
                    continue
                query_ids = some.column("id").to_numpy()
                found = search(as_matrix(some), query_ids)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, [len(places) for places, _ in found])),
                        pa.array(ids[np.concatenate([places for places, _ in found])]),
                        pa.array(np.concatenate([scores for _, scores in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    pairs = dealt.mapInArrow(compare, "query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", F.col("score").cast(score_type).alias("score"))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        limit = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= limit)
    else:
        some = np.arange(len(scores))
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def lifted(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Vectors with one more component that gives all of them the same length.

    With a zero for that component in a query, the largest inner product is
    the smallest distance. Returns the vectors and the square of the length.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    most = float(squares.max())
    return np.hstack([vectors, np.sqrt(most - squares)[:, None]]), most

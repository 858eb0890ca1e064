"""Connected components of a graph that no single machine holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideclass.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links
    do not matter. Returns ``node`` and ``root`` for nodes that are not the
    smallest of their component. Each round links every node to its smallest
    neighbour, first towards larger and then towards smaller nodes, until each
    component is a star around its root; the number of rounds grows with the
    logarithm of the longest chain.
    """
    shared_root(links.sparkSession)  # sets the folder that checkpoint() writes to
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    seen = None
    while True:
        both = edges.union(edges.select("b", "a"))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = edges.distinct()
        low = edges.groupBy("a").agg(F.min("b").alias("low"))
        moved = edges.join(low, "a").where("b <> low").select("b", "low")
        edges = moved.union(low).toDF("a", "b").distinct().checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.toDF("node", "root")
        seen = state

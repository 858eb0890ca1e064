"""Class counts, the balancing ratio and class weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideclass.functions.weights import class_weight


def class_counts(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``n_rows, n_negative, n_positive`` in a single aggregation."""
    return df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
        F.count_if(F.col(label) == 1).alias("n_positive"),
    )


def balancing_ratio(df: DataFrame, label: str = "label", delta: float = 0.03) -> DataFrame:
    """One row: ``n_rows, n_negative, ratio = (n - n_negative) / n + delta``.

    Evaluating the result raises when ``n`` is 0 or the ratio falls outside
    (0, 1), since weights ``r`` and ``1 - r`` would then be unusable.
    """
    counts = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 0).alias("n_negative"),
    )
    ratio = F.try_divide(F.col("n_rows") - F.col("n_negative"), F.col("n_rows").cast("double")) + F.lit(delta)
    checked = F.when(
        (F.col("n_rows") > 0) & (ratio > 0) & (ratio < 1), ratio
    ).otherwise(F.raise_error(F.lit("balancing ratio undefined or outside (0, 1)")))
    return counts.select("n_rows", "n_negative", checked.cast("double").alias("ratio"))


def with_class_weights(df: DataFrame, ratio: DataFrame, label: str = "label", out: str = "class_weight") -> DataFrame:
    """Append ``class_weight`` from the one-row ``ratio`` table.

    The ratio table has exactly one row, so broadcasting it is bounded.
    """
    r = ratio.select(F.col("ratio").alias("_ratio"))
    return df.crossJoin(F.broadcast(r)).withColumn(out, class_weight(F.col(label), F.col("_ratio"))).drop("_ratio")


def label_distribution(df: DataFrame, target: str = "TARGET") -> DataFrame:
    """Rows per target value, most frequent first; null is its own group."""
    return (
        df.groupBy(target)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_last(target))
    )

"""Reproducible splits and folds keyed on a hash of the row key.

A hash split is an ordinary filter: it needs no sort or sample, pushes down,
and gives the same sides whatever the partitioning, row order or run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideclass.functions.hashing import uniform_hash


def side_of(key: str, ratio: float, salt: str = "split") -> Column:
    return F.when(uniform_hash(salt, F.col(key)) < F.lit(ratio), F.lit("train")).otherwise(F.lit("test"))


def assign_side(df: DataFrame, ratio: float = 0.6, key: str = "ID", salt: str = "split") -> DataFrame:
    """Append ``side``: ``train`` where ``U(salt, key) < ratio``, else ``test``."""
    return df.withColumn("side", side_of(key, ratio, salt))


def split(df: DataFrame, ratio: float = 0.6, key: str = "ID", salt: str = "split") -> tuple[DataFrame, DataFrame]:
    """(training side, test side) of ``df``."""
    u = uniform_hash(salt, F.col(key))
    return df.where(u < F.lit(ratio)), df.where(u >= F.lit(ratio))


def assign_fold(df: DataFrame, k: int = 3, key: str = "ID", salt: str = "fold") -> DataFrame:
    """Append ``fold = floor(U(salt, key) * k)``, an integer in [0, k)."""
    return df.withColumn("fold", F.floor(uniform_hash(salt, F.col(key)) * F.lit(k)).cast("int"))

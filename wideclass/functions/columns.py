"""Choosing and deriving the columns a model reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wideclass.schema import ID_COL, TARGET_COL

LABEL_COL = "label"
_LEAKY = {"id", "target", "label"}


def label_to_double(df: DataFrame, target: str = TARGET_COL, label: str = LABEL_COL) -> DataFrame:
    """Append ``label``, the target as a double; nulls stay null."""
    return df.withColumn(label, F.col(target).cast("double"))


def features_by_name(columns: list[str], id_col: str = ID_COL, target: str = TARGET_COL) -> list[tuple[int, str]]:
    """Every column except the key and the target (exact names), in order."""
    return [(i, c) for i, c in enumerate(columns) if c not in (id_col, target)]


def features_by_position(columns: list[str]) -> list[tuple[int, str]]:
    """All columns after the first and before the last two.

    The rule assumes the key comes first and the target and an appended label
    come last. Any other order would let a label column through, so a kept
    column named like a key or label makes this raise instead.
    """
    kept = list(enumerate(columns))[1:-2]
    leaks = [c for _, c in kept if c.lower() in _LEAKY]
    if leaks:
        raise ValueError(f"positional feature choice keeps label or key columns: {leaks}")
    return kept


def vector_slot(array_col: str, slot: int) -> Column:
    """Slot ``slot`` (0-based) of an array column."""
    return F.col(array_col)[slot]

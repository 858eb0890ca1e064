"""Class weights of the balancing experiments."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def class_weight(label: Column, ratio: Column) -> Column:
    """``ratio`` for negatives (label 0), ``1 - ratio`` for every other label.

    This is the rule the experiments used: negatives get the positive share
    plus a margin, not an inverse class frequency.
    """
    return F.when(label == 0, ratio).otherwise(F.lit(1.0) - ratio)

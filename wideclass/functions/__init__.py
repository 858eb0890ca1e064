"""Column expressions shared by the jobs."""

from wideclass.functions.hashing import uniform_hash
from wideclass.functions.columns import (
    features_by_name,
    features_by_position,
    label_to_double,
    vector_slot,
)
from wideclass.functions.weights import class_weight

__all__ = [
    "class_weight",
    "features_by_name",
    "features_by_position",
    "label_to_double",
    "uniform_hash",
    "vector_slot",
]

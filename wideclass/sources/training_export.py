"""Ingest of the labelled training export.

Rules: exact repeated rows count once; an ID that still has two or more
different rows is a conflict and all of its rows are rejected; of the rest a
row is rejected for a TARGET that is null or not 0/1, or for a null feature.
The clean table has one row per ID: ``ID, label, features`` with the
features widened to double in column order, sentinels kept.

Plan: the exact-duplicate removal hashes whole rows (repeats of one row
collapse in the map-side partial aggregation), and the per-ID check is a
second aggregation keyed by ID that also collapses a hot ID map-side before
its shuffle. Neither step gathers a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideclass.schema import ID_COL, TARGET_COL

CLEAN_COLUMNS = ["ID", "label", "features"]
QUARANTINE_COLUMNS = ["ID", "reason", "n_rows"]


def packed_rows(raw: DataFrame, feature_cols: list[str], id_col: str = ID_COL, target: str = TARGET_COL) -> DataFrame:
    """``ID, TARGET, features``: the features packed into a double array."""
    return raw.select(
        F.col(id_col).cast("bigint").alias("ID"),
        F.col(target).cast("int").alias("TARGET"),
        F.array(*[F.col(c).cast("double") for c in feature_cols]).alias("features"),
    )


def checked_ids(raw: DataFrame, feature_cols: list[str]) -> DataFrame:
    """One row per input ID with its verdict: ``ID, n_rows, TARGET, features, reason``.

    ``reason`` is null for a clean ID, otherwise ``conflict``, ``bad_label``
    or ``null_feature`` (first that applies). ``n_rows`` counts distinct rows.
    """
    distinct_rows = packed_rows(raw, feature_cols).dropDuplicates()
    per_id = distinct_rows.groupBy("ID").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.first(F.struct("TARGET", "features")).alias("row"),
    )
    target = F.col("row.TARGET")
    reason = (
        F.when(F.col("n_rows") > 1, F.lit("conflict"))
        .when(target.isNull() | ~target.isin(0, 1), F.lit("bad_label"))
        .when(F.exists(F.col("row.features"), lambda x: x.isNull()), F.lit("null_feature"))
    )
    return per_id.select(
        "ID",
        "n_rows",
        target.alias("TARGET"),
        F.col("row.features").alias("features"),
        reason.alias("reason"),
    )


def clean_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNull()).select(
        "ID", F.col("TARGET").cast("double").alias("label"), "features"
    )


def quarantined_rows(checked: DataFrame) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "ID", "reason", F.col("n_rows").cast("bigint").alias("n_rows")
    )

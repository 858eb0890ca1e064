"""The clean training table that most jobs start from.

``prepare_training`` checks the export's schema against the catalog, runs the
ingest, and writes the clean and quarantine tables to a fresh folder on the
session's shared storage, so each job starts from files rather than from the
whole cleaning plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.operators.features import with_vector
from wideclass.operators.split import assign_fold, assign_side, split
from wideclass.schema import catalog_features, catalog_layout
from wideclass.session import WIDE_ROWS_PER_FILE, new_run_dir, read_table, write_table
from wideclass.sources.catalog_check import expected_training_schema, require_conforming
from wideclass.sources.training_export import checked_ids, clean_rows, quarantined_rows


@dataclass
class Prepared:
    spark: SparkSession
    data_dir: str
    run_dir: str
    names: list[str]
    clean: DataFrame
    quarantine: DataFrame
    _cache: dict = field(default_factory=dict)

    def with_side(self, ratio: float = 0.6) -> DataFrame:
        return assign_side(self.clean, ratio)

    def sides(self, ratio: float = 0.6, vector: bool = True) -> tuple[DataFrame, DataFrame]:
        train, test = split(self.clean, ratio)
        if vector:
            train, test = with_vector(train), with_vector(test)
        return train, test

    def train_side(self, ratio: float = 0.6, vector: bool = True) -> DataFrame:
        return self.sides(ratio, vector)[0]

    def train_folds(self, ratio: float = 0.6, k: int = 3) -> DataFrame:
        return assign_fold(self.train_side(ratio, vector=False), k)

    def path(self, name: str) -> str:
        return os.path.join(self.run_dir, name)


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data dictionary of the exports."""
    return read_table(spark, data_dir, "feature_catalog")


def prepare_training(spark: SparkSession, data_dir: str, job: str, written: bool = True) -> Prepared:
    """Validate and clean ``satisfaction_train`` and write the results.

    A job that reads the clean rows only once passes ``written=False``, which
    leaves the write out.
    Raises ``SchemaMismatch`` when the export does not match the catalog.
    """
    layout = catalog_layout(load_catalog(spark, data_dir))
    raw = read_table(spark, data_dir, "satisfaction_train")
    require_conforming("satisfaction_train", raw, expected_training_schema(layout))
    names = catalog_features(layout)
    run_dir = new_run_dir(spark, job)
    checked = checked_ids(raw, names).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    # One write: the clean table and the quarantine table are its two partitions.
    table = checked
    if written:
        table = write_table(checked, os.path.join(run_dir, "training_table"), partition_by=["status"], rows_per_file=WIDE_ROWS_PER_FILE)
    clean = clean_rows(table.where(F.col("status") == "clean"))
    quarantine = quarantined_rows(table.where(F.col("status") == "quarantine"))
    return Prepared(spark, data_dir, run_dir, names, clean, quarantine)


def raw_training(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """The raw export (schema-checked) and its feature names."""
    layout = catalog_layout(load_catalog(spark, data_dir))
    raw = read_table(spark, data_dir, "satisfaction_train")
    require_conforming("satisfaction_train", raw, expected_training_schema(layout))
    return raw, catalog_features(layout)



def _clean_training_cte() -> str:
    from wideclass.functions.hashing import uniform_hash_sql
    from wideclass.schema import export_feature_columns

    packed = ", ".join(f"CAST({c} AS DOUBLE)" for c in export_feature_columns())
    return f"""packed AS (
    SELECT CAST(ID AS BIGINT) AS ID, CAST(TARGET AS INTEGER) AS TARGET, [{packed}] AS features
    FROM satisfaction_train
), distinct_rows AS (
    SELECT DISTINCT ID, TARGET, features FROM packed
), per_id AS (
    SELECT ID, count(*) AS n_rows, any_value(TARGET) AS TARGET, any_value(features) AS features
    FROM distinct_rows GROUP BY ID
), checked AS (
    SELECT ID, n_rows, TARGET, features,
           CASE WHEN n_rows > 1 THEN 'conflict'
                WHEN TARGET IS NULL OR TARGET NOT IN (0, 1) THEN 'bad_label'
                WHEN len(list_filter(features, lambda x: x IS NULL)) > 0 THEN 'null_feature'
           END AS reason
    FROM per_id
), clean AS (
    SELECT ID, CAST(TARGET AS DOUBLE) AS label, features FROM checked WHERE reason IS NULL
), sided AS (
    SELECT ID, label, features,
           CASE WHEN {uniform_hash_sql('split', 'ID')} < 0.6e0 THEN 'train' ELSE 'test' END AS side
    FROM clean
)"""


# DuckDB common table expressions for the checked, clean and 60/40-sided training rows.
CLEAN_TRAINING_CTE = _clean_training_cte()

"""Jobs that judge the features of the clean training table, or hand it to other trainers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wideclass.operators.selection import redundant_features, screen_features, without_features
from wideclass.plans.prepared import prepare_training
from wideclass.session import write_table
from wideclass.sources.sparse_lines import read_lines, write_lines


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each feature alone ranks dissatisfied customers of the training side."""
    prep = prepare_training(spark, data_dir, "feature_screening", written=False)
    return screen_features(prep.train_side(vector=False), prep.names)


def prune_redundant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features that never vary or repeat an earlier one; the table without them is written."""
    prep = prepare_training(spark, data_dir, "prune_redundant_features")
    redundant = redundant_features(prep.clean, prep.names)
    dropped = {row.column_name for row in redundant.collect()}
    write_table(without_features(prep.clean, prep.names, dropped), prep.path("training_pruned"))
    return redundant


def training_sparse_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean training rows written as sparse labelled text and read back from the folder."""
    prep = prepare_training(spark, data_dir, "training_sparse_export", written=False)
    folder = prep.path("sparse_export")
    write_lines(prep.clean, folder)
    return read_lines(spark, folder)

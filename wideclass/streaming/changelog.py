"""A change-log sink: one Parquet folder per micro-batch, replay-safe."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    """Write one batch's changes to the log's folder for that batch id.

    After a restart Spark may run the last batch again with the same input;
    its folder, written by this query for the same batch id, is then
    replaced, so restarts neither lose nor repeat changes.
    """
    df.write.mode("overwrite").parquet(os.path.join(log_dir, f"batch_id={batch_id}"))


def read_log(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """Every change with its ``batch_id``; empty when nothing was written yet."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    try:
        return spark.read.schema(full).option("basePath", log_dir).parquet(log_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


def latest_per_key(log: DataFrame, keys: list[str]) -> DataFrame:
    """The newest change of each key (largest batch id)."""
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_r")).select(*keys, "_r.*")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

"""Continuous ingest and scoring of the scoring feed.

The ingest keeps the deliveries seen in a stateful de-duplication on the
delivery key. Each batch writes, for every key it brings, the newest delivery
among the new ones and how many they are; the current table takes the newest
of a key's changes and adds up the counts. A rejected winner (one with a null
feature) removes its key, even if an older good delivery was written.

The scoring needs no state: deliveries are scored as they arrive, and of a
key's scores the one of the newest delivery counts, however late it came.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideclass.plans.units import positive_probability
from wideclass.sources.score_feed import FEED_KEY, deliveries
from wideclass.streaming.changelog import read_log, write_batch

FEED_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("n_deliveries", T.IntegerType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("deleted", T.BooleanType()),
    ]
)

SCORE_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)


def newest(rows: DataFrame, *totals: Column) -> DataFrame:
    """The row received last of each ``(ID, snapshot_at)``, with ``totals`` over all rows of the key."""
    values = [c for c in rows.columns if c not in (*FEED_KEY, "batch_id")]
    per_key = rows.groupBy(*FEED_KEY).agg(F.max_by(F.struct(*values), "received_at").alias("_r"), *totals)
    return per_key.select("*", "_r.*").drop("_r")


def has_null(features: str) -> Column:
    return F.exists(features, lambda x: x.isNull())


def _start(rows: DataFrame, sink, checkpoint_dir: str, available_now: bool):
    writer = rows.writeStream.outputMode("append").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_feed_ingest(stream: DataFrame, feature_cols: list[str], log_dir: str, checkpoint_dir: str, available_now: bool = True):
    """Start the ingest; changes go to ``log_dir``, progress and state to ``checkpoint_dir``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        changes = newest(batch, F.count(F.lit(1)).cast("int").alias("n_deliveries"))
        write_batch(changes.withColumn("deleted", has_null("features")), log_dir, batch_id)

    new = deliveries(stream, feature_cols).dropDuplicates([*FEED_KEY, "received_at"])
    return _start(new, sink, checkpoint_dir, available_now)


def current_feed(spark: SparkSession, log_dir: str) -> DataFrame:
    """The clean feed table as of the last completed batch."""
    log = read_log(spark, log_dir, FEED_CHANGE_SCHEMA)
    total = F.sum("_n").cast("int").alias("n_deliveries")
    current = newest(log.withColumnRenamed("n_deliveries", "_n"), total)
    return current.where(~F.col("deleted")).select(*FEED_KEY, "received_at", "n_deliveries", "features")


def scored_deliveries(unit: PipelineModel, rows: DataFrame) -> DataFrame:
    """Every delivery with its ``score`` and ``prediction``, or ``deleted`` if a feature is null."""
    deleted = F.col("deleted")
    filled = rows.withColumn("deleted", has_null("features")).withColumn(
        "features", F.when(deleted, F.transform("features", lambda x: F.coalesce(x, F.lit(0.0)))).otherwise(F.col("features"))
    )
    score = F.when(~deleted, F.col("score"))
    return positive_probability(unit.transform(filled)).select(
        *FEED_KEY, "received_at", score.alias("score"), (score > 0.5).cast("int").alias("prediction"), "deleted"
    )


def start_feed_scoring(
    stream: DataFrame, feature_cols: list[str], unit: PipelineModel, log_dir: str, checkpoint_dir: str, available_now: bool = True
):
    """Clean and score the feed continuously with a unit fitted before the stream starts.

    Keys whose winner is rejected are written as deletions, so an earlier
    score of that key leaves the current table.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(newest(batch), log_dir, batch_id)

    return _start(scored_deliveries(unit, deliveries(stream, feature_cols)), sink, checkpoint_dir, available_now)


def current_scores(spark: SparkSession, log_dir: str) -> DataFrame:
    latest = newest(read_log(spark, log_dir, SCORE_CHANGE_SCHEMA))
    return latest.where(~F.col("deleted")).select(*FEED_KEY, "score", "prediction")

"""Running class counts and monthly label counts over streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideclass.plans.feed_jobs import monthly_label_counts
from wideclass.sources.feedback import LABEL_KEY
from wideclass.streaming.changelog import latest_per_key, read_log, write_batch

CLASS_COUNT_SCHEMA = T.StructType([T.StructField("TARGET", T.IntegerType()), T.StructField("n", T.LongType())])

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("ID", T.LongType()),
        T.StructField("snapshot_at", T.TimestampType()),
        T.StructField("TARGET", T.IntegerType()),
    ]
)


def start_class_counts(stream: DataFrame, log_dir: str, checkpoint_dir: str):
    """Rows per target value; the counts live in the state store."""
    counts = stream.groupBy("TARGET").agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, log_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_class_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    return latest_per_key(read_log(spark, log_dir, CLASS_COUNT_SCHEMA), ["TARGET"]).select("TARGET", "n")


VERDICT_STATE = "labelled_us long, hi int, lo int, counted int"
VERDICT_CHANGE = "ID long, snapshot_at timestamp, TARGET int"
NO_VERDICT = -1
UNKNOWN_TIME = -(2**62)  # a verdict without a time is older than any other


def verdict_stream(stream: DataFrame) -> DataFrame:
    """Per-key verdict changes of a feedback stream; repeated ``feedback_id`` count once."""
    from pyspark.sql.streaming.state import GroupStateTimeout

    # Defined here so that the function travels with the task by value and
    # Python workers need no copy of this package.
    def verdict_changes(key, batches, state):
        """Fold one key's new verdicts into its state; emit its verdict when that changes.

        State: the latest ``labelled_at`` seen, the highest and lowest target at
        that time, and the verdict last emitted (``-1`` for none). Disagreeing
        targets at the latest time leave the key without a verdict.
        """
        import pandas as pd

        t, hi, lo, counted = state.get if state.exists else (None, None, None, no_verdict)
        for rows in batches:  # one at a time: a key may have very many rows
            newest = int(rows["labelled_us"].max())
            targets = rows.loc[rows["labelled_us"] == newest, "TARGET"]
            high, low = int(targets.max()), int(targets.min())
            if t is None or newest > t:
                t, hi, lo = newest, high, low
            elif newest == t:
                hi, lo = max(hi, high), min(lo, low)
        verdict = hi if hi == lo else no_verdict
        state.update((t, hi, lo, verdict))
        if verdict != counted:
            yield pd.DataFrame(
                {
                    "ID": [key[0]],
                    "snapshot_at": [key[1]],
                    "TARGET": pd.array([None if verdict == no_verdict else verdict], dtype="Int32"),
                }
            )

    no_verdict = NO_VERDICT
    rows = (
        stream.where(F.col("TARGET").isNotNull())
        .dropDuplicates(["feedback_id"])
        .select(
            *LABEL_KEY,
            F.col("TARGET").cast("int").alias("TARGET"),
            F.coalesce(F.unix_micros("labelled_at"), F.lit(UNKNOWN_TIME)).alias("labelled_us"),
        )
    )
    return rows.groupBy(*LABEL_KEY).applyInPandasWithState(
        verdict_changes, VERDICT_CHANGE, VERDICT_STATE, "update", GroupStateTimeout.NoTimeout
    )


def start_feedback_counts(stream: DataFrame, log_dir: str, checkpoint_dir: str):
    """Keep the current verdict of every key; a replaced verdict leaves the counts.

    The per-key state store knows the verdict last emitted, so a batch writes
    only the keys whose verdict it changed.
    """
    return (
        verdict_stream(stream)
        .writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, log_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_verdicts(spark: SparkSession, log_dir: str) -> DataFrame:
    """The current label table: the newest verdict of every key that has one."""
    return latest_per_key(read_log(spark, log_dir, VERDICT_SCHEMA), LABEL_KEY).where(F.col("TARGET").isNotNull())


def current_monthly_counts(spark: SparkSession, log_dir: str, feed_keys: DataFrame) -> DataFrame:
    """Monthly counts of the current verdicts; orphans are those whose key ``feed_keys`` lacks by now."""
    return monthly_label_counts(current_verdicts(spark, log_dir), feed_keys)

"""Per-feature profiles of a wide table.

All three profiles unpivot the features to a long ``(position, value)`` form
inside each task and aggregate per position, so the partial aggregates of one
task (one small buffer per feature) are what is shuffled, and the final
merge is spread over the features rather than gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def long_form(df: DataFrame, feature_cols: list[str]) -> DataFrame:
    """``position, value`` with position 1-based as in the export."""
    packed = F.array(*[F.col(c).cast("double") for c in feature_cols])
    return df.select(F.posexplode(packed).alias("pos0", "value")).select(
        (F.col("pos0") + 1).cast("int").alias("position"), "value"
    )


def long_form_array(df: DataFrame, array_col: str = "features") -> DataFrame:
    return df.select(F.posexplode(array_col).alias("pos0", "value")).select(
        (F.col("pos0") + 1).cast("int").alias("position"), "value"
    )


def _names(df: DataFrame, names: list[str]) -> DataFrame:
    spark = df.sparkSession
    lookup = spark.createDataFrame(list(enumerate(names, start=1)), "position int, column_name string")
    # One row per feature: a schema-sized table.
    return F.broadcast(lookup)


def feature_profile(raw: DataFrame, feature_cols: list[str]) -> DataFrame:
    """``position, column_name, n_rows, n_null, n_zero, min, max, mean, n_distinct``.

    The first aggregation counts each (feature, value) pair (a value that
    fills most rows becomes one row per task before the shuffle); the second
    sums those counts per feature.
    """
    pairs = long_form(raw, feature_cols).groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    per_feature = pairs.groupBy("position").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("value") == 0, F.col("n"))), F.lit(0)).cast("bigint").alias("n_zero"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean"),
        F.count("value").cast("bigint").alias("n_distinct"),
    )
    return per_feature.join(_names(raw, feature_cols), "position").select(
        "position", "column_name", "n_rows", "n_null", "n_zero", "min", "max", "mean", "n_distinct"
    )


def means_and_zero_shares(rows: DataFrame, keys: list[str], prefix: str, array_col: str = "features") -> DataFrame:
    """``keys..., position, n, {prefix}_mean, {prefix}_zero_share`` of every feature per key."""
    cells = rows.select(*keys, F.posexplode(array_col).alias("pos0", "value"))
    return cells.groupBy(*keys, (F.col("pos0") + 1).cast("int").alias("position")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("value").alias(f"{prefix}_mean"),
        F.avg((F.col("value") == 0).cast("double")).alias(f"{prefix}_zero_share"),
    )


def monthly_drift(feed: DataFrame, train: DataFrame, names: list[str], month: str = "snapshot_at") -> DataFrame:
    """Every feature's mean and zero share in each month of ``feed`` beside those of ``train``.

    Both sides are reduced to a row per feature (and month) before they meet.
    """
    monthly = means_and_zero_shares(feed, [month], "feed").withColumnRenamed("n", "n_profiles")
    trained = means_and_zero_shares(train, [], "train").drop("n")
    return monthly.join(F.broadcast(trained), "position", "left").join(_names(feed, names), "position").select(
        month, "column_name", "n_profiles", "feed_mean", "train_mean", "feed_zero_share", "train_zero_share"
    )


def quantile_table(train: DataFrame, names: list[str], probabilities: list[float] = DECILES, accuracy: int = 10000) -> DataFrame:
    """``position, column_name, probability, value``: approximate quantiles.

    ``percentile_approx`` returns values of the input whose rank is within
    ``n / accuracy`` of the target rank.
    """
    q = long_form_array(train).groupBy("position").agg(
        F.percentile_approx("value", probabilities, accuracy).alias("qs")
    )
    probs = F.array(*[F.lit(p) for p in probabilities])
    out = q.select("position", F.inline(F.arrays_zip(probs.alias("probability"), F.col("qs").alias("value"))))
    return out.join(_names(train, names), "position").select("position", "column_name", "probability", "value")


def distinct_estimates(raw: DataFrame, feature_cols: list[str], rsd: float = 0.01) -> DataFrame:
    """``position, column_name, approx_distinct`` from HyperLogLog++ sketches."""
    est = long_form(raw, feature_cols).groupBy("position").agg(
        F.approx_count_distinct("value", rsd).cast("bigint").alias("approx_distinct")
    )
    return est.join(_names(raw, feature_cols), "position").select("position", "column_name", "approx_distinct")

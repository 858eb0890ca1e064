"""Ranking and classification metrics as DataFrames.

Exact AUC and the ROC curve need, for every distinct score, the number of
negatives (and positives) scored below it: a running sum in score order. A
plain window ordered by score runs in one task, so the running sums are
taken in two levels instead:

1. ``groupBy(score)`` collapses the scored rows to one row per distinct score
   with its positive and negative counts (map-side partial aggregation, so a
   score shared by a third of all rows is one row per task before the
   shuffle). The table is checkpointed to shared storage.
2. Approximate quantiles of the distinct scores cut them into ordered buckets
   of about two million distinct scores each (a list of at most 10,000 edges
   on the driver; a small table is one bucket), and a window partitioned by
   bucket takes running sums inside each bucket.
3. Per-bucket totals (at most ``n_buckets`` rows per group) give each bucket
   its offset through a window on that small table.

``AUC = sum over scores of pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)``,
so ties count half, and the trapezoid area under the ROC points is the same
number. ``P * N`` is formed in doubles.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wideclass.session import shared_root

MAX_BUCKETS = 10000
ROWS_PER_BUCKET = 2_000_000


def default_buckets(counts: DataFrame) -> int:
    """Buckets for the running sums of a distinct-score table.

    Enough that no bucket's sorted window holds more than about two million
    distinct scores, at most 10,000; a table that small needs one bucket and
    no quantile pass. Counting the checkpointed table is a cheap scan.
    """
    return max(1, min(MAX_BUCKETS, -(-counts.count() // ROWS_PER_BUCKET)))


def score_of(col: str, slot: int | None = None) -> Column:
    """A double score from a double column or from one slot of a vector column."""
    if slot is None:
        return F.col(col).cast("double")
    return vector_to_array(F.col(col))[slot]


def score_label_counts(scored: DataFrame, score: Column | str, label: str, groups: list[str] = ()) -> DataFrame:
    """``groups..., score, pos, neg``: one row per group and distinct score.

    Rows without a score or with a label other than 0 and 1 are left out.
    """
    score = F.col(score) if isinstance(score, str) else score
    lab = F.col(label).cast("double")
    return (
        scored.select(*[F.col(g) for g in groups], score.alias("score"), lab.alias("_label"))
        .where(F.col("score").isNotNull() & F.col("_label").isin(0.0, 1.0))
        .groupBy(*groups, "score")
        .agg(
            F.count_if(F.col("_label") == 1.0).alias("pos"),
            F.count_if(F.col("_label") == 0.0).alias("neg"),
        )
    )


def _checkpointed(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and cut its lineage."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def _bucketed(counts: DataFrame, n_buckets: int | None) -> DataFrame:
    """Append ``bucket``: ordered ranges of score holding similar numbers of rows."""
    n_buckets = n_buckets or default_buckets(counts)
    if n_buckets == 1:
        return counts.withColumn("bucket", F.lit(0.0))
    return Bucketizer(
        splits=quantile_splits(counts, "score", n_buckets), inputCol="score", outputCol="bucket", handleInvalid="keep"
    ).transform(counts)


def quantile_splits(df: DataFrame, col: str, n: int) -> list[float]:
    """Bucketizer splits cutting ``col`` into at most ``n`` ranges of similar row counts."""
    edges = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        # Rank error of a quarter bucket keeps bucket sizes within about 50%.
        edges = sorted(set(v for v in df.approxQuantile(col, probs, max(1.0 / (4 * n), 2.5e-5)) if math.isfinite(v)))
    # A bucketizer needs at least two ranges; an extra cut at 0 changes nothing else.
    return [-math.inf] + (edges or [0.0]) + [math.inf]


def _with_running_sums(counts: DataFrame, groups: list[str], n_buckets: int | None) -> tuple[DataFrame, DataFrame]:
    """Per-score running sums and per-bucket offsets.

    Returns ``(rows, buckets)``: ``rows`` has ``neg_below_in``/``pos_below_in``
    (strictly lower scores in the same bucket); ``buckets`` has per-bucket
    totals and the sums of all lower buckets of the same group.
    """
    binned = _bucketed(counts, n_buckets)
    inner = Window.partitionBy(*groups, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    rows = binned.withColumn("neg_below_in", F.coalesce(F.sum("neg").over(inner), F.lit(0))).withColumn(
        "pos_below_in", F.coalesce(F.sum("pos").over(inner), F.lit(0))
    )
    buckets = rows.groupBy(*groups, "bucket").agg(
        F.sum("pos").alias("bpos"),
        F.sum("neg").alias("bneg"),
        F.sum(F.col("pos") * (F.col("neg_below_in") + F.col("neg") / 2.0)).alias("inner"),
    )
    outer = (Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))).orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    buckets = buckets.withColumn("neg_before", F.coalesce(F.sum("bneg").over(outer), F.lit(0))).withColumn(
        "pos_before", F.coalesce(F.sum("bpos").over(outer), F.lit(0))
    )
    return rows, buckets


def _auc_expr(area: Column, n_pos: Column, n_neg: Column) -> Column:
    return F.when((n_pos > 0) & (n_neg > 0), area / (n_pos.cast("double") * n_neg.cast("double")))


def exact_auc(
    scored: DataFrame,
    score: Column | str,
    label: str = "label",
    groups: list[str] = (),
    n_buckets: int | None = None,
) -> DataFrame:
    """Exact area under the ROC curve, ties counting half.

    One row per group (one row in all when ``groups`` is empty):
    ``groups..., n_pos, n_neg, auc``; ``auc`` is null when a class is absent.
    """
    groups = list(groups)
    counts = _checkpointed(score_label_counts(scored, score, label, groups))
    _, buckets = _with_running_sums(counts, groups, n_buckets)
    per_group = buckets.groupBy(*groups).agg(
        F.sum("bpos").cast("bigint").alias("n_pos"),
        F.sum("bneg").cast("bigint").alias("n_neg"),
        F.sum(F.col("inner") + F.col("bpos").cast("double") * F.col("neg_before")).alias("_area"),
    )
    if not groups:
        # An empty input has no group rows; still report one row of zeros.
        empty = counts.sparkSession.createDataFrame([(0, 0, 0.0)], "n_pos bigint, n_neg bigint, _area double")
        per_group = per_group.unionByName(empty).agg(
            F.sum("n_pos").cast("bigint").alias("n_pos"),
            F.sum("n_neg").cast("bigint").alias("n_neg"),
            F.sum("_area").alias("_area"),
        )
    return per_group.select(*groups, "n_pos", "n_neg", _auc_expr(F.col("_area"), F.col("n_pos"), F.col("n_neg")).alias("auc"))


def calibration_table(scored: DataFrame, score: str, label: str, n_buckets: int | None = None) -> DataFrame:
    """``decile, n_rows, n_positive, mean_score, positive_rate`` by tenths of the ranking.

    A row's decile follows from the share of rows with a strictly lower score,
    so equal scores are never parted.
    """
    counts = _checkpointed(score_label_counts(scored, score, label))
    rows, buckets = _with_running_sums(counts, [], n_buckets)
    total = counts.agg(F.sum(F.col("pos") + F.col("neg")).alias("_total"))  # one row
    buckets = buckets.select("bucket", (F.col("neg_before") + F.col("pos_before")).alias("_before"))
    rows = rows.join(F.broadcast(buckets), "bucket").crossJoin(F.broadcast(total))
    lower = F.col("_before") + F.col("neg_below_in") + F.col("pos_below_in")
    n = F.col("pos") + F.col("neg")
    return (
        rows.groupBy((F.floor(10 * lower / F.col("_total")) + 1).cast("int").alias("decile"))
        .agg(
            F.sum(n).cast("bigint").alias("n_rows"),
            F.sum("pos").cast("bigint").alias("n_positive"),
            (F.sum(F.col("score") * n) / F.sum(n)).alias("mean_score"),
            (F.sum("pos") / F.sum(n)).alias("positive_rate"),
        )
    )


def roc_curve(scored: DataFrame, score: Column | str, label: str = "label", n_buckets: int | None = None) -> DataFrame:
    """``threshold, fpr, tpr`` at every distinct score, plus ``(null, 0, 0)``.

    ``fpr``/``tpr`` count rows scored at or above the threshold. No rows when
    a class is absent.
    """
    counts = _checkpointed(score_label_counts(scored, score, label))
    rows, buckets = _with_running_sums(counts, [], n_buckets)
    totals = buckets.agg(F.sum("bpos").alias("P"), F.sum("bneg").alias("N"))
    # ``buckets`` holds at most n_buckets rows, and ``totals`` one.
    offsets = F.broadcast(buckets.select("bucket", "neg_before", "pos_before").crossJoin(totals))
    points = rows.join(offsets, "bucket").select(
        F.col("score").alias("threshold"),
        ((F.col("N") - F.col("neg_before") - F.col("neg_below_in")) / F.col("N").cast("double")).alias("fpr"),
        ((F.col("P") - F.col("pos_before") - F.col("pos_below_in")) / F.col("P").cast("double")).alias("tpr"),
        "P",
        "N",
    )
    origin = totals.select(F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"), "P", "N")
    return points.unionByName(origin).where((F.col("P") > 0) & (F.col("N") > 0)).drop("P", "N")


def best_cutoff(scored: DataFrame, score: Column | str, label: str = "label", n_buckets: int | None = None) -> float | None:
    """The cut-off whose predictions (1 above it) have the highest balanced accuracy.

    It lies halfway to the next higher score, so that rounding moves no row
    across it. None when a class is absent.
    """
    counts = _checkpointed(score_label_counts(scored, score, label))
    rows, buckets = _with_running_sums(counts, [], n_buckets)
    totals = buckets.agg(F.sum("bpos").alias("P"), F.sum("bneg").alias("N"))
    # ``buckets`` holds at most n_buckets rows, and ``totals`` one.
    offsets = F.broadcast(buckets.select("bucket", "neg_before", "pos_before").crossJoin(totals))
    found = F.col("P") - F.col("pos_before") - F.col("pos_below_in") - F.col("pos")
    spared = F.col("neg_before") + F.col("neg_below_in") + F.col("neg")
    balanced = (found / F.col("P").cast("double") + spared / F.col("N").cast("double")) / 2.0
    at = rows.join(offsets, "bucket").where((F.col("P") > 0) & (F.col("N") > 0))
    best = at.agg(F.max_by("score", F.struct(balanced, "score")).alias("score")).first().score
    if best is None:
        return None
    above = counts.where(F.col("score") > best).agg(F.min("score").alias("score")).first().score
    middle = best if above is None else best + (above - best) / 2
    return middle if middle != above else best


def score_placements(
    scored: DataFrame, score: Column | str, label: str, groups: list[str], n_buckets: int | None = None
) -> DataFrame:
    """``groups..., score, negatives_below, positives_above, n_rows, n_all`` per distinct score.

    The shares of the group's negatives with a lower and of its positives with
    a higher score, equal scores counting half; null without such rows.
    ``groups`` must have few values, such as the names of models.
    """
    counts = _checkpointed(score_label_counts(scored, score, label, groups))
    rows, buckets = _with_running_sums(counts, groups, n_buckets)
    totals = buckets.groupBy(*groups).agg(F.sum("bpos").alias("P"), F.sum("bneg").alias("N"))
    offsets = buckets.select(*groups, "bucket", "neg_before", "pos_before").join(totals, groups)
    below = F.col("neg_before") + F.col("neg_below_in") + F.col("neg") / 2.0
    above = F.col("P") - F.col("pos_before") - F.col("pos_below_in") - F.col("pos") / 2.0
    placed = rows.join(F.broadcast(offsets), [*groups, "bucket"]).select(
        *groups,
        "score",
        F.try_divide(below, F.col("N")).alias("negatives_below"),
        F.try_divide(above, F.col("P")).alias("positives_above"),
        (F.col("pos") + F.col("neg")).alias("n_rows"),
        (F.col("P") + F.col("N")).alias("n_all"),
    )
    return _checkpointed(placed)


def binned_auc(scored: DataFrame, score: Column | str, label: str = "label", n_bins: int = 1000) -> DataFrame:
    """Approximate AUC with scores grouped into at most ``n_bins`` bins.

    Bins are ranges of consecutive sorted scores of similar row counts (from
    approximate quantiles); rows in one bin count as tied. Only one pass for
    the quantiles and one aggregation to at most ``n_bins`` rows are needed.
    One row: ``n_pos, n_neg, auc``.
    """
    score = F.col(score) if isinstance(score, str) else score
    pairs = _checkpointed(
        scored.select(score.alias("score"), F.col(label).cast("double").alias("_label")).where(
            F.col("score").isNotNull() & F.col("_label").isin(0.0, 1.0)
        )
    )
    splits = quantile_splits(pairs, "score", n_bins)
    binned = Bucketizer(splits=splits, inputCol="score", outputCol="bin", handleInvalid="keep").transform(pairs)
    per_bin = binned.groupBy("bin").agg(
        F.count_if(F.col("_label") == 1.0).alias("pos"), F.count_if(F.col("_label") == 0.0).alias("neg")
    )
    # At most n_bins rows, so one ordered window is cheap.
    below = Window.partitionBy(F.lit(0)).orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    area = per_bin.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    empty = pairs.sparkSession.createDataFrame([(0, 0, 0.0)], "pos bigint, neg bigint, a double")
    total = (
        area.select("pos", "neg", (F.col("pos") * (F.col("neg_below") + F.col("neg") / 2.0)).alias("a"))
        .unionByName(empty)
        .agg(F.sum("pos").cast("bigint").alias("n_pos"), F.sum("neg").cast("bigint").alias("n_neg"), F.sum("a").alias("a"))
    )
    return total.select("n_pos", "n_neg", _auc_expr(F.col("a"), F.col("n_pos"), F.col("n_neg")).alias("auc"))


def prediction_pairs(scored: DataFrame, id_col: str = "ID", prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Scored rows narrowed to ``ID, prediction, label``."""
    return scored.select(id_col, F.col(prediction).cast("double").alias("prediction"), F.col(label).cast("double").alias("label"))


def prediction_auc(pairs: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """``tp, fp, tn, fn`` and the AUC of hard 0/1 predictions (balanced accuracy)."""
    p, y = F.col(prediction), F.col(label)
    c = pairs.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
    )
    tpr = F.col("tp") / (F.col("tp") + F.col("fn")).cast("double")
    tnr = F.col("tn") / (F.col("tn") + F.col("fp")).cast("double")
    both = ((F.col("tp") + F.col("fn")) > 0) & ((F.col("tn") + F.col("fp")) > 0)
    return c.select("tp", "fp", "tn", "fn", F.when(both, (tpr + tnr) / 2.0).alias("auc"))


def confusion_matrix(pairs: DataFrame, prediction: str = "prediction", label: str = "label") -> DataFrame:
    """Counts by actual (``label``) and predicted class, all four 0/1 cells.

    The four cells are a fixed grid, so the counts are one aggregation and
    the grid is formed from its single row.
    """
    p, y = F.col(prediction), F.col(label)
    c = pairs.agg(*[F.count_if((y == a) & (p == b)).alias(f"c{int(a)}{int(b)}") for a in (0.0, 1.0) for b in (0.0, 1.0)])
    cells = F.array(
        *[
            F.struct(F.lit(a).alias("label"), F.lit(b).alias("prediction"), F.col(f"c{int(a)}{int(b)}").alias("n"))
            for a in (0.0, 1.0)
            for b in (0.0, 1.0)
        ]
    )
    return c.select(F.inline(cells)).orderBy("label", "prediction")


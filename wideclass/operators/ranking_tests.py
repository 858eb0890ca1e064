"""Tell whether two models rank differently or their AUCs differ by chance.

Every row has a placement in each model: for a positive the share of negatives
scored below it, for a negative the share of positives scored above it. The AUC
is the positives' mean placement, and the spread of the rows' differences in
placement gives the standard error of the difference of two AUCs.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wideclass.operators.metrics import score_placements

Z_95 = 1.96
COMMON_SHARE = 1000  # at most this many scores of a model are each shared by more than 1/1000 of its rows


def row_placements(scored: DataFrame, names: list[str]) -> DataFrame:
    """``ID, label`` and a placement column ``p0, p1, ...`` for each model in ``names``.

    ``scored`` has a row ``model, ID, label, score`` for each model and row.
    Scores that many rows share are joined by broadcast, so no task gets them all.
    """
    keys = ["model", "score"]
    placed = score_placements(scored, "score", "label", ["model"])
    common = F.col("n_rows") * COMMON_SHARE > F.col("n_all")
    shared = F.broadcast(placed.where(common).drop("n_rows", "n_all"))
    own = placed.where(~common).drop("n_rows", "n_all")
    rows = scored.select(*keys, "ID", "label")
    each = rows.join(shared, keys).unionByName(rows.join(shared.select(*keys), keys, "left_anti").join(own, keys))
    placement = F.when(F.col("label") == 1, F.col("negatives_below")).otherwise(F.col("positives_above"))
    return each.groupBy("ID", "label").agg(
        *[F.max(F.when(F.col("model") == name, placement)).alias(f"p{i}") for i, name in enumerate(names)]
    )


def compare_rankings(scored: DataFrame, names: list[str]) -> DataFrame:
    """The difference of AUCs with its 95% confidence interval, for each pair of models.

    ``scored`` is as in :func:`row_placements`, with unique IDs. With one row in
    a class the error and the interval are null, with none the AUCs are too.
    """
    names = sorted(names)
    pairs = list(combinations(range(len(names)), 2))
    of = {c: (lambda value, c=c: F.when(F.col("label") == c, value)) for c in (0, 1)}
    totals = row_placements(scored, names).agg(
        F.count_if(F.col("label") == 1).alias("n_pos"),
        F.count_if(F.col("label") == 0).alias("n_neg"),
        *[F.avg(of[1](F.col(f"p{i}"))).alias(f"auc{i}") for i in range(len(names))],
        *[F.var_samp(of[c](F.col(f"p{a}") - F.col(f"p{b}"))).alias(f"v{c}_{a}_{b}") for c in of for a, b in pairs],
    )
    rows = [
        F.struct(
            F.lit(names[a]).alias("model_a"),
            F.lit(names[b]).alias("model_b"),
            "n_pos",
            "n_neg",
            F.col(f"auc{a}").alias("auc_a"),
            F.col(f"auc{b}").alias("auc_b"),
            (F.col(f"auc{a}") - F.col(f"auc{b}")).alias("difference"),
            F.sqrt(
                F.try_divide(F.col(f"v1_{a}_{b}"), F.col("n_pos")) + F.try_divide(F.col(f"v0_{a}_{b}"), F.col("n_neg"))
            ).alias("std_error"),
        )
        for a, b in pairs
    ]
    reach = Z_95 * F.col("std_error")
    return totals.select(F.inline(F.array(*rows))).select(
        "*", (F.col("difference") - reach).alias("lower"), (F.col("difference") + reach).alias("upper")
    )

"""Regression tests for behaviours of the original jobs that are easy to get wrong."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from tests.helpers import brute_auc
from wideclass.operators import features as feat
from wideclass.operators import metrics
from wideclass.operators.counts import balancing_ratio, with_class_weights


def frame(spark, x, y):
    rows = [(i, [float(v) for v in xi], float(yi)) for i, (xi, yi) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "ID bigint, features array<double>, label double").withColumn(
        "vector", array_to_vector("features")
    )


def test_weights_follow_the_margin_rule_not_inverse_frequency(spark):
    df = spark.createDataFrame([(i, 1.0 if i == 9 else 0.0) for i in range(10)], "ID bigint, label double")
    w = {r.label: r.class_weight for r in with_class_weights(df, balancing_ratio(df)).collect()}
    assert w[0.0] == pytest.approx(0.13) and w[1.0] == pytest.approx(0.87)


def test_ratio_outside_unit_interval_fails(spark):
    ones = spark.createDataFrame([(i, 1.0) for i in range(5)], "ID bigint, label double")
    with pytest.raises(Exception):
        balancing_ratio(ones).collect()
    with pytest.raises(Exception):
        balancing_ratio(ones.limit(0)).collect()


def test_pca_reads_unscaled_values(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=300) * 1000, rng.normal(size=300)])
    model = feat.fit_pca(frame(spark, x, np.zeros(300)), 1, 2)
    assert abs(model.pc.toArray()[0, 0]) > 0.999


def test_hard_prediction_auc_differs_from_score_auc(spark):
    rng = np.random.default_rng(6)
    s = rng.normal(size=400)
    y = (rng.random(400) < 1 / (1 + np.exp(-2 * s))).astype(float)
    df = spark.createDataFrame([(float(a), float(a > 1.5), float(b)) for a, b in zip(s, y)], "score double, prediction double, label double")
    by_score = metrics.exact_auc(df, "score").first().auc
    by_prediction = metrics.prediction_auc(df).first().auc
    assert by_score == pytest.approx(brute_auc(list(zip(s, y))))
    assert abs(by_score - by_prediction) > 0.05


def test_tree_is_ranked_by_leaf_probability(spark):
    from wideclass.operators import models
    from wideclass.plans.tuning import holdout_auc

    rng = np.random.default_rng(8)
    x = rng.uniform(-1, 1, size=(400, 2))
    y = (rng.random(400) < np.where(x[:, 0] > 0, 0.6, 0.1)).astype(float)
    df = frame(spark, x, y)
    model = models.decision_tree().fit(df)
    _, _, auc = holdout_auc(model, df)
    scored = model.transform(df).select(metrics.score_of("probability", 1).alias("p"), "label").collect()
    assert auc == pytest.approx(brute_auc([(r.p, r.label) for r in scored]))


def test_test_rows_never_move_the_scaler(spark):
    x = np.arange(20, dtype=float).reshape(10, 2)
    df = frame(spark, x, np.zeros(10)).withColumn("side", F.when(F.col("ID") < 6, "train").otherwise("test"))
    changed = df.withColumn("vector", F.when(F.col("side") == "test", array_to_vector(F.array(F.lit(1e6), F.lit(-1e6)))).otherwise(F.col("vector")))
    a = feat.fit_scaler(df.where(F.col("side") == "train"))
    b = feat.fit_scaler(changed.where(F.col("side") == "train"))
    assert list(a.mean.toArray()) == list(b.mean.toArray()) and list(a.std.toArray()) == list(b.std.toArray())

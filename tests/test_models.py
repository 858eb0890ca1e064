import math

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from wideclass.operators import models


def labelled(spark, x, y, w=None):
    rows = [(i, [float(v) for v in xi], float(yi), 1.0 if w is None else float(w[i])) for i, (xi, yi) in enumerate(zip(x, y))]
    df = spark.createDataFrame(rows, "ID bigint, features array<double>, label double, weight double")
    return df.withColumn("vector", array_to_vector("features"))


def planted(n=400, d=4, seed=1):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    p = 1 / (1 + np.exp(-(1.5 * x[:, 0] - x[:, 1] + 0.2)))
    y = (rng.random(n) < p).astype(float)
    return x, y


def test_ridge_gradient_vanishes(spark):
    x, y = planted()
    lam = 0.01
    model = models.logistic(reg_param=lam, tol=1e-10, max_iter=500).fit(labelled(spark, x, y))
    w, b = model.coefficients.toArray(), model.intercept
    # Spark's penalty is on standardised weights: lam/2 * sum (w_j * sd_j)^2.
    sd = x.std(axis=0, ddof=1)
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = x.T @ (p - y) / len(y) + lam * w * sd**2
    grad_b = np.mean(p - y)
    assert np.max(np.abs(grad_w)) < 1e-5 and abs(grad_b) < 1e-5


def test_equal_weights_change_nothing(spark):
    x, y = planted()
    plain = models.logistic(reg_param=0.01, tol=1e-10, max_iter=500).fit(labelled(spark, x, y))
    weighted = models.logistic(reg_param=0.01, tol=1e-10, max_iter=500, weight_col="weight").fit(labelled(spark, x, y, w=[0.3] * len(y)))
    assert np.allclose(plain.coefficients.toArray(), weighted.coefficients.toArray(), atol=1e-6)


def test_lasso_zeroes_noise_and_zero_penalty_ignores_mix(spark):
    x, y = planted(d=6)
    lasso = models.logistic(reg_param=0.05, elastic_net=1.0).fit(labelled(spark, x, y))
    assert sum(1 for c in lasso.coefficients.toArray() if c == 0.0) >= 2
    a = models.logistic(reg_param=0.0, elastic_net=1.0).fit(labelled(spark, x, y))
    b = models.logistic(reg_param=0.0, elastic_net=0.0).fit(labelled(spark, x, y))
    assert np.allclose(a.coefficients.toArray(), b.coefficients.toArray())


def test_multinomial_nb_matches_formula(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 4, size=(60, 3)).astype(float)
    y = (rng.random(60) < 0.3).astype(float)
    model = models.naive_bayes(model_type="multinomial").fit(labelled(spark, x, y))
    table = {(r.label, r.term): r.log_prob for r in models.multinomial_nb_terms(spark, model, ["a", "b", "c"]).collect()}
    for c in (0.0, 1.0):
        n_c = (y == c).sum()
        assert table[(c, "prior")] == pytest.approx(math.log(n_c + 1) - math.log(len(y) + 2))
        s = x[y == c].sum(axis=0)
        for j, name in enumerate("abc"):
            assert table[(c, name)] == pytest.approx(math.log(s[j] + 1) - math.log(s.sum() + 3))


def test_multinomial_nb_rejects_negative_values(spark):
    x = np.array([[1.0, -0.5], [0.0, 2.0]])
    with pytest.raises(Exception):
        models.naive_bayes(model_type="multinomial").fit(labelled(spark, x, [0.0, 1.0]))


def test_gaussian_nb_matches_formula(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(80, 3))
    y = (rng.random(80) < 0.4).astype(float)
    model = models.naive_bayes(model_type="gaussian").fit(labelled(spark, x, y))
    table = {(r.label, r.column_name): r for r in models.gaussian_nb_table(spark, model, ["a", "b", "c"]).collect()}
    eps = 1e-9 * x.var(axis=0).max()
    for c in (0.0, 1.0):
        xc = x[y == c]
        for j, name in enumerate("abc"):
            r = table[(c, name)]
            assert r.log_prior == pytest.approx(math.log(len(xc) / len(x)))
            assert r.mean == pytest.approx(xc[:, j].mean())
            assert r.variance == pytest.approx(xc[:, j].var() + eps)


def tree_checks(rows, max_depth=5):
    by = {(r.tree_id, r.node_id): r for r in rows}
    for (t, i), r in by.items():
        assert r.depth <= max_depth
        if r.split_feature is not None:
            left, right = by[(t, 2 * i + 1)], by[(t, 2 * i + 2)]
            assert left.n_rows + right.n_rows == r.n_rows
            assert left.depth == right.depth == r.depth + 1


def test_tree_recovers_planted_threshold(spark, tmp_path):
    rng = np.random.default_rng(4)
    x = rng.uniform(-1, 1, size=(500, 3))
    y = (x[:, 1] > 0.25).astype(float)
    model = models.decision_tree().fit(labelled(spark, x, y))
    rows = models.classification_nodes(spark, model, ["a", "b", "c"], str(tmp_path / "dt")).collect()
    root = [r for r in rows if r.node_id == 0][0]
    assert root.split_feature == "b" and abs(root.threshold - 0.25) < 0.1
    assert root.n_rows == 500
    tree_checks(rows)


def test_forest_and_boosting_reports(spark, tmp_path):
    x, y = planted(n=300)
    df = labelled(spark, x, y)
    forest = models.random_forest().fit(df)
    rows = models.classification_nodes(spark, forest, ["a", "b", "c", "d"], str(tmp_path / "rf")).collect()
    assert {r.tree_id for r in rows} == set(range(10))
    tree_checks(rows)
    gbt = models.boosted_trees().fit(df)
    nodes = models.boosted_nodes(spark, gbt, ["a", "b", "c", "d"], str(tmp_path / "gbt")).collect()
    assert {r.tree_id for r in nodes} == set(range(10))
    assert {r.tree_weight for r in nodes if r.tree_id == 0} == {1.0}
    assert {r.tree_weight for r in nodes if r.tree_id > 0} == {0.1}
    # Rebuild the probability of a few rows from the node table.
    by = {(r.tree_id, r.node_id): r for r in nodes}
    names = ["a", "b", "c", "d"]
    probs = gbt.transform(df).select(vector_to_array("probability")[1].alias("p")).orderBy(F.col("ID")).limit(20).collect()
    for xi, pr in zip(x[:20], probs):
        margin = 0.0
        for t in range(10):
            i = 0
            while by[(t, i)].split_feature is not None:
                r = by[(t, i)]
                i = 2 * i + 1 if xi[names.index(r.split_feature)] <= r.threshold else 2 * i + 2
            margin += by[(t, i)].tree_weight * by[(t, i)].leaf_value
        assert 1 / (1 + math.exp(-2 * margin)) == pytest.approx(pr.p, abs=1e-9)


def test_softmax_probabilities_and_coefficients(spark):
    x, y = planted(n=200, d=3)
    df = labelled(spark, x, y)
    model = models.logistic(reg_param=0.3, elastic_net=0.8, max_iter=10, family="multinomial").fit(df)
    probs = np.array([r.p for r in model.transform(df).select(vector_to_array("probability").alias("p")).orderBy("ID").collect()])
    assert np.allclose(probs.sum(axis=1), 1.0, atol=1e-9)
    terms = {(r.label, r.term): r.coefficient for r in models.multinomial_terms(spark, model, ["f0", "f1", "f2"]).collect()}
    logits = np.stack([[terms[(c, "intercept")] + sum(terms[(c, f"f{j}")] * xi[j] for j in range(3)) for c in (0.0, 1.0)] for xi in x])
    soft = np.exp(logits - logits.max(axis=1, keepdims=True))
    soft /= soft.sum(axis=1, keepdims=True)
    assert np.allclose(soft, probs, atol=1e-9)


def test_unscaled_terms_score_like_scaled(spark):
    from wideclass.operators import features as feat

    x, y = planted()
    x = x * np.array([1.0, 100.0, 0.01, 5.0]) + np.array([3.0, -50.0, 0.0, 1.0])
    df = labelled(spark, x, y)
    scaler = feat.fit_scaler(df)
    model = models.logistic("scaled_vec", reg_param=0.01).fit(scaler.transform(df))
    terms = {r.term: r.coefficient for r in models.unscaled_terms(spark, model, list("abcd"), scaler.mean.toArray(), scaler.std.toArray()).collect()}
    p_raw = 1 / (1 + np.exp(-(terms["intercept"] + x @ np.array([terms[n] for n in "abcd"]))))
    p_model = np.array([r.p for r in model.transform(scaler.transform(df)).select(vector_to_array("probability")[1].alias("p")).orderBy("ID").collect()])
    assert np.allclose(p_raw, p_model, atol=1e-9)

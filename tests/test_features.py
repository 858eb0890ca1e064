import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from wideclass.operators import features as feat


def vec_df(spark, rows):
    df = spark.createDataFrame([(i, [float(x) for x in r]) for i, r in enumerate(rows)], "ID bigint, features array<double>")
    return df.withColumn("vector", array_to_vector("features"))


def test_scaler_centres_and_scales(spark):
    df = vec_df(spark, [(1, 0), (2, 0), (3, 0)])
    model = feat.fit_scaler(df)
    out = [r.s for r in model.transform(df).select(vector_to_array("scaled_vec").alias("s")).orderBy("ID").collect()]
    assert out == [[-1.0, 0.0], [0.0, 0.0], [1.0, 0.0]]
    assert list(model.std.toArray()) == [1.0, 0.0]


def test_pca_one_component_is_not_centred(spark):
    df = vec_df(spark, [(1, 0), (2, 0), (3, 0)])
    model = feat.fit_pca(df, 1, 2)
    got = [r.projected[0] for r in feat.project(df, model).orderBy("ID").collect()]
    assert got == pytest.approx([1.0, 2.0, 3.0])


def test_pca_rejects_too_many_components(spark):
    with pytest.raises(ValueError):
        feat.fit_pca(vec_df(spark, [(1, 0), (2, 1)]), 300, 2)


def test_components_are_eigenvectors_of_the_covariance(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(200, 6)) @ rng.normal(size=(6, 6))
    x[:, 5] = x[:, 0]  # a copied column
    df = vec_df(spark, x.tolist())
    model = feat.fit_pca(df, 4, 6)
    table = feat.component_table(spark, model).toPandas()
    comps = np.stack([table[table.component == c].sort_values("position").loading.to_numpy() for c in range(1, 5)])
    cov = np.cov(x, rowvar=False)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    assert np.allclose(comps @ comps.T, np.eye(4), atol=1e-8)
    for c in range(4):
        lam = comps[c] @ cov @ comps[c]
        assert np.allclose(cov @ comps[c], lam * comps[c], atol=1e-6 * eig[0])
        assert comps[c][np.argmax(np.abs(comps[c]))] > 0
    ev = table.groupby("component").explained_variance.first().to_numpy()
    assert np.allclose(ev, eig[:4] / np.trace(cov))
    assert all(a >= b - 1e-12 for a, b in zip(ev, ev[1:]))
    proj = np.array([r.projected for r in feat.project(df, model).orderBy("ID").collect()])
    assert np.allclose(proj, x @ comps.T, rtol=1e-9, atol=1e-9)


def test_assembler_null_feature_fails_by_default(spark):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 3.0)], "ID bigint, a double, b double")
    with pytest.raises(Exception):
        feat.assemble(df, ["a", "b"], ["ID"]).collect()
    kept = feat.assemble(df, ["a", "b"], ["ID"], handle_invalid="skip").collect()
    assert [(r.ID, r.features) for r in kept] == [(2, [2.0, 3.0])]


def test_pca_fit_on_the_training_side_meets_the_checks(spark, sf001):
    from wideclass.plans import model_jobs
    from wideclass.plans.prepared import prepare_training

    table = model_jobs.pca_fit(spark, sf001).toPandas()
    prep = prepare_training(spark, sf001, "test_pca")
    x = np.array([r.features for r in prep.train_side(vector=False).select("features").collect()])
    cov = np.cov(x, rowvar=False)
    comps = np.stack([table[table.component == c].sort_values("position").loading.to_numpy() for c in range(1, 301)])
    ev = table.groupby("component").explained_variance.first().to_numpy()
    lam_max = np.linalg.eigvalsh(cov).max()
    assert np.abs(comps @ comps.T - np.eye(300)).max() < 1e-9
    assert np.abs(cov @ comps.T - comps.T * (ev * np.trace(cov))).max() < 1e-6 * lam_max
    assert all(a >= b - 1e-12 for a, b in zip(ev, ev[1:]))

import numpy as np
import pytest

from wideclass.operators.metrics import calibration_table
from wideclass.plans import model_jobs
from wideclass.plans.prepared import prepare_training
from wideclass.streaming.changelog import read_log, write_batch


@pytest.mark.parametrize("n_buckets", [1, 4])
def test_deciles_follow_strictly_lower_scores(spark, n_buckets):
    random = np.random.default_rng(3)
    rows = [(float(s), int(y)) for s, y in zip(random.integers(0, 40, 500) / 40, random.integers(0, 2, 500))]
    got = calibration_table(spark.createDataFrame(rows, "score double, y int"), "score", "y", n_buckets)
    scores = np.array([s for s, _ in rows])
    want = {}
    for score, y in rows:
        decile = 1 + 10 * int((scores < score).sum()) // len(rows)
        want.setdefault(decile, []).append((score, y))
    assert got.count() == len(want)
    for row in got.collect():
        own = want[row.decile]
        assert (row.n_rows, row.n_positive) == (len(own), sum(y for _, y in own))
        assert row.mean_score == pytest.approx(np.mean([s for s, _ in own]))


def test_weighted_fit_reaches_the_minimum_of_its_loss(spark, sf001):
    prep = prepare_training(spark, sf001, "test_weighted_fit")
    unit = model_jobs._ridge_model(prep, weighted=True)
    train = prep.train_side(vector=False).select("features", "label").toPandas()
    scaler, fitted = unit.stages[1], unit.stages[-1]
    x = np.stack(train.features) - scaler.mean.toArray()
    std = scaler.std.toArray()
    x = np.divide(x, std, out=np.zeros_like(x), where=std > 0)
    y = train.label.to_numpy()
    ratio = (y == 1).mean() + 0.03
    weight = np.where(y == 0, ratio, 1 - ratio)
    w = fitted.coefficients.toArray()
    error = weight * (1 / (1 + np.exp(-(x @ w + fitted.intercept))) - y)
    slope = x.T @ error / weight.sum() + fitted.getRegParam() * w
    assert np.abs(slope).max() < 1e-6


@pytest.mark.parametrize("form", ["{}", "file://{}"])
def test_change_log_is_read_by_any_form_of_its_path(spark, tmp_path, form):
    path = form.format(tmp_path / "log")
    rows = spark.createDataFrame([(1,)], "n int")
    assert read_log(spark, path, rows.schema).count() == 0
    write_batch(rows, path, 0)
    assert [tuple(r) for r in read_log(spark, path, rows.schema).collect()] == [(1, 0)]

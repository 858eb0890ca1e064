"""Grid, validation-split and component jobs against fits written out by hand."""

import math

import pytest
from pyspark.ml.feature import PCA
from pyspark.sql import functions as F

from tests.helpers import brute_auc
from wideclass.functions.hashing import uniform_hash
from wideclass.operators import models
from wideclass.plans import tuning_jobs, workflows
from wideclass.plans.prepared import prepare_training
from wideclass.plans.units import positive_probability, standardised_pipeline


def auc_of(model, rows) -> float:
    return brute_auc([(r.score, r.label) for r in positive_probability(model.transform(rows)).select("score", "label").collect()])


def unit(elastic_net, reg_param):
    return standardised_pipeline(models.logistic(reg_param=reg_param, elastic_net=elastic_net, max_iter=10))


@pytest.fixture(scope="module")
def searched(spark, sf001):
    """The grid of candidates, searched once for all tests."""
    return tuning_jobs.grid_search(spark, sf001)


@pytest.fixture
def reuse_grid(searched, monkeypatch):
    monkeypatch.setattr(tuning_jobs.tuning, "grid_table", lambda *args, **options: searched)


def test_grid_means_and_the_refitted_winner(spark, sf001, searched, reuse_grid):
    grid = {r.candidate: r for r in searched.collect()}
    assert {c: (r.elastic_net, r.reg_param) for c, r in grid.items()} == {1: (0.5, 0.05), 2: (0.5, 0.01), 3: (1.0, 0.05), 4: (1.0, 0.01)}
    data = prepare_training(spark, sf001, "test_grid").train_folds(0.7, 3)
    aucs = [auc_of(unit(0.5, 0.01).fit(data.where(F.col("fold") != f)), data.where(F.col("fold") == f)) for f in range(3)]
    mean = sum(aucs) / 3
    assert grid[2].mean_auc == pytest.approx(mean, abs=1e-6)
    assert grid[2].std_auc == pytest.approx(math.sqrt(sum((a - mean) ** 2 for a in aucs) / 3), abs=1e-6)

    best = max(grid.values(), key=lambda r: (r.mean_auc, -r.candidate))
    terms = tuning_jobs.best_model(spark, sf001).collect()
    assert {(r.elastic_net, r.reg_param) for r in terms} == {(best.elastic_net, best.reg_param)}
    fitted = unit(best.elastic_net, best.reg_param).fit(data).stages[-1]
    got = {r.term: r.coefficient for r in terms}
    assert len(got) == 337 and got["intercept"] == pytest.approx(fitted.intercept, abs=1e-6)
    assert sum(abs(c) for t, c in got.items() if t != "intercept") == pytest.approx(abs(fitted.coefficients.toArray()).sum(), abs=1e-6)


def test_validation_split_scores_each_candidate(spark, sf001):
    rows = tuning_jobs.train_validation_search(spark, sf001).collect()
    train = prepare_training(spark, sf001, "test_split").train_side(0.7, vector=False)
    u = uniform_hash("tvs", F.col("ID"))
    fit, valid = train.where(u < 0.75), train.where(u >= 0.75)
    assert {(r.n_fit, r.n_valid) for r in rows} == {(fit.count(), valid.count())}
    last = max(rows, key=lambda r: r.candidate)
    assert last.validation_auc == pytest.approx(auc_of(unit(1.0, 0.01).fit(fit), valid), abs=1e-6)


def test_component_sweep_and_component_workflow(spark, sf001):
    sweep = {r.k: r for r in tuning_jobs.pca_k_sweep(spark, sf001).collect()}
    assert set(sweep) == {3, 100, 200, 300}
    train, test = prepare_training(spark, sf001, "test_components").sides(0.6)
    pca = PCA(k=3, inputCol="vector", outputCol="three").fit(train)
    plain = models.logistic("three", reg_param=0.001, penalise_scaled=False).fit(pca.transform(train))
    assert sweep[3].auc == pytest.approx(auc_of(plain, pca.transform(test)), abs=1e-3)
    # Both jobs fit the same ridge on the same 300 components.
    whole = {r.metric: r.value for r in workflows.pca_logistic_workflow(spark, sf001).collect()}
    assert whole["test_auc"] == pytest.approx(sweep[300].auc, abs=1e-3)
    assert (whole["n_train"], whole["n_test"]) == (sweep[300].n_train, sweep[300].n_test)


def test_tuned_workflow_metrics_fit_together(spark, sf001, reuse_grid):
    m = {r.metric: r.value for r in workflows.tuned_logistic_workflow(spark, sf001).collect()}
    assert m["tp"] + m["fp"] + m["tn"] + m["fn"] == m["n_test"]
    recalls = m["tp"] / (m["tp"] + m["fn"]), m["tn"] / (m["tn"] + m["fp"])
    assert m["balanced_accuracy"] == pytest.approx(sum(recalls) / 2)
    train, test = prepare_training(spark, sf001, "test_tuned").sides(0.7, vector=False)
    assert (m["n_train"], m["n_test"]) == (train.count(), test.count())
    best = unit(m["best_elastic_net"], m["best_reg_param"]).fit(train)
    assert m["auc_scores"] == pytest.approx(auc_of(best, test), abs=1e-6)

import os

import pytest

from tests.conftest import data_root
from wideclass.plans import model_jobs, workflows
from wideclass.plans.prepared import prepare_training


def test_unweighted_fit_equals_the_flagship(spark, sf001):
    effect = {r.model: r for r in workflows.class_weight_effect(spark, sf001).collect()}
    flagship = model_jobs.holdout_ridge(spark, sf001).first()
    assert effect["unweighted"].auc == pytest.approx(flagship.auc, abs=1e-6)
    assert effect["weighted"].n_test == flagship.n_test and effect["weighted"].n_train == flagship.n_train
    clean = prepare_training(spark, sf001, "test_counts").clean.count()
    assert flagship.n_train + flagship.n_test == clean


def test_five_models_on_one_split_meet_the_floor(spark):
    sf01 = os.path.join(data_root(), "sf0.1")
    rows = {r.model: r for r in workflows.compare_models(spark, sf01).collect()}
    assert set(rows) == {"logistic", "decision_tree", "random_forest", "boosted_trees", "naive_bayes"}
    assert len({(r.n_train, r.n_test) for r in rows.values()}) == 1
    assert rows["logistic"].n_train >= 2000 and rows["logistic"].auc >= 0.6
    assert all(0.0 <= r.auc <= 1.0 for r in rows.values())

import math

import pytest
from pyspark.sql import functions as F

from tests.helpers import brute_auc
from wideclass.plans import tuning
from wideclass.plans.prepared import prepare_training
from wideclass.plans.units import CHECKED_IN_REG, positive_probability, ridge_unit


def test_best_candidate_prefers_first_of_ties_and_skips_nulls(spark):
    grid = spark.createDataFrame(
        [(1, 0.5, 0.05, None, None), (2, 0.5, 0.01, 0.7, 0.0), (3, 1.0, 0.05, 0.7, 0.0), (4, 1.0, 0.01, 0.6, 0.0)],
        "candidate int, elastic_net double, reg_param double, mean_auc double, std_auc double",
    )
    assert tuning.best_candidate(grid).first().candidate == 2


def test_fold_scores_equal_a_hand_written_loop(spark, sf0001):
    prep = prepare_training(spark, sf0001, "test_folds")
    data = prep.train_folds(0.6, 3)
    got = tuning.fold_scores(ridge_unit(reg_param=CHECKED_IN_REG), data, 3)
    for f, n_fit, n_valid, auc in got:
        fit = data.where(F.col("fold") != f)
        valid = data.where(F.col("fold") == f)
        model = ridge_unit(reg_param=CHECKED_IN_REG).fit(fit)
        pairs = [(r.score, r.label) for r in positive_probability(model.transform(valid)).select("score", "label").collect()]
        assert n_fit == fit.count() and n_valid == len(pairs)
        want = brute_auc(pairs)
        assert (auc is None and want is None) or auc == pytest.approx(want, abs=1e-6)


def test_mean_needs_every_fold():
    assert tuning.mean_defined([0.5, 0.7]) == pytest.approx(0.6)
    assert tuning.mean_defined([0.5, None]) is None
    assert tuning.mean_defined([0.5, math.nan]) is None

import numpy as np
import pandas as pd

from wideclass.plans import export_jobs
from wideclass.plans.prepared import prepare_training


def test_quantiles_meet_the_rank_bound(spark, sf001):
    prep = prepare_training(spark, sf001, "test_quantiles")
    x = np.array([r.features for r in prep.train_side(vector=False).select("features").collect()])
    n = len(x)
    got = export_jobs.feature_quantiles_approx(spark, sf001).toPandas()
    assert len(got) == 336 * 9
    for r in got.itertuples():
        col = x[:, r.position - 1]
        assert r.value in set(col)
        below, at_or_below = (col < r.value).sum(), (col <= r.value).sum()
        assert below <= r.probability * n + 0.001 * n
        assert at_or_below >= r.probability * n - 0.001 * n


def test_distinct_estimates_within_five_percent(spark, sf001):
    exact = export_jobs.feature_profile(spark, sf001).select("position", "n_distinct").toPandas()
    est = export_jobs.feature_distinct_approx(spark, sf001).select("position", "approx_distinct").toPandas()
    both = exact.merge(est, on="position")
    assert len(both) == 336
    assert ((both.approx_distinct - both.n_distinct).abs() <= np.ceil(0.05 * both.n_distinct)).all()


def test_profile_laws(spark, odd_dir):
    prof = export_jobs.feature_profile(spark, odd_dir).toPandas()
    n = len(pd.read_parquet(f"{odd_dir}/satisfaction_train.parquet"))
    assert (prof.n_rows == n).all()
    some = prof[prof.n_null < prof.n_rows]
    assert ((some["min"] <= some["mean"] + 1e-9) & (some["mean"] <= some["max"] + 1e-9)).all()

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import brute_auc
from wideclass.operators import metrics


def scored(spark, pairs, groups=None):
    if groups is None:
        return spark.createDataFrame(pairs, "score double, label double")
    return spark.createDataFrame([(g, s, y) for (s, y), g in zip(pairs, groups)], "g string, score double, label double")


def auc_of(spark, pairs, **kw):
    return metrics.exact_auc(scored(spark, pairs), "score", **kw).first()


def test_tie_counts_half(spark):
    pairs = [(0.9, 1.0), (0.8, 1.0), (0.8, 0.0), (0.4, 0.0), (0.3, 1.0), (0.1, 0.0)]
    row = auc_of(spark, pairs)
    assert (row.n_pos, row.n_neg) == (3, 3)
    assert row.auc == pytest.approx(13 / 18)


def test_hard_predictions_are_balanced_accuracy(spark):
    # TN 4, FP 3, FN 1, TP 2
    rows = [(0.0, 0.0)] * 4 + [(1.0, 0.0)] * 3 + [(0.0, 1.0)] * 1 + [(1.0, 1.0)] * 2
    pairs = spark.createDataFrame(rows, "prediction double, label double")
    cm = [(r.label, r.prediction, r.n) for r in metrics.confusion_matrix(pairs).collect()]
    assert cm == [(0.0, 0.0, 4), (0.0, 1.0, 3), (1.0, 0.0, 1), (1.0, 1.0, 2)]
    hard = metrics.prediction_auc(pairs).first()
    assert hard.auc == pytest.approx(13 / 21)
    exact = metrics.exact_auc(pairs, "prediction").first()
    assert exact.auc == pytest.approx(13 / 21)


def test_confusion_matrix_keeps_empty_cells(spark):
    pairs = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "prediction double, label double")
    cm = metrics.confusion_matrix(pairs).collect()
    assert [(r.label, r.prediction) for r in cm] == [(0.0, 0.0), (0.0, 1.0), (1.0, 0.0), (1.0, 1.0)]
    assert sum(r.n for r in cm) == 2


@pytest.mark.parametrize("n_buckets", [1, 3, 16])
def test_matches_all_pairs_count(spark, n_buckets):
    rng = random.Random(7)
    pairs = [(float(rng.randint(0, 30)), float(rng.random() < 0.3)) for _ in range(400)]
    row = auc_of(spark, pairs, n_buckets=n_buckets)
    assert row.auc == pytest.approx(brute_auc(pairs), abs=1e-12)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 5), st.booleans()), min_size=1, max_size=40))
def test_property_matches_all_pairs_count(spark, items):
    pairs = [(float(s), 1.0 if y else 0.0) for s, y in items]
    row = auc_of(spark, pairs, n_buckets=4)
    want = brute_auc(pairs)
    if want is None:
        assert row.auc is None
    else:
        assert row.auc == pytest.approx(want, abs=1e-12)


def test_increasing_transform_and_reversal(spark):
    rng = random.Random(3)
    pairs = [(rng.gauss(0, 1) + y, y) for y in (float(rng.random() < 0.2) for _ in range(300))]
    base = auc_of(spark, pairs).auc
    moved = auc_of(spark, [(2 * s + 5, y) for s, y in pairs]).auc
    flipped = auc_of(spark, [(-s, y) for s, y in pairs]).auc
    assert moved == pytest.approx(base)
    assert flipped == pytest.approx(1 - base)


def test_one_class_gives_null(spark):
    row = auc_of(spark, [(0.1, 0.0), (0.5, 0.0)])
    assert row.n_pos == 0 and row.n_neg == 2 and row.auc is None
    assert metrics.roc_curve(scored(spark, [(0.1, 0.0), (0.5, 0.0)]), "score").count() == 0


def test_empty_input_gives_one_null_row(spark):
    row = metrics.exact_auc(spark.createDataFrame([], "score double, label double"), "score").first()
    assert (row.n_pos, row.n_neg, row.auc) == (0, 0, None)


def test_grouped_auc_matches_per_group(spark):
    rng = random.Random(11)
    pairs = [(float(rng.randint(0, 9)), float(rng.random() < 0.4)) for _ in range(300)]
    groups = [rng.choice("abc") for _ in pairs]
    got = {r.g: r.auc for r in metrics.exact_auc(scored(spark, pairs, groups), "score", groups=["g"], n_buckets=3).collect()}
    for g in "abc":
        want = brute_auc([p for p, gg in zip(pairs, groups) if gg == g])
        assert got[g] == pytest.approx(want)


def test_roc_points_and_area(spark):
    rng = random.Random(5)
    pairs = [(float(rng.randint(0, 20)), float(rng.random() < 0.3)) for _ in range(250)]
    roc = metrics.roc_curve(scored(spark, pairs), "score", n_buckets=4).collect()
    origin = [r for r in roc if r.threshold is None]
    assert [(r.fpr, r.tpr) for r in origin] == [(0.0, 0.0)]
    pts = sorted((r for r in roc if r.threshold is not None), key=lambda r: -r.threshold)
    assert len(pts) == len({s for s, _ in pairs})
    assert (pts[-1].fpr, pts[-1].tpr) == (1.0, 1.0)
    curve = [(0.0, 0.0)] + [(r.fpr, r.tpr) for r in pts]
    assert all(b[0] >= a[0] and b[1] >= a[1] for a, b in zip(curve, curve[1:]))
    area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(curve, curve[1:]))
    assert area == pytest.approx(brute_auc(pairs))


def test_binned_auc_is_close_to_exact(spark):
    rng = random.Random(9)
    pairs = [(rng.gauss(0, 1) + 0.8 * y, y) for y in (float(rng.random() < 0.1) for _ in range(3000))]
    pairs += [(0.0, float(i % 7 == 0)) for i in range(500)]  # a large tie
    df = scored(spark, pairs)
    exact = metrics.exact_auc(df, "score").first().auc
    binned = metrics.binned_auc(df, "score", n_bins=1000).first()
    assert abs(binned.auc - exact) < 0.005
    assert binned.n_pos == sum(1 for _, y in pairs if y == 1)


def test_rows_without_score_or_with_other_labels_are_left_out(spark):
    df = spark.createDataFrame([(None, 1.0), (0.3, -1.0), (0.5, 1.0), (0.2, 0.0)], "score double, label double")
    row = metrics.exact_auc(df, "score").first()
    assert (row.n_pos, row.n_neg, row.auc) == (1, 1, 1.0)


def test_vector_slot_score(spark):
    from pyspark.ml.linalg import Vectors

    df = spark.createDataFrame(
        [(Vectors.dense([0.9, 0.1]), 0.0), (Vectors.dense([0.2, 0.8]), 1.0)], ["probability", "label"]
    )
    assert metrics.exact_auc(df, metrics.score_of("probability", 1)).first().auc == 1.0
    assert df.select(metrics.score_of("probability", 1).alias("s")).where(F.col("s") > 0.5).count() == 1

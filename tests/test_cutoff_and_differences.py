import math
import random
from itertools import combinations
from statistics import mean, variance

import pytest

from tests.helpers import brute_auc
from wideclass.operators.metrics import best_cutoff
from wideclass.operators.ranking_tests import compare_rankings
from wideclass.plans import tuning_jobs, workflows

SCORED = "model string, ID bigint, label double, score double"


def balanced_accuracy(pairs, cutoff):
    share = lambda rows: sum(rows) / len(rows)
    return (share([s > cutoff for s, y in pairs if y == 1]) + share([s <= cutoff for s, y in pairs if y == 0])) / 2


@pytest.mark.parametrize("buckets", [None, 7])
def test_no_cutoff_is_better(spark, buckets):
    draw = random.Random(4)
    pairs = [(round(draw.betavariate(2 + y, 9), 2), float(y)) for y in (int(draw.random() < 0.1) for _ in range(800))]
    scored = spark.createDataFrame(pairs, "score double, label double")
    got = best_cutoff(scored, "score", n_buckets=buckets)
    assert balanced_accuracy(pairs, got) == max(balanced_accuracy(pairs, s) for s in {0.0, *(s for s, _ in pairs)})
    near = [(0.5, 0.0), (math.nextafter(0.5, 1), 1.0)]  # no double lies between these scores
    assert best_cutoff(spark.createDataFrame(near, scored.schema), "score") == 0.5
    assert best_cutoff(scored.where("label = 0"), "score") is None


def test_differences_match_all_pairs_of_rows(spark):
    draw = random.Random(5)
    labels = [float(draw.random() < 0.2) for _ in range(500)]
    scores = {  # made-up models: one with few distinct scores, one that knows nothing
        "tree": [draw.choice([0.1, 0.4]) + 0.2 * y for y in labels],
        "fine": [draw.gauss(y, 1) for y in labels],
        "none": [0.5] * 500,
    }
    rows = [(m, i, labels[i], s) for m, own in scores.items() for i, s in enumerate(own)]
    scored = spark.createDataFrame(rows, SCORED).repartition(5)
    got = {(r.model_a, r.model_b): r for r in compare_rankings(scored, list(scores)).collect()}
    assert list(got) == list(combinations(sorted(scores), 2))

    def placement(own, i):
        wins = [(own[i] > s) + (own[i] == s) / 2 for s, y in zip(own, labels) if y != labels[i]]
        return mean(wins) if labels[i] else 1 - mean(wins)

    placed = {m: [placement(own, i) for i in range(500)] for m, own in scores.items()}
    for (a, b), row in got.items():
        error = 0.0
        for c in (0, 1):
            apart = [p - q for p, q, y in zip(placed[a], placed[b], labels) if y == c]
            error += variance(apart) / len(apart)
        assert math.isclose(row.auc_a, brute_auc(list(zip(scores[a], labels))), abs_tol=1e-12)
        assert math.isclose(row.difference, row.auc_a - row.auc_b, abs_tol=1e-12)
        assert math.isclose(row.std_error, math.sqrt(error), abs_tol=1e-12)
        assert math.isclose(row.upper - row.lower, 2 * 1.96 * row.std_error, abs_tol=1e-12)

    first = labels.index(1.0)
    one = compare_rankings(scored.where(f"label = 0 or ID = {first}"), list(scores)).collect()
    assert all(r.n_pos == 1 and r.auc_a is not None and r.std_error is None and r.lower is None for r in one)
    for missing in (0, 1):
        none = compare_rankings(scored.where(f"label <> {missing}"), list(scores)).collect()
        assert len(none) == 3 and all(r.auc_a is None and r.difference is None for r in none)


def test_jobs_on_the_training_table(spark, sf001):
    rules = {r.rule: r for r in tuning_jobs.score_cutoff(spark, sf001).collect()}
    assert rules["default"].cutoff == 0.5 and 0 <= rules["chosen"].cutoff <= 1
    assert rules["chosen"].valid_balanced_accuracy >= rules["default"].valid_balanced_accuracy
    assert len({r.tp + r.fn for r in rules.values()}) == 1 and len({r.tn + r.fp for r in rules.values()}) == 1
    pairs = workflows.auc_differences(spark, sf001)
    assert [f"{f.name} {f.dataType.simpleString()}" for f in pairs.schema] == workflows.DIFFERENCE_SCHEMA.split(", ")
    rows = pairs.collect()
    assert len(rows) == 21 and all(r.model_a < r.model_b and r.lower <= r.difference <= r.upper for r in rows)
    ridge = tuning_jobs.prepare_training(spark, sf001, "test_differences")
    assert {r.n_pos + r.n_neg for r in rows} == {ridge.sides(0.6, vector=False)[1].count()}


def test_no_rows_without_both_classes(spark, odd_dir):
    assert tuning_jobs.score_cutoff(spark, odd_dir).count() == 0
    assert workflows.auc_differences(spark, odd_dir).count() == 0

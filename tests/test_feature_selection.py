import math
import random

from tests.helpers import brute_auc
from wideclass.operators.features import assemble
from wideclass.operators.selection import redundant_features, screen_features, without_features
from wideclass.plans import feature_jobs
from wideclass.plans.prepared import prepare_training
from wideclass.sources.sparse_lines import LINE_PATTERN, read_lines, write_lines

CLEAN = "ID bigint, label double, features array<double>"


def test_every_feature_is_ranked_as_alone(spark, sf0001):
    got = feature_jobs.feature_screening(spark, sf0001).collect()
    train = prepare_training(spark, sf0001, "test_screening").train_side(vector=False).collect()
    assert sorted(row.position for row in got) == list(range(1, 337))
    for row in got[::7]:
        want = brute_auc([(r.features[row.position - 1], r.label) for r in train])
        assert math.isclose(row.auc, want, abs_tol=1e-12)
    one_class = spark.createDataFrame([(1, 0.0, [1.0, 2.0])], CLEAN)
    for rows in (one_class, one_class.limit(0)):
        assert [tuple(r) for r in screen_features(rows, ["a", "b"]).orderBy("position").collect()] == [(1, "a", None), (2, "b", None)]


def test_redundant_features(spark):
    draw = random.Random(2)
    rows = []
    for i in range(500):  # made-up rows with a copy, a near copy, constants, NaN and signed zeros
        x, y = draw.choice([0.0, 1.5, float("nan")]), float(draw.randrange(9))
        near = x if i != 77 else 3.25
        rows.append((i, 0.0, [x, 7.0, y, near, -0.0 if x == 0 else x, float("nan"), y, 0.0 if i % 2 else -0.0]))
    clean = spark.createDataFrame(rows, CLEAN).repartition(5)
    names = list("abcdefgh")
    got = sorted(tuple(row) for row in redundant_features(clean, names).collect())
    assert got == [
        (2, "b", "constant", None),
        (5, "e", "copy", "a"),
        (6, "f", "constant", None),
        (7, "g", "copy", "c"),
        (8, "h", "constant", None),
    ]
    assert redundant_features(clean.limit(0), names).collect() == []
    pruned = without_features(clean, names, {row[1] for row in got})
    assert len(pruned.first().features) == 3 and redundant_features(pruned, list("acd")).collect() == []


def test_sparse_files_keep_every_double(spark, tmp_path):
    # Made-up values at the edges of what a double holds.
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, -1e-7, 9999999999.0, -0.0, 0.0, 1 / 3, 123456789.123456789]
    rows = [(i, float(i % 2), values[i:] + values[:i]) for i in range(9)] + [(9, 1.0, [0.0] * 9), (10, 0.0, [0.0] * 9)]
    odd = [(11, 1.0, [math.nan] * 9), (12, 0.0, [math.inf] + [0.0] * 8)]
    for files in (1, 4):
        folder = str(tmp_path / f"files-{files}")
        write_lines(spark.createDataFrame(rows + odd, CLEAN).repartition(files), folder)
        back = []
        for row in read_lines(spark, folder).collect():
            features = [0.0] * 9
            for i, value in zip(row.indices, row["values"]):
                features[i] = value
            back.append((row.label, features))
        assert sorted(back) == sorted((label, [v + 0.0 for v in features]) for _, label, features in rows)


def test_rows_with_nan_are_not_rows_with_null(spark):
    raw = spark.createDataFrame([(1, 2.0, 3), (2, None, 3), (3, math.nan, 3), (4, 1.0, None)], "ID bigint, a double, b int")
    kept = assemble(raw, ["a", "b"], ["ID"], handle_invalid="skip").collect()
    assert sorted(row.ID for row in kept) == [1, 3]


def test_reading_sparse_files_checks_each_line_once(spark, tmp_path):
    folder = str(tmp_path / "lines")
    write_lines(spark.createDataFrame([(1, 1.0, [0.0, 2.5])], CLEAN), folder)
    plan = read_lines(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(LINE_PATTERN) == 1

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from wideclass import session
from wideclass.operators.features import fit_scaler, packed_vectors, with_vector
from wideclass.plans import prepared, tuning_jobs, workflows
from wideclass.plans.units import positive_probability, ridge_unit


def test_no_file_of_the_clean_table_holds_too_many_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(prepared, "WIDE_ROWS_PER_FILE", 20)
    clean = prepared.prepare_training(spark, sf0001, "test_wide_rows").clean
    files = clean.groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(row["count"] for row in files) <= 20


def test_bounded_files_keep_every_row(spark, tmp_path):
    table = session.write_table(spark.range(0, 50, 1, 2), str(tmp_path / "table"), rows_per_file=7)
    assert sorted(row.id for row in table.collect()) == list(range(50))


def test_scores_do_not_depend_on_centring(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(3.0, 2.0, (200, 4)) * (rng.random((200, 4)) < 0.3)
    y = (x[:, 0] + rng.normal(0, 1, 200) > 1).astype(float)
    rows = [(i, float(y[i]), [float(v) for v in x[i]]) for i in range(200)]
    data = spark.createDataFrame(rows, "ID bigint, label double, features array<double>")
    centred, sparse = (positive_probability(ridge_unit(centred=c).fit(data).transform(data)).orderBy("ID") for c in (True, False))
    zeros = sparse.where(F.element_at("features", 1) == 0).select("scaled_vec").first().scaled_vec
    assert zeros[0] == 0
    assert [r.score for r in sparse.collect()] == pytest.approx([r.score for r in centred.collect()], abs=1e-8)


def test_packed_vectors_hold_only_what_is_not_zero(spark):
    rows = spark.createDataFrame([(1.0, [0.0] * 9 + [2.0]), (0.0, [1.0, float("nan")] * 5)], "label double, features array<double>")
    scaled = fit_scaler(with_vector(rows), with_mean=False).transform(with_vector(rows))
    packed = packed_vectors(scaled, "scaled_vec")
    assert packed.columns == ["label", "scaled_vec"] and packed.count() == 2
    assert isinstance(packed.where("label = 1").first().scaled_vec, SparseVector)


def test_no_task_of_a_shared_split_holds_too_many_rows(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "WIDE_ROWS_PER_TASK", 20)
    prep = prepared.prepare_training(spark, sf0001, "test_shared_split")
    train, test = workflows.shared_split(prep)
    assert train.count() + test.count() == prep.clean.count()
    tasks = train.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 1 and max(row["count"] for row in tasks) <= 40


def test_fits_do_not_shuffle_the_shared_split_again(spark, sf0001, monkeypatch):
    monkeypatch.setattr(session, "WIDE_ROWS_PER_TASK", 20)
    train, _ = workflows.shared_split(prepared.prepare_training(spark, sf0001, "test_shared_split"))
    assert train.rdd.getNumPartitions() > 1
    assert "Exchange" not in train._jdf.queryExecution().executedPlan().toString()


def test_all_models_score_the_rows_in_one_pass(spark, tmp_path):
    rng = np.random.default_rng(6)
    rows = [(i, float(i % 3 == 0), [float(v) for v in rng.normal(i % 3, 1, 4)]) for i in range(90)]
    data = with_vector(spark.createDataFrame(rows, "ID bigint, label double, features array<double>"))
    table = session.write_table(fit_scaler(data).transform(data), str(tmp_path / "rows"))
    fitted = {name: workflows._estimator(name).fit(table) for name in workflows.MODEL_NAMES}
    scored = workflows.scores_by_model(fitted, table)
    assert scored._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    got = {(r.model, r.ID): (r.label, r.score) for r in scored.collect()}
    own = {(n, r.ID): (r.label, r.score) for n, m in fitted.items() for r in positive_probability(m.transform(table)).collect()}
    assert got == own and len(got) == 90 * len(fitted)


def test_shared_split_keeps_zeros_sparse_and_values_whole(spark, sf0001):
    prep = prepared.prepare_training(spark, sf0001, "test_shared_split")
    train, test = workflows.shared_split(prep)
    rows = train.unionByName(test).join(prep.clean.select("ID", "features"), "ID").select("vector", "features").collect()
    assert rows and all(isinstance(row.vector, SparseVector) and list(row.vector.toArray()) == row.features for row in rows)


def test_candidates_are_compared_on_packed_rows(spark, sf0001, monkeypatch):
    seen = []
    monkeypatch.setattr(tuning_jobs.tuning, "grid_table", lambda spark, pipeline, grid, data: seen.append(data))
    prep = prepared.prepare_training(spark, sf0001, "test_packed_folds")
    _, data = tuning_jobs._tuned(prep)
    rows = seen[0].join(data.select("ID", "features", F.col("fold").alias("own")), "ID").collect()
    assert len(rows) == data.count() > 0
    assert all(isinstance(r.vector, SparseVector) and list(r.vector.toArray()) == r.features and r.fold == r.own for r in rows)

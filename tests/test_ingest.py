import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from wideclass.plans import export_jobs
from wideclass.plans.prepared import prepare_training
from wideclass.sources.catalog_check import SchemaMismatch, schema_problems
from wideclass.sources.training_export import checked_ids, clean_rows, quarantined_rows


def small_export(spark):
    # Invented rows: ID 1 clean and repeated, 2 conflicting, 3 bad label,
    # 4 null feature, 5 null label, 6 clean.
    rows = [
        (1, 10, 1.5, 0), (1, 10, 1.5, 0),
        (2, 3, 0.0, 1), (2, 3, 9.9, 1),
        (3, 4, 2.0, -1),
        (4, None, 2.0, 1),
        (5, 1, 1.0, None),
        (6, -999999, 9999999999.0, 1),
    ]
    return spark.createDataFrame(rows, "ID bigint, a int, b double, TARGET int")


def test_small_export_verdicts(spark):
    checked = checked_ids(small_export(spark), ["a", "b"])
    clean = {r.ID: (r.label, tuple(r.features)) for r in clean_rows(checked).collect()}
    assert clean == {1: (0.0, (10.0, 1.5)), 6: (1.0, (-999999.0, 9999999999.0))}
    rejected = {r.ID: (r.reason, r.n_rows) for r in quarantined_rows(checked).collect()}
    assert rejected == {2: ("conflict", 2), 3: ("bad_label", 1), 4: ("null_feature", 1), 5: ("bad_label", 1)}


def test_every_id_lands_once(spark, odd_dir):
    prep = prepare_training(spark, odd_dir, "test_ingest")
    raw_ids = {r.ID for r in spark.read.parquet(os.path.join(odd_dir, "satisfaction_train.parquet")).select("ID").distinct().collect()}
    clean = [r.ID for r in prep.clean.select("ID").collect()]
    rejected = [r.ID for r in prep.quarantine.select("ID").collect()]
    assert len(clean) == len(set(clean)) and len(rejected) == len(set(rejected))
    assert set(clean).isdisjoint(rejected)
    assert set(clean) | set(rejected) == raw_ids
    assert all(len(r.features) == 336 for r in prep.clean.limit(50).collect())


def test_matches_reference_statements(spark, sf001):
    con = duck(sf001)
    prep = prepare_training(spark, sf001, "test_ingest_sql")
    assert_same_rows(prep.clean, con, export_jobs.TRAIN_INGEST_SQL)
    assert_same_rows(prep.quarantine, con, export_jobs.TRAIN_QUARANTINE_SQL)


def test_schema_problems_are_listed(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("b", T.IntegerType()), T.StructField("a", T.LongType()), T.StructField("z", T.IntegerType())])
    problems = {(c, p) for _, c, p, _, _ in schema_problems("t", schema, [("a", "bigint"), ("b", "double"), ("c", "int")])}
    assert problems == {("b", "wrong_type"), ("b", "wrong_position"), ("a", "wrong_position"), ("c", "missing"), ("z", "unexpected")}


def test_conforming_exports_have_no_problems(spark, sf001):
    assert export_jobs.feature_catalog_check(spark, sf001).count() == 0


def test_wrong_export_fails_ingest(spark, sf001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf001, "satisfaction_train.parquet")).withColumn("age", F.col("age").cast("double"))
    bad_dir = str(tmp_path)
    raw.write.parquet(os.path.join(bad_dir, "satisfaction_train.parquet"))
    spark.read.parquet(os.path.join(sf001, "feature_catalog.parquet")).write.parquet(os.path.join(bad_dir, "feature_catalog.parquet"))
    with pytest.raises(SchemaMismatch):
        prepare_training(spark, bad_dir, "test_bad")


def test_positional_choice_refuses_label_leak():
    from wideclass.functions.columns import features_by_position

    assert [c for _, c in features_by_position(["ID", "x", "y", "TARGET", "label"])] == ["x", "y"]
    with pytest.raises(ValueError):
        features_by_position(["x", "ID", "y", "TARGET", "label"])


def test_csv_round_trip(spark, sf0001):
    from wideclass.session import new_run_dir
    from wideclass.sources.csv_stage import stage_and_read_csv, with_key_as_bigint

    raw = spark.read.parquet(os.path.join(sf0001, "satisfaction_train.parquet"))
    back = with_key_as_bigint(stage_and_read_csv(raw, new_run_dir(spark, "test_csv")))
    types = dict(back.dtypes)
    assert types["region_code"] == "int" and types["amt_001"] == "double"
    cols = raw.columns
    recast = back.select(*[F.col(c).cast(t) for c, t in raw.dtypes])
    assert recast.exceptAll(raw.select(*cols)).count() == 0
    assert raw.select(*cols).exceptAll(recast).count() == 0


def test_csv_inference_widths(spark, tmp_path):
    from wideclass.sources.csv_stage import inferred_type, read_csv, write_csv

    df = spark.createDataFrame([(2, 1.5, 9999999999, None), (-999999, 2.0, 1, None)], "a int, b double, c bigint, d string")
    write_csv(df, str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"))
    assert [inferred_type(f.dataType) for f in back.schema.fields] == ["int", "double", "bigint", "string"]

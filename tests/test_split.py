import hashlib

import duckdb
from pyspark.sql import functions as F

from wideclass.functions.hashing import uniform_hash, uniform_hash_sql
from wideclass.operators.split import assign_fold, assign_side


def python_u(salt: str, key: int) -> float:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32


def test_uniform_hash_is_portable(spark):
    keys = [0, 1, 7, 123456789, 5000001663, -3]
    got = {r.k: r.u for r in spark.createDataFrame([(k,) for k in keys], "k bigint").select("k", uniform_hash("split", "k").alias("u")).collect()}
    con = duckdb.connect()
    for k in keys:
        assert got[k] == python_u("split", k)
        assert con.execute(f"SELECT {uniform_hash_sql('split', str(k))}").fetchall()[0][0] == got[k]


def test_sides_are_disjoint_complete_and_stable(spark):
    df = spark.range(0, 5000).withColumnRenamed("id", "ID")
    a = {r.ID: r.side for r in assign_side(df, 0.6).collect()}
    b = {r.ID: r.side for r in assign_side(df.repartition(7).orderBy(F.rand(1)), 0.6).collect()}
    assert a == b and len(a) == 5000
    share = sum(1 for s in a.values() if s == "train") / 5000
    assert 0.57 < share < 0.63
    wider = {r.ID: r.side for r in assign_side(df, 0.7).collect()}
    assert all(wider[k] == "train" for k, s in a.items() if s == "train")


def test_folds_cover_and_do_not_move(spark):
    df = spark.range(0, 3000).withColumnRenamed("id", "ID")
    a = {r.ID: r.fold for r in assign_fold(df, 3).collect()}
    b = {r.ID: r.fold for r in assign_fold(df.repartition(5), 3).collect()}
    assert a == b
    assert set(a.values()) == {0, 1, 2}
    assert all(f == int(python_u("fold", k) * 3) for k, f in a.items())

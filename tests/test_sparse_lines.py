import math
import re

from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tests.helpers import brute_auc
from wideclass.operators.features import with_vector
from wideclass.plans import sparse_jobs
from wideclass.sources import sparse_lines as sl

NUM = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def plain_reason(line: str):
    """The validity rules restated in plain Python, as an independent check."""
    t = line.strip()
    if t == "":
        return "empty"
    if t.startswith("#"):
        return "comment"
    toks = re.split(r"[ \t]+", t)
    if not (NUM.match(toks[0]) and float(toks[0]) in (0.0, 1.0)):
        return "bad_label"
    ents = toks[1:]
    for e in ents:
        if ":" not in e or not NUM.match(e.split(":", 1)[1]) or not math.isfinite(float(e.split(":", 1)[1])):
            return "bad_entry"
    for e in ents:
        i = e.split(":", 1)[0]
        if not re.match(r"^\+?[0-9]+$", i) or int(i) < 1:
            return "bad_index"
    idx = [int(e.split(":", 1)[0]) for e in ents]
    if any(b <= a for a, b in zip(idx, idx[1:])):
        return "unsorted_index"
    return None


# Invented lines, one per rule and some legal oddities.
LINES = [
    "0 1:1.5 4:2",
    "1 2:3",
    "+1 1:0 3:-2.5e1\t7:.5 ",
    "1.0",
    "",
    "   ",
    "# a comment",
    "-1 1:2",
    "2 1:2",
    "yes 1:2",
    "1 1:2 3",
    "1 1:n/a",
    "0 0:1",
    "0 1.5:1",
    "0 3:1 2:1",
    "0 2:1 2:1",
    "1 1:1e999",
]


def lines_df(spark, lines):
    return spark.createDataFrame([(i, "f.svm", i + 1, t) for i, t in enumerate(lines)], "line_id bigint, file_name string, line_no int, line string")


def test_reasons_follow_the_rules(spark):
    got = {r.line_id: r.reason for r in sl.checked_lines(lines_df(spark, LINES)).collect()}
    assert got == {i: plain_reason(t) for i, t in enumerate(LINES)}


def test_parse_and_width(spark):
    parsed = sl.with_width(sl.parsed_lines(sl.checked_lines(lines_df(spark, LINES[:4])))).orderBy("line_id").collect()
    assert [(r.label, r.indices, r.values) for r in parsed] == [
        (0.0, [0, 3], [1.5, 2.0]),
        (1.0, [1], [3.0]),
        (1.0, [0, 2, 6], [0.0, -25.0, 0.5]),
        (1.0, [], []),
    ]
    assert {r.num_features for r in parsed} == {7}


def test_dense_places_every_value(spark):
    parsed = sl.with_width(sl.parsed_lines(sl.checked_lines(lines_df(spark, LINES[:4]))))
    dense = parsed.select("line_id", sl.dense_values(F.col("indices"), F.col("values"), F.col("num_features")).alias("d"))
    got = {r.line_id: r.d for r in dense.collect()}
    assert got[0] == [1.5, 0.0, 0.0, 2.0, 0.0, 0.0, 0.0]
    assert got[1] == [0.0, 3.0, 0.0, 0.0, 0.0, 0.0, 0.0]
    assert got[2] == [0.0, 0.0, -25.0, 0.0, 0.0, 0.0, 0.5]
    assert got[3] == [0.0] * 7


def test_table_lines_follow_the_rules(spark, odd_dir, sf001):
    import pandas as pd

    for d in (odd_dir, sf001):
        pdf = pd.read_parquet(f"{d}/sparse_lines.parquet")
        got = {r.line_id: r.reason for r in sl.checked_lines(spark.read.parquet(f"{d}/sparse_lines.parquet")).select("line_id", "reason").collect()}
        assert got == {r.line_id: plain_reason(r.line) for r in pdf.itertuples()}


def test_long_numbers_and_zero_padded_indices_are_kept(spark):
    from wideclass.sources.sparse_lines import checked_lines

    long_five = "5." + "0" * (1 << 20)
    lines = [(1, "f", 1, "1 00000000001:2 +0000000000012:3"), (2, "f", 2, f"0 1:{long_five}1 2:{'0' * (1 << 20)}5")]
    got = checked_lines(spark.createDataFrame(lines, "line_id bigint, file_name string, line_no int, line string"))
    rows = {r.line_id: r for r in got.collect()}
    assert rows[1].reason is None and rows[1].indices == [0, 11] and rows[1]["values"] == [2.0, 3.0]
    assert rows[2].reason is None and rows[2]["values"] == [5.0, 5.0]


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    from wideclass.session import write_table

    empty = spark.createDataFrame([], "a int, b string")
    assert write_table(empty, str(tmp_path / "empty"), ["b"]).count() == 0


def test_sparse_vectors_fit_like_dense_rows(spark, sf001, tmp_path):
    parsed, _ = sparse_jobs.scan_lines(spark, sf001, "test_sparse_fit")
    vectors = sparse_jobs.sparse_vectors(parsed, str(tmp_path / "vectors"))
    dense = with_vector(sparse_jobs.dense_lines(parsed))
    one = vectors.orderBy("line_id").first().vector
    assert isinstance(one, SparseVector) and list(one.toArray()) == list(dense.orderBy("line_id").first().features)

    terms = {r.term: r.coefficient for r in sparse_jobs.libsvm_logistic_workflow(spark, sf001).collect()}
    width = len(one)
    assert terms.keys() == {"intercept", *(f"f{i}" for i in range(width))}
    weights = [terms[f"f{i}"] for i in range(width)]
    scored = [(sum(weights[i] * v for i, v in zip(r.indices, r["values"])), r.label) for r in parsed.collect()]
    assert brute_auc(scored) > 0.6

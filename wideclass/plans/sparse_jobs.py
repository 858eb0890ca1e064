"""Jobs over the raw sparse labelled lines."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wideclass.operators import models
from wideclass.session import new_run_dir, read_table, write_table
from wideclass.sources import sparse_lines as sl


def scan_lines(spark: SparkSession, data_dir: str, job: str) -> tuple[DataFrame, DataFrame]:
    """(parsed valid lines with width, quarantined lines), both written to shared storage."""
    run_dir = new_run_dir(spark, job)
    checked = sl.checked_lines(read_table(spark, data_dir, "sparse_lines")).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    )
    # One parse, one write: valid lines and the quarantine are two partitions.
    table = write_table(checked, f"{run_dir}/sparse_lines_checked", partition_by=["status"])
    quarantine = sl.quarantine(table.where(F.col("status") == "quarantine"))
    parsed = sl.with_width(sl.parsed_lines(table.where(F.col("status") == "valid")))
    return parsed, quarantine


def libsvm_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as 0-based sparse vectors: ``line_id, label, indices, values, num_features``."""
    return scan_lines(spark, data_dir, "libsvm_scan")[0]


def libsvm_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Malformed lines with the first rule each breaks."""
    return scan_lines(spark, data_dir, "libsvm_quarantine")[1]


def dense_lines(parsed: DataFrame) -> DataFrame:
    """Parsed lines as dense arrays of the common width."""
    return parsed.select(
        "line_id", "label", sl.dense_values(F.col("indices"), F.col("values"), F.col("num_features")).alias("features")
    )


def sparse_to_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid lines as dense arrays of the common width."""
    return dense_lines(scan_lines(spark, data_dir, "sparse_to_dense")[0])


def _width(parsed: DataFrame) -> int:
    row = parsed.select("num_features").limit(1).collect()
    return int(row[0][0]) if row else 0


VECTOR_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("label", T.DoubleType()),
        T.StructField("vector", VectorUDT()),
    ]
)


def sparse_vectors(parsed: DataFrame, path: str) -> DataFrame:
    """``line_id, label, vector``: parsed lines as sparse ML vectors, written at ``path``.

    No built-in function makes a sparse vector from arrays. A vector is stored
    as the struct (type 0, size, indices, values), so the struct is written and
    read back as vectors, without Python for each row.
    """
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"), F.col("num_features").alias("size"), F.col("indices"), F.col("values")
    )
    write_table(parsed.select(F.col("line_id").cast("bigint"), "label", vector.alias("vector")), path)
    return parsed.sparkSession.read.schema(VECTOR_SCHEMA).parquet(path)


def _softmax_model(vectors: DataFrame):
    return models.logistic(reg_param=0.3, elastic_net=0.8, max_iter=10, family="multinomial").fit(vectors)


def logistic_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax regression on the lines; class probabilities per line."""
    parsed, _ = scan_lines(spark, data_dir, "logistic_multinomial")
    vectors = sparse_vectors(parsed, f"{new_run_dir(spark, 'logistic_multinomial')}/vectors")
    model = _softmax_model(vectors)
    prob = vector_to_array("probability")
    scored = model.transform(vectors)
    return scored.select(
        "line_id",
        "label",
        prob[0].alias("prob_0"),
        prob[1].alias("prob_1"),
        F.when(prob[1] > prob[0], 1.0).otherwise(0.0).alias("prediction"),
    )


def multinomial_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The softmax model's coefficient matrix and intercepts, one row per class and term."""
    parsed, _ = scan_lines(spark, data_dir, "multinomial_coefficients")
    model = _softmax_model(sparse_vectors(parsed, f"{new_run_dir(spark, 'multinomial_coefficients')}/vectors"))
    return models.multinomial_terms(spark, model, [f"f{i}" for i in range(_width(parsed))])


def libsvm_logistic_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the lines, fit logistic regression for ten
    iterations on all valid lines and report its terms."""
    parsed, quarantine = scan_lines(spark, data_dir, "libsvm_logistic_workflow")
    parsed.orderBy("line_id").limit(2).show(truncate=100)
    vectors = sparse_vectors(parsed, f"{new_run_dir(spark, 'libsvm_logistic_workflow')}/vectors")
    model = models.logistic(reg_param=0.0, elastic_net=0.0, max_iter=10).fit(vectors)
    return models.logistic_terms(spark, model, [f"f{i}" for i in range(_width(parsed))])


# Reference statements (DuckDB) of what the jobs above return. RE2 has no
# possessive quantifiers, so the plain number pattern is used.
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_CHECKED_LINES = rf"""WITH t AS (
    SELECT line_id, file_name, line_no, regexp_replace(line, '^\s+|\s+$', '', 'g') AS text FROM sparse_lines
), tok AS (
    SELECT *, regexp_split_to_array(text, '[ \t]+') AS tokens FROM t
), e AS (
    SELECT *, tokens[2:] AS entries,
           list_transform(tokens[2:], lambda x: CASE WHEN length(ltrim(split_part(x, ':', 1), '+0')) <= 10
                                                      THEN TRY_CAST(split_part(x, ':', 1) AS BIGINT) END) AS idx
    FROM tok
), checked AS (
    SELECT line_id, file_name, line_no, tokens, entries, idx,
        CASE WHEN text = '' THEN 'empty'
             WHEN starts_with(text, '#') THEN 'comment'
             WHEN NOT coalesce(regexp_full_match(tokens[1], '{_NUMBER}') AND TRY_CAST(tokens[1] AS DOUBLE) IN (0, 1), false)
                  THEN 'bad_label'
             WHEN len(list_filter(entries, lambda x: NOT coalesce(contains(x, ':')
                      AND regexp_full_match(substr(x, strpos(x, ':') + 1), '{_NUMBER}')
                      AND NOT isinf(TRY_CAST(substr(x, strpos(x, ':') + 1) AS DOUBLE)), false))) > 0 THEN 'bad_entry'
             WHEN len(list_filter(entries, lambda x: NOT coalesce(regexp_full_match(split_part(x, ':', 1), '\+?[0-9]+')
                      AND length(split_part(x, ':', 1)) <= 10
                      AND TRY_CAST(split_part(x, ':', 1) AS BIGINT) BETWEEN 1 AND 2147483647, false))) > 0 THEN 'bad_index'
             WHEN len(idx) > 1 AND len(list_filter(list_zip(idx[2:], idx[1:len(idx) - 1]), lambda p: p[1] <= p[2])) > 0
                  THEN 'unsorted_index'
        END AS reason
    FROM e
), parsed AS (
    SELECT line_id, CAST(tokens[1] AS DOUBLE) AS label,
           list_transform(idx, lambda i: CAST(i - 1 AS INTEGER)) AS indices,
           list_transform(entries, lambda x: CAST(substr(x, strpos(x, ':') + 1) AS DOUBLE)) AS "values"
    FROM checked WHERE reason IS NULL
), width AS (
    SELECT CAST(coalesce(max(list_max(indices)) + 1, 0) AS INTEGER) AS num_features FROM parsed
)"""

SPARSE_QUARANTINE_SQL = f"{_CHECKED_LINES} SELECT line_id, file_name, line_no, reason FROM checked WHERE reason IS NOT NULL"
SPARSE_PARSED_SQL = f"{_CHECKED_LINES} SELECT line_id, label, indices, \"values\", num_features FROM parsed, width"
SPARSE_DENSE_SQL = (
    f"{_CHECKED_LINES} SELECT line_id, label, "
    "list_transform(range(num_features), lambda k: coalesce(\"values\"[list_position(indices, CAST(k AS INTEGER))], 0.0e0)) AS features "
    "FROM parsed, width"
)

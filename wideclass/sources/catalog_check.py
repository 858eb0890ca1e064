"""Comparing an export's schema with the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wideclass.schema import catalog_layout

PROBLEM_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("problem", T.StringType()),
        T.StructField("expected", T.StringType()),
        T.StructField("actual", T.StringType()),
    ]
)

_TYPE_NAMES = {
    T.LongType: "bigint",
    T.IntegerType: "int",
    T.DoubleType: "double",
    T.FloatType: "float",
    T.ShortType: "smallint",
    T.ByteType: "tinyint",
    T.StringType: "string",
    T.TimestampType: "timestamp",
    T.TimestampNTZType: "timestamp_ntz",
    T.DateType: "date",
    T.BooleanType: "boolean",
}


def type_name(dtype: T.DataType) -> str:
    return _TYPE_NAMES.get(type(dtype), dtype.simpleString())


def expected_training_schema(layout) -> list[tuple[str, str]]:
    """Columns of the training export: the catalog layout in position order."""
    return [(name, dtype) for name, _, _, dtype in layout]


def expected_scoring_schema(layout) -> list[tuple[str, str]]:
    """Columns of the scoring feed: key, two timestamps, then the features."""
    id_rows = [(n, d) for n, _, role, d in layout if role == "id"]
    features = [(n, d) for n, _, role, d in layout if role == "feature"]
    return id_rows + [("snapshot_at", "timestamp"), ("received_at", "timestamp")] + features


def schema_problems(table_name: str, schema: T.StructType, expected: list[tuple[str, str]]) -> list[tuple]:
    """Problems of ``schema`` against the expected (name, type) list.

    Names compare exactly. A column can be both of the wrong type and at the
    wrong position.
    """
    actual = [(f.name, type_name(f.dataType)) for f in schema.fields]
    actual_pos = {name: i for i, (name, _) in enumerate(actual)}
    actual_type = dict(actual)
    expected_pos = {name: i for i, (name, _) in enumerate(expected)}
    problems = []
    for i, (name, dtype) in enumerate(expected):
        if name not in actual_pos:
            problems.append((table_name, name, "missing", dtype, None))
            continue
        if actual_type[name] != dtype:
            problems.append((table_name, name, "wrong_type", dtype, actual_type[name]))
        if actual_pos[name] != i:
            problems.append((table_name, name, "wrong_position", str(i), str(actual_pos[name])))
    for name, dtype in actual:
        if name not in expected_pos:
            problems.append((table_name, name, "unexpected", None, dtype))
    return problems


def catalog_check(spark: SparkSession, catalog: DataFrame, tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """One row per schema problem of each table; conforming tables give none.

    ``tables`` maps a table name to ``(DataFrame, kind)`` with kind
    ``"training"`` or ``"scoring"``. Only schemas and the catalog (one row
    per column) are read, so the result is built on the driver.
    """
    rows = []
    layout = catalog_layout(catalog)
    for name, (df, kind) in tables.items():
        expected = expected_training_schema(layout) if kind == "training" else expected_scoring_schema(layout)
        rows.extend(schema_problems(name, df.schema, expected))
    return spark.createDataFrame(rows, PROBLEM_SCHEMA)


class SchemaMismatch(ValueError):
    """An export does not carry the catalog's columns, order and types."""


def require_conforming(table_name: str, df: DataFrame, expected: list[tuple[str, str]]) -> None:
    problems = schema_problems(table_name, df.schema, expected)
    if problems:
        shown = "; ".join(f"{c} {p} (expected {e}, actual {a})" for _, c, p, e, a in problems[:10])
        raise SchemaMismatch(f"{table_name}: {len(problems)} schema problems: {shown}")

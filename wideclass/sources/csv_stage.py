"""CSV copies of an export, read back with type inference."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INFERRED = {T.IntegerType: "int", T.LongType: "bigint", T.DoubleType: "double"}


def write_csv(df: DataFrame, path: str) -> None:
    """Header line, comma separated, null as an empty field; ``path`` must be new."""
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a headed CSV; infer types over all lines unless a schema is given."""
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True).option("samplingRatio", 1.0)
    return reader.csv(path)


def stage_and_read_csv(df: DataFrame, run_dir: str) -> DataFrame:
    path = os.path.join(run_dir, "csv")
    write_csv(df, path)
    return read_csv(df.sparkSession, path)


def inferred_type(dtype: T.DataType) -> str:
    return _INFERRED.get(type(dtype), "double" if isinstance(dtype, (T.FloatType, T.DecimalType)) else "string")


def inferred_schema_table(spark: SparkSession, df: DataFrame) -> DataFrame:
    """``position, column_name, inferred_type`` of a CSV read back."""
    rows = [(i, f.name, inferred_type(f.dataType)) for i, f in enumerate(df.schema.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, inferred_type string")


def with_key_as_bigint(df: DataFrame, key: str = "ID") -> DataFrame:
    """Inference narrows a key that fits 32 bits to ``int``; widen it back."""
    return df.withColumn(key, F.col(key).cast("bigint"))

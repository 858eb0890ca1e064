"""Jobs over the raw training export: ingest, schema, selection and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.functions.columns import features_by_name as choose_by_name
from wideclass.functions.columns import features_by_position as choose_by_position
from wideclass.functions.columns import label_to_double as append_label
from wideclass.operators.counts import label_distribution as count_by_target
from wideclass.operators.features import assemble
from wideclass.operators.profile import distinct_estimates, feature_profile as profile_columns, quantile_table
from wideclass.plans.prepared import CLEAN_TRAINING_CTE, load_catalog, prepare_training, raw_training
from wideclass.session import new_run_dir, read_table
from wideclass.sources.catalog_check import catalog_check
from wideclass.sources.csv_stage import inferred_schema_table, stage_and_read_csv, with_key_as_bigint


def train_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean training table: one row per customer ID, ``ID, label, features``."""
    return prepare_training(spark, data_dir, "train_ingest").clean


def train_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected training IDs with their reason and number of distinct rows."""
    return prepare_training(spark, data_dir, "train_quarantine").quarantine


def feature_catalog_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema problems of the training and scoring exports against the catalog."""
    catalog = load_catalog(spark, data_dir)
    return catalog_check(
        spark,
        catalog,
        {
            "satisfaction_train": (read_table(spark, data_dir, "satisfaction_train"), "training"),
            "satisfaction_score": (read_table(spark, data_dir, "satisfaction_score"), "scoring"),
        },
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row with a complete feature set, packed in column order."""
    raw, names = raw_training(spark, data_dir)
    return assemble(raw, names, keep=["ID", "TARGET"], handle_invalid="skip")


def label_to_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row with the target copied to a double ``label``."""
    raw, _ = raw_training(spark, data_dir)
    return append_label(raw.select("ID", "TARGET"))


def _schema_rows(spark: SparkSession, kept: list[tuple[int, str]]) -> DataFrame:
    return spark.createDataFrame(kept, "position int, column_name string")


def features_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns chosen by position once ``label`` is appended."""
    raw, _ = raw_training(spark, data_dir)
    return _schema_rows(spark, choose_by_position(append_label(raw).columns))


def features_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns chosen by name: all but ``ID`` and ``TARGET``."""
    raw, _ = raw_training(spark, data_dir)
    return _schema_rows(spark, choose_by_name(raw.columns))


def filter_by_label(spark: SparkSession, data_dir: str, value: int = 0) -> DataFrame:
    """Delivered rows whose target equals ``value`` (null never matches)."""
    raw, _ = raw_training(spark, data_dir)
    return raw.where(F.col("TARGET") == F.lit(value)).select("ID", "TARGET")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per target value of the raw export, most frequent first."""
    raw, _ = raw_training(spark, data_dir)
    return count_by_target(raw, "TARGET")


def preview_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` clean rows with the smallest IDs (a top-k, not a full sort)."""
    clean = prepare_training(spark, data_dir, "preview_rows", written=False).clean
    return clean.orderBy("ID").limit(n)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, zeros, range, mean and exact distinct count of every feature."""
    raw, names = raw_training(spark, data_dir)
    return profile_columns(raw, names)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate deciles of every feature on the training side."""
    prep = prepare_training(spark, data_dir, "feature_quantiles_approx")
    return quantile_table(prep.train_side(vector=False), prep.names)


def feature_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every feature of the raw export."""
    raw, names = raw_training(spark, data_dir)
    return distinct_estimates(raw, names)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Types inferred from a CSV copy of the training export, one row per column.

    The rows read back, with the key widened to bigint again, must be as many
    as were written.
    """
    raw, _ = raw_training(spark, data_dir)
    read_back = stage_and_read_csv(raw, new_run_dir(spark, "csv_scan"))
    restored = with_key_as_bigint(read_back).select("ID")
    if restored.count() != raw.count():
        raise ValueError("the CSV copy does not hold the rows of the export")
    return inferred_schema_table(spark, read_back)


# Reference statements (DuckDB) of what the jobs above return.
TRAIN_INGEST_SQL = f"WITH {CLEAN_TRAINING_CTE} SELECT ID, label, features FROM clean"
TRAIN_QUARANTINE_SQL = (
    f"WITH {CLEAN_TRAINING_CTE} SELECT ID, reason, CAST(n_rows AS BIGINT) AS n_rows FROM checked WHERE reason IS NOT NULL"
)
ROWS_PER_TARGET_SQL = (
    "SELECT TARGET, CAST(count(*) AS BIGINT) AS n FROM satisfaction_train GROUP BY TARGET "
    "ORDER BY n DESC, TARGET ASC NULLS LAST"
)
NEGATIVE_ROWS_SQL = "SELECT CAST(ID AS BIGINT) AS ID, TARGET FROM satisfaction_train WHERE TARGET = 0"
LABEL_AS_DOUBLE_SQL = "SELECT CAST(ID AS BIGINT) AS ID, TARGET, CAST(TARGET AS DOUBLE) AS label FROM satisfaction_train"
PREVIEW_ROWS_SQL = f"WITH {CLEAN_TRAINING_CTE} SELECT ID, label, features FROM clean ORDER BY ID LIMIT 20"


def _feature_profile_sql() -> str:
    from wideclass.schema import export_feature_columns

    cols = export_feature_columns()
    packed = ", ".join(f"CAST({c} AS DOUBLE)" for c in cols)
    names = ", ".join(f"'{c}'" for c in cols)
    return f"""WITH long AS (
    SELECT CAST(generate_subscripts(f, 1) AS INTEGER) AS position, unnest(f) AS value
    FROM (SELECT [{packed}] AS f FROM satisfaction_train)
), names AS (
    SELECT CAST(generate_subscripts(n, 1) AS INTEGER) AS position, unnest(n) AS column_name FROM (SELECT [{names}] AS n)
)
SELECT l.position, column_name,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) - count(value) AS BIGINT) AS n_null,
       CAST(count(*) FILTER (WHERE value = 0) AS BIGINT) AS n_zero,
       min(value) AS min, max(value) AS max, favg(value) AS mean,
       CAST(count(DISTINCT value) AS BIGINT) AS n_distinct
FROM long l JOIN names USING (position)
GROUP BY l.position, column_name"""


FEATURE_PROFILE_SQL = _feature_profile_sql()


def _assembled_rows_sql() -> str:
    from wideclass.schema import export_feature_columns

    cols = export_feature_columns()
    packed = ", ".join(f"CAST({c} AS DOUBLE)" for c in cols)
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"SELECT CAST(ID AS BIGINT) AS ID, TARGET, [{packed}] AS features FROM satisfaction_train WHERE {complete}"


ASSEMBLED_ROWS_SQL = _assembled_rows_sql()

_TRAIN_COLUMNS = (
    "SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name, data_type "
    "FROM information_schema.columns WHERE table_name = 'satisfaction_train'"
)
FEATURES_BY_NAME_SQL = (
    f"SELECT position, column_name FROM ({_TRAIN_COLUMNS}) WHERE column_name NOT IN ('ID', 'TARGET')"
)
# Once ``label`` is appended, the last two columns are TARGET and label.
FEATURES_BY_POSITION_SQL = (
    f"SELECT position, column_name FROM ({_TRAIN_COLUMNS}) "
    "WHERE position > 0 AND position < (SELECT count(*) FROM information_schema.columns WHERE table_name = 'satisfaction_train') - 1"
)

_DUCK_TYPE_NAMES = (
    "CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' "
    "WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' ELSE lower(data_type) END"
)
CATALOG_PROBLEMS_SQL = f"""WITH actual AS (
    SELECT table_name, column_name, CAST(ordinal_position - 1 AS INTEGER) AS pos, {_DUCK_TYPE_NAMES} AS dtype
    FROM information_schema.columns WHERE table_name IN ('satisfaction_train', 'satisfaction_score')
), expected AS (
    SELECT 'satisfaction_train' AS table_name, column_name, position AS pos, declared_type AS dtype FROM feature_catalog
    UNION ALL
    SELECT 'satisfaction_score', column_name,
           CASE WHEN role = 'id' THEN 0 ELSE position + 2 END, declared_type
    FROM feature_catalog WHERE role IN ('id', 'feature')
    UNION ALL SELECT 'satisfaction_score', 'snapshot_at', 1, 'timestamp'
    UNION ALL SELECT 'satisfaction_score', 'received_at', 2, 'timestamp'
)
SELECT e.table_name, e.column_name, 'missing' AS problem, e.dtype AS expected, NULL AS actual
FROM expected e LEFT JOIN actual a USING (table_name, column_name) WHERE a.column_name IS NULL
UNION ALL
SELECT a.table_name, a.column_name, 'unexpected', NULL, a.dtype
FROM actual a LEFT JOIN expected e USING (table_name, column_name) WHERE e.column_name IS NULL
UNION ALL
SELECT e.table_name, e.column_name, 'wrong_type', e.dtype, a.dtype
FROM expected e JOIN actual a USING (table_name, column_name) WHERE e.dtype <> a.dtype
UNION ALL
SELECT e.table_name, e.column_name, 'wrong_position', CAST(e.pos AS VARCHAR), CAST(a.pos AS VARCHAR)
FROM expected e JOIN actual a USING (table_name, column_name) WHERE e.pos <> a.pos"""


def _csv_types_sql() -> str:
    """Types a CSV copy infers: the written text of each column decides.

    Integers stay integers ('int' when every value fits 32 bits, else
    'bigint'), doubles are written with a point or exponent ('double'), and a
    column without any value reads as 'string'.
    """
    from wideclass.schema import export_feature_layout

    layout = [("ID", "bigint")] + export_feature_layout() + [("TARGET", "int")]
    parts = []
    for pos, (name, dtype) in enumerate(layout):
        if dtype == "double":
            kind = f"CASE WHEN count({name}) = 0 THEN 'string' ELSE 'double' END"
        else:
            kind = (
                f"CASE WHEN count({name}) = 0 THEN 'string' "
                f"WHEN min({name}) >= -2147483648 AND max({name}) <= 2147483647 THEN 'int' ELSE 'bigint' END"
            )
        parts.append(f"SELECT {pos} AS position, '{name}' AS column_name, (SELECT {kind} FROM satisfaction_train) AS inferred_type")
    return " UNION ALL ".join(parts)


CSV_TYPES_SQL = _csv_types_sql()

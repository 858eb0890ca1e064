"""Metric jobs over a model-free stand-in score.

The metric operators take any scored rows. These jobs score the test side
of the clean training rows with a feature as the score (``age``, or minus
``mortgage_value``) so that the metrics can be checked without a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.operators import metrics
from wideclass.operators.split import split
from wideclass.plans.prepared import CLEAN_TRAINING_CTE as _CTE
from wideclass.plans.prepared import prepare_training

AGE_SLOT = 1
REGION_SLOT = 0
MORTGAGE_SLOT = 335
AGE_CUTOFF = 40.0


def age_scored_test_rows(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Test rows with ``score = age``, ``prediction = age >= 40`` and ``region_code``."""
    prep = prepare_training(spark, data_dir, job)
    _, test = split(prep.clean, 0.6)
    age = F.col("features")[AGE_SLOT]
    return test.select(
        "ID",
        "label",
        age.alias("score"),
        F.when(age >= AGE_CUTOFF, 1.0).otherwise(0.0).alias("prediction"),
        F.col("features")[REGION_SLOT].cast("int").alias("region_code"),
    )


def prediction_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows narrowed to ``ID, prediction, label`` (prediction: age at least 40)."""
    return metrics.prediction_pairs(age_scored_test_rows(spark, data_dir, "prediction_label_pairs"))


def auc_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of age as a score on the test side, ties counting half."""
    return metrics.exact_auc(age_scored_test_rows(spark, data_dir, "auc_from_scores"), "score")


def auc_from_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell counts and balanced accuracy of the hard age predictions, the 'AUC' of 0/1 scores."""
    return metrics.prediction_auc(age_scored_test_rows(spark, data_dir, "auc_from_predictions"))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """False and true positive rates at every distinct age on the test side."""
    return metrics.roc_curve(age_scored_test_rows(spark, data_dir, "roc_curve"), "score")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts by actual and predicted class of the age predictions, empty cells included."""
    return metrics.confusion_matrix(age_scored_test_rows(spark, data_dir, "confusion_matrix"))


def auc_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact AUC of age within each home-branch region, to find regions where ranking fails."""
    scored = age_scored_test_rows(spark, data_dir, "auc_by_region")
    return metrics.exact_auc(scored, "score", groups=["region_code"])


def auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of minus the mortgage value with scores grouped into at most 1,000 bins."""
    prep = prepare_training(spark, data_dir, "auc_binned")
    _, test = split(prep.clean, 0.6)
    scored = test.select("label", (-F.col("features")[MORTGAGE_SLOT]).alias("score"))
    return metrics.binned_auc(scored, "score", n_bins=1000)


# Reference statements (DuckDB) of what the jobs above return.

_AGE_SCORED = (
    f"WITH {_CTE}, scored AS (SELECT ID, label, features[2] AS score, "
    "CASE WHEN features[2] >= 40 THEN 1.0e0 ELSE 0.0e0 END AS prediction, "
    "CAST(features[1] AS INTEGER) AS region_code FROM sided WHERE side = 'test')"
)


def _exact_auc_sql(source: str, groups: list[str]) -> str:
    """Exact AUC per group in DuckDB with one ordered window per group."""
    g = ", ".join(groups)
    gsel = f"{g}, " if groups else ""
    part = f"PARTITION BY {g} " if groups else ""
    group_by = f"GROUP BY {g}" if groups else ""
    return f"""counts AS (
    SELECT {gsel}score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
    FROM {source} GROUP BY {gsel}score
), running AS (
    SELECT *, coalesce(sum(neg) OVER ({part}ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below
    FROM counts
)
SELECT {gsel}CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (neg_below + neg / 2.0e0)) / (CAST(sum(pos) AS DOUBLE) * CAST(sum(neg) AS DOUBLE)) END AS auc
FROM running {group_by}"""


PREDICTION_PAIRS_SQL = f"{_AGE_SCORED} SELECT ID, prediction, label FROM scored"
AGE_AUC_SQL = f"{_AGE_SCORED}, {_exact_auc_sql('scored', [])}"
AGE_AUC_BY_REGION_SQL = f"{_AGE_SCORED}, {_exact_auc_sql('scored', ['region_code'])}"
MORTGAGE_AUC_SQL = (
    f"WITH {_CTE}, scored AS (SELECT label, -features[336] AS score FROM sided WHERE side = 'test'), "
    + _exact_auc_sql("scored", [])
)
HARD_PREDICTION_AUC_SQL = f"""{_AGE_SCORED}, c AS (
    SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
    FROM scored)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(tn AS BIGINT) AS tn, CAST(fn AS BIGINT) AS fn,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / CAST(tp + fn AS DOUBLE) + tn / CAST(tn + fp AS DOUBLE)) / 2 END AS auc
FROM c"""
AGE_ROC_SQL = f"""{_AGE_SCORED}, counts AS (
    SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg FROM scored GROUP BY score
), tot AS (SELECT sum(pos) AS p, sum(neg) AS n FROM counts)
SELECT threshold, fpr, tpr FROM (
    SELECT score AS threshold,
           sum(neg) OVER (ORDER BY score DESC) / CAST(n AS DOUBLE) AS fpr,
           sum(pos) OVER (ORDER BY score DESC) / CAST(p AS DOUBLE) AS tpr, p, n
    FROM counts, tot
    UNION ALL SELECT NULL, 0.0e0, 0.0e0, p, n FROM tot
) WHERE p > 0 AND n > 0"""
CONFUSION_SQL = f"""{_AGE_SCORED}, grid AS (
    SELECT a AS label, b AS prediction FROM (VALUES (0.0e0), (1.0e0)) l(a), (VALUES (0.0e0), (1.0e0)) p(b))
SELECT g.label, g.prediction, CAST(count(s.ID) AS BIGINT) AS n
FROM grid g LEFT JOIN scored s ON s.label = g.label AND s.prediction = g.prediction
GROUP BY g.label, g.prediction ORDER BY g.label, g.prediction"""

"""The fitted units the scoring jobs share.

A unit is a pipeline that packs the clean feature array into a vector,
standardises it with statistics of the rows it is fitted on, and fits a
classifier. Nothing is learned from rows the unit later scores. Units are
saved to shared storage so that later jobs load and reuse them instead of
refitting.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.operators.models import logistic
from wideclass.operators.stages import ArrayToVector
from wideclass.session import shared_root

RIDGE_REG = 0.01
CHECKED_IN_REG = 0.001
# Tight convergence so that the unique ridge minimiser is reached, not just approached.
RIDGE_TOL = 1e-9
RIDGE_MAX_ITER = 500


def standardised_pipeline(classifier, centred: bool = True) -> Pipeline:
    """Pack ``features`` into ``vector``, standardise to ``scaled_vec``, then classify.

    Without ``centred`` the features are only scaled. A linear classifier then
    differs in its intercept alone and gives the same scores, but zeros stay
    zeros, so a fit holds mostly-zero rows in a third of the memory.
    """
    classifier.setFeaturesCol("scaled_vec")
    if classifier.hasParam("standardization"):
        # The features are scaled already; row weights must not rescale the penalty.
        classifier.setStandardization(False)
    return Pipeline(
        stages=[
            ArrayToVector(inputCol="features", outputCol="vector"),
            StandardScaler(inputCol="vector", outputCol="scaled_vec", withMean=centred, withStd=True),
            classifier,
        ]
    )


def ridge_unit(reg_param: float = RIDGE_REG, elastic_net: float = 0.0, max_iter: int = RIDGE_MAX_ITER, tol: float = RIDGE_TOL, weight_col: str | None = None, centred: bool = True) -> Pipeline:
    """The standardised logistic unit; ridge (lambda 0.01) unless told otherwise."""
    return standardised_pipeline(logistic(reg_param=reg_param, elastic_net=elastic_net, max_iter=max_iter, tol=tol, weight_col=weight_col), centred)


def fit_and_save(pipeline: Pipeline, train: DataFrame, path: str) -> PipelineModel:
    """Fit a pipeline, save it under ``path`` and return the saved unit loaded back."""
    model = pipeline.fit(train)
    model.write().save(path)
    return PipelineModel.load(path)


def positive_probability(scored: DataFrame, out: str = "score") -> DataFrame:
    """Append ``out``: the probability of class 1 from a fitted classifier's output."""
    return scored.withColumn(out, vector_to_array(F.col("probability"))[1])


def family_contributions(unit: PipelineModel, rows: DataFrame, families: list[str]) -> DataFrame:
    """A row per row of ``rows`` and feature family, with its ``contribution`` and the ``score``.

    ``families`` names the family of every feature slot. A contribution is the
    weighted distance of the family's features from their training-side means,
    in standard deviations; features that never varied add nothing.
    """
    _, scaler, model = unit.stages
    mean, std, weight = scaler.mean.toArray(), scaler.std.toArray(), model.coefficients.toArray()
    slots: dict[str, list] = {family: [] for family in families}
    for i, family in enumerate(families):
        if std[i] > 0:
            slots[family].append(F.struct(F.lit(i).alias("slot"), F.lit(float(mean[i])).alias("mean"), F.lit(float(weight[i] / std[i])).alias("weight")))
    add = lambda total, s: total + (F.col("features")[s["slot"]] - s["mean"]) * s["weight"]
    sums = [
        F.struct(F.lit(family).alias("family"), (F.aggregate(F.array(*own), F.lit(0.0), add) if own else F.lit(0.0)).alias("contribution"))
        for family, own in slots.items()
    ]
    scored = positive_probability(unit.transform(rows))
    return scored.select(*rows.columns, "score", F.inline(F.array(*sums)))


def kept_unit_path(spark: SparkSession, table: str, *settings: object) -> str:
    """Where the unit fitted on the files at ``table`` is kept for other jobs.

    The name follows from the table's path, size and time of change and from
    ``settings``, so a new export or another setting gets a unit of its own.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    size = files.getContentSummary(path)
    found = (table, size.getLength(), size.getFileCount(), files.getFileStatus(path).getModificationTime(), *settings)
    return os.path.join(shared_root(spark), "wideclass", "units", hashlib.sha256(repr(found).encode()).hexdigest()[:24])


def load_kept(spark: SparkSession, path: str) -> PipelineModel | None:
    """The unit kept at ``path``, if a job has kept one."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return PipelineModel.load(path) if files.exists(place) else None


def keep_unit(spark: SparkSession, saved: str, path: str) -> None:
    """Move the saved unit to ``path`` in one step, unless another job was first."""
    jvm = spark.sparkContext._jvm
    source, target = jvm.org.apache.hadoop.fs.Path(saved), jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(target.getParent())
    if not files.exists(target):
        files.rename(source, target)

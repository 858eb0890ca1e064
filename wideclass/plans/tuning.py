"""Model selection: folds, grids and single validation splits.

Fits of different folds or candidates are independent Spark jobs, so they
are submitted from a small thread pool and run side by side on the
cluster, as ``CrossValidator(parallelism=...)`` does.
"""

from __future__ import annotations

import functools
import math
import statistics
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from wideclass.operators.evaluation import ExactAUCEvaluator
from wideclass.operators.features import packed_vectors
from wideclass.operators.metrics import exact_auc, score_of

PARALLELISM = 4

# (elastic_net, reg_param) of the tuned workflow's grid, in candidate order.
ELASTIC_NET_GRID = [(0.5, 0.05), (0.5, 0.01), (1.0, 0.05), (1.0, 0.01)]


def run_parallel(tasks, parallelism: int = PARALLELISM) -> list:
    """Run zero-argument callables concurrently; results in task order."""
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def holdout_auc(model, valid: DataFrame, label: str = "label") -> tuple[int, int, float | None]:
    """(n_pos, n_neg, auc) of ``probability[1]`` on ``valid``."""
    row = exact_auc(model.transform(valid), score_of("probability", 1), label).first()
    return row.n_pos, row.n_neg, row.auc


def logistic_stage(pipeline: Pipeline):
    """The classifier stage of a standardised pipeline."""
    return pipeline.getStages()[-1]


def grid_maps(pipeline: Pipeline, grid: list[tuple[float, float]]) -> list[dict]:
    """Parameter maps of the pipeline's classifier for each (elastic_net, reg_param)."""
    lr = logistic_stage(pipeline)
    return [{lr.elasticNetParam: a, lr.regParam: r} for a, r in grid]


def fold_scores(estimator, data: DataFrame, k: int = 3, fold_col: str = "fold") -> list[tuple[int, int, int, float | None]]:
    """Per fold ``f``: (f, rows fitted, rows validated, AUC on fold ``f``)."""

    def one(f: int):
        fit = data.where(F.col(fold_col) != f)
        valid = data.where(F.col(fold_col) == f)
        model = estimator.fit(fit)
        n_pos, n_neg, auc = holdout_auc(model, valid)
        return f, fit.count(), n_pos + n_neg, auc

    return run_parallel([lambda f=f: one(f) for f in range(k)])


def both_classes_outside(data: DataFrame, k: int = 3, fold_col: str = "fold") -> bool:
    """Whether the rows outside each fold hold both classes, as every fit needs."""
    seen = {tuple(row) for row in data.select(fold_col, "label").distinct().collect()}  # at most 2k rows
    return all(any(g != f and y == c for g, y in seen) for f in range(k) for c in (0.0, 1.0))


def out_of_fold_scores(estimator, data: DataFrame, k: int = 3, fold_col: str = "fold") -> DataFrame:
    """``ID, label, score`` of every row, by a model fitted on the other folds."""

    def one(f: int) -> DataFrame:
        model = estimator.fit(data.where(F.col(fold_col) != f))
        scored = model.transform(data.where(F.col(fold_col) == f))
        return scored.select("ID", "label", score_of("probability", 1).alias("score"))

    return functools.reduce(DataFrame.unionByName, run_parallel([lambda f=f: one(f) for f in range(k)]))


def mean_defined(values: list[float | None]) -> float | None:
    """Mean of the fold metrics, or None when any fold has none."""
    vals = [v for v in values if v is not None and not math.isnan(v)]
    return sum(vals) / len(vals) if vals and len(vals) == len(values) else None


def cross_validated(pipeline: Pipeline, maps: list[dict], data: DataFrame, k: int = 3, fold_col: str = "fold") -> CrossValidatorModel:
    """Spark's cross-validator on precomputed folds, scored by exact AUC."""
    cv = CrossValidator(
        estimator=pipeline,
        estimatorParamMaps=maps,
        evaluator=ExactAUCEvaluator(),
        numFolds=k,
        foldCol=fold_col,
        parallelism=PARALLELISM,
    )
    return cv.fit(data)


def nan_to_none(x: float) -> float | None:
    """NaN (an undefined metric) as None, so that it lands as null."""
    return None if x is None or math.isnan(x) else float(x)


def candidate_scores(pipeline: Pipeline, grid: list[tuple[float, float]], fit: DataFrame, valid: DataFrame) -> list[tuple[int, int, float | None]]:
    """(n_pos, n_neg, auc) on ``valid`` of each candidate fitted on ``fit``.

    The stages before the classifier do not depend on the candidate, so they
    are fitted and applied once for all, and their rows kept on disk.
    """
    *preparation, classifier = pipeline.getStages()
    prepared = Pipeline(stages=preparation).fit(fit)
    features = classifier.getFeaturesCol()
    sides = [packed_vectors(prepared.transform(side), features).persist(StorageLevel.DISK_ONLY) for side in (fit, valid)]
    try:
        for side in sides:
            side.count()  # or every candidate would start to prepare the rows
        maps = grid_maps(pipeline, grid)
        return run_parallel([lambda m=m: holdout_auc(classifier.fit(sides[0], m), sides[1]) for m in maps])
    finally:
        for side in sides:
            side.unpersist()


def grid_table(
    spark: SparkSession, pipeline: Pipeline, grid: list[tuple[float, float]], data: DataFrame, k: int = 3, fold_col: str = "fold"
) -> DataFrame:
    """One row per candidate: its parameters and the mean and population spread of its fold AUCs."""
    folds = [
        candidate_scores(pipeline, grid, data.where(F.col(fold_col) != f), data.where(F.col(fold_col) == f)) for f in range(k)
    ]
    rows = []
    for i, (elastic_net, reg_param) in enumerate(grid):
        aucs = [scores[i][2] for scores in folds]
        mean = mean_defined(aucs)
        rows.append((i + 1, elastic_net, reg_param, mean, None if mean is None else statistics.pstdev(aucs)))
    return spark.createDataFrame(rows, "candidate int, elastic_net double, reg_param double, mean_auc double, std_auc double")


def best_candidate(grid: DataFrame) -> DataFrame:
    """The candidate with the largest mean AUC; ties go to the smaller number; null never wins."""
    return (
        grid.where(F.col("mean_auc").isNotNull())
        .orderBy(F.desc("mean_auc"), F.asc("candidate"))
        .limit(1)
        .select("candidate", "elastic_net", "reg_param", "mean_auc")
    )

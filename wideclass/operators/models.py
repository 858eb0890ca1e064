"""Classifiers and reports of fitted models as tables.

Fitting is Spark ML's; this module fixes the parameters the jobs use and
turns fitted models into DataFrames. Model-sized values only (coefficients,
tree nodes, class parameters) reach the driver: a tree of depth 5 has at
most 63 nodes.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TERMS_SCHEMA = "term string, coefficient double"


def logistic(
    features: str = "vector",
    label: str = "label",
    reg_param: float = 0.0,
    elastic_net: float = 0.0,
    max_iter: int = 100,
    tol: float = 1e-6,
    weight_col: str | None = None,
    family: str = "binomial",
    penalise_scaled: bool = True,
) -> LogisticRegression:
    """Logistic regression minimising mean log loss plus
    ``reg_param * (elastic_net * |w|_1 + (1 - elastic_net) / 2 * |w|_2^2)``.

    With ``penalise_scaled``, ``w`` in the penalty are the coefficients of
    features scaled to unit deviation, which row weights change; without, they
    are the coefficients themselves.
    """
    lr = LogisticRegression(
        featuresCol=features,
        labelCol=label,
        standardization=penalise_scaled,
        regParam=reg_param,
        elasticNetParam=elastic_net,
        maxIter=max_iter,
        tol=tol,
        family=family,
    )
    if weight_col:
        lr.setWeightCol(weight_col)
    return lr


def decision_tree(features: str = "vector", label: str = "label", seed: int = 42) -> DecisionTreeClassifier:
    """Gini tree, depth at most 5, 32 bins, at least one row per leaf."""
    return DecisionTreeClassifier(
        featuresCol=features, labelCol=label, impurity="gini", maxDepth=5, maxBins=32, minInstancesPerNode=1, seed=seed
    )


def random_forest(features: str = "vector", label: str = "label", seed: int = 42, n_trees: int = 10) -> RandomForestClassifier:
    """Bagged Gini trees; about sqrt(d) candidate features per split."""
    return RandomForestClassifier(
        featuresCol=features,
        labelCol=label,
        numTrees=n_trees,
        impurity="gini",
        maxDepth=5,
        maxBins=32,
        featureSubsetStrategy="sqrt",
        bootstrap=True,
        subsamplingRate=1.0,
        seed=seed,
    )


def boosted_trees(features: str = "vector", label: str = "label", seed: int = 42, rounds: int = 10) -> GBTClassifier:
    """Logistic-loss boosting of variance-reduction trees, step 0.1, all features."""
    return GBTClassifier(
        featuresCol=features,
        labelCol=label,
        maxIter=rounds,
        stepSize=0.1,
        lossType="logistic",
        maxDepth=5,
        maxBins=32,
        featureSubsetStrategy="all",
        seed=seed,
    )


def naive_bayes(features: str = "vector", label: str = "label", model_type: str = "multinomial", smoothing: float = 1.0) -> NaiveBayes:
    return NaiveBayes(featuresCol=features, labelCol=label, modelType=model_type, smoothing=smoothing)


def logistic_terms(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """``term, coefficient``: the intercept, then one row per feature name."""
    coefs = [float(c) for c in model.coefficients.toArray()]
    rows = [("intercept", float(model.intercept))] + list(zip(names, coefs))
    return spark.createDataFrame(rows, TERMS_SCHEMA)


def unscaled_terms(spark: SparkSession, model, names: list[str], means: np.ndarray, stds: np.ndarray) -> DataFrame:
    """Standardised weights converted back to the original feature units.

    ``w_j / std_j`` per feature (0 where std is 0) and
    ``b - sum_j w_j * mean_j / std_j`` for the intercept, so the unscaled
    model scores every row as the standardised one does.
    """
    w = model.coefficients.toArray()
    live = stds > 0
    scaled = np.where(live, w / np.where(live, stds, 1.0), 0.0)
    intercept = float(model.intercept) - float(np.sum(np.where(live, w * means / np.where(live, stds, 1.0), 0.0)))
    rows = [("intercept", intercept)] + [(n, float(c)) for n, c in zip(names, scaled)]
    return spark.createDataFrame(rows, TERMS_SCHEMA)


def multinomial_terms(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """``label, term, coefficient``: intercept and one weight per feature, per class."""
    matrix = model.coefficientMatrix.toArray()
    intercepts = model.interceptVector.toArray()
    rows = []
    for c in range(matrix.shape[0]):
        rows.append((float(c), "intercept", float(intercepts[c])))
        rows.extend((float(c), n, float(v)) for n, v in zip(names, matrix[c]))
    return spark.createDataFrame(rows, "label double, term string, coefficient double")


def _saved_nodes(spark: SparkSession, model, path: str) -> pd.DataFrame:
    """The node table that Spark's model writer stores, read back as a small frame."""
    model.write().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data"))
    if "nodeData" in nodes.columns:
        nodes = nodes.select("treeID", "nodeData.*")
    else:
        nodes = nodes.withColumn("treeID", F.lit(0))
    return nodes.select(
        "treeID",
        "id",
        "prediction",
        "impurityStats",
        "rawCount",
        "leftChild",
        "rightChild",
        F.col("split.featureIndex").alias("feature"),
        F.col("split.leftCategoriesOrThreshold").alias("threshold"),
    ).toPandas()


def _heap_order(tree: pd.DataFrame):
    """Yield ``(heap_id, depth, node)``: root 0, children of i at 2i+1 and 2i+2."""
    by_id = {int(r.id): r for r in tree.itertuples(index=False)}
    stack = [(0, 0, by_id[0])]
    while stack:
        heap, depth, node = stack.pop()
        yield heap, depth, node
        if node.leftChild >= 0:
            stack.append((2 * heap + 2, depth + 1, by_id[int(node.rightChild)]))
            stack.append((2 * heap + 1, depth + 1, by_id[int(node.leftChild)]))


def classification_nodes(spark: SparkSession, model, names: list[str], path: str) -> DataFrame:
    """One row per tree and node of a classification tree or forest.

    ``tree_id, node_id, depth, split_feature, threshold, n_rows,
    positive_share``; a row goes left when its value is at most the threshold.
    ``n_rows`` counts the (sampled) training rows reaching the node.
    """
    rows = []
    for tree_id, tree in _saved_nodes(spark, model, path).groupby("treeID"):
        for heap, depth, node in _heap_order(tree):
            stats = list(node.impurityStats)
            total = sum(stats)
            leaf = node.leftChild < 0
            rows.append(
                (
                    int(tree_id),
                    heap,
                    depth,
                    None if leaf else names[int(node.feature)],
                    None if leaf else float(node.threshold[0]),
                    int(node.rawCount),
                    float(stats[1] / total) if total > 0 and len(stats) > 1 else 0.0,
                )
            )
    return spark.createDataFrame(
        rows,
        "tree_id int, node_id int, depth int, split_feature string, threshold double, n_rows bigint, positive_share double",
    )


def boosted_nodes(spark: SparkSession, model, names: list[str], path: str) -> DataFrame:
    """One row per boosting round and node: ``tree_id, tree_weight, node_id,
    depth, split_feature, threshold, leaf_value``."""
    weights = list(model.treeWeights)
    rows = []
    for tree_id, tree in _saved_nodes(spark, model, path).groupby("treeID"):
        for heap, depth, node in _heap_order(tree):
            leaf = node.leftChild < 0
            rows.append(
                (
                    int(tree_id),
                    float(weights[int(tree_id)]),
                    heap,
                    depth,
                    None if leaf else names[int(node.feature)],
                    None if leaf else float(node.threshold[0]),
                    float(node.prediction) if leaf else None,
                )
            )
    return spark.createDataFrame(
        rows,
        "tree_id int, tree_weight double, node_id int, depth int, split_feature string, threshold double, leaf_value double",
    )


def multinomial_nb_terms(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """``label, term, log_prob``: the log prior and each feature's log probability."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    rows = []
    for c in range(len(pi)):
        rows.append((float(c), "prior", float(pi[c])))
        rows.extend((float(c), n, float(v)) for n, v in zip(names, theta[c]))
    return spark.createDataFrame(rows, "label double, term string, log_prob double")


def gaussian_nb_table(spark: SparkSession, model, names: list[str]) -> DataFrame:
    """``label, column_name, log_prior, mean, variance`` per class and feature."""
    pi = model.pi.toArray()
    theta = model.theta.toArray()
    sigma = model.sigma.toArray()
    rows = []
    for c in range(len(pi)):
        rows.extend((float(c), n, float(pi[c]), float(m), float(v)) for n, m, v in zip(names, theta[c], sigma[c]))
    return spark.createDataFrame(rows, "label double, column_name string, log_prior double, mean double, variance double")


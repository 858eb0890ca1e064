"""End-to-end holdout and tuning workflows."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.operators import features as feat
from wideclass.operators import metrics, models
from wideclass.operators.counts import balancing_ratio, with_class_weights
from wideclass.operators.ranking_tests import compare_rankings
from wideclass.operators.split import assign_fold
from wideclass.plans import tuning
from wideclass.plans.prepared import Prepared, prepare_training
from wideclass.plans.tuning_jobs import TUNED_RATIO, projected_sides, winner_model
from wideclass.plans.units import CHECKED_IN_REG, RIDGE_MAX_ITER, RIDGE_REG, RIDGE_TOL, positive_probability
from wideclass.session import WIDE_ROWS_PER_FILE, spread_rows, write_table

HOLDOUT_SCHEMA = "model string, n_train bigint, n_test bigint, auc double"
METRIC_SCHEMA = "metric string, value double"
DIFFERENCE_SCHEMA = (
    "model_a string, model_b string, n_pos bigint, n_neg bigint, auc_a double, auc_b double, "
    "difference double, std_error double, lower double, upper double"
)

# Name of each classifier in the comparison, and whether it reads standardised features.
MODEL_NAMES = ["logistic", "decision_tree", "random_forest", "boosted_trees", "naive_bayes"]


def _estimator(name: str):
    if name == "logistic":
        return models.logistic("vector", reg_param=0.0, elastic_net=0.0, max_iter=100, tol=1e-6)
    if name == "decision_tree":
        return models.decision_tree("scaled_vec")
    if name == "random_forest":
        return models.random_forest("scaled_vec")
    if name == "boosted_trees":
        return models.boosted_trees("scaled_vec")
    if name == "naive_bayes":
        return models.naive_bayes("scaled_vec", model_type="gaussian")
    raise ValueError(name)


def split_table(prep: Prepared) -> DataFrame:
    """The clean rows with their ``side``, written once for all fits.

    The table holds the raw vectors, which are mostly zero and so quickly
    written and read.
    """
    rows = feat.sparse_vectors(prep.with_side(0.6), len(prep.names))
    return write_table(rows, prep.path("shared_split"), rows_per_file=WIDE_ROWS_PER_FILE)


def standardised_sides(table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a split table with raw and standardised vectors.

    The vectors are standardised as they are read. The scaler is fitted on the
    training side only.
    """
    train, test = table.where(F.col("side") == "train"), table.where(F.col("side") == "test")
    scaler = feat.fit_scaler(train)
    return scaler.transform(spread_rows(train)), scaler.transform(test)


def shared_split(prep: Prepared) -> tuple[DataFrame, DataFrame]:
    """Both sides with raw and standardised vectors, from one table for all fits."""
    return standardised_sides(split_table(prep))


def _holdout(name: str, train: DataFrame, test: DataFrame, n_train: int) -> tuple:
    model = _estimator(name).fit(train)
    n_pos, n_neg, auc = tuning.holdout_auc(model, test)
    return name, n_train, n_pos + n_neg, auc


def holdout(spark: SparkSession, data_dir: str, names: list[str], job: str) -> DataFrame:
    """Fit the named classifiers side by side on one shared split and report their holdout AUC."""
    train, test = shared_split(prepare_training(spark, data_dir, job, written=False))
    n_train = train.count()
    rows = tuning.run_parallel([lambda n=n: _holdout(n, train, test, n_train) for n in names], parallelism=len(names))
    return spark.createDataFrame(rows, HOLDOUT_SCHEMA)


def holdout_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression on unscaled features, 60/40 holdout AUC."""
    return holdout(spark, data_dir, ["logistic"], "holdout_logistic")


def holdout_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision tree on standardised features, ranked by leaf probability; 60/40 holdout AUC."""
    return holdout(spark, data_dir, ["decision_tree"], "holdout_decision_tree")


def holdout_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """A ten-tree random forest on standardised features; 60/40 holdout AUC."""
    return holdout(spark, data_dir, ["random_forest"], "holdout_random_forest")


def holdout_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rounds of gradient-boosted trees on standardised features; 60/40 holdout AUC."""
    return holdout(spark, data_dir, ["boosted_trees"], "holdout_boosted_trees")


def holdout_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian naive Bayes: centred features are negative, which the multinomial form rejects."""
    return holdout(spark, data_dir, ["naive_bayes"], "holdout_naive_bayes")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC of the five classifiers on one shared split."""
    return holdout(spark, data_dir, MODEL_NAMES, "compare_models")


def scores_by_model(fitted: dict, rows: DataFrame) -> DataFrame:
    """``model, ID, label, score`` for each fitted classifier and row, from one pass over ``rows``."""
    for name, model in fitted.items():
        rows = positive_probability(model.transform(rows), f"score_{name}").drop("rawPrediction", "probability", "prediction")
    each = [F.struct(F.lit(name).alias("model"), F.col(f"score_{name}").alias("score")) for name in fitted]
    return rows.select("ID", "label", F.inline(F.array(*each))).select("model", "ID", "label", "score")


def auc_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which classifiers really rank better: every pair's difference in holdout AUC with its interval.

    Compares the five classifiers, ridge and lasso on the shared split. No rows
    when the training side lacks a class.
    """
    prep = prepare_training(spark, data_dir, "auc_differences", written=False)
    table = split_table(prep)
    if table.where(F.col("side") == "train").select("label").distinct().count() < 2:
        return spark.createDataFrame([], DIFFERENCE_SCHEMA)
    train, test = standardised_sides(table)
    estimators = {name: _estimator(name) for name in MODEL_NAMES}
    for name, mix in (("ridge", 0.0), ("lasso", 1.0)):
        # The same model as on standardised features, but rows that are mostly zero stay so.
        estimators[name] = models.logistic("vector", reg_param=RIDGE_REG, elastic_net=mix, max_iter=RIDGE_MAX_ITER, tol=RIDGE_TOL)
    fitted = tuning.run_parallel([lambda e=e: e.fit(train) for e in estimators.values()])
    scored = scores_by_model(dict(zip(estimators, fitted)), test)
    return compare_rankings(write_table(scored, prep.path("test_scores")), list(estimators))


def tuned_logistic_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """70/30 split, three-fold grid search, refit, then test metrics.

    Writes the winner's coefficients, the test ROC points and the confusion
    matrix next to the run's other tables.
    """
    prep = prepare_training(spark, data_dir, "tuned_logistic_workflow")
    best, model = winner_model(prep)
    train = prep.train_side(TUNED_RATIO, vector=False)
    test = prep.sides(TUNED_RATIO, vector=False)[1]
    scored = write_table(
        positive_probability(model.transform(test)).select("ID", "label", "score", "prediction"),
        prep.path("tuned_test_scores"),
    )
    write_table(models.logistic_terms(spark, model.stages[-1], prep.names), prep.path("tuned_coefficients"))
    write_table(metrics.roc_curve(scored, "score"), prep.path("tuned_roc"))
    write_table(metrics.confusion_matrix(scored), prep.path("tuned_confusion"))
    auc = metrics.exact_auc(scored, "score").first()
    hard = metrics.prediction_auc(scored).first()
    rows = [
        ("n_train", float(train.count())),
        ("n_test", float(auc.n_pos + auc.n_neg)),
        ("best_elastic_net", float(best.elastic_net)),
        ("best_reg_param", float(best.reg_param)),
        ("auc_scores", auc.auc),
        ("balanced_accuracy", hard.auc),
        ("tp", float(hard.tp)),
        ("fp", float(hard.fp)),
        ("tn", float(hard.tn)),
        ("fn", float(hard.fn)),
    ]
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def pca_logistic_workflow(spark: SparkSession, data_dir: str, k: int = 300, weighted: bool = False) -> DataFrame:
    """PCA on the training side, optional class weights, three-fold ridge, holdout AUC.

    The weights are computed either way but enter the loss only when
    ``weighted`` is true, as in the original experiments.
    """
    prep = prepare_training(spark, data_dir, "pca_logistic_workflow")
    feat.check_components(k, len(prep.names))
    _, proj_train, proj_test = projected_sides(prep, k)
    ratio = balancing_ratio(proj_train)
    ratio_value = ratio.first().ratio
    train = assign_fold(with_class_weights(proj_train, ratio), 3).withColumn("vector", array_to_vector("projected")).drop("projected")
    test = proj_test.withColumn("vector", array_to_vector("projected"))
    lr = models.logistic(penalise_scaled=False, reg_param=CHECKED_IN_REG, elastic_net=0.0, weight_col="class_weight" if weighted else None)
    from pyspark.ml import Pipeline

    pipeline = Pipeline(stages=[lr])
    cv_model = tuning.cross_validated(pipeline, [{lr.regParam: CHECKED_IN_REG, lr.elasticNetParam: 0.0}], train)
    best = cv_model.bestModel
    write_table(
        models.logistic_terms(spark, best.stages[-1], [f"pc{i}" for i in range(1, k + 1)]),
        prep.path("pca_coefficients"),
    )
    n_pos, n_neg, test_auc = tuning.holdout_auc(best, test)
    rows = [
        ("n_train", float(proj_train.count())),
        ("n_test", float(n_pos + n_neg)),
        ("balancing_ratio", float(ratio_value)),
        ("cv_mean_auc", tuning.nan_to_none(cv_model.avgMetrics[0])),
        ("best_reg_param", CHECKED_IN_REG),
        ("best_elastic_net", 0.0),
        ("test_auc", test_auc),
    ]
    return spark.createDataFrame(rows, METRIC_SCHEMA)


def class_weight_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC of the ridge unit fitted without and with the class weights.

    Both fits share one 60/40 split; the weights follow the balancing rule
    (ratio for negatives, one minus it for positives) computed on the
    training side. This is the comparison the weighting experiments made.
    """
    from wideclass.operators.split import split
    from wideclass.plans.units import ridge_unit

    prep = prepare_training(spark, data_dir, "class_weight_effect")
    train, test = split(prep.clean, 0.6)
    weighted = write_table(with_class_weights(train, balancing_ratio(train)), prep.path("weighted_train"))
    n_train = weighted.count()

    def one(name: str):
        unit = ridge_unit(weight_col="class_weight" if name == "weighted" else None)
        n_pos, n_neg, auc = tuning.holdout_auc(unit.fit(weighted), test)
        return name, n_train, n_pos + n_neg, auc

    rows = tuning.run_parallel([lambda n=n: one(n) for n in ("unweighted", "weighted")], parallelism=2)
    return spark.createDataFrame(rows, HOLDOUT_SCHEMA)

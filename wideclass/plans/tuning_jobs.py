"""Cross-validation, grid search and validation-split jobs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.functions.hashing import uniform_hash
from wideclass.operators import features as feat
from wideclass.operators import models
from wideclass.operators.metrics import best_cutoff, prediction_auc
from wideclass.plans import tuning
from wideclass.plans.model_jobs import ridge_unit_path, staged_unit
from wideclass.plans.prepared import Prepared, prepare_training
from wideclass.plans.units import CHECKED_IN_REG, load_kept, positive_probability, ridge_unit, standardised_pipeline
from wideclass.session import WIDE_ROWS_PER_FILE, write_table

TUNED_RATIO = 0.7
TVS_RATIO = 0.75
GRID_MAX_ITER = 10
SWEEP_KS = [3, 100, 200, 300]
CUTOFF_SCHEMA = (
    "rule string, cutoff double, valid_balanced_accuracy double, "
    "tp bigint, fp bigint, tn bigint, fn bigint, test_balanced_accuracy double"
)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation AUC of the standardised ridge unit (lambda 0.001) on each of three folds."""
    prep = prepare_training(spark, data_dir, "cross_validate")
    data = prep.train_folds(0.6, 3)
    scores = tuning.fold_scores(ridge_unit(reg_param=CHECKED_IN_REG), data, 3)
    rows = [(f, n_fit, n_valid, auc) for f, n_fit, n_valid, auc in scores]
    rows.append((-1, None, None, tuning.mean_defined([r[3] for r in scores])))
    return spark.createDataFrame(rows, "fold int, n_fit bigint, n_valid bigint, auc double")


def _grid_pipeline(centred: bool = True):
    return standardised_pipeline(models.logistic(max_iter=GRID_MAX_ITER), centred)


def _tuned(prep: Prepared) -> tuple[DataFrame, DataFrame]:
    """(grid rows, training side with folds).

    The folds are read many times, so their mostly-zero rows are packed once.
    """
    data = prep.train_folds(TUNED_RATIO, 3)
    packed = write_table(feat.sparse_vectors(data, len(prep.names)), prep.path("packed_folds"), rows_per_file=WIDE_ROWS_PER_FILE)
    _, *stages = _grid_pipeline(centred=False).getStages()  # the rows are vectors already
    return tuning.grid_table(prep.spark, Pipeline(stages=stages), tuning.ELASTIC_NET_GRID, packed), data


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and spread of fold AUCs for each elastic-net candidate."""
    return _tuned(prepare_training(spark, data_dir, "grid_search"))[0]


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid candidate with the largest mean validation AUC (first on ties)."""
    return tuning.best_candidate(grid_search(spark, data_dir))


def winner_model(prep: Prepared):
    """(winner row, its unit refitted on the whole training side)."""
    grid, data = _tuned(prep)
    best = tuning.best_candidate(grid).first()
    if best is None:
        raise ValueError("no candidate has an AUC: a fold lacks one of the classes")
    pipeline = _grid_pipeline()
    return best, pipeline.fit(data, tuning.grid_maps(pipeline, [(best.elastic_net, best.reg_param)])[0])


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning candidate refitted on the training side: its terms."""
    prep = prepare_training(spark, data_dir, "best_model")
    best, model = winner_model(prep)
    terms = models.logistic_terms(spark, model.stages[-1], prep.names)
    return terms.select("term", "coefficient", F.lit(best.elastic_net).alias("elastic_net"), F.lit(best.reg_param).alias("reg_param"))


def train_validation_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grid tuned on one hash split of the training side (75% fit, 25% validate)."""
    prep = prepare_training(spark, data_dir, "train_validation_search")
    train = prep.train_side(TUNED_RATIO, vector=False)
    u = uniform_hash("tvs", F.col("ID"))
    fit, valid = train.where(u < TVS_RATIO), train.where(u >= TVS_RATIO)
    n_fit = fit.count()
    results = tuning.candidate_scores(_grid_pipeline(centred=False), tuning.ELASTIC_NET_GRID, fit, valid)
    rows = [
        (i + 1, a, r, n_fit, n_pos + n_neg, auc)
        for i, ((a, r), (n_pos, n_neg, auc)) in enumerate(zip(tuning.ELASTIC_NET_GRID, results))
    ]
    return spark.createDataFrame(
        rows, "candidate int, elastic_net double, reg_param double, n_fit bigint, n_valid bigint, validation_auc double"
    )


def score_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score above which a customer counts as dissatisfied, next to the usual 0.5.

    The cut-off is chosen on scores of training-side rows by units that did not
    see them; the test side only measures both rules. No rows when a fit would
    lack a class.
    """
    prep = prepare_training(spark, data_dir, "score_cutoff")
    train = prep.train_folds(0.6, 3)
    if not tuning.both_classes_outside(train):
        return spark.createDataFrame([], CUTOFF_SCHEMA)
    valid = write_table(tuning.out_of_fold_scores(ridge_unit(centred=False), train), prep.path("validation_scores"))
    unit = load_kept(spark, ridge_unit_path(spark, data_dir)) or staged_unit(prep)
    test = positive_probability(unit.transform(prep.sides(0.6, vector=False)[1])).select("label", "score")
    test = write_table(test, prep.path("test_scores"))
    rows = []
    for rule, cutoff in (("default", 0.5), ("chosen", best_cutoff(valid, "score"))):
        predicted = (F.col("score") > cutoff).cast("double")
        on_valid, on_test = (prediction_auc(side.withColumn("prediction", predicted)).first() for side in (valid, test))
        rows.append((rule, cutoff, on_valid.auc, on_test.tp, on_test.fp, on_test.tn, on_test.fn, on_test.auc))
    return spark.createDataFrame(rows, CUTOFF_SCHEMA)


def projected_sides(prep: Prepared, k: int):
    """Training-side PCA (unscaled) and both sides projected; written to shared storage."""
    train, test = prep.sides(0.6)
    model = feat.fit_pca(train, k, len(prep.names))
    proj_train = write_table(feat.project(train, model).drop("vector", "features"), prep.path("projected_train"), rows_per_file=WIDE_ROWS_PER_FILE)
    proj_test = write_table(feat.project(test, model).drop("vector", "features"), prep.path("projected_test"), rows_per_file=WIDE_ROWS_PER_FILE)
    return model, proj_train, proj_test


def _first_components(df: DataFrame, k: int) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    return df.withColumn("vector", array_to_vector(F.slice("projected", 1, k)))


def pca_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout AUC of ridge (lambda 0.001) on the first 3, 100, 200 and 300 components.

    The top-k components of one covariance are the first k of the top-300,
    so one PCA fit serves every k.
    """
    prep = prepare_training(spark, data_dir, "pca_k_sweep")
    _, proj_train, proj_test = projected_sides(prep, max(SWEEP_KS))
    n_train = proj_train.count()

    def one(k: int):
        lr = models.logistic(penalise_scaled=False, reg_param=CHECKED_IN_REG, elastic_net=0.0)
        model = lr.fit(_first_components(proj_train, k))
        n_pos, n_neg, auc = tuning.holdout_auc(model, _first_components(proj_test, k))
        return k, n_train, n_pos + n_neg, auc

    rows = tuning.run_parallel([lambda k=k: one(k) for k in SWEEP_KS])
    return spark.createDataFrame(rows, "k int, n_train bigint, n_test bigint, auc double")

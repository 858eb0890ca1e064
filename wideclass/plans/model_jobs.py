"""Jobs that split, weight, standardise, reduce and fit the clean training rows."""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wideclass.operators import features as feat
from wideclass.operators import models
from wideclass.operators.counts import balancing_ratio as ratio_of
from wideclass.operators.counts import class_counts as count_classes
from wideclass.operators.counts import with_class_weights
from wideclass.operators.metrics import exact_auc
from wideclass.operators.split import split
from wideclass.functions.hashing import uniform_hash_sql as _u
from wideclass.plans.prepared import CLEAN_TRAINING_CTE, Prepared, prepare_training
from wideclass.plans.units import (
    RIDGE_MAX_ITER,
    RIDGE_REG,
    RIDGE_TOL,
    fit_and_save,
    keep_unit,
    kept_unit_path,
    load_kept,
    positive_probability,
    ridge_unit,
)

PCA_K = 300
FLAG_CNT_PREFIXES = ("flag_", "cnt_")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ID, side``: the reproducible 60/40 side of every clean row."""
    return prepare_training(spark, data_dir, "train_test_split", written=False).with_side(0.6).select("ID", "side")


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ID, fold``: one of three folds for every training-side row."""
    return prepare_training(spark, data_dir, "kfold_assign", written=False).train_folds(0.6, 3).select("ID", "fold")


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All, negative and positive rows of the training side."""
    prep = prepare_training(spark, data_dir, "class_counts", written=False)
    return count_classes(prep.train_side(vector=False))


def balancing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """The positive share of the training side plus 0.03; fails when undefined or outside (0, 1)."""
    prep = prepare_training(spark, data_dir, "balancing_ratio", written=False)
    return ratio_of(prep.train_side(vector=False))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balancing ratio for each training-side negative, one minus it for each positive."""
    prep = prepare_training(spark, data_dir, "class_weights")
    train = prep.train_side(vector=False)
    return with_class_weights(train.select("ID", "label"), ratio_of(train))


def _scaler(prep: Prepared):
    train = prep.train_side()
    return train, feat.fit_scaler(train)


def scaler_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample standard deviation of each feature on the training side."""
    prep = prepare_training(spark, data_dir, "scaler_stats")
    _, model = _scaler(prep)
    return feat.scaler_table(spark, model, prep.names)


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row scaled with training-side statistics, with its side."""
    prep = prepare_training(spark, data_dir, "standardize")
    _, model = _scaler(prep)
    rows = feat.with_vector(prep.with_side(0.6))
    return model.transform(rows).select("ID", "side", vector_to_array("scaled_vec").alias("scaled"))


def _pca(prep: Prepared, k: int = PCA_K):
    return feat.fit_pca(prep.train_side(), k, len(prep.names))


def pca_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 300 components of the unscaled training side and their variance shares."""
    prep = prepare_training(spark, data_dir, "pca_fit")
    return feat.component_table(spark, _pca(prep))


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row projected (not centred) on the 300 components."""
    prep = prepare_training(spark, data_dir, "pca_project")
    model = _pca(prep)
    return feat.project(feat.with_vector(prep.clean), model).select("ID", "projected")


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpenalised logistic regression on unscaled features, one row per term."""
    prep = prepare_training(spark, data_dir, "logistic_fit")
    model = models.logistic(reg_param=0.0, elastic_net=0.0, max_iter=100, tol=1e-6).fit(prep.train_side())
    return models.logistic_terms(spark, model, prep.names)


def _ridge_model(prep: Prepared, weighted: bool = False):
    """The standardised ridge pipeline fitted on the training side."""
    train = prep.train_side(vector=False)
    if weighted:
        train = with_class_weights(train, ratio_of(train))
    unit = ridge_unit(weight_col="class_weight" if weighted else None)
    return unit.fit(train)


def logistic_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (lambda 0.01) on standardised features; coefficients in standardised units."""
    prep = prepare_training(spark, data_dir, "logistic_elastic_net")
    return models.logistic_terms(spark, _ridge_model(prep).stages[-1], prep.names)


def logistic_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge model with class weights in the loss."""
    prep = prepare_training(spark, data_dir, "logistic_weighted")
    return models.logistic_terms(spark, _ridge_model(prep, weighted=True).stages[-1], prep.names)


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ridge model's terms converted back to the original feature units."""
    prep = prepare_training(spark, data_dir, "logistic_coefficients")
    unit = _ridge_model(prep)
    scaler = unit.stages[1]
    return models.unscaled_terms(spark, unit.stages[-1], prep.names, scaler.mean.toArray(), scaler.std.toArray())


def _standardised_sides(prep: Prepared, ratio: float = 0.6):
    train, test = prep.sides(ratio)
    scaler = feat.fit_scaler(train)
    return scaler.transform(train), scaler.transform(test)


def decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One Gini tree (depth 5, 32 bins, seed 42) on standardised training-side features, one row per node."""
    prep = prepare_training(spark, data_dir, "decision_tree")
    train, _ = _standardised_sides(prep)
    model = models.decision_tree("scaled_vec").fit(train)
    nodes = models.classification_nodes(spark, model, prep.names, prep.path("tree_model"))
    return nodes.drop("tree_id")


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten bagged Gini trees (about sqrt(d) features per split, seed 42), one row per tree and node."""
    prep = prepare_training(spark, data_dir, "random_forest")
    train, _ = _standardised_sides(prep)
    model = models.random_forest("scaled_vec").fit(train)
    return models.classification_nodes(spark, model, prep.names, prep.path("forest_model"))


def gradient_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten logistic-loss boosting rounds (step 0.1, seed 42), one row per tree and node with leaf values."""
    prep = prepare_training(spark, data_dir, "gradient_boosted_trees")
    train, _ = _standardised_sides(prep)
    model = models.boosted_trees("scaled_vec").fit(train)
    return models.boosted_nodes(spark, model, prep.names, prep.path("boosted_model"))


def count_feature_slots(names: list[str]) -> list[int]:
    """0-based slots of the non-negative count and indicator features."""
    return [i for i, n in enumerate(names) if n.startswith(FLAG_CNT_PREFIXES)]


def _count_vectors(prep: Prepared, df: DataFrame) -> DataFrame:
    from pyspark.ml.functions import array_to_vector

    slots = count_feature_slots(prep.names)
    return df.withColumn("count_vec", array_to_vector(F.array(*[F.col("features")[i] for i in slots])))


def _multinomial_nb(prep: Prepared):
    train, _ = split(prep.clean, 0.6)
    model = models.naive_bayes("count_vec", model_type="multinomial").fit(_count_vectors(prep, train))
    names = [prep.names[i] for i in count_feature_slots(prep.names)]
    return model, names


def naive_bayes_multinomial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log priors and per-feature log probabilities, add-one smoothing."""
    prep = prepare_training(spark, data_dir, "naive_bayes_multinomial")
    model, names = _multinomial_nb(prep)
    return models.multinomial_nb_terms(spark, model, names)


def naive_bayes_gaussian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class priors and per-class mean and variance of each standardised feature."""
    prep = prepare_training(spark, data_dir, "naive_bayes_gaussian")
    train, _ = _standardised_sides(prep)
    model = models.naive_bayes("scaled_vec", model_type="gaussian").fit(train)
    return models.gaussian_nb_table(spark, model, prep.names)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the multinomial naive Bayes model."""
    prep = prepare_training(spark, data_dir, "score_rows")
    model, _ = _multinomial_nb(prep)
    _, test = split(prep.clean, 0.6)
    scored = model.transform(_count_vectors(prep, test))
    raw = vector_to_array("rawPrediction")
    prob1 = vector_to_array("probability")[1]
    return scored.select(
        "ID",
        "label",
        raw[0].alias("raw_0"),
        raw[1].alias("raw_1"),
        prob1.alias("prob_1"),
        F.when(prob1 > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def ridge_unit_path(spark: SparkSession, data_dir: str) -> str:
    """Where the ridge unit of this folder's training export is kept."""
    return kept_unit_path(spark, os.path.join(data_dir, "satisfaction_train.parquet"), "ridge", RIDGE_REG, RIDGE_TOL, RIDGE_MAX_ITER)


def staged_unit(prep: Prepared, unit_path: str | None = None):
    """The ridge unit fitted on the training side, saved at ``unit_path`` or where other jobs find it."""
    saved = unit_path or prep.path("ridge_unit")
    unit = fit_and_save(ridge_unit(), prep.train_side(vector=False), saved)
    if not unit_path:
        path = ridge_unit_path(prep.spark, prep.data_dir)
        keep_unit(prep.spark, saved, path)
        return PipelineModel.load(path)
    return unit


def kept_ridge_unit(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The ridge unit that an earlier job kept for this export; only if there is none, it is fitted."""
    kept = load_kept(spark, ridge_unit_path(spark, data_dir))
    return kept or staged_unit(prepare_training(spark, data_dir, "feed_unit"))


def staged_model_fit(spark: SparkSession, data_dir: str, unit_path: str | None = None) -> DataFrame:
    """Test rows scored by the ridge unit fitted on the training side only.

    The unit is kept for the jobs that score the feed, which find it by
    themselves. With ``unit_path``, a new path, it is kept there instead.
    """
    prep = prepare_training(spark, data_dir, "staged_model_fit")
    unit = staged_unit(prep, unit_path)
    _, test = split(prep.clean, 0.6)
    return positive_probability(unit.transform(test)).select("ID", "label", "score")


def holdout_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row ``model, n_train, n_test, auc`` for the standardised ridge unit."""
    prep = prepare_training(spark, data_dir, "holdout_ridge")
    train, test = split(prep.clean, 0.6)
    unit = ridge_unit().fit(train)
    auc = exact_auc(positive_probability(unit.transform(test)), "score")
    return auc.select(
        F.lit("ridge").alias("model"),
        F.lit(train.count()).cast("bigint").alias("n_train"),
        (F.col("n_pos") + F.col("n_neg")).alias("n_test"),
        "auc",
    )


# Reference statements (DuckDB) of what the jobs above return.

SIDE_OF_ROWS_SQL = f"WITH {CLEAN_TRAINING_CTE} SELECT ID, side FROM sided"
FOLD_OF_ROWS_SQL = (
    f"WITH {CLEAN_TRAINING_CTE} SELECT ID, CAST(floor({_u('fold', 'ID')} * 3) AS INTEGER) AS fold "
    "FROM sided WHERE side = 'train'"
)
TRAINING_CLASS_COUNTS_SQL = (
    f"WITH {CLEAN_TRAINING_CTE} SELECT CAST(count(*) AS BIGINT) AS n_rows, "
    "CAST(count(*) FILTER (WHERE label = 0) AS BIGINT) AS n_negative, "
    "CAST(count(*) FILTER (WHERE label = 1) AS BIGINT) AS n_positive FROM sided WHERE side = 'train'"
)
BALANCING_RATIO_SQL = (
    f"WITH {CLEAN_TRAINING_CTE}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE label = 0) AS neg "
    "FROM sided WHERE side = 'train') "
    "SELECT CAST(n AS BIGINT) AS n_rows, CAST(neg AS BIGINT) AS n_negative, (n - neg) / CAST(n AS DOUBLE) + 0.03e0 AS ratio FROM c"
)
CLASS_WEIGHTS_SQL = (
    f"WITH {CLEAN_TRAINING_CTE}, c AS (SELECT (count(*) - count(*) FILTER (WHERE label = 0)) / CAST(count(*) AS DOUBLE) + 0.03e0 AS r "
    "FROM sided WHERE side = 'train') "
    "SELECT ID, label, CASE WHEN label = 0 THEN r ELSE 1 - r END AS class_weight FROM sided, c WHERE side = 'train'"
)


def _scaler_stats_sql() -> str:
    from wideclass.schema import export_feature_columns

    names = ", ".join(f"'{c}'" for c in export_feature_columns())
    return f"""WITH {CLEAN_TRAINING_CTE}, long AS (
    SELECT CAST(generate_subscripts(features, 1) AS INTEGER) AS position, unnest(features) AS value
    FROM sided WHERE side = 'train'
), names AS (
    SELECT CAST(generate_subscripts(n, 1) AS INTEGER) AS position, unnest(n) AS column_name FROM (SELECT [{names}] AS n)
)
SELECT l.position, column_name, avg(value) AS mean, stddev_samp(value) AS std
FROM long l JOIN names USING (position) GROUP BY l.position, column_name"""


def _multinomial_nb_sql() -> str:
    from wideclass.schema import export_feature_columns

    cols = export_feature_columns()
    slots = [i + 1 for i, c in enumerate(cols) if c.startswith(FLAG_CNT_PREFIXES)]
    names = ", ".join(f"'{cols[i - 1]}'" for i in slots)
    picked = ", ".join(f"features[{i}]" for i in slots)
    d = len(slots)
    return f"""WITH {CLEAN_TRAINING_CTE}, train AS (
    SELECT label, [{picked}] AS x FROM sided WHERE side = 'train'
), priors AS (
    SELECT label, ln(count(*) + 1) - ln((SELECT count(*) FROM train) + 2) AS log_prob FROM train GROUP BY label
), long AS (
    SELECT label, CAST(generate_subscripts(x, 1) AS INTEGER) AS j, unnest(x) AS v FROM train
), sums AS (
    SELECT label, j, sum(v) AS s FROM long GROUP BY label, j
), totals AS (
    SELECT label, sum(s) AS total FROM sums GROUP BY label
), names AS (
    SELECT CAST(generate_subscripts(n, 1) AS INTEGER) AS j, unnest(n) AS term FROM (SELECT [{names}] AS n)
)
SELECT label, 'prior' AS term, log_prob FROM priors
UNION ALL
SELECT s.label, term, ln(s + 1) - ln(total + {d}) AS log_prob
FROM sums s JOIN totals t USING (label) JOIN names USING (j)"""


SCALER_STATS_SQL = _scaler_stats_sql()
MULTINOMIAL_NB_SQL = _multinomial_nb_sql()


def _nb_scored_rows_sql() -> str:
    from wideclass.schema import export_feature_columns

    cols = export_feature_columns()
    slots = [i + 1 for i, c in enumerate(cols) if c.startswith(FLAG_CNT_PREFIXES)]
    picked = ", ".join(f"features[{i}]" for i in slots)
    return f"""WITH params AS ({MULTINOMIAL_NB_SQL}),
priors AS (SELECT label, log_prob FROM params WHERE term = 'prior'),
weights AS (
    SELECT label, list(log_prob ORDER BY j) AS w
    FROM (SELECT p.label, p.log_prob, n.j FROM params p
          JOIN (SELECT CAST(generate_subscripts(n, 1) AS INTEGER) AS j, unnest(n) AS term
                FROM (SELECT [{", ".join(f"'{cols[i - 1]}'" for i in slots)}] AS n)) n USING (term))
    GROUP BY label
), {CLEAN_TRAINING_CTE},
test AS (SELECT ID, label, [{picked}] AS x FROM sided WHERE side = 'test'),
raw AS (
    SELECT t.ID, t.label,
           max(CASE WHEN w.label = 0 THEN pr.log_prob + list_sum(list_transform(list_zip(t.x, w.w), lambda p: p[1] * p[2])) END) AS raw_0,
           max(CASE WHEN w.label = 1 THEN pr.log_prob + list_sum(list_transform(list_zip(t.x, w.w), lambda p: p[1] * p[2])) END) AS raw_1
    FROM test t CROSS JOIN weights w JOIN priors pr ON pr.label = w.label
    GROUP BY t.ID, t.label
), probs AS (
    SELECT ID, label, raw_0, raw_1,
           CASE WHEN raw_0 - raw_1 > 700 THEN 0.0e0 WHEN raw_0 - raw_1 < -700 THEN 1.0e0
                ELSE 1 / (1 + exp(raw_0 - raw_1)) END AS prob_1
    FROM raw
)
SELECT ID, label, raw_0, raw_1, prob_1, CASE WHEN prob_1 > 0.5 THEN 1.0e0 ELSE 0.0e0 END AS prediction FROM probs"""


NB_SCORED_ROWS_SQL = _nb_scored_rows_sql()


STANDARDIZED_ROWS_SQL = f"""WITH {CLEAN_TRAINING_CTE}, long AS (
    SELECT CAST(generate_subscripts(features, 1) AS INTEGER) AS position, unnest(features) AS value
    FROM sided WHERE side = 'train'
), stats AS (
    SELECT list(m ORDER BY position) AS ms, list(s ORDER BY position) AS ss
    FROM (SELECT position, avg(value) AS m, stddev_samp(value) AS s FROM long GROUP BY position)
)
SELECT ID, side,
       list_transform(range(1, len(features) + 1),
                      lambda i: CASE WHEN ss[i] = 0 THEN 0.0e0 ELSE (features[i] - ms[i]) / ss[i] END) AS scaled
FROM sided, stats"""

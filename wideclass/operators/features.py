"""Packing, standardising and reducing feature vectors."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.feature import PCA, PCAModel, StandardScaler, StandardScalerModel, VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assemble(raw: DataFrame, feature_cols: list[str], keep: list[str], handle_invalid: str = "error") -> DataFrame:
    """``keep..., features``: the feature columns packed as doubles, in list order.

    ``handle_invalid='error'`` fails the job on a null feature; ``'skip'``
    leaves such rows out, but not those with NaN; ``'keep'`` keeps them with NaN.
    """
    if handle_invalid == "skip":  # the assembler would leave out NaN as well
        complete = F.forall(F.array(*[F.col(c).isNotNull() for c in feature_cols]), lambda present: present)
        raw, handle_invalid = raw.where(complete), "keep"
    assembler = VectorAssembler(inputCols=feature_cols, outputCol="_vec", handleInvalid=handle_invalid)
    return assembler.transform(raw).select(*keep, vector_to_array("_vec").alias("features"))


def with_vector(df: DataFrame, array_col: str = "features", out: str = "vector") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(array_col)))


def sparse_vectors(df: DataFrame, size: int, array_col: str = "features", out: str = "vector") -> DataFrame:
    """Replace the arrays of ``size`` doubles by vectors that are sparse where that is smaller."""
    dense = with_vector(df, array_col, "_dense").drop(array_col)
    sized = VectorSizeHint(inputCol="_dense", size=size, handleInvalid="optimistic").transform(dense)
    return VectorAssembler(inputCols=["_dense"], outputCol=out, handleInvalid="keep").transform(sized).drop("_dense")


def packed_vectors(df: DataFrame, vector_col: str, label: str = "label") -> DataFrame:
    """Only the label and the vector, which is stored sparsely where that is smaller."""
    packer = VectorAssembler(inputCols=[vector_col], outputCol="_packed", handleInvalid="keep")
    return packer.transform(df).select(label, F.col("_packed").alias(vector_col))


def fit_scaler(train: DataFrame, vector_col: str = "vector", out: str = "scaled_vec", with_mean: bool = True) -> StandardScalerModel:
    """Learn per-feature mean and sample (n - 1) standard deviation."""
    return StandardScaler(inputCol=vector_col, outputCol=out, withMean=with_mean, withStd=True).fit(train)


def scaler_table(spark, model: StandardScalerModel, names: list[str]) -> DataFrame:
    """``position, column_name, mean, std``; position counts from 1 as in the table."""
    pdf = pd.DataFrame(
        {
            "position": np.arange(1, len(names) + 1, dtype=np.int32),
            "column_name": names,
            "mean": model.mean.toArray(),
            "std": model.std.toArray(),
        }
    )
    return spark.createDataFrame(pdf, "position int, column_name string, mean double, std double")


def check_components(k: int, n_features: int) -> None:
    if k > n_features:
        raise ValueError(f"cannot keep {k} principal components of {n_features} features")


def fit_pca(train: DataFrame, k: int, n_features: int, vector_col: str = "vector", out: str = "pca_vec") -> PCAModel:
    """Top ``k`` principal components of the sample covariance of ``vector_col``.

    The covariance is aggregated across the cluster; its ``d x d``
    eigendecomposition runs on the driver, which suits up to a few thousand
    features.
    """
    check_components(k, n_features)
    return PCA(k=k, inputCol=vector_col, outputCol=out).fit(train)


def component_signs(model: PCAModel) -> np.ndarray:
    """+1/-1 per component so that each one's largest-magnitude loading is positive."""
    pc = model.pc.toArray()
    idx = np.argmax(np.abs(pc), axis=0)
    return np.where(pc[idx, np.arange(pc.shape[1])] < 0, -1.0, 1.0)


def component_table(spark, model: PCAModel) -> DataFrame:
    """``component, position, loading, explained_variance`` with the sign rule applied."""
    pc = model.pc.toArray() * component_signs(model)
    d, k = pc.shape
    ev = model.explainedVariance.toArray()
    pdf = pd.DataFrame(
        {
            "component": np.repeat(np.arange(1, k + 1, dtype=np.int32), d),
            "position": np.tile(np.arange(1, d + 1, dtype=np.int32), k),
            "loading": pc.T.reshape(-1),
            "explained_variance": np.repeat(ev, d),
        }
    )
    return spark.createDataFrame(pdf, "component int, position int, loading double, explained_variance double")


def project(df: DataFrame, model: PCAModel, out: str = "projected") -> DataFrame:
    """Append ``out``: the row's vector (not centred) times each signed component."""
    signs = F.array(*[F.lit(float(s)) for s in component_signs(model)])
    return model.transform(df).withColumn(
        out, F.zip_with(vector_to_array(F.col(model.getOutputCol())), signs, lambda a, b: a * b)
    ).drop(model.getOutputCol())

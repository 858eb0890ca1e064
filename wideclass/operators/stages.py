"""Pipeline stages the built-in ML library lacks."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ArrayToVector(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pack a ``array<double>`` column into a dense ML vector.

    Clean tables store features as arrays; estimators read vectors. The
    conversion is a JVM-side expression, and the stage can be saved and
    loaded with the rest of a pipeline.
    """

    @keyword_only
    def __init__(self, *, inputCol: str = "features", outputCol: str = "vector") -> None:
        super().__init__()
        self._setDefault(inputCol="features", outputCol="vector")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.col(self.getInputCol())))

"""An exact, tie-aware AUC evaluator for the ML tuning classes."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param.shared import HasLabelCol, HasProbabilityCol
from pyspark.sql import DataFrame

from wideclass.operators.metrics import exact_auc, score_of


class ExactAUCEvaluator(Evaluator, HasProbabilityCol, HasLabelCol):
    """Area under ROC of ``probability[1]`` against ``label``, computed exactly.

    Spark's binary evaluator bins scores by default; this one keeps every
    distinct score and counts ties half. A one-class input gives NaN.
    """

    @keyword_only
    def __init__(self, *, probabilityCol: str = "probability", labelCol: str = "label") -> None:
        super().__init__()
        self._setDefault(probabilityCol="probability", labelCol="label")
        self._set(**self._input_kwargs)

    def _evaluate(self, dataset: DataFrame) -> float:
        row = exact_auc(dataset, score_of(self.getProbabilityCol(), 1), self.getLabelCol()).first()
        return float("nan") if row.auc is None else float(row.auc)

    def isLargerBetter(self) -> bool:
        return True

"""Constant-prediction baselines for benchmarking other models."""

from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.sql import DataFrame

from cohortflow.functions.columns import literal
from cohortflow.operators.imputation import SimpleImputer
from cohortflow.operators.stages import DataclassStage, SQLProjection

_IMPUTER_STRATEGIES = {"mean": "mean", "median": "median", "mode": "most_frequent"}


@dataclass(eq=False)
class Baseline(DataclassStage, Estimator):
    """Predicts the label's ``mean``, exact ``median`` or ``mode`` for every row."""

    label: str
    strategy: str = "mean"

    def _fit(self, dataset: DataFrame) -> SQLProjection:
        if self.strategy not in _IMPUTER_STRATEGIES:
            raise ValueError(
                f"Unknown strategy {self.strategy!r}; use one of {', '.join(_IMPUTER_STRATEGIES)}."
            )
        values = SimpleImputer(
            **{_IMPUTER_STRATEGIES[self.strategy]: [self.label]}
        ).fill_values(dataset)
        return SQLProjection({"prediction": f"double({literal(values[self.label])})"})

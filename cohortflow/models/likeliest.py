"""Predict a numeric label as the most likely of the values seen in training."""

from dataclasses import dataclass, replace

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.sql import DataFrame

from cohortflow.functions.columns import literal, quote
from cohortflow.models.ensembles import Forest
from cohortflow.operators.stages import DataclassStage, SQLProjection
from cohortflow.runtime import collect_small

MAX_CLASSES = 1000


@dataclass(eq=False)
class MostLikelyValueClassifier(DataclassStage, Estimator):
    """A random forest classifier that treats each distinct numeric label value as a class. Adds ``prediction``.

    Ties go to the lower value. With no features, it predicts the most frequent value.
    """

    forest: Forest

    def _fit(self, dataset: DataFrame) -> Transformer:
        label = quote(self.forest.label)
        counts = dict(
            sorted(collect_small(dataset.groupBy(label).count(), MAX_CLASSES))
        )
        if not self.forest.features or len(counts) < 2:
            return SQLProjection(
                {
                    "prediction": f"double({literal(max(counts, key=counts.get, default=None))})"
                }
            )
        values_sql = f"array({', '.join(map(literal, counts))})"
        indexed_df = dataset.selectExpr(
            "*", f"array_position({values_sql}, {label}) - 1 AS _class"
        )
        model = replace(self.forest, label="_class", classes=len(counts)).fit(
            indexed_df
        )
        return PipelineModel(
            [
                model,
                SQLProjection({"prediction": f"double({values_sql}[int(prediction)])"}),
            ]
        )

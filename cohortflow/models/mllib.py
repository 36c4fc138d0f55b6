"""MLlib's own estimators on named feature columns."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import Estimator, Model, PipelineModel, Predictor
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_append, coalesce, col, get, lit

from cohortflow.functions.columns import as_column, quote, to_double_array
from cohortflow.functions.rowwise import row_argmax
from cohortflow.models.learner import Learner, get_input_columns
from cohortflow.operators import statistics
from cohortflow.operators.stages import (
    DataclassStage,
    FunctionTransformer,
    SQLProjection,
)
from cohortflow.runtime import run_concurrently, get_checkpoint_dir

# Every level of every tree is a job, so a task should have enough rows to be worth its start.
ROWS_PER_TASK = 20_000

_WORKING_COLUMNS = {
    "featuresCol": "_features",
    "labelCol": "_label",
    "predictionCol": "_prediction",
    "probabilityCol": "_probability",
    "rawPredictionCol": "_raw_prediction",
}


def _with_feature_vector(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return rows.withColumn("_features", array_to_vector(to_double_array(features)))


def _fit(
    estimator: Predictor, rows: DataFrame, features: Sequence[str], label: str
) -> Model:
    get_checkpoint_dir(rows.sparkSession)
    names = {
        estimator.getParam(param): name
        for param, name in _WORKING_COLUMNS.items()
        if estimator.hasParam(param)
    }
    return estimator.fit(
        _with_feature_vector(rows, features).select(
            "_features", as_column(label).alias("_label")
        ),
        names,
    )


def _class_probability(label: int) -> Column:
    return coalesce(get(vector_to_array(col("_probability")), label), lit(0.0))


@dataclass(eq=False, kw_only=True)
class SparkLearner(Learner):
    """Any MLlib regressor, or any of its probabilistic classifiers on a true-or-false label, as a learner.

    Each learner and part is a fit of its own; they are submitted side by side. A constant label predicts itself.
    """

    estimator: Predictor

    @staticmethod
    def fit_together(
        learners: Sequence["SparkLearner"], rows: DataFrame
    ) -> list[tuple]:
        extent = {"n": "count(*)", "low": "min(value)", "high": "max(value)"}
        stats = statistics.column_stats(
            rows, get_input_columns(learners)[1], "_part", **extent
        )
        parts = sorted({part for part, _ in stats})

        def fit_one(learner, part):
            label = stats[part, learner.label]
            if label.low == label.high:
                return label.low
            own = rows.where(col("_part") == part).repartition(
                math.ceil(label.n / ROWS_PER_TASK)
            )
            return _fit(learner.estimator, own, learner.features, learner.label)

        models = iter(
            run_concurrently(
                rows.sparkSession,
                [partial(fit_one, each, part) for each in learners for part in parts],
            )
        )
        return [
            (learner.features, {part: next(models) for part in parts})
            for learner in learners
        ]

    @staticmethod
    def score_together(
        fits: Sequence[tuple[Sequence[str], Mapping]], rows: DataFrame, output: str
    ) -> DataFrame:
        def score(part):
            scored = rows.where(col("_part") == part).withColumn(
                output, array().cast("array<double>")
            )
            for features, models in fits:
                model = models[part]
                if isinstance(model, Model):
                    scored = model.transform(_with_feature_vector(scored, features))
                    value = (
                        _class_probability(1)
                        if "_probability" in scored.columns
                        else col("_prediction")
                    )
                else:
                    value = lit(model).cast("double")
                scored = scored.withColumn(output, array_append(output, value)).drop(
                    *_WORKING_COLUMNS.values()
                )
            return scored

        parts = list(fits[0][1])
        unseen = rows.where(~col("_part").isin(parts)).withColumn(
            output, lit(None).cast("array<double>")
        )
        return reduce(DataFrame.unionByName, map(score, parts), unseen)


@dataclass(eq=False, kw_only=True)
class SparkClassifier(DataclassStage, Estimator):
    """An MLlib classifier for the labels 0 to ``classes`` - 1.

    Adds ``probabilities``, 0 for a class absent from training, and ``prediction``, the first likeliest class.
    """

    estimator: Predictor
    features: Sequence[str]
    label: str
    classes: int

    def _fit(self, dataset: DataFrame) -> Model:
        if dataset.isEmpty():
            return SQLProjection(
                {
                    "probabilities": "CAST(NULL AS array<double>)",
                    "prediction": "int(NULL)",
                }
            )

        def finish(scored):
            chances = scored.withColumn(
                "probabilities", array(*map(_class_probability, range(self.classes)))
            )
            kept = [
                name
                for name in chances.columns
                if name not in _WORKING_COLUMNS.values()
            ]
            return chances.selectExpr(*map(quote, kept)).withColumn(
                "prediction", row_argmax("probabilities")
            )

        model = _fit(self.estimator, dataset, self.features, self.label)
        assemble = partial(_with_feature_vector, features=self.features)
        return PipelineModel(
            [FunctionTransformer(assemble), model, FunctionTransformer(finish)]
        )

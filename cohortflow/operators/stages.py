"""Building blocks for ``pyspark.ml`` pipelines that work on named columns rather than feature vectors."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from cohortflow.functions.classes import digitize
from cohortflow.functions.columns import literal, quote, with_sql


class DataclassStage:
    """Mixin that lets a pipeline stage be declared as a dataclass."""

    def __post_init__(self):
        Params.__init__(self)


class SQLProjection(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted stage defined entirely by SQL expressions, so it can be saved and applied to streaming DataFrames."""

    expressions = Param(
        Params._dummy(), "expressions", "the SQL text of each column to add or replace"
    )

    def __init__(self, expressions: Mapping[str, str] | None = None):
        super().__init__()
        self.set(self.expressions, dict(expressions or {}))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return with_sql(dataset, self.getOrDefault(self.expressions))


def group_lookup_sql(by: str | None, values: Mapping) -> str:
    """Build SQL that looks up a fitted constant by group. Without ``by``, use the value under the key None."""
    if by is None or not values:
        return literal(values.get(None))
    cases = " ".join(
        f"WHEN {literal(group)} THEN {literal(value)}"
        for group, value in values.items()
    )
    return f"CASE {quote(by)} {cases} END"


class ScoreBucketizer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Bins a predicted score into a class by counting the bin edges at or below it."""

    settings = Param(
        Params._dummy(), "settings", "the score column, the class column and the edges"
    )

    def __init__(
        self,
        score: str = "prediction",
        output: str = "predicted_class",
        edges: Sequence[float] = (),
    ):
        super().__init__()
        self.set(self.settings, [score, output, list(edges)])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        score, output, edges = self.getOrDefault(self.settings)
        return dataset.withColumn(output, digitize(score, edges))


@dataclass(eq=False)
class FunctionTransformer(DataclassStage, Transformer):
    """Wraps a DataFrame-to-DataFrame function as a pipeline stage."""

    function: Callable[[DataFrame], DataFrame]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.function(dataset)


@dataclass(eq=False)
class ResampledEstimator(DataclassStage, Estimator):
    """Fits ``estimator`` on resampled rows. No resampling is applied at prediction time."""

    sampler: Callable[[DataFrame], DataFrame]
    estimator: Estimator

    def _fit(self, dataset: DataFrame) -> Transformer:
        return self.estimator.fit(self.sampler(dataset))

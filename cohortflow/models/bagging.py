"""Bagging: fit a base learner on several random samples and average the predictions."""

from dataclasses import dataclass, replace

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, explode, when

from cohortflow.functions.columns import to_double_array
from cohortflow.functions.hashing import seeded_uniform
from cohortflow.functions.rowwise import array_sum
from cohortflow.models.learner import FittedModels, Learner, fit_models
from cohortflow.operators.stages import DataclassStage


@dataclass(eq=False)
class Bagging(DataclassStage, Estimator):
    """Fits each ensemble member on about ``share`` of the rows (at least one row), sampled without replacement.

    The samples are stacked in one DataFrame, so all members are fitted in the same passes over the data.
    """

    base: Learner
    members: int = 10
    share: float = 0.1
    seed: int = 0

    def _fit(self, dataset: DataFrame) -> "BaggingModel":
        draws = [
            seeded_uniform(f"bag {self.seed} {member}", self.base.key)
            for member in range(self.members)
        ]
        thresholds = [
            max(self.share, min_draw or 0.0)
            for min_draw in dataset.select(*map(F.min, draws)).first()
        ]
        assignments = [
            when(draw <= threshold, member)
            for member, (draw, threshold) in enumerate(zip(draws, thresholds))
        ]
        samples = dataset.withColumn(
            "_member", explode(array_compact(array(*assignments)))
        )
        return BaggingModel(
            replace(fit_models({"member": self.base}, samples, "_member"), by=None),
            self.members,
        )


@dataclass(eq=False)
class BaggingModel(DataclassStage, Model):
    """Adds ``member_predictions`` and their mean, ``prediction``."""

    fitted: FittedModels
    members: int

    def _transform(self, dataset: DataFrame) -> DataFrame:
        member_cols = [f"_member{member}" for member in range(self.members)]
        for member, col_name in enumerate(member_cols):
            dataset = self.fitted.pick("member", member, col_name).transform(dataset)
        predictions_df = dataset.withColumn(
            "member_predictions", to_double_array(member_cols)
        ).drop(*member_cols)
        return predictions_df.withColumn(
            "prediction", array_sum("member_predictions") / self.members
        )

"""The common model interface, designed so that many models can be fitted in shared passes over the data.

Model selection fits hundreds of candidates on each of several folds. ``fit_models`` fits all learners of one
family in a single call, using a column that identifies each row's part (its fold), so the number of passes
depends on the family and not on the number of candidates or folds.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    expr,
    floor,
    least,
    lit,
    posexplode,
)

from cohortflow.functions.columns import literal, quote, to_double_array, with_sql
from cohortflow.functions.hashing import seeded_uniform
from cohortflow.operators.matrices import to_matrix_blocks, group_id_column
from cohortflow.operators.stages import DataclassStage, group_lookup_sql
from cohortflow.runtime import run_concurrently

# Task sizing for iterative learners: the maximum rows per task and the minimum operations per task in each pass.
ROWS_PER_TASK = 200_000
MIN_WORK_PER_TASK = 1_000_000
MIN_TASKS = 4

# A fit's learned parameters. Tables too large to collect to the driver stay as DataFrames.
Tables = Mapping[str, pa.Table | DataFrame]


@dataclass(eq=False, kw_only=True)
class Learner(DataclassStage, Estimator):
    """Predicts a scalar from ``features`` with no missing values. ``fit`` returns a model that adds ``prediction``.

    ``label`` is a column name or a SQL expression. For a binary label, the prediction is the positive class probability.
    ``key`` identifies rows for tie-breaking and sampling.
    """

    features: Sequence[str]
    label: str
    key: str = "id"

    def members(self) -> list["Learner"]:
        """Return the base learners that make up this learner."""
        return [self]

    def combine(self, outputs: Sequence[Column]) -> Column:
        """Combine the members' outputs into the prediction."""
        return outputs[0]

    @staticmethod
    def fit_together(learners: Sequence["Learner"], rows: DataFrame) -> list:
        """Return one fit per learner of this family, covering every ``_part``. Labels are already double columns."""
        raise NotImplementedError

    @staticmethod
    def score_together(fits: Sequence, rows: DataFrame, output: str) -> DataFrame:
        """Add an array column with each fit's output, using the model for the row's ``_part``."""
        raise NotImplementedError

    def to_tables(self, fit: object, part: int) -> Tables:
        """Serialize the parameters learned on one part. The result is empty if that part had no rows."""
        raise NotImplementedError

    def from_tables(self, tables: Tables) -> object:
        """Deserialize the output of ``to_tables`` into a fit for part 0."""
        raise NotImplementedError

    def _fit(self, dataset: DataFrame) -> Model:
        return fit_models({"prediction": self}, dataset)


@dataclass(eq=False)
class FittedModels(DataclassStage, Model):
    """Fitted learners. ``transform`` adds one column per learner name, using the model for each row's part."""

    learners: Mapping[str, Learner]
    # Maps each learner name to its members' (scoring function, fit) pairs.
    fits: Mapping[str, Sequence[tuple[Callable, object]]]
    by: str | None = None
    part: int = 0

    def select(self, learners: Mapping[str, Learner]) -> "FittedModels":
        """Return a subset of the fitted learners under new names."""
        fits = {learner: self.fits[name] for name, learner in self.learners.items()}
        return FittedModels(
            learners,
            {name: fits[learner] for name, learner in learners.items()},
            self.by,
            self.part,
        )

    def pick(
        self, name: str, part: int = 0, output: str = "prediction"
    ) -> "FittedModels":
        """Return a model that scores every row with one learner's fit on one part."""
        return FittedModels(
            {output: self.learners[name]}, {output: self.fits[name]}, None, part
        )

    def only_fit(self) -> object:
        """Return the fit of a model that holds exactly one base learner."""
        [[(_, fit)]] = self.fits.values()
        return fit

    def member_outputs(
        self, rows: DataFrame
    ) -> tuple[DataFrame, dict[str, list[Column]]]:
        """Return the scored DataFrame and, per learner name, the expressions that select its members' outputs."""
        families = {}
        outputs = {name: [] for name in self.fits}
        for name, members in self.fits.items():
            for score_fn, fit in members:
                column, fits = families.setdefault(
                    score_fn, (f"_outputs{len(families)}", [])
                )
                outputs[name].append(expr(f"{column}[{len(fits)}]"))
                fits.append(fit)
        scored_df = rows.withColumn(
            "_part", group_id_column(self.by) if self.by else lit(self.part)
        )
        for score_fn, (column, fits) in families.items():
            scored_df = score_fn(fits, scored_df, column)
        return scored_df, outputs

    def predictions(self, rows: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return one row per input row and learner, with ``keep_cols``, ``model`` and ``prediction``."""
        scored_df, outputs = self.member_outputs(rows)
        if "_outputs1" not in scored_df.columns and all(
            learner.members() == [learner] for learner in self.learners.values()
        ):
            # A grid's output array already holds its predictions. Hundreds of expressions would be too large for codegen.
            values = coalesce("_outputs0", array_repeat(lit(None), len(self.learners)))
        else:
            values = array(
                *(
                    learner.combine(outputs[name])
                    for name, learner in self.learners.items()
                )
            )
        names_sql = ", ".join(map(literal, self.learners))
        exploded_df = scored_df.select(
            *keep_cols, posexplode(values).alias("_place", "prediction")
        )
        return exploded_df.selectExpr(
            *map(quote, keep_cols),
            f"array({names_sql})[_place] AS model",
            "double(prediction) AS prediction",
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df, outputs = self.member_outputs(dataset)
        predictions_df = scored_df.withColumns(
            {
                name: learner.combine(outputs[name])
                for name, learner in self.learners.items()
            }
        )
        return predictions_df.selectExpr(
            *map(quote, dict.fromkeys([*dataset.columns, *self.learners]))
        )


def fit_models(
    learners: Mapping[str, Learner], rows: DataFrame, by: str | None = None
) -> FittedModels:
    """Fit every learner, on each part of ``rows`` separately if ``by`` names an integer column."""
    members = {name: learner.members() for name, learner in learners.items()}
    families = {}
    for member in (member for group in members.values() for member in group):
        families.setdefault(member.fit_together, []).append(member)

    def fit_family(fit_together, family):
        labelled_df = with_sql(
            rows.withColumn("_part", group_id_column(by)),
            {m.label: f"double({m.label})" for m in family},
        )
        return zip(family, fit_together(family, labelled_df), strict=True)

    fitted = dict(
        chain(
            *run_concurrently(
                rows.sparkSession,
                [partial(fit_family, *item) for item in families.items()],
            )
        )
    )
    fits = {
        name: [(member.score_together, fitted[member]) for member in group]
        for name, group in members.items()
    }
    return FittedModels(learners, fits, by)


def get_input_columns(learners: Sequence[Learner]) -> tuple[list[str], list[str]]:
    """Return the distinct features and distinct labels used by the learners."""
    features = dict.fromkeys(name for learner in learners for name in learner.features)
    return list(features), list(dict.fromkeys(learner.label for learner in learners))


def training_blocks(
    rows: DataFrame,
    columns: Sequence[str],
    key: str,
    sizes: Mapping[int, int],
    work_per_row: int,
    prepare: Callable,
) -> RDD:
    """Repartition the rows into evenly sized blocks for an iterative learner.

    Each part is split in two. All first halves are ordered before all second halves, and that range is divided into
    partitions. Each task therefore produces results for only a few parts' models and never holds an entire part.
    """
    total_rows = sum(sizes.values())
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_rows * work_per_row / MIN_WORK_PER_TASK),
    )
    num_partitions = 2 * math.ceil(
        max(total_rows / ROWS_PER_TASK, parallelism, MIN_TASKS) / 2
    )
    offsets = dict(zip(sizes, (np.cumsum([0, *sizes.values()]) / total_rows).tolist()))
    fractions = {part: size / total_rows for part, size in sizes.items()}
    position = expr(group_lookup_sql("_part", offsets)) + expr(
        group_lookup_sql("_part", fractions)
    ) * seeded_uniform("block", key)
    half = floor(2 * seeded_uniform("half", key))
    partition_id = least(
        ((half + position) * (num_partitions / 2)).cast("int"), lit(num_partitions - 1)
    )
    repartitioned_df = rows.select(
        "_part", to_double_array(columns).alias("values"), partition_id.alias("target")
    ).repartitionById(num_partitions, "target")
    return to_matrix_blocks(repartitioned_df, col("values"), "_part", prepare)

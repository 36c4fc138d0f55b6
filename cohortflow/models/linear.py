"""Least squares, ridge and lasso, solved exactly from a one-pass summary of the rows."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cohortflow.functions.columns import literal, quote
from cohortflow.models.learner import Learner, Tables, fit_models, get_input_columns
from cohortflow.operators.stages import SQLProjection
from cohortflow.operators.summaries import Summary, summarize

# Singular values below this fraction of the largest are floating-point noise from exactly collinear columns.
RANK_TOLERANCE = 1e-12


class LinearFit(NamedTuple):
    """A fitted affine function of named features, in their original units."""

    features: tuple[str, ...]
    intercept: float
    slopes: np.ndarray

    def sql(self, fill_values: Sequence[float] | None = None) -> str:
        """Return the function as a SQL expression, replacing null features with ``fill_values`` if given."""
        inputs = [quote(name) for name in self.features]
        if fill_values is not None:
            inputs = [
                f"coalesce({name}, {literal(value)})"
                for name, value in zip(inputs, fill_values)
            ]
        return " + ".join(
            [
                literal(self.intercept),
                *(f"{literal(s)} * {name}" for s, name in zip(self.slopes, inputs)),
            ]
        )

    def mse(self, summary: Summary, target: str) -> float:
        """Compute the mean squared error over the summarized rows."""
        residuals = (
            summary.values([target])[:, 0]
            - summary.values(self.features) @ self.slopes
            - self.intercept * summary.constant
        )
        return float(residuals @ residuals) / summary.count


@dataclass(eq=False, kw_only=True)
class Linear(Learner):
    """Linear regression with an unpenalized intercept.

    Without a penalty, slopes are the minimum-norm solution where they are not unique. ``ridge`` times the squared
    L2 norm of the slopes is added to the sum of squared errors; ``lasso`` times their L1 norm is added to half the
    mean squared error. With ``standardize``, penalties apply to the slopes of the standardized features.
    """

    ridge: float = 0.0
    lasso: float = 0.0
    standardize: bool = False

    def solve(self, summary: Summary) -> LinearFit:
        """Fit the model from a summary of the training rows."""
        scales = summary.scales(self.features) if self.standardize else 1.0
        x = summary.centred(self.features) / scales
        y = summary.centred([self.label])[:, 0]
        if self.lasso:
            gram = x.T @ x + self.ridge * np.eye(x.shape[1])
            slopes = lasso_slopes(
                gram / summary.count, x.T @ y / summary.count, self.lasso
            )
        else:
            slopes = ridge_slopes(x, y, self.ridge)
        return fit_intercept(summary, self.features, self.label, slopes / scales)

    @staticmethod
    def fit_together(
        learners: Sequence["Linear"], rows: DataFrame
    ) -> list[dict[int, LinearFit]]:
        features, labels = get_input_columns(learners)
        summaries = summarize(rows, [*features, *labels], "_part")
        return [
            {part: learner.solve(summary) for part, summary in summaries.items()}
            for learner in learners
        ]

    @staticmethod
    def score_together(
        fits: Sequence[Mapping[int, LinearFit]], rows: DataFrame, output: str
    ) -> DataFrame:
        features = list(
            dict.fromkeys(
                name
                for fit in fits
                for model in fit.values()
                for name in model.features
            )
        )

        def build_weights_sql(model):
            slopes = dict(zip(model.features, model.slopes))
            return f"array({', '.join(map(literal, [model.intercept, *map(slopes.get, features)]))})"

        # A single expression over a lookup table of weights stays small regardless of the number of candidates and folds.
        when_clauses = [
            f"WHEN {part} THEN array({', '.join(build_weights_sql(fit[part]) for fit in fits)})"
            for part in fits[0]
        ]
        lookup_sql = (
            f"CASE _part {' '.join(when_clauses)} END"
            if when_clauses
            else "CAST(NULL AS array<array<double>>)"
        )
        terms = [
            f"IF(_w[{i}] IS NULL, 0D, _w[{i}] * {quote(name)})"
            for i, name in enumerate(features, 1)
        ]
        return rows.withColumn(
            output,
            expr(f"transform({lookup_sql}, _w -> {' + '.join(['_w[0]', *terms])})"),
        )

    def to_tables(self, fit: Mapping[int, LinearFit], part: int) -> Tables:
        if part not in fit:
            return {}
        model = fit[part]
        features = pa.array([None, *model.features], pa.string())
        return {
            "weights": pa.table(
                {"feature": features, "weight": [model.intercept, *model.slopes]}
            )
        }

    def from_tables(self, tables: Tables) -> dict[int, LinearFit]:
        if not tables:
            return {}
        (_, *features), (intercept, *slopes) = (
            column.to_pylist() for column in tables["weights"].columns
        )
        return {0: LinearFit(tuple(features), intercept, np.array(slopes))}

    def _fit(self, dataset: DataFrame) -> SQLProjection:
        model = fit_models({"prediction": self}, dataset).only_fit().get(0)
        return SQLProjection({"prediction": model.sql() if model else "double(NULL)"})


def fit_intercept(
    summary: Summary, features: Sequence[str], target: str, slopes: np.ndarray
) -> LinearFit:
    """Return a linear fit with the given slopes and the least-squares intercept."""
    return LinearFit(
        tuple(features),
        float(summary.means([target])[0] - summary.means(features) @ slopes),
        slopes,
    )


def ridge_slopes(x: np.ndarray, y: np.ndarray, alpha: float = 0.0) -> np.ndarray:
    """Compute ridge slopes for centred data. With ``alpha`` 0, return the minimum-norm least-squares solution."""
    u, singular_values, vt = np.linalg.svd(x, full_matrices=False)
    nonzero = singular_values > RANK_TOLERANCE * singular_values.max(initial=0)
    return vt[nonzero].T @ (
        u[:, nonzero].T
        @ y
        * singular_values[nonzero]
        / (np.square(singular_values[nonzero]) + alpha)
    )


def lasso_slopes(
    gram: np.ndarray,
    moments: np.ndarray,
    alpha: float,
    warm_start: np.ndarray | None = None,
) -> np.ndarray:
    """Solve the lasso exactly with an active-set method (Osborne et al., 2000), optionally from a warm start.

    Coordinate descent converges slowly on unscaled, nearly collinear columns; this takes a few iterations per feature.
    """
    slopes = np.zeros(len(moments)) if warm_start is None else warm_start.copy()
    signs = np.sign(slopes)
    regularized_gram = gram + np.diag(np.diag(gram)) * 1e-13
    seen_signs = set()
    for _ in range(100 * (len(moments) + 1)):
        active = signs != 0
        candidate = np.zeros_like(slopes)
        candidate[active] = np.linalg.solve(
            regularized_gram[np.ix_(active, active)], (moments - alpha * signs)[active]
        )
        sign_changes = np.flatnonzero(candidate * signs < 0)
        if len(sign_changes):
            step_sizes = slopes[sign_changes] / (slopes - candidate)[sign_changes]
            slopes += step_sizes.min() * (candidate - slopes)
            leaving_idx = sign_changes[step_sizes.argmin()]
            slopes[leaving_idx] = signs[leaving_idx] = 0.0
            continue
        slopes = candidate
        neg_gradient = np.where(active, 0.0, moments - gram @ slopes)
        # A sign pattern never repeats in exact arithmetic, so on a repeat any remaining violation is rounding error.
        if (
            np.abs(neg_gradient).max(initial=0) <= alpha * (1 + 1e-9)
            or tuple(signs) in seen_signs
        ):
            return slopes
        seen_signs.add(tuple(signs))
        entering_idx = np.abs(neg_gradient).argmax()
        signs[entering_idx] = np.sign(neg_gradient[entering_idx])
    raise ArithmeticError("The lasso search did not settle.")

"""Ridge and lasso regularization tuning. Input rows must have no nulls and are summarized once for all alphas."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Model
from pyspark.sql import Column, DataFrame

from cohortflow.functions.columns import to_double_array
from cohortflow.models.linear import LinearFit, Linear, lasso_slopes, fit_intercept
from cohortflow.operators.matrices import collect_by_key, to_matrix_blocks
from cohortflow.operators.stages import DataclassStage
from cohortflow.operators.summaries import Summary, summarize, training_summaries

MIN_COEFFICIENT = 1e-5


def ridge_fold_errors(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    alphas: Sequence[float],
    fold_col: Column,
) -> tuple[int, list[float | None]]:
    """Return the row count and the mean cross-validated RMSE for each alpha, using standardized features."""
    fold_summaries = summarize(df, [*features, target], fold_col)
    train_summaries = training_summaries(fold_summaries)

    def compute_mean_rmse(alpha):
        model = Linear(features=features, label=target, ridge=alpha, standardize=True)
        return float(
            np.sqrt(
                [
                    model.solve(train).mse(fold_summaries[fold_id], target)
                    for fold_id, train in train_summaries.items()
                ]
            ).mean()
        )

    return sum(summary.count for summary in fold_summaries.values()), [
        compute_mean_rmse(alpha) if train_summaries else None for alpha in alphas
    ]


def ridge_leave_one_out_errors(
    df: DataFrame, features: Sequence[str], target: str, alphas: Sequence[float]
) -> tuple[int, list[float | None]]:
    """Return the row count and the leave-one-out RMSE for each alpha, using standardized features.

    A row's leave-one-out error is ``residual / (1 - leverage)``, so a second pass over the data avoids refitting.
    """
    summary = summarize(df, [*features, target]).get(0)
    if summary is None or summary.count < 2:
        return summary.count if summary else 0, [None] * len(alphas)
    count = summary.count
    means = summary.means([*features, target])
    scales = summary.scales(features)
    u, singular_values, vt = np.linalg.svd(
        summary.centred(features) / scales, full_matrices=False
    )
    shrinkage = 1 / (np.square(singular_values)[:, None] + np.asarray(alphas))
    slopes = (singular_values * (u.T @ summary.centred([target])[:, 0]))[
        :, None
    ] * shrinkage

    def sum_squared_errors(matrix):
        centred = matrix - means
        scores = centred[:, :-1] / scales @ vt.T
        leverage = 1 / count + np.square(scores) @ shrinkage
        return np.square((centred[:, -1:] - scores @ slopes) / (1 - leverage)).sum(
            axis=0
        )

    totals = collect_by_key(
        to_matrix_blocks(
            df, to_double_array([*features, target]), None, sum_squared_errors
        ),
        np.add,
    )
    return count, np.sqrt(totals[0] / count).tolist()


def fit_lasso_path(
    summary: Summary, features: Sequence[str], target: str, alphas: Sequence[float]
) -> list[LinearFit]:
    """Fit a lasso on unscaled features for each alpha, warm-starting from the previous solution."""
    x = summary.centred(features)
    y = summary.centred([target])[:, 0]
    gram = x.T @ x / summary.count
    moments = x.T @ y / summary.count
    fits, slopes = [], None
    for alpha in alphas:
        slopes = lasso_slopes(gram, moments, alpha, slopes)
        fits.append(fit_intercept(summary, features, target, slopes))
    return fits


@dataclass(eq=False)
class LassoSelection(DataclassStage, Model):
    """Feature selection stage that drops features whose tuned lasso coefficients are effectively zero."""

    alpha: float
    line: LinearFit

    @property
    def selected(self) -> list[str]:
        return sorted(
            name
            for name, slope in zip(self.line.features, self.line.slopes)
            if abs(slope) >= MIN_COEFFICIENT
        )

    def report(self) -> list[tuple[str, float, float, bool]]:
        """Return ``(name, alpha, coefficient, is_selected)`` for each feature."""
        feature_slopes = zip(self.line.features, self.line.slopes)
        return [
            (name, self.alpha, slope, name in self.selected)
            for name, slope in feature_slopes
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.drop(*set(self.line.features).difference(self.selected))


def fit_lasso_cv(
    df: DataFrame,
    features: Sequence[str],
    target: str,
    fold_col: Column,
    num_alphas: int = 100,
    min_alpha_ratio: float = 1e-3,
    min_folds: int = 1,
) -> LassoSelection | None:
    """Cross-validate alpha and refit on all rows. Return None if fewer than ``min_folds`` folds are non-empty.

    The alpha grid is geometric, from the smallest value that zeroes every coefficient down to ``min_alpha_ratio``
    times that value. Ties are broken in favour of the larger alpha.
    """
    fold_summaries = summarize(df, [*features, target], fold_col)
    if len(fold_summaries) < min_folds:
        return None
    summary = Summary.combine(fold_summaries.values())
    max_alpha = (
        np.abs(summary.centred(features).T @ summary.centred([target])).max()
        / summary.count
    )
    alphas = max_alpha * np.geomspace(1, min_alpha_ratio, num_alphas)
    errors = np.zeros(num_alphas)
    for fold_id, train in training_summaries(fold_summaries).items():
        errors += [
            fit.mse(fold_summaries[fold_id], target)
            for fit in fit_lasso_path(train, features, target, alphas)
        ]
    best_alpha = float(alphas[errors.argmin()])
    return LassoSelection(
        best_alpha, fit_lasso_path(summary, features, target, [best_alpha])[0]
    )

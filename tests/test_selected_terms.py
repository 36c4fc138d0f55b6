"""Tests for lasso feature selection before a random forest, and for lasso on polynomial features."""

from fractions import Fraction
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from cohortflow.models.ensembles import Forest
from cohortflow.models.likeliest import MostLikelyValueClassifier
from cohortflow.models.polynomial import fit_lasso_polynomials
from cohortflow.plans.preparation.steps import read_cleaned
from cohortflow.plans.regression.jobs import lasso_selected_forest
from tests.support import assert_close, to_pandas


def exact_solve(matrix, vector):
    augmented = np.column_stack([matrix, vector])
    for pivot in range(len(augmented)):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented = augmented - np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, -1]


def exact_lasso_minima(x, y, alphas):
    """Yield the minimum lasso objective for each penalty in ``alphas``, which must be in descending order.

    Follows the piecewise linear regularization path using exact rational arithmetic.
    """
    r_factor = np.linalg.qr(
        np.column_stack([x - x.mean(axis=0), y - y.mean()]), mode="r"
    ) / np.sqrt(len(y))
    r_factor = np.vectorize(lambda value: Fraction(round(value * 2**50), 2**50))(
        r_factor
    )
    gram = r_factor[:, :-1].T @ r_factor[:, :-1]
    xty = r_factor[:, :-1].T @ r_factor[:, -1]
    signs, last_knot = np.zeros(len(xty), object), np.inf
    for alpha in map(Fraction, alphas):
        while True:
            active, (base_coefs, direction) = np.flatnonzero(signs), np.zeros(
                (2, len(signs)), object
            )
            for solution, rhs in ((base_coefs, xty), (direction, signs)):
                solution[active] = exact_solve(
                    gram[np.ix_(active, active)], rhs[active]
                )
            base_corr, corr_slope = xty - gram @ base_coefs, gram @ direction
            events = [
                (base_coefs[j] / direction[j], j, 0) for j in active if direction[j]
            ]
            for j in np.flatnonzero(signs == 0):
                events += [
                    (base_corr[j] / (sign - corr_slope[j]), j, sign)
                    for sign in (1, -1)
                    if sign != corr_slope[j]
                ]
            next_knot, column, sign = max(
                (event for event in events if event[0] < last_knot), default=(0, 0, 0)
            )
            if next_knot <= alpha:
                break
            last_knot, signs[column] = next_knot, sign
        coefs = base_coefs - alpha * direction
        residuals = r_factor[:, -1] - r_factor[:, :-1] @ coefs
        yield float(residuals @ residuals / 2 + alpha * np.abs(coefs).sum())


def test_polynomial_model_applies_training_scaling_to_new_rows(spark):
    train_df = spark.range(50).selectExpr("double(id) AS a", "pow(id - 20, 2) AS y")
    polynomial = fit_lasso_polynomials(train_df, ["a"], "y", 2, [1e-9])["a", 1e-9]
    assert_close(
        polynomial.model.transform(spark.range(1).selectExpr("100D AS a"))
        .first()
        .prediction,
        6400,
    )


def test_lasso_selected_forest_predictions_correlate_with_total_on_large_cohort(
    spark, large_dir
):
    predictions = to_pandas(lasso_selected_forest(spark, large_dir))
    assert (
        len(predictions) > 250
        and predictions.predicted_total.corr(predictions.pciat_total) > 0.2
    )


def test_classifier_accepts_arbitrary_numeric_labels(spark):
    pdf = (
        pd.DataFrame({"a": np.arange(130.0).repeat(8)})
        .eval("y = a / 4 - 3")
        .iloc[3:]
        .reset_index(names="id")
    )
    df = spark.createDataFrame(
        pa.Table.from_pandas(pdf, preserve_index=False)
    ).coalesce(2)
    make_forest = partial(Forest, label="y", key="id", trees=15, bins=200)
    result = to_pandas(
        MostLikelyValueClassifier(make_forest(features=["a"])).fit(df).transform(df)
    )
    assert result.prediction.tolist() == result.y.tolist()
    shallow_result = to_pandas(
        MostLikelyValueClassifier(make_forest(features=["a"], depth=3))
        .fit(df)
        .transform(df)
    )
    assert shallow_result.prediction.nunique() > 1 and set(
        shallow_result.prediction
    ) <= set(pdf.y)
    majority_model = MostLikelyValueClassifier(make_forest(features=[])).fit(df)
    assert majority_model.transform(df).first().prediction == -2.75

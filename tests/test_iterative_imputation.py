import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortflow.operators import iterative_imputation
from cohortflow.operators.iterative_imputation import IterativeImputer, bayesian_ridge
from tests.support import assert_close, to_pandas


def reference_bayesian_ridge(x, y):
    x_centred = x - x.mean(axis=0)
    y_centred = y - y.mean()
    u, s, vt = np.linalg.svd(x_centred, full_matrices=False)
    noise_precision, weight_precision, coef = 1 / y.var(), 1.0, np.inf
    for _ in range(300):
        prev_coef, coef = coef, vt.T @ (
            s / (s**2 + weight_precision / noise_precision) * (u.T @ y_centred)
        )
        if np.abs(prev_coef - coef).sum() < 1e-10:
            break
        effective_dof = (
            noise_precision * s**2 / (weight_precision + noise_precision * s**2)
        ).sum()
        weight_precision = (effective_dof + 2e-6) / (coef @ coef + 2e-6)
        noise_precision = (len(y) - effective_dof + 2e-6) / (
            np.square(y_centred - x_centred @ coef).sum() + 2e-6
        )
    return lambda rows: (rows - x.mean(axis=0)) @ coef + y.mean()


def reference_iterative_impute(values, num_iterations):
    missing = np.isnan(values)
    imputed = np.where(missing, np.nanmean(values, axis=0), values)
    for column in [
        c for c in np.argsort(missing.sum(axis=0), kind="stable") if missing[:, c].any()
    ] * num_iterations:
        predictors = np.delete(imputed, column, axis=1)
        mask = missing[:, column]
        imputed[mask, column] = reference_bayesian_ridge(
            predictors[~mask], imputed[~mask, column]
        )(predictors[mask])
    return imputed


@pytest.mark.parametrize("task_cells", [10**6, 0])
def test_imputation_from_aggregates_matches_row_level_reference_per_group(
    spark, task_cells
):
    rng = np.random.default_rng(5)
    values = np.where(
        rng.random((400, 3)) < 0.25,
        np.nan,
        rng.normal(size=(400, 3)) @ rng.normal(size=(3, 3)) + 50,
    )
    pdf = pd.DataFrame(values, columns=list("abc")).assign(
        empty=np.nan, id=range(400), side=np.arange(400) // 200
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(3)
    imputed = to_pandas(
        IterativeImputer(["a", "empty", "b", "c"], 2, "side", task_cells)
        .fit(df)
        .transform(df)
    ).sort_values("id")
    assert_close(
        imputed[list("abc")],
        np.vstack(
            [reference_iterative_impute(half, 2) for half in np.split(values, 2)]
        ),
        1e-6,
    )
    assert imputed["empty"].isna().all()


@pytest.mark.parametrize("observations", [2, 3, 6])
def test_regression_with_fewer_rows_than_columns(observations):
    for seed in range(20):
        values = np.random.default_rng(seed).normal(
            3, 1, (observations + 5, 20)
        ) * np.geomspace(300, 1, 20)
        design = np.column_stack([np.ones(len(values)), values])
        weights = bayesian_ridge(design[:observations].T @ design[:observations], 1)
        expected = reference_bayesian_ridge(
            values[:observations, 1:], values[:observations, 0]
        )(values[:, 1:])
        assert_close(design @ weights, expected, 1e-4)


@pytest.mark.parametrize("pass_cells", [0, 500, 10**6])
def test_fitted_chain_is_independent_of_steps_per_pass(spark, pass_cells, monkeypatch):
    rng = np.random.default_rng(7)
    columns = list("abcde")
    values = (
        rng.normal(size=(600, 5)) @ rng.normal(size=(5, 5)) * np.geomspace(1, 1000, 5)
    )
    pdf = pd.DataFrame(
        np.where(rng.random(values.shape) < 0.3, np.nan, values), columns=columns
    )
    pdf = pdf.assign(side=np.arange(600) % 2, e=lambda x: x.e.where(x.side == 0))
    df = spark.createDataFrame(pa.Table.from_pandas(pdf)).repartition(3)
    monkeypatch.setattr(iterative_imputation, "PASS_CELLS", pass_cells)
    single_task, distributed = (
        IterativeImputer(columns, 3, "side", cells).fit(df).chains
        for cells in (10**6, 0)
    )
    assert [len(distributed[group][1]) for group in (0, 1)] == [15, 12]
    for group, (_, steps) in single_task.items():
        assert_close(
            [np.r_[step] for step in distributed[group][1]],
            [np.r_[step] for step in steps],
            1e-6,
        )

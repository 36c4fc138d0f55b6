"""Pearson correlations and linear trends, computed over pairwise-complete observations."""

from collections.abc import Mapping, Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    covar_pop,
    greatest,
    inline,
    least,
    lit,
    regr_intercept,
    regr_slope,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from cohortflow.functions.columns import melt, quote, to_double_array
from cohortflow.functions.rowwise import holds
from cohortflow.operators.matrices import collect_by_key, to_matrix_blocks
from cohortflow.runtime import create_small_df


def _is_non_constant(column: str) -> Column:
    return F.min(column) < F.max(column)


def correlate_with(
    df: DataFrame, columns: Sequence[str], targets: Mapping[str, Column]
) -> DataFrame:
    """Compute the row count ``n`` and correlation ``r`` per ``target`` and ``feature``.

    ``r`` is null if either variable is constant.
    """
    target_structs = array(
        *(
            struct(lit(name).alias("target"), value.cast("double").alias("y"))
            for name, value in targets.items()
        )
    )
    long_df = melt(
        df.withColumn("_forms", target_structs),
        columns,
        ["_forms"],
        name="feature",
        value="x",
        keep_nulls=True,
    )
    pairs_df = long_df.select("feature", "x", inline("_forms")).selectExpr(
        "target",
        "feature",
        "if(y IS NULL, NULL, x) AS x",
        "if(x IS NULL, NULL, y) AS y",
    )
    r = greatest(
        least(
            try_divide(covar_pop("x", "y"), sqrt(var_pop("x") * var_pop("y"))), lit(1)
        ),
        lit(-1),
    )
    return pairs_df.groupBy("target", "feature").agg(
        F.count("x").alias("n"),
        when(_is_non_constant("x") & _is_non_constant("y"), r).alias("r"),
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute ``n`` and ``r`` for every pair of columns, with ``column_a`` sorting before ``column_b``.

    Four matrix products reduce each batch of rows to the moments of all pairs, so the input is
    scanned once and never exploded into pairs.
    """
    names = sorted(columns)
    moments = collect_by_key(
        to_matrix_blocks(df, to_double_array(names), None, _pair_moments),
        _merge_moments,
    )
    count, mean, m2, comoment = moments.get(0, np.zeros((4, len(names), len(names))))
    has_variance = m2 > count * np.square(1e-14 * mean)

    def build_row(i, j):
        is_defined = has_variance[i, j] and has_variance[j, i]
        r = (
            float(np.clip(comoment[i, j] / np.sqrt(m2[i, j] * m2[j, i]), -1, 1))
            if is_defined
            else None
        )
        return names[i], names[j], int(count[i, j]), r

    rows = [build_row(i, j) for i, j in combinations(range(len(names)), 2)]
    return create_small_df(
        df.sparkSession, rows, "column_a string, column_b string, n long, r double"
    )


def _pair_moments(matrix: np.ndarray) -> np.ndarray:
    """Return stacked matrices of counts, means, sums of squared deviations (M2) and co-moments.

    Entry [i, j] covers the rows where both columns are observed. Its mean and M2 are those of column i.
    """
    observed = (~np.isnan(matrix)).astype(float)
    medians = np.ma.median(np.ma.masked_invalid(matrix), axis=0).filled(0.0)
    centred = np.nan_to_num(matrix - medians)
    count = observed.T @ observed
    total = centred.T @ observed
    sum_squares = np.square(centred).T @ observed
    mean = total / np.maximum(count, 1)
    m2 = sum_squares - total * mean
    m2[m2 <= 1e-13 * sum_squares] = 0.0
    return np.stack(
        [
            count,
            (mean + medians[:, None]) * (count > 0),
            m2,
            centred.T @ centred - total * mean.T,
        ]
    )


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1983)."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    right_fraction = right[0] / np.maximum(count, 1)
    weighted_delta = delta * right_fraction * left[0]
    m2 = left[2] + right[2] + weighted_delta * delta
    comoment = left[3] + right[3] + weighted_delta * delta.T
    return np.stack([count, left[1] + delta * right_fraction, m2, comoment])


def is_redundant(threshold: float) -> Column:
    """Flag pairs whose absolute ``r`` is at least ``threshold``, excluding perfect correlations."""
    abs_r = F.round(F.abs("r"), 9)
    return holds((abs_r >= threshold) & (abs_r < 1))


def fit_group_trends(df: DataFrame, x: str, y: str, by: Sequence[str]) -> DataFrame:
    """Fit a least-squares line of ``y`` on ``x`` per group. Slope and intercept are null where ``x`` is constant."""
    x, y = quote(x), quote(y)
    return (
        df.dropna(subset=[x, y, *by])
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            when(_is_non_constant(x), regr_slope(y, x)).alias("slope"),
            when(_is_non_constant(x), regr_intercept(y, x)).alias("intercept"),
        )
    )

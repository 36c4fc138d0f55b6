"""Minimum covariance determinant (MCD) estimation for any number of groups of any size.

A group's estimate is the mean and covariance of the fixed-size subset of its rows with the smallest covariance
determinant. It is approximated by concentration steps (Rousseeuw and Van Driessen, 1999) from two deterministic starts.
A floor on each variance keeps it nonsingular when a feature is constant or a group is tiny (Boudt et al., 2020).

Each step is one aggregation over all rows. Rows are binned by their distance from the current estimate, and only the
per-bin moments are shuffled. The next estimate uses the nearest bins that cover the support fraction, with a partial
weight on the boundary bin. As a result, no task holds all of a group's rows, and a step needs no quantile pass.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    expr,
    floor,
    inline,
    log1p,
    min_by,
    struct,
)

from cohortflow.functions.columns import literal
from cohortflow.llm.batches import Batches
from cohortflow.operators.matrices import to_matrix
from cohortflow.runtime import SMALL_TABLE_ROWS, checkpoint

DISTANCE_BINS_PER_LOG_UNIT = 128
ESTIMATES_PER_TASK = 2000

_ESTIMATE_SCHEMA = "group string, start int, centre array<double>, whitening array<double>, log_det double, settled boolean"


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    half_value, shape = value / 2, dof / 2
    powers = (shape + term for term in range(int(value) + 100))
    return sum(
        math.exp(power * math.log(half_value) - half_value - math.lgamma(power + 1))
        for power in powers
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_square_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point`` from ``centre``, given lower-triangular ``whitening``."""
    whitened = (
        " + ".join(
            f"whitening[{i * dimensions + j}] * (point[{j}] - centre[{j}])"
            for j in range(i + 1)
        )
        for i in range(dimensions)
    )
    return expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def fit_robust_covariance(
    points: DataFrame,
    floors: Sequence[float],
    support: float = 0.75,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Estimate ``centre`` and ``whitening`` per ``group`` from a materialized table of non-null ``point`` arrays.

    ``floors`` are standard deviations whose squares are added to the variances, and ``support`` is the fraction of
    rows used in each estimate. Covariances are scaled to be consistent for normal data. Each start is iterated until a
    step lowers its log determinant by less than ``tolerance``; the floors guarantee convergence.
    """
    if not 0.5 <= support < 1 or min(floors) <= 0 or tolerance <= 0:
        raise ValueError(
            "The support must be from 0.5 to below 1, and floors and tolerance must be positive."
        )
    dimensions = len(floors)
    consistency = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    concentration_step = partial(
        _run_concentration_step, np.array(floors), support, consistency, tolerance
    )

    estimates = checkpoint(_starts(points, floors))
    num_partitions = estimates.count() // ESTIMATES_PER_TASK + 1
    while num_active := (active := estimates.where("NOT settled")).count():
        joined = points.join(
            broadcast(active) if num_active <= SMALL_TABLE_ROWS else active, "group"
        )
        updated = (
            _aggregate_moments_by_distance(joined, dimensions)
            .coalesce(num_partitions)
            .mapInArrow(concentration_step, _ESTIMATE_SCHEMA)
        )
        estimates = checkpoint(
            updated.union(estimates.where("settled")).coalesce(num_partitions)
        )
    best = min_by(struct("centre", "whitening"), struct("log_det", "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def _starts(points: DataFrame, floors: Sequence[float]) -> DataFrame:
    """Build two initial estimates per group: the medians with the floors as scale, and the means with the data's scale."""

    def build_start_sql(
        start_id: int, centre_template: str, variance_template: str
    ) -> str:
        axes = range(len(floors))
        scales = [
            f"pow({variance_template.format(i)} + {literal(floors[i] ** 2)}, -0.5D)"
            for i in axes
        ]
        whitening = ", ".join(scales[i] if i == j else "0D" for i in axes for j in axes)
        return f"""struct({start_id} AS start, array({", ".join(map(centre_template.format, axes))}) AS centre,
            array({whitening}) AS whitening, double('inf') AS log_det, false AS settled)"""

    start_exprs = [
        build_start_sql(0, "percentile_approx(point[{}], 0.5)", "0D"),
        build_start_sql(1, "avg(point[{}])", "var_pop(point[{}])"),
    ]
    initial_estimates = points.groupBy("group").agg(
        array(*map(expr, start_exprs)).alias("starts")
    )
    return initial_estimates.select("group", inline("starts"))


def _aggregate_moments_by_distance(joined: DataFrame, dimensions: int) -> DataFrame:
    """Sum the pairwise products of (1, point - centre) per estimate and distance bin, ordered by increasing distance."""
    terms = ["1D", *(f"(point[{i}] - centre[{i}])" for i in range(dimensions))]
    sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*np.triu_indices(len(terms)))
    )
    distance_bin = floor(
        log1p(squared_distance(dimensions)) * DISTANCE_BINS_PER_LOG_UNIT
    ).alias("ring")
    estimate_columns = ["group", "start", "centre", "log_det"]
    bin_moments = joined.groupBy(*estimate_columns, distance_bin).agg(
        expr(f"array({sums_sql}) AS moments")
    )
    return bin_moments.groupBy(*estimate_columns).agg(
        expr("array_sort(collect_list(struct(ring, moments))).moments AS rings")
    )


def _run_concentration_step(
    floors: np.ndarray,
    support: float,
    consistency: float,
    tolerance: float,
    batches: Batches,
) -> Batches:
    upper_indices = np.triu_indices(len(floors) + 1)
    for batch in batches:
        moments = np.empty((len(batch), len(floors) + 1, len(floors) + 1))
        for moment_matrix, bins in zip(moments, batch["rings"], strict=True):
            bin_moments = to_matrix(bins.values)
            counts = bin_moments[:, 0]
            support_size = support * bin_moments[:, 0].sum()
            weights = np.clip((support_size - np.cumsum(counts)) / counts + 1, 0, 1)
            moment_matrix[upper_indices] = moment_matrix.T[upper_indices] = (
                weights @ bin_moments / support_size
            )
        shift = moments[:, 0, 1:]
        covariance = consistency * (
            moments[:, 1:, 1:] - shift[:, :, None] * shift[:, None, :]
        ) + np.diag(floors**2)
        log_det = np.linalg.slogdet(covariance).logabsdet
        yield pa.record_batch(
            {
                "group": batch["group"],
                "start": batch["start"],
                "centre": list(to_matrix(batch["centre"]) + shift),
                "whitening": list(
                    np.linalg.inv(np.linalg.cholesky(covariance)).reshape(
                        len(batch), -1
                    )
                ),
                "log_det": log_det,
                "settled": batch["log_det"].to_numpy() - log_det < tolerance,
            }
        )

"""Imputation by chained equations (van Buuren and Groothuis-Oudshoorn, 2011) using Bayesian ridge regression.

A naive implementation would scan the table once per column per iteration. However, among rows with the same null
pattern, each imputed column is the same affine function of the observed columns. A single pass therefore compresses
the rows of each null pattern (see ``summaries``), and fitting on those summaries gives identical results.

If there are too many patterns for one task, the summaries remain distributed. A run of k consecutive steps only
distinguishes the 2^k null patterns of its target columns, so one pass that sums cross-products by those patterns
is enough to fit the whole run.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame

from cohortflow.functions.columns import to_double_array, with_sql
from cohortflow.operators.matrices import (
    collect_by_key,
    map_rows,
    to_matrix_blocks,
    reduce_by_key,
    group_indices_by_label,
    to_matrix,
)
from cohortflow.operators.stages import DataclassStage
from cohortflow.operators.summaries import condense
from cohortflow.runtime import get_checkpoint_dir

# Shape and rate of the gamma priors on the noise and weight precisions.
PRIOR = 1e-6
CHECKPOINT_EVERY = 20
# Maximum number of matrix elements aggregated per group in one pass, unless a single step requires more.
PASS_CELLS = 1_000_000

# Column 0 is the intercept. A chain holds the column means and an ordered list of (column, weights) regression steps.
Step = tuple[int, np.ndarray]
Chain = tuple[np.ndarray, list[Step]]


@dataclass(eq=False)
class IterativeImputer(DataclassStage, Estimator):
    """Initializes nulls to column means, then iteratively regresses each column on the others, fewest nulls first.

    If ``by`` is set, a separate chain is fitted for each group (``part``). All-null columns remain null.
    """

    columns: Sequence[str]
    sweeps: int = 10
    by: str | None = None
    # Maximum summary size, in matrix elements, for fitting a group in a single task.
    # Above this, fitting is distributed, with one pass per run of steps.
    task_cells: int = 4_000_000

    def _fit(self, dataset: DataFrame) -> "IterativeImputerModel":
        num_iterations = self.sweeps
        blocks = to_matrix_blocks(
            dataset,
            to_double_array(self.columns),
            self.by,
            lambda rows: _compress_blocks(_with_intercept(rows)),
        )
        cached_rdds = [blocks.persist(StorageLevel.MEMORY_AND_DISK)]
        try:
            fits_in_task = _max_summary_cells(blocks) <= self.task_cells
            if not fits_in_task:
                blocks = _merge_patterns(blocks).persist(StorageLevel.MEMORY_AND_DISK)
                cached_rdds.append(blocks)
                fits_in_task = _max_summary_cells(blocks) <= self.task_cells
            if fits_in_task:
                chains = (
                    reduce_by_key(blocks, _compress_blocks)
                    .mapValues(lambda rows: _fit_chain(rows, num_iterations))
                    .collectAsMap()
                )
            else:
                get_checkpoint_dir(dataset.sparkSession)
                chains = _fit_chains_distributed(
                    blocks, num_iterations, _steps_per_pass(len(self.columns) + 1)
                )
        finally:
            for rdd in cached_rdds:
                rdd.unpersist()
        return IterativeImputerModel(self.columns, chains, self.by)


@dataclass(eq=False)
class IterativeImputerModel(DataclassStage, Model):
    """Imputes missing values by applying the fitted regression steps to each row independently."""

    columns: Sequence[str]
    chains: Mapping[int, Chain]
    by: str | None = None

    def for_part(self, part: int) -> "IterativeImputerModel":
        """Return a model that applies the chain fitted for group ``part`` to all rows."""
        return replace(
            self, chains={0: self.chains[part]} if part in self.chains else {}, by=None
        )

    def to_tables(self) -> dict[str, pa.Table]:
        """Serialize the chain to Arrow: the means under column index -1, then each step's column index and weights."""
        if 0 not in self.chains:
            return {}
        means, steps = self.chains[0]
        columns, weights = zip((-1, means), *steps)
        return {"steps": pa.table({"column": columns, "weights": list(weights)})}

    @classmethod
    def from_tables(
        cls, columns: Sequence[str], tables: Mapping[str, pa.Table]
    ) -> "IterativeImputerModel":
        """Deserialize a model from the output of ``to_tables``."""
        if not tables:
            return cls(columns, {})
        (_, means), *steps = zip(
            tables["steps"]["column"].to_pylist(), to_matrix(tables["steps"]["weights"])
        )
        return cls(columns, {0: (means, steps)})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        chains = self.chains

        def impute_batch(part, matrix):
            if part not in chains:
                return matrix
            means, _ = chains[part]
            centred = _apply_chain(_with_intercept(matrix), chains[part])
            return np.where(np.isnan(matrix), (centred + means)[:, 1:], matrix)

        imputed_df = dataset.withColumn(
            "_filled",
            map_rows(
                impute_batch, to_double_array(self.columns), len(self.columns), self.by
            ),
        )
        return with_sql(
            imputed_df,
            {name: f"_filled[{col_idx}]" for col_idx, name in enumerate(self.columns)},
        ).drop("_filled")


def bayesian_ridge(cross_products: np.ndarray, target_idx: int) -> np.ndarray:
    """Regress one column on the others from their cross-product matrix and return the weights, intercept first.

    The ridge penalty is chosen by maximizing the marginal likelihood (MacKay, 1992).
    """
    count = cross_products[0, 0]
    means = cross_products[0] / count
    scatter = cross_products - count * np.outer(means, means)
    feature_indices = np.delete(np.arange(len(cross_products)), [0, target_idx])
    eigenvalues, eigenvectors = np.linalg.eigh(
        scatter[np.ix_(feature_indices, feature_indices)]
    )
    # With few or collinear rows, some components are numerical noise that a small penalty would amplify.
    within_rank = np.arange(len(eigenvalues))[::-1] < np.rint(count) - 1
    keep_mask = within_rank & (
        eigenvalues > 1e-15 * cross_products.diagonal()[feature_indices].max(initial=0)
    )
    eigenvalues = eigenvalues[keep_mask]
    eigenvectors = eigenvectors[:, keep_mask]
    projected_xty = eigenvectors.T @ scatter[feature_indices, target_idx]
    total_sum_squares = max(scatter[target_idx, target_idx], 0)
    noise_precision = 1 / (total_sum_squares / count + np.finfo(float).eps)
    weight_precision = 1.0
    penalty = np.inf
    for _ in range(300):
        previous_penalty = penalty
        penalty = weight_precision / noise_precision
        coefs = projected_xty / (eigenvalues + penalty)
        if abs(previous_penalty - penalty) < 1e-7 * penalty:
            break
        effective_dof = (eigenvalues / (eigenvalues + penalty)).sum()
        residual_sum_squares = max(
            total_sum_squares - coefs @ (2 * projected_xty - eigenvalues * coefs), 0
        )
        weight_precision = (effective_dof + 2 * PRIOR) / (coefs @ coefs + 2 * PRIOR)
        noise_precision = (max(count - effective_dof, 0) + 2 * PRIOR) / (
            residual_sum_squares + 2 * PRIOR
        )
    weights = np.zeros(len(cross_products))
    weights[feature_indices] = eigenvectors @ coefs
    weights[0] = means[target_idx] - means @ weights
    return weights


def _with_intercept(matrix: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(matrix)), matrix])


def _group_by_null_pattern(rows: np.ndarray) -> Iterator[tuple[bytes, np.ndarray]]:
    patterns, labels = np.unique(
        np.packbits(np.isnan(rows), axis=1), axis=0, return_inverse=True
    )
    return (
        (patterns[label].tobytes(), rows[indices])
        for label, indices in group_indices_by_label(labels.ravel())
    )


def _compress_pattern(*blocks: np.ndarray) -> np.ndarray:
    rows = np.vstack(blocks)
    missing = np.isnan(rows[0])
    return np.where(missing, np.nan, condense(np.where(missing, 0.0, rows)))


def _compress_blocks(*blocks: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            _compress_pattern(rows)
            for _, rows in _group_by_null_pattern(np.vstack(blocks))
        ]
    )


def _max_summary_cells(blocks: RDD) -> int:
    """Return the largest total summary size of any group, in matrix elements."""
    return max(collect_by_key(blocks.mapValues(np.size), np.add).values(), default=0)


def _merge_patterns(blocks: RDD, patterns_per_block: int = 512) -> RDD:
    """Merge summaries by group and null pattern, then batch the results back into blocks."""

    def batch_patterns(records):
        buffers = {}
        for (part, _), rows in records:
            buffers.setdefault(part, []).append(rows)
            if len(buffers[part]) == patterns_per_block:
                yield part, np.vstack(buffers.pop(part))
        yield from ((part, np.vstack(remaining)) for part, remaining in buffers.items())

    keyed_rdd = blocks.flatMap(
        lambda block: (
            ((block[0], pattern), rows)
            for pattern, rows in _group_by_null_pattern(block[1])
        )
    )
    return keyed_rdd.reduceByKey(
        _compress_pattern, blocks.getNumPartitions()
    ).mapPartitions(batch_patterns)


def _column_totals(rows: np.ndarray) -> np.ndarray:
    """Return the count and sum of observed values for each column."""
    intercept = rows[:, 0]
    return np.stack(
        [np.square(intercept) @ ~np.isnan(rows), intercept @ np.nan_to_num(rows)]
    )


def _init_chain(totals: np.ndarray, num_iterations: int) -> tuple[Chain, list[int]]:
    """Return a chain with column means and no steps, plus the column imputation order across all iterations."""
    counts = np.rint(totals[0])
    means = np.divide(
        totals[1], counts, out=np.full(len(counts), np.nan), where=counts > 0
    )
    means[0] = 0.0
    order = [
        col_idx
        for col_idx in np.argsort(-counts, kind="stable").tolist()
        if col_idx and counts[col_idx]
    ]
    return (means, []), order * num_iterations


def _apply_chain(rows: np.ndarray, chain: Chain) -> np.ndarray:
    """Return the mean-centred rows with missing values imputed by the chain."""
    means, steps = chain
    missing = np.isnan(rows)
    return _fill(np.where(missing, 0.0, rows - rows[:, :1] * means), missing, steps)


def _fill(
    imputed: np.ndarray, missing: np.ndarray, steps: Sequence[Step]
) -> np.ndarray:
    for col_idx, weights in steps:
        np.copyto(imputed[:, col_idx], imputed @ weights, where=missing[:, col_idx])
    return imputed


def _fit_chain(rows: np.ndarray, num_iterations: int) -> Chain:
    (means, steps), order = _init_chain(_column_totals(rows), num_iterations)
    imputed = _apply_chain(rows, (means, steps))
    missing = np.isnan(rows)
    for col_idx in order:
        observed = imputed[~missing[:, col_idx]]
        steps.append((col_idx, bayesian_ridge(observed.T @ observed, col_idx)))
        _fill(imputed, missing, steps[-1:])
    return means, steps


def _steps_per_pass(width: int) -> int:
    """Return how many steps (at least 1) fit within ``PASS_CELLS`` per group, assuming every null pattern occurs."""
    return max((PASS_CELLS // width**2).bit_length() - 1, 1)


def _cross_products_by_null_mask(
    runs: Mapping[int, Sequence[int]], block: tuple
) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
    """Yield cross-products keyed by group and null bitmask. Bit k is set if the run's k-th target column is missing."""
    part, imputed, missing = block
    if target_indices := runs.get(part):
        for null_mask, row_indices in group_indices_by_label(
            missing[:, target_indices] @ (1 << np.arange(len(target_indices)))
        ):
            pattern_rows = imputed[row_indices]
            yield (part, null_mask), pattern_rows.T @ pattern_rows


def _fit_steps(
    target_indices: Sequence[int], products_by_mask: Mapping[int, np.ndarray]
) -> list[Step]:
    """Fit consecutive regression steps from cross-products alone.

    Imputing a column is a linear operation, so the cross-products can be updated without rescanning the rows.
    """
    null_masks = np.array(list(products_by_mask))
    cross_products = np.stack(list(products_by_mask.values()))
    steps = []
    for step_idx, col_idx in enumerate(target_indices):
        missing = null_masks >> step_idx & 1 == 1
        weights = bayesian_ridge(cross_products[~missing].sum(axis=0), col_idx)
        imputed_products = cross_products[missing] @ weights
        imputed_products[:, col_idx] = imputed_products @ weights
        cross_products[missing, col_idx] = cross_products[missing, :, col_idx] = (
            imputed_products
        )
        steps.append((col_idx, weights))
    return steps


def _apply_steps_to_block(
    steps: Mapping[int, Sequence[Step]], block: tuple
) -> Iterator[tuple]:
    """Apply the group's latest steps to a copy of the block. Blocks of fully fitted groups are dropped."""
    part, imputed, missing = block
    if part in steps:
        yield part, _fill(imputed.copy(), missing, steps[part]), missing


def _fit_chains_distributed(
    blocks: RDD, num_iterations: int, steps_per_pass: int
) -> dict[int, Chain]:
    """Fit one chain per group on distributed summaries, caching the imputed blocks between passes.

    Each pass applies the latest run of steps and aggregates the cross-products for the next run.
    """
    chains, imputation_orders = {}, {}
    for part, totals in collect_by_key(
        blocks.mapValues(_column_totals), np.add
    ).items():
        chains[part], imputation_orders[part] = _init_chain(totals, num_iterations)
    means = {part: chain[0] for part, chain in chains.items()}
    previous_rdd = None
    imputed_rdd = blocks.map(
        lambda b: (b[0], _apply_chain(b[1], (means[b[0]], [])), np.isnan(b[1]))
    )
    try:
        for pass_number, start in enumerate(
            range(
                0, max(map(len, imputation_orders.values()), default=0), steps_per_pass
            ),
            1,
        ):
            imputed_rdd.persist(StorageLevel.MEMORY_AND_DISK)
            if pass_number % CHECKPOINT_EVERY == 0:
                imputed_rdd.checkpoint()
            runs = {
                part: order[start : start + steps_per_pass]
                for part, order in imputation_orders.items()
                if start < len(order)
            }
            # Reduce before collecting: each task emits up to ``PASS_CELLS`` values per group, too many for the driver.
            cross_products = reduce_by_key(
                imputed_rdd.flatMap(partial(_cross_products_by_null_mask, runs)), np.add
            ).collectAsMap()
            steps = {
                part: _fit_steps(
                    runs[part],
                    {
                        null_mask: cross_products[part, null_mask]
                        for _, null_mask in keys
                    },
                )
                for part, keys in groupby(sorted(cross_products), itemgetter(0))
            }
            for part, new_steps in steps.items():
                chains[part][1].extend(new_steps)
            if previous_rdd:
                previous_rdd.unpersist()
            previous_rdd, imputed_rdd = imputed_rdd, imputed_rdd.flatMap(
                partial(_apply_steps_to_block, steps)
            )
    finally:
        for rdd in filter(None, (previous_rdd, imputed_rdd)):
            rdd.unpersist()
    return chains

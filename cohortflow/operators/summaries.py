"""Single-pass sufficient statistics for fitting and scoring any linear model of a table's columns.

A summary is the triangular factor of the rows' QR decomposition, merged across partitions (TSQR; Demmel et al., 2012).
It acts like a few weighted rows with the same sums and cross-products as the table, so its size depends only
on the number of columns. Unlike a Gram matrix, it does not square the condition number,
which matters for the nearly collinear body-composition columns.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame

from cohortflow.functions.columns import to_double_array
from cohortflow.operators.matrices import collect_by_key, to_matrix_blocks


def condense(*blocks: np.ndarray) -> np.ndarray:
    """Reduce the stacked ``blocks`` by QR to at most one row per column, preserving their cross-products."""
    rows = np.vstack(blocks)
    nonzero_cols = rows.any(axis=0)
    if len(rows) <= nonzero_cols.sum():
        return rows
    r_factor = np.zeros((nonzero_cols.sum(), rows.shape[1]))
    r_factor[:, nonzero_cols] = np.linalg.qr(rows[:, nonzero_cols], mode="r")
    return r_factor


@dataclass(frozen=True)
class Summary:
    """A QR-reduced design matrix: the intercept, each column with nulls as 0, and each column's null indicator."""

    columns: tuple[str, ...]
    rows: np.ndarray

    @classmethod
    def combine(cls, summaries: Iterable["Summary"]) -> "Summary | None":
        """Merge the summaries into one, or return None if there are none."""
        summaries = list(summaries)
        return (
            cls(
                summaries[0].columns, condense(*(summary.rows for summary in summaries))
            )
            if summaries
            else None
        )

    @property
    def constant(self) -> np.ndarray:
        """The intercept column after QR reduction."""
        return self.rows[:, 0]

    @property
    def count(self) -> int:
        return int(np.rint(self.constant @ self.constant))

    def values(self, names: Sequence[str]) -> np.ndarray:
        return self.rows[:, self._places(names)]

    def means(self, names: Sequence[str]) -> np.ndarray:
        return self.constant @ self.values(names) / self.count

    def centred(self, names: Sequence[str]) -> np.ndarray:
        """Return the mean-centred columns; exactly zero for a constant column."""
        values = self.values(names)
        centred = values - np.outer(self.constant, self.means(names))
        return centred * (
            np.linalg.norm(centred, axis=0) > 1e-12 * np.linalg.norm(values, axis=0)
        )

    def variances(self, names: Sequence[str]) -> np.ndarray:
        """Return the population variances."""
        return np.square(self.centred(names)).sum(axis=0) / self.count

    def scales(self, names: Sequence[str]) -> np.ndarray:
        """Return the population standard deviations, with 1 for a constant column."""
        variances = self.variances(names)
        return np.where(variances > 0, np.sqrt(variances), 1.0)

    def observed_means(self, names: Sequence[str]) -> np.ndarray:
        """Return the means of the non-null values, with 0 for an all-null column."""
        non_null_counts = self.count - np.rint(
            self.constant @ self.rows[:, self._places(names) + len(self.columns)]
        )
        return self.constant @ self.values(names) / np.maximum(non_null_counts, 1)

    def filled_from(self, training: "Summary") -> "Summary":
        """Return this summary with nulls imputed using the column means of ``training``."""
        intercept, values, nulls = np.split(
            self.rows, [1, 1 + len(self.columns)], axis=1
        )
        imputed = values + nulls * training.observed_means(self.columns)
        return Summary(
            self.columns, np.hstack([intercept, imputed, np.zeros_like(nulls)])
        )

    def _places(self, names: Sequence[str]) -> np.ndarray:
        return np.array([1 + self.columns.index(name) for name in names], dtype=int)


def summarize(
    df: DataFrame, columns: Sequence[str], by: Column | str | None = None
) -> dict[int, Summary]:
    """Compute the summary of each non-empty group in a single pass."""

    def condense_batch(matrix):
        nulls = np.isnan(matrix)
        return condense(
            np.column_stack([np.ones(len(matrix)), np.where(nulls, 0.0, matrix), nulls])
        )

    r_factors = collect_by_key(
        to_matrix_blocks(df, to_double_array(columns), by, condense_batch), condense
    )
    return {
        group: Summary(tuple(columns), rows)
        for group, rows in sorted(r_factors.items())
    }


def training_summaries(folds: Mapping[int, Summary]) -> dict[int, Summary]:
    """Merge the summaries of all other folds for each fold. Return an empty dict with fewer than two folds."""
    if len(folds) < 2:
        return {}
    return {
        fold: Summary.combine(folds[other] for other in folds if other != fold)
        for fold in folds
    }

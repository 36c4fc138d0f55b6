"""Quantile binning of features to produce candidate splits for decision trees."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from cohortflow.functions.columns import literal
from cohortflow.operators import statistics

MAX_BINS = 255
NUM_QUANTILES = 512


def feature_quantiles(
    rows: DataFrame, features: Sequence[str], by: str
) -> dict[int, list[np.ndarray]]:
    """Compute approximate quantiles per group and feature. The first and last are the exact minimum and maximum."""
    probabilities = ", ".join(map(literal, np.linspace(0, 1, NUM_QUANTILES + 1)))
    stats = statistics.column_stats(
        rows,
        features,
        by,
        quantiles=f"percentile_approx(value, array({probabilities}))",
    )
    groups = sorted({group for group, _ in stats})
    return {
        group: [
            np.array(stats[group, name].quantiles or [], float) for name in features
        ]
        for group in groups
    }


def compute_bin_edges(quantiles: np.ndarray, bins: int) -> np.ndarray:
    """Return edges for at most ``bins`` bins, at the midpoints between adjacent distinct values.

    Each value gets its own bin if there are enough bins. Otherwise equal-frequency binning is used, and a value
    frequent enough to fill a bin gets an edge on both sides so that it cannot mask an adjacent rare value.
    """
    if not 2 <= bins <= MAX_BINS:
        raise ValueError(f"Use from 2 to {MAX_BINS} bins.")
    values, counts = np.unique(quantiles, return_counts=True)
    splits = all_splits = np.arange(len(values) - 1)
    target_bins = bins
    while len(splits) >= bins:
        bin_ends = np.searchsorted(
            np.cumsum(counts), np.arange(1, target_bins) * len(quantiles) / target_bins
        )
        frequent = np.flatnonzero(counts * target_bins >= len(quantiles))
        splits = np.intersect1d(
            np.concatenate([bin_ends, frequent - 1, frequent]), all_splits
        )
        target_bins = target_bins - 1
    return (values[splits] + values[splits + 1]) / 2


def bin_features(matrix: np.ndarray, bin_edges: Sequence[np.ndarray]) -> np.ndarray:
    """Convert a (rows, features) matrix to bin indices of shape (features, rows)."""
    return np.stack(
        [
            np.searchsorted(edges, values).astype(np.uint8)
            for edges, values in zip(bin_edges, matrix.T)
        ]
    )

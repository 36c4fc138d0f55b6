"""Compress and merge a tree level's histograms between the tasks that build them and the task that selects splits.

Only non-empty cells are sent, in the narrowest lossless dtype. When a parent and its children use the same candidate
features, only the smaller child's histogram is built from rows; the larger child's is derived by subtracting it from
the parent's (Ke et al., 2017).
"""

import numpy as np

from cohortflow.models.splitting import Bank, is_splittable

# A pair of (histograms built for this level, parent level's histograms), each compressed, dense or None.
HistogramSums = tuple


def subtracts(bank: Bank) -> bool:
    """Return whether the tree group uses histogram subtraction.

    Only forests do: their weights are integers, while a boosted row's weight can be lost to rounding in a sum.
    """
    return bank.rule.bagged and bank.per_split == len(bank.columns)


def needs_counting(bank: Bank, nodes: np.ndarray) -> np.ndarray:
    """Return a mask of the level's active nodes whose histograms cannot be derived by subtraction."""
    count_mask = np.ones(len(nodes), bool)
    if subtracts(bank):
        count_mask[_sibling_indices(nodes)[0]] = False
    return count_mask


def compute_block_sums(histograms: np.ndarray) -> HistogramSums:
    """Return one block's partial histograms for a level in compressed form."""
    return _compress_histogram(histograms), None


def derive_child_sums(
    bank: Bank, sums: np.ndarray, children: np.ndarray
) -> HistogramSums:
    """Return a completed level's histograms as parent sums, if the next level needs them for subtraction."""
    return None, (
        _compress_histogram(sums)
        if subtracts(bank) and is_splittable(bank, children).any()
        else None
    )


def merge(left: HistogramSums, right: HistogramSums) -> HistogramSums:
    return tuple(
        b if a is None else a if b is None else _to_dense(a) + _to_dense(b)
        for a, b in zip(left, right)
    )


def complete(bank: Bank, nodes: np.ndarray, merged: HistogramSums) -> np.ndarray:
    """Return dense histograms for all ``nodes``, deriving the missing ones by subtraction."""
    count_mask = needs_counting(bank, nodes)
    if count_mask.all():
        return _to_dense(merged[0])
    sums, (larger, smaller) = _to_dense(merged[0]).take(
        np.cumsum(count_mask) - 1, axis=-1
    ), _sibling_indices(nodes)
    difference = _to_dense(merged[1]).take(
        nodes["parent"][larger], axis=-1
    ) - sums.take(smaller, axis=-1)
    # Zero out empty cells so they carry no rounding error.
    sums[..., larger] = difference * (difference[0] > 0)
    return sums


def _sibling_indices(nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the larger and the smaller node in each pair of active siblings."""
    first = np.flatnonzero(nodes["parent"][1:] == nodes["parent"][:-1])
    second_is_larger = nodes["rows"][first + 1] >= nodes["rows"][first]
    return first + second_is_larger, first + ~second_is_larger


def _compress_histogram(sums: np.ndarray) -> tuple:
    def downcast(values):
        as_uint16 = values.clip(0, np.iinfo(np.uint16).max).astype(np.uint16)
        return as_uint16 if np.array_equal(as_uint16, values) else values

    nonempty = (sums[0] > 0).ravel()
    return (
        sums.shape,
        np.packbits(nonempty),
        list(map(downcast, sums.reshape(len(sums), -1).compress(nonempty, axis=1))),
    )


def _to_dense(sums: tuple | np.ndarray) -> np.ndarray:
    if isinstance(sums, np.ndarray):
        return sums
    shape, bitmask, statistics = sums
    dense = np.zeros(shape)
    cell_indices = np.flatnonzero(np.unpackbits(bitmask).view(bool))
    for dense_row, values in zip(dense.reshape(len(dense), -1), statistics):
        dense_row[cell_indices] = values
    return dense

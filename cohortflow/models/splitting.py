"""Task-local operations for regression trees: building histograms, finding best splits and growing small subtrees.

A ``Bank`` is a few trees of the same shape that are processed as one array. Its ``rule`` (see ``weighting``)
defines how rows are weighted. Only existing nodes are stored or searched. A node is identified by a hash of its path
from the root, which also seeds its feature sampling, so a subtree is identical wherever and whenever it is grown.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from cohortflow.functions.hashing import mix64

LEAF = 255
UNLIMITED = np.iinfo(np.int16).max

# Batch sizes within a task: nodes per split search, and approximate cells per histogram update.
NODES_PER_BATCH = 256
CELLS_PER_BATCH = 1 << 16

_TREE_STRIDE = np.uint64(0x9E3779B97F4A7C16)

# ``parent`` indexes the nodes that were split together, and ``subtree`` references the subtree table.
NODE_DTYPE = np.dtype(
    [
        ("path", "u8"),
        ("rows", "i8"),
        ("value", "f8"),
        ("subtree", "i8"),
        ("parent", "i4"),
        ("gain", "f4"),
    ]
    + [("tree", "i2"), ("level", "i2"), ("feature", "i2"), ("cut", "u2")]
)


class Bank(NamedTuple):
    """Trees that differ only in ``seed``, ``min_leaf``, ``min_split`` and ``rate``, which have one entry per tree.

    If ``classes`` is nonzero, the label is a class index and each class is a separate target.
    """

    rule: type
    columns: np.ndarray
    label: int
    depth: int
    per_split: int
    stages: int
    bins: int
    classes: int
    seed: np.ndarray
    min_leaf: np.ndarray
    min_split: np.ndarray
    rate: np.ndarray

    @property
    def cells(self) -> int:
        """Approximate number of cells in one node's histogram."""
        return (2 + max(self.classes, 1)) * self.per_split * self.bins


class Trees(NamedTuple):
    """Trees stored as seven per-node arrays, followed by each tree's ``root`` and ensemble weight (``say``).

    Rows with a bin above ``cut`` go to ``left`` + 1. A leaf is its own left child, and no bin exceeds its threshold.
    ``gain`` is a split's reduction in squared error. A leaf with a ``subtree`` ID continues in the subtree table.
    """

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    subtree: np.ndarray
    rows: np.ndarray
    root: np.ndarray
    say: np.ndarray

    @classmethod
    def of_nodes(cls, nodes: np.ndarray) -> tuple["Trees", np.ndarray]:
        """Build trees from unordered nodes. Also return each stored node's original index in ``nodes``."""
        # Trees with the same seed have the same path hashes, so offset each tree's hashes by a large even number.
        offset = nodes["tree"].astype(np.uint64) * _TREE_STRIDE
        order = np.argsort(nodes["path"] + offset)
        nodes, offset = nodes.take(order), offset[order]
        children = np.searchsorted(
            nodes["path"] + offset, _left_path(nodes["path"]) + offset
        )
        left = np.where(nodes["cut"] == LEAF, np.arange(len(nodes)), children).astype(
            np.int32
        )
        is_root = np.ones(len(nodes), bool)
        children = children[nodes["cut"] != LEAF]
        is_root[children] = is_root[children + 1] = False
        roots = np.flatnonzero(is_root)[
            np.lexsort((nodes["subtree"][is_root], nodes["tree"][is_root]))
        ]
        feature, *other_fields = (
            nodes[name].copy() for name in ("feature", "value", "gain", "subtree")
        )
        row_counts = np.minimum(nodes["rows"], np.iinfo(np.int32).max).astype(np.int32)
        return (
            cls(
                feature,
                nodes["cut"].astype(np.uint8),
                left,
                *other_fields,
                row_counts,
                roots,
                np.ones(len(roots)),
            ),
            order,
        )

    @classmethod
    def join(cls, groups: Sequence["Trees"]) -> "Trees":
        """Concatenate the trees of all groups, preserving order."""
        if len(groups) == 1:
            return groups[0]
        offsets = np.cumsum([0, *(len(group.left) for group in groups)]).tolist()
        reindexed = (
            group._replace(left=group.left + offset, root=group.root + offset)
            for group, offset in zip(groups, offsets)
        )
        return cls(*map(np.concatenate, zip(*reindexed)))

    def only(self, trees: np.ndarray | slice) -> "Trees":
        """Select a subset of the trees without copying the node arrays."""
        return self._replace(root=self.root[trees], say=self.say[trees])

    def levels(self) -> Iterator[np.ndarray]:
        """Yield the node indices of each level, starting at the roots."""
        nodes = self.root
        while len(nodes):
            yield nodes
            nodes = (
                self.left[nodes[self.cut[nodes] != LEAF], None] + np.arange(2)
            ).ravel()

    def compact(self) -> "Trees":
        """Return the same trees with unreachable nodes removed."""
        reachable = np.sort(np.concatenate(list(self.levels())))
        left = np.searchsorted(reachable, self.left[reachable])
        root = np.searchsorted(reachable, self.root)
        return Trees(
            *(field[reachable] for field in self[:-2]), root, self.say
        )._replace(left=left)

    def descend(
        self, bins: np.ndarray, start_nodes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the leaf each row reaches in each tree, or from its start node. ``bins`` is (features, rows)."""
        row_idx = np.arange(bins.shape[1])
        node_idx = (
            np.repeat(self.root[:, None], len(row_idx), axis=1)
            if start_nodes is None
            else start_nodes
        )
        while ((threshold := self.cut.take(node_idx)) != LEAF).any():
            goes_right = (
                bins.take(self.feature.take(node_idx) * np.intp(len(row_idx)) + row_idx)
                > threshold
            )
            node_idx = np.add(self.left.take(node_idx), goes_right, dtype=np.intp)
        return node_idx


class Seating(NamedTuple):
    """Rows assigned to open nodes, as ``row``, ``node`` and ``statistics`` per entry. ``bins`` is (features, rows)."""

    bins: np.ndarray
    row: np.ndarray
    node: np.ndarray
    statistics: np.ndarray


def concat_nodes(*node_arrays: np.ndarray) -> np.ndarray:
    """Concatenate node arrays as raw bytes, so NumPy does not have to match their fields."""
    return np.concatenate([nodes.view(np.uint8) for nodes in node_arrays]).view(
        NODE_DTYPE
    )


def init_roots(group: Bank, stage: int, num_rows: int) -> np.ndarray:
    """Create an unsplit root node for each tree in a stage."""
    nodes = np.zeros(len(group.seed), NODE_DTYPE)
    nodes["path"], nodes["tree"] = mix64(group.seed, stage), np.arange(len(nodes))
    nodes["rows"], nodes["cut"], nodes["parent"] = num_rows, LEAF, nodes["tree"]
    return nodes


def assign_rows_to_nodes(
    group: Bank,
    baseline: float,
    bins: np.ndarray,
    label: np.ndarray,
    state: np.ndarray,
    node_idx: np.ndarray,
) -> Seating:
    """Build an assignment from (trees, rows) open node indices, excluding rows marked -1 or with zero weight."""
    statistics = np.stack(group.rule.statistics(state, label, baseline)).reshape(
        -1, state.size
    )
    node_idx = np.broadcast_to(node_idx, state.shape).ravel()
    entries = np.flatnonzero(
        (node_idx >= 0) & (statistics[0] > 0) if group.rule.weighted else node_idx >= 0
    )
    return Seating(
        bins, entries % len(label), node_idx[entries], statistics[:, entries]
    )


def candidates(group: Bank, nodes: np.ndarray) -> np.ndarray:
    """Return each node's candidate split features, with shape (slots, nodes)."""
    if group.per_split == len(group.columns):
        return np.repeat(group.columns[:, None], len(nodes), axis=1)
    sort_keys = mix64(nodes["path"][:, None], np.arange(len(group.columns)))
    return group.columns[
        np.sort(sort_keys.argsort(axis=1)[:, : group.per_split], axis=1).T
    ]


def build_histogram(
    group: Bank, features: np.ndarray, assignment: Seating
) -> np.ndarray:
    """Aggregate row counts, statistics and class weights by feature slot, bin and node."""
    bins, row_idx, node_idx, statistics = assignment
    if group.classes:
        statistics, classes = statistics[:1], statistics[1].astype(np.intp)
    num_nodes = features.shape[1]
    step = max(CELLS_PER_BATCH // max(len(row_idx), 1), 1)
    sums = np.empty(
        (1 + len(statistics) + group.classes, group.per_split, group.bins, num_nodes)
    )
    for start in range(0, group.per_split, step):
        batch_features = features[start : start + step]
        flat_idx = (batch_features * bins.shape[1]).take(node_idx, axis=1)
        flat_idx += row_idx
        cells = np.multiply(bins.take(flat_idx), num_nodes, dtype=np.intp)
        cells += node_idx
        cells += np.arange(len(batch_features))[:, None] * (group.bins * num_nodes)
        tiled = np.tile(statistics, len(batch_features))
        for out, values in zip(sums[:, start : start + step], [None, *tiled]):
            out[:] = np.bincount(cells.ravel(), values, out.size).reshape(out.shape)
        if group.classes:
            out = sums[-group.classes :, start : start + step]
            out[:] = np.bincount(
                (cells + classes * out[0].size).ravel(), tiled[0], out.size
            ).reshape(out.shape)
    return sums


def split(
    group: Bank,
    baseline: float,
    nodes: np.ndarray,
    features: np.ndarray,
    sums: np.ndarray,
) -> tuple:
    """Find each node's split that most reduces squared error, if any. Return the updated nodes and their children."""
    left = sums.copy()
    for bin_idx in range(1, group.bins):
        left[:, :, bin_idx] += left[:, :, bin_idx - 1]
    # The weight is at this index, followed by the weighted target. Unweighted rules use the row count as the weight.
    weight_idx = int(group.rule.weighted)
    (left_weight, *targets), totals = (
        left[weight_idx : weight_idx + 1 + max(group.classes, 1)],
        left[:, 0, -1],
    )
    total_weight = left_weight[:, -1:]
    right_weight = left_weight[:, -1:] - left_weight
    is_valid = np.minimum(left_weight, right_weight) >= np.maximum(
        group.min_leaf[nodes["tree"]], 1e-12 * totals[weight_idx] + 1e-100
    )
    numerator = (
        reduce(
            np.add,
            (
                np.square(target * total_weight - target[:, -1:] * left_weight)
                for target in targets
            ),
        )
        * is_valid
    )
    # Round to single precision so gains that differ only by summation order tie. Ties go to the first candidate.
    gains = (
        (numerator / np.maximum(left_weight * right_weight, 1e-300))
        .astype(np.float32)
        .reshape(-1, len(nodes))
    )
    best = gains.argmax(axis=0)
    gain = gains[best, np.arange(len(nodes))]
    has_gain = gain > 1e-24 * np.square(totals[weight_idx + 1])
    parents = np.flatnonzero(has_gain & (totals[0] >= group.min_split[nodes["tree"]]))
    slot, threshold = np.divmod(best[parents], group.bins)

    updated = nodes.copy()
    updated["rows"], updated["value"] = totals[0], group.rule.node_value(
        totals[weight_idx:], baseline
    )
    children = np.repeat(updated[parents], 2)
    left_sums = left[:, slot, threshold, parents]
    child_sums = np.stack(
        [left_sums, left[:, slot, -1, parents] - left_sums], axis=2
    ).reshape(len(sums), -1)
    children["path"] = _left_path(children["path"]) + (
        np.arange(len(children), dtype=np.uint64) & np.uint64(1)
    )
    children["level"] += 1
    children["parent"] = parents.repeat(2)
    children["rows"], children["value"] = child_sums[0], group.rule.node_value(
        child_sums[weight_idx:], baseline
    )
    updated["feature"][parents], updated["cut"][parents] = (
        features[slot, parents],
        threshold,
    )
    updated["gain"][parents] = gain[parents] / totals[weight_idx, parents]
    return updated, children


def is_splittable(group: Bank, nodes: np.ndarray) -> np.ndarray:
    """Return a mask of the nodes that have not reached the maximum depth and have enough rows to split."""
    return (nodes["level"] < group.depth) & (
        nodes["rows"] >= group.min_split[nodes["tree"]]
    )


def grow_subtrees(
    group: Bank, baseline: float, roots: np.ndarray, assignment: Seating
) -> np.ndarray:
    """Grow subtrees from the open nodes ``roots``, given all their rows. Return the roots and all descendants."""
    finished, pending = [], [(roots, assignment)]
    while pending:
        nodes, assignment = pending.pop()
        features = candidates(group, nodes)
        updated, children = split(
            group,
            baseline,
            nodes,
            features,
            build_histogram(group, features, assignment),
        )
        splittable = is_splittable(group, children)
        finished += [updated, children[~splittable]]
        if not splittable.any():
            continue

        (bins, row_idx, node_idx, statistics), frontier = (
            assignment,
            children[splittable],
        )
        child_idx = np.full((len(nodes), 2), -1)
        child_idx[updated["cut"] != LEAF] = np.where(
            splittable, np.cumsum(splittable) - 1, -1
        ).reshape(-1, 2)
        goes_right = bins.take(
            (updated["feature"] * np.intp(bins.shape[1])).take(node_idx) + row_idx
        ) > updated["cut"].take(node_idx)
        node_idx = child_idx.take(2 * node_idx + goes_right)
        for start in range(0, len(frontier), NODES_PER_BATCH):
            entries = np.flatnonzero(
                (node_idx >= start) & (node_idx < start + NODES_PER_BATCH)
            )
            batch_assignment = Seating(
                bins,
                row_idx[entries],
                node_idx[entries] - start,
                statistics.take(entries, axis=1),
            )
            pending.append(
                (frontier[start : start + NODES_PER_BATCH], batch_assignment)
            )
    return np.concatenate(finished)


def _left_path(paths: np.ndarray) -> np.ndarray:
    """Return the left child's path hash. It is even, so the right child's is the next integer and sorts next to it."""
    return mix64(paths) << np.uint64(1)

"""Spatial partitioning and distance bounds for the nearest-neighbour search.

Points may have missing coordinates (NaN). Distance is the mean squared difference over the coordinates both have.
A query has one slot per set of neighbours it needs: either a single slot, or one for each missing coordinate.
``radii`` holds the current search radius of each slot, and is negative for inactive slots.
"""

import itertools
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from cohortflow.operators.matrices import group_indices_by_label

# Distances are compared at 9 decimals, so values within this tolerance may be ties.
TIE_TOLERANCE = 2e-9

# Maximum number of array elements per batch when comparing points with other points or with regions.
WORKING_CELLS = 1_000_000
# Number of pairs per prefilter batch, sized to fit in the CPU cache.
PREFILTER_CELLS = 100_000

# Sums of squares of values up to this magnitude cannot overflow in single precision.
SINGLE_PRECISION_RANGE = 1e15

# Either a region ID or a node: (direction, threshold, <= subtree, > subtree, NaN subtree). A direction is a coordinate
# index or a mask of observed coordinates. A mask projects the points that match it exactly onto their coordinate sum.
SplitTree = int | tuple

# Parallel arrays of point indices, slots, donor indices and distances.
Hits = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


class SearchSpec(NamedTuple):
    """Search settings: the ``count`` nearest donors by ``scale`` times the distance, overall or per missing column."""

    count: int
    per_column: bool
    scale: float
    slack: float


def split_space(sample: np.ndarray, region_size: float) -> SplitTree:
    """Recursively bisect a sample along its widest direction until each region has at most ``region_size`` points.

    Positively correlated coordinates, such as questionnaire items, vary most along their sum. Splitting on the sum
    also isolates the most frequent missingness pattern, which lets its bounding boxes use every coordinate.
    """
    region_ids = itertools.count()

    def split(points):
        if len(points) <= region_size:
            return next(region_ids)
        pattern = _most_frequent_pattern(~np.isnan(points))
        projections = np.column_stack([points, _project_points(pattern, points)])
        observed_counts = (~np.isnan(projections)).sum(axis=0)
        ranks = (
            np.array([[0], [0.1], [0.5], [0.9], [1]])
            * np.maximum(observed_counts - 1, 0)
        ).astype(int)
        minimum, p10, median, p90, maximum = np.take_along_axis(
            np.sort(projections, axis=0), ranks, axis=0
        )
        # The full range is only a tiebreaker, for when the interdecile range is the same in every direction.
        widths = np.nan_to_num(p90 - p10 + 1e-9 * (maximum - minimum)) * observed_counts
        axis = int(widths.argmax()) if widths.any() else points.shape[1]
        if not widths.any() and observed_counts[axis] == len(points):
            return next(region_ids)
        threshold = (
            median[axis]
            if median[axis] < maximum[axis]
            else np.nextafter(median[axis], -np.inf)
        )
        children = (
            split(points[mask])
            for mask in _split_masks(projections[:, axis], threshold)
        )
        return axis if axis < points.shape[1] else pattern, threshold, *children

    return split(sample)


def locate(splits: SplitTree, points: np.ndarray) -> np.ndarray:
    """Return the region ID of each point."""
    regions = np.empty(len(points), dtype=np.int32)
    stack = [(splits, np.arange(len(points)))]
    while stack:
        node, indices = stack.pop()
        if isinstance(node, int):
            regions[indices] = node
        elif len(indices):
            direction, threshold, *children = node
            masks = _split_masks(_project_points(direction, points[indices]), threshold)
            stack += [(child, indices[mask]) for child, mask in zip(children, masks)]
    return regions


def _most_frequent_pattern(patterns: np.ndarray) -> np.ndarray:
    """Return the most frequent row, breaking ties by first occurrence."""
    if (patterns == patterns[0]).all():
        return patterns[0].copy()
    rows = np.ascontiguousarray(patterns).view(f"V{patterns.shape[1]}").ravel().tolist()
    return np.frombuffer(Counter(rows).most_common(1)[0][0], bool)


def _project_points(direction: int | np.ndarray, points: np.ndarray) -> np.ndarray:
    if isinstance(direction, int):
        return points[:, direction]
    has_pattern = (np.isnan(points) != direction).all(axis=1)
    return np.where(
        has_pattern, np.nansum(points, axis=1) / max(direction.sum(), 1) ** 0.5, np.nan
    )


def _split_masks(values: np.ndarray, threshold: float) -> tuple[np.ndarray, ...]:
    return values <= threshold, values > threshold, np.isnan(values)


class Boxes(NamedTuple):
    """Bounding boxes: each region's size, range of coordinate sums, and per-coordinate count, min, max and mean."""

    size: np.ndarray
    least_sum: np.ndarray
    most_sum: np.ndarray
    known: np.ndarray
    low: np.ndarray
    high: np.ndarray
    centre: np.ndarray

    @classmethod
    def around(cls, groups: Sequence[np.ndarray]) -> "Boxes":
        """Compute the bounding box of each group of points. Groups must be non-empty."""

        def compute_box(points):
            sums = np.nansum(points, axis=1)
            observed_counts = (~np.isnan(points)).sum(axis=0)
            centre = np.nansum(points, axis=0) / np.where(
                observed_counts > 0, observed_counts, np.nan
            )
            return (
                len(points),
                sums.min(),
                sums.max(),
                observed_counts,
                np.fmin.reduce(points),
                np.fmax.reduce(points),
                centre,
            )

        return cls(*map(np.array, zip(*map(compute_box, groups))))

    def least_distances(self, points: np.ndarray) -> np.ndarray:
        """Return a (points, regions) matrix of lower bounds on the distance to any donor, using the tighter of two.

        The first sums the gaps to the box over the coordinates observed in all donors. A partially observed coordinate
        can lower that mean, but still contributes its own gap. The second uses the gap between the sums of the fully
        observed coordinates.
        """
        batch_size = max(WORKING_CELLS // self.known.size, 1)
        return np.vstack(
            [
                self._least(points[start : start + batch_size])
                for start in range(0, len(points), batch_size)
            ]
        )

    def promising(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        lower_bounds: np.ndarray,
        spec: SearchSpec,
    ) -> np.ndarray:
        """For each (point, slot), return a nearby region with enough donors to search first, or -1 if inactive."""
        observed = ~np.isnan(points)
        centres = np.nan_to_num(self.centre)
        values = np.nan_to_num(points)
        region_observed = (self.known > 0).astype(float).T
        squared_distances = (
            np.square(values) @ region_observed
            - 2 * values @ centres.T
            + observed @ np.square(centres).T
        )
        scores = (
            lower_bounds
            + _mean_or_inf(squared_distances, observed @ region_observed) / 8
        )
        initial_regions = np.full(radii.shape, -1)
        for slot, query_idx, donor_counts in self._demands(radii, spec):
            eligible = np.flatnonzero(
                donor_counts >= min(spec.count, donor_counts.max())
            )
            initial_regions[query_idx, slot] = eligible[
                scores[np.ix_(query_idx, eligible)].argmin(axis=1)
            ]
        return initial_regions

    def within(
        self, radii: np.ndarray, lower_bounds: np.ndarray, spec: SearchSpec
    ) -> np.ndarray:
        """Return a (points, regions) mask of where a donor may lie within a slot's radius, reduced by the slack."""
        reachable = np.zeros(lower_bounds.shape, dtype=bool)
        for slot, query_idx, donor_counts in self._demands(radii, spec):
            radius = radii[query_idx, slot, None]
            in_range = (
                lower_bounds[query_idx] * (1 + spec.slack) ** 2 < radius
                if spec.slack
                else lower_bounds[query_idx] <= _pad_radius(radius)
            )
            reachable[query_idx] |= in_range & (donor_counts > 0)
        return reachable

    def _demands(
        self, radii: np.ndarray, spec: SearchSpec
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (slot, query indices, donor count per region) for each active slot that has donors."""
        donor_counts = self.known if spec.per_column else self.size[:, None]
        for slot in np.flatnonzero((radii >= 0).any(axis=0) & donor_counts.any(axis=0)):
            yield slot, np.flatnonzero(radii[:, slot] >= 0), donor_counts[:, slot]

    def _least(self, points: np.ndarray) -> np.ndarray:
        observed = (~np.isnan(points)).astype(float)
        fully_observed = (self.known == self.size[:, None]).astype(float)
        max_shared = observed @ (self.known > 0).T
        gaps = np.square(
            np.fmax(np.fmax(self.low - points[:, None], points[:, None] - self.high), 0)
        )
        total = np.einsum("prc,rc->pr", gaps, fully_observed)
        # The mean is at least ``floor``, so a missing coordinate can be treated as having that gap.
        partially_observed = (self.known > 0) - fully_observed
        floor = _mean_or_inf(total, max_shared)
        box_bound = total + np.einsum(
            "prc,rc->pr",
            np.minimum(gaps, floor[..., None], out=gaps),
            partially_observed,
        )

        low = np.nan_to_num(self.low)
        high = np.nan_to_num(self.high)
        low = np.where(fully_observed, low, np.minimum(low, 0))
        high = np.where(fully_observed, high, np.maximum(high, 0))
        point_sums = np.nan_to_num(points) @ fully_observed.T
        gap_below = (
            self.least_sum
            - high.sum(axis=1)
            + observed @ (high * fully_observed).T
            - point_sums
        )
        gap_above = (
            point_sums
            - self.most_sum
            + low.sum(axis=1)
            - observed @ (low * fully_observed).T
        )
        tolerance = 1e-12 * (np.abs(low) + np.abs(high)).sum(axis=1)
        sum_bound = np.square(
            np.maximum(np.maximum(gap_below, gap_above) - tolerance, 0)
        ) / np.maximum(observed @ fully_observed.T, 1)
        return _mean_or_inf(np.maximum(box_bound, sum_bound), max_shared)


def build_leaves(donors: np.ndarray, leaf_rows: int) -> tuple[list[np.ndarray], Boxes]:
    """Partition donors into leaves and return the leaves' donor indices and bounding boxes."""
    leaves = [
        indices
        for _, indices in group_indices_by_label(
            locate(split_space(donors, leaf_rows), donors)
        )
    ]
    return leaves, Boxes.around([donors[indices] for indices in leaves])


def search(
    points: np.ndarray,
    radii: np.ndarray,
    donors: np.ndarray,
    spec: SearchSpec,
    leaves: list[np.ndarray],
    boxes: Boxes,
) -> tuple[Hits, int]:
    """Search the last index level inside a task. Return the nearest hits within the radii and the comparison count."""
    lower_bounds = boxes.least_distances(points)
    hit_batches = [(*np.empty((3, 0), int), np.empty(0))]
    visited, radii = np.zeros(lower_bounds.shape, dtype=bool), radii.copy()
    prefilter = _DistancePrefilter(points, donors, radii, spec)

    def merge_hits():
        hits = tuple(map(np.concatenate, zip(*hit_batches)))
        nearest = select_nearest_hits(hits, radii, spec)
        hit_batches[:] = [tuple(column[nearest] for column in hits)]
        prefilter.narrow(radii)

    def scan_leaves(scan_mask):
        num_pending = 0
        for donor_idx, query_idx in zip(leaves, map(np.flatnonzero, scan_mask.T)):
            for rows, slots, columns, exact in (
                prefilter.hits(query_idx, donors[donor_idx]) if len(query_idx) else ()
            ):
                hit_batches.append((rows, slots, donor_idx[columns], exact))
                num_pending += len(rows)
            if num_pending > max(len(hit_batches[0][0]), len(points)):
                merge_hits()
                num_pending = 0
        merge_hits()

    initial_mask = np.zeros((len(points), len(leaves) + 1), dtype=bool)
    np.put_along_axis(
        initial_mask, boxes.promising(points, radii, lower_bounds, spec), True, axis=1
    )
    # Scan one likely leaf, then the leaves well inside the resulting radius, then all others within the final radius.
    for candidates, slack in (
        (initial_mask[:, :-1], spec.slack),
        (True, 2 * spec.slack + 1),
        (True, spec.slack),
    ):
        scan_mask = (
            candidates
            & boxes.within(radii, lower_bounds, spec._replace(slack=slack))
            & ~visited
        )
        scan_leaves(scan_mask)
        visited |= scan_mask
    return hit_batches[0], int(visited.sum(axis=0) @ boxes.size)


def select_nearest_hits(hits: Hits, radii: np.ndarray, spec: SearchSpec) -> np.ndarray:
    """Return the indices of the nearest hits per point and slot. Shrinks ``radii`` in place for slots that are full."""
    rows, slots, columns, distances = hits
    # Single-key sorts are several times faster than one sort by three keys.
    distance_ranks = np.unique(np.rint(distances * 1e9), return_inverse=True)[1]
    position = np.arange(len(rows))
    nearest_first = np.argsort(distance_ranks * (columns.max(initial=0) + 1) + columns)
    group_ids = (rows * radii.shape[1] + slots)[nearest_first]
    order = nearest_first[np.sort(group_ids * len(rows) + position) % max(len(rows), 1)]
    sizes = np.bincount(group_ids)
    ranks = position - (sizes.cumsum() - sizes).repeat(sizes)
    kth_idx = order[ranks == spec.count - 1]
    radii[rows[kth_idx], slots[kth_idx]] = np.minimum(
        radii[rows[kth_idx], slots[kth_idx]], distances[kth_idx] / spec.scale
    )
    return order[ranks < spec.count]


class _DistancePrefilter:
    """Prunes candidate pairs for all slots of a point at once, using matrix products that never overestimate distance.

    A donor is only a candidate within the largest radius among the slots it is eligible for. The 8-norm of those
    radii is a close upper bound on that maximum, and can also be computed as a matrix product.
    """

    def __init__(
        self,
        points: np.ndarray,
        donors: np.ndarray,
        radii: np.ndarray,
        spec: SearchSpec,
    ):
        self._points, self._aim = points, spec
        self._centre = np.nansum(donors, axis=0) / np.maximum(
            (~np.isnan(donors)).sum(axis=0), 1
        )
        needs_float64 = any(
            (np.abs(matrix) > SINGLE_PRECISION_RANGE).any()
            for matrix in (points, donors)
        )
        self._kind = np.float64 if needs_float64 else np.float32
        # Scaling the squares by this factor covers all rounding error in a product of three terms per coordinate.
        self._shrink = 1 - 8 * (points.shape[1] + 4) * float(np.finfo(self._kind).eps)
        observed, centred, self._squares = self._terms(points)
        self._known = observed
        self._linear = np.hstack([observed, centred])
        self.narrow(radii)

    def narrow(self, radii: np.ndarray) -> None:
        """Update the search radii used for pruning."""
        self._radii, self._unbounded = radii, radii > SINGLE_PRECISION_RANGE**2
        self._limits = np.where(radii >= 0, _pad_radius(radii), -1.0)
        bounded = np.where(self._unbounded, 0, np.maximum(self._limits, 0))
        max_radius = np.maximum(bounded.max(axis=1, keepdims=True), TIE_TOLERANCE)
        ratios = np.where(bounded > 0, np.maximum(bounded / max_radius, 1e-4), 0)
        self._largest = max_radius.astype(self._kind)
        self._powers = np.square(np.square(np.square(ratios))).astype(self._kind)

    def hits(self, query_idx: np.ndarray, donors: np.ndarray) -> Iterator[Hits]:
        """Yield the queries' hits in one leaf, with exact distances, including the nearest within each radius."""
        observed, centred, squares = self._terms(donors)
        linear = np.vstack([squares.T, -2 * centred.T])
        patterns = (
            observed[:1] if (observed == observed[0]).all() else observed
        ).T.copy()
        eligible = (
            observed > 0
            if self._aim.per_column
            else np.ones((len(donors), 1), dtype=bool)
        )
        is_unbounded = (self._unbounded[query_idx] & eligible.any(axis=0)).any(axis=1)
        fallback_batches = [query_idx[is_unbounded]]
        bounded = query_idx[~is_unbounded]
        batch_size = max(PREFILTER_CELLS // len(donors), 1)
        for batch in (
            bounded[start : start + batch_size]
            for start in range(0, len(bounded), batch_size)
        ):
            thresholds = (self._known[batch] * self._largest[batch]) @ patterns
            if self._aim.per_column:
                ratio = self._powers[batch] @ patterns
                thresholds *= np.sqrt(
                    np.sqrt(np.sqrt(ratio, out=ratio), out=ratio), out=ratio
                )
            thresholds -= self._squares[batch] @ patterns
            rows, columns = np.divmod(
                np.flatnonzero(~(self._linear[batch] @ linear >= thresholds)),
                len(donors),
            )
            needs_fallback = np.bincount(rows, minlength=len(batch)) > max(
                4 * self._aim.count, len(donors) // 8
            )
            fallback_batches.append(batch[needs_fallback])
            pair_mask = ~needs_fallback[rows]
            yield self._measured(
                batch[rows[pair_mask]], columns[pair_mask], donors, eligible
            )
        # Where a radius is too wide to prune well, the leaf's own nearest donors give a tighter one.
        if len(batch := np.concatenate(fallback_batches)):
            for slot, rows, columns, exact in find_nearest_pairs(
                self._points[batch], donors, self._radii[batch], self._aim
            ):
                yield batch[rows], np.full(len(rows), slot), columns, exact

    def _measured(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        donors: np.ndarray,
        offers: np.ndarray,
    ) -> Hits:
        query_points = self._points[rows]
        donor_points = donors[columns]
        shared = (~(np.isnan(query_points) | np.isnan(donor_points))).sum(axis=1)
        exact = np.nansum(np.square(query_points - donor_points), axis=1) * (
            self._aim.scale / np.maximum(shared, 1)
        )
        distances = np.where(shared > 0, exact / self._aim.scale, np.inf)
        pairs, slots = np.nonzero(
            (distances[:, None] <= self._limits[rows]) & offers[columns]
        )
        return rows[pairs], slots, columns[pairs], exact[pairs]

    def _terms(self, points: np.ndarray) -> list[np.ndarray]:
        observed = ~np.isnan(points)
        centred = np.where(observed, points - self._centre, 0.0)
        return [
            term.astype(self._kind)
            for term in (observed, centred, np.square(centred) * self._shrink)
        ]


def find_nearest_pairs(
    points: np.ndarray, donors: np.ndarray, radii: np.ndarray, spec: SearchSpec
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (slot, point indices, donor indices, distances) for the ``count`` nearest donors within each radius.

    A matrix product selects candidates, allowing for rounding error, and exact distances are computed only for those.
    Scaled distances are compared at 9 decimals, with ties broken by the lowest donor index.
    """
    (count, per_column, scale, _), donor_observed = spec, ~np.isnan(donors)
    eligible = (
        np.ascontiguousarray(donor_observed.T)
        if per_column
        else np.ones((1, len(donors)), dtype=bool)
    )
    centre = np.nan_to_num(
        np.take_along_axis(
            np.sort(donors, axis=0),
            donor_observed.sum(axis=0, keepdims=True) // 2,
            axis=0,
        )
    )
    centred_donors = np.where(donor_observed, donors - centre, 0.0)
    donor_terms = np.vstack(
        [donor_observed.T, np.square(centred_donors).T, -2 * centred_donors.T]
    )
    batch_size = max(WORKING_CELLS // len(donors), 1)
    for start in range(0, len(points), batch_size):
        batch = points[start : start + batch_size]
        observed = ~np.isnan(batch)
        centred = np.where(observed, batch - centre, 0.0)
        shared = observed.astype(float) @ donor_terms[: donors.shape[1]]
        approx_distances = _mean_or_inf(
            np.hstack([np.square(centred), observed, centred]) @ donor_terms, shared
        )
        error = 1e-13 * np.square(centred).sum(axis=1)
        limits = radii[start : start + batch_size].copy()
        for slot, rows, columns in _shortlists(
            approx_distances, error, limits, eligible, count
        ):
            exact = np.nansum(np.square(batch[rows] - donors[columns]), axis=1) * (
                scale / shared[rows, columns]
            )
            order = np.lexsort((columns, np.rint(exact * 1e9), rows))
            nearest = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < count]
            yield slot, start + rows[nearest], columns[nearest], exact[nearest]


def _shortlists(
    rough: np.ndarray,
    error: np.ndarray,
    limits: np.ndarray,
    offers: np.ndarray,
    count: int,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the candidate (point, donor) pairs for each slot, ordered by point.

    The nearest donors in any subset give an upper bound on the true radius. Tightening ``limits`` this way lets a
    single scan of the approximate distance matrix find the candidates for all slots.
    """
    for slot, eligible in enumerate(offers):
        query_idx = np.flatnonzero(limits[:, slot] >= 0)
        donor_idx = np.flatnonzero(eligible)
        if len(query_idx) and len(donor_idx):
            sample_idx = donor_idx[:: max(len(donor_idx) // (64 * count), 1)]
            rank = min(count, len(donor_idx)) - 1
            upper_bound = np.partition(
                rough[np.ix_(query_idx, sample_idx)], rank, axis=1
            )[:, rank]
            limits[query_idx, slot] = _pad_radius(
                np.minimum(limits[query_idx, slot], upper_bound) + error[query_idx]
            )
        else:
            limits[:, slot] = -np.inf
    points, donors = np.divmod(
        np.flatnonzero(rough <= limits.max(axis=1, keepdims=True)), rough.shape[1]
    )
    donors = donors[np.lexsort((rough[points, donors], points))]
    distances = rough[points, donors]
    for slot in np.flatnonzero(limits.max(axis=0) >= 0):
        candidates = np.flatnonzero(
            offers[slot][donors] & (distances <= limits[:, slot][points])
        )
        if len(candidates):
            rows = points[candidates]
            sizes = np.bincount(rows)
            kth_idx = candidates[sizes.cumsum() - sizes + np.minimum(sizes, count) - 1]
            candidates = candidates[
                distances[candidates]
                <= _pad_radius(distances[kth_idx][rows] + error[rows])
            ]
            yield int(slot), points[candidates], donors[candidates]


def _mean_or_inf(total: np.ndarray, shared: np.ndarray) -> np.ndarray:
    return np.divide(total, shared, out=np.full(total.shape, np.inf), where=shared > 0)


def _pad_radius(radius: np.ndarray) -> np.ndarray:
    """Pad a radius to include near ties, keeping it finite to exclude points with no shared coordinates."""
    return np.minimum(radius * (1 + 1e-11) + TIE_TOLERANCE, np.finfo(float).max)

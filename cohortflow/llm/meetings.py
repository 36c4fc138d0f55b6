"""Pairwise comparison of small candidate groups within a task: first on sketches, then on exact shingle sets.

A task receives rows of ``meeting`` (the candidate group id), ``role``, ``band``, ``node``, ``component``,
``n_shingles`` and ``registers``, sorted by the first two. Pairs are generated in bounded batches and never leave the
task. The output is either filtered rows or enough edges to preserve connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cohortflow.functions.hashing import mix64
from cohortflow.llm.batches import (
    SLICE_BYTES,
    Batches,
    flatten_binary_array,
    concat_ranges,
    slice_by_size,
    sum_segments,
)
from cohortflow.llm.components import reduce_to_spanning_edges
from cohortflow.llm.set_sketch import (
    REGISTER_DTYPE,
    JointLikelihood,
    build_shingle_sets,
)
from cohortflow.operators.matrices import group_indices_by_label

# A PEER row is compared with all later rows in its group; a HOST row is compared with the group's GUEST rows.
PEER, HOST, GUEST = range(3)
# Sentinel for a candidate group that is not tied to a specific LSH band.
ANY_BAND = -1

ASSIGNMENT_COLUMNS = ["meeting", "role", "band", "node", "component"]

# Maximum probability that a pair exactly at the similarity threshold shares no band. The probability that the
# log-likelihood ratio against such a pair reaches EVIDENCE_THRESHOLD is below 1e-7.
FALSE_NEGATIVE_RATE = 1e-6
EVIDENCE_THRESHOLD = 15.0
PAIRS_PER_BATCH = 1 << 14


@dataclass(frozen=True)
class JaccardMatcher:
    """Matches sets of ``shingle_words``-word shingles whose Jaccard similarity is at least ``threshold``."""

    shingle_words: int
    threshold: Fraction
    registers: int

    @property
    def band_size(self) -> int:
        """The largest number of registers per band that keeps the miss probability within ``FALSE_NEGATIVE_RATE``."""
        sizes = range(1, self.registers + 1)
        miss_rates = {
            size: (1 - float(self.threshold) ** size) ** (self.registers // size)
            for size in sizes
        }
        return max(
            (size for size in sizes if miss_rates[size] <= FALSE_NEGATIVE_RATE),
            default=1,
        )

    @property
    def bands(self) -> int:
        return self.registers // self.band_size

    def shortlist(self, batches: Batches) -> Batches:
        """Yield the assignment rows whose sketches indicate a possible match within their group."""
        for assignments in _rebatch_by_group(batches):
            is_candidate = np.zeros(len(assignments), bool)
            for pairs in self._plausible_pairs(assignments):
                is_candidate[pairs] = True
            yield assignments.select(ASSIGNMENT_COLUMNS).filter(is_candidate)

    def verify(self, batches: Batches) -> Batches:
        """Return edges between nodes, verified by exact Jaccard similarity on the shingles of ``text``."""
        return reduce_to_spanning_edges(
            edges
            for batch in _rebatch_by_group(batches)
            for edges in self._true_links(batch)
        )

    def _reaches(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        return (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )

    def _plausible_pairs(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        band, component, sizes = (
            batch[name].to_numpy() for name in ("band", "component", "n_shingles")
        )
        sketches = flatten_binary_array(batch["registers"], REGISTER_DTYPE)[0].reshape(
            len(batch), -1
        )
        banded = sketches[:, : self.bands * self.band_size].reshape(
            len(batch), self.bands, -1
        )
        band_keys = mix64(*banded.transpose(2, 0, 1))
        for pairs in _pairs(batch["meeting"].to_numpy(), batch["role"].to_numpy()):
            passes_size_filter = self._reaches(
                sizes[pairs].min(axis=0), sizes[pairs].max(axis=0)
            )
            left, right = pairs = pairs[
                :, passes_size_filter & (component[pairs[0]] != component[pairs[1]])
            ]
            # A pair that shares several bands is compared only in the first one.
            should_compare = (band[left] == ANY_BAND) | (
                band[left] == (band_keys[left] == band_keys[right]).argmax(axis=1)
            )
            pairs = pairs[:, should_compare]
            likelihood = JointLikelihood(*sketches[pairs], *sizes[pairs])
            yield pairs[
                :, likelihood.evidence_below(float(self.threshold)) < EVIDENCE_THRESHOLD
            ]

    def _true_links(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids, offsets, hashes = build_shingle_sets(batch["text"], self.shingle_words)
        nodes = batch["node"].to_numpy()
        sizes = np.diff(offsets)
        in_current_set = np.zeros(len(hashes), bool)
        labels = nodes.copy()
        for left, right in self._plausible_pairs(batch):
            for row, pair_indices in group_indices_by_label(left):
                candidates = right[pair_indices][
                    labels[right[pair_indices]] != labels[row]
                ]
                shingles = ids[offsets[row] : offsets[row + 1]]
                in_current_set[shingles] = True
                is_shared = in_current_set[
                    ids[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                in_current_set[shingles] = False
                intersection = sum_segments(
                    is_shared, np.r_[0, np.cumsum(sizes[candidates])]
                )
                matches = candidates[
                    self._reaches(
                        intersection, sizes[row] + sizes[candidates] - intersection
                    )
                ]
                labels[matches] = labels[row]
                yield np.stack([nodes[matches], np.full(len(matches), nodes[row])])


def _pairs(group_ids: np.ndarray, role: np.ndarray) -> Iterator[np.ndarray]:
    rows = np.arange(len(role))
    group_index = np.cumsum(np.r_[0, group_ids[1:] != group_ids[:-1]])
    first_guest, end = (
        np.searchsorted(group_index * 3 + role, group_index * 3 + bound)
        for bound in (GUEST, GUEST + 1)
    )
    start = np.choose(role, [rows + 1, first_guest, end])
    for chunk in slice_by_size(counts := end - start, PAIRS_PER_BATCH):
        yield np.stack(
            [
                rows[chunk].repeat(counts[chunk]),
                concat_ranges(start[chunk], counts[chunk]),
            ]
        )


def _rebatch_by_group(batches: Batches) -> Batches:
    """Rebatch rows into batches of a few megabytes without splitting a candidate group."""
    carryover = None
    for batch in batches:
        batch = batch if carryover is None else pa.concat_batches([carryover, batch])
        group_ids = batch["meeting"].to_numpy()
        starts = np.flatnonzero(np.r_[True, group_ids[1:] != group_ids[:-1]])
        for chunk in slice_by_size(
            sum_segments(batch["size"].to_numpy(), starts), SLICE_BYTES
        ):
            yield batch[starts[chunk.start] : starts[chunk.stop]]
        carryover = batch[starts[-1] :]
    if carryover is not None:
        yield carryover

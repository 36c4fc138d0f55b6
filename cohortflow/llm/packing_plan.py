"""Bin-pack piece lengths into sequences. Only a histogram is read, so the cost depends only on the capacity."""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import NamedTuple

import numpy as np

# (maximum pieces per complement, number of candidate complements to compare by availability)
STRATEGIES = [(3, 1), (3, 16), (2, 1), (1, 1)]


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences, each holding ``copies[length]`` pieces of each length."""

    copies: Counter
    repeats: int

    @property
    def size(self) -> int:
        return sum(length * copies for length, copies in self.copies.items())


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together hold exactly ``histogram[length]`` pieces of each length from 1 to ``capacity``.

    In descending order, each length is combined with a complement of up to three pieces that exactly fills the
    remaining capacity, as many times as the counts allow. Pieces with no exact complement are then packed by best
    fit. A greedy choice can consume pieces needed later, so all ``STRATEGIES`` are tried and the plan with the fewest
    sequences is returned.
    """
    plans = (
        _plan_with_strategy(histogram, capacity, *strategy) for strategy in STRATEGIES
    )
    return min(plans, key=lambda patterns: sum(pattern.repeats for pattern in patterns))


def _plan_with_strategy(
    histogram: Mapping[int, int], capacity: int, max_pieces: int, max_candidates: int
) -> list[PackingPattern]:
    inventory = _PieceInventory(histogram, capacity)
    patterns, residuals = [], {}
    for length in sorted(histogram, reverse=True):
        while inventory.counts[length] and (
            copies := inventory.complete(
                length, capacity - length, max_pieces, max_candidates
            )
        ):
            patterns.append(PackingPattern(copies, inventory.take(copies)))
        if inventory.counts[length]:
            residuals[length] = inventory.take(Counter([length]))
    return patterns + _pack_best_fit_decreasing(residuals, capacity)


class _PieceInventory:
    """Counts of unassigned pieces, with a hash index from a total to the singles, pairs and triples that sum to it."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        # (n_pieces, total) -> candidate lengths for the shortest piece. The other pieces are looked up by the remaining
        # total, which keeps triples in quadratic space. Entries are built lazily and pruned as pieces run out.
        self._shortest = {}

    def complete(
        self, length: int, gap: int, max_pieces: int, max_candidates: int
    ) -> Counter | None:
        """Combine ``length`` with the fewest pieces that exactly fill ``gap``, or return None if that is impossible.

        Of the first ``max_candidates`` combinations, the one that can be repeated most often is chosen. Combinations
        with balanced lengths are tried first, which saves short pieces for later gaps.
        """
        for n_pieces in range(max_pieces + 1):
            exact_fits = (
                Counter([length, *complement])
                for complement in self._combinations(n_pieces, gap)
            )
            if candidates := list(
                islice(filter(self._repeats, exact_fits), max_candidates)
            ):
                return max(candidates, key=self._repeats)
        return None

    def take(self, copies: Counter) -> int:
        """Remove a combination as many times as the counts allow and return the number of repeats."""
        repeats = self._repeats(copies)
        for length, needed in copies.items():
            self.counts[length] -= repeats * needed
        return repeats

    def _repeats(self, copies: Counter) -> int:
        return min(
            int(self.counts[length]) // needed for length, needed in copies.items()
        )

    def _combinations(
        self, n_pieces: int, total: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        if n_pieces == 0:
            yield from [()] if total == 0 else []
            return
        lengths = self._shortest.get((n_pieces, total))
        if lengths is None:
            lengths = (
                np.array([total])
                if n_pieces == 1
                else np.arange(total // n_pieces, 0, -1, dtype=np.int32)
            )
        is_available = self.counts[lengths] > 0
        if n_pieces == 2:
            is_available &= self.counts[total - lengths] > 0
        lengths = self._shortest[n_pieces, total] = lengths[is_available]
        for shortest in lengths[lengths >= min_length].tolist():
            for longer in self._combinations(n_pieces - 1, total - shortest, shortest):
                yield *longer, shortest


def _pack_best_fit_decreasing(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, filling all sequences that share a pattern at once."""

    def remaining_capacity(pattern: PackingPattern) -> int:
        return capacity - pattern.size

    patterns = [PackingPattern(Counter(), sum(histogram.values()))]
    for length, n_unassigned in sorted(histogram.items(), reverse=True):
        while n_unassigned:
            best_fit = patterns.pop(
                bisect_left(patterns, length, key=remaining_capacity)
            )
            copies = min(remaining_capacity(best_fit) // length, n_unassigned)
            repeats = min(best_fit.repeats, n_unassigned // copies)
            insort(
                patterns,
                PackingPattern(best_fit.copies + Counter({length: copies}), repeats),
                key=remaining_capacity,
            )
            if repeats < best_fit.repeats:
                insort(
                    patterns,
                    PackingPattern(best_fit.copies, best_fit.repeats - repeats),
                    key=remaining_capacity,
                )
            n_unassigned -= copies * repeats
    return [pattern for pattern in patterns if pattern.copies]

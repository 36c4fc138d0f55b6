"""A suffix array over word ids, with vectorized search for all suffixes of a query."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Marks the end of a text or a word that never matches. Both the indexed text and the query must end with a sentinel.
SENTINEL = -1


class Matches(NamedTuple):
    """Matches of ``length`` words, found at ``starts`` in the query and ``positions[low:high]`` in the indexed text."""

    length: int
    starts: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """The ``positions`` of all words in a text, sorted by their suffixes up to the next sentinel."""

    def __init__(self, words: np.ndarray):
        self._words = words
        self.positions = _sort_suffixes(words)
        self._before = words[self.positions - 1]
        self._changes_before = np.cumsum(np.diff(self._before, prepend=SENTINEL) != 0)

    def search(self, query: np.ndarray, min_lengths: np.ndarray) -> Iterator[Matches]:
        """Yield matches of increasing length, narrowing each query suffix's range by binary search until it is empty.

        Once a suffix reaches its ``min_lengths`` entry, it is pruned if all its matches extend one word to the left:
        the preceding suffix already reports longer versions of them. This keeps the cost of a long match linear.
        """
        starts = np.flatnonzero(query != SENTINEL)
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.positions))
        length = 0
        while len(starts):
            next_words = query[starts + length]
            low = self._first_not_below(next_words, length, low, high)
            high = self._first_not_below(next_words + 1, length, low, high)
            has_match, length = low < high, length + 1
            starts = starts[has_match]
            low = low[has_match]
            high = high[has_match]
            yield Matches(length, starts, low, high)

            same_prev_word = self._changes_before[low] == self._changes_before[high - 1]
            extends_left = (
                same_prev_word
                & (self._before[low] == query[starts - 1])
                & (query[starts - 1] != SENTINEL)
            )
            is_active = (query[starts + length] != SENTINEL) & ~(
                extends_left & (length >= min_lengths[starts])
            )
            starts = starts[is_active]
            low = low[is_active]
            high = high[is_active]

    def _first_not_below(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) // 2
            is_below = self._words[self.positions[mid] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(words: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only ties. Sentinels rank first, by position, which breaks ties."""
    order = np.flatnonzero(words != SENTINEL)
    rank = np.arange(len(words))
    tied = np.arange(len(order))
    keys = words[order]
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1, append=-1) != 0
        rank[order[tied]] = len(words) + np.maximum.accumulate(
            np.where(is_group_start[:-1], tied, 0)
        )
        tied = tied[~(is_group_start[:-1] & is_group_start[1:])]
        keys = rank[order[tied]] * (2 * len(words)) + rank[order[tied] + prefix_length]
        prefix_length *= 2
    return order

"""A bidirectional FM-index over word ids (Lam et al., 2009) with batched phrase extension.

The index stores the Burrows-Wheeler transforms (BWTs) of a text and its reverse. A phrase maps to one row interval in
each BWT, whose size is the phrase's frequency. The first interval contains the preceding words and the second the
following words. Each distinct symbol yields both intervals of an extended phrase. The original text is not needed.
"""

from typing import NamedTuple

import numpy as np

from cohortflow.llm.batches import sizes_to_offsets
from cohortflow.llm.suffix_array import SENTINEL, SuffixArray

# Phrases never span a separator. Word ids start at 1.
SEPARATOR_SYMBOL = 0
LEFT, RIGHT = 0, 1


class Phrases(NamedTuple):
    """Distinct equal-length phrases, one per column: ``words``, ``low`` (both interval starts) and ``count``."""

    words: np.ndarray
    low: np.ndarray
    count: np.ndarray

    def where(self, mask: np.ndarray) -> "Phrases":
        return Phrases(*(field.compress(mask, axis=-1) for field in self))


def burrows_wheeler(text: np.ndarray) -> np.ndarray:
    """Compute the BWTs of a separator-terminated text and its reverse."""

    def compute_bwt(symbols):
        word_positions = SuffixArray(
            np.where(symbols == SEPARATOR_SYMBOL, SENTINEL, symbols)
        ).positions
        return symbols[
            np.r_[np.flatnonzero(symbols == SEPARATOR_SYMBOL), word_positions] - 1
        ]

    return np.stack([compute_bwt(text), compute_bwt(np.roll(text[::-1], -1))])


class FmIndex:
    """A bidirectional FM-index built from the forward and reverse BWTs."""

    def __init__(self, transforms: np.ndarray):
        self._transforms, self._sources = transforms, {}
        self._counts = np.bincount(transforms[LEFT])
        self._starts = sizes_to_offsets(self._counts)

    def words(self) -> Phrases:
        """Return all unigrams, ordered by word id."""
        symbols = np.arange(1, len(self._counts), dtype=np.int32)
        return Phrases(
            symbols[None], np.tile(self._starts[symbols], (2, 1)), self._counts[symbols]
        )

    def extend(self, phrases: Phrases, side: int, unigrams: Phrases) -> Phrases:
        """Find all phrases in the text that extend ``phrases`` by one of ``unigrams`` on the ``LEFT`` or ``RIGHT``."""
        deltas = np.zeros(self._starts[-1] + 1, np.int32)
        phrase_ids = np.arange(1, len(phrases.count) + 1, dtype=np.int32)
        deltas[phrases.low[side]] += phrase_ids
        deltas[phrases.low[side] + phrases.count] -= phrase_ids
        # The last-to-first (LF) mapping maps an interval's rows with the same symbol to one contiguous run.
        mapped_ids = np.cumsum(deltas, dtype=np.int32).take(self._mapped_from(side))
        is_run_start = np.r_[True, mapped_ids[1:] != mapped_ids[:-1], True]
        is_run_start[self._starts] = True
        bounds = np.flatnonzero(is_run_start)
        symbols = np.arange(len(self._counts), dtype=np.int32).repeat(
            np.diff(np.searchsorted(bounds, self._starts))
        )

        runs = np.flatnonzero(parents := mapped_ids[bounds[:-1]])
        runs = runs[_stable_argsort(parents[runs])]
        parents = parents[runs] - 1
        symbols = symbols[runs]
        counts = np.diff(bounds)[runs]
        # In the opposite BWT, a phrase's extensions partition its interval in symbol order.
        opposite_low = (phrases.low[1 - side] - sizes_to_offsets(phrases.count)[:-1])[
            parents
        ] + sizes_to_offsets(counts)[:-1]

        is_allowed = np.zeros(len(self._counts), bool)
        is_allowed[unigrams.words[0]] = True
        selected = np.flatnonzero(is_allowed[symbols])
        parts = [symbols[None, selected], phrases.words.take(parents[selected], axis=1)]
        low = [bounds[runs[selected]], opposite_low[selected]]
        if side == RIGHT:
            parts, low = parts[::-1], low[::-1]
        return Phrases(np.concatenate(parts), np.stack(low), counts[selected])

    def overlaps(self, phrases: Phrases, unigrams: Phrases) -> Phrases:
        """Return the intersection of the left and right extensions of ``phrases``."""
        is_right_extension = np.zeros(self._starts[-1], bool)
        is_right_extension[self.extend(phrases, RIGHT, unigrams).low[LEFT]] = True
        left_extensions = self.extend(phrases, LEFT, unigrams)
        return left_extensions.where(is_right_extension[left_extensions.low[LEFT]])

    def _mapped_from(self, side: int) -> np.ndarray:
        """Return the cached inverse LF mapping, which answers all rank queries at once."""
        if side not in self._sources:
            self._sources[side] = _stable_argsort(self._transforms[side])
        return self._sources[side]


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Compute a stable ``argsort`` using ``np.sort``, which is vectorised and several times faster."""
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF

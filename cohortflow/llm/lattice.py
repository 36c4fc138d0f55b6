"""Subword segmentation lattices, with forward-backward and Viterbi algorithms vectorised across words."""

from collections.abc import Iterator, Sequence
from itertools import chain
from math import exp, inf, log1p

import ahocorasick
import numpy as np

from cohortflow.llm.batches import sizes_to_offsets, offsets_to_segment_ids

# One vectorised step costs about as much as this many scalar updates.
NARROW_STEP = 24


class PieceMatcher:
    """An Aho-Corasick automaton over vocabulary pieces. The id ``len(pieces)`` represents an unknown character."""

    def __init__(self, pieces: Sequence[str]):
        self.unknown = len(pieces)
        self.lengths = np.array([*map(len, pieces), 1])
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(pieces):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()

    def matches(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and piece id of every match."""
        ends, piece_ids = (
            np.fromiter(chain.from_iterable(self._automaton.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        is_unknown = np.ones(len(text), bool)
        is_unknown[ends[self.lengths[piece_ids] == 1]] = False
        unknown_pos = np.flatnonzero(is_unknown)
        return np.concatenate([ends, unknown_pos]), np.concatenate(
            [piece_ids, np.full(len(unknown_pos), self.unknown)]
        )


class Lattice:
    """A segmentation lattice with a node at each character boundary and an edge for each piece matched within a word.

    Edges are grouped into steps, ordered by end position within the word and then by descending length. Each step has
    at most one edge per word and depends only on earlier steps, so it can be vectorised. In the tail, where only a few
    long words remain, a scalar loop processes the edges in the same order and gives the same results.
    """

    def __init__(self, matcher: PieceMatcher, words: Sequence[str]):
        offsets = sizes_to_offsets([len(word) for word in words])
        ends, piece_ids = matcher.matches("".join(words))
        word_indices = offsets_to_segment_ids(offsets)[ends]
        lengths = matcher.lengths[piece_ids]
        depths = ends - offsets[word_indices] + 1
        step_keys = depths * (matcher.lengths.max() + 1) - lengths
        valid_edges = np.flatnonzero(lengths <= depths)
        edges = valid_edges[np.argsort(step_keys[valid_edges], kind="stable")]

        self.word = word_indices[edges]
        self.piece = piece_ids[edges]
        self.last_character = ends[edges]
        self._target = self.last_character + self.word + 1
        self._source = self._target - lengths[edges]
        self._is_unknown = self.piece == matcher.unknown
        self._bounds = np.flatnonzero(np.diff(step_keys[edges], prepend=-1, append=-1))
        self._first = offsets[:-1] + np.arange(len(words))
        self._final = offsets[1:] + np.arange(len(words))
        self._nodes = offsets[-1] + len(words)
        self._depth = depths[edges]
        self._longest = np.sort(np.diff(offsets))[::-1]

    def log_marginals(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log marginal probability over all segmentations, for each column of ``log_probs``."""
        return self._forward(log_probs)[self._final]

    def edge_posteriors(self, log_probs: np.ndarray) -> np.ndarray:
        """Compute each edge's posterior probability given its word, using the forward-backward algorithm."""
        forward = self._forward(log_probs)
        backward = np.full(self._nodes, -np.inf)
        backward[self._final], tail = 0, self._tail()
        target, source, piece_ids = (
            array[tail][::-1] for array in (self._target, self._source, self.piece)
        )
        _accumulate_path_log_probs(backward, target, source, log_probs[piece_ids])
        for edges, source, target in self._steps(tail, backwards=True):
            backward[source] = np.logaddexp(
                backward[source], backward[target] + log_probs[self.piece[edges]]
            )
        log_joint = (
            forward[self._source] + log_probs[self.piece] + backward[self._target]
        )
        return np.exp(log_joint - forward[self._final][self.word])

    def best_path_tokens(
        self, scores: np.ndarray, edge_tokens: np.ndarray, fuse_unknown: bool
    ) -> np.ndarray:
        """Count the tokens on each word's Viterbi path. Nodes store only a score and a count, with no backpointers.

        A node is updated only by a strictly higher score, so ties favour the longest final piece. With
        ``fuse_unknown``, an unknown character that follows another adds no tokens.
        """
        best_scores = np.full(self._nodes, -np.inf)
        counts = np.zeros(self._nodes, np.int64)
        after_unknown = np.zeros(self._nodes, bool)
        best_scores[self._first], tail = 0, self._tail()
        for edges, source, target in self._steps(tail):
            score = best_scores[source] + scores[self.piece[edges]]
            improved = np.flatnonzero(score > best_scores[target])
            source = source[improved]
            target = target[improved]
            is_unknown = self._is_unknown[edges][improved]
            best_scores[target] = score[improved]
            counts[target] = counts[source] + np.where(
                is_unknown & after_unknown[source], 0, edge_tokens[edges][improved]
            )
            after_unknown[target] = is_unknown & fuse_unknown

        best_scores, counts_view, after_unknown = map(
            memoryview, (best_scores, counts, after_unknown)
        )
        columns = [
            array[tail]
            for array in (self._source, self._target, self._is_unknown, edge_tokens)
        ]
        for source, target, is_unknown, n_tokens, weight in zip(
            *map(memoryview, [*columns, scores[self.piece[tail]]])
        ):
            if (score := best_scores[source] + weight) > best_scores[target]:
                counts_view[target] = counts_view[source] + (
                    0 if is_unknown and after_unknown[source] else n_tokens
                )
                best_scores[target], after_unknown[target] = (
                    score,
                    is_unknown and fuse_unknown,
                )
        return counts[self._final]

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._nodes, *log_probs.shape[1:]), -np.inf)
        forward[self._first], tail = 0, self._tail(log_probs[0].size)
        for edges, source, target in self._steps(tail):
            forward[target] = np.logaddexp(
                forward[target], forward[source] + log_probs[self.piece[edges]]
            )
        for log_sums, column in zip(
            np.atleast_2d(forward.T), np.atleast_2d(log_probs.T), strict=True
        ):
            _accumulate_path_log_probs(
                log_sums,
                self._source[tail],
                self._target[tail],
                column[self.piece[tail]],
            )
        return forward

    def _tail(self, columns: int = 1) -> slice:
        """Return the slice of edges at depths where too few words remain to benefit from vectorisation."""
        cutoff_depth = self._longest[NARROW_STEP // columns :].max(initial=0)
        return slice(np.searchsorted(self._depth, cutoff_depth, "right"), None)

    def _steps(
        self, tail: slice, backwards: bool = False
    ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        for step in range(np.searchsorted(self._bounds, tail.start))[
            :: -1 if backwards else 1
        ]:
            edges = slice(self._bounds[step], self._bounds[step + 1])
            yield edges, self._source[edges], self._target[edges]


def _accumulate_path_log_probs(
    log_sums: np.ndarray, sources: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> None:
    """For each edge in order, add its source probability times its weight to its target, in place and in log space."""
    log_sums = memoryview(log_sums)
    for source, target, weight in zip(*map(memoryview, (sources, targets, weights))):
        larger = log_sums[source] + weight
        smaller = log_sums[target]
        if larger < smaller:
            larger, smaller = smaller, larger
        log_sums[target] = (
            larger + log1p(exp(smaller - larger)) if smaller > -inf else larger
        )

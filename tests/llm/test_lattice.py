import numpy as np
import pytest

from cohortflow.llm import lattice
from cohortflow.llm.lattice import Lattice, PieceMatcher
from tests.support import assert_close

PIECES = ["a", "b", "aa", "ab", "ba", "aba", "bbab"]


@pytest.mark.parametrize("narrow_step", [3, 24, 10**6])
def test_results_are_independent_of_narrow_step_threshold(narrow_step, monkeypatch):
    rng = np.random.default_rng(0)
    words = [
        "".join(rng.choice([*"aaabbb?"], length))
        for length in [*rng.integers(1, 12, 60), 90, 90, 400]
    ]
    word_lattice = Lattice(PieceMatcher(PIECES), words)
    log_probs = np.log(rng.random((len(PIECES) + 1, 3), np.float32))
    scores = -rng.integers(1, 3, len(log_probs)).astype(float)
    tokens_per_edge = rng.integers(1, 4, len(word_lattice.piece))

    def compute_results(threshold):
        monkeypatch.setattr(lattice, "NARROW_STEP", threshold)
        counts = [
            word_lattice.best_path_tokens(scores, tokens_per_edge, fuse_unknown)
            for fuse_unknown in (False, True)
        ]
        return (
            word_lattice.log_marginals(log_probs),
            word_lattice.edge_posteriors(log_probs[:, 1]),
            counts,
        )

    for actual, expected in zip(compute_results(narrow_step), compute_results(0)):
        assert_close(actual, expected, 1e-11)


def test_counts_all_segmentations_of_very_long_word():
    word_length = 200_000
    golden_ratio = (1 + 5**0.5) / 2
    word_lattice = Lattice(PieceMatcher(PIECES), ["a" * word_length])
    # The number of segmentations into one- and two-character pieces is a Fibonacci number.
    assert_close(
        word_lattice.log_marginals(np.zeros(len(PIECES))),
        [(word_length + 1) * np.log(golden_ratio) - np.log(5) / 2],
        1e-9,
    )
    covered_length = (
        word_lattice.edge_posteriors(np.zeros(len(PIECES)))
        @ np.array([*map(len, PIECES)])[word_lattice.piece]
    )
    assert_close(covered_length, word_length, 1e-5)

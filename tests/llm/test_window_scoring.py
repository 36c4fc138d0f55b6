import numpy as np
import pyarrow as pa

from cohortflow.llm.window_network import WindowNetwork
from tests.support import assert_close


def test_full_table_scoring_of_large_batch_matches_mini_batches(monkeypatch):
    rng = np.random.default_rng(0)
    counts = 1 / np.arange(1, 2000)
    batch_size = 6000
    network = WindowNetwork(prefix=2).for_counts(counts)
    weights = network.initial_weights(counts, 0)
    weights = weights + rng.normal(0, 0.1, len(weights))
    target_ids = rng.choice(len(counts), batch_size, p=counts / counts.sum())
    oov_tokens = pa.array([b"rare ", b"rarer "])
    context_ids = rng.integers(0, network.tokens + 3, (batch_size, 6))
    mini_batches = np.split(np.arange(batch_size), 60)
    expected = [
        network.log_probabilities(
            weights, context_ids[indices], target_ids[indices], spelled=oov_tokens
        )
        for indices in mini_batches
    ]

    monkeypatch.delattr(WindowNetwork, "_evaluate")
    assert_close(
        network.log_probabilities(weights, context_ids, target_ids, spelled=oov_tokens),
        np.concatenate(expected),
    )

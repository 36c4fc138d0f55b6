import tracemalloc

import numpy as np
import pyarrow as pa

from cohortflow.llm.window_network import WindowNetwork
from tests.support import assert_close


def test_large_batch_matches_mini_batches_with_bounded_memory():
    rng = np.random.default_rng(0)
    counts = 1 / np.arange(1, 2000)
    batch_size = 40_000
    network = WindowNetwork(prefix=2).for_counts(counts)
    weights = network.initial_weights(counts, 0)
    weights = weights + rng.normal(0, 0.1, len(weights))
    target_ids = rng.choice(len(counts), batch_size, p=counts / counts.sum())
    oov_tokens = pa.array([b"rare ", b"rarer "])
    context_ids = rng.integers(0, network.tokens + 3, (batch_size, 6))
    full_gradient, accumulated_gradient = np.zeros((2, len(weights)))
    mini_batches = np.split(np.arange(batch_size), 100)
    expected = [
        network.log_probabilities(
            weights,
            context_ids[indices],
            target_ids[indices],
            accumulated_gradient,
            oov_tokens,
        )
        for indices in mini_batches
    ]

    tracemalloc.start()
    actual = network.log_probabilities(
        weights, context_ids, target_ids, full_gradient, oov_tokens
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert_close(actual, np.concatenate(expected))
    assert_close(full_gradient, accumulated_gradient, 1e-6)
    assert peak_bytes < 500 * batch_size

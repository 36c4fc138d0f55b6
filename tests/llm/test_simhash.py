from collections import Counter

import numpy as np
import pytest

from cohortflow.llm import jobs
from cohortflow.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    reduce_to_spanning_edges,
)
from cohortflow.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cohortflow.runtime import create_small_df
from tests.llm.brute_force import simhash, connected_component_labels
from tests.llm.samples import edge_case_docs
from tests.support import to_pandas


@pytest.mark.parametrize(("max_distance", "block_size"), [(4, 8), (1, 1024), (7, 1024)])
def test_signature_blocking_preserves_connected_components(
    spark, max_distance, block_size
):
    rng = np.random.default_rng(max_distance)

    def flip_bits(value, bits):
        return value ^ sum(1 << int(bit) for bit in bits)

    fingerprints = [0, 2**64 - 1, *rng.integers(0, 2**64, 20, np.uint64).tolist()]
    # Add chains with steps of max_distance or max_distance + 1 bits, and a cluster sharing two full segments.
    for _ in range(500):
        bit_positions = rng.choice(64, max_distance + rng.integers(0, 2), replace=False)
        fingerprints.append(
            flip_bits(fingerprints[rng.integers(len(fingerprints))], bit_positions)
        )
    fingerprints += [
        flip_bits(fingerprints[2], rng.choice(20, 8, replace=False)) for _ in range(150)
    ]
    signed_fingerprints = np.unique(np.array(fingerprints, np.uint64).view(np.int64))

    fingerprints_df = create_small_df(
        spark, zip(signed_fingerprints.tolist()), "fingerprint long"
    )
    roots = dict(
        connected_components(
            find_near_duplicate_edges(fingerprints_df, max_distance, block_size)
        ).collect()
    )
    expected = signed_fingerprints[
        connected_component_labels(signed_fingerprints.view(np.uint64), max_distance)
    ]
    assert [
        roots.get(value, value) for value in signed_fingerprints.tolist()
    ] == expected.tolist()


def test_connected_components_of_long_chains(spark):
    chains = np.random.default_rng(0).permutation(90).reshape(2, -1).tolist()
    edges = [
        (max(pair), min(pair)) for chain in chains for pair in zip(chain, chain[1:])
    ]
    actual = connected_components(
        create_small_df(spark, edges * 2, EDGE_SCHEMA)
    ).collect()
    assert sorted(actual) == sorted(
        (node, min(chain)) for chain in chains for node in chain
    )


def test_reduces_complete_graph_to_spanning_star():
    pairs = (
        np.stack([np.arange(300), np.roll(np.arange(300), shift)])
        for shift in range(300)
    )
    [batch] = reduce_to_spanning_edges(pairs, buffered=1000)
    assert batch.to_pydict() == {"high": list(range(1, 300)), "low": [0] * 299}
    disjoint_edges = [np.array([[2 * i], [2 * i + 1]]) for i in range(50)]
    assert (
        sum(
            len(batch) for batch in reduce_to_spanning_edges(disjoint_edges, buffered=8)
        )
        == 50
    )


def test_job_matches_all_pairs_comparison(spark, data_dir, corpus):
    actual = to_pandas(jobs.group_near_duplicates(spark, data_dir)).sort_values(
        "doc_id"
    )
    fingerprints = [simhash(text) for text in corpus.text]
    assert actual.fingerprint.tolist() == [f"{value:016x}" for value in fingerprints]
    assert (
        actual.component_id.tolist()
        == corpus.doc_id[connected_component_labels(fingerprints, 4)].tolist()
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = find_near_duplicate_groups(odd_docs).collect()
    duplicate_to_canonical = {2: 1, 3: 1, 5: 4}
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(
        (
            doc.doc_id,
            simhash(doc.text),
            duplicate_to_canonical.get(doc.doc_id, doc.doc_id),
        )
        for doc in edge_case_docs()
    )
    expected_rows = {
        row for row in odd_docs.collect() if row.doc_id not in duplicate_to_canonical
    }
    assert Counter(drop_near_duplicates(odd_docs).collect()) == Counter(expected_rows)
    assert find_near_duplicate_groups(no_docs).collect() == []

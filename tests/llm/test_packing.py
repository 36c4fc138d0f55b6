import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.llm import jobs, presets
from cohortflow.llm.packing import assemble_sequences, pack_documents
from cohortflow.llm.packing_plan import plan_packing
from cohortflow.llm.vocabularies import resolve_tokenizer_path
from tests.llm.brute_force import count_best_fit_sequences, token_ids
from tests.llm.samples import edge_case_docs
from tests.support import to_pandas


def assert_gapless(pieces, capacity):
    pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        pieces.offset == end_offsets - pieces.length
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 30)))
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned_counts = Counter()
    for pattern in plan_packing(histogram, 40):
        assert pattern.size <= 40 and pattern.repeats > 0
        assigned_counts.update(
            {
                length: copies * pattern.repeats
                for length, copies in pattern.copies.items()
            }
        )
    assert assigned_counts == Counter(histogram)


@pytest.mark.parametrize("lengths", [[44, 28, 28] * 12, [37, 22, 21, 20] * 12])
def test_exact_fit_uses_fewer_sequences_than_best_fit(lengths):
    assert sum(pattern.repeats for pattern in plan_packing(Counter(lengths), 100)) == 12
    assert count_best_fit_sequences(lengths, 100) > 12


def test_plan_size_stays_bounded_for_large_counts():
    counts = np.random.default_rng(0).integers(1, 10**9, 1024) // np.arange(1, 1025)
    patterns = plan_packing(dict(enumerate(counts.tolist(), 1)), 1024)
    assert len(patterns) < 4 * 1024
    assert (
        sum(pattern.repeats for pattern in patterns)
        < 1.01 * counts @ np.arange(1, 1025) / 1024
    )


def test_job_splits_and_packs_every_document(spark, data_dir, corpus):
    actual = to_pandas(jobs.pack_sequences(spark, data_dir)).sort_values(
        ["doc_id", "piece"]
    )
    expected = []
    for doc_id, ids in zip(
        corpus.doc_id, token_ids(corpus.text, presets.PACKING_TOKENIZER, 2)
    ):
        boundaries = [0, *sorted(range(len(ids), 0, -1024))]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            expected.append(
                [
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(np.array(ids[start:end], "<u4")),
                ]
            )
    assert (
        actual[["doc_id", "piece", "start", "length", "ids_crc32"]].to_numpy().tolist()
        == expected
    )
    assert_gapless(actual, 1024)
    assert actual.sequence_id.nunique() <= count_best_fit_sequences(
        actual.length.tolist(), 1024
    )


def test_packs_edge_cases_without_losing_tokens(odd_docs, no_docs):
    tokenizer_path = resolve_tokenizer_path(presets.PACKING_TOKENIZER)
    pieces_df = pack_documents(odd_docs, tokenizer_path, 2, 64)
    actual = to_pandas(pieces_df)
    sequences = to_pandas(assemble_sequences(pieces_df)).set_index("sequence_id").ids
    expected = token_ids(
        [doc.text for doc in edge_case_docs()], presets.PACKING_TOKENIZER, 2
    )
    assert_gapless(actual, 64)
    assert np.array_equal(
        np.sort(np.frombuffer(b"".join(sequences), "<u4")),
        np.sort(np.concatenate(expected)),
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in actual.itertuples()
    )
    assert pack_documents(no_docs, tokenizer_path, 2, 64).collect() == []

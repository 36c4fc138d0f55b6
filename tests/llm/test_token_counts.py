import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import jobs, presets
from cohortflow.llm.token_counts import TokenCounter, count_tokens
from cohortflow.llm.vocabularies import (
    UnigramVocabulary,
    read_scored_pieces,
    resolve_tokenizer_path,
)
from tests.llm.brute_force import unigram_token_counts
from tests.llm.samples import edge_case_docs
from tests.support import to_pandas


@pytest.fixture(scope="module")
def vocabulary():
    return read_scored_pieces(resolve_tokenizer_path(presets.SCORED_PIECES))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_counts_match_tokenizer_for_ties_and_unknown_characters(byte_fallback):
    for seed in range(30):
        rng = np.random.default_rng(seed)
        pieces = sorted(
            {"".join(rng.choice([*"▁abcé"], rng.integers(1, 4))) for _ in range(25)}
        )
        # Keep scores close to the negated piece length so that segmentations often tie.
        scores = [-float(len(piece) + rng.integers(0, 2)) for piece in pieces]
        texts = ["".join(rng.choice([*" ▁aabbcé日😀\n"], i % 20)) for i in range(200)]
        vocabulary = UnigramVocabulary(pieces, scores, byte_fallback)
        assert TokenCounter(*vocabulary)(
            pa.array(texts)
        ).tolist() == unigram_token_counts(texts, vocabulary)


def test_job_counts_match_tokenizer(spark, data_dir, corpus, vocabulary):
    actual = to_pandas(jobs.count_unigram_tokens(spark, data_dir)).sort_values("doc_id")
    assert actual.n_tokens.tolist() == unigram_token_counts(corpus.text, vocabulary)


def test_counts_match_tokenizer_for_very_long_words(corpus, vocabulary):
    texts = [
        "".join("".join(corpus.text).split())[:200_000],
        "a" * 200_000,
        "日本😀" * 30_000,
        "a few short words",
    ]
    assert TokenCounter(*vocabulary)(pa.array(texts)).tolist() == unigram_token_counts(
        texts, vocabulary
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, vocabulary):
    actual = to_pandas(count_tokens(odd_docs, vocabulary))
    assert len(actual) == len(
        edge_case_docs()
    ) and actual.n_tokens.tolist() == unigram_token_counts(actual.text, vocabulary)
    assert [
        row.n_tokens
        for row in count_tokens(
            odd_docs.where("doc_id IN (1, 2)"), vocabulary
        ).collect()
    ] == [0, 0]
    assert count_tokens(no_docs, vocabulary).collect() == []

import zlib
from collections import Counter

import numpy as np
import pytest

from cohortflow.llm import jobs
from cohortflow.llm.language import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.samples import Doc, edge_case_docs, make_documents_df
from tests.support import assert_close, to_pandas

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b" ab",
    b"bab",
    b"b a",
]
TRAINING_TEXTS = {"xx": "abab Ab, bab ab", "yy": "baa aab ba é"}


def segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefix_ids = [
        piece_id for piece_id, piece in enumerate(PIECES) if word.startswith(piece)
    ]
    return [
        [first, *rest]
        for first in prefix_ids
        for rest in segmentations(word[len(PIECES[first]) :])
    ]


def segmentations_per_word(text: str) -> list[list[list[int]]]:
    return [
        segmentations(b" " + word.encode())
        for word in text.lower().replace(",", "").split()
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        Doc(doc_id, text, lang)
        for doc_id, (lang, text) in enumerate(TRAINING_TEXTS.items())
    ]
    return train_language_model(
        make_documents_df(spark, [*docs, Doc(8, "bbb", None), Doc(9, "42", "zz")]),
        PIECES,
        iterations=2,
    )


def test_training_matches_brute_force_expectation_maximisation(model):
    assert model.languages == ["xx", "yy"]
    for lang_index, text in enumerate(TRAINING_TEXTS.values()):
        probs = np.full(len(PIECES), 1 / len(PIECES))
        for _ in range(2):
            expected_counts = np.zeros(len(PIECES))
            for paths in segmentations_per_word(text):
                for path in paths:
                    np.add.at(
                        expected_counts,
                        path,
                        probs[path].prod()
                        / sum(probs[other].prod() for other in paths),
                    )
            probs = 0.99 * expected_counts / expected_counts.sum() + 0.01 / len(PIECES)
        assert_close(model.log_probabilities[:, lang_index], np.log(probs), 1e-5)


def test_scores_sum_over_all_segmentations(spark, model):
    texts = ["ab", "Bab ba", "aab, ab", "b", "z"]
    probs = np.exp(model.log_probabilities.astype(float))
    for row in identify_languages(
        make_documents_df(spark, [Doc(0, text) for text in texts]), model
    ).collect():
        likelihoods = np.prod(
            [
                sum(probs[path].prod(axis=0) for path in paths)
                for paths in segmentations_per_word(row.text)
            ],
            axis=0,
        )
        assert row.lang_pred == model.languages[likelihoods.argmax()]
        assert_close(row.score, likelihoods.max() / likelihoods.sum(), 1e-5)


def test_ties_resolve_to_first_language(spark):
    docs_df = make_documents_df(
        spark, [Doc(1, "ab", "yy"), Doc(2, "ab", "xx"), Doc(3, "ab", "zz")]
    )
    tied_model = train_language_model(docs_df, PIECES, iterations=1)
    assert {
        (row.lang_pred, row.score)
        for row in identify_languages(docs_df, tied_model).collect()
    } == {("xx", 1 / 3)}
    assert filter_by_language(docs_df, tied_model).isEmpty()


def test_predicts_held_out_documents_without_label_leakage(spark, corpus, tmp_path):
    held_out = corpus.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    corpus.assign(lang=corpus.lang.mask(held_out, "leaked")).to_parquet(
        tmp_path / "documents.parquet"
    )
    actual = to_pandas(jobs.predict_languages(spark, str(tmp_path))).sort_values(
        "doc_id", ignore_index=True
    )
    assert actual.held_out.equals(held_out) and actual.score.between(0, 1).all()
    assert (actual.lang_pred == corpus.lang)[
        held_out
    ].mean() > 0.98 and "leaked" not in set(actual.lang_pred)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    trained_model = train_language_model(odd_docs, PIECES, iterations=1)
    empty_model = train_language_model(no_docs, PIECES)
    actual = identify_languages(odd_docs, trained_model).collect()
    assert len(actual) == len(edge_case_docs())
    assert {(row.doc_id, row.score) for row in actual if row.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
        (10, 0),
    }
    rows_with_letters = Counter(
        row for row in odd_docs.collect() if row.doc_id not in (1, 2, 3, 10)
    )
    assert (
        Counter(filter_by_language(odd_docs, trained_model).collect())
        == rows_with_letters
    )
    assert [
        row.doc_id
        for row in filter_by_language(
            odd_docs, trained_model, languages=["fr"]
        ).collect()
    ] == [-8]
    assert (
        Counter(filter_by_language(odd_docs, empty_model).collect())
        == rows_with_letters
    )
    assert {
        row.lang_pred for row in identify_languages(odd_docs, empty_model).collect()
    } == {"und"}
    assert identify_languages(no_docs, trained_model).collect() == []

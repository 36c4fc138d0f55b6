import re
from bisect import bisect
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import jobs
from cohortflow.llm.documents import read_documents
from cohortflow.llm.pseudo_likelihood import score_documents, train_masked_model
from cohortflow.llm.window_network import WindowNetwork
from tests.llm.samples import Doc, edge_case_docs, make_documents_df
from tests.support import assert_close, to_pandas

WORD_CYCLE = "red green blue black white grey pink brown".split()
TOKEN_PATTERN = r"[^\W_]+|[^\w\s]+"


@pytest.fixture(scope="module")
def tiny():
    network = WindowNetwork(side=3, radius=1, embedding=2, hidden=4).for_counts(
        np.ones(9)
    )
    n_weights = len(network.initial_weights(np.ones(9), 0))
    return network, np.random.default_rng(0).normal(size=n_weights)


@pytest.fixture(scope="module")
def model(spark):
    docs = [
        Doc(doc_id, " ".join(np.roll(WORD_CYCLE, doc_id).tolist() * 60))
        for doc_id in range(600)
    ]
    return train_masked_model(
        make_documents_df(spark, docs),
        WindowNetwork(side=20),
        rounds=2,
        replica_tokens=80_000,
    )


@pytest.mark.parametrize("scale", [1, 100])
def test_predictions_are_normalised(tiny, scale):
    network, weights = tiny[0], tiny[1] * scale
    assert_close(
        np.exp(
            network.log_probabilities(weights, np.tile([4, 9], (9, 1)), np.arange(9))
        ).sum(),
        1,
    )


def test_gradient_matches_finite_differences(tiny):
    (network, weights), rng = tiny, np.random.default_rng(1)
    context_ids = rng.integers(0, 10, (40, 2))
    target_ids = rng.integers(0, 9, 40)
    gradient = np.zeros_like(weights)
    network.log_probabilities(weights, context_ids, target_ids, gradient)
    log_likelihoods = [
        [
            network.log_probabilities(
                weights + sign * step, context_ids, target_ids
            ).sum()
            for sign in (-1, 1)
        ]
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert_close(gradient, np.diff(log_likelihoods).ravel() / 2e-5, 1e-5)


def reference_log_probability(network, weights, context, target_id):
    """Compute one token's log probability layer by layer. ``context`` holds token IDs, or bytes for rare tokens."""
    (
        embeddings,
        hidden_weights,
        hidden_bias,
        output_weights,
        projection,
        node_weights,
    ) = network._layers(weights)
    group_offsets = network.tree.groups.tolist()
    class_offsets = network.tree.classes.tolist()
    rank = network.tree.rank[target_id]

    def embed(token):
        if not isinstance(token, bytes):
            return embeddings[token]
        positions = np.arange(1, len(token) + 1)
        return np.sqrt(positions / positions.sum()) @ embeddings[list(token)]

    hidden = np.tanh(
        hidden_weights @ np.concatenate(list(map(embed, context)), dtype=float)
        + hidden_bias
    )
    group_id = bisect(group_offsets, rank) - 1
    class_id = bisect(class_offsets, group_id) - 1
    scores = np.exp(output_weights @ np.r_[hidden, 1])
    prob = scores[class_offsets[-1] + class_id] / scores[class_offsets[-1] :].sum()
    prob *= (
        scores[group_id]
        / scores[class_offsets[class_id] : class_offsets[class_id + 1]].sum()
    )
    node = (
        rank
        - group_offsets[group_id]
        + group_offsets[group_id + 1]
        - group_offsets[group_id]
    )
    while node > 1:
        right_prob = 1 / (
            1
            + np.exp(
                -node_weights[group_offsets[group_id] + node // 2]
                @ np.r_[projection @ hidden, 1]
            )
        )
        prob = prob * (right_prob if node % 2 else 1 - right_prob)
        node = node // 2
    return np.log(prob)


def test_score_sums_token_log_probabilities_given_bidirectional_context(
    spark, data_dir
):
    docs_df = read_documents(spark, data_dir)
    trained_model = train_masked_model(docs_df, rounds=2)
    word_to_id = {
        word.decode(): 256 + rank
        for rank, word in enumerate(trained_model.vocabulary.to_pylist())
    }
    padding = [trained_model.network.tokens] * 2
    for row in score_documents(docs_df, trained_model).collect()[::100]:
        tokens = [
            word_to_id.get(word, f"{word} ".encode())
            for word in re.findall(TOKEN_PATTERN, row.text.lower())
        ]
        padded = [*padding, *tokens, *padding]
        expected = 0
        for i, token in enumerate(tokens):
            prefix = [*padding]
            for piece in token if isinstance(token, bytes) else [token]:
                context = padded[i : i + 2] + padded[i + 3 : i + 5] + prefix[-2:]
                expected += reference_log_probability(
                    trained_model.network, trained_model.weights, context, piece
                )
                prefix.append(piece)
        assert_close(
            row[-3:], [len(tokens), expected, np.exp(-expected / len(tokens))], 1e-4
        )


def test_initial_weights_predict_unigram_distribution():
    counts = np.random.default_rng(0).permutation(1 / np.arange(1, 3000))
    network = WindowNetwork().for_counts(counts)
    context_ids = np.zeros((len(counts), 4), int)
    target_ids = np.arange(len(counts))
    actual = network.log_probabilities(
        network.initial_weights(counts, 0), context_ids, target_ids
    )
    assert_close(actual, np.log(counts / counts.sum()), 1e-5)


def test_training_learns_word_order_from_left_and_right_context(spark, model):
    texts = [
        " ".join(words)
        for words in (
            WORD_CYCLE * 5,
            np.random.default_rng(0).permutation(WORD_CYCLE * 5),
            ["qzx"] * 40,
        )
    ]
    docs_df = make_documents_df(
        spark, [Doc(*id_and_text) for id_and_text in enumerate(texts)]
    )
    ordered, shuffled, gibberish = to_pandas(
        score_documents(docs_df, model).sort("doc_id")
    ).pseudo_perplexity
    assert ordered < 2 and len(WORD_CYCLE) < shuffled < gibberish

    ids = np.array(
        [256 + model.vocabulary.to_pylist().index(word.encode()) for word in WORD_CYCLE]
    )
    context_ids = ids[[[0, 1, 3, 4], [6, 5, 3, 4], [0, 1, 7, 6]]]
    context_ids = np.c_[
        context_ids, np.full((3, model.network.prefix), model.network.tokens)
    ]
    intact_score, *corrupted_scores = model.network.log_probabilities(
        model.weights, context_ids, ids[[2, 2, 2]]
    )
    assert intact_score > max(corrupted_scores)


@pytest.mark.parametrize("tail", [1, 2, 11])
def test_normalisation_and_gradients_with_tail_tokens_and_oov_context(tail):
    network = WindowNetwork(3, 1, 2, 4, prefix=1).for_counts(np.arange(1, 10 + tail))
    rng = np.random.default_rng(2)
    target_ids = np.arange(network.tokens)
    oov_tokens = pa.array([bytes([1, 2, 1]), bytes([5])])
    weights = rng.normal(size=len(network.initial_weights(target_ids + 1.0, 0)))
    context_ids = np.tile([4, network.tokens + 1, 2], (len(target_ids), 1))
    assert_close(
        np.exp(
            network.log_probabilities(
                weights, context_ids, target_ids, None, oov_tokens
            )
        ).sum(),
        1,
    )

    batch = rng.integers(0, network.tokens + 3, (40, 3)), rng.choice(target_ids, 40)
    gradient = np.zeros_like(weights)
    network.log_probabilities(weights, *batch, gradient, oov_tokens)
    log_likelihoods = [
        [
            network.log_probabilities(
                weights + sign * step, *batch, None, oov_tokens
            ).sum()
            for sign in (-1, 1)
        ]
        for step in 1e-5 * np.eye(len(weights))
    ]
    assert_close(gradient, np.diff(log_likelihoods).ravel() / 2e-5, 1e-5)
    assert_close(
        network.learn(weights, 1, [(*batch, oov_tokens)]),
        weights + gradient / np.sqrt(1 + gradient**2),
    )


def test_vocabulary_grows_with_corpus(spark):
    words = [f"w{number}" for number in range(5000)]
    docs = [Doc(doc_id, " ".join(words)) for doc_id in range(20)] + [Doc(20, "once")]
    trained_model = train_masked_model(make_documents_df(spark, docs), rounds=1)
    assert {word.decode() for word in trained_model.vocabulary.to_pylist()} == set(
        words
    )


def test_tokens_beyond_broadcast_vocabulary_limit_use_byte_fallback(spark):
    docs_df = make_documents_df(
        spark,
        [Doc(doc_id, "often " * 9 + f"rare{doc_id % 3} words") for doc_id in range(60)],
    )
    trained_model = train_masked_model(docs_df, max_vocabulary=2, rounds=1)
    assert trained_model.vocabulary.to_pylist() == [b"often", b"words"]
    actual = to_pandas(score_documents(docs_df, trained_model))
    assert (
        set(actual.n_tokens) == {11}
        and actual.pseudo_log_likelihood.round(4).nunique() >= 3
    )


def test_swapping_rare_words_changes_score(spark, model):
    pairs = [
        ("quartzite", "quarrzite"),
        ("quarrzite", "quartzite"),
        ("дом", "мир"),
        ("мир", "дом"),
    ]
    docs = [
        Doc(doc_id, "red green {} black white grey {} brown red".format(*pair))
        for doc_id, pair in enumerate(pairs)
    ]
    scores = (
        to_pandas(score_documents(make_documents_df(spark, docs), model))
        .sort_values("doc_id")
        .pseudo_log_likelihood
    )
    assert (np.abs(np.diff(scores)[::2]) > 1e-3).all()


def test_job_scores_every_document(spark, data_dir, corpus):
    actual = to_pandas(jobs.score_pseudo_likelihood(spark, data_dir)).sort_values(
        "doc_id"
    )
    assert actual.n_tokens.tolist() == corpus.text.str.count(TOKEN_PATTERN).tolist()
    assert (
        np.isfinite(actual.pseudo_perplexity).all()
        and (actual.pseudo_log_likelihood < 0).all()
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    trained_model = train_masked_model(odd_docs, rounds=1)
    empty_model = train_masked_model(no_docs)
    log_likelihoods = []
    uniform_weights = trained_model.network.initial_weights(
        np.ones(trained_model.network.tokens), 0
    )
    for model in (
        trained_model,
        replace(trained_model, weights=uniform_weights),
        empty_model,
    ):
        actual = to_pandas(score_documents(odd_docs, model)).set_index("doc_id")
        assert (
            len(actual) == len(edge_case_docs())
            and np.isfinite(actual.pseudo_log_likelihood).all()
        )
        assert set(
            actual.index[
                actual.pseudo_perplexity.isna() & actual.pseudo_log_likelihood.eq(0)
            ]
        ) == {1, 2, 3}
        log_likelihoods.append(actual.pseudo_log_likelihood.sum())
    assert log_likelihoods[0] > max(log_likelihoods[1:])
    assert score_documents(no_docs, trained_model).collect() == []

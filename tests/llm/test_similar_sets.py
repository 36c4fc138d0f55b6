from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from cohortflow.llm import jobs, statements
from cohortflow.llm.meetings import EVIDENCE_THRESHOLD, JaccardMatcher
from cohortflow.llm.set_sketch import (
    JointLikelihood,
    build_shingle_sets,
    compute_sketches,
)
from cohortflow.llm.similar_sets import similar_groups
from tests.llm.brute_force import WHITESPACE_TOKEN_PATTERN, lower_ascii, query_documents
from tests.llm.samples import Doc, edge_case_docs, prose, make_documents_df


def reference_groups(docs, shingle_words, threshold_percent=80):
    """Group documents into connected components using exact all-pairs Jaccard similarity."""
    docs, shingle_sets = list(docs), []
    for words in (
        WHITESPACE_TOKEN_PATTERN.findall(lower_ascii(doc.text)) for doc in docs
    ):
        shingle_sets.append(
            set(
                zip(*(words[start:] for start in range(min(shingle_words, len(words)))))
            )
        )
    labels = list(range(len(docs)))
    for i, shingles in enumerate(shingle_sets):
        for j, other in enumerate(shingle_sets[:i]):
            if shingles and 100 * min(
                len(shingles), len(other)
            ) >= threshold_percent * max(len(shingles), len(other)):
                intersection_size = len(shingles & other)
                if 100 * intersection_size >= threshold_percent * (
                    len(shingles) + len(other) - intersection_size
                ):
                    labels = [
                        labels[j] if label == labels[i] else label for label in labels
                    ]
    rows = []
    for doc, shingles, label in zip(docs, shingle_sets, labels):
        member_ids = (
            other.doc_id
            for other, other_label in zip(docs, labels)
            if other_label == label and other.doc_id is not None
        )
        canonical_id = min(member_ids, default=None)
        rows.append(
            (doc.doc_id, len(shingles), canonical_id, doc.doc_id == canonical_id)
        )
    return Counter(rows)


def build_sketches(texts, n_registers=288):
    return compute_sketches(build_shingle_sets(pa.array(texts), 1), n_registers)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


def test_union_sketch_is_elementwise_maximum():
    first, second, union, empty = build_sketches(
        [
            make_number_text(0, 300),
            make_number_text(200, 90_000),
            make_number_text(0, 90_000),
            "",
        ]
    )
    assert (np.maximum(first, second) == union).all() and not empty.any()
    assert (build_sketches([make_number_text(0, 300)])[0] == first).all()


@pytest.mark.parametrize(
    "first, second, shared", [(90, 90, 80), (100, 80, 80), (300, 200, 100)]
)
def test_joint_estimate_is_unbiased_and_maximises_likelihood(first, second, shared):
    starts = range(0, 2_000_000, 1000)
    true_jaccard = shared / (first + second - shared)
    left = build_sketches([make_number_text(start, start + first) for start in starts])
    right = build_sketches(
        [
            make_number_text(start + first - shared, start + first - shared + second)
            for start in starts
        ]
    )
    likelihood = JointLikelihood(
        left, right, np.full(len(left), first), np.full(len(left), second)
    )
    estimate = likelihood.estimate()
    minhash_std_error = np.sqrt(true_jaccard * (1 - true_jaccard) / 288)
    assert (
        abs(estimate.mean() - true_jaccard) < 0.003
        and estimate.std() < 1.05 * minhash_std_error
    )
    grid = np.linspace(0.01, second / first, 200, endpoint=False)
    assert (
        likelihood.log_at(estimate)
        > np.max([likelihood.log_at(value) for value in grid], axis=0) - 0.01
    ).all()
    assert (
        (likelihood.evidence_below(0.8) < EVIDENCE_THRESHOLD) == (true_jaccard >= 0.8)
    ).all()

    band_size = JaccardMatcher(1, Fraction(4, 5), 288).band_size
    band_matches = (left == right).reshape(len(left), -1, band_size).all(axis=2)
    assert band_matches.mean() == pytest.approx(
        true_jaccard**band_size, abs=0.005
    ) and band_matches.any(axis=1).all() == (true_jaccard >= 0.8)


def test_job_matches_all_pairs_comparison(spark, data_dir, corpus):
    actual = Counter(
        map(tuple, jobs.group_similar_documents(spark, data_dir).collect())
    )
    assert (
        actual
        == reference_groups(corpus.itertuples(), 2)
        == Counter(query_documents(statements.SIMILAR_GROUPS_SQL, corpus))
    )
    assert sum(not row[-1] for row in actual) > corpus.text.duplicated().sum()


@pytest.mark.parametrize("block_bytes", [1 << 20, 20_000])
def test_skewed_buckets_preserve_groups_near_similarity_threshold(spark, block_bytes):
    rng = np.random.default_rng(0)
    base_words = np.array(prose(0, 100).split(), object)
    texts = [make_number_text(start, start + 91) for start in range(0, 300, 10)] + [
        make_number_text(start, start + 90) for start in range(1000, 1100, 10)
    ]
    for _ in range(400):
        words, changed_indices = base_words.copy(), 5 * rng.choice(
            20, rng.integers(1, 14), replace=False
        )
        words[changed_indices] = [f"x{i}{rng.integers(2)}" for i in changed_indices]
        texts.append(" ".join(words))
    docs = [
        Doc(int(doc_id), text)
        for doc_id, text in zip(rng.permutation(2 * len(texts)), texts + texts[-50:])
    ]
    expected = reference_groups(docs, 2)
    assert (
        Counter(
            map(
                tuple,
                similar_groups(
                    make_documents_df(spark, docs), 2, block_bytes=block_bytes
                ).collect(),
            )
        )
        == expected
    )
    group_sizes = Counter(row[2] for row in expected).values()
    assert 30 in group_sizes and max(group_sizes) > 100 and len(group_sizes) > 50


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    short_docs = [
        Doc(20, "One"),
        Doc(21, " one\n"),
        Doc(22, "one one"),
        Doc(None, "ONE one"),
        Doc(23, ""),
        Doc(None, None),
    ]
    docs_df = odd_docs.unionByName(
        make_documents_df(spark, short_docs), allowMissingColumns=True
    )
    assert Counter(map(tuple, similar_groups(docs_df).collect())) == reference_groups(
        [*edge_case_docs(), *short_docs], 5
    )
    assert similar_groups(no_docs).collect() == []

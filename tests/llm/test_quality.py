from itertools import combinations

import numpy as np
import pandas as pd

from cohortflow.llm import jobs
from cohortflow.llm.documents import read_documents
from cohortflow.llm.quality import (
    COUNT_COLUMNS,
    FEATURES,
    evaluate_quality,
    text_counts,
)
from cohortflow.llm.robust_covariance import (
    chi_square_cdf,
    chi_square_quantile,
    fit_robust_covariance,
)
from cohortflow.runtime import checkpoint, create_small_df
from tests.llm.brute_force import quality_counts
from tests.llm.samples import Doc, edge_case_docs, prose, make_documents_df
from tests.support import assert_close, to_pandas


def test_text_counts_match_hand_computed_values():
    assert text_counts("a b é\n \na b é\n \nX# <y> z")[:5] == (8, 13, 3, 1, 6)


def test_chi_square_quantiles_match_reference_values():
    assert_close(
        [chi_square_quantile(0.95, 1), chi_square_quantile(0.999, 6)],
        [3.8415, 22.4577],
        1e-4,
    )


def test_robust_covariance_finds_min_determinant_subset_and_ignores_outliers(spark):
    rng = np.random.default_rng(0)
    true_covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    groups = {
        "large": np.vstack(
            [
                rng.multivariate_normal([5, -3], true_covariance, 4000),
                rng.normal([9, -9], 0.2, (200, 2)),
            ]
        ),
        "small": np.vstack([rng.normal(size=(9, 2)), rng.normal(8, 1, (3, 2))]),
        "constant": np.ones((5, 2)),
    }
    rows = [
        (name, point) for name, points in groups.items() for point in points.tolist()
    ]
    points_df = checkpoint(
        create_small_df(spark, rows, "group string, point array<double>")
    )
    actual = {}
    for name, centre, whitening in fit_robust_covariance(
        points_df, [0.001, 0.001]
    ).collect():
        covariance_factor = np.linalg.inv(np.reshape(whitening, (2, 2)))
        actual[name] = np.vstack([centre, covariance_factor @ covariance_factor.T])

    best_subset = min(
        map(np.array, combinations(groups["small"], 9)),
        key=lambda subset: np.linalg.det(np.cov(subset.T)),
    )
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    assert_close(
        actual["small"],
        [best_subset.mean(axis=0), *consistency_factor * np.cov(best_subset.T, ddof=0)],
        1e-5,
    )
    np.testing.assert_allclose(actual["large"], [[5, -3], *true_covariance], rtol=0.15)
    assert_close(actual["constant"], [[1, 1], [1e-6, 0], [0, 1e-6]], 1e-9)


def test_outliers_are_detected_per_source(spark):
    def make_doc(doc_id, source, uppercase):
        text = prose(doc_id, 100 + doc_id % 50)
        return Doc(doc_id, text.upper() if uppercase else text, "en", source)

    docs = [
        *(make_doc(n, "letters", n == 0) for n in range(40)),
        *(make_doc(n, "telegrams", n != 40) for n in range(40, 80)),
    ]
    assert {
        row.doc_id
        for row in evaluate_quality(make_documents_df(spark, docs))
        .where("NOT kept")
        .collect()
    } == {0, 40}


def test_job_matches_reference_counts_and_quality_labels(spark, data_dir, corpus):
    actual = to_pandas(jobs.flag_quality_outliers(spark, data_dir)).sort_values(
        "doc_id"
    )
    assert actual[COUNT_COLUMNS[:5]].to_numpy().tolist() == [
        list(quality_counts(text)) for text in corpus.text
    ]
    assert actual.base_failed.equals(
        actual.eval("n_words < 50 or 100 * n_repeat_words > 50 * n_words")
    )
    assert not (actual.kept & actual.base_failed).any()
    labelled = actual[~actual.base_failed].merge(
        pd.read_parquet(f"{data_dir}/labels.parquet")
    )
    junk_keep_rate, clean_keep_rate = labelled.groupby("quality").kept.mean()
    assert junk_keep_rate < 0.2 and clean_keep_rate > 0.97


def test_mahalanobis_distances_match_reference_concentration_steps(
    spark, data_dir, corpus
):
    actual = to_pandas(
        evaluate_quality(read_documents(spark, data_dir), by=[])
    ).sort_values("doc_id", ignore_index=True)
    texts = corpus.text[~actual.base_failed]
    actual = actual[~actual.base_failed]
    words, chars, symbols, repeated_lines, repeated_words = np.array(
        list(map(quality_counts, texts))
    ).T
    lines = [sum(bool(line.split()) for line in text.split("\n")) for text in texts]
    ratios = np.c_[
        symbols / chars,
        texts.str.count("[A-Z]") / chars,
        repeated_lines / lines,
        repeated_words / words,
    ]
    features = np.c_[np.log(words), np.log(chars / words), np.arcsin(np.sqrt(ratios))]

    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 6), 8)
    centre, covariance = np.median(features, axis=0), (
        covariance_floor := np.diag(np.square(list(FEATURES.values())))
    )
    for _ in range(50):
        distance = np.sqrt(
            np.einsum(
                "ij,jk,ik->i",
                features - centre,
                np.linalg.inv(covariance),
                features - centre,
            )
        )
        inliers = features[distance <= np.quantile(distance, 0.75)]
        centre = inliers.mean(axis=0)
        covariance = consistency_factor * np.cov(inliers.T, ddof=0) + covariance_floor
    assert_close(actual.distance, distance, 0.03)
    outside_margin = np.abs(distance - 22.4577**0.5) > 0.15
    assert (
        actual.kept[outside_margin].tolist()
        == (distance[outside_margin] ** 2 < 22.4577).tolist()
        and not actual.kept.all()
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    actual = evaluate_quality(odd_docs).collect()
    assert len(actual) == len(edge_case_docs())
    assert {row[:6] for row in actual} == {
        (doc.doc_id, *quality_counts(doc.text)) for doc in edge_case_docs()
    }
    assert {row.doc_id for row in actual if row.kept} == {4, 5, 6, 7, None}
    assert all(
        (row.distance is None) == row.base_failed and row.kept is not None
        for row in actual
    )
    assert evaluate_quality(no_docs).collect() == []

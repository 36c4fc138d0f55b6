"""Tests for the model selection jobs, which share one staging directory."""

import shutil

import numpy as np
import pytest

from cohortflow.plans.prediction.jobs import predict_with_saved_model
from cohortflow.plans.tuning import jobs
from tests.support import assert_close, kappa, load_cohort, to_pandas


@pytest.fixture(scope="module")
def stage_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("stages"))


def assert_search_report(report, num_candidates, min_score, max_score):
    assert len(report) == num_candidates and report.mean_test[
        report.is_best
    ].tolist() == [report.mean_test.max()]
    assert (
        min_score < report.mean_test.max() < max_score
        and report.mean_train.mean() > report.mean_test.mean()
    )
    if "ratio" in report:
        q1, q3 = report.ratio.quantile([0.25, 0.75])
        assert_close(report.ratio, report.mean_train / report.mean_test)
        assert_close(
            report.ratio_outlier,
            ~report.ratio.between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)),
        )


def assert_comparison_report(report, num_models):
    unsupported = report.model.str.startswith("ordinal_") & report.decoding.ne("direct")
    assert (
        len(report) == 3 * num_models
        and report.fold_kappas.isna().equals(unsupported)
        and report.mean_kappa.isna().equals(unsupported)
    )
    assert_close(
        report.mean_kappa[~unsupported],
        np.stack(report.fold_kappas[~unsupported]).mean(axis=1),
    )
    assert 0.35 < report.mean_kappa.max() < 0.75
    assert report.mean_kappa.min() > 0.2, report.nsmallest(3, "mean_kappa")


def assert_scored_by(scores, model_name, decoding, data_dir):
    scores = scores.set_index("id").sort_index()
    new_cohort = load_cohort(data_dir, "new_participants")
    assert scores.index.equals(new_cohort.index) and set(
        zip(scores.model, scores.decoding)
    ) == {(model_name, decoding)}
    edges = scores.edges.iloc[0]
    assert len(edges) == (0 if decoding == "direct" else 5)
    assert_close(
        scores.sii,
        (
            np.digitize(scores.prediction, edges) - 1
            if len(edges)
            else np.rint(scores.prediction)
        ),
    )
    assert new_cohort.internet_hours.corr(scores.prediction) > 0.4


def test_tune_boosted_trees_with_custom_grid(spark, data_dir):
    grid = {
        "rate": [0.2, 0.3],
        "depth": [2],
        "features": [9],
        "min_leaf": [8],
        "trees": [10, 15],
    }
    assert_search_report(
        to_pandas(jobs.tune_boosted_trees(spark, data_dir, grid=grid)), 4, 0.25, 0.65
    )


def test_feature_importance_with_knn_imputation(spark, data_dir, stage_dir):
    ranking_df = jobs.rank_feature_importance(
        spark, data_dir, filling="neighbours", stage_dir=stage_dir
    )
    assert "internet_hours" in [
        row.feature for row in ranking_df.where("is_key").collect()
    ]

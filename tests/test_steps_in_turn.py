"""Tests that steps with wide query plans run sequentially to limit driver memory usage."""

from unittest.mock import Mock

import pytest

from cohortflow import study
from cohortflow.plans.prediction import jobs
from cohortflow.plans.preparation import steps
from cohortflow.sources.tables import read_table


@pytest.fixture
def unfinished(monkeypatch):
    """Replace ``clean_cohort`` with a mock that always raises, so a second call implies concurrent execution."""
    mock_clean_cohort = Mock(side_effect=InterruptedError)
    monkeypatch.setattr(steps, "clean_cohort", mock_clean_cohort)
    return mock_clean_cohort


@pytest.mark.parametrize(
    "job", [jobs.predict_severity_linear, jobs.predict_severity_boosted]
)
def test_cohorts_are_prepared_sequentially(spark, data_dir, unfinished, job):
    with pytest.raises(InterruptedError):
        job(spark, data_dir)
    assert unfinished.call_count == 1


def test_delivered_cohorts_are_prepared_sequentially(
    spark, data_dir, unfinished, monkeypatch
):
    tables = {
        name: read_table(spark, data_dir, name)
        for name in study.COHORT_FILES | study.SERIES_FOLDERS
    }
    monkeypatch.setattr(jobs, "read_delivery", Mock(return_value=tables))
    with pytest.raises(InterruptedError):
        jobs.predict_from_delivery(spark, data_dir)
    assert unfinished.call_count == 1


def test_cohort_preparation_does_not_run_concurrently_with_model_comparison(
    spark, data_dir, unfinished
):
    with pytest.raises(InterruptedError):
        jobs.predict_with_saved_model(spark, data_dir)
    assert unfinished.call_count == 1

"""Test that sorts over sensor tables scale the partition count with the input, keeping task size bounded."""

import re

import pytest

from cohortflow import runtime
from cohortflow.operators import timeseries
from cohortflow.operators.quantile_rollup import rollup_quantiles


@pytest.fixture
def tiny_tasks(monkeypatch):
    monkeypatch.setattr(runtime, "SORTED_ROWS_PER_TASK", 10, raising=False)


def max_shuffle_partitions(df, last_key):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return max(map(int, re.findall(rf"{last_key}#\d+L?, (\d+)\)", plan)))


@pytest.mark.parametrize("rows", [2000, 6000])
def test_gap_run_partitions_scale_with_bucket_count(spark, tiny_tasks, rows):
    buckets_df = spark.range(rows).selectExpr(
        "id % 500 AS id", "id AS bucket", "1D AS value"
    )
    assert (
        max_shuffle_partitions(
            timeseries.with_gap_runs(buckets_df, "id", "value"), "_chunk"
        )
        == rows / 10
    )


@pytest.mark.parametrize("rows", [2000, 6000])
def test_quantile_partitions_scale_with_value_count(spark, tiny_tasks, rows):
    result = rollup_quantiles(
        spark.range(rows).selectExpr("string(id % 50) AS site", "id"),
        ["id"],
        "site",
        {"q": 0.5},
    )
    assert (
        max_shuffle_partitions(result, "lane")
        == max_shuffle_partitions(result, "is_total")
        == rows / 10
    )


def test_select_head_tail_avoids_sorting_the_full_scan(spark):
    df = spark.range(0, 6000, 1, 2).selectExpr(
        "nullif(id % 3, 0) AS series", "id div 900 AS day", "id AS step"
    )
    result = timeseries.select_head_tail(
        df.union(spark.sql("SELECT 1, NULL, -1")), "series", ["day", "step"], 2, 1
    )
    assert {
        (row.series, row.side, row.position): row.step for row in result.collect()
    } == {
        **{(None, "head", 1): 0, (None, "head", 2): 3, (None, "tail", 1): 5997},
        **{(1, "head", 1): -1, (1, "head", 2): 1, (1, "tail", 1): -1},
        **{(2, "head", 1): 2, (2, "head", 2): 5, (2, "tail", 1): 5999},
    }
    assert "Range (" not in result._jdf.queryExecution().executedPlan().toString()

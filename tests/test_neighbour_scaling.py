"""Tests for the optimisations that bound memory and disk usage of exact neighbour search on large tables."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from cohortflow.operators import region_index, regions, segments
from cohortflow.operators.imputation import NeighbourImputer
from cohortflow.operators.matrices import matrix_to_arrow
from cohortflow.operators.neighbours import NeighbourSearch
from cohortflow.operators.segments import Segments
from tests.support import (
    assert_close,
    rank_donors_by_distance,
    reference_knn_impute,
    to_pandas,
)


def make_random_answers(num_rows, missing_rate=0.0):
    """Generate weakly correlated synthetic questionnaire answers from 0 to 3."""
    rng = np.random.default_rng(num_rows)
    values = (
        (rng.normal(1.5, 0.5, (num_rows, 1)) + rng.normal(0, 0.8, (num_rows, 12)))
        .round()
        .clip(0, 3)
    )
    return np.where(rng.random(values.shape) < missing_rate, np.nan, values)


def make_points_df(spark, points):
    df = spark.createDataFrame(
        pa.table({"key": np.arange(len(points)), "point": matrix_to_arrow(points)})
    )
    return df.withColumn("part", lit(0))


def test_segment_codes_are_never_broadcast(spark):
    df = make_points_df(spark, make_random_answers(40)).repartition(2)
    index = Segments(12, 4, 1000)
    pairs_df = index.codes(df, -1, lit(5)).join(
        index.codes(df, -1, lit(1)).select("code"), "code"
    )
    assert pairs_df.collect()
    assert "Broadcast" not in pairs_df._jdf.queryExecution().executedPlan().toString()


def assert_exact_neighbours(actual, points, k):
    assert len(actual) == len(points)
    for row in actual:
        assert [donor.key for donor in row.neighbours] == rank_donors_by_distance(
            points[row.key], points, 12
        )[0][:k].tolist()


def test_search_stays_exact_for_queries_exceeding_probe_budget(spark, monkeypatch):
    probe_counts = []
    original_codes = Segments.codes
    points = make_random_answers(300)

    def spy_codes(index, points_df, *args):
        with monkeypatch.context() as patch:
            patch.setattr(Segments, "codes", original_codes)
            codes_df = original_codes(index, points_df, *args)
        probe_counts.append(codes_df.count())
        return codes_df

    monkeypatch.setattr(segments, "SHARED_PROBES", 9000, raising=False)
    monkeypatch.setattr(Segments, "codes", spy_codes)
    df = make_points_df(spark, points)
    assert_exact_neighbours(
        NeighbourSearch(3, levels=4).attach(df, df).collect(), points, 3
    )
    assert 1000 < sum(probe_counts) <= 9000


@pytest.mark.parametrize("unit, offset", [(1, 0), (1e-3, 1e4), (1e3, 0)])
def test_most_pairs_are_pruned_before_per_column_ranking(monkeypatch, unit, offset):
    ranked_counts = []
    original_shortlists = regions._shortlists

    def spy_shortlists(approx_distances, *args):
        ranked_counts.append(approx_distances.size)
        return original_shortlists(approx_distances, *args)

    monkeypatch.setattr(regions, "_shortlists", spy_shortlists)
    points, donors = np.split(make_random_answers(4000, 0.3) * unit + offset, [150])
    radii = np.where(np.isnan(points), np.inf, -1.0)
    spec = regions.SearchSpec(5, True, 1, 0)
    (rows, cols, donor_idx, _), num_pairs = regions.search(
        points, radii, donors, spec, *regions.build_leaves(donors, 64)
    )
    assert sum(ranked_counts) < 0.2 * num_pairs
    for row, col in zip(*np.nonzero(np.isnan(points))):
        order, _ = rank_donors_by_distance(points[row], donors, 1)
        expected = order[~np.isnan(donors[order, col])][:5]
        assert donor_idx[(rows == row) & (cols == col)].tolist() == expected.tolist()


def test_queries_spanning_many_regions_are_not_replicated_per_region(
    spark, monkeypatch
):
    query_counts = []
    original_visit = region_index.RegionIndex.visit
    points = make_random_answers(600, 0.1)

    def spy_visit(index, queries_df, *args):
        query_counts.append(queries_df.count())
        return original_visit(index, queries_df, *args)

    monkeypatch.setattr(region_index.RegionIndex, "visit", spy_visit)
    df = make_points_df(spark, points)
    search = NeighbourSearch(5, region_rows=80, leaf_rows=5)
    assert_exact_neighbours(search.attach(df, df).collect(), points, 5)
    wide_df = df.selectExpr("key AS id", *(f"point[{i}] AS item{i}" for i in range(12)))
    imputed_df = (
        NeighbourImputer([wide_df.columns[1:]], search=search)
        .fit(wide_df)
        .transform(wide_df)
    )
    assert_close(
        to_pandas(imputed_df.sort("id").drop("id")),
        reference_knn_impute(points, points),
    )
    assert max(query_counts) < 2 * len(points)

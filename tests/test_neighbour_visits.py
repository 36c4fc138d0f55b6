"""Test that exact neighbour search across many regions avoids duplicate work."""

from collections import Counter

import numpy as np

from cohortflow.operators import region_index
from cohortflow.operators.neighbours import NeighbourSearch
from tests.support import assert_close, reference_knn_impute
from tests.test_neighbour_scaling import make_points_df


def test_no_region_is_searched_twice_for_the_same_missing_value(spark, monkeypatch):
    search_counts = Counter()
    original_visit = region_index.RegionIndex.visit
    rng = np.random.default_rng(0)

    def spy_visit(index, queries_df, *args):
        searches_df = (
            queries_df.selectExpr("region", "hex(search)", "posexplode(radii)")
            .where("col >= 0")
            .drop("col")
        )
        search_counts.update(searches_df.collect())
        return original_visit(index, queries_df, *args)

    monkeypatch.setattr(region_index.RegionIndex, "visit", spy_visit)
    monkeypatch.setattr(region_index, "MAX_VISITS", 1000)
    points = np.where(
        rng.random((300, 3)) < 0.15, np.nan, rng.normal(0, 2, (300, 3)).round()
    )
    points = points[~np.isnan(points).all(axis=1)]
    df = make_points_df(spark, points)
    imputed = points.copy()
    for row in (
        NeighbourSearch(5, region_rows=120, leaf_rows=20).column_means(df, df).collect()
    ):
        imputed[row.key, row.place] = row.mean
    assert_close(imputed, reference_knn_impute(points, points))
    assert set(search_counts.values()) == {1}

import numpy as np

from cohortflow.operators.neighbours import NeighbourSearch
from tests.test_neighbour_scaling import make_random_answers, make_points_df


def test_rows_to_impute_are_not_broadcast(spark):
    df = make_points_df(spark, points := make_random_answers(60, 0.1))
    means_df = NeighbourSearch(3).column_means(df, df)
    assert len(means_df.collect()) == np.isnan(points).sum()
    plan = means_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [search" in plan and "BroadcastHashJoin [search" not in plan

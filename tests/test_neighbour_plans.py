from cohortflow.operators.neighbours import NeighbourSearch
from tests.support import assert_close, reference_knn_impute
from tests.test_neighbour_scaling import make_random_answers, make_points_df


def test_column_means_truncates_search_lineage(spark, capsys):
    df = make_points_df(spark, points := make_random_answers(60, 0.1))
    means_df = NeighbourSearch(5, levels=4).column_means(df, df)
    imputed = points.copy()
    means_df.explain()
    assert "InArrow" not in capsys.readouterr().out
    for row in means_df.collect():
        imputed[row.key, row.place] = row.mean
    assert_close(imputed, reference_knn_impute(points, points))

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cohortflow import study
from cohortflow.functions.columns import columns_by_name
from cohortflow.operators import region_index, regions
from cohortflow.operators.imputation import NeighbourImputer
from cohortflow.operators.neighbours import NeighbourSearch
from tests.support import (
    assert_close,
    rank_donors_by_distance,
    load_cohort,
    reference_knn_impute,
    to_pandas,
)

FEATURES = study.CLINIC_FEATURES


@pytest.fixture(scope="module")
def cloud():
    """Return points with many ties and nulls. A third are duplicates of one point, and one is entirely null."""
    rng = np.random.default_rng(3)
    points = np.where(
        rng.random((900, 4)) < 0.1,
        np.nan,
        (rng.normal(size=(900, 4)) * [9, 4, 2, 1]).round(),
    )
    points[::3], points[1] = [1, 2, np.nan, 0], np.nan
    return pd.DataFrame(points, columns=list("abcd")).assign(id=range(900))


@pytest.mark.parametrize("slack", [0.0, 1.0])
def test_search_across_many_regions(spark, cloud, slack, monkeypatch):
    monkeypatch.setattr(region_index, "FAN_OUT", 16)
    df = spark.createDataFrame(pa.Table.from_pandas(cloud)).selectExpr(
        "0 AS part", "id AS key", "array(a, b, c, d) AS point"
    )
    result = (
        NeighbourSearch(4, slack, region_rows=40, leaf_rows=10)
        .attach(df, df)
        .sort("key")
        .collect()
    )
    points = cloud[list("abcd")].to_numpy()
    within_top_k = []
    for row, point in zip(result, points, strict=True):
        order, distances = (
            values[:4] for values in rank_donors_by_distance(point, points, 4)
        )
        actual_distances = np.array(
            [donor.squared_distance for donor in row.neighbours or []]
        )
        assert slack or [donor.key for donor in row.neighbours or []] == order.tolist()
        assert (actual_distances <= distances * (1 + slack) ** 2 + 1e-8).all()
        within_top_k += list(actual_distances <= distances[-1:] + 1e-8)
    assert np.mean(within_top_k) > 0.9


def test_imputation_across_many_regions(spark, cloud):
    df = spark.createDataFrame(pa.Table.from_pandas(cloud))
    imputed_df = (
        NeighbourImputer([list("abcd")], search=NeighbourSearch(5, 0, 40, 10))
        .fit(df)
        .transform(df)
    )
    points = cloud[list("abcd")].to_numpy()
    assert_close(
        to_pandas(imputed_df.sort("id").drop("id")),
        reference_knn_impute(points, points),
    )


def test_bounding_box_distance_is_a_lower_bound_on_donor_distance():
    rng = np.random.default_rng(0)
    for missing_rate in (0, 0.02, 0.3, 0.8):
        values = (rng.normal(size=(600, 1)) * 3 + rng.normal(size=(600, 6))).round()
        points, donors = np.split(
            np.where(rng.random(values.shape) < missing_rate, np.nan, values), [100]
        )
        leaves = regions.locate(regions.split_space(donors, 20), donors)
        bounds = regions.Boxes.around(
            [donors[leaves == leaf] for leaf in np.unique(leaves)]
        ).least_distances(points)
        for point, lower_bounds in zip(points, bounds):
            order, distances = rank_donors_by_distance(point, donors, 1)
            assert (
                lower_bounds[np.searchsorted(np.unique(leaves), leaves[order])]
                <= distances + 1e-9
            ).all()


def test_comparisons_scale_subquadratically_and_decrease_with_slack(spark):
    def count_comparisons(num_rows, slack):
        rng = np.random.default_rng(num_rows)
        counter = spark.sparkContext.accumulator(0)
        values = rng.normal(size=(num_rows, 1)) * 2 + rng.normal(size=(num_rows, 4))
        values[:, 1:][rng.random((num_rows, 3)) < 0.02] = np.nan
        df = spark.createDataFrame(
            pa.Table.from_pandas(pd.DataFrame(values, columns=[*"abcd"]).reset_index())
        )
        points_df = df.selectExpr(
            "0 AS part", "index AS key", "array(a, b, c, d) AS point"
        )
        NeighbourSearch(5, slack, leaf_rows=32, compared=counter).attach(
            points_df, points_df
        ).toArrow()
        return counter.value

    small = count_comparisons(2000, 0)
    large = count_comparisons(8000, 0)
    assert large < 7 * small and large < 0.05 * 8000**2
    assert count_comparisons(8000, 1) < 0.6 * large


@pytest.fixture(scope="module")
def answers():
    """Return synthetic answers from 0 to 3, with duplicates, many ties, mostly null rows and off-scale values."""
    rng = np.random.default_rng(4)
    values = (
        (rng.normal(1.5, 1, (700, 1)) + rng.normal(0, 0.7, (700, 11)))
        .round()
        .clip(0, 3)
    )
    values[
        rng.random(values.shape)
        < rng.choice([0, 0.1, 0.8], (700, 1), p=[0.5, 0.45, 0.05])
    ] = np.nan
    values[::5], values[1::50, 3], values[2::50, 4], values[3] = (
        values[7],
        1.25,
        300,
        np.nan,
    )
    return pd.DataFrame(values).add_prefix("item").assign(id=range(700))


def test_segment_search_matches_brute_force(spark, answers):
    df = spark.createDataFrame(pa.Table.from_pandas(answers))
    items = list(answers.columns[:-1])
    search = NeighbourSearch(5, levels=4)
    points = answers[items].to_numpy()
    imputed_df = NeighbourImputer([items], search=search).fit(df).transform(df)
    assert_close(
        to_pandas(imputed_df.sort("id").drop("id")),
        reference_knn_impute(points, points),
    )

    points_df = df.selectExpr(
        "int(id % 2) AS part", "id AS key", f"array({', '.join(items)}) AS point"
    )
    for row in search.attach(points_df, points_df).collect():
        order, distances = (
            values[:5]
            for values in rank_donors_by_distance(
                points[row.key], points[row.part :: 2], 11
            )
        )
        assert [donor.key for donor in row.neighbours or []] == (
            2 * order + row.part
        ).tolist()
        assert_close(
            [donor.squared_distance for donor in row.neighbours or []], distances
        )


def compared_pair_fraction(spark, cohort, levels):
    """Run exact KNN imputation and return the fraction of (incomplete row, donor) pairs that were compared."""
    counter = spark.sparkContext.accumulator(0)
    points = cohort.to_numpy(float)
    df = spark.createDataFrame(pa.Table.from_pandas(cohort.astype(float).reset_index()))
    imputer = NeighbourImputer(
        [list(cohort)], search=NeighbourSearch(5, compared=counter, levels=levels)
    )
    imputed = to_pandas(imputer.fit(df).transform(df)).set_index("id").sort_index()
    incomplete = np.flatnonzero(cohort.isna().any(axis=1))
    assert_close(
        imputed.iloc[incomplete[:300]],
        reference_knn_impute(points[incomplete[:300]], points),
    )
    return counter.value / (len(incomplete) * len(cohort))


def test_questionnaire_search_pair_fraction_is_low_and_decreases_with_cohort_size(
    spark, large_dir
):
    respondents = load_cohort(large_dir)[study.ITEMS].dropna(how="all")
    small, large = (
        compared_pair_fraction(spark, respondents[::step], study.ITEM_LEVELS)
        for step in (4, 1)
    )
    assert large < 0.6 * small and large < 0.5 * compared_pair_fraction(
        spark, respondents, None
    )


def test_all_feature_search_pair_fraction_decreases_with_cohort_size(spark, large_dir):
    cohort = load_cohort(large_dir)[
        columns_by_name(study.RAW_PREDICTORS, suffix="_zone", invert=True)
    ]
    small, large = (
        compared_pair_fraction(spark, cohort[::step], None) for step in (8, 2)
    )
    assert cohort.shape[1] == 41 and large < 0.9 * small

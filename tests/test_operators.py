import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cohortflow.functions.columns import melt
from cohortflow.operators import (
    cleaning,
    metrics,
    profiling,
    relational,
    sampling,
    statistics,
    timeseries,
)
from cohortflow.operators.activity import ActivityRules, activity_features
from cohortflow.operators.correlation import pairwise_correlations
from cohortflow.operators.imputation import GroupImputer
from cohortflow.runtime import collect_small, create_small_df
from tests.support import assert_close, make_series_table, to_pandas


@pytest.mark.parametrize(
    "options, full, thin",
    [
        ({}, (3, 5, 4), (150, 150, 0)),
        ({"count_zero_days": True, "mask_thin_bouts": True}, (1.5, 2.5, 2), (0, 0, 0)),
    ],
)
def test_activity_features_match_hand_computed_values(spark, options, full, thin):
    first_day = [
        (n, 60, 0.25 if n < 3 else 0.15 if n < 5 else 0.01, 10.0 if n < 4 else -10.0)
        for n in range(150)
    ]
    later_days = [(288 + n, 60, 0.01, -10.0) for n in range(150)] + [
        (576 + n, 60, 0.25, -10.0) for n in range(149)
    ]
    series = [
        make_series_table("full", first_day + later_days),
        make_series_table("thin", [(n, 1, 0.25, 10.0) for n in range(150)]),
        make_series_table(
            "gap", [(n, 60, 0.25, -1.0) for n in range(151) if n not in (75, 76)]
        ),
        make_series_table(
            "seven blanks first",
            [(n, 30, 0.25 if n >= 7 else None, -1.0) for n in range(150)],
        ),
        make_series_table(
            "seven blanks last",
            [(n, 30, 0.25 if n < 143 else None, -1.0) for n in range(150)],
        ),
        make_series_table("unworn", [(0, 60, 0.25, 1.0)], non_wear=1.0),
    ]
    features_df = activity_features(
        spark.createDataFrame(pa.concat_tables(series)), ActivityRules(**options)
    )
    expected = {"full": full, "thin": thin, "seven blanks first": (143, 143, 0)}
    assert {row.id: row[1:] for row in features_df.collect()} == dict.fromkeys(
        ["gap", "seven blanks last", "unworn"], (0, 0, 0)
    ) | expected


def test_gaps_are_measured_and_filled_across_chunks(spark):
    boundary = timeseries.CHUNK_BUCKETS
    readings = [
        ("a", boundary - 3, 1.0),
        ("a", boundary + 4, 2.0),
        ("a", boundary + 12, 3.0),
        ("a", 4 * boundary, 4.0),
    ]
    runs_df = timeseries.with_gap_runs(
        create_small_df(spark, readings, "id string, bucket long, x double"), "id", "x"
    )
    filled = to_pandas(
        timeseries.densify(runs_df, {"x": None}).withColumn(
            "x", timeseries.fill_forward("x", 6)
        )
    )
    assert sorted(filled.bucket) == list(range(boundary - 3, 4 * boundary + 1))
    assert filled.x.value_counts().to_dict() == {1: 7, 2: 1, 3: 1, 4: 1}
    assert filled.groupby("run_id").run_size.max().tolist() == [
        7,
        8,
        3 * boundary - 12,
        1,
    ]


def test_quantiles_are_exact_when_input_exceeds_sketch_size(spark):
    df = spark.range(0, 150_001, 1, 6).selectExpr(
        "exp(3 * sin(id)) AS wide", "if(id % 3 = 0, 0.5D, cos(id)) AS hot"
    )
    actual = to_pandas(
        statistics.exact_quantiles(
            melt(df, df.columns), ["column_name"], statistics.QUARTILES
        )
    )
    assert_close(
        actual.set_index("column_name").loc[df.columns],
        to_pandas(df).quantile([0.25, 0.5, 0.75]).T,
        1e-13,
    )


def test_describe_by_group_with_custom_statistic(spark):
    df = create_small_df(
        spark,
        [(1, 1.0, None), (1, 4.0, None), (None, 9.0, 9.0)],
        "g int, a double, b double",
    )
    a, b = (
        profiling.describe(
            df, ["a", "b"], ["g"], {"span": lambda c: F.max(c) - F.min(c)}
        )
        .sort("column_name")
        .collect()
    )
    assert (a.n, a.median, a.most_frequent, a.span, b.n, b.median) == (
        2,
        2.5,
        1,
        3,
        0,
        None,
    )


def test_recomputing_stddev_detects_low_outliers(spark):
    df = create_small_df(
        spark,
        [(value, 0.1) for value in [100] * 98 + [1, 10_000]],
        "a double, constant double",
    )
    count_exprs = ["count(a)", "count(constant)"]
    assert tuple(
        cleaning.mask_sigma_outliers(df, df.columns).selectExpr(*count_exprs).first()
    ) == (98, 100)
    assert tuple(
        cleaning.OutlierScreen.fit(df, df.columns)
        .mask(df, 5)
        .selectExpr(*count_exprs)
        .first()
    ) == (99, 100)


def test_correlations_merge_across_many_partitions(spark):
    df = spark.range(0, 400, 1, 20).selectExpr(
        "1e9 + sin(id) AS a",
        "if(id % 2 = 0, sin(id) + cos(3 * id), NULL) AS b",
        "0.1D + id % 2 AS c",
    )
    actual = {
        (row.column_a, row.column_b): row.r
        for row in pairwise_correlations(df, df.columns).collect()
    }
    assert_close(actual["a", "b"], to_pandas(df).corr().a.b, 1e-6)
    assert actual["b", "c"] is None


def test_kappa_weights_use_observed_label_ranks_unless_labels_are_given(spark):
    pairs_df = metrics.count_label_pairs(
        create_small_df(spark, [(0, 0), (1, 3), (3, 3), (None, 1)], "t int, p int"),
        "t",
        "p",
    )
    assert_close(
        [
            metrics.kappa_from_pairs(pairs_df, labels=labels).first().kappa
            for labels in (None, [0, 1, 2, 3])
        ],
        [0.8, 2 / 3],
    )
    constant_df = create_small_df(
        spark, [(label, 3.2) for label in (0, 1, 2, 0, 3)], "t int, prediction double"
    )
    assert_close(
        metrics.MetricEvaluator(metrics.nearest_class_kappa, "t").evaluate(constant_df),
        0,
    )


def test_fill_and_drop_handle_nulls(spark):
    df = create_small_df(spark, [(1, None), (2, 5.0), (3, None)], "id int, a double")
    filled_df = relational.fill_nulls_from(
        df,
        create_small_df(spark, [(1, 7.0), (2, 7.0)], "id int, a double"),
        "id",
        ["a"],
    )
    assert dict(filled_df.collect()) == {1: 7, 2: 5, 3: None}
    assert dict(relational.drop_where(filled_df, col("a") > 6).collect()) == {
        2: 5,
        3: None,
    }
    with pytest.raises(ValueError, match="must not hold nulls"):
        GroupImputer(["a"], "id").fit(df)
    with pytest.raises(ValueError, match="at most 2 rows"):
        collect_small(df, 2)


def test_stratified_split_is_independent_of_partitioning(spark):
    df = spark.range(300).selectExpr("id", "nullif(id % 3, 0) AS stratum")
    first, second = (
        sorted(
            sampling.stratified_split(input_df, "id", ["stratum"], 0.2, 1)
            .select("id", "split")
            .collect()
        )
        for input_df in (df, df.repartition(3))
    )
    assert first == second
    assert pd.Series(
        [row.id % 3 for row in first if row.split == "test"]
    ).value_counts().tolist() == [20, 20, 20]


def test_classes_are_oversampled_to_target_sizes(spark):
    df = spark.range(20).selectExpr(
        "id", "int(least(id, 1) + id div 12) AS label", "double(id) AS x"
    )
    oversampled = to_pandas(
        sampling.synthetic_rows(
            df, "id", ["x"], "label", sizes={0: 3, 1: 5, 2: 21}, seed=1
        )
    )
    assert oversampled.groupby("label").x.agg(
        ["size", "min", "max"]
    ).values.tolist() == [[3, 0, 0], [11, 1, 11], [21, 12, 19]]

import pickle
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import RDD
from pyspark.sql.functions import col

from cohortflow.models import histograms, subtrees, trees
from cohortflow.models.binning import compute_bin_edges
from cohortflow.models.ensembles import (
    AdaptiveBoosting,
    Forest,
    GradientBoosting,
    feature_importances,
)
from cohortflow.models.learner import fit_models, training_blocks
from cohortflow.operators.encoding import Standardizer
from cohortflow.operators.sampling import replicate_rows
from tests.support import assert_close, to_pandas

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def rows():
    """Return training data with low-cardinality features, so that binning is lossless."""
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(rng.integers(0, 6, (600, 3)).astype(float), columns=FEATURES)
    return pdf.assign(
        id=range(600), fold=np.arange(600) % 2, y=pdf.a * pdf.b + rng.normal(0, 3, 600)
    )


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(pa.Table.from_pandas(rows)).coalesce(2)


def reference_tree_predictions(x, y, weights, depth):
    """Return the fitted values of a greedy weighted regression tree, using exhaustive split search."""
    fitted = np.full(len(y), np.average(y, weights=weights))
    splits = [
        x[:, j] <= value for j in range(x.shape[1]) for value in np.unique(x[:, j])[:-1]
    ]
    if depth and splits:
        left = max(
            splits,
            key=lambda s: sum(
                (weights[mask] @ y[mask]) ** 2 / weights[mask].sum() for mask in (s, ~s)
            ),
        )
        for mask in (left, ~left):
            fitted[mask] = reference_tree_predictions(
                x[mask], y[mask], weights[mask], depth - 1
            )
    return fitted


@pytest.mark.parametrize("fetched_cells", [trees.FETCHED_CELLS, 0])
def test_boosting_matches_reference_trees_per_fold(
    table, rows, monkeypatch, fetched_cells
):
    monkeypatch.setattr(trees, "FETCHED_CELLS", fetched_cells)
    monkeypatch.setattr(trees, "CHECKPOINT_EVERY", 2)
    make_gbt = partial(
        GradientBoosting, features=FEATURES, label="y", depth=2, rate=0.3
    )
    learners = {
        "long": make_gbt(trees=6),
        "short": make_gbt(trees=2),
        "adaptive": AdaptiveBoosting(features=FEATURES, label="y", trees=5, depth=2),
    }
    result = to_pandas(fit_models(learners, table, "fold").transform(table))
    for _, fold in result.groupby("fold"):
        x = fold[FEATURES].to_numpy()
        y = fold.y.to_numpy()
        weights = np.ones(len(fold))
        stages = [np.full(len(y), y.mean())]
        for _ in range(6):
            stages.append(
                stages[-1]
                + 0.3 * reference_tree_predictions(x, y - stages[-1], weights, 2)
            )
        assert_close([fold.short, fold.long], [stages[2], stages[6]], 1e-5)

        predictions, tree_weights = [], []
        for _ in range(5):
            predictions.append(reference_tree_predictions(x, y, weights, 2))
            losses = np.abs(predictions[-1] - y) / np.abs(predictions[-1] - y).max()
            tree_weights.append(np.log(1 / np.average(losses, weights=weights) - 1))
            weights = weights * np.exp(tree_weights[-1] * losses)
        assert_close(
            fold.adaptive,
            np.quantile(
                predictions, 0.5, axis=0, weights=tree_weights, method="inverted_cdf"
            ),
        )


def test_boosting_starts_at_the_mean_and_shrinks_the_first_tree(spark):
    df = spark.range(40, numPartitions=2).selectExpr(
        "id", "id % 2 AS a", "100 * a AS y"
    )
    result = to_pandas(
        GradientBoosting(features=["a"], label="y", trees=1, rate=0.07)
        .fit(df)
        .transform(df)
    )
    assert_close(result.prediction, np.where(result.a, 53.5, 46.5))


def test_deep_boosting_matches_with_and_without_task_local_subtrees(table, monkeypatch):
    learner = GradientBoosting(
        features=FEATURES, label="y", trees=3, depth=6, per_split=2, min_leaf=3
    )
    task_local_df = (
        learner.fit(table).transform(table).withColumnRenamed("prediction", "by_tasks")
    )
    monkeypatch.setattr(subtrees, "TWIG_ROWS", 0)
    result = to_pandas(learner.fit(table).transform(task_local_df))
    assert_close(result.prediction, result.by_tasks)


@pytest.mark.parametrize("parts", [1, 6])
def test_training_blocks_split_each_group_across_partitions(table, parts):
    sizes = dict.fromkeys(range(parts), 600 // parts)
    blocks = training_blocks(
        table.selectExpr("*", f"int(id % {parts}) AS _part"),
        FEATURES,
        "id",
        sizes,
        1,
        len,
    )
    partitions = blocks.glom().collect()
    assert (
        len(partitions) >= 4
        and all(partitions)
        and sum(n for partition in partitions for _, n in partition) == 600
    )
    assert (
        max(n / sizes[group] for partition in partitions for group, n in partition)
        < 0.65
    )


def test_boosting_recovers_from_cache_eviction(table, monkeypatch):
    learner = GradientBoosting(features=FEATURES, label="y", trees=5, depth=1)
    baseline_df = (
        learner.fit(table)
        .transform(table)
        .withColumnRenamed("prediction", "undisturbed")
    )
    original_apply = trees._Passes.apply

    def evict_cache_then_apply(passes, finished):
        passes.release()
        original_apply(passes, finished)

    monkeypatch.setattr(trees._Passes, "apply", evict_cache_then_apply)
    monkeypatch.setattr(trees, "CHECKPOINT_EVERY", 2)
    result = to_pandas(learner.fit(table).transform(baseline_df))
    assert_close(result.prediction, result.undisturbed)


def test_truncated_forest_matches_standalone_fit_without_histogram_subtraction(
    table, monkeypatch
):
    small = Forest(features=FEATURES, label="y", trees=5, depth=2, min_split=250)
    models = fit_models(
        {
            "shared": small,
            "large": Forest(features=FEATURES, label="y", trees=20, depth=4),
        },
        table,
    )
    monkeypatch.setattr(histograms, "subtracts", lambda bank: False)
    result = to_pandas(
        small.fit(table.repartition(5)).transform(models.transform(table))
    )
    assert_close(result.shared, result.prediction)
    assert (
        (result.large - result.y).std()
        < (result.shared - result.y).std()
        < result.y.std()
    )


def test_default_forest_grows_to_full_depth_regardless_of_subtree_threshold(
    spark, monkeypatch
):
    # Each label exceeds the sum of all smaller label values, so every split separates only the largest few.
    df = spark.range(1000, numPartitions=2).selectExpr(
        "id", "id % 50 AS a", "id % 7 AS b", "pow(2, id % 50) AS y"
    )
    forest = Forest(features=["a", "b"], label="y", trees=3, bins=64)
    baseline_model = forest.fit(df)
    assert len(list(baseline_model.only_fit().parts[0].trees.levels())) > 10
    monkeypatch.setattr(subtrees, "SUBTREE_SHARE", 1)
    baseline_df = baseline_model.transform(df).withColumnRenamed("prediction", "first")
    result = to_pandas(forest.fit(df).transform(baseline_df))
    assert_close([result["first"], result.prediction], [result.y, result.y])


@pytest.mark.parametrize(
    "settings",
    [{"label": "y", "per_split": 2}, {"label": "pmod(floor(y), 3)", "classes": 3}],
)
def test_dataframe_backed_forest_matches_in_memory_forest(table, monkeypatch, settings):
    make_forest = partial(Forest, features=FEATURES, depth=7, min_split=6, **settings)
    in_memory = fit_models(
        {"few": make_forest(trees=3), "many": make_forest(trees=20)}, table, "fold"
    )
    monkeypatch.setattr(subtrees, "TOP_DEPTH", 2)
    stored = fit_models(
        {"stored_few": make_forest(trees=3), "stored_many": make_forest(trees=20)},
        table,
        "fold",
    )
    assert stored.pick("stored_few").only_fit().parts[0].subtrees.count() > 40
    result = to_pandas(
        stored.transform(in_memory.transform(table.withColumn("fold", col("id") % 3)))
    )
    assert_close(result[["stored_few", "stored_many"]], result[["few", "many"]])
    assert result.many.isna().equals(result.fold == 2) and not result.few.equals(
        result.many
    )


def test_collected_bytes_for_full_depth_forest_do_not_scale_with_row_count(
    spark, monkeypatch
):
    collected_bytes = []
    original_collect = RDD.collect

    def spy_collect(rdd):
        collected_bytes.append(len(pickle.dumps(results := original_collect(rdd))))
        return results

    def count_collected_bytes_and_stored_nodes(num_rows):
        columns = [f"pmod(hash(id, '{name}'), 30) AS {name}" for name in FEATURES]
        df = spark.range(num_rows, numPartitions=2).selectExpr(
            "id", *columns, "a + b + c + hash(id) % 9 AS y"
        )
        collected_bytes.clear()
        subtrees_df = (
            Forest(features=FEATURES, label="y", trees=4)
            .fit(df)
            .only_fit()
            .parts[0]
            .subtrees
        )
        return (
            sum(collected_bytes),
            subtrees_df.selectExpr("sum(size(value))").first()[0],
        )

    monkeypatch.setattr(RDD, "collect", spy_collect)
    small = count_collected_bytes_and_stored_nodes(1000)
    large = count_collected_bytes_and_stored_nodes(20_000)
    assert large[0] < 1.5 * small[0] < 10_000 and large[1] > 10 * small[1]


def test_feature_importances_equal_explained_variance_ratios(spark, monkeypatch):
    df = spark.range(4000, numPartitions=2).selectExpr(
        "id", "id % 2 AS a", "id % 5 AS b", "id % 7 AS c"
    )
    forest = Forest(features=FEATURES, label="8 * a + b", trees=10)
    baseline_importances = feature_importances(forest.fit(df))
    monkeypatch.setattr(subtrees, "SUBTREE_SHARE", 1)
    assert baseline_importances == pytest.approx(
        {"a": 16 / 18, "b": 2 / 18, "c": 0}, abs=0.003
    )
    assert feature_importances(forest.fit(df)) == pytest.approx(baseline_importances)


def test_forest_learns_rare_binary_feature_with_either_encoding(spark):
    df = spark.range(12_000, numPartitions=2).selectExpr(
        "id", "int(id % 50 = 0) AS rare", "1 - rare AS common"
    )
    learners = {
        f"by_{name}": Forest(features=[name], label="100 * rare", trees=3)
        for name in ("rare", "common")
    }
    result = to_pandas(fit_models(learners, df).transform(df))
    assert_close([result.by_rare, result.by_common], [100 * result.rare] * 2)


def test_bin_edges_separate_dominant_value_from_adjacent_rare_values():
    edges = compute_bin_edges(np.r_[-1.0, np.zeros(300), np.arange(1, 200)], 8)
    assert len(edges) < 8 and {-0.5, 0.5} < set(edges)


def test_min_split_uses_unweighted_row_count(spark):
    df = spark.range(2, numPartitions=1).selectExpr("id", "id AS a", "10 * id AS y")
    learners = {
        f"from_{size}": Forest(features=["a"], label="y", trees=30, min_split=size)
        for size in (2, 3)
    }
    result = to_pandas(fit_models(learners, df).transform(df))
    assert result.from_2.nunique() == 2 and result.from_3.nunique() == 1


def test_bins_are_computed_per_fold(spark):
    df = spark.range(400, numPartitions=2).selectExpr(
        "id", "int(id >= 200) AS fold", "id % 4 + 1000 * fold AS a"
    )
    learner = GradientBoosting(
        features=["a"], label="a", trees=1, depth=2, rate=1.0, bins=4
    )
    result = to_pandas(fit_models({"prediction": learner}, df, "fold").transform(df))
    assert_close(result.prediction, result.a)

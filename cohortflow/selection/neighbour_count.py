"""Tune k for a k-nearest-neighbours classifier."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    posexplode,
    stddev_pop,
)

from cohortflow.models.neighbours import TrainingNeighbours, running_majority
from cohortflow.operators.neighbours import NeighbourSearch
from cohortflow.operators.relational import desc_score, position


def search_neighbour_count(
    df: DataFrame, key: str, features: Sequence[str], label: str, max_k: int
) -> DataFrame:
    """Return the cross-validated majority-vote accuracy for each ``k`` up to ``max_k``.

    ``df`` must already be expanded by fold and imputed. The search for the largest k is reused for all smaller values.
    """
    train_df = df.where("NOT held_out")
    index = TrainingNeighbours(
        train_df,
        key,
        features,
        [label],
        NeighbourSearch(max_k),
        standardize=False,
        by="fold",
    )
    predictions_by_k = running_majority(index.values(label), max_k).alias("verdicts")
    scored_df = index.attach(df.where("held_out")).select(
        "fold", label, predictions_by_k
    )
    predictions_df = scored_df.select(
        "fold", label, posexplode("verdicts").alias("place", "verdict")
    )
    predictions_df = predictions_df.withColumn("k", col("place") + 1)
    is_correct = col("verdict") == col(label)
    class_counts_df = predictions_df.groupBy("k", "fold", label).agg(
        count("*").alias("n"), count_if(is_correct).alias("hits")
    )
    fold_scores_df = class_counts_df.groupBy("k", "fold").agg(
        expr("sum(hits) / sum(n) AS share"), expr("avg(hits / n) AS recall")
    )
    scores_df = fold_scores_df.groupBy("k").agg(
        avg("share").alias("accuracy"),
        stddev_pop("share").alias("accuracy_sd"),
        avg("recall").alias("balanced_accuracy"),
    )
    return scores_df.withColumn(
        "is_best", position(desc_score("balanced_accuracy", 9), "k") == 1
    )

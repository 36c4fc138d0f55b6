"""Validation metrics for linear models. All fits and scores use per-fold summaries computed in a single pass."""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, explode, expr, lit, sequence

from cohortflow.functions.hashing import md5_bucket
from cohortflow.models.learner import get_input_columns
from cohortflow.models.linear import RANK_TOLERANCE, Linear
from cohortflow.operators.summaries import Summary, summarize, training_summaries
from cohortflow.runtime import create_small_df


def _r_squared(mse: float, summary: Summary, target: str) -> float | None:
    [variance] = summary.variances([target])
    return 1 - mse / variance if variance > 0 else None


def mean_imputed_folds(
    fold_summaries: Mapping[int, Summary],
) -> Iterator[tuple[int, Summary, Summary]]:
    """Yield each fold id with its train and test summaries, imputing nulls in both with the training means."""
    for fold_id, train in training_summaries(fold_summaries).items():
        yield fold_id, train.filled_from(train), fold_summaries[fold_id].filled_from(
            train
        )


def fold_errors(
    df: DataFrame, models: Mapping[str, Linear], fold_col: Column
) -> DataFrame:
    """Return ``n``, ``mse``, ``rmse`` and ``r2`` per model and fold, plus the mean and population stddev of RMSE."""
    features, labels = get_input_columns(list(models.values()))
    fold_summaries = summarize(df, [*features, *labels], fold_col)
    rows = []
    for name, model in models.items():
        mse_by_fold = {
            fold_id: model.solve(train).mse(test, model.label)
            for fold_id, train, test in mean_imputed_folds(fold_summaries)
        }
        rmses = np.sqrt(list(mse_by_fold.values()))
        for fold_id, summary in fold_summaries.items():
            scores = [None] * 5
            if (mse := mse_by_fold.get(fold_id)) is not None:
                scores = [
                    mse,
                    math.sqrt(mse),
                    _r_squared(mse, summary, model.label),
                    rmses.mean(),
                    rmses.std(),
                ]
            rows.append((name, fold_id, summary.count, *scores))
    schema = "model string, fold int, n long, mse double, rmse double, r2 double, mean_rmse double, sd_rmse double"
    return create_small_df(df.sparkSession, rows, schema)


def out_of_fold_predictions(
    df: DataFrame, model: Linear, output_col: str = "prediction"
) -> DataFrame:
    """Add out-of-fold predictions based on the ``fold`` column, imputing null features with the training means."""
    cases = [
        f"WHEN {fold_id} THEN {model.solve(train.filled_from(train)).sql(train.observed_means(model.features))}"
        for fold_id, train in training_summaries(
            summarize(df, [*model.features, model.label], "fold")
        ).items()
    ]
    return df.withColumn(
        output_col,
        expr(f"CASE fold {' '.join(cases)} END" if cases else "double(NULL)"),
    )


def incremental_feature_errors(
    df: DataFrame, features: Sequence[str], target: str, held_out: Column
) -> DataFrame:
    """Return the held-out least-squares ``mse`` as each feature is added, imputing nulls with the training means."""
    splits = {
        fold_id: (train, test)
        for fold_id, train, test in mean_imputed_folds(
            summarize(df, [*features, target], held_out)
        )
    }

    def compute_mse(num_features):
        train, test = splits[1]
        return (
            Linear(features=features[:num_features], label=target)
            .solve(train)
            .mse(test, target)
        )

    rows = [
        (num_features, name, compute_mse(num_features) if splits else None)
        for num_features, name in enumerate(features, 1)
    ]
    return create_small_df(
        df.sparkSession, rows, "position int, feature string, mse double"
    )


def repeated_split_scores(
    df: DataFrame,
    key: str,
    models: Mapping[str, Linear],
    repeats: int,
    num_buckets: int = 5,
) -> DataFrame:
    """Return each model's mean train and test scores over repeated random splits of complete rows.

    Each split holds out one of ``num_buckets`` hash buckets. A split is skipped if the target is constant in the
    train or test set, or if its least-squares fit is not unique.
    """
    features, [target] = get_input_columns(list(models.values()))
    repeated_df = df.withColumn("_repeat", explode(sequence(lit(1), lit(repeats))))
    is_test = md5_bucket(concat_ws(":", "_repeat", key), num_buckets) == 0
    summaries = summarize(
        repeated_df, [*features, target], 2 * col("_repeat") + is_test.cast("int")
    )

    def is_valid_split(train, test):
        if not (
            train
            and test
            and train.variances([target])[0]
            and test.variances([target])[0]
        ):
            return False
        return np.linalg.matrix_rank(
            train.centred(features), rtol=RANK_TOLERANCE
        ) == len(features)

    def score_split(model, train, test):
        fit = model.solve(train)
        errors = [fit.mse(summary, target) for summary in (train, test)]
        return [
            *errors,
            *(
                _r_squared(mse, summary, target)
                for mse, summary in zip(errors, (train, test))
            ),
        ]

    splits = [
        (summaries.get(2 * repeat), summaries.get(2 * repeat + 1))
        for repeat in range(1, repeats + 1)
    ]
    splits = [split for split in splits if is_valid_split(*split)]
    rows = [
        (
            name,
            len(splits),
            *(
                np.mean([score_split(model, *split) for split in splits], axis=0)
                if splits
                else [None] * 4
            ),
        )
        for name, model in models.items()
    ]
    schema = "model string, repeats int, train_mse double, test_mse double, train_r2 double, test_r2 double"
    return create_small_df(df.sparkSession, rows, schema)

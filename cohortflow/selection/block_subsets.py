"""Best-subset selection: cross-validate a linear model on every subset of feature blocks (instruments)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from cohortflow.functions.columns import quote, to_double_array
from cohortflow.models.linear import fit_intercept, ridge_slopes
from cohortflow.operators.matrices import to_matrix_blocks, reduce_by_key
from cohortflow.operators.summaries import Summary, condense

MAX_BLOCKS = 14

# Each task solves all subsets whose masks differ only in this many low-order bits.
BLOCKS_PER_TASK = 6


def subset_errors(
    df: DataFrame,
    blocks: Sequence[Sequence[str]],
    target: str,
    fold_col: Column,
    num_folds: int,
) -> DataFrame:
    """Return the complete-case row count ``n`` and cross-validated ``mean_mse`` for each ``block_mask``.

    Bit i of the mask represents ``blocks[i]``. The error is null if any fold is empty.

    The input is scanned once and aggregated by fold and set of complete blocks, so the block count bounds the number
    of summaries. Each summary is then sent to the tasks whose subsets can use it.
    """
    if len(blocks) > MAX_BLOCKS:
        raise ValueError(f"Searching every subset is limited to {MAX_BLOCKS} blocks.")
    columns = (*(name for block in blocks for name in block), target)
    not_null_conditions = [
        " AND ".join(f"{quote(name)} IS NOT NULL" for name in block) for block in blocks
    ]
    complete_mask = expr(
        " + ".join(
            f"if({condition}, {1 << bit}, 0)"
            for bit, condition in enumerate(not_null_conditions)
        )
    )
    masks_per_task = 1 << min(BLOCKS_PER_TASK, len(blocks))
    start_masks = range(0, 1 << len(blocks), masks_per_task)

    def condense_batch(matrix):
        return condense(np.column_stack([np.ones(len(matrix)), np.nan_to_num(matrix)]))

    def replicate_to_tasks(item):
        mask, _ = divmod(item[0], num_folds)
        return [
            (start // masks_per_task, item)
            for start in start_masks
            if start & mask == start
        ]

    def solve_task(item):
        task_id, summaries = item
        masks = range(task_id * masks_per_task, (task_id + 1) * masks_per_task)
        return _solve_subsets(
            masks,
            sorted(summaries, key=lambda summary: summary[0]),
            blocks,
            columns,
            num_folds,
        )

    spark = df.sparkSession
    summaries = reduce_by_key(
        to_matrix_blocks(
            df,
            to_double_array(columns),
            complete_mask * num_folds + fold_col,
            condense_batch,
        ),
        condense,
    )
    results_rdd = (
        summaries.flatMap(replicate_to_tasks)
        .groupByKey(len(start_masks), int)
        .flatMap(solve_task)
    )
    subsets_df = spark.range(1 << len(blocks)).selectExpr("int(id) AS block_mask")
    return subsets_df.join(
        results_rdd.toDF("block_mask int, n long, mean_mse double"),
        "block_mask",
        "left",
    ).fillna(0, "n")


def _solve_subsets(
    masks: Iterable[int],
    summaries: Sequence[tuple],
    blocks: Sequence[Sequence[str]],
    columns: tuple,
    num_folds: int,
) -> Iterator[tuple]:
    factors = np.vstack([factor for _, factor in summaries])
    complete_masks, fold_ids = np.divmod(
        np.concatenate([np.full(len(factor), key) for key, factor in summaries]),
        num_folds,
    )
    target = columns[-1]
    for mask in masks:
        features = [
            name
            for bit, block in enumerate(blocks)
            if mask >> bit & 1
            for name in block
        ]
        subset_columns = (*features, target)
        is_complete = complete_masks & mask == mask
        matrix = factors[is_complete][
            :, [0, *(1 + columns.index(name) for name in subset_columns)]
        ]
        fold_summaries = [
            Summary(subset_columns, condense(matrix[fold_ids[is_complete] == fold_id]))
            for fold_id in range(num_folds)
        ]
        counts = [summary.count for summary in fold_summaries]
        errors = []
        for test in fold_summaries if all(counts) else []:
            train = Summary.combine(
                summary for summary in fold_summaries if summary is not test
            )
            slopes = ridge_slopes(
                train.centred(features), train.centred([target])[:, 0]
            )
            errors.append(
                fit_intercept(train, features, target, slopes).mse(test, target)
            )
        yield mask, sum(counts), sum(errors) / num_folds if errors else None

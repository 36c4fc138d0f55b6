"""Conversions between Spark rows and NumPy matrices, processing one bounded Arrow batch at a time.

Many operators process several groups of a table at once, typically cross-validation folds, identified by a small
integer column ``by``. If it is omitted, all rows belong to group 0.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit

from cohortflow.functions.columns import as_column

# Partial results from up to this many partitions are collected directly; above that, executors merge them first.
DIRECT_MERGE_PARTITIONS = 16


def group_id_column(by: Column | str | None) -> Column:
    """Return each row's integer group ID, or 0 if ``by`` is None."""
    return lit(0) if by is None else as_column(by).cast("int")


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length Arrow lists to matrix rows, mapping null to NaN."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lists.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(lists), -1 if len(lists) else 0)
    )


def matrix_to_arrow(matrix: np.ndarray) -> pa.Array:
    """Convert matrix rows to Arrow lists, mapping NaN to null."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, pa.array(matrix.ravel(), pa.float64(), from_pandas=True)
    )


def group_indices_by_label(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return a ``(label, row_indices)`` pair for each distinct label."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts = np.unique(labels[order], return_index=True)
    return zip(unique_labels.tolist(), np.split(order, starts[1:]))


def map_rows(
    function: Callable[[int, np.ndarray], np.ndarray | None],
    values: Column,
    width: int,
    by: Column | str | None = None,
) -> Column:
    """Map each row's ``values`` to an array of ``width`` doubles using ``function(group_id, matrix)``.

    If ``function`` returns None, the arrays for those rows are filled with nulls.
    """

    @arrow_udf("array<double>")
    def map_batch(group_ids: pa.Array, rows: pa.Array) -> pa.Array:
        matrix = to_matrix(rows)
        results = np.full((len(matrix), width), np.nan)
        for group_id, indices in group_indices_by_label(group_ids.to_numpy()):
            results[indices] = function(group_id, matrix[indices])
        return matrix_to_arrow(results)

    return map_batch(group_id_column(by), values)


def to_matrix_blocks(
    df: DataFrame,
    values: Column,
    by: Column | str | None,
    prepare: Callable[[np.ndarray], object],
) -> RDD:
    """Return a ``(group_id, prepare(matrix))`` pair for each group in each Arrow batch.

    The result is an RDD because callers merge arrays rather than rows, and iterative algorithms scan the cached
    blocks hundreds of times, so planning a query per iteration would cost more than the scan itself.
    """

    def prepare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["values"])
            blocks = [
                (group_id, prepare(matrix[indices]))
                for group_id, indices in group_indices_by_label(
                    batch["part"].to_numpy()
                )
            ]
            yield pa.record_batch({"blocks": [pickle.dumps(blocks)]})

    rows = df.select(group_id_column(by).alias("part"), values.alias("values"))
    return rows.mapInArrow(prepare_batches, "blocks binary").rdd.flatMap(
        lambda row: pickle.loads(row.blocks)
    )


def reduce_by_key(
    pairs: RDD, merge: Callable, max_tasks: int = DIRECT_MERGE_PARTITIONS
) -> RDD:
    """Reduce by key, salting RDDs with many partitions so that no task receives a value from every partition.

    RDDs with few partitions are reduced in one stage instead of two, using at most ``max_tasks`` tasks.
    """
    num_partitions = pairs.getNumPartitions()
    if num_partitions <= DIRECT_MERGE_PARTITIONS:
        return pairs.reduceByKey(
            merge, min(pairs.context.defaultParallelism, max_tasks)
        )
    num_salts = math.isqrt(num_partitions)
    salted = pairs.mapPartitionsWithIndex(
        lambda index, items: (((key, index % num_salts), value) for key, value in items)
    )
    return (
        salted.reduceByKey(merge, num_salts)
        .map(lambda item: (item[0][0], item[1]))
        .reduceByKey(merge, num_salts)
    )


def collect_by_key(pairs: RDD, merge: Callable) -> dict:
    """Reduce by key and collect the result to the driver. Assumes fixed-size values and a bounded set of keys."""

    def merge_by_key(items):
        totals = {}
        for key, value in items:
            totals[key] = merge(totals[key], value) if key in totals else value
        return totals

    if pairs.getNumPartitions() > DIRECT_MERGE_PARTITIONS:
        return reduce_by_key(pairs, merge).collectAsMap()
    return merge_by_key(
        pairs.mapPartitions(lambda items: merge_by_key(items).items()).collect()
    )

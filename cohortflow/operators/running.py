"""Running aggregates over groups too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, greatest, least, lit

# Maps each kind of aggregate to (aggregate function, function that merges two partial results).
_AGGREGATE_FUNCTIONS = {
    "min": (F.min, least),
    "max": (F.max, greatest),
    "sum": (
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    ),
}

Aggregates = Mapping[str, tuple[str, Column]]


def with_running_aggregates(
    df: DataFrame,
    partition_by: Sequence[str],
    chunk_col: str,
    order_by: Sequence[str],
    earlier: Aggregates | None = None,
    later: Aggregates | None = None,
    *,
    small_chunks: bool = False,
) -> DataFrame:
    """Add aggregates over all ``earlier`` or all ``later`` rows in each row's group, excluding the current row.

    Each aggregate is ``name: (kind, value)``, where kind is ``min``, ``max`` or ``sum``; an empty frame gives
    null, null and 0 respectively. ``chunk_col`` divides a group into contiguous ranges of ``order_by``. Rows are
    only sorted within their chunk, and other chunks contribute one summary row each, so a skewed group is spread
    over many tasks. ``partition_by`` and ``chunk_col`` must not contain nulls, and ``df`` is read twice. Set
    ``small_chunks`` when there may be nearly as many summaries as rows, so that neither side is broadcast.
    """
    keys = [*partition_by, chunk_col]
    chunk_aggs = []
    cross_chunk_aggs = []
    output_cols = {}
    for aggregates, direction in ((earlier or {}, asc), (later or {}, desc)):
        preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
        cross_chunk_window = preceding.partitionBy(*partition_by).orderBy(
            direction(chunk_col)
        )
        chunk_window = preceding.partitionBy(*keys).orderBy(*map(direction, order_by))
        for name, (kind, value) in aggregates.items():
            aggregate, combine = _AGGREGATE_FUNCTIONS[kind]
            chunk_aggs.append(aggregate(value).alias(name))
            cross_chunk_aggs.append(
                aggregate(name).over(cross_chunk_window).alias(name)
            )
            output_cols[name] = combine(col(name), aggregate(value).over(chunk_window))
    summaries = df.groupBy(*keys).agg(*chunk_aggs).select(*keys, *cross_chunk_aggs)
    return df.join(
        summaries.hint("merge") if small_chunks else summaries, keys
    ).withColumns(output_cols)

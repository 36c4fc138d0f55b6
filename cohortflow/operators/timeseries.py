"""Resampling, gap filling and coverage for many irregular time series.

A bucket table has one row per series key and recorded ``bucket`` (see ``functions.clock``). Gaps are measured
by subtracting bucket numbers, so empty buckets are only generated where the output requires them.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    row_number,
    sequence,
    struct,
    when,
)

from cohortflow.functions.clock import floor_div
from cohortflow.functions.columns import as_column
from cohortflow.functions.rowwise import magnitude
from cohortflow.operators.running import with_running_aggregates
from cohortflow.runtime import checkpoint, repartition_for_sort

# Maximum number of consecutive buckets of one series that are sorted or generated together.
CHUNK_BUCKETS = 4096


def resample(
    samples: DataFrame, key: str, bucket: Column, columns: Sequence[str]
) -> DataFrame:
    """Compute the row count ``samples`` and each column's mean, ignoring nulls, per series and bucket."""
    means = [avg(as_column(name)).alias(name) for name in columns]
    return samples.groupBy(key, bucket.alias("bucket")).agg(
        count("*").alias("samples"), *means
    )


def require_min_samples(value_col: str, min_samples: int) -> Column:
    """Return a bucket's value if it has at least ``min_samples`` samples, otherwise null."""
    return when(col("samples") >= min_samples, as_column(value_col))


def summed_magnitude(
    samples: DataFrame, key: str, bucket: Column, axes: Mapping[str, str]
) -> DataFrame:
    """Sum each axis under its alias per series and bucket, and add the ``magnitude`` of these sums."""
    sums = [F.sum(as_column(source)).alias(name) for name, source in axes.items()]
    summed = samples.groupBy(key, bucket.alias("bucket")).agg(
        count("*").alias("samples"), *sums
    )
    return summed.withColumn("magnitude", magnitude(list(axes)))


def _with_series_aggregates(
    buckets: DataFrame, key: str, earlier: Mapping, later: Mapping
) -> DataFrame:
    chunked = buckets.withColumn("_chunk", floor_div("bucket", CHUNK_BUCKETS))
    chunked = repartition_for_sort(chunked, buckets.count(), key, "_chunk")
    later = {**later, "next_bucket": ("min", col("bucket"))}
    return with_running_aggregates(
        chunked, [key], "_chunk", ["bucket"], earlier, later
    ).drop("_chunk")


def with_gap_runs(buckets: DataFrame, key: str, value_col: str) -> DataFrame:
    """Annotate each bucket with its run: one non-null value and the null or empty buckets that follow it.

    Adds ``run_id`` (running count of non-null values), ``run_size`` in buckets, ``run_value`` (null before the first
    non-null value), ``run_closed`` (a non-null value follows) and ``next_bucket`` (the next recorded bucket).
    ``buckets`` is read more than once, so checkpoint it if it is expensive to compute.
    """
    bucket = col("bucket")
    has_value = as_column(value_col).isNotNull()
    reading = when(has_value, struct(bucket, as_column(value_col).alias("value")))
    windowed = _with_series_aggregates(
        buckets,
        key,
        earlier={
            "_known": ("sum", has_value.cast("long")),
            "_reading": ("max", reading),
            "_first": ("min", bucket),
        },
        later={
            "_next_known": ("min", when(has_value, bucket)),
            "_last": ("max", bucket),
        },
    )
    latest_reading = coalesce(reading, "_reading")
    run_start = coalesce(latest_reading["bucket"], "_first", bucket)
    run_end = coalesce("_next_known", coalesce("_last", bucket) + 1)
    return windowed.select(
        *map(as_column, buckets.columns),
        (col("_known") + has_value.cast("long")).alias("run_id"),
        (run_end - run_start).alias("run_size"),
        latest_reading["value"].alias("run_value"),
        col("_next_known").isNotNull().alias("run_closed"),
        "next_bucket",
    )


def densify(
    buckets: DataFrame,
    defaults: Mapping[str, Column | float | None],
    condition: Column | None = None,
) -> DataFrame:
    """Insert the empty buckets between each row and its ``next_bucket``, optionally only where ``condition`` holds.

    New rows take the values in ``defaults`` and inherit all other columns from the preceding recorded bucket.
    """
    recorded = col("_recorded")
    gap_end = col("next_bucket") - 1
    last_bucket = coalesce(
        gap_end if condition is None else when(condition, gap_end), recorded
    )
    # Explode in two steps to bound the size of the generated arrays, however long the gap.
    chunks = buckets.withColumnRenamed("bucket", "_recorded").withColumn(
        "_from", explode(sequence(recorded, last_bucket, lit(CHUNK_BUCKETS)))
    )
    chunk_end = least(col("_from") + (CHUNK_BUCKETS - 1), last_bucket)
    grid = chunks.withColumn("bucket", explode(sequence("_from", chunk_end)))
    values = {
        name: when(col("bucket") == recorded, as_column(name)).otherwise(fill)
        for name, fill in defaults.items()
    }
    return grid.withColumns(values).drop("_recorded", "_from", "next_bucket")


def in_short_run(max_gap: int) -> Column:
    """Return whether a bucket's run is no longer than one non-null value plus ``max_gap`` missing ones."""
    return col("run_size") <= max_gap + 1


def fill_forward(value_col: str, max_gap: int) -> Column:
    """Forward-fill gaps of at most ``max_gap`` buckets. Longer gaps stay entirely null."""
    return coalesce(as_column(value_col), when(in_short_run(max_gap), col("run_value")))


def fill_constant(
    value_col: str, max_gap: int, min_samples: int = 0, fill_value: float = 0.0
) -> Column:
    """Fill short gaps with ``fill_value``, only in buckets that have at least ``min_samples`` rows."""
    fillable = in_short_run(max_gap) & (col("samples") >= min_samples)
    return coalesce(as_column(value_col), when(fillable, fill_value))


def slot_coverage(
    samples: DataFrame, key: str, slot: Column, observed: Column, slots_per_bucket: int
) -> DataFrame:
    """Compute ``slots``, ``observed_slots`` and ``mean_run_size`` for every bucket in a series' span.

    A run is an observed slot plus the unobserved slots after it. A bucket's observed slots are stored as a
    bitmask, so only one row per bucket is shuffled and no per-slot rows are generated.
    """
    if not 0 < slots_per_bucket < 64:
        raise ValueError("A bucket must hold between 1 and 63 slots.")
    bucket_start = f"bucket * {slots_per_bucket}"
    masks = (
        samples.select(key, slot.alias("slot"), observed.alias("observed"))
        .groupBy(key, floor_div("slot", slots_per_bucket).alias("bucket"))
        .agg(
            F.min("slot").alias("first_slot"),
            (F.max("slot") + 1).alias("end_slot"),
            expr(
                f"bit_or(if(observed, shiftleft(1L, int(pmod(slot, {slots_per_bucket}))), NULL))"
            ).alias("mask"),
        )
    )
    buckets = masks.selectExpr(
        "*",
        "bigint(coalesce(bit_count(mask), 0)) AS observed_slots",
        f"{bucket_start} + bit_count((mask & -mask) - 1) AS first_observed",
        f"{bucket_start} + length(bin(mask)) - 1 AS last_observed",
        # A run inside the bucket contributes its length once per slot, i.e. its length squared.
        "aggregate(slice(split(bin(mask), '1'), 2, bit_count(mask) - 1), 0,"
        " (total, zeros) -> total + (length(zeros) + 1) * (length(zeros) + 1)) AS inner_sizes",
    )
    windowed = _with_series_aggregates(
        checkpoint(buckets),
        key,
        earlier={
            "span_start": ("min", col("first_slot")),
            "previous_observed": ("max", col("last_observed")),
        },
        later={
            "span_end": ("max", col("end_slot")),
            "next_observed": ("min", col("first_observed")),
        },
    ).selectExpr(
        "*",
        f"if(span_start IS NULL, first_slot, {bucket_start}) AS low",
        f"if(span_end IS NULL, end_slot, {bucket_start} + {slots_per_bucket}) AS high",
        "coalesce(previous_observed, span_start, first_slot) AS opening_start",
        "coalesce(next_observed, span_end, end_slot) - coalesce(last_observed, opening_start) AS closing_size",
    )
    run_size_sum = """(first_observed - low) * (first_observed - opening_start)
        + inner_sizes
        + (high - last_observed) * closing_size"""
    coverage = windowed.selectExpr(
        "*",
        "high - low AS slots",
        f"coalesce(({run_size_sum}) / slots, closing_size) AS mean_run_size",
    )
    grid = densify(
        coverage,
        {
            "slots": slots_per_bucket,
            "observed_slots": 0,
            "mean_run_size": col("closing_size"),
        },
    )
    return grid.select(key, "bucket", "slots", "observed_slots", "mean_run_size")


def select_head_tail(
    df: DataFrame, key: str, order: Sequence[str], head: int, tail: int
) -> DataFrame:
    """Select the first and last rows of each series in one scan, with their ``side`` and ``position`` from that end.

    ``order`` lists numeric columns, starting with a period such as the day. Only each batch's head and tail are
    shuffled. They are ranked and filtered per period first, so a long series never lands in a single partition.
    """
    candidates = checkpoint(
        df.mapInArrow(partial(_batch_head_tail, key, order, head, tail), df.schema)
    )
    num_rows = 2 * candidates.count()
    result = candidates.selectExpr(
        "*",
        f"stack(2, 'head', 1, {head}, 'tail', -1, {tail}) AS (side, _sign, _wanted)",
    )
    for group in ([key, "side", order[0]], [key, "side"]):
        window = Window.partitionBy(*group).orderBy(
            *(col("_sign") * col(name) for name in order)
        )
        ranked = repartition_for_sort(result, num_rows, *group).withColumn(
            "position", row_number().over(window)
        )
        result = ranked.where("position <= _wanted")
    return result.drop("_sign", "_wanted")


def _batch_head_tail(
    key: str,
    order: Sequence[str],
    head: int,
    tail: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the head and tail rows of each series within each batch.

    Arrow and Spark sort null and NaN differently, so rows with either in an ``order`` column are always kept.
    """
    for batch in batches:
        has_null = reduce(
            pc.or_, (pc.is_null(batch[name], nan_is_null=True) for name in order)
        )
        sortable = batch.filter(pc.invert(has_null))
        series_ids = (
            sortable[key].dictionary_encode(null_encoding="encode").indices.to_numpy()
        )
        indices = np.lexsort(
            [
                *(
                    sortable[name].to_numpy(zero_copy_only=False)
                    for name in reversed(order)
                ),
                series_ids,
            ]
        )
        sizes = np.bincount(series_ids)
        rows_after = sizes.cumsum().repeat(sizes) - np.arange(len(indices)) - 1
        in_head_or_tail = (rows_after < tail) | (
            rows_after >= sizes.repeat(sizes) - head
        )
        yield from (
            part
            for part in (
                sortable.take(indices[in_head_or_tail]),
                batch.filter(has_null),
            )
            if len(part)
        )

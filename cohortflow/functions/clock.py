"""Expressions for sensor time: a day offset from 1970-01-01 UTC, possibly negative, and nanoseconds since midnight.

A bucket is a clock-aligned interval indexed from the Unix epoch, so indices stay consecutive across midnight.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
)

from cohortflow.functions.columns import as_column

SECONDS_PER_DAY = 86_400
NANOS_PER_SECOND = 10**9
MICROS_PER_SECOND = 10**6


def floor_div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def buckets_per_day(bucket_seconds: int) -> int:
    """Return the number of buckets of the given length in a day."""
    if bucket_seconds <= 0 or SECONDS_PER_DAY % bucket_seconds:
        raise ValueError(
            f"A bucket of {bucket_seconds} seconds does not divide the day."
        )
    return SECONDS_PER_DAY // bucket_seconds


def sample_time(day: Column | str, nanos: Column | str) -> Column:
    """Return the timestamp of a sample, truncated to microseconds."""
    return timestamp_micros(
        as_column(day).cast("long") * (SECONDS_PER_DAY * MICROS_PER_SECOND)
        + floor_div(nanos, 1000)
    )


def bucket_index(day: Column | str, nanos: Column | str, bucket_seconds: int) -> Column:
    """Return the index of the bucket containing a sample."""
    return as_column(day).cast("long") * buckets_per_day(bucket_seconds) + floor_div(
        nanos, bucket_seconds * NANOS_PER_SECOND
    )


def nearest_bucket(
    day: Column | str, nanos: Column | str, bucket_seconds: int
) -> Column:
    """Return the index of the bucket whose start is nearest to a sample, rounding half to even."""
    bucket_nanos = bucket_seconds * NANOS_PER_SECOND
    floor_index = bucket_index(day, nanos, bucket_seconds)
    round_up = (
        2 * pmod(as_column(nanos), lit(bucket_nanos)) + pmod(floor_index, lit(2))
        > bucket_nanos
    )
    return floor_index + round_up.cast("long")


def bucket_start(bucket: Column | str, bucket_seconds: int) -> Column:
    """Return the start timestamp of a bucket."""
    return timestamp_seconds(as_column(bucket) * bucket_seconds)

"""Row-wise expressions computed across columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    coalesce,
    expr,
    lit,
    log,
    try_divide,
    when,
)

from cohortflow.functions.columns import as_column, quote, to_double_array


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across the columns, which may be of any type."""
    null_checks = ", ".join(f"{quote(name)} IS NULL" for name in columns)
    return expr(f"size(array_remove(array({null_checks}), false))")


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across the columns."""
    return len(columns) - null_count(columns)


def null_positions(columns: Sequence[str]) -> Column:
    """Return the 1-based positions of the columns that are null."""
    position_exprs = ", ".join(
        f"if({quote(name)} IS NULL, {position}, 0)"
        for position, name in enumerate(columns, 1)
    )
    return expr(f"array_remove(array({position_exprs}), 0)")


def array_sum(values: Column | str) -> Column:
    """Sum a numeric array, returning null if any element is null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def row_sum(columns: Sequence[str], *, skip_nulls: bool = True) -> Column:
    """Sum the columns. Nulls count as 0 if ``skip_nulls`` is set, and propagate otherwise."""
    return expr(
        " + ".join(
            f"coalesce({quote(name)}, 0)" if skip_nulls else quote(name)
            for name in columns
        )
    )


def row_mean(columns: Sequence[str]) -> Column:
    """Return the mean of the non-null columns, or null if all are null."""
    return try_divide(row_sum(columns), count_non_null(columns))


def magnitude(columns: Sequence[str]) -> Column:
    """Return the Euclidean norm of the columns, or null if any is null."""
    return expr(
        f"sqrt({' + '.join(f'{quote(name)} * {quote(name)}' for name in columns)})"
    )


def threshold_flag(value: Column | str, threshold: float) -> Column:
    """Return 1 at or above the threshold, 0 below it, and null for null input."""
    return (as_column(value) >= threshold).cast("int")


def total_seconds(minutes: Column | str, seconds: Column | str) -> Column:
    """Combine minutes and seconds into total seconds, returning null if either is null."""
    return as_column(minutes) * 60 + as_column(seconds)


def safe_log(value: Column | str, zero_fallback: float = -1.0) -> Column:
    """Return the natural logarithm, with ``zero_fallback`` for zero and null for negative values."""
    value = as_column(value)
    return when(value == 0, zero_fallback).otherwise(log(value))


def row_argmax(values: Column | str | Sequence[str]) -> Column:
    """Return the 0-based index of the first maximum in an array or a list of columns."""
    values = (
        as_column(values)
        if isinstance(values, Column | str)
        else to_double_array(values)
    )
    return (array_position(values, array_max(values)) - 1).cast("int")


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false, so that negating it keeps rows with missing values."""
    return coalesce(condition, lit(False))

"""Helpers for selecting columns and transforming them in bulk.

Wide projections are built as SQL strings: one parsed expression per column plans several times faster
than the same tree built through individual Python API calls.
"""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from numbers import Integral

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import DataType


def columns_by_name(
    columns: Iterable[str],
    *,
    prefix: str | tuple[str, ...] = "",
    suffix: str | tuple[str, ...] = "",
    contains: str = "",
    regex: str = "",
    invert: bool = False,
) -> list[str]:
    """Return the column names that match every filter, or the rest if ``invert`` is set, preserving order."""

    def matches(name):
        return (
            name.startswith(prefix)
            and name.endswith(suffix)
            and contains in name
            and bool(re.search(regex, name))
        )

    return [name for name in columns if matches(name) != invert]


def columns_by_type(
    df: DataFrame, *types: type[DataType], invert: bool = False
) -> list[str]:
    """Return the names of columns of the given types, such as ``NumericType``, or the rest if ``invert`` is set."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, types) != invert
    ]


def require_columns(df: DataFrame, required: Iterable[str], operation: str) -> None:
    """Fail fast with a ``ValueError`` listing any required columns that are missing."""
    existing = set(df.columns)
    missing = [name for name in required if name not in existing]
    if missing:
        raise ValueError(
            f"Cannot {operation}: the table has no column {', '.join(missing)}."
        )


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, so it can contain hyphens, dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a value as a SQL literal. Floats keep full precision, and NaN becomes null."""
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if value is None or math.isnan(value):
        return "NULL"
    if isinstance(value, Integral):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def as_column(column: Column | str) -> Column:
    """Convert an unquoted column name to a ``Column``, passing expressions through unchanged."""
    return col(quote(column)) if isinstance(column, str) else column


def with_sql(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Apply SQL expressions like ``withColumns``: replace existing columns in place and append new ones."""
    names = dict.fromkeys([*df.columns, *expressions])
    return df.selectExpr(
        *(
            f"{expressions[n]} AS {quote(n)}" if n in expressions else quote(n)
            for n in names
        )
    )


def to_double_array(columns: Iterable[str]) -> Column:
    """Combine the columns into one ``array<double>``, preserving nulls."""
    return expr(f"array({', '.join(f'double({quote(name)})' for name in columns)})")


def pack_columns(df: DataFrame, groups: Mapping[str, Sequence[str]]) -> DataFrame:
    """Replace each group of columns with one array column, at the position of the group's first column."""
    array_exprs = {
        columns[0]: f"array({', '.join(map(quote, columns))}) AS {name}"
        for name, columns in groups.items()
    }
    dropped_columns = {name for columns in groups.values() for name in columns[1:]}
    return df.selectExpr(
        *(
            array_exprs.get(name, quote(name))
            for name in df.columns
            if name not in dropped_columns
        )
    )


def melt(
    df: DataFrame,
    columns: Sequence[str],
    id_columns: Sequence[str] = (),
    *,
    name: str = "column_name",
    value: str = "value",
    keep_nulls: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` to long format, so one small aggregation can handle any number of them."""
    id_exprs = [quote(column) for column in id_columns]
    long_df = df.selectExpr(
        *id_exprs,
        f"posexplode(array({', '.join(map(quote, columns))})) AS (_place, _cell)",
    )
    if not keep_nulls:
        long_df = long_df.where("_cell IS NOT NULL")
    return long_df.selectExpr(
        *id_exprs,
        f"array({', '.join(map(literal, columns))})[_place] AS {name}",
        f"_cell AS {value}",
    )

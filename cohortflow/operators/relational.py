"""Join, filter and ranking helpers with null and tie handling beyond the DataFrame built-ins."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, row_number

from cohortflow.functions.columns import as_column, quote, with_sql
from cohortflow.functions.rowwise import holds
from cohortflow.runtime import broadcast_if_small


def union_tables(tables: Mapping[str | int, DataFrame], label: str) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls and storing each table's key in ``label``."""
    labelled = [
        table.select(lit(name).alias(label), "*") for name, table in tables.items()
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def drop_where(df: DataFrame, condition: Column) -> DataFrame:
    """Drop the rows that match the condition. Rows where it evaluates to null are kept."""
    return df.where(~holds(condition))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, for conditions that reference many derived columns.

    Catalyst would push such a filter below the projection and then infer a constraint for every subset of the
    columns, which exhausts memory at about twenty. Wrapping the predicate in ``explode`` keeps it on a single column.
    """
    return (
        df.withColumn("_keep", explode(array(condition))).where("_keep").drop("_keep")
    )


def deduplicate_with_counts(df: DataFrame, output_col: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return df.groupBy(*(expr(quote(column)) for column in df.columns)).agg(
        count("*").alias(output_col)
    )


def with_group_size(
    df: DataFrame, keys: Sequence[str], output_col: str = "group_size"
) -> DataFrame:
    """Add the size of each row's group, or null if any key is null.

    Joins materialised counts instead of using a window, so that Spark can split a skewed group.
    """
    sizes = df.groupBy(*keys).agg(count("*").alias(output_col))
    return df.join(broadcast_if_small(sizes), list(keys), "left")


def fill_nulls_from(
    df: DataFrame, fill_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Fill nulls from the row of ``fill_df`` with the same key. Non-null values are unchanged."""
    fill_values = fill_df.selectExpr(
        quote(key), f"struct({', '.join(map(quote, columns))}) AS _patch"
    )
    fill_exprs = {
        name: f"coalesce({quote(name)}, _patch.{quote(name)})" for name in columns
    }
    return with_sql(df.join(fill_values, key, "left"), fill_exprs).selectExpr(
        *map(quote, df.columns)
    )


def desc_score(score: Column | str, decimals: int | None = None) -> Column:
    """Return a descending sort expression with nulls last, optionally rounding the score to ``decimals``."""
    score = as_column(score)
    return (score if decimals is None else F.round(score, decimals)).desc_nulls_last()


def asc_score(score: Column | str, decimals: int | None = None) -> Column:
    """Return an ascending sort expression with nulls last, optionally rounding the score to ``decimals``."""
    return desc_score(-as_column(score), decimals)


def position(*order_by: Column | str, by: Sequence[str] = ()) -> Column:
    """Return the 1-based row number within each group. Intended for reports, as each group is sorted in one task."""
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by))

"""Nullify or drop invalid values, outliers and sparse columns.

Column statistics are collected up front, one small row per column, and embedded in the query plan as literals,
so each cleaning step is a projection or filter and needs no join.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from cohortflow.functions.columns import as_column, literal, melt, quote, with_sql
from cohortflow.operators import statistics
from cohortflow.operators.relational import drop_where, filter_without_pushdown


def _nullify_where(df: DataFrame, conditions: Mapping[str, str]) -> DataFrame:
    return with_sql(
        df,
        {
            name: f"if({condition}, NULL, {quote(name)})"
            for name, condition in conditions.items()
        },
    )


def nullify_negatives(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace negative values with null."""
    return _nullify_where(df, {name: f"{quote(name)} < 0" for name in columns})


def nullify_sentinel(
    df: DataFrame, columns: Sequence[str], sentinel: float = 0
) -> DataFrame:
    """Replace a sentinel value meaning "not measured" with null."""
    return _nullify_where(
        df, {name: f"{quote(name)} = {literal(sentinel)}" for name in columns}
    )


def mask_sigma_outliers(
    df: DataFrame, columns: Sequence[str], z_threshold: float = 5
) -> DataFrame:
    """Nullify values more than ``z_threshold`` sample standard deviations from the mean, upper tail first.

    Statistics are recomputed before checking the lower tail, so high outliers cannot hide low ones.
    """
    for sign, comparison in ((1, ">"), (-1, "<")):
        stats = statistics.column_stats(
            df, columns, mean=statistics.MEAN_SQL, sd=statistics.SAMPLE_SD_SQL
        )
        bounds = {
            name: row.mean + sign * z_threshold * row.sd
            for name, row in stats.items()
            if row.sd
        }
        df = _nullify_where(
            df,
            {
                name: f"{quote(name)} {comparison} {literal(bound)}"
                for name, bound in bounds.items()
            },
        )
    return df


@dataclass(frozen=True)
class OutlierScreen:
    """Detects outliers by z-score (population standard deviation) and optionally flags negative values."""

    # Maps each column name to its mean and population standard deviation.
    spreads: Mapping[str, tuple[float | None, float | None]]
    negatives: bool = True

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], *, negatives: bool = True
    ) -> "OutlierScreen":
        """Compute each column's mean and standard deviation once, including any outliers."""
        stats = statistics.column_stats(
            df, columns, mean=statistics.MEAN_SQL, sd=statistics.POPULATION_SD_SQL
        )
        return cls(
            {name: (stats[name].mean, stats[name].sd) for name in columns}, negatives
        )

    def count(self, z_threshold: float) -> Column:
        """Count the outliers in each row. Nulls are never outliers."""
        flags = ", ".join(
            f"coalesce({condition}, false)"
            for condition in self._tests(z_threshold).values()
        )
        return expr(f"size(array_remove(array({flags}), false))")

    def mask(self, df: DataFrame, z_threshold: float) -> DataFrame:
        """Replace outliers with null, keeping all rows."""
        return _nullify_where(df, self._tests(z_threshold))

    def drop_rows(self, df: DataFrame, z_threshold: float) -> DataFrame:
        """Drop rows that contain at least one outlier."""
        return filter_without_pushdown(df, self.count(z_threshold) == 0)

    def _tests(self, z_threshold: float) -> dict[str, str]:
        def build_condition(name, mean, sd):
            outlier_sql = (
                f"abs({quote(name)} - {literal(mean)}) > {literal(z_threshold * sd)}"
                if sd
                else "false"
            )
            return (
                f"{outlier_sql} OR {quote(name)} < 0" if self.negatives else outlier_sql
            )

        return {
            name: build_condition(name, *stats) for name, stats in self.spreads.items()
        }


def is_iqr_outlier(df: DataFrame, column: str, iqr_multiplier: float = 1.5) -> Column:
    """Flag values more than ``iqr_multiplier`` interquartile ranges outside the column's exact quartiles."""
    quartiles_df = statistics.exact_quantiles(
        melt(df, [column]), ["column_name"], {"q1": 0.25, "q3": 0.75}
    )
    fences = statistics.with_iqr_fences(quartiles_df, iqr_multiplier).first()
    return (
        ~as_column(column).between(fences.low_fence, fences.high_fence)
        if fences
        else lit(False)
    )


def drop_iqr_outliers(
    df: DataFrame, column: str, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Drop rows where ``column`` is outside its IQR fences. Rows where it is null are kept."""
    return drop_where(df, is_iqr_outlier(df, column, iqr_multiplier))


def drop_sparse_columns(
    df: DataFrame, columns: Sequence[str], *, min_share: float = 0, min_count: int = 0
) -> DataFrame:
    """Drop any of ``columns`` with a non-null fraction below ``min_share`` or a non-null count below ``min_count``."""
    row_count, *non_null_counts = df.selectExpr(
        "count(*)", *(f"count({quote(name)})" for name in columns)
    ).first()
    required_count = max(min_share * row_count, min_count)
    return df.drop(
        *(
            name
            for name, count in zip(columns, non_null_counts)
            if count < required_count
        )
    )

"""Data profiling operators. Columns are unpivoted, so a few small aggregations cover any number of columns.

Rows with a null in any ``by`` column are excluded. Operators that use exact quantiles read their input several times.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    floor,
    inline,
    least,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from cohortflow.functions.classes import digitize
from cohortflow.functions.columns import literal, melt, quote
from cohortflow.functions.rowwise import null_positions, null_count
from cohortflow.operators import statistics
from cohortflow.operators.relational import filter_without_pushdown
from cohortflow.runtime import broadcast_if_small


def _drop_null_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.dropna(subset=list(by)) if by else df


def _values(df: DataFrame, columns: Sequence[str], by: Sequence[str]) -> DataFrame:
    return melt(_drop_null_keys(df, by), columns, by).withColumn(
        "value", col("value").cast("double")
    )


def _share(*partition_by: str) -> Column:
    return col("n") / F.sum("n").over(Window.partitionBy(*partition_by))


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    extra: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Compute the count, sum, mean, standard deviations, range, exact quartiles and mode per group and column.

    ``extra`` adds custom aggregates, for example ``{"skew": F.skewness}``.
    """
    keys = [*by, "column_name"]
    melted = melt(_drop_null_keys(df, by), columns, by, keep_nulls=True).withColumn(
        "value", col("value").cast("double")
    )
    values = melted.where("value IS NOT NULL")
    extra_aggs = {
        name: aggregate(col("value")) for name, aggregate in (extra or {}).items()
    }
    moments = melted.groupBy(*keys).agg(
        count("value").alias("n"),
        F.sum("value").alias("total"),
        expr(statistics.MEAN_SQL).alias("mean"),
        expr(statistics.SAMPLE_SD_SQL).alias("sd"),
        expr(statistics.POPULATION_SD_SQL).alias("sd_population"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
    )
    quartiles = statistics.exact_quantiles(values, keys, statistics.QUARTILES)
    joined = moments.join(quartiles, keys, "left").join(
        statistics.most_frequent(values, keys), keys, "left"
    )
    spread_columns = [
        "sd",
        "sd_population",
        "minimum",
        *statistics.QUARTILES,
        "maximum",
    ]
    return joined.select(
        *keys, "n", "total", "mean", *spread_columns, "most_frequent", *extra_aggs
    )


def box_statistics(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    iqr_factor: float = 1.5,
) -> DataFrame:
    """Compute box plot statistics: exact quartiles, whiskers within the IQR fences and the outlier count."""
    keys = [*by, "column_name"]
    values = _values(df, columns, by)
    fences = statistics.with_iqr_fences(
        statistics.exact_quantiles(values, keys, statistics.QUARTILES), iqr_factor
    )
    is_inlier = col("value").between(col("low_fence"), col("high_fence"))
    return (
        values.join(broadcast_if_small(fences), keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("n"),
            expr(statistics.MEAN_SQL).alias("mean"),
            expr(statistics.SAMPLE_SD_SQL).alias("sd"),
            *(F.max(name).alias(name) for name in statistics.QUARTILES),
            F.min(when(is_inlier, col("value"))).alias("whisker_low"),
            F.max(when(is_inlier, col("value"))).alias("whisker_high"),
            count_if(~is_inlier).alias("outliers"),
        )
    )


def value_frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the count and relative frequency of each non-null ``category`` per group and column."""
    keys = [*by, "column_name"]
    counts = (
        melt(_drop_null_keys(df, by), columns, by, value="category")
        .groupBy(*keys, "category")
        .agg(count("*").alias("n"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("n").alias("total"))
    return counts.join(totals, keys).select(
        *counts.columns, (col("n") / col("total")).alias("share")
    )


def _count_bins(
    values: DataFrame,
    by: Sequence[str],
    bin_index: Column,
    edge_fn: Callable[[Column], Column],
) -> DataFrame:
    bin_col = col("bin")
    edges = [
        edge_fn(bin_col).cast("double").alias("lower_edge"),
        edge_fn(bin_col + 1).cast("double").alias("upper_edge"),
    ]
    binned = values.withColumn("bin", bin_index.cast("long"))
    return binned.groupBy(*by, "column_name", "bin", *edges).agg(count("*").alias("n"))


def histogram_by_count(
    df: DataFrame, columns: Sequence[str], bins: int, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in equal-width bins spanning each column's range. The last bin includes its upper edge."""
    values = _values(df, columns, by)
    low = col("low")
    span = col("high") - col("low")
    ranges = values.groupBy("column_name").agg(
        F.min("value").alias("low"), F.max("value").alias("high")
    )
    scaled_value = coalesce(try_divide(bins * (col("value") - low), span), lit(0.0))
    # The epsilon (half of 1e-9) stops floating-point error from moving a value on a bin edge into the lower bin.
    bin_index = least(floor(scaled_value + 5e-10), lit(bins - 1))
    # The ranges have one row per column, so they are safe to broadcast.
    return _count_bins(
        values.join(broadcast(ranges), "column_name"),
        by,
        bin_index,
        lambda k: low + k * span / bins,
    )


def histogram_by_width(
    df: DataFrame, columns: Sequence[str], width: float, by: Sequence[str] = ()
) -> DataFrame:
    """Count values in fixed-width bins, with bin 0 starting at zero."""
    return _count_bins(
        _values(df, columns, by), by, floor(col("value") / width), lambda k: k * width
    )


def histogram_by_edges(
    df: DataFrame,
    columns: Sequence[str],
    edges: Sequence[float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Count values between the given edges, ignoring out-of-range values. The last bin includes its upper edge."""
    in_range = _values(df, columns, by).where(col("value").between(edges[0], edges[-1]))
    return _count_bins(
        in_range,
        by,
        digitize("value", edges, clip=True),
        lambda k: lit([float(e) for e in edges])[k],
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's null count, non-null count and null fraction, plus the table's total null count."""
    counts_sql = ", ".join(
        f"{literal(name)}, count({quote(name)})" for name in df.columns
    )
    return (
        df.selectExpr("count(*) AS n", f"map({counts_sql}) AS counts")
        .selectExpr(
            "n",
            "counts",
            "aggregate(map_values(counts), 0L, (total, known) -> total + n - known) AS table_nulls",
        )
        .selectExpr(
            "n", "table_nulls", "explode(counts) AS (column_name, non_null_count)"
        )
        .selectExpr(
            "column_name",
            "n - non_null_count AS null_count",
            "non_null_count",
            "try_divide(n - non_null_count, n) AS null_share",
            "table_nulls",
        )
    )


def missing_per_block(
    df: DataFrame, blocks: Mapping[str, Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the distribution of nulls per row for each block of columns, as row counts and shares of the group."""
    block_stats = [
        struct(
            lit(name).alias("block"),
            null_count(columns).alias("missing"),
            lit(len(columns)).alias("block_columns"),
        )
        for name, columns in blocks.items()
    ]
    exploded = _drop_null_keys(df, by).select(*by, inline(array(*block_stats)))
    counts = exploded.groupBy("block", *by, "missing", "block_columns").agg(
        count("*").alias("n")
    )
    return counts.withColumn("share", _share("block", *by))


def response_rates(
    df: DataFrame, items: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the response rate per group and 1-based ``item``, plus each group's mean number of items answered."""
    answer_counts = array(*(count(quote(name)) for name in items))
    group_counts = (
        _drop_null_keys(df, by)
        .groupBy(*by)
        .agg(count("*").alias("n"), answer_counts.alias("answers"))
    )
    return group_counts.selectExpr(
        "*", "posexplode(answers) AS (place, answered)"
    ).selectExpr(
        *by,
        "place + 1 AS item",
        "n",
        "answered",
        "try_divide(answered, n) AS rate",
        "try_divide(aggregate(answers, 0L, (total, each) -> total + each), n) AS mean_items_answered",
    )


def count_removals_by_class(
    df: DataFrame, label: str, rules: Mapping[int | str, Column], rule_col: str
) -> DataFrame:
    """Count the rows in each class before and after applying each removal rule independently."""
    flags = [
        struct(lit(rule).alias(rule_col), predicate.alias("removed"))
        for rule, predicate in rules.items()
    ]
    exploded = _drop_null_keys(df, [label]).select(label, inline(array(*flags)))
    num_rows = count("*")
    num_removed = count_if("removed")
    return exploded.groupBy(rule_col, label).agg(
        num_rows.alias("rows_before"),
        (num_rows - num_removed).alias("rows_after"),
        num_removed.alias("rows_lost"),
    )


def audit_imputation(
    before: DataFrame, after: DataFrame, key: str, items: Sequence[str], total_col: str
) -> DataFrame:
    """Report each incomplete row's missing items, its remaining nulls after imputation, and the change in its total.

    Rows absent from ``after`` are treated as not imputed.
    """
    incomplete = filter_without_pushdown(before, null_count(items) > 0).select(
        key,
        null_positions(items).alias("skipped_items"),
        col(total_col).alias("recorded_total"),
    )
    imputed = after.select(
        key, null_count(items).alias("still_null"), col(total_col).alias("filled_total")
    )
    return incomplete.join(imputed, key, "left").select(
        key,
        "skipped_items",
        size("skipped_items").alias("nulls_before"),
        coalesce("still_null", size("skipped_items")).alias("nulls_after"),
        "recorded_total",
        "filled_total",
        F.round(col("recorded_total") - col("filled_total"), 9).alias("total_change"),
    )

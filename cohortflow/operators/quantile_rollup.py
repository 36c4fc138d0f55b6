"""Approximate per-group and overall quantiles, computed in a single pass over the input.

Spark merges all of a group's sketches in one task, and a grand total requires sketching every row again. This module
splits each group across a bounded number of salt buckets (``lanes``) and converts each sketch to a few weighted
points: a ``value``, a ``weight`` counting the rows it represents, and their group's ``minimum``. Points are merged by
union and compressed to bound their number.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, least, lit, posexplode, when

from cohortflow.functions.columns import literal, quote
from cohortflow.runtime import checkpoint, repartition_for_sort


def rollup_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    by: str,
    probabilities: Mapping[str, float],
    *,
    total_label: str = "all",
    points: int = 400,
    lanes: int = 256,
) -> DataFrame:
    """Compute approximate quantiles and exact ``n``, ``minimum`` and ``maximum`` per ``column_name`` and ``by`` value.

    Grand total rows are labelled ``total_label``. Each quantile is an observed value from its group, with a rank error
    of at most 3 n / ``points``, and is exact for n up to ``points``. Regardless of group size, no task merges more
    than ``lanes`` times ``points`` of a group's values. Nulls are ignored, and groups with no values are omitted.
    """
    sketches = checkpoint(_build_sketches(df, columns, by, points, lanes))
    bucket_keys = ["column_name", "lane"]
    group_points = _to_weighted_points(sketches, points)
    num_rows = sketches.agg(F.sum(least("n", lit(points)))).first()[0] or 0
    rollup_points = _compress_points(
        repartition_for_sort(group_points, num_rows, *bucket_keys), bucket_keys, points
    )
    rollup_points = rollup_points.withColumn("group", lit(total_label))
    combined = group_points.withColumn("is_total", lit(False)).unionByName(
        rollup_points.withColumn("is_total", lit(True))
    )
    keys = ["group", "column_name", "is_total"]
    quantiles = [
        F.min(when(col("reached") >= probability * col("n"), col("value"))).alias(name)
        for name, probability in probabilities.items()
    ]
    summary = (
        _with_cumulative_weight(repartition_for_sort(combined, num_rows, *keys), keys)
        .groupBy(*keys, "n")
        .agg(
            F.min("minimum").alias("minimum"),
            *quantiles,
            F.max("value").alias("maximum"),
        )
    )
    return summary.drop("is_total").withColumnRenamed("group", by)


def _build_sketches(
    df: DataFrame, columns: Sequence[str], by: str, points: int, lanes: int
) -> DataFrame:
    """Build a ``grid`` of evenly spaced quantiles ending at the maximum per ``group``, ``lane`` and ``column_name``."""
    probabilities_sql = ", ".join(literal(i / points) for i in range(1, points + 1))
    sketches_sql = ", ".join(
        f"""struct({literal(name)} AS column_name, count({value}) AS n, min({value}) AS minimum,
            percentile_approx({value}, array({probabilities_sql}), {2 * points}) AS grid)"""
        for name, value in ((name, f"double({quote(name)})") for name in columns)
    )
    # Each task assigns a group to one salt bucket, so a group that spans few partitions produces few sketches.
    salt_sql = (
        f"pmod(bigint(hash({quote(by)})) + spark_partition_id(), {lanes}) AS _lane"
    )
    grouped = df.selectExpr("*", salt_sql).groupBy(
        col(quote(by)).alias("group"), col("_lane").alias("lane")
    )
    return grouped.agg(expr(f"array({sketches_sql}) AS sketches")).select(
        "group", "lane", inline("sketches")
    )


def _to_weighted_points(sketches: DataFrame, points: int) -> DataFrame:
    """Explode each quantile grid into points, weighting each value by its rank minus the previous value's rank."""
    rank_sql = f"(({{}}) * n + {points - 1}) div {points}"
    exploded = sketches.select("*", posexplode("grid").alias("place", "value"))
    weighted = exploded.withColumn(
        "weight", expr(f"{rank_sql.format('place + 1')} - {rank_sql.format('place')}")
    )
    return weighted.where("weight > 0").drop("grid", "place", "n")


def _with_cumulative_weight(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's total weight ``n`` and the cumulative weight ``reached``, ordered by value."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("value")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "reached": F.sum("weight").over(running_window),
            "n": F.sum("weight").over(full_window),
        }
    )


def _compress_points(df: DataFrame, keys: Sequence[str], points: int) -> DataFrame:
    """Compress each group to at most ``points`` weighted points.

    Points are binned by their preceding cumulative weight, and each bin is represented by its maximum value.
    """
    bins = _with_cumulative_weight(df, keys).groupBy(
        *keys, expr(f"(reached - weight) * {points} div n AS cell")
    )
    merged = bins.agg(
        *map(
            expr,
            ["min(minimum) AS minimum", "max(value) AS value", "sum(weight) AS weight"],
        )
    )
    return merged.drop("cell")

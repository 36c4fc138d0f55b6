"""Per-column statistics, exact quantiles and modes, computed without collecting a column into a single task."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, percentile_approx, struct

from cohortflow.functions.columns import literal, melt
from cohortflow.operators.running import with_running_aggregates
from cohortflow.runtime import broadcast_if_small, checkpoint, collect_small

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Aggregates over ``value`` that are exact for a constant column, where floating-point sums would add rounding error.
MEAN_SQL = "if(min(value) = max(value), min(value), avg(value))"
POPULATION_SD_SQL = "if(min(value) = max(value), 0, stddev_pop(value))"
SAMPLE_SD_SQL = (
    "if(min(value) = max(value) AND count(value) > 1, 0, stddev_samp(value))"
)

_SKETCH_ACCURACY = 10_000
_BRACKET_CHUNKS = 256


def column_stats(
    df: DataFrame, columns: Sequence[str], by: str | None = None, **aggregates: str
) -> Mapping:
    """Compute SQL aggregates of ``value`` for each column, keyed by column name or, with ``by``, by (group, name).

    A column without values has None for every aggregate.
    """
    group_cols = [by] if by else []
    stats = defaultdict(lambda: Row(**dict.fromkeys(aggregates)))
    if columns:
        agg_exprs = [expr(sql).alias(name) for name, sql in aggregates.items()]
        for row in collect_small(
            melt(df, columns, group_cols)
            .groupBy(*group_cols, "column_name")
            .agg(*agg_exprs)
        ):
            stats[(row[by], row.column_name) if by else row.column_name] = row
    return stats


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute per-group quantiles of the non-null ``value`` column, interpolated linearly at position p * (n - 1).

    Spark's ``percentile`` keeps all of a group's distinct values in one task. Here a sketch first brackets
    each quantile. A second pass keeps distinct values only inside the brackets and collapses the ranges
    between them to counts, which is enough to derive exact ranks.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds = [
        min(max(p + sign * margin, 0.0), 1.0)
        for p in probabilities.values()
        for sign in (-1, 1)
    ]
    sketch = percentile_approx("value", bounds, _SKETCH_ACCURACY)
    brackets = df.groupBy(*keys).agg(sketch.alias("ends"), count("*").alias("n"))
    lower_idx = range(0, len(bounds), 2)
    in_bracket = " OR ".join(
        f"value BETWEEN ends[{i}] AND ends[{i + 1}]" for i in lower_idx
    )
    range_id = " + ".join(f"int(value > ends[{i + 1}])" for i in lower_idx)
    # A bracket holds a fixed fraction of the values, so rank it in chunks small enough for one task to sort.
    chunk = " + ".join(
        f"nvl(width_bucket(value, ends[{i}], ends[{i + 1}], {_BRACKET_CHUNKS}), 0)"
        for i in lower_idx
    )
    histogram = (
        df.join(broadcast_if_small(brackets), list(keys))
        .groupBy(
            *keys,
            "n",
            expr(f"if({in_bracket}, value, NULL) AS bracketed"),
            expr(f"{range_id} AS passed"),
        )
        .agg(
            *map(
                expr,
                [
                    "min(value) AS low",
                    "max(value) AS high",
                    "count(*) AS size",
                    f"min({chunk}) AS chunk",
                ],
            )
        )
    )
    ranked = with_running_aggregates(
        checkpoint(histogram), keys, "chunk", ["low"], {"start": ("sum", col("size"))}
    )

    def value_at(rank):
        return f"""double(max(CASE
            WHEN {rank} NOT BETWEEN start AND start + size - 1 THEN NULL
            WHEN {rank} = start OR low = high THEN low
            WHEN {rank} = start + size - 1 THEN high
            ELSE raise_error('A quantile lies outside its sketched bracket.') END))"""

    def interpolate_quantile(probability):
        position = f"{literal(float(probability))} * (n - 1)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        return expr(
            f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
        )

    return ranked.groupBy(*keys).agg(
        *(interpolate_quantile(p).alias(name) for name, p in probabilities.items())
    )


def with_iqr_fences(quartiles: DataFrame, multiplier: float = 1.5) -> DataFrame:
    """Add ``low_fence`` and ``high_fence``, ``multiplier`` interquartile ranges outside ``q1`` and ``q3``.

    Fences are rounded to 9 decimals so that floating-point error does not exclude a value lying exactly on one.
    """
    margin = multiplier * (col("q3") - col("q1"))
    return quartiles.withColumns(
        {
            "low_fence": F.round(col("q1") - margin, 9),
            "high_fence": F.round(col("q3") + margin, 9),
        }
    )


def most_frequent(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mode of ``value`` per group as ``most_frequent``, breaking ties by the smallest value."""
    counts = df.groupBy(*keys, "value").count()
    return counts.groupBy(*keys).agg(
        F.min(struct(-col("count"), "value"))["value"].alias("most_frequent")
    )

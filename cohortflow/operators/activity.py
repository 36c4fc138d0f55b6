"""Aggregate wrist-sensor samples into bouts, daily counts and per-wearer activity features.

Samples require ``id``, ``relative_date_pciat``, ``time_of_day``, ``non_wear_flag``, ``enmo`` (movement in g)
and ``anglez`` (arm angle). They are scanned once and pre-aggregated into bouts before the first shuffle.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from cohortflow.functions import clock
from cohortflow.operators import timeseries
from cohortflow.runtime import checkpoint

SAMPLE_COLUMNS = [
    "relative_date_pciat",
    "time_of_day",
    "non_wear_flag",
    "enmo",
    "anglez",
]


@dataclass(frozen=True)
class ActivityRules:
    """Configuration for bout length, activity cutoffs and valid-day thresholds."""

    # Maps each feature name to the minimum mean ENMO, in g, for a bout to count towards it.
    cutoffs: Mapping[str, float] = field(
        default_factory=lambda: {"mvpa192": 0.192, "mvpa110": 0.110}
    )
    bout_seconds: int = 300
    # Minimum number of samples for a bout's arm angle to be valid.
    min_samples: int = 30
    # Minimum number of bouts with non-null ENMO for a day to be valid.
    min_bouts: int = 150
    # Maximum gap length to fill, in bouts.
    max_gap: int = 6
    # Also set ENMO to null for bouts with fewer than ``min_samples`` samples.
    mask_thin_bouts: bool = False
    # Include valid days with no qualifying bouts in a feature's average.
    count_zero_days: bool = False

    def __post_init__(self):
        if not all(cutoff > 0 for cutoff in self.cutoffs.values()):
            raise ValueError("Activity cutoffs must be positive.")

    @property
    def features(self) -> list[str]:
        """Names of the per-wearer feature columns."""
        return [*self.cutoffs, "positive_anglez"]

    @property
    def bouts_per_day(self) -> int:
        return clock.buckets_per_day(self.bout_seconds)

    def bout(self) -> Column:
        """Return the bout index of each sample."""
        return clock.bucket_index(
            "relative_date_pciat", "time_of_day", self.bout_seconds
        )

    def day(self) -> Column:
        """Return the day index of each bout."""
        return clock.floor_div("bucket", self.bouts_per_day).cast("int")


def aggregate_wear_bouts(samples_df: DataFrame, rules: ActivityRules) -> DataFrame:
    """Compute mean ENMO and arm angle per wearer and bout.

    Non-wear samples are aggregated into one row per wearer with a null ``bucket`` and null readings. This
    retains participants who never wore the sensor without requiring a second scan.
    """
    is_worn = col("non_wear_flag") == 0
    readings_df = samples_df.withColumns(
        {name: when(is_worn, col(name)) for name in ("enmo", "anglez")}
    )
    bouts_df = timeseries.resample(
        readings_df, "id", when(is_worn, rules.bout()), ["enmo", "anglez"]
    )
    return (
        bouts_df.withColumn(
            "enmo", timeseries.require_min_samples("enmo", rules.min_samples)
        )
        if rules.mask_thin_bouts
        else bouts_df
    )


def _bout_counts(rules: ActivityRules) -> list[Column]:
    conditions = {name: col("enmo") >= cutoff for name, cutoff in rules.cutoffs.items()}
    conditions["positive_anglez"] = (
        timeseries.require_min_samples("anglez", rules.min_samples) > 0
    )
    return [
        count("enmo").alias("valid_bouts"),
        *(count_if(cond).alias(f"{name}_bouts") for name, cond in conditions.items()),
    ]


def count_daily_bouts(
    bouts_df: DataFrame, rules: ActivityRules, *extra_aggs: Column
) -> DataFrame:
    """Compute ``valid_bouts``, ``<feature>_bouts``, any ``extra_aggs`` and ``is_valid`` per wearer and ``day``."""
    daily_df = bouts_df.groupBy("id", rules.day().alias("day")).agg(
        *_bout_counts(rules), *extra_aggs
    )
    return daily_df.withColumn("is_valid", col("valid_bouts") >= rules.min_bouts)


def valid_day_mean(feature: str, count_zero_days: bool) -> Column:
    """Return an aggregate that averages a feature's daily bout count over valid days, or null if none qualify."""
    bout_count = col(f"{feature}_bouts")
    return avg(
        when(col("is_valid") & (lit(count_zero_days) | (bout_count > 0)), bout_count)
    )


def _feature_means(rules: ActivityRules) -> list[Column]:
    return [
        coalesce(valid_day_mean(name, rules.count_zero_days), lit(0.0)).alias(name)
        for name in rules.features
    ]


def activity_features(samples_df: DataFrame, rules: ActivityRules) -> DataFrame:
    """Compute each wearer's mean daily counts of active and raised-arm bouts, or 0 if no day is valid.

    Within a short gap, a bout with enough samples but null ENMO is treated as rest and counts towards a valid day.
    """
    daily_df = _zero_filled_daily_counts(
        aggregate_wear_bouts(samples_df, rules).withColumn("day", rules.day()), rules
    )
    return daily_df.groupBy("id").agg(*_feature_means(rules))


def _zero_filled_daily_counts(bouts_df: DataFrame, rules: ActivityRules) -> DataFrame:
    """Compute daily counts in one pass, resolving intraday gaps per bout and gaps spanning midnight per day."""
    max_run_length = rules.max_gap + 1
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    observed_bucket = expr("if(enmo IS NOT NULL, bucket, NULL)")
    day_window = preceding_window.partitionBy("id", "day")
    flagged_df = bouts_df.withColumns(
        {
            "blank": col("enmo").isNull()
            & col("bucket").isNotNull()
            & (col("samples") >= rules.min_samples),
            "before": F.max(observed_bucket).over(day_window.orderBy("bucket")),
            "after": F.min(observed_bucket).over(day_window.orderBy(desc("bucket"))),
        }
    )
    daily_df = flagged_df.groupBy("id", "day").agg(
        *_bout_counts(rules),
        expr(f"count_if(blank AND after - before <= {max_run_length}) AS inner_rest"),
        expr("count_if(blank AND before IS NULL) AS opening_blanks"),
        expr(
            "count_if(blank AND before IS NOT NULL AND after IS NULL) AS closing_blanks"
        ),
        F.min(observed_bucket).alias("first_known"),
        F.max(observed_bucket).alias("last_known"),
        F.min("bucket").alias("first_bout"),
        F.max("bucket").alias("last_bout"),
    )
    earlier_days = preceding_window.partitionBy("id").orderBy("day")
    later_days = preceding_window.partitionBy("id").orderBy(desc("day"))
    run_start = coalesce(
        F.max("last_known").over(earlier_days),
        F.min("first_bout").over(earlier_days),
        "first_bout",
    )
    run_end = coalesce(
        F.min("first_known").over(later_days),
        coalesce(F.max("last_bout").over(later_days), "last_bout") + 1,
    )
    valid_bouts_sql = f"""valid_bouts + inner_rest
        + if(coalesce(first_known, run_end) - run_start <= {max_run_length}, opening_blanks, 0)
        + if(run_end - last_known <= {max_run_length}, closing_blanks, 0)"""
    run_bounds_df = daily_df.withColumns({"run_start": run_start, "run_end": run_end})
    return run_bounds_df.withColumn(
        "is_valid", expr(valid_bouts_sql) >= rules.min_bouts
    )


def _densify_short_gaps(samples_df: DataFrame, rules: ActivityRules) -> DataFrame:
    """Return bouts with gap-run metadata, inserting an empty row for each missing bout in a short gap."""
    bouts_df = checkpoint(aggregate_wear_bouts(samples_df, rules))
    runs_df = timeseries.with_gap_runs(
        bouts_df.where("bucket IS NOT NULL"), "id", "enmo"
    )
    dense_df = timeseries.densify(
        runs_df,
        {"samples": 0, "enmo": None, "anglez": None},
        timeseries.in_short_run(rules.max_gap),
    )
    return dense_df.unionByName(
        bouts_df.where("bucket IS NULL"), allowMissingColumns=True
    )


def zero_filled_features(samples_df: DataFrame, rules: ActivityRules) -> DataFrame:
    """Compute ``valid_days`` and activity features after zero-filling every short gap between two readings.

    Many devices stop recording while the arm is still, so these gaps more likely indicate rest than non-wear.
    """
    is_interior_run = col("run_closed") & col("run_value").isNotNull()
    enmo = when(
        is_interior_run, timeseries.fill_constant("enmo", rules.max_gap)
    ).otherwise(col("enmo"))
    daily_df = count_daily_bouts(
        _densify_short_gaps(samples_df, rules).withColumn("enmo", enmo), rules
    )
    return daily_df.groupBy("id").agg(
        count_if("is_valid").alias("valid_days"), *_feature_means(rules)
    )


def forward_filled_features(samples_df: DataFrame, rules: ActivityRules) -> DataFrame:
    """Forward-fill ENMO across short gaps and compute activity features, which are null if undefined.

    The result also includes the number of valid days before and after filling.
    """
    filled_df = _densify_short_gaps(samples_df, rules).withColumns(
        {
            "recorded": col("enmo"),
            "enmo": timeseries.fill_forward("enmo", rules.max_gap),
        }
    )
    daily_df = count_daily_bouts(
        filled_df, rules, (count("recorded") >= rules.min_bouts).alias("was_valid")
    )
    return daily_df.groupBy("id").agg(
        count_if("was_valid").alias("valid_days_before"),
        count_if("is_valid").alias("valid_days"),
        *(
            valid_day_mean(name, rules.count_zero_days).alias(name)
            for name in rules.features
        ),
    )


def sweep_wear_thresholds(daily_df: DataFrame, rules: ActivityRules) -> DataFrame:
    """Compute retained days, retained wearers and mean activity for each cutoff and every possible ``min_bouts``.

    Days are pre-aggregated by valid bout count, so the cost of the sweep itself is independent of the input size.
    """
    bout_sums = [
        F.sum(f"{name}_bouts").alias(f"{name}_bouts") for name in rules.cutoffs
    ]
    per_wearer_df = (
        daily_df.where("valid_bouts > 0")
        .groupBy("id", "valid_bouts")
        .agg(count("*").alias("days"), *bout_sums)
    )
    is_wearer_max = col("valid_bouts") == F.max("valid_bouts").over(
        Window.partitionBy("id")
    )
    histogram_df = (
        per_wearer_df.withColumn("fullest", is_wearer_max)
        .groupBy("valid_bouts")
        .agg(
            F.sum("days").alias("days"),
            count_if("fullest").alias("wearers"),
            *bout_sums,
        )
    )
    max_threshold_df = daily_df.sparkSession.sql(
        f"SELECT {rules.bouts_per_day} AS valid_bouts, 0 AS days, 0 AS wearers"
    )
    per_threshold_df = (
        histogram_df.unionByName(max_threshold_df, allowMissingColumns=True)
        .withColumn("min_bouts", expr("explode(sequence(1, int(valid_bouts)))"))
        .groupBy("min_bouts")
        .agg(
            F.sum("days").alias("kept_days"),
            expr("sum(if(valid_bouts = min_bouts, days, 0)) AS days_at_threshold"),
            F.sum("wearers").alias("wearers"),
            *bout_sums,
        )
    )
    cutoff_means = [
        struct(
            lit(float(cutoff)).alias("cutoff"),
            try_divide(f"{name}_bouts", "kept_days").alias("mean_active_bouts"),
        )
        for name, cutoff in rules.cutoffs.items()
    ]
    per_cutoff_df = per_threshold_df.select("*", inline(array(*cutoff_means)))
    return per_cutoff_df.select(
        "min_bouts",
        "cutoff",
        "kept_days",
        "days_at_threshold",
        "wearers",
        "mean_active_bouts",
    )

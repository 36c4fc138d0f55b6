"""Jobs that derive bouts, gaps, daily counts and per-participant activity features from raw sensor samples."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortflow.functions import clock
from cohortflow.operators import activity, statistics, timeseries
from cohortflow.operators.activity import ActivityRules
from cohortflow.operators.quantile_rollup import rollup_quantiles
from cohortflow.runtime import checkpoint, resolve_output_dir
from cohortflow.sources.delimited import write_and_reload_csv
from cohortflow.sources.tables import read_table, read_worn_samples

ACTIVITY_RULES = ActivityRules()
SAMPLE_SECONDS = 5
TIME_COLUMNS = ("relative_date_pciat", "time_of_day")


def _bout_start() -> Column:
    return clock.bucket_start("bucket", ACTIVITY_RULES.bout_seconds).alias("bout_start")


def _read_worn_bouts(
    spark: SparkSession, data_dir: str, signals: list[str]
) -> DataFrame:
    return timeseries.resample(
        read_worn_samples(spark, data_dir), "id", ACTIVITY_RULES.bout(), signals
    )


def activity_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str = "actigraphy",
    **rule_overrides,
) -> DataFrame:
    """Compute each participant's mean daily vigorous, moderate and raised-arm bout counts, and write them as CSV.

    ``rule_overrides`` sets fields of ``ActivityRules``, such as ``cutoffs`` or ``min_bouts``.
    """
    features = activity.activity_features(
        read_table(spark, data_dir, table), ActivityRules(**rule_overrides)
    )
    return write_and_reload_csv(
        features,
        f"{resolve_output_dir(spark, output_dir, 'activity')}/activity_features",
    )


def sensor_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each signal to five-minute means over wear time, with sample counts."""
    signals = ["x", "y", "z", "enmo", "anglez", "light", "battery_voltage"]
    covered_anglez = timeseries.require_min_samples(
        "anglez", ACTIVITY_RULES.min_samples
    ).alias("covered_anglez")
    return _read_worn_bouts(spark, data_dir, signals).select(
        "id", _bout_start(), "samples", *signals, covered_anglez
    )


def fill_bout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Densify each series to a five-minute grid with gap lengths, and both zero-fill and forward-fill short gaps."""
    runs = timeseries.with_gap_runs(
        checkpoint(_read_worn_bouts(spark, data_dir, ["enmo"])), "id", "enmo"
    )
    return timeseries.densify(runs, {"samples": 0, "enmo": None}).select(
        *("id", _bout_start(), "samples", "enmo", "run_id", "run_size"),
        timeseries.fill_constant(
            "enmo", ACTIVITY_RULES.max_gap, ACTIVITY_RULES.min_samples
        ).alias("zero_filled"),
        timeseries.fill_forward("enmo", ACTIVITY_RULES.max_gap).alias("forward_filled"),
    )


def bout_sample_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of observed five-second slots in each bout and the length of the surrounding gaps."""
    slot = clock.bucket_index(*TIME_COLUMNS, SAMPLE_SECONDS)
    slots_per_bout = ACTIVITY_RULES.bout_seconds // SAMPLE_SECONDS
    bouts = timeseries.slot_coverage(
        read_worn_samples(spark, data_dir),
        "id",
        slot,
        col("enmo").isNotNull(),
        slots_per_bout,
    )
    return bouts.select("id", _bout_start(), "slots", "observed_slots", "mean_run_size")


def daily_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded, active and raised-arm bouts per participant and day, and flag days with enough wear time."""
    daily_counts = activity.count_daily_bouts(
        _read_worn_bouts(spark, data_dir, ["enmo", "anglez"]), ACTIVITY_RULES
    )
    return daily_counts.withColumnRenamed("day", "relative_date_pciat")


def zero_filled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute activity features with short gaps zero-filled as rest and inactive days included in the mean."""
    return activity.zero_filled_features(
        read_table(spark, data_dir, "actigraphy"), ActivityRules(count_zero_days=True)
    )


def forward_filled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill short gaps and report vigorous bouts per valid day, with valid day counts before and after."""
    features = activity.forward_filled_features(
        read_table(spark, data_dir, "actigraphy"), ACTIVITY_RULES
    )
    return features.select("id", "valid_days_before", "valid_days", "mvpa192")


def wear_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report valid days, participants and activity for each daily wear threshold and activity cutoff."""
    return activity.sweep_wear_thresholds(
        daily_activity_counts(spark, data_dir), ACTIVITY_RULES
    )


def epoch_magnitude(
    spark: SparkSession, data_dir: str, *, seconds: int = SAMPLE_SECONDS
) -> DataFrame:
    """Sum each acceleration axis by nearest epoch and compute the vector magnitude."""
    epoch = clock.nearest_bucket(*TIME_COLUMNS, seconds)
    axes = {"axis1": "x", "axis2": "y", "axis3": "z"}
    sums = timeseries.summed_magnitude(
        read_table(spark, data_dir, "actigraphy"), "id", epoch, axes
    )
    return sums.select(
        "id",
        clock.bucket_start("bucket", seconds).alias("epoch_time"),
        "samples",
        *axes,
        "magnitude",
    )


def series_head_tail(
    spark: SparkSession, data_dir: str, *, head: int = 30, tail: int = 5
) -> DataFrame:
    """Return the first ``head`` and last ``tail`` samples of each time-ordered series for inspection."""
    samples = read_table(spark, data_dir, "actigraphy")
    order_cols = [*TIME_COLUMNS, "step"]
    value_cols = ["enmo", "anglez", "non_wear_flag"]
    head_tail_df = timeseries.select_head_tail(
        samples.select("id", *order_cols, *value_cols), "id", order_cols, head, tail
    )
    sample_time = clock.sample_time(*TIME_COLUMNS).alias("sample_time")
    return head_tail_df.select(
        "id", "side", "position", sample_time, "step", *value_cols
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of ENMO, arm angle and light, per participant and overall (``all``)."""
    samples = read_worn_samples(spark, data_dir)
    signals = ["enmo", "anglez", "light"]
    quartiles = rollup_quantiles(samples, signals, "id", statistics.QUARTILES)
    return quartiles.withColumnsRenamed({"id": "wearer", "column_name": "signal"})

"""Jobs that handle outliers and sparse columns, and report the resulting data loss."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cohortflow import study
from cohortflow.functions.columns import melt, pack_columns
from cohortflow.operators import cleaning, profiling
from cohortflow.operators.cleaning import OutlierScreen
from cohortflow.runtime import checkpoint, resolve_output_dir, create_small_df
from cohortflow.sources.delimited import write_csv
from cohortflow.sources.tables import read_cohort


def mask_zscore_outliers(
    spark: SparkSession, data_dir: str, *, threshold: float = 5
) -> DataFrame:
    """Set negative values and z-score outliers to null, and count the masked values per participant."""
    cohort = checkpoint(read_cohort(spark, data_dir, study.MEASURES))
    detector = OutlierScreen.fit(cohort, study.MEASURES)
    return detector.mask(
        cohort.withColumn("cells_masked", detector.count(threshold)), threshold
    )


def drop_outlier_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = 5,
) -> DataFrame:
    """Drop participants with any negative value or z-score outlier, and write the dropped IDs as CSV."""
    cohort = checkpoint(read_cohort(spark, data_dir))
    detector = OutlierScreen.fit(cohort, study.MEASURES)
    flagged_ids = cohort.where(detector.count(threshold) > 0).select("id")
    write_csv(
        flagged_ids, f"{resolve_output_dir(spark, output_dir, 'outliers')}/flagged_ids"
    )
    return pack_columns(detector.drop_rows(cohort, threshold), study.PACKED_COLUMNS)


def outlier_class_loss(
    spark: SparkSession, data_dir: str, *, thresholds: Sequence[int] = (5, 10)
) -> DataFrame:
    """Count the participants that outlier removal would drop, by severity class and threshold."""
    cohort = checkpoint(read_cohort(spark, data_dir, [*study.MEASURES, "sii"]))
    detector = OutlierScreen.fit(cohort, study.MEASURES)
    return profiling.count_removals_by_class(
        cohort, "sii", {z: detector.count(z) > 0 for z in thresholds}, "threshold"
    )


def iqr_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    measure: str = "bia_bmr",
    multiplier: float = 1.5,
) -> DataFrame:
    """Drop participants whose ``measure`` (basal metabolic rate by default) is an IQR outlier. Nulls are kept."""
    return cleaning.drop_iqr_outliers(
        read_cohort(spark, data_dir, ["sii", measure]), measure, multiplier
    )


def dense_complete_cases(
    spark: SparkSession, data_dir: str, *, min_non_null_fraction: float = 0.5
) -> DataFrame:
    """Drop sparse measure columns, then return the complete cases in long format."""
    cohort = checkpoint(read_cohort(spark, data_dir, study.MEASURES))
    dense_df = cleaning.drop_sparse_columns(
        cohort, study.MEASURES, min_share=min_non_null_fraction
    )
    if dense_cols := dense_df.drop("id").columns:
        return melt(
            dense_df.dropna(), dense_cols, ["id"], name="measure", value="reading"
        )
    return create_small_df(spark, [], "id string, measure string, reading double")

"""Reproducible splits, folds and samples, plus minority class oversampling by interpolation or replication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cohortflow import study
from cohortflow.functions.columns import pack_columns
from cohortflow.functions.rowwise import null_count
from cohortflow.operators import sampling
from cohortflow.operators.imputation import MeanImputer
from cohortflow.runtime import checkpoint
from cohortflow.sources.tables import read_cohort

INTERPOLATED_COLUMNS = [*study.CLINIC_FEATURES, "pciat_total"]


def random_split_and_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = study.SEED,
    test_fraction: float = study.TEST_FRACTION,
    folds: int = study.FOLDS,
) -> DataFrame:
    """Randomly assign each participant to a train/test split and, independently, to a fold."""
    split = sampling.random_split("id", test_fraction, seed)
    fold = sampling.random_fold("id", folds, seed)
    return read_cohort(spark, data_dir, []).withColumns({"split": split, "fold": fold})


def stratified_split_and_folds(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = study.SEED,
    split_strata: Sequence[str] = ("age",),
    fold_strata: Sequence[str] = ("sii",),
    test_fraction: float = study.TEST_FRACTION,
    folds: int = study.FOLDS,
) -> DataFrame:
    """Assign an exact age-stratified split and class-stratified folds by default. Unlabelled rows get a null fold."""
    cohort = checkpoint(read_cohort(spark, data_dir, [*split_strata, *fold_strata]))
    split_df = checkpoint(
        sampling.stratified_split(cohort, "id", split_strata, test_fraction, seed)
    )
    folds_df = sampling.stratified_folds(split_df, "id", fold_strata, folds, seed)
    return folds_df.withColumn(
        "fold", when(null_count(["id", *fold_strata]) == 0, col("fold"))
    )


def sample_participants(
    spark: SparkSession, data_dir: str, *, seed: int = study.SEED, size: int = 20
) -> DataFrame:
    """Return a random sample of participants for inspection."""
    return sampling.sample_rows(
        read_cohort(spark, data_dir, ["age", "sex", "enroll_season", "sii"]),
        "id",
        size,
        seed,
    )


def _read_imputed_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    cohort = checkpoint(
        read_cohort(
            spark, data_dir, INTERPOLATED_COLUMNS, having=["pciat_total", "sii"]
        )
    )
    return MeanImputer(INTERPOLATED_COLUMNS).fit(cohort).transform(cohort)


def _oversample(df: DataFrame, **kwargs) -> DataFrame:
    oversampled_df = sampling.synthetic_rows(
        df, "id", INTERPOLATED_COLUMNS, "sii", **kwargs
    )
    return oversampled_df.select(
        "id", "copy_no", "sii", "neighbour_id", "gap", *INTERPOLATED_COLUMNS
    )


def synthetic_oversample(
    spark: SparkSession, data_dir: str, *, seed: int = study.SEED, factor: int = 4
) -> DataFrame:
    """Oversample the labelled cohort's minority class by interpolating between nearest neighbours (SMOTE)."""
    return _oversample(
        _read_imputed_cohort(spark, data_dir),
        factors={study.RARE_CLASS: factor},
        seed=seed,
    )


def oversample_to_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    seed: int = study.SEED,
    sizes: Sequence[int] | None = None,
) -> DataFrame:
    """Oversample the labelled cohort with synthetic rows to the given class ``sizes`` (default: majority class size)."""
    imputed_df = _read_imputed_cohort(spark, data_dir)
    if sizes is None:
        [majority_size] = (
            imputed_df.groupBy("sii").count().select(F.max("count")).first()
        )
        sizes = [majority_size or 0] * len(study.CLASSES)
    return _oversample(
        imputed_df, sizes=dict(zip(study.CLASSES, sizes, strict=True)), seed=seed
    )


def replicate_rare_class(
    spark: SparkSession, data_dir: str, *, copies: int = 4
) -> DataFrame:
    """Return the cohort with duplicates of every minority class row added."""
    cohort = pack_columns(read_cohort(spark, data_dir), study.PACKED_COLUMNS)
    return sampling.replicate_rows(cohort, col("sii") == study.RARE_CLASS, copies)

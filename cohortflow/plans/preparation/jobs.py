"""Jobs that clean, score and reduce the labelled cohort, as individual steps or one resumable pipeline."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow import study
from cohortflow.functions.columns import pack_columns
from cohortflow.functions.rowwise import count_non_null
from cohortflow.operators.profiling import audit_imputation
from cohortflow.operators.relational import union_tables, filter_without_pushdown
from cohortflow.plans.preparation import stages, steps
from cohortflow.runtime import checkpoint, resolve_output_dir
from cohortflow.sources.delimited import write_and_reload_csv
from cohortflow.sources.tables import read_cohort


def clean_participants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    seed: int = study.SEED,
) -> DataFrame:
    """Return the cleaned cohort with sensor features, combined measures and an age-stratified train/test split.

    Writes ``train`` and ``test`` as CSV, with every column unpacked.
    """
    split_df = checkpoint(steps.split_by_age(steps.read_cleaned(spark, data_dir), seed))
    stages.write_tables(
        spark,
        stages.sides_of(split_df),
        resolve_output_dir(spark, output_dir, "cleaned"),
    )
    return pack_columns(
        split_df.selectExpr(*study.CLEANED_COLUMNS, "split"), study.PACKED_COLUMNS
    )


def score_questionnaire(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute skipped items from the five nearest neighbours, then recompute the total and the class.

    Writes the respondents with all their columns as CSV.
    """
    path = f"{resolve_output_dir(spark, output_dir, 'scored')}/scored"
    scored = write_and_reload_csv(steps.score_items(read_cohort(spark, data_dir)), path)
    return scored.selectExpr("id", *study.ITEMS, "items_filled", "pciat_total", "sii")


def skipped_items_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the items each labelled participant skipped and how imputing them changes the recorded total."""
    cohort = read_cohort(spark, data_dir, [*study.ITEMS, "pciat_total", "sii"])
    return audit_imputation(
        cohort.where("sii IS NOT NULL"),
        steps.score_items(cohort),
        "id",
        study.ITEMS,
        "pciat_total",
    )


def reduce_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Drop redundant and season columns from the full cleaned cohort, and write the result to CSV."""
    path = f"{resolve_output_dir(spark, output_dir, 'reduced')}/reduced"
    return write_and_reload_csv(
        steps.reduce_columns(steps.read_cleaned(spark, data_dir)), path
    )


def prepare_study_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    stage: str | None = None,
) -> DataFrame:
    """Build the modelling tables from raw inputs and report each participant's destination table.

    Rerunning with the same ``output_dir`` reuses completed stages. If ``stage`` is given, the run stops after
    that stage and returns its tables.
    """
    preparation = stages.Preparation(
        spark, data_dir, resolve_output_dir(spark, output_dir, "stages")
    )
    if stage is not None:
        if stage not in stages.STAGES:
            raise ValueError(
                f"Unknown stage {stage!r}; use one of {', '.join(stages.STAGES)}."
            )
        return union_tables(getattr(preparation, stage)(), "table_name")
    dropped = filter_without_pushdown(
        preparation.cleaned()["train"], count_non_null(study.ITEMS) == 0
    ).selectExpr(*study.REDUCED_COLUMNS)
    all_participants = union_tables(
        preparation.reduced() | {"dropped": dropped}, "destination"
    )
    return all_participants.selectExpr(
        "id", "destination", *study.PREDICTORS, "pciat_total", "sii"
    )

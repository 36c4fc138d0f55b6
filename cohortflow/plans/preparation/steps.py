"""The study's rules for cleaning a cohort, scoring its questionnaire and reducing it to the modelling columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from pyspark.sql.types import DoubleType

from cohortflow import study
from cohortflow.functions.classes import cut
from cohortflow.functions.columns import (
    columns_by_name,
    columns_by_type,
    require_columns,
)
from cohortflow.functions.rowwise import (
    count_non_null,
    null_count,
    row_mean,
    row_sum,
    threshold_flag,
    total_seconds,
)
from cohortflow.operators import cleaning
from cohortflow.operators.activity import ActivityRules, activity_features
from cohortflow.operators.imputation import NeighbourImputer
from cohortflow.operators.neighbours import NeighbourSearch
from cohortflow.operators.relational import filter_without_pushdown
from cohortflow.operators.sampling import stratified_split
from cohortflow.runtime import checkpoint
from cohortflow.sources.tables import read_cohort, read_table


def with_combined_measures(cohort: DataFrame) -> DataFrame:
    """Add mean left/right sit-and-reach, coalesced child/adolescent PAQ columns and endurance time in seconds."""
    return cohort.withColumns(
        {
            "fgc_sr": row_mean(["fgc_srl", "fgc_srr"]),
            "paq_total": coalesce("paq_c_total", "paq_a_total"),
            "paq_season": coalesce("paq_c_season", "paq_a_season"),
            "endurance_total_sec": total_seconds(
                "endurance_time_mins", "endurance_time_sec"
            ),
        }
    )


def clean_cohort(
    cohort: DataFrame, features: DataFrame, *, clean_outcomes: bool = True
) -> DataFrame:
    """Join sensor features, derive the combined measures and set invalid values and outliers to null."""
    paq_zone = coalesce(
        threshold_flag("paq_c_total", study.PAQ_CHILD_CUTOFF),
        threshold_flag("paq_a_total", study.PAQ_ADOLESCENT_CUTOFF),
    )
    zones = {
        "fgc_sr_zone": study.ZONE_RULES["fgc_sr_zone"].zone().cast("double"),
        "paq_zone": paq_zone.cast("double"),
    }
    enriched = (
        with_combined_measures(cohort).withColumns(zones).join(features, "id", "left")
    )
    available_columns = set(enriched.columns)
    selected = checkpoint(
        enriched.selectExpr(
            *(name for name in study.CLEANED_COLUMNS if name in available_columns)
        )
    )

    numeric_columns = columns_by_type(selected, DoubleType)
    if not clean_outcomes:
        numeric_columns = columns_by_name(numeric_columns, prefix="pciat_", invert=True)
    cleaned = cleaning.nullify_sentinel(
        cleaning.nullify_negatives(selected, numeric_columns),
        study.INSTRUMENTS["physical"],
    )
    return cleaning.mask_sigma_outliers(cleaned, numeric_columns)


def read_cleaned(
    spark: SparkSession,
    data_dir: str,
    table: str = "participants",
    *,
    clean_outcomes: bool = True
) -> DataFrame:
    """Read a cohort, join the activity features from its sensor series and clean the result."""
    features = activity_features(
        read_table(spark, data_dir, study.SERIES_TABLE_BY_COHORT[table]),
        ActivityRules(),
    )
    return clean_cohort(
        read_cohort(spark, data_dir, table=table),
        features,
        clean_outcomes=clean_outcomes,
    )


def split_by_age(cleaned: DataFrame, seed: int = study.SEED) -> DataFrame:
    """Add a ``split`` column, stratified by age, that holds out 20% of rows as the final test set."""
    return stratified_split(cleaned, "id", ["age"], study.TEST_FRACTION, seed)


def score_items(
    cohort: DataFrame, edges: Sequence[float] = study.STANDARD_EDGES
) -> DataFrame:
    """Drop participants with no answers, impute skipped items from nearest neighbours and recompute the scores.

    Adds ``items_filled``, the number of imputed items.
    """
    respondents = checkpoint(
        filter_without_pushdown(cohort, count_non_null(study.ITEMS) > 0)
    )
    imputer = NeighbourImputer(
        [study.ITEMS], search=NeighbourSearch(5, levels=study.ITEM_LEVELS)
    ).fit(respondents)
    imputed = imputer.transform(
        respondents.withColumn("items_filled", null_count(study.ITEMS))
    )
    scored = imputed.withColumns(
        {
            "items_filled": col("items_filled") - null_count(study.ITEMS),
            "pciat_total": F.round(row_sum(study.ITEMS), 9),
        }
    )
    return scored.withColumn("sii", cut("pciat_total", edges))


def reduce_columns(cleaned: DataFrame) -> DataFrame:
    """Drop the redundant and season columns."""
    require_columns(cleaned, study.REDUNDANT_COLUMNS, "reduce the features")
    return cleaned.drop(
        *study.REDUNDANT_COLUMNS, *columns_by_name(cleaned.columns, suffix="_season")
    )

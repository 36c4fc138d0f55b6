"""Feature engineering jobs: fitness zones, season features, scaled measures and polynomial terms."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, arrays_zip, col, inline, lit
from pyspark.sql.types import DataType, IntegerType

from cohortflow import study
from cohortflow.functions.columns import to_double_array
from cohortflow.functions.rowwise import holds, row_sum
from cohortflow.operators import encoding
from cohortflow.plans.preparation.steps import with_combined_measures
from cohortflow.sources.tables import read_cohort, read_table


def _read_combined_measures(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    combined = with_combined_measures(read_table(spark, data_dir, "participants"))
    return combined.select(*dict.fromkeys(["id", *columns])).distinct()


def _banded_reach_zone(sex: int, age: int, reach: float | None) -> int | None:
    if reach is None:
        return None
    return int(
        any(
            band.covers(sex, age) and reach >= band.mark
            for band in study.BANDED_SIT_REACH_THRESHOLDS
        )
    )


def fitness_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each participant meets the thresholds of four fitness tests and the activity questionnaire.

    ``paq_zone_coded`` is the activity zone as encoded for the study's models. To recompute zones on another DataFrame,
    strictly or with a fallback for missing inputs, use ``operators.encoding.encode_zones``.
    """
    rules = {name.removeprefix("fgc_"): rule for name, rule in study.ZONE_RULES.items()}
    rules["paq_zone_coded"] = study.MODEL_ZONE_RULES["paq_zone"]
    cohort = _read_combined_measures(
        spark, data_dir, [name for rule in rules.values() for name in rule.inputs]
    )
    zones = encoding.encode_zones(
        cohort.withColumns(dict.fromkeys(rules, lit(None))), rules, strict=True
    )
    total = row_sum(["sr_zone", "cu_zone", "pu_zone", "tl_zone"], skip_nulls=False)
    return zones.select("id", *rules, total.alias("zone_total"))


def custom_zone_rule(
    spark: SparkSession,
    data_dir: str,
    *,
    rule: Callable = _banded_reach_zone,
    inputs: Sequence[str] = ("sex", "age", "fgc_sr"),
    result_type: DataType = IntegerType(),
) -> DataFrame:
    """Apply a custom Python rule to every participant as a UDF. Defaults to sit-and-reach thresholds by age band."""
    cohort = _read_combined_measures(spark, data_dir, ["fgc_sr", *inputs])
    return cohort.select(
        "id",
        col("fgc_sr").alias("reach"),
        encoding.apply_row_udf(rule, inputs, result_type).alias("zone"),
    )


def season_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the enrolment season and compute the distribution of each participant's visits across seasons."""
    cohort = read_cohort(spark, data_dir, study.SEASON_COLUMNS)
    encoded = encoding.one_hot_encode(
        cohort,
        "enroll_season",
        {f"enrolled_{season.lower()}": season for season in study.SEASONS},
    )
    share_cols = {f"{season.lower()}_share": season for season in study.SEASONS}
    features = encoding.add_word_frequencies(
        encoded, study.SEASON_COLUMNS, share_cols, known="seasons_known"
    )
    return features.drop(*study.SEASON_COLUMNS).withColumns(
        {
            "single_season": holds(array_contains(to_double_array(share_cols), 1.0)),
            "absent_seasons": sum(
                holds(col(name) == 0).cast("int") for name in share_cols
            ),
        }
    )


def season_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, for every pair of instruments, whether a participant took both in the same season."""

    def build_name(left, right):
        return f"{left.removesuffix('_season')}_{right.removesuffix('_season')}_match"

    cohort = read_cohort(spark, data_dir, study.SEASON_COLUMNS)
    return encoding.add_pairwise_matches(cohort, study.SEASON_COLUMNS, build_name).drop(
        *study.SEASON_COLUMNS
    )


def standardize_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize new participants' measures using the labelled cohort's statistics, and inverse-transform them."""
    scaler, inverse = encoding.Standardizer(study.MEASURES).fit_both_ways(
        read_cohort(spark, data_dir, study.MEASURES)
    )
    scaled = scaler.transform(
        read_cohort(spark, data_dir, study.MEASURES, table="new_participants")
    )
    restored = inverse.transform(
        scaled.withColumn("standardized", to_double_array(study.MEASURES))
    )
    measure_structs = arrays_zip(
        lit(study.MEASURES).alias("measure"),
        "standardized",
        to_double_array(study.MEASURES).alias("restored"),
    )
    return restored.select("id", inline(measure_structs)).withColumn(
        "restored", F.round("restored", 9)
    )


def polynomial_features(
    spark: SparkSession, data_dir: str, *, degree: int = 3
) -> DataFrame:
    """Generate all polynomial and interaction terms of age, body mass index and screen time up to ``degree``."""
    powers = {
        "age": "age_power",
        "physical_bmi": "bmi_power",
        "internet_hours": "hours_power",
    }
    return encoding.polynomial_terms(
        read_cohort(spark, data_dir, list(powers)), "id", powers, degree
    )

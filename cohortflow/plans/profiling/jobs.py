"""Distributions, missing values and correlations in the raw tables."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortflow import study
from cohortflow.functions.classes import round_to_class
from cohortflow.functions.columns import columns_by_name
from cohortflow.functions.rowwise import safe_log
from cohortflow.operators import correlation, profiling
from cohortflow.operators.relational import desc_score, position, union_tables
from cohortflow.runtime import checkpoint, resolve_output_dir
from cohortflow.sources.delimited import write_csv
from cohortflow.sources.tables import read_cohort, read_table

NUMERIC_COLUMNS = [*study.RAW_PREDICTORS, *study.INSTRUMENTS["pciat"], "sii"]


def describe_columns(
    spark: SparkSession,
    data_dir: str,
    *,
    extra: Mapping[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    """Compute summary statistics for every numeric column. ``extra`` adds custom named aggregates."""
    return profiling.describe(
        checkpoint(read_cohort(spark, data_dir, NUMERIC_COLUMNS)),
        NUMERIC_COLUMNS,
        extra=extra,
    )


def total_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the questionnaire total, grouped by response season."""
    cohort = checkpoint(
        read_cohort(spark, data_dir, ["pciat_season"], having=["pciat_total"])
    )
    summary = profiling.describe(cohort, ["pciat_total"], ["pciat_season"])
    return summary.select(
        "pciat_season", "n", "mean", "sd", "minimum", "q1", "median", "q3", "maximum"
    )


def measures_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute means and box-plot statistics for age and every measure, grouped by severity class."""
    columns = ["age", *study.MEASURES]
    return profiling.box_statistics(
        checkpoint(read_cohort(spark, data_dir, columns, having=["sii"])),
        columns,
        ["sii"],
    )


def category_shares_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value counts and proportions for sex, screen time and enrolment season within each severity class."""
    category_codes = {
        name: round_to_class(name).cast("string") for name in ("sex", "internet_hours")
    }
    columns = [*category_codes, "enroll_season"]
    return profiling.value_frequencies(
        read_cohort(spark, data_dir, columns, having=["sii"]).withColumns(
            category_codes
        ),
        columns,
        ["sii"],
    )


def column_histograms(
    spark: SparkSession, data_dir: str, *, bins: int = 20
) -> DataFrame:
    """Compute histograms, binning measures by bin count, age and answers by unit width and the total by class edges."""
    cohort = checkpoint(read_cohort(spark, data_dir, NUMERIC_COLUMNS))
    histograms = {
        "count": profiling.histogram_by_count(cohort, study.MEASURES, bins),
        "width": profiling.histogram_by_width(
            cohort, ["age", *study.INSTRUMENTS["pciat"]], 1
        ),
        "edges": profiling.histogram_by_edges(
            cohort, ["pciat_total"], study.CODEBOOK_EDGES
        ),
    }
    return union_tables(histograms, "scheme")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column in both cohorts and both series tables, ranked per table by descending null count."""
    tables = [*study.SERIES_TABLE_BY_COHORT, *study.SERIES_TABLE_BY_COHORT.values()]
    counts = union_tables(
        {
            name: profiling.null_counts(read_table(spark, data_dir, name))
            for name in tables
        },
        "table_name",
    )
    return counts.withColumn(
        "position", position(desc_score("null_count"), "column_name", by=["table_name"])
    )


def block_missingness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report complete and partial missingness for each instrument, grouped by age."""
    prefixes = dict.fromkeys(
        instrument.split("_")[0] for instrument in study.INSTRUMENTS
    )
    blocks = {
        name: columns_by_name(NUMERIC_COLUMNS, prefix=f"{name}_") for name in prefixes
    } | {"all": study.PARTICIPANT_COLUMNS}
    return profiling.missing_per_block(read_cohort(spark, data_dir), blocks, ["age"])


def item_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the response rate for each questionnaire item, grouped by age."""
    return profiling.response_rates(
        read_cohort(spark, data_dir, ["age", *study.ITEMS]), study.ITEMS, ["age"]
    )


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank predictors by their absolute correlation with the total, its logarithm and its square."""
    total = col("pciat_total")
    targets = {"plain": total, "log": safe_log(total), "square": total * total}
    cohort = read_cohort(spark, data_dir, [*study.RAW_PREDICTORS, "pciat_total"])
    correlations = correlation.correlate_with(cohort, study.RAW_PREDICTORS, targets)
    abs_correlations = correlations.selectExpr(
        "target AS target_form", "feature", "n", "abs(r) AS abs_r"
    )
    return abs_correlations.withColumn(
        "position", position(desc_score("abs_r", 9), "feature", by=["target_form"])
    )


def correlation_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute pairwise predictor correlations, flag redundant pairs and write the strongly correlated ones to CSV."""
    pairs = correlation.pairwise_correlations(
        read_cohort(spark, data_dir, study.RAW_PREDICTORS), study.RAW_PREDICTORS
    )
    flagged = pairs.withColumns(
        {
            "strong": correlation.is_redundant(0.8),
            "very_strong": correlation.is_redundant(0.9),
        }
    )
    write_csv(
        flagged.where("strong").coalesce(1),
        f"{resolve_output_dir(spark, output_dir, 'correlations')}/strong_pairs",
    )
    return flagged


def season_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend of the total against each body and fitness measure, grouped by measurement season."""
    season_columns = {
        name: f"{block}_season"
        for block in ("physical", "fgc", "bia")
        for name in study.INSTRUMENTS[block]
    }
    cohort = read_cohort(
        spark,
        data_dir,
        [*season_columns, *season_columns.values()],
        having=["pciat_total"],
    )
    reading_structs = ", ".join(
        f"struct('{name}' AS measure, {season} AS season, {name} AS reading)"
        for name, season in season_columns.items()
    )
    long_df = cohort.selectExpr("pciat_total", f"inline(array({reading_structs}))")
    return correlation.fit_group_trends(
        long_df, "reading", "pciat_total", ["measure", "season"]
    )

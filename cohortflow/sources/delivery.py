"""Read the raw data delivered by study sites: two CSV cohorts and two Parquet datasets partitioned by wearer."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cohortflow import study
from cohortflow.runtime import run_concurrently
from cohortflow.sources.headered_csv import read_headered_csv
from cohortflow.sources.series_tree import read_series


def read_delivery(
    spark: SparkSession,
    root: str,
    table_paths: Mapping[str, str],
    headers: Mapping[str, str],
    *,
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Read the delivered tables with their short column names and declared types, without deduplicating.

    ``table_paths`` maps each table to its path under ``root``, and ``headers`` maps columns to their source names.
    All files are validated up front, and a missing declared column raises an error.
    """

    def read_table(table):
        path = f"{root}/{table_paths[table]}"
        schema = study.SCHEMAS[table]
        if table in study.SERIES_TABLE_BY_COHORT:
            return read_headered_csv(
                spark, path, schema, headers, multi_line=multi_line
            )
        return read_series(spark, path, schema, headers=headers)

    return dict(
        zip(
            table_paths,
            run_concurrently(
                spark, [partial(read_table, table) for table in table_paths]
            ),
        )
    )

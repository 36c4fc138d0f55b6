"""Readers for the study's Parquet tables, each stored as ``<data_dir>/<table>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType

from cohortflow import study
from cohortflow.functions.columns import (
    columns_by_type,
    quote,
    require_columns,
    with_sql,
)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in double columns, since Spark orders NaN above every number."""
    return with_sql(
        df,
        {
            name: f"nanvl({quote(name)}, NULL)"
            for name in columns_by_type(df, DoubleType)
        },
    )


def _scan(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table after validating its columns, since Spark would silently read missing ones as null."""
    path = f"{data_dir}/{table}.parquet"
    schema = study.SCHEMAS[table]
    require_columns(spark.read.parquet(path), schema.names, f"read {path}")
    return spark.read.schema(schema).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all rows of a table using its declared schema."""
    return nan_as_null(_scan(spark, data_dir, table))


def read_with_source_schema(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Read a table with the schema inferred from its files, for validating a delivery."""
    return nan_as_null(spark.read.parquet(f"{data_dir}/{table}.parquet"))


def read_cohort(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    *,
    having: Sequence[str] = (),
    table: str = "participants",
) -> DataFrame:
    """Return one row per participant with no missing values in the ``having`` columns.

    Rows with the same id are exact duplicates, so only ``id``, ``columns`` and ``having`` are read and shuffled.
    """
    df = _scan(spark, data_dir, table)
    if columns is not None:
        df = df.selectExpr(*dict.fromkeys(["id", *columns, *having]))
    if having:
        df = df.where(
            " AND ".join(f"{name} IS NOT NULL AND NOT isnan({name})" for name in having)
        )
    return nan_as_null(df).distinct()


def read_worn_samples(
    spark: SparkSession, data_dir: str, table: str = "actigraphy"
) -> DataFrame:
    """Read the samples recorded while the sensor was worn. The filter is pushed down to the Parquet scan."""
    return nan_as_null(_scan(spark, data_dir, table).where("non_wear_flag = 0"))


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a streaming file source."""
    reader = spark.readStream.schema(study.SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source rejects a literal path to a single file, but accepts a glob matching either a file or a folder.
    return nan_as_null(reader.parquet(f"{data_dir}/{{{table}.parquet}}"))

"""Read and write CSV and TSV files. Empty fields are null, and quotes are escaped by doubling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cohortflow.functions.columns import quote
from cohortflow.sources.tables import nan_as_null

DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, *, quote_all: bool = False) -> None:
    """Write CSV files with headers to a new folder, one file per partition."""
    df.write.options(**DIALECT).csv(path, header=True, quoteAll=quote_all)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, *, multi_line: bool = True
) -> DataFrame:
    """Read CSV with a header, failing if the header or any value does not match the schema.

    Disable ``multi_line`` to make very large files splittable when their values contain no line breaks.
    """
    reader = spark.read.schema(schema).options(**DIALECT, enforceSchema=False)
    return nan_as_null(
        reader.csv(path, header=True, multiLine=multi_line, mode="FAILFAST")
    )


def write_and_reload_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header and read it back, so downstream actions do not recompute ``df``."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def write_delimited(
    df: DataFrame, path: str, *, separator: str = "\t", comment: str = "#"
) -> None:
    """Write delimited text, listing the column names in a leading comment line in each file instead of a header."""
    first_column, *other_columns = df.columns
    renamed_df = df.toDF(f"{comment} {first_column}", *other_columns)
    # The writer quotes lines that start with its comment character, so set that to one that never occurs.
    renamed_df.write.options(**DIALECT, comment="\x01").csv(
        path, sep=separator, header=True
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    columns: Sequence[str] | None = None,
    *,
    separator: str = "\t",
    comment: str = "#",
) -> DataFrame:
    """Read headerless delimited text, skipping comment lines and optionally selecting ``columns``."""
    df = (
        spark.read.schema(schema)
        .options(**DIALECT)
        .csv(path, sep=separator, comment=comment, mode="FAILFAST")
    )
    return nan_as_null(df.selectExpr(*map(quote, columns)) if columns else df)

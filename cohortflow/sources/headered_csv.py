"""Read CSV files by header, mapping source column names to a target schema regardless of column order."""

import csv
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from cohortflow.functions.columns import literal, quote
from cohortflow.runtime import collect_small
from cohortflow.sources.csv_lines import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    MISSING_TOKENS,
)
from cohortflow.sources.csv_records import CsvRecords
from cohortflow.sources.delimited import DIALECT


def read_headered_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    headers: Mapping[str, str],
    *,
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file, folder or glob into ``schema``. ``headers`` maps schema columns to their source names.

    Columns are resolved from each file's own header, and undeclared columns are ignored. Empty fields, ``NA`` and
    ``NaN`` are read as null. A missing column fails immediately, while a malformed record fails when it is read.
    Large files are read in parallel; see ``CsvRecords`` for details, including ``multi_line``.
    """
    csv_records = CsvRecords(spark, path, multi_line=multi_line)
    dfs = []
    options = {name: str(value) for name, value in DIALECT.items()} | {
        "mode": "FAILFAST"
    }
    for header, files in _group_files_by_header(csv_records).items():
        source_columns = [headers.get(name, name) for name in schema.names]
        if unresolved_columns := ", ".join(
            name for name in source_columns if header.count(name) != 1
        ):
            raise ValueError(
                f"{unquote(files[0])} needs exactly one column of each of these names: {unresolved_columns}."
            )
        raw_schema = ", ".join(f"field_{index} string" for index in range(len(header)))
        cast_exprs = [
            _cast_field_sql(f"field_{header.index(name)}", name, field)
            for name, field in zip(source_columns, schema, strict=True)
        ]
        # Filters cannot be pushed down through a generator, so each record is parsed only once.
        parsed = inline(array(from_csv("record", raw_schema, options)))
        dfs.append(
            csv_records.records()
            .where(col("file").isin(files))
            .select("file", parsed)
            .selectExpr(*cast_exprs)
        )
    if not dfs:
        raise ValueError(f"{path} holds no file with a header.")
    return reduce(DataFrame.union, dfs)


def _group_files_by_header(csv_records: CsvRecords) -> dict[tuple[str, ...], list[str]]:
    files_by_header = {}
    for file, line in sorted(collect_small(csv_records.headers())):
        files_by_header.setdefault(tuple(next(csv.reader([line]))), []).append(file)
    return files_by_header


def _cast_field_sql(raw_col: str, source_name: str, field: StructField) -> str:
    """Build SQL that casts a string column to its declared type. Integers may have a trailing ".0"."""
    type_name = field.dataType.simpleString()
    value_sql = raw_col
    if not isinstance(field.dataType, StringType):
        pattern = (
            rf"{INTEGER_PATTERN}(?:\.0*)?"
            if isinstance(field.dataType, IntegerType)
            else DECIMAL_PATTERN
        )
        cast_sql = f"try_cast(try_cast({raw_col} AS double) AS {type_name})"
        is_valid = f"{raw_col} RLIKE {literal(rf'\A{pattern}\z')} AND abs(double(number)) < double('inf')"
        error_message = f"concat({literal(f'Column {source_name} holds no {type_name} but ')}, {raw_col}, ' in ', file)"
        # The lambda parses the number once and keeps codegen from emitting an oversized method for wide tables.
        value_sql = f"transform(array({cast_sql}), number -> IF({is_valid}, number, raise_error({error_message})))[0]"
    return f"IF(nvl({raw_col}, '') IN ({', '.join(map(literal, MISSING_TOKENS))}), NULL, {value_sql}) AS {quote(field.name)}"

"""Validation of a table's columns and coded values against a data dictionary."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when
from pyspark.sql.types import NumericType

from cohortflow.functions.columns import columns_by_type, literal, melt, quote, with_sql
from cohortflow.runtime import collect_small
from cohortflow.sources.csv_lines import DECIMAL_PATTERN


def validate_fields(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Report whether each dictionary field is in ``df``, with its non-null, invalid and distinct invalid counts.

    Strings are compared exactly and numbers by value. Only the dictionary rows for columns of ``df`` are collected.
    """
    is_present = expr(f"field_name IN ({', '.join(map(literal, df.columns))})")
    rules = dict(
        collect_small(
            dictionary.where(is_present).select("field_name", "allowed_values"),
            len(df.columns),
        )
    )
    numeric_cols = set(columns_by_type(df, NumericType))

    def build_check_sql(name, allowed):
        entries = [entry.strip(" ") for entry in (allowed or "").split(",")]
        if name in numeric_cols:
            entries = [
                float(entry)
                for entry in entries
                if re.fullmatch(DECIMAL_PATTERN, entry)
            ]
        is_allowed = (
            " OR ".join(f"{quote(name)} = {literal(entry)}" for entry in entries)
            or "false"
        )
        invalid_value = f"if({'true' if allowed is None else is_allowed}, NULL, string({quote(name)}))"
        return f"if({quote(name)} IS NULL, NULL, struct({invalid_value} AS invalid))"

    checks = {
        name: build_check_sql(name, rules.get(name)) for name in rules or df.columns[:1]
    }
    long_df = melt(with_sql(df, checks), list(checks), name="field_name")
    counts = (
        long_df.groupBy("field_name", col("value.invalid").alias("wrong"))
        .count()
        .groupBy("field_name")
        .agg(
            F.sum("count").alias("non_nulls"),
            expr("sum(if(wrong IS NULL, 0, count)) AS invalid"),
            count("wrong").alias("distinct_invalid"),
        )
    )
    metrics = [
        when(is_present, coalesce(name, lit(0))).alias(name)
        for name in counts.columns[1:]
    ]
    return dictionary.join(counts, "field_name", "left").select(
        "field_name", is_present.alias("present"), *metrics
    )

"""Feature engineering: indicator columns, zone encoding, scaling, polynomial terms and row-level UDFs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement

import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cohortflow.functions.columns import (
    as_column,
    literal,
    quote,
    require_columns,
    with_sql,
)
from cohortflow.functions.rowwise import count_non_null
from cohortflow.functions.zones import ZoneRule
from cohortflow.operators import statistics
from cohortflow.operators.imputation import SimpleImputer
from cohortflow.operators.stages import DataclassStage, SQLProjection


def one_hot_encode(
    df: DataFrame, column: str, indicators: Mapping[str, str | int]
) -> DataFrame:
    """Add a 0/1 column for each ``name: category`` entry. Nulls and unlisted categories encode as all zeros."""
    return with_sql(
        df,
        {
            name: f"int({quote(column)} <=> {literal(value)})"
            for name, value in indicators.items()
        },
    )


def add_pairwise_matches(
    df: DataFrame, columns: Sequence[str], name_func: Callable[[str, str], str]
) -> DataFrame:
    """Add a 0/1 column for each pair of columns, set to 1 where both are equal and non-null."""
    pairs = combinations(columns, 2)
    return with_sql(
        df, {name_func(a, b): f"if({quote(a)} = {quote(b)}, 1, 0)" for a, b in pairs}
    )


def add_word_frequencies(
    df: DataFrame, columns: Sequence[str], words: Mapping[str, str], known: str
) -> DataFrame:
    """Add a non-null count column named by ``known`` and a frequency column for each ``name: word`` entry.

    The frequency is the number of occurrences across ``columns`` divided by the row's non-null count.
    """

    def build_count_sql(word):
        matched_lengths = [
            f"coalesce(length({c}) - length(replace({c}, {literal(word)}, '')), 0)"
            for c in map(quote, columns)
        ]
        return f"({' + '.join(matched_lengths)}) div {len(word)}"

    frequency_exprs = {
        name: f"try_divide({build_count_sql(word)}, {quote(known)})"
        for name, word in words.items()
    }
    return with_sql(df.withColumn(known, count_non_null(columns)), frequency_exprs)


def encode_zones(
    df: DataFrame, rules: Mapping[str, ZoneRule], *, strict: bool = False
) -> DataFrame:
    """Recompute the zone columns in ``rules`` that exist in the DataFrame.

    If a rule's input column is missing, raise an error when ``strict`` is set. Otherwise, keep the zone's
    existing values and impute nulls with their mean.
    """
    existing_columns = set(df.columns)
    applicable_rules = {
        name: rule for name, rule in rules.items() if name in existing_columns
    }
    if strict:
        for name, rule in applicable_rules.items():
            require_columns(df, rule.inputs, f"compute {name}")
    zone_exprs = {
        name: rule.zone()
        for name, rule in applicable_rules.items()
        if existing_columns.issuperset(rule.inputs)
    }
    fallback_imputer = SimpleImputer(
        mean=[name for name in applicable_rules if name not in zone_exprs]
    )
    return fallback_imputer.fit(df).transform(df).withColumns(zone_exprs)


def apply_row_udf(
    func: Callable, columns: Sequence[str], result_type: DataType
) -> Column:
    """Apply a Python function to each row's values using a batched Arrow UDF.

    Nulls are passed as None. The result is null for rows where ``func`` raises or returns an incompatible type.
    """
    arrow_type = to_arrow_type(result_type)

    def try_apply(values):
        try:
            return pa.scalar(func(*values), arrow_type, from_pandas=True)
        except Exception:
            return None

    @arrow_udf(result_type)
    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            [
                try_apply(values)
                for values in zip(*(array.to_pylist() for array in arrays))
            ],
            arrow_type,
        )

    return apply_to_batch(*map(as_column, columns))


def polynomial_terms(
    df: DataFrame, key: str, exponent_columns: Mapping[str, str], degree: int
) -> DataFrame:
    """Return one row per key and polynomial term up to ``degree``, with its ``term_value``.

    ``exponent_columns`` maps each input column to the output column that holds its exponent.
    """

    def build_term_sql(factors):
        exponents = [
            f"{factors.count(column)} AS {quote(name)}"
            for column, name in exponent_columns.items()
        ]
        product = " * ".join(f"double({quote(column)})" for column in factors)
        return f"struct({', '.join(exponents)}, {product} AS term_value)"

    terms = [
        build_term_sql(factors)
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(exponent_columns, term_degree)
    ]
    return df.selectExpr(quote(key), f"inline(array({', '.join(terms)}))")


def polynomial_columns(columns: Sequence[str], degree: int) -> dict[str, str]:
    """Return the column name and SQL expression of each polynomial term up to ``degree``, for use as model features."""
    terms = (
        factors
        for term_degree in range(1, degree + 1)
        for factors in combinations_with_replacement(columns, term_degree)
    )
    return {
        "_".join(
            f"{name}_{factors.count(name)}" for name in dict.fromkeys(factors)
        ): " * ".join(f"double({quote(name)})" for name in factors)
        for factors in terms
    }


@dataclass(eq=False)
class Standardizer(DataclassStage, Estimator):
    """Centres columns and scales them by their population standard deviation (1 if constant), preserving nulls."""

    columns: Sequence[str]

    def fit_both_ways(self, dataset: DataFrame) -> tuple[SQLProjection, SQLProjection]:
        """Fit and return the standardization transform and its inverse."""
        stats = statistics.column_stats(
            dataset,
            self.columns,
            mean=statistics.MEAN_SQL,
            sd=statistics.POPULATION_SD_SQL,
        )
        scaling_params = [
            (name, literal(stats[name].mean or 0.0), literal(stats[name].sd or 1.0))
            for name in self.columns
        ]
        return (
            SQLProjection(
                {
                    name: f"({quote(name)} - {mean}) / {scale}"
                    for name, mean, scale in scaling_params
                }
            ),
            SQLProjection(
                {
                    name: f"{quote(name)} * {scale} + {mean}"
                    for name, mean, scale in scaling_params
                }
            ),
        )

    def _fit(self, dataset: DataFrame) -> SQLProjection:
        return self.fit_both_ways(dataset)[0]

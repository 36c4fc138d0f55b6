import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType

from cohortflow import study
from cohortflow.functions import classes, clock, rowwise
from cohortflow.functions.columns import literal, with_sql
from cohortflow.operators.encoding import apply_row_udf, encode_zones
from cohortflow.runtime import create_small_df


def evaluate(spark, expression, rows, schema="a double"):
    df = create_small_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in rows], schema
    )
    return [row[0] for row in df.select(expression).collect()]


def test_table_column_counts():
    column_lists = [
        study.PARTICIPANT_COLUMNS,
        study.UNLABELLED_COLUMNS,
        study.CLEANED_COLUMNS,
        study.REDUCED_COLUMNS,
        study.PREDICTORS,
    ]
    assert [len(columns) for columns in column_lists] == [82, 59, 76, 52, 29]


def test_maps_scores_to_classes(spark):
    assert evaluate(
        spark, classes.cut("a", study.STANDARD_EDGES), [0, 29.9, 30, 49, 79, 100]
    ) == [0, 0, 1, 2, 3, None]
    scores = [-0.1, 26.9, 27, 39, 79, 100, None]
    assert evaluate(spark, classes.digitize("a", study.TUNED_EDGES), scores) == [
        -1,
        0,
        1,
        2,
        3,
        4,
        None,
    ]
    assert evaluate(
        spark, classes.digitize("a", study.TUNED_EDGES, clip=True), scores
    ) == [0, 0, 1, 2, 3, 3, None]
    assert evaluate(spark, classes.score_to_class("a", 4), [0, 0.25, 0.26, 1, 1.1]) == [
        0,
        0,
        1,
        3,
        -1,
    ]
    assert evaluate(spark, classes.round_to_class("a"), [0.5, 1.5, 2.5]) == [0, 2, 2]


@pytest.mark.parametrize(
    "rule, scores, best",
    [
        ("difference", [0.5, -0.25, 0.5, 0.25], 0),
        ("product", [0.5, 0.125, 0.5625, 0.25], 2),
    ],
)
def test_ordinal_scores(spark, rule, scores, best):
    expression = classes.ordinal_scores(
        [lit(probability) for probability in (0.5, 0.75, 0.25)], rule
    )
    assert tuple(
        spark.range(1).select(expression, rowwise.row_argmax(expression)).first()
    ) == (scores, best)


def test_row_arithmetic_with_nulls(spark):
    rows = [(7, 6), (7, None), (None, None)]
    schema = "a double, b double"
    assert evaluate(spark, rowwise.row_mean(["a", "b"]), rows, schema) == [6.5, 7, None]
    assert evaluate(spark, rowwise.total_seconds("a", "b"), rows, schema) == [
        426,
        None,
        None,
    ]
    assert evaluate(spark, rowwise.null_positions(["a", "b"]), rows, schema) == [
        [],
        [2],
        [1, 2],
    ]
    assert evaluate(spark, rowwise.safe_log("a"), [0, 1, -2]) == [-1, 0, None]


def test_nearest_bucket_rounds_half_to_even_including_before_1970(spark):
    times = [
        (0, 2_500_000_000),
        (0, 2_500_000_001),
        (0, 7_500_000_000),
        (-1, 86_397_500_000_000),
        (-1, 86_392_500_000_000),
    ]
    assert evaluate(
        spark, clock.nearest_bucket("day", "nanos", 5), times, "day int, nanos long"
    ) == [0, 1, 2, 0, -2]


def test_generated_sql_preserves_special_identifiers_and_literals(spark):
    values = {"a-b.c": "it's \\ fine", "`": 0.1 + 0.2, "low": float("-inf")}
    assert with_sql(
        spark.range(1), {name: literal(value) for name, value in values.items()}
    ).first().asDict() == {"id": 0, **values}


def test_zones_with_edge_case_ages_and_sex_codes(spark):
    rows = [(0, 7.5, 50), (0, 6, 2), (1, 6, 2), (9, 6, 50), (0, 6, None)]
    assert evaluate(
        spark,
        study.ZONE_RULES["fgc_pu_zone"].zone(),
        rows,
        "sex int, age double, fgc_pu double",
    ) == [0, 1, 0, None, None]


def test_missing_zone_input_column_falls_back_unless_strict(spark):
    df = create_small_df(
        spark, [(9, 1.0), (9, 0.0), (9, None)], "age int, fgc_tl_zone double"
    )
    assert [
        row.fgc_tl_zone for row in encode_zones(df, study.ZONE_RULES).collect()
    ] == [1, 0, 0.5]
    with pytest.raises(ValueError, match="no column fgc_tl"):
        encode_zones(df, study.ZONE_RULES, strict=True)


def test_row_udf_returns_null_only_for_failing_rows(spark):
    assert evaluate(
        spark, apply_row_udf(lambda a: 1 / a, ["a"], DoubleType()), [2, 0, None]
    ) == [0.5, None, None]

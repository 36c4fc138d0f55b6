import csv

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType
from cohortflow.runtime import create_small_df
from cohortflow.sources.delimited import write_csv
from cohortflow.sources.headered_csv import read_headered_csv

SCHEMA = "id string, age int, note string, x double"


def read(spark, path, **options):
    return read_headered_csv(
        spark, str(path), StructType.fromDDL(SCHEMA), {"age": "Demos-Age"}, **options
    )


def load(spark, path, **options):
    return sorted(read(spark, path, **options).collect())


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4096)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_round_trip_preserves_edge_case_values(spark, tmp_path):
    notes = [
        ' Été, "late" ',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        '"',
        '""',
        "back\\",
        "#",
        " ",
        "null",
        "na",
        None,
    ]
    rows = [(f"{i:05d}e10", -i, note, 1e-320 + i / 7) for i, note in enumerate(notes)]
    df = (
        create_small_df(spark, rows, SCHEMA)
        .withColumnRenamed("age", "Demos-Age")
        .coalesce(2)
    )
    write_csv(df, f"{tmp_path}/csv", quote_all=True)
    assert load(spark, tmp_path / "csv") == rows


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(
    spark, small_blocks, tmp_path, line_end
):
    # Some notes look like records or headers, and one spans several input splits.
    edge_cases = [
        'a\n00001,1,"b",2\n',
        "\n\n",
        '"\n"',
        'x,"\r\n",y',
        "\nid,Demos-Age,note,x\n",
        'say "hi"',
        "plain",
    ]
    notes = [
        *np.random.default_rng(0).choice(edge_cases, 2000).tolist(),
        "1,2,3,4\n" * 2000,
        *["plain"] * 2000,
    ]
    rows = [(f"{i:05d}", i, note, i / 4) for i, note in enumerate(notes)]
    with open(tmp_path / "site.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "Demos-Age", "note", "x"), *rows]
        )
    result = sorted(
        read(spark, tmp_path).selectExpr("*", "spark_partition_id()").collect()
    )
    assert [row[:-1] for row in result] == rows and len(
        {row[-1] for row in result}
    ) > 10


def test_unescaped_quote_is_literal_when_multi_line_is_disabled(spark, tmp_path):
    (tmp_path / "site.csv").write_text(
        'id,Demos-Age,note,x\n01,7,5" tall,1\n\n02,8,b,2'
    )
    assert load(spark, tmp_path, multi_line=False) == [
        ("01", 7, '5" tall', 1.0),
        ("02", 8, "b", 2.0),
    ]


def test_columns_are_resolved_by_header_per_file(spark, tmp_path):
    (tmp_path / "site [1].csv").write_text(
        '﻿id,Demos-Age,note,x\r\n01,7.0,"NA",NaN\r\n'
    )
    (tmp_path / "site 2.csv").write_text('x,other,note,Demos-Age,id\n1e2,?,"",NA,02\n')
    assert load(spark, tmp_path) == [("01", 7, None, None), ("02", None, None, 100.0)]


# These files are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("id,note,x\n01,a,1\n", "Demos-Age"),
        ("id,Demos-Age,note,x\n01,7.5,a,1\n", "Demos-Age holds no int but 7.5"),
        ("id,Demos-Age,note,x\n01,7,a,1d\n", "x holds no double but 1d"),
        ("id,Demos-Age,note,x\n01,7,a\n", "MALFORMED_RECORD"),
        ("id,Demos-Age,note,x\n01,7,a,1,2\n", "MALFORMED_RECORD"),
        ('id,Demos-Age,note,x\n01,7,"a,1\n02,7,b,1\n', "never closed"),
        (
            'id,Demos-Age,note,x\n01,7,5",1\n02,7,6",1\n',
            "quote inside an unquoted value",
        ),
    ],
)
def test_rejects_invalid_csv(spark, tmp_path, text, message):
    (tmp_path / "site.csv").write_text(text)
    with pytest.raises(Exception, match=message):
        load(spark, tmp_path)

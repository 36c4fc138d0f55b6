import csv
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from cohortflow.operators.activity import ActivityRules
from cohortflow.plans.intake.feature_store import FeatureStore
from cohortflow.runtime import create_small_df
from cohortflow.sources import delimited
from cohortflow.sources.keyed_table import KeyedTable
from cohortflow.sources.tables import read_table
from tests.support import make_series_table

SCHEMA = "id string, age int, note string, x double"


def test_delimited_files_preserve_edge_case_values(spark, tmp_path):
    df = create_small_df(
        spark,
        [("00001e10", None, ' Été, "late"\n#', 0.1 + 0.2), ("00000002", 3, None, None)],
        SCHEMA,
    )
    assert sorted(
        delimited.write_and_reload_csv(df, f"{tmp_path}/csv").collect()
    ) == sorted(df.collect())
    delimited.write_delimited(df.where("age = 3"), f"{tmp_path}/tsv")
    assert (
        next(Path(tmp_path, "tsv").glob("part-*")).read_text()
        == "# id\tage\tnote\tx\n00000002\t3\t\t\n"
    )


def test_upserts_are_atomic_idempotent_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id string, x int", ["id"], compact_every=2
    )
    assert table.read().collect() == []
    for batch_id, rows in [
        ("a", [("p", 1), ("q", 1)]),
        ("b", [("q", 2)]),
        ("c", [("r", 3)]),
        ("b", [("q", 9)]),
        ("d", [("p", 4)]),
    ]:
        table.upsert(create_small_df(spark, rows, table.schema), batch_id)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(
            spark.range(1).selectExpr("'p' AS id", "int(raise_error('stopped')) AS x"),
            "e",
        )
    assert dict(table.read().collect()) == {"p": 4, "q": 2, "r": 3}
    assert dict(
        table.lookup(create_small_df(spark, [("p",), ("z",)], "id string")).collect()
    ) == {"p": 4}


def test_upsert_reads_and_compacts_only_the_affected_partition(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "id string, day int, x int",
        ["id", "day"],
        "day",
        1,
        compact_every=2,
    )
    table.upsert(
        create_small_df(
            spark,
            [(key, day, 0) for key in "pq" for day in range(-5, 20)],
            table.schema,
        ),
        "history",
    )
    # Temporarily corrupt the files in all other day partitions so that reading them would fail.
    backups = {
        file: file.read_bytes()
        for file in tmp_path.glob("*/*/*.parquet")
        if file.parent.name != "part=7_0"
    }
    for file in backups:
        file.write_text("unreadable")
    for x in (1, 2, 3):
        table.upsert(create_small_df(spark, [("p", 7, x)], table.schema), f"change{x}")
    result_df = table.lookup(
        create_small_df(spark, [("p", 7), ("q", 7)], "id string, day int")
    )
    assert (
        sorted(result_df.collect()) == [("p", 7, 3), ("q", 7, 0)]
        and len(result_df.inputFiles()) == 2
    )
    assert len(backups) == 24 and {
        directory.name for directory in tmp_path.glob("*.change*/part=*")
    } == {"part=7_0"}
    for file, content in backups.items():
        file.write_bytes(content)
    assert table.read().selectExpr("count(*)", "sum(x)").first() == (50, 3)


def test_deliveries_are_deduplicated_by_name_not_content(spark, tmp_path):
    store = FeatureStore(spark, str(tmp_path), ActivityRules(min_bouts=1))
    for name, num_bouts, expected in [
        ("jan", 1, 1),
        ("feb", 2, 2),
        ("mar", 1, 1),
        ("feb", 2, 1),
    ]:
        store.deliver(
            spark.createDataFrame(
                make_series_table("a", [(i, 3, 0.5, 1.0) for i in range(num_bouts)])
            ),
            name,
        )
        assert store.table.read().first().mvpa192 == expected


def test_read_table_raises_on_missing_column(spark, tmp_path):
    pq.write_table(
        make_series_table("a", [(0, 3, 0.1, 1.0)]).drop_columns("enmo"),
        tmp_path / "actigraphy.parquet",
    )
    with pytest.raises(ValueError, match="no column enmo"):
        read_table(spark, str(tmp_path), "actigraphy")

"""Tests for jobs that ingest a raw data delivery. The input files are written without Spark."""

import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortflow import study
from cohortflow.plans.prediction.jobs import predict_from_delivery
from cohortflow.plans.preparation.steps import read_cleaned
from tests.support import make_series_table, to_pandas

NARROW_TYPES = {
    "step": "uint32",
    "weekday": "int8",
    "quarter": "int64",
    "relative_date_PCIAT": "float32",
}


@pytest.fixture(scope="module")
def delivery(data_dir, tmp_path_factory):
    """Write a raw delivery that includes synthetic extraneous files.

    Each series is split across two files that differ in numeric type widths and in row and column order.
    """
    root = tmp_path_factory.mktemp("delivery") / "site é"
    root.mkdir()
    for table, name in (study.COHORT_FILES | study.SERIES_FOLDERS).items():
        pdf = pd.read_parquet(f"{data_dir}/{table}.parquet").rename(
            columns=study.SOURCE_COLUMN_NAMES
        )
        if table in study.COHORT_FILES:
            pdf.to_csv(root / name, index=False)
            continue
        for participant_id, samples in pdf.set_index("id").groupby("id"):
            (folder := root / name / f"id={participant_id}").mkdir(parents=True)
            samples[::2].to_parquet(folder / "part-0.parquet", index=False)
            samples[1::2].astype(NARROW_TYPES).iloc[::-1, ::-1].to_parquet(
                folder / "part [1].parquet", index=False
            )
        for extra_file in ("device.log", "notes.parquet", "../summary.parquet"):
            (folder / extra_file).write_text("not Parquet")
        (folder / "unfinished.parquet").touch()
        shutil.copy(folder / "part-0.parquet", folder / ".hidden.parquet")
        shutil.copytree(folder, root / name / "backup" / folder.name)
    return root


def write_samples(series_dir, participant_id, **overrides):
    samples = make_series_table(participant_id, [(0, 3, 0.1, 1.0)]).drop_columns("id")
    columns = dict(zip(samples.column_names, samples.columns)) | overrides
    (series_dir / f"id={participant_id}").mkdir(parents=True)
    output_columns = {
        name: values for name, values in columns.items() if values is not None
    }
    pq.write_table(
        pa.table(output_columns), series_dir / f"id={participant_id}" / "part-0.parquet"
    )


def test_file_with_missing_columns_fails_before_writing_output(
    spark, delivery, tmp_path
):
    shutil.copytree(delivery, tmp_path / "in")
    write_samples(tmp_path / "in" / study.SERIES_FOLDERS["new_actigraphy"], "00001e10")
    with pytest.raises(
        ValueError,
        match="id=00001e10/part-0.parquet .* X, Y, Z, non-wear_flag, relative_date_PCIAT",
    ):
        predict_from_delivery(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    assert not (tmp_path / "out").exists()

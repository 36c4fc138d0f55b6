"""Tests that fixed overhead is amortized across short series."""

import pyarrow as pa
import pyarrow.parquet as pq

from cohortflow.sources import series_manifest


def test_column_types_are_resolved_once_per_schema(tmp_path, monkeypatch):
    calls = []
    readable_as = series_manifest._readable_as
    monkeypatch.setattr(
        series_manifest,
        "_readable_as",
        lambda dtype: calls.append(dtype) or readable_as(dtype),
    )
    for participant_id, step in enumerate([1, 2, 3, 4.0]):
        (tmp_path / f"id={participant_id}").mkdir()
        pq.write_table(
            pa.table({"step": [step]}),
            tmp_path / f"id={participant_id}" / "part-0.parquet",
        )
    path_batch = pa.record_batch(
        {
            "path": [
                f"file:{tmp_path}/id={participant_id}" for participant_id in range(4)
            ]
        }
    )
    (footers,) = series_manifest._read_footers([path_batch])
    assert footers["types"].to_pylist() == [[("step", "bigint")]] * 3 + [
        [("step", "double")]
    ]
    assert calls == [pa.int64(), pa.float64()]

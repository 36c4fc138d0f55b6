import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest

from cohortflow import study
from cohortflow.plans import get_equivalent_sql
from cohortflow.plans.live import jobs
from tests.support import (
    assert_close,
    assert_same_rows,
    linear_fit,
    load_cohort,
    run_sql,
    to_pandas,
)


def test_daily_counts_handle_late_data_restarts_and_batch_replay(
    spark, odd_dir, tmp_path
):
    samples = pq.read_table(f"{odd_dir}/actigraphy.parquet")
    input_dir = tmp_path / "actigraphy.parquet"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    first_indices, second_indices = np.array_split(
        np.random.default_rng(0).permutation(len(samples)), 2
    )
    pq.write_table(samples.take(first_indices), input_dir / "first.parquet")
    jobs.stream_daily_activity(spark, str(tmp_path), str(output_dir))
    # Simulate a failure after the batch is written to the sink but before it is committed to the checkpoint.
    for commit_file in (output_dir / "progress" / "commits").iterdir():
        commit_file.unlink()
    pq.write_table(samples.take(second_indices), input_dir / "second.parquet")
    daily_df = jobs.stream_daily_activity(spark, str(tmp_path), str(output_dir))
    assert_same_rows(
        to_pandas(daily_df),
        run_sql(odd_dir, get_equivalent_sql("daily_activity_counts")),
    )


def test_stream_rejects_shared_output_dir_or_reset_checkpoint(spark, odd_dir, tmp_path):
    jobs.stream_sensor_bouts(spark, odd_dir, f"{tmp_path}/shared")
    with pytest.raises(ValueError, match="another stream"):
        jobs.stream_daily_activity(spark, odd_dir, f"{tmp_path}/shared")
    shutil.copytree(tmp_path / "shared" / "bouts", tmp_path / "reset" / "bouts")
    with pytest.raises(ValueError, match="has been reset"):
        jobs.stream_sensor_bouts(spark, odd_dir, f"{tmp_path}/reset")


def test_each_new_participant_is_scored_exactly_once(spark, odd_dir, tmp_path):
    shutil.copy(f"{odd_dir}/participants.parquet", tmp_path)
    participants = pq.read_table(f"{odd_dir}/new_participants.parquet")
    input_dir = tmp_path / "new_participants.parquet"
    input_dir.mkdir()
    for batch_id, batch in enumerate(
        [participants.slice(0, 15), participants.slice(10)]
    ):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        scores = jobs.stream_severity_scores(spark, str(tmp_path), f"{tmp_path}/out")
    scores = to_pandas(scores).sort_values("id")

    train = load_cohort(odd_dir).dropna(subset="pciat_total")
    test = load_cohort(odd_dir, "new_participants")[study.CLINIC_FEATURES]
    means = train[study.CLINIC_FEATURES].mean()
    expected = linear_fit(
        train[study.CLINIC_FEATURES].fillna(means), train.pciat_total
    )(test.fillna(means))
    assert scores.id.tolist() == test.index.tolist()
    assert_close(
        scores.drop(columns="id").T,
        [
            test.isna().sum(axis=1),
            expected,
            np.digitize(expected, study.TUNED_EDGES) - 1,
        ],
    )

"""Streaming upserts into keyed tables."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cohortflow.sources.folders import glob_paths, read_text
from cohortflow.sources.keyed_table import KeyedTable


def start_upserts(
    stream: DataFrame,
    stream_type: str,
    table: KeyedTable,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch(batch, label)`` for each micro-batch.

    The query triggers at ``interval`` (e.g. "1 minute") or, if omitted, processes all available data and stops.

    Spark replays an uncommitted batch with the same rows and label, and keyed tables skip labels already applied,
    which gives exactly-once semantics. Labels include ``stream_type`` and the query ID. ``table`` must be the first
    table that ``process_batch`` writes. If it has labels from another stream type or query ID, ``ValueError`` is
    raised because rows would be missed or double-counted.
    """

    def get_stream_id():
        metadata_paths = glob_paths(table.spark, checkpoint_dir, "metadata")
        return (
            f"{stream_type}-{json.loads(read_text(table.spark, metadata_paths[0]))['id']}"
            if metadata_paths
            else None
        )

    if other_stream_ids := {label.rpartition("-")[0] for label in table.labels()} - {
        get_stream_id()
    }:
        raise ValueError(
            f"{table.path} was fed by another stream ({min(other_stream_ids)}), or {checkpoint_dir} has been reset. "
            f"Give this {stream_type} stream a folder of its own."
        )
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: process_batch(batch, f"{get_stream_id()}-{batch_id}")
    )
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )

"""Helpers for processing Arrow batches in bounded memory and merging per-task results."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20

Batches = Iterable[pa.RecordBatch]


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of every element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def slice_by_size(sizes, max_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most ``max_size``. An oversized row gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_by_bytes(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive string or binary values totalling at most ``max_bytes``."""
    return slice_by_size(pc.binary_length(values).to_numpy(), max_bytes)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array with one element per segment of ``values``, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_binary_array(values: pa.Array, dtype="u1") -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated contents and offsets of a string or binary array. Inverse of ``to_binary_array``."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    contents = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return contents, (offsets - offsets[0]) // contents.itemsize


class WorkerSingleton:
    """Lazily calls ``factory(*data)`` once per Python worker. ``data`` is broadcast, so callers must limit its size."""

    def __init__(self, spark: SparkSession, factory: Callable, *data):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self):
        # Workers cache broadcast values across tasks, so an instance stored inside one is reused too.
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["data"])
        return cache["built"]

    def release(self) -> None:
        """Destroy the broadcast. Call only after all results that depend on it have been materialized."""
        self._shared.destroy()


def aggregate_count_tables(
    df: DataFrame,
    update_counts: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple,
) -> np.ndarray:
    """Aggregate sparse counts into an array of ``shape`` by calling ``update_counts(batch, table)`` on each batch."""

    def count_partition(batches: Batches) -> Batches:
        table = np.zeros(shape)
        for batch in batches:
            update_counts(batch, table)
        nonzero_indices = np.flatnonzero(table)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": table.flat[nonzero_indices]}
        )

    partial_counts = df.mapInArrow(count_partition, "cell long, value double")
    sums = partial_counts.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(shape)
    total.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return total

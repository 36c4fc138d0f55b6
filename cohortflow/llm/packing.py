"""Pack tokenized documents into as few fixed-length training sequences as possible, avoiding unnecessary splits.

The packing plan is computed for the whole corpus from a histogram of piece lengths. Each piece's position is then
derived from its rank among pieces of the same length, so pieces are never collected or globally sorted.
"""

from collections import Counter
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, collect_list, expr, struct

from cohortflow.llm.batches import (
    Batches,
    WorkerSingleton,
    to_binary_array,
    sizes_to_offsets,
    slice_by_bytes,
)
from cohortflow.llm.documents import doc_id, valid_utf8_text
from cohortflow.llm.encoding import TOKEN_ID_DTYPE, broadcast_encoder
from cohortflow.llm.packing_plan import PackingPattern, plan_packing
from cohortflow.runtime import (
    broadcast_if_small,
    checkpoint,
    collect_small,
    create_small_df,
    checkpoint_to_parquet,
)

MAX_BROADCAST_COUNTS = 1_000_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, task int, rank_in_task long"
_SLOT_SCHEMA = "length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def pack_documents(
    docs: DataFrame, tokenizer: Path | str, end_id: int, capacity: int
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id`` and ``offset``.

    Each document is tokenized in full and terminated with ``end_id``. Only documents longer than ``capacity`` are
    split; the first piece may be shorter and the rest are full length. ``ids`` holds little-endian unsigned 32-bit
    integers. The placement of equal-length pieces depends on the partitioning; the number of sequences does not.

    Every row is packed, including duplicates and rows with a null id. A null or empty text yields only the end id.
    An empty input returns no pieces.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    split_documents = partial(
        _split_into_pieces, broadcast_encoder(spark, tokenizer, end_id), capacity
    )
    # Checkpoint first so that a task retry cannot assign ranks that differ from those already counted.
    pieces = checkpoint_to_parquet(
        docs.select(doc_id(), valid_utf8_text()).mapInArrow(
            split_documents, _PIECE_SCHEMA
        ),
        "pieces",
    )

    counts = checkpoint(pieces.groupBy("task", "length").count())
    histogram = dict(
        collect_small(counts.groupBy("length").agg(F.sum("count")), capacity)
    )
    slots = create_small_df(
        spark, _generate_slots(plan_packing(histogram, capacity)), _SLOT_SCHEMA
    )

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("task"))
    rank_offsets = counts.select(
        "task", "length", (running_total - col("count")).alias("earlier")
    )
    with_offsets = pieces.join(
        broadcast_if_small(rank_offsets, MAX_BROADCAST_COUNTS), ["task", "length"]
    )
    with_slots = with_offsets.withColumn("rank", expr("earlier + rank_in_task")).join(
        broadcast_if_small(slots), "length"
    )
    return with_slots.where("first_rank <= rank AND rank < end_rank").selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids",
        "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
        "first_offset + (rank - first_rank) % copies * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus ``doc_ids`` and ``offsets`` for attention masks."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (pieces.groupBy("sequence_id").agg(parts)).selectExpr(
        "sequence_id",
        "aggregate(parts, X'', (ids, part) -> concat(ids, part.ids)) AS ids",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
    )


def _split_into_pieces(
    encoder: WorkerSingleton, capacity: int, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    length_counts = Counter()
    for chunk in (
        batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
    ):
        ids, offsets = encoder.get()(chunk["text"])
        pieces = []
        for row, size in enumerate(np.diff(offsets).tolist()):
            for piece_index, end in enumerate(
                range(size % capacity or capacity, size + 1, capacity)
            ):
                length = min(end, capacity)
                pieces.append(
                    (row, piece_index, end - length, length, length_counts[length])
                )
                length_counts[length] += 1
        row_indices, piece_indices, starts, lengths, ranks = np.array(pieces).T
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": starts,
                "length": lengths,
                "ids": to_binary_array(
                    ids.astype(TOKEN_ID_DTYPE, copy=False), sizes_to_offsets(lengths)
                ),
                "task": np.full(len(pieces), partition_id, np.int32),
                "rank_in_task": ranks,
            }
        )


def _generate_slots(patterns: list[PackingPattern]) -> Iterator[tuple]:
    """Yield one slot per pattern and piece length, with its rank range and its first sequence id and offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.copies.items():
            yield length, next_rank[length], next_rank[
                length
            ] + copies * pattern.repeats, copies, sequence_id, offset
            next_rank[length] += copies * pattern.repeats
            offset += copies * length
        sequence_id += pattern.repeats

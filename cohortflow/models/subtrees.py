"""Subtrees of deep trees, grown locally by tasks and, for forests, stored in and read from a table.

A fully grown forest has about as many nodes as rows times trees, so no single process may hold it. Once a node has a
small fraction of its data subset's rows, it is assigned to a batch (the ``parcel`` column), and the task that receives
the batch's rows grows the entire subtree. Each batch becomes one table row, and the node in the tree's top levels only
stores a reference to it. For scoring, rows traverse the top levels and are then cogrouped with the batches they reach.
"""

import math
import pickle
from array import array
from collections.abc import Iterable, Iterator, Mapping
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from cohortflow.models import splitting
from cohortflow.models.splitting import Bank, Seating, Trees
from cohortflow.operators.matrices import group_indices_by_label, to_matrix
from cohortflow.operators.region_index import cogroup_by_region
from cohortflow.runtime import broadcast_if_small, checkpoint_to_parquet

# Forests up to this depth are bounded in size and have no offloaded subtrees.
TOP_DEPTH = 8
# Maximum rows at the root of a forest's subtree, as a count and as a fraction of its data subset.
SUBTREE_ROWS = 32_768
SUBTREE_SHARE = 0.25
# In a boosted tree, shuffling this few rows costs less than the histograms for three or more further levels.
TWIG_ROWS, TWIG_LEVELS = 1024, 3
ROWS_PER_TASK = 2_000_000

_FIELDS = {
    "feature": "short",
    "cut": "short",
    "left": "int",
    "value": "double",
    "gain": "float",
    "root": "int",
}
_TYPE_CODES = {"short": "h", "int": "i", "float": "f", "double": "d"}
_SLOT_BITS = 32


def is_deep_forest(group: Bank) -> bool:
    return group.rule.bagged and group.depth > TOP_DEPTH


def can_offload_subtrees(group: Bank) -> bool:
    """Return whether a group's trees are deep enough for any subtree to be offloaded to a task."""
    return is_deep_forest(group) if group.rule.bagged else group.depth > TWIG_LEVELS + 1


def should_offload(group: Bank, nodes: np.ndarray, subset_size: int) -> np.ndarray:
    """Return a mask of the given non-root nodes that are cheaper to finish in one task than with further passes."""
    if group.rule.bagged:
        return is_deep_forest(group) & (
            nodes["rows"] <= _target_batch_rows(group, subset_size)
        )
    return (
        (nodes["rows"] <= TWIG_ROWS)
        & (nodes["level"] > 1)
        & (nodes["level"] <= group.depth - TWIG_LEVELS)
    )


def assign_subtree_batches(
    group: Bank, nodes: np.ndarray, subset_size: int, batch_ids: Iterator[int]
) -> np.ndarray:
    """Assign each node a ``subtree`` ID that encodes a new batch ID and a slot in that batch."""
    nodes = nodes[np.argsort(nodes["tree"], kind="stable")]
    buckets = (np.cumsum(nodes["rows"]) - nodes["rows"]) // _target_batch_rows(
        group, subset_size
    )
    _, batch_starts, batch_idx = np.unique(
        buckets, return_index=True, return_inverse=True
    )
    new_ids = np.array([next(batch_ids) for _ in batch_starts])
    nodes["subtree"] = (
        new_ids[batch_idx] << _SLOT_BITS
        | np.arange(len(nodes)) - batch_starts[batch_idx]
    )
    return nodes


def decode_subtree_id(subtree: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split subtree IDs into batch IDs and slots. Batch ID 0 means no subtree."""
    return np.divmod(subtree, 1 << _SLOT_BITS)


def pack_rows(nodes: np.ndarray, assignment: Seating) -> list[tuple[int, tuple]]:
    """Group one block's rows assigned to ``nodes`` by batch ID."""
    (bins, row_idx, node_idx, statistics), (batch_ids, slots) = (
        assignment,
        decode_subtree_id(nodes["subtree"]),
    )
    return [
        (
            batch_id,
            (
                bins.take(row_idx[entries], axis=1),
                slots[node_idx[entries]].astype(np.int32),
                statistics.take(entries, axis=1),
            ),
        )
        for batch_id, entries in group_indices_by_label(batch_ids[node_idx])
    ]


def grow_subtree_batches(
    rows: RDD,
    small: Mapping[tuple, np.ndarray],
    settings: Mapping[tuple, tuple[Bank, float]],
) -> RDD:
    """Grow subtrees from every block's ``(key, pack_rows(...))`` records. Return one ``(key, nodes)`` per batch."""

    def grow_batch(item):
        (key, batch_id), chunks = item
        bins, slots, statistics = (
            np.concatenate(arrays, axis=-1) for arrays in zip(*chunks)
        )
        roots = small[key][decode_subtree_id(small[key]["subtree"])[0] == batch_id]
        assignment = Seating(
            bins, np.arange(len(slots)), slots.astype(np.intp), statistics
        )
        return key, splitting.grow_subtrees(*settings[key], roots, assignment)

    num_shuffled_rows = sum(nodes["rows"].sum() for nodes in small.values())
    num_partitions = max(
        math.ceil(num_shuffled_rows / ROWS_PER_TASK), rows.context.defaultParallelism
    )
    chunks = rows.flatMap(
        lambda item: (((item[0], batch_id), chunk) for batch_id, chunk in item[1])
    )
    if any(is_deep_forest(settings[key][0]) for key in small):
        return _group_by_batch(chunks, num_partitions).map(grow_batch)
    return chunks.groupByKey(num_partitions, itemgetter(1)).map(grow_batch)


def _group_by_batch(chunks: RDD, num_partitions: int) -> RDD:
    """Group like ``groupByKey``, but hold one batch in Python memory instead of a task's rows for all trees."""

    def group_partition(rows: Iterable[Row]) -> Iterator[tuple]:
        for _, batch_rows in groupby(rows, itemgetter(0)):
            keys, values = zip(*(pickle.loads(row.piece) for row in batch_rows))
            yield keys[0], values

    serialized_df = chunks.map(lambda item: (item[0][1], pickle.dumps(item))).toDF(
        "parcel int, piece binary"
    )
    return (
        serialized_df.repartitionById(num_partitions, "parcel")
        .sortWithinPartitions("parcel")
        .rdd.mapPartitions(group_partition)
    )


def collect_subtrees(finished: RDD) -> dict[tuple, np.ndarray]:
    """Collect subtree nodes to the driver by key. Intended for trees whose depth limit bounds their size."""
    batches_by_key = {}
    for key, nodes in finished.collect():
        batches_by_key.setdefault(key, []).append(nodes)
    nodes_by_key = {
        key: np.concatenate(batches) for key, batches in batches_by_key.items()
    }
    for nodes in nodes_by_key.values():
        nodes["subtree"] = 0
    return nodes_by_key


def build_subtree_table(spark: SparkSession, finished: RDD) -> DataFrame:
    """Build a table with one row per batch (``parcel``), holding an array per node field and each slot's ``root``."""

    def to_row(nodes):
        trees, _ = Trees.of_nodes(nodes)
        codes = {name: _TYPE_CODES[sql_type] for name, sql_type in _FIELDS.items()}
        # Use typed arrays, since lists would allocate a Python object per value.
        arrays = (
            array(code, getattr(trees, name).astype(code).tobytes())
            for name, code in codes.items()
        )
        return int(decode_subtree_id(nodes["subtree"][0])[0]), *arrays

    schema = ", ".join(
        [
            "parcel long",
            *(f"{name} array<{sql_type}>" for name, sql_type in _FIELDS.items()),
        ]
    )
    return checkpoint_to_parquet(
        spark.createDataFrame(
            finished.values().map(to_row), schema, verifySchema=False
        ),
        "subtrees",
    )


def filter_reachable_subtrees(top_levels: Trees, table: DataFrame) -> DataFrame:
    """Filter the subtree table to the batches referenced by ``top_levels``."""
    batch_ids = pa.table(
        {"parcel": np.unique(decode_subtree_id(top_levels.subtree)[0])}
    )
    return table.join(
        table.sparkSession.createDataFrame(batch_ids), "parcel", "left_semi"
    )


def lookup_leaf_values(queries_df: DataFrame, table: DataFrame) -> DataFrame:
    """Replace each row's ``bins``, ``parcel`` and ``slot`` with the ``value`` of the leaf reached in that subtree."""
    passthrough_schema = queries_df.drop("bins", "parcel", "slot").schema

    def score_batch(queries: pa.Table, batch: pa.Table) -> list:
        fields = {name: batch[name][0].values.to_numpy() for name in _FIELDS}
        trees = Trees(**(dict.fromkeys(Trees._fields) | fields))
        leaves = trees.descend(
            to_matrix(queries["bins"]).T.copy(), trees.root[queries["slot"].to_numpy()]
        )
        return [*queries.select(passthrough_schema.names).columns, trees.value[leaves]]

    queries_df, table = (
        df.withColumnRenamed("parcel", "region") for df in (queries_df, table)
    )
    region_counts_df = broadcast_if_small(
        queries_df.groupBy("region").agg(
            count("*").alias("visitors"), lit(1).alias("size")
        )
    )
    return cogroup_by_region(
        queries_df,
        table,
        region_counts_df,
        score_batch,
        f"{passthrough_schema.toNullable().toDDL()}, value double",
    )


def _target_batch_rows(group: Bank, subset_size: int) -> int:
    """Return the target rows per batch. Nodes are added until it is reached, so a batch stays below twice this size."""
    return (
        min(SUBTREE_ROWS, math.ceil(subset_size * SUBTREE_SHARE))
        if group.rule.bagged
        else SUBTREE_ROWS
    )

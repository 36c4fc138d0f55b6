"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an aggregation, which is
combined map-side before the shuffle, and a join, where Spark splits partitions skewed by a high-degree node.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, count

from cohortflow.llm.batches import Batches
from cohortflow.runtime import SMALL_TABLE_ROWS, checkpoint_to_parquet

MAX_BUFFERED_EDGES = 1 << 19

EDGE_SCHEMA = "high long, low long"


def reduce_to_spanning_edges(
    edge_arrays: Iterable[np.ndarray], buffered: int = MAX_BUFFERED_EDGES
) -> Batches:
    """Reduce a task's 2 x n edge arrays to star graphs with the same connectivity, in bounded memory."""
    pending = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for edges in edge_arrays:
        pending.append(edges)
        num_pending += edges.shape[1]
        if num_pending > buffered:
            star_edges = _build_star_edges(np.hstack(pending))
            if star_edges.shape[1] > buffered // 2:
                yield pa.record_batch(list(star_edges), names=["high", "low"])
                star_edges = star_edges[:, :0]
            pending = [star_edges]
            num_pending = star_edges.shape[1]
    yield pa.record_batch(
        list(_build_star_edges(np.hstack(pending))), names=["high", "low"]
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of the (``high``, ``low``) edges with its ``root``, the smallest node in its component."""
    while True:
        edges = checkpoint_to_parquet(edges.distinct(), "links")
        parents, num_children = _find_min_neighbours(edges)
        with_low_parent = edges.join(
            parents.withColumnRenamed("high", "low"), "low", "left"
        )
        num_edges, num_indirect = with_low_parent.agg(
            count("*"), count("parent")
        ).first()
        if num_edges == num_children and not num_indirect:
            return edges.union(edges.select("low", "low").distinct()).toDF(
                "node", "root"
            )

        # Large-star: connect each node's larger neighbours to its minimum neighbour.
        edges = checkpoint_to_parquet(
            with_low_parent.select("high", coalesce("parent", "low").alias("low")),
            "links",
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        with_high_parent = edges.join(_find_min_neighbours(edges)[0], "high")
        edges = with_high_parent.selectExpr(
            "IF(low = parent, high, low) AS high", "parent AS low"
        )


def _find_min_neighbours(edges: DataFrame) -> tuple[DataFrame, int]:
    parents = checkpoint_to_parquet(
        edges.groupBy("high").agg(F.min("low").alias("parent")), "parents"
    )
    num_rows = parents.count()
    return (broadcast(parents) if num_rows <= SMALL_TABLE_ROWS else parents), num_rows


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, next_root := root[root]):
            root = next_root
        endpoints = root[endpoints]
    return np.stack([nodes, nodes[root]])[:, nodes != nodes[root]]

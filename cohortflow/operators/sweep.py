"""Block nested loop neighbour search for query points whose radii overlap many regions.

Replicating such queries to each region would shuffle queries times regions rows. Instead both sides are checkpointed
once, in blocks. A task holds one query block and its nearest hits in memory while streaming one stripe of the regions.
"""

import math
import pickle
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.operators import regions
from cohortflow.operators.matrices import matrix_to_arrow, to_matrix
from cohortflow.operators.region_index import POINTS_PER_TASK
from cohortflow.runtime import checkpoint

REGIONS_PER_STRIPE = 32
# When bounding boxes prune little, testing many small ones costs more than it saves.
LEAVES_PER_BOX = 4


def block_nested_loop_search(
    queries: DataFrame,
    donors: DataFrame,
    aim: regions.SearchSpec,
    leaf_size: int,
    compared: Accumulator | None,
    schema: str,
) -> DataFrame:
    """Find the nearest ``donors`` per stripe for materialized ``queries``. Donors need a ``region`` and a ``shard``."""
    spark = queries.sparkSession
    hit_schema = StructType.fromDDL(schema)
    shards = donors.groupBy("region", "shard")
    num_stripes = max(math.ceil(shards.count().count() / REGIONS_PER_STRIPE), 2)
    num_blocks = math.ceil(
        max(
            queries.count() / POINTS_PER_TASK,
            spark.sparkContext.defaultParallelism / num_stripes,
        )
    )

    def serialize_region(donor_table: pa.Table) -> pa.Table:
        donor_table = donor_table.sort_by("key")
        points = to_matrix(donor_table["point"])
        leaves, boxes = regions.build_leaves(points, LEAVES_PER_BOX * leaf_size)
        block = (
            donor_table.select(["key", "payload", "id"]),
            points,
            leaves,
            [*boxes],
            [*regions.Boxes.around([points])],
        )
        return pa.table({"block": [pickle.dumps(block)]})

    donor_blocks = checkpoint(
        shards.applyInArrow(serialize_region, "block binary").repartition(num_stripes)
    )
    query_blocks = checkpoint(
        queries.repartition(num_blocks).mapInArrow(_serialize_partition, "block binary")
    )
    # Unlike a DataFrame cross join, an RDD cartesian product does not buffer a stripe.
    hits_rdd = query_blocks.rdd.cartesian(donor_blocks.rdd).mapPartitions(
        partial(_search_block_pairs, aim, compared, to_arrow_schema(hit_schema))
    )
    return spark.createDataFrame(hits_rdd, "block binary").mapInArrow(
        _deserialize_batches, hit_schema
    )


def hits_to_columns(
    hits: regions.Hits,
    queries: pa.Table,
    donors: pa.Table,
    donor_points: np.ndarray,
    aim: regions.SearchSpec,
) -> list:
    """Convert hits to ``search``, ``place``, ``key``, ``squared_distance``, ``payload`` and ``id`` columns."""
    query_idx, column_idx, donor_idx, distances = hits
    payload = (
        matrix_to_arrow(donor_points[donor_idx, column_idx, None])
        if aim.per_column
        else donors["payload"].take(donor_idx)
    )
    keys, ids = donors.select(["key", "id"]).take(donor_idx).columns
    return [
        queries["search"].take(query_idx),
        column_idx,
        keys,
        distances,
        payload,
        ids,
    ]


def _search_block_pairs(
    aim: regions.SearchSpec,
    compared: Accumulator | None,
    schema: pa.Schema,
    blocks: Iterable[tuple[Row, Row]],
) -> Iterator[tuple[bytes]]:
    """Yield the serialized nearest hits for a partition of block pairs, which all share the same query block."""
    queries, best, query_idx = None, schema.empty_table(), np.empty(0, int)
    for query_row, region_row in blocks:
        if queries is None:
            queries = pickle.loads(query_row.block)
            points = to_matrix(queries["point"])
            radii = to_matrix(queries["radii"]).copy()
        donors, donor_points, leaves, *boxes = pickle.loads(region_row.block)
        boxes, region_box = map(regions.Boxes._make, boxes)
        in_range = np.flatnonzero(
            region_box.within(radii, region_box.least_distances(points), aim)
        )
        if not len(in_range):
            continue
        (rows, *rest), num_pairs = regions.search(
            points[in_range], radii[in_range], donor_points, aim, leaves, boxes
        )
        if compared is not None:
            compared.add(num_pairs)
        hits = pa.table(
            hits_to_columns(
                (in_range[rows], *rest), queries, donors, donor_points, aim
            ),
            schema=schema,
        )
        best, query_idx = (
            pa.concat_tables([best, hits]).combine_chunks(),
            np.r_[query_idx, in_range[rows]],
        )
        key_ranks = pc.rank(best["key"]).cast(pa.int64())
        hit_arrays = (
            column.to_numpy()
            for column in (best["place"], key_ranks, best["squared_distance"])
        )
        nearest_idx = regions.select_nearest_hits((query_idx, *hit_arrays), radii, aim)
        best, query_idx = best.take(nearest_idx), query_idx[nearest_idx]
    if len(best):
        yield (pickle.dumps(best),)


def _serialize_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        yield pa.record_batch({"block": [pickle.dumps(pa.Table.from_batches(batches))]})


def _deserialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch["block"]):
        yield from pickle.loads(block.as_py()).to_batches()

"""Upper levels of the nearest-neighbour index, stored as DataFrames so that it scales with the number of donors.

Each level splits every region that is too large for one task into at most a few hundred children and stores their
bounding boxes keyed by parent. Points traverse the index by joining on the region, so region metadata is never
collected or broadcast without a size check. Only the split thresholds are learned from a bounded sample of each
region; the bounding boxes cover every donor.
"""

import pickle
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    avg,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.functions.hashing import seeded_uniform
from cohortflow.operators import regions
from cohortflow.operators.matrices import matrix_to_arrow, to_matrix
from cohortflow.runtime import SMALL_TABLE_ROWS, checkpoint, collect_small

FAN_OUT = 256
SAMPLE_PER_CHILD = 32

# Maximum number of points per task, and the minimum number of pairs that justifies a separate task.
POINTS_PER_TASK = 8192
MIN_PAIRS_PER_TASK = 8_000_000

# Maximum average number of regions a point is replicated to, and the approximate sample size per root to estimate it.
MAX_VISITS = 5
TRIAL_POINTS = 256


class RegionIndex:
    """Spatial index holding ``donors`` with their leaf ``region``, and ``levels`` of parents and bounding boxes."""

    def __init__(
        self, donors: DataFrame, roots: DataFrame, max_size: int, region_rows: int
    ):
        self.donors = donors
        self.levels = []
        self._regions = 1
        self._sizes = oversized = roots.select("region", "size")
        self._descendants = 0
        while max_size > region_rows:
            oversized = oversized.where(col("size") > region_rows)
            oversized = self._by_region(
                checkpoint(oversized) if self.levels else oversized
            )
            reassigned = checkpoint(
                _split_oversized_regions(self.donors, oversized, region_rows)
            )
            boxes = checkpoint(_compute_bounding_boxes(reassigned))
            unchanged = self.donors.join(oversized, "region", "left_anti")
            self.donors = checkpoint(unchanged.unionByName(reassigned.drop("parent")))
            self.levels.append((oversized.select("region"), boxes))
            self._sizes = self._sizes.union(boxes.select("child", "size"))
            # Regions that could not be split are sharded later instead.
            split_regions = boxes.join(
                oversized.toDF("region", "before"), "region"
            ).where("size < before")
            oversized = split_regions.selectExpr("child AS region", "size")
            max_size, num_children = oversized.selectExpr(
                "nvl(max(size), 0)", "count(*)"
            ).first()
            self._regions, self._descendants = (
                max(self._regions, num_children),
                self._descendants + num_children,
            )
        self._region_rows = region_rows

    def descend(
        self, seekers: DataFrame, aim: regions.SearchSpec, *, scouting: bool
    ) -> DataFrame:
        """Route the materialised queries in ``seekers`` to the leaf regions they must search.

        With ``scouting``, pick one likely region per slot. Otherwise, use every region within the search radii.
        """
        schema = "region long, search binary, point array<double>, radii array<double>"
        for depth, (parents, boxes) in enumerate(self.levels):
            seekers = checkpoint(seekers) if depth else seekers
            workloads = checkpoint(
                _count_queries_by_region(seekers.join(parents, "region")).withColumn(
                    "size", lit(FAN_OUT)
                )
            )
            routed = cogroup_by_region(
                seekers,
                boxes,
                self._by_region(workloads),
                partial(_route_queries, aim, scouting),
                schema,
            )
            seekers = seekers.join(parents, "region", "left_anti").unionByName(routed)
        return seekers

    def far_reaching(
        self, seekers: DataFrame, roots: DataFrame, aim: regions.SearchSpec
    ) -> list[int]:
        """Return the roots with high query fan-out, estimated from a sample. This only affects performance."""
        is_sampled = (
            seeded_uniform("visits", F.hex("search")) * col("visitors") < TRIAL_POINTS
        )
        sample = checkpoint(
            seekers.join(broadcast(roots), "region")
            .where(is_sampled)
            .select(*seekers.columns)
        )
        visit_counts = (
            self.descend(sample, aim, scouting=False).groupBy("search").count()
        )
        mean_visits = (
            sample.join(checkpoint(visit_counts), "search")
            .groupBy("region")
            .agg(avg("count"))
        )
        return [root for root, mean in collect_small(mean_visits) if mean > MAX_VISITS]

    def sharded(self) -> DataFrame:
        """Return the donors with a ``shard`` column that subdivides the regions that could not be split."""
        shard_counts = self._sizes.select(
            "region", ceil(col("size") / self._region_rows).alias("shard")
        )
        return self.donors.join(self._by_region(shard_counts), "region").withColumn(
            "shard", pmod("id", "shard")
        )

    def visit(self, seekers: DataFrame, compare: Callable, schema: str) -> DataFrame:
        """Apply ``compare(seekers, donors)`` within each leaf region."""
        num_shards = ceil(col("size") / self._region_rows).alias("shards")
        workloads = checkpoint(
            _count_queries_by_region(seekers)
            .join(self._by_region(self._sizes), "region")
            .select("*", num_shards)
        )
        return cogroup_by_region(
            seekers,
            self.donors,
            self._by_region(workloads),
            compare,
            schema,
            self._regions,
        )

    def _by_region(self, table: DataFrame) -> DataFrame:
        """Broadcast a table with at most one row per region if it is small. Uses known counts, so triggers no job."""
        return broadcast(table) if self._descendants <= SMALL_TABLE_ROWS else table


def cogroup_by_region(
    left: DataFrame,
    right: DataFrame,
    workloads: DataFrame,
    func: Callable,
    schema: str,
    concurrent_regions: int = 1,
) -> DataFrame:
    """Cogroup by ``region`` in tasks of bounded size, where ``func(left, right)`` returns the output columns.

    ``workloads`` holds each region's ``visitors`` (left row count), ``size`` and, optionally, the number of ``shards``
    for the right side. Left rows are hashed into buckets (``lane``), and every lane is paired with every shard. Each
    lane replicates the right side, so each of the ``concurrent_regions`` only gets its share of the cores.
    """
    spark = left.sparkSession
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    cores = spark.sparkContext.defaultParallelism
    parallelism_sql = (
        f"least(visitors * size / {MIN_PAIRS_PER_TASK}, {cores} / {concurrent_regions})"
    )
    lanes_sql = f"ceil(greatest(visitors / {POINTS_PER_TASK}, {parallelism_sql}))"
    shards_sql = "shards" if "shards" in workloads.columns else "1L AS shards"
    layout = workloads.where("visitors > 0").selectExpr(
        "region", f"{lanes_sql} AS lanes", shards_sql
    )
    num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), cores)

    def salt_and_group(df, salt_col, replica_col):
        salt_sql = f"pmod(xxhash64({', '.join(df.columns)}), {salt_col}s) AS {salt_col}"
        replica_sql = f"explode(sequence(0, {replica_col}s - 1)) AS {replica_col}"
        # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
        salted = df.join(layout, "region").selectExpr(
            *(f"{name} AS {name}" for name in df.columns), salt_sql, replica_sql
        )
        return salted.repartition(num_partitions, "region", "lane", "shard").groupBy(
            "region", "lane", "shard"
        )

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        if not len(left_table) or not len(right_table):
            return arrow_schema.empty_table()
        return pa.table(
            func(left_table, right_table), schema=arrow_schema
        ).combine_chunks()

    return (
        salt_and_group(left, "lane", "shard")
        .cogroup(salt_and_group(right, "shard", "lane"))
        .applyInArrow(process_cogroup, spark_schema)
    )


def _count_queries_by_region(seekers: DataFrame) -> DataFrame:
    return seekers.groupBy("region").agg(count("*").alias("visitors"))


def _split_oversized_regions(
    donors: DataFrame, oversized: DataFrame, region_rows: int
) -> DataFrame:
    """Return the donors of oversized regions, with a new child ``region`` and the previous one as ``parent``."""

    def fit_splits(sample: pa.Table) -> pa.Table:
        points = to_matrix(sample["point"].drop_null())
        size = sample["size"][0].as_py()
        splits = regions.split_space(
            points, len(points) * max(0.7 * region_rows / size, 2 / FAN_OUT)
        )
        return pa.table(
            {"region": sample["region"][:1], "splits": [pickle.dumps(splits)]}
        )

    def assign_children(region_donors: pa.Table, split_trees: pa.Table) -> list:
        child_ids = regions.locate(
            pickle.loads(split_trees["splits"][0].as_py()),
            to_matrix(region_donors["point"]),
        )
        return [*region_donors.select(columns).columns, child_ids]

    columns = donors.columns
    sample_size = SAMPLE_PER_CHILD * least(lit(FAN_OUT), 4 * col("size") / region_rows)
    is_sampled = (
        seeded_uniform("cuts", "region", "key", "id") * col("size") < sample_size
    )
    sample = donors.join(oversized, "region").where(is_sampled)
    # Union with ``oversized`` so that every region gets a split tree even if its sample is empty.
    sample = sample.select("region", "size", "point").unionByName(
        oversized, allowMissingColumns=True
    )
    split_trees = sample.groupBy("region").applyInArrow(
        fit_splits, "region long, splits binary"
    )
    workloads = oversized.selectExpr("region", "size AS visitors", "1 AS size")
    assigned = cogroup_by_region(
        donors,
        split_trees,
        workloads,
        assign_children,
        f"{donors.schema.toNullable().toDDL()}, number int",
    )
    return assigned.withColumns(
        {"parent": col("region"), "region": xxhash64("region", "number")}
    ).drop("number")


def _compute_bounding_boxes(donors: DataFrame) -> DataFrame:
    """Return one row per ``child``, with its parent as ``region`` and the fields of ``regions.Boxes``."""
    summed = donors.selectExpr(
        "parent",
        "region",
        "point",
        "aggregate(point, 0D, (sum, x) -> sum + nvl(x, 0D)) AS sum",
    )
    exploded = summed.select(
        "parent", "region", "sum", posexplode("point").alias("axis", "value")
    )
    extent_sql = "struct(axis, count(value) AS known, min(value) AS low, max(value) AS high, avg(value) AS centre) extent"
    region_aggs = ["count(*) AS size", "min(sum) AS least_sum", "max(sum) AS most_sum"]
    axis_stats = exploded.groupBy("parent", "region", "axis").agg(
        *map(expr, [extent_sql, *region_aggs])
    )
    boxes = axis_stats.groupBy("parent", "region", "size", "least_sum", "most_sum")
    return boxes.agg(array_sort(collect_list("extent")).alias("axes")).selectExpr(
        *("parent AS region", "region AS child", "size", "least_sum", "most_sum"),
        *(f"axes.{name} AS {name}" for name in ("known", "low", "high", "centre")),
    )


def _route_queries(
    aim: regions.SearchSpec, scouting: bool, seekers: pa.Table, children: pa.Table
) -> list:
    children, fields = children.sort_by("child"), regions.Boxes._fields
    boxes = regions.Boxes(
        *(children[n].to_numpy() for n in fields[:3]),
        *(to_matrix(children[n]) for n in fields[3:]),
    )
    points = to_matrix(seekers["point"])
    radii = to_matrix(seekers["radii"])
    lower_bounds = boxes.least_distances(points)
    if scouting:
        initial_regions = boxes.promising(points, radii, lower_bounds, aim)
        rows, child_idx = np.unique(
            [
                np.nonzero(initial_regions >= 0)[0],
                initial_regions[initial_regions >= 0],
            ],
            axis=1,
        )
        radii = np.where(initial_regions[rows] == child_idx[:, None], radii[rows], -1.0)
    else:
        rows, child_idx = np.nonzero(boxes.within(radii, lower_bounds, aim))
        radii = radii[rows]
    return [
        children["child"].take(child_idx),
        *seekers.select(["search", "point"]).take(rows).columns,
        matrix_to_arrow(radii),
    ]

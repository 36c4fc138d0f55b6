"""A k-nearest-neighbour join that supports missing values and avoids an all-pairs comparison.

1. Deduplicate: identical query points share a search, and only the first k identical donors can be neighbours.
2. Partition the donors into a tree of compact regions with bounding boxes. The upper levels are DataFrames, added
   until each region fits in one task (``region_index``). That task builds the leaf level (``regions``).
3. Probe one promising leaf per query point to get an upper bound on its search radius.
4. Traverse the tree again, visiting only the boxes that intersect that radius, so the result is exact. If too many
   boxes match, keep the query points in place and stream the regions through a block nested loop search (``sweep``).

Bounding boxes prune poorly across twenty noisy dimensions, so points with small integer coordinates first go through
an equi-join on their segments (``segments``). Queries that the join cannot resolve within a bounded number of rows
fall back to the region search.

Both inputs have the columns ``part`` (an integer group ID; groups are searched separately), ``key`` and ``point``
(equal-length arrays of doubles). Distance ties at 9 decimal places are broken by the smaller donor key.
"""

from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    dense_rank,
    explode,
    expr,
    floor,
    isnull,
    lit,
    map_from_entries,
    md5,
    pmod,
    reverse,
    rint,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    unhex,
    xxhash64,
)

from cohortflow.functions.hashing import seeded_hash
from cohortflow.operators import regions
from cohortflow.operators.matrices import to_matrix
from cohortflow.operators.region_index import (
    POINTS_PER_TASK,
    RegionIndex,
    cogroup_by_region,
)
from cohortflow.operators.segments import MAX_LEVELS, MAX_WIDTH, Segments
from cohortflow.operators.sweep import hits_to_columns, block_nested_loop_search
from cohortflow.runtime import checkpoint, collect_small, create_small_df


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds the ``count`` nearest donors for each query point.

    If ``slack`` is positive, the search is approximate regardless of input size: it prunes boxes that could improve a
    neighbour's distance by at most a factor of 1 + slack (Arya et al., 1998), and tie-breaking is unspecified.
    ``region_rows`` and ``leaf_rows`` are approximate limits on the donors per task and per leaf. ``compared`` counts
    distance computations. ``levels`` is a hint that most coordinates are integers in ``[0, levels)``; it does not
    affect the results of an exact search.
    """

    count: int
    slack: float = 0.0
    region_rows: int = 32_768
    leaf_rows: int = 256
    compared: Accumulator | None = None
    levels: int | None = None

    def __post_init__(self):
        if self.levels is not None and not 2 <= self.levels <= MAX_LEVELS:
            raise ValueError(f"Use from 2 to {MAX_LEVELS} levels.")

    def attach(self, df: DataFrame, donors: DataFrame) -> DataFrame:
        """Add ``neighbours``, listing each donor's ``key``, ``squared_distance`` and any ``payload``, nearest first.

        If m of p coordinates are non-null in both points, the squared distance is p / m times their sum of squared
        differences (Dixon, 1979). Rows with no neighbours get null. ``df`` is read twice.
        """
        queries = _with_search_id(df)
        hits = self._hits(queries, donors, per_column=False)
        neighbour = struct(
            _rounded_distance().alias("closeness"), "key", "squared_distance", "payload"
        )
        neighbours = hits.groupBy("search").agg(
            sort_array(collect_list(neighbour)).alias("neighbours")
        )
        return queries.join(neighbours, "search", "left").drop("search")

    def column_means(self, df: DataFrame, donors: DataFrame) -> DataFrame:
        """For each row and missing coordinate (``place``), return the ``mean`` over the nearest donors that have it."""
        queries = _with_search_id(df)
        hits = self._hits(queries, donors, per_column=True)
        means = hits.groupBy("search", "place").agg(
            avg(col("payload")[0]).alias("mean")
        )
        # Force a sort-merge join: Spark estimates size from the compressed source files and would broadcast all rows.
        return queries.join(means.hint("merge"), "search").select(
            "part", "key", "place", "mean"
        )

    def _hits(
        self, queries: DataFrame, donors: DataFrame, per_column: bool
    ) -> DataFrame:
        """Return the nearest donors for each ``search`` and ``place``."""
        if "payload" not in donors.columns:
            donors = donors.withColumn("payload", array().cast("array<double>"))
        duplicate_rank = row_number().over(
            Window.partitionBy(*_point_hash(), "part").orderBy("key")
        )
        ranked_donors = donors.select(
            "part", "key", "point", "payload", duplicate_rank.alias("copy")
        )
        combined = ranked_donors.where(col("copy") <= self.count).unionByName(
            queries.select("part", "search", "point").distinct(),
            allowMissingColumns=True,
        )
        # Keys may not be unique, so ``id`` is used to detect the same donor across search phases.
        donor_id = xxhash64("copy", col("point").cast("string"))
        combined = checkpoint(
            combined.withColumns({"region": col("part").cast("long"), "id": donor_id})
        )
        region_stats = _count_regions(combined)
        aim = regions.SearchSpec(
            self.count,
            per_column,
            1 if per_column or not region_stats else region_stats[0][-1],
            self.slack,
        )
        if self.levels and region_stats and region_stats[0][-1] <= MAX_WIDTH:
            return self._by_segments(combined, region_stats, aim)
        return self._by_regions(combined, region_stats, aim)

    def _by_segments(
        self, combined: DataFrame, region_stats: list[Row], aim: regions.SearchSpec
    ) -> DataFrame:
        """Search with a two-pass segment join, falling back to the region search for unresolved queries.

        A small radius finds enough candidates for most queries. Their distances bound a second pass for closer donors.
        """
        segments = Segments(
            region_stats[0][-1], self.levels, max(stats[1] for stats in region_stats)
        )
        donors = combined.where("search IS NULL")
        queries = combined.where("search IS NOT NULL")
        indexed_donors = donors.where(segments.fits()).select(
            "region", "key", "point", "payload", "id"
        )
        donor_codes = segments.codes(indexed_donors, -1, lit(len(segments.columns) - 1))
        donor_codes = donor_codes.withColumnsRenamed(
            {"point": "donor", "planes": "donor_planes"}
        )
        all_positions = f"sequence(0, {segments.width - 1})"
        positions = (
            f"filter({all_positions}, at -> point[at] IS NULL)"
            if aim.per_column
            else "array(0)"
        )
        num_queries = sum(stats[2] for stats in region_stats)
        eligible = queries.where(
            segments.fits() & segments.affordable(lit(segments.near), num_queries)
        )
        eligible = eligible.selectExpr(
            "region", "search", "point", f"{positions} AS places"
        )
        # Size the partitions for the fan-out: each query point explodes into hundreds of rows.
        num_partitions = (
            num_queries // POINTS_PER_TASK
            + combined.sparkSession.sparkContext.defaultParallelism
        )

        def find_candidates(df, inner_radius, outer_radius):
            probes = segments.codes(
                df.repartition(num_partitions, "search"), inner_radius, outer_radius
            )
            pairs = probes.join(donor_codes, ["region", "code"])
            if self.compared is not None:
                self.compared.add(pairs.count())
            # Wrapping the distance in explode() stops the optimizer from recomputing it for the filter.
            distance = explode(
                array(segments.mean_square("planes", "donor_planes") * aim.scale)
            )
            scored = pairs.withColumn("squared_distance", distance)
            candidates = scored.where("squared_distance <= farthest + 1e-6").withColumn(
                "place", explode("places")
            )
            if aim.per_column:
                value = expr("double(donor[place])")
                candidates = candidates.where(value.isNotNull()).withColumn(
                    "payload", array(value)
                )
            return candidates.select(
                "search", "place", "key", "squared_distance", "payload", "id"
            )

        unbounded = eligible.withColumn("farthest", lit(float("inf")))
        initial_hits = checkpoint(
            self._best_once(find_candidates(unbounded, -1, lit(segments.near)))
        )
        kth_hits = initial_hits.where(col("rank") == self.count).groupBy("search")
        bounds = kth_hits.agg(
            F.count("*").alias("served"), F.max("squared_distance").alias("farthest")
        )
        radius = floor(
            col("farthest") / aim.scale * size(array_compact("point")) + 1e-6
        )
        resolved = (
            eligible.join(bounds, "search")
            .where("served = size(places)")
            .where(segments.affordable(radius, num_queries))
        )
        expanded_hits = find_candidates(
            resolved.where(radius > segments.near), segments.near, radius
        )

        # Even regions pair unresolved queries with indexed donors. Odd regions pair all queries with unindexed donors.
        fallback = [
            donors.withColumn(
                "region", 2 * col("region") + (~segments.fits()).cast("int")
            ),
            queries.join(resolved, "search", "left_anti").withColumn(
                "region", 2 * col("region")
            ),
            queries.withColumn("region", 2 * col("region") + 1),
        ]
        fallback = checkpoint(reduce(DataFrame.unionByName, fallback))
        # Checkpoint in steps to keep plans short: the driver rebuilds the plan and its description after each shuffle.
        region_hits = checkpoint(
            self._by_regions(fallback, _count_regions(fallback), aim)
        )
        return checkpoint(
            self._best_once(
                region_hits.unionByName(initial_hits)
                .drop("rank")
                .unionByName(expanded_hits)
            )
        )

    def _by_regions(
        self, combined: DataFrame, region_stats: list[Row], aim: regions.SearchSpec
    ) -> DataFrame:
        roots = create_small_df(
            combined.sparkSession,
            region_stats,
            "region long, size long, visitors long, width int",
        )
        donors = combined.where("search IS NULL").selectExpr(
            "region", "key", "point", "payload", "id", "region AS root"
        )
        index = RegionIndex(
            donors,
            roots,
            max((stats[1] for stats in region_stats), default=0),
            self.region_rows,
        )

        key_type = donors.schema["key"].dataType.simpleString()
        schema = f"search binary, place int, key {key_type}, squared_distance double, payload array<double>, id long"
        search_fn = partial(_search_region, aim, self.leaf_rows, self.compared)
        radii_sql = f"transform({'point' if aim.per_column else 'array(NULL)'}, x -> IF(x IS NULL, double('inf'), -1))"
        queries = combined.where("search IS NOT NULL").selectExpr(
            "region", "search", "point", f"{radii_sql} AS radii"
        )
        if not index.levels:
            # The roots are already counted and have no child regions, so a second traversal is unnecessary.
            return self._best(
                cogroup_by_region(
                    queries, index.donors, broadcast(roots), search_fn, schema
                )
            )

        probes = checkpoint(index.descend(queries, aim, scouting=True))
        initial_hits = checkpoint(self._best(index.visit(probes, search_fn, schema)))
        kth_distances = map_from_entries(
            collect_list(struct("place", col("squared_distance") / aim.scale))
        )
        bounds = (
            initial_hits.where(col("rank") == self.count)
            .groupBy("search")
            .agg(kth_distances.alias("reach"))
        )
        radii = transform(
            "radii",
            lambda radius, position: coalesce(
                try_element_at("reach", position), radius
            ),
        )
        bounded = checkpoint(
            queries.join(bounds, "search", "left")
            .withColumn("radii", radii)
            .drop("reach")
        )
        scan_roots = [] if self.slack else index.far_reaching(bounded, roots, aim)
        visits = index.descend(
            bounded.where(~col("region").isin(scan_roots)), aim, scouting=False
        )
        hits = index.visit(
            checkpoint(
                visits if self.slack else _exclude_probed_visits(visits, probes)
            ),
            search_fn,
            schema,
        )
        for root in scan_roots:
            join_sides = bounded.where(col("region") == root), index.sharded().where(
                col("root") == root
            )
            hits = hits.unionByName(
                block_nested_loop_search(
                    *join_sides, aim, self.leaf_rows, self.compared, schema
                )
            )
        hits = hits.unionByName(initial_hits.drop("rank"))
        return self._best(
            hits.repartition("search").distinct() if scan_roots or self.slack else hits
        )

    def _best(self, hits: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("search", "place").orderBy(
                _rounded_distance(), "key", "payload"
            )
        )
        return (
            hits.repartition("search")
            .withColumn("rank", rank)
            .where(col("rank") <= self.count)
        )

    def _best_once(self, hits: DataFrame) -> DataFrame:
        """Return the top k hits with duplicates removed. Each task keeps only its local top k before the shuffle."""
        window = Window.partitionBy("search", "place").orderBy(
            _rounded_distance(), "key", "payload", "id"
        )
        ranked = hits.withColumn("rank", dense_rank().over(window)).where(
            col("rank") <= self.count
        )
        return ranked.dropDuplicates(["search", "place", "rank"])


def _count_regions(combined: DataFrame) -> list[Row]:
    """Collect each region's ID, donor count, query count and number of dimensions."""
    return collect_small(
        combined.groupBy("region").agg(
            F.count("copy"), F.count("search"), F.max(size("point"))
        )
    )


def _with_search_id(df: DataFrame) -> DataFrame:
    """Add a ``search`` ID shared by identical points, salted so that a frequent point does not skew the final join."""
    salt = pmod(
        seeded_hash("salt", "key"), lit(df.sparkSession.sparkContext.defaultParallelism)
    )
    return df.withColumn(
        "search", unhex(md5(concat_ws(" ", "part", salt, col("point").cast("string"))))
    )


def _point_hash() -> list[Column]:
    """Return a 128-bit hash of the point to use as a sort key, since sorting on arrays is slow.

    The null mask is included because Spark's hash functions skip nulls.
    """
    null_mask = transform("point", isnull)
    return [xxhash64("part", "point", null_mask), xxhash64(null_mask, reverse("point"))]


def _exclude_probed_visits(visits: DataFrame, probes: DataFrame) -> DataFrame:
    """Mask positions whose region was fully searched by the initial probe, and drop visits with none remaining."""
    probed = probes.selectExpr("region", "search", "radii AS scouted").hint("merge")
    radii = expr(
        "transform(radii, (radius, place) -> IF(scouted[place] >= 0, -1, radius))"
    )
    masked = visits.join(probed, ["search", "region"], "left").withColumn(
        "radii", radii
    )
    return masked.where("array_max(radii) >= 0").select(*visits.columns)


def _rounded_distance() -> Column:
    return rint(col("squared_distance") * 1e9)


def _search_region(
    aim: regions.SearchSpec,
    leaf_rows: int,
    compared: Accumulator | None,
    visitors: pa.Table,
    hosts: pa.Table,
) -> list:
    hosts = hosts.sort_by("key")
    points, radii, donors = map(
        to_matrix, (visitors["point"], visitors["radii"], hosts["point"])
    )
    hits, num_pairs = regions.search(
        points, radii, donors, aim, *regions.build_leaves(donors, leaf_rows)
    )
    if compared is not None:
        compared.add(num_pairs)
    return hits_to_columns(hits, visitors, hosts, donors, aim)

"""Near-duplicate detection by Jaccard similarity, using SetSketch LSH, joint estimation and exact verification.

Identical texts share one node. Nodes whose sketches match in a band of registers share a bucket, and only those are
compared, in two phases that never materialize all pairs of a bucket:

1. Each node is compared with the leader it shares the most buckets with. This connects a near-duplicate group of any
   size in linear time. The phase repeats with new leaders while it substantially reduces the remaining pairs.
2. Buckets that still contain multiple components are split into blocks, which are paired up to cover every
   cross-component pair. Sketches are compared first, and texts are joined in only for plausible matches.
"""

import math
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from cohortflow.llm.batches import to_binary_array
from cohortflow.llm.components import EDGE_SCHEMA, connected_components
from cohortflow.llm.documents import add_text_metrics, doc_id, valid_utf8_text
from cohortflow.llm.meetings import ANY_BAND, GUEST, HOST, PEER, JaccardMatcher
from cohortflow.llm.set_sketch import (
    REGISTER_DTYPE,
    build_shingle_sets,
    compute_sketches,
)
from cohortflow.runtime import checkpoint_to_parquet

BLOCK_BYTES = 4 << 20
# Leaders are resampled while the number of remaining candidate pairs per bucket member exceeds this.
PAIRS_PER_MEMBER = 32

_REGISTER_BYTES = np.dtype(REGISTER_DTYPE).itemsize


def similar_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    *,
    registers: int = 288,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents match if their word shingle sets have a Jaccard similarity of at least ``threshold``. There are no false
    positives, and a pair exactly at the threshold is missed about once in a million times. ``component_id`` is the
    smallest ID in the row's connected component, and ``kept`` is true if that is the row's own ID. ``block_bytes``
    limits how much of one bucket a task holds and does not affect the result.

    Texts are never truncated. Null, empty and blank texts have no shingles and match nothing.
    Duplicate rows get identical results. A null ID never represents a group that has a non-null ID. Other columns are
    not read, and empty input returns no rows.
    """
    if shingle_words < 1 or registers < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Use at least one word and one register, and a threshold above 0 and up to 1."
        )
    matcher = JaccardMatcher(
        shingle_words, Fraction(threshold).limit_denominator(1_000_000), registers
    )
    texts = docs.select(doc_id(), valid_utf8_text()).withColumn(
        "digest", unhex(sha2("text", 256))
    )
    sketched = checkpoint_to_parquet(_with_sketches(texts, matcher), "sketches")
    grouped_by_digest = sketched.where("n_shingles > 0").groupBy(
        "digest", "size", "n_shingles", "registers"
    )
    nodes = checkpoint_to_parquet(
        grouped_by_digest.agg(
            F.min("row").alias("node"), F.min("doc_id").alias("first")
        ),
        "nodes",
    )

    nodes_with_roots = nodes.join(
        _find_components(nodes, texts, matcher, block_bytes), "node"
    )
    members = checkpoint_to_parquet(
        nodes_with_roots.select("digest", "root", "first"), "linked"
    )
    member_labels = members.join(
        members.groupBy("root").agg(F.min("first").alias("leader")), "root"
    ).select("digest", "leader")
    labels = nodes.join(member_labels, "digest", "left").selectExpr(
        "digest", "nvl(leader, first) AS leader"
    )
    return sketched.join(
        checkpoint_to_parquet(labels, "labels"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(leader, doc_id) AS component_id",
        "doc_id <=> nvl(leader, doc_id) AS kept",
    )


def _with_sketches(texts: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Replace each text with its sketch, the combined ``size`` of both in bytes, and a unique ``row`` ID."""

    def compute_sketch_columns(text_batch: pa.Array) -> dict:
        sets = build_shingle_sets(text_batch, matcher.shingle_words)
        sketches = to_binary_array(
            compute_sketches(sets, matcher.registers).ravel(),
            np.arange(len(text_batch) + 1) * matcher.registers,
        )
        return {"n_shingles": np.diff(sets.offsets), "registers": sketches}

    texts_with_size = texts.withColumn(
        "size", octet_length("text").cast("long") + matcher.registers * _REGISTER_BYTES
    )
    sketched = add_text_metrics(
        texts_with_size, compute_sketch_columns, "n_shingles long, registers binary"
    ).drop("text")
    return sketched.withColumn("row", monotonically_increasing_id())


def _find_components(
    nodes: DataFrame, texts: DataFrame, matcher: JaccardMatcher, block_bytes: int
) -> DataFrame:
    """Return ``node`` and its component ``root`` for every node with at least one edge."""
    members = _assign_lsh_buckets(nodes, matcher)
    candidates = _with_texts(nodes.join(members, "node", "left_semi"), texts)

    def build_comparison_input(assignments, *extra_columns):
        df = assignments.join(
            candidates.select(
                "node", "size", "n_shingles", "registers", *extra_columns
            ),
            "node",
        )
        return df.repartition(
            _estimate_shuffle_partitions(df), "meeting"
        ).sortWithinPartitions("meeting", "role")

    def merge_components(roots, assignments):
        existing_edges = roots.where("node != root").toDF("high", "low")
        return connected_components(
            build_comparison_input(assignments, "text")
            .mapInArrow(matcher.verify, EDGE_SCHEMA)
            .union(existing_edges)
        )

    roots, prev_num_pairs = (
        nodes.selectExpr("node", "node AS root").where("false"),
        math.inf,
    )
    for iteration in count():
        labelled = (
            members.join(roots, "node", "left")
            .withColumn("component", coalesce("root", "node"))
            .drop("root")
        )
        buckets = checkpoint_to_parquet(
            _find_multi_component_buckets(labelled, iteration), "buckets"
        )
        num_rows, num_pairs = buckets.agg(F.sum("rows"), F.sum("pairs")).first()
        if not num_pairs:
            return roots
        unresolved = labelled.join(buckets, "bucket")
        if (
            iteration
            and not PAIRS_PER_MEMBER * num_rows < num_pairs < prev_num_pairs / 2
        ):
            assignments = _assign_block_comparisons(unresolved, block_bytes)
            return merge_components(
                roots,
                build_comparison_input(assignments).mapInArrow(
                    matcher.shortlist, assignments.schema.toNullable()
                ),
            )
        roots, prev_num_pairs = (
            merge_components(
                roots, _assign_leader_comparisons(unresolved, block_bytes)
            ),
            num_pairs,
        )


def _assign_lsh_buckets(nodes: DataFrame, matcher: JaccardMatcher) -> DataFrame:
    """Return ``bucket``, ``band``, ``node`` and ``size`` for the members of every LSH bucket with more than one node."""
    band_bytes = matcher.band_size * _REGISTER_BYTES
    bands = nodes.selectExpr(
        "node",
        "size",
        "registers",
        f"explode(sequence(0, {matcher.bands - 1})) AS band",
    )
    bucket_sql = f"xxhash64(band, substr(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    bucketed = bands.selectExpr(bucket_sql, "band", "node", "size")
    shared_buckets = checkpoint_to_parquet(
        bucketed.groupBy("bucket").count().where("count > 1").select("bucket"), "shared"
    )
    return checkpoint_to_parquet(
        bucketed.join(shared_buckets, "bucket", "left_semi"), "members"
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    candidates = checkpoint_to_parquet(candidates, "suspects")
    candidate_texts = (
        texts.select("digest", "text")
        .distinct()
        .join(candidates.select("digest"), "digest", "left_semi")
    )
    return checkpoint_to_parquet(
        candidates.join(candidate_texts, "digest").drop("digest", "first"),
        "suspect-texts",
    )


def _find_multi_component_buckets(members: DataFrame, seed: int) -> DataFrame:
    """Return multi-component buckets with their ``rows``, cross-component ``pairs``, ``leader`` and ``largest`` component."""
    leader_sort_key = struct(
        xxhash64("node", lit(seed)).alias("lot"), "node", "component"
    )
    component_stats = members.groupBy("bucket", "component").agg(
        F.count("*").cast("double").alias("n"),
        F.sum("size").alias("size"),
        F.min(leader_sort_key).alias("leader"),
    )
    buckets = component_stats.groupBy("bucket").agg(
        expr("sum(n) AS rows"),
        expr("(sum(n) * sum(n) - sum(n * n)) / 2 AS pairs"),
        expr("min(leader) AS leader"),
        expr("max(struct(size, component)) AS largest"),
        expr("sum(size) - max(size) AS other_size"),
    )
    return buckets.where("other_size > 0")


def _assign_leader_comparisons(members: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node to the leader from another component with which it shares the most buckets.

    A leader's nodes are split into blocks, and the leader is replicated to each block.
    """
    shared_bucket_counts = (
        members.where("component != leader.component")
        .groupBy("node", "component", "size", "leader")
        .count()
    )
    best_leader = expr("max(struct(count, leader)).leader AS leader")
    node_leaders = checkpoint_to_parquet(
        shared_bucket_counts.groupBy("node", "component", "size").agg(best_leader),
        "visits",
    )
    leaders = node_leaders.groupBy("leader").agg(
        ceil(F.sum("size") / block_bytes).alias("blocks")
    )
    probe_nodes = node_leaders.join(leaders, "leader").withColumn(
        "block", pmod(xxhash64("node"), "blocks")
    )
    leaders = leaders.selectExpr(
        "leader",
        "leader.node",
        "leader.component",
        "explode(sequence(0, blocks - 1)) AS block",
    )

    def build_assignments(df, role):
        return df.select(
            *_build_assignment_columns(
                xxhash64("leader", "block"), lit(role), lit(ANY_BAND)
            )
        )

    return build_assignments(probe_nodes, GUEST).union(build_assignments(leaders, HOST))


def _assign_block_comparisons(members: DataFrame, block_bytes: int) -> DataFrame:
    """Split each bucket into blocks and assign its nodes to the block pairs to compare.

    Blocks of the bucket's largest component are numbered last and are paired only with blocks of other components.
    """
    salted = members.selectExpr(
        "*",
        f"ceil(other_size / {block_bytes}) AS mixed",
        f"ceil(largest.size / {block_bytes}) AS pure",
        "IF(component = largest.component, mixed + pmod(xxhash64(node), pure), pmod(xxhash64(node), mixed)) AS block",
    )
    replicated = salted.withColumn(
        "other",
        expr("explode(sequence(0, IF(block < mixed, mixed + pure, mixed) - 1))"),
    )
    comparison_key = xxhash64(
        "bucket", least("block", "other"), greatest("block", "other")
    )
    role = expr(
        f"CASE WHEN block = other THEN {PEER} WHEN block < other THEN {HOST} ELSE {GUEST} END"
    )
    return replicated.select(
        *_build_assignment_columns(comparison_key, role, col("band"))
    )


def _build_assignment_columns(
    comparison_key: Column, role: Column, band: Column
) -> list[Column | str]:
    return [
        comparison_key.alias("meeting"),
        role.alias("role"),
        band.alias("band"),
        "node",
        "component",
    ]


def _estimate_shuffle_partitions(df: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Passing it explicitly stops AQE from coalescing the comparison partitions, which are compute-heavy for their size.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))

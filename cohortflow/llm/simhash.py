"""Near-duplicate detection using 64-bit SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment differs in at most one
bit, so it matches once that bit is masked as a wildcard. Each distinct fingerprint is indexed under its 64 such
signatures. Fingerprints that share one are candidates, and their exact distance is verified. No match is missed.

Fingerprints are deduplicated first. Skewed signatures are salted into blocks, which an equi-join pairs up across
tasks. Each task emits only enough edges to connect the matches it found, never all pairs.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    expr,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from cohortflow.llm.batches import Batches, slice_by_size
from cohortflow.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    reduce_to_spanning_edges,
)
from cohortflow.llm.documents import add_text_metrics, document_key
from cohortflow.runtime import broadcast_if_small, checkpoint_to_parquet

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLES_PER_BATCH = 1 << 15
MEMBERS_PER_BATCH = 1 << 16
FINGERPRINTS_PER_TASK = 100_000

# The higher-cardinality column comes first, since sorts compare only the first key without dereferencing a pointer.
_SIGNATURE_COLUMNS = ["rest", "wildcard"]


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits that are set in over half of the XXH64 hashes of the text's shingles.

    The text is lowercased (A-Z only) and split on ASCII whitespace, and every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words forms one shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_size: int = 8192,
) -> DataFrame:
    """Label each input row with its connected component, linking fingerprints at most ``max_distance`` bits apart.

    The columns are ``doc_id``, ``fingerprint``, ``component_id`` (the smallest ID in the component), and the keys
    of the ``document`` and of its group's ``representative``. ``block_size`` does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are matched like any other. Duplicate rows get identical results.
    ``component_id`` is null only if no document in the group has an ID. Empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance < FINGERPRINT_BITS:
        raise ValueError(
            f"Shingles need at least one word, and the distance must be from 0 to {FINGERPRINT_BITS - 1}."
        )

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        }

    hashed = add_text_metrics(
        docs.select(document_key(), "text"), compute_fingerprints, "fingerprint long"
    )
    hashed = checkpoint_to_parquet(hashed.drop("text"), "fingerprints")
    distinct_fingerprints = checkpoint_to_parquet(
        hashed.groupBy("fingerprint").agg(F.min("document").alias("first")), "distinct"
    )

    roots = connected_components(
        find_near_duplicate_edges(distinct_fingerprints, max_distance, block_size)
    ).toDF("fingerprint", "root")
    members = checkpoint_to_parquet(
        distinct_fingerprints.join(roots, "fingerprint"), "members"
    )
    representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
    member_labels = members.join(broadcast_if_small(representatives), "root").select(
        "fingerprint", "leader"
    )
    labels = distinct_fingerprints.join(
        member_labels, "fingerprint", "left"
    ).selectExpr("fingerprint", "nvl(leader, first) AS representative")
    return hashed.join(broadcast_if_small(labels), "fingerprint").selectExpr(
        "document.doc_id",
        "fingerprint",
        "representative.doc_id AS component_id",
        "document",
        "representative",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unchanged row per group from ``find_near_duplicate_groups``: the one with the smallest ID.

    Ties between rows with the same ID are broken by a hash of their contents.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    representatives = groups.where("document = representative").select("document")
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    deduplicated = keyed_docs.groupBy("document").agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return deduplicated.join(
        representatives.distinct(), "document", "left_semi"
    ).select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``max_distance``."""
    boundaries = (
        np.linspace(0, FINGERPRINT_BITS, max_distance // 2 + 2).round().astype(int)
    )
    spans_sql = ", ".join(
        f"struct({low}, {high - low})" for low, high in pairwise(boundaries)
    )
    # Repartition first: each row explodes into 64, which would make the input splits far too large.
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    repartitioned = fingerprints.select("fingerprint").repartition(
        max(fingerprints.count() // FINGERPRINTS_PER_TASK, parallelism)
    )
    segments = repartitioned.selectExpr(
        "fingerprint", f"inline(array({spans_sql})) AS (low, width)"
    ).withColumn(
        "segment",
        expr(
            f"shiftrightunsigned(shiftleft(fingerprint, {FINGERPRINT_BITS} - low - width), {FINGERPRINT_BITS} - width)"
        ),
    )
    # A signature covers two segment values, so it can exceed a block only if one of them fills over half a block.
    frequent_segments = (
        segments.groupBy("low", "width", "segment")
        .count()
        .where(col("count") > block_size / 2)
    )
    skewed_signatures = (
        _explode_wildcard_variants(frequent_segments)
        .groupBy(*_SIGNATURE_COLUMNS)
        .agg(ceil(F.sum("count") / block_size).alias("blocks"))
    )
    salted = (
        _explode_wildcard_variants(segments)
        .join(broadcast_if_small(skewed_signatures), _SIGNATURE_COLUMNS, "left")
        .fillna({"blocks": 1})
    )
    salted = salted.withColumn("block", pmod(xxhash64("fingerprint"), "blocks"))
    # Shuffle before collect_list: rows in one task rarely share a signature, so map-side aggregation would not help.
    blocks = salted.repartition(*_SIGNATURE_COLUMNS, "block").groupBy(
        *_SIGNATURE_COLUMNS, "block", "blocks"
    )
    blocks = blocks.agg(collect_list("fingerprint").alias("members")).where(
        "size(members) > 1 OR blocks > 1"
    )
    blocks = checkpoint_to_parquet(blocks, "signatures")

    replicated_blocks = blocks.where("block > 0").selectExpr(
        *_SIGNATURE_COLUMNS,
        "explode(sequence(0, block - 1)) AS block",
        "members AS visitors",
    )
    block_pairs = blocks.where("blocks > 1").join(
        replicated_blocks.hint("merge"), [*_SIGNATURE_COLUMNS, "block"]
    )
    candidate_groups = blocks.select("members").union(
        block_pairs.select(concat("members", "visitors"))
    )
    return candidate_groups.mapInArrow(
        partial(_verify_candidate_edges, max_distance), EDGE_SCHEMA
    )


def _explode_wildcard_variants(segments: DataFrame) -> DataFrame:
    """Explode each segment into one row per bit: its position (``wildcard``) and the segment with it cleared (``rest``)."""
    wildcards = segments.withColumn(
        "wildcard", expr("explode(sequence(low, low + width - 1))")
    )
    return wildcards.withColumn(
        "rest", expr("segment & ~shiftleft(1L, wildcard - low)")
    )


def _verify_candidate_edges(max_distance: int, batches: Batches) -> Batches:
    def iter_matching_pairs():
        for candidate_groups in (batch["members"] for batch in batches):
            for rows in slice_by_size(
                candidate_groups.value_lengths().to_numpy(), MEMBERS_PER_BATCH
            ):
                yield from _find_pairs_within_distance(
                    candidate_groups[rows], max_distance
                )

    return reduce_to_spanning_edges(iter_matching_pairs())


def _find_pairs_within_distance(
    candidate_groups: pa.Array, max_distance: int
) -> Iterator[np.ndarray]:
    """Compare the flattened groups with shifted copies of themselves. A match that spans two groups is also a valid edge."""
    sizes = candidate_groups.value_lengths().to_numpy()
    members = candidate_groups.take(np.argsort(-sizes)).flatten().to_numpy()
    for shift in range(1, sizes.max(initial=0)):
        active_members = members[: sizes[sizes > shift].sum()].view(np.uint64)
        match_indices = np.flatnonzero(
            np.bitwise_count(active_members[:-shift] ^ active_members[shift:])
            <= max_distance
        )
        yield np.stack([members[match_indices], members[match_indices + shift]])

"""Align two tokenizations of a corpus, for model distillation or vocabulary transfer.

A group ends wherever both tokenizations have a token boundary at the same byte. A link is a pair of tokens whose byte
ranges overlap. The first pass counts links per token id pair, and the second aligns each document and looks up the
counts of its links. Only counts are shuffled. The most frequent pairs, which would be hot keys in a join, are
broadcast up to a fixed limit; the rest are joined.
"""

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length

from cohortflow.llm.batches import Batches, WorkerSingleton, slice_by_bytes
from cohortflow.llm.documents import doc_id, document_key, valid_utf8_text
from cohortflow.llm.token_intervals import Aligner
from cohortflow.runtime import checkpoint_to_parquet

MAX_BROADCAST_PAIRS = 2_000_000

_COUNT_FIELDS = ("a", "b", "groups", "links")
_ALIGNMENT_SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"
_POSITIONS_SCHEMA = "a_ids array<int>, b_ids array<int>, group_ends array<int>, link_a array<int>, link_b array<int>"


def broadcast_aligner(
    spark: SparkSession, byte_level_path: Path | str, sentencepiece_path: Path | str
) -> WorkerSingleton:
    """Create a per-worker ``Aligner`` from a ``tokenizers`` file (A) and a SentencePiece model (B)."""
    return WorkerSingleton(
        spark,
        Aligner,
        Path(byte_level_path).read_text("utf-8"),
        Path(sentencepiece_path).read_bytes(),
    )


def count_links(docs: DataFrame, aligner: WorkerSingleton) -> DataFrame:
    """Build the vocabulary mapping: each linked ``a_id`` and ``b_id`` with their link ``count``.

    ``is_best`` flags the highest count per ``b_id``, including ties. Duplicate rows are counted each time, and texts
    without tokens (see ``align_documents``) are ignored. Empty input returns no rows.
    """

    def count_partition(batches: Batches) -> Batches:
        for texts in (batch["text"] for batch in batches):
            alignments = (
                aligner.get()(texts[row_slice]) for row_slice in slice_by_bytes(texts)
            )
            partial_counts = [
                _sum_counts_by_pair(
                    pa.table(
                        {"pair": alignment.pairs(), "count": alignment.occurrences()}
                    )
                )
                for alignment in alignments
            ]
            yield from _sum_counts_by_pair(
                pa.concat_tables(partial_counts)
            ).to_batches()

    pairs = docs.select(valid_utf8_text()).mapInArrow(
        count_partition, "pair long, count long"
    )
    counts = pairs.groupBy("pair").agg(F.sum("count").alias("count"))
    counts = counts.selectExpr(
        "int(shiftright(pair, 32)) AS a_id", f"int(pair % {1 << 32}) AS b_id", "count"
    )
    # Each window partition has at most one row per token id of A.
    max_count = F.max("count").over(Window.partitionBy("b_id"))
    return checkpoint_to_parquet(
        counts.withColumn("is_best", col("count") == max_count), "link-counts"
    )


def align_documents(
    docs: DataFrame,
    aligner: WorkerSingleton,
    counts: DataFrame,
    *,
    positions: bool = False,
    broadcast_pairs: int = MAX_BROADCAST_PAIRS,
) -> DataFrame:
    """Return each input row's ``doc_id``, alignment and support metrics, using ``counts`` from ``count_links``.

    ``groups`` lists the token ids as ``a1,a2|b1;a3|b2,b3``. ``n_a``, ``n_b``, ``n_groups`` and ``n_links`` are the
    token, group and link counts. ``n_best`` is the number of links whose pair is flagged ``is_best``, and
    ``count_sum`` is the sum of all links' counts, with 0 for an unseen pair. ``positions`` adds ``a_ids`` and
    ``b_ids``, ``group_ends`` as byte offsets into the space-prefixed text, and each link's token indices in ``link_a``
    and ``link_b``. ``broadcast_pairs`` does not affect the result.

    Texts are never truncated. A text has no tokens if it is null or empty, or if either tokenizer fails to preserve
    its bytes; such rows get zeros and empty values. Duplicate rows get identical results, null ids stay null,
    other columns are ignored, and empty input returns no rows.
    """
    pairs = counts.selectExpr(
        "shiftleft(bigint(a_id), 32) + b_id AS pair", "count", "is_best"
    )
    rare_threshold = _find_rare_count_threshold(pairs, broadcast_pairs)
    common = WorkerSingleton(
        docs.sparkSession,
        _PairLookup,
        pairs.where(col("count") > rare_threshold).toArrow(),
    )
    keyed_docs = docs.select(doc_id(), valid_utf8_text(), document_key())
    if rare_threshold:
        keyed_docs = keyed_docs.join(
            _compute_rare_pair_support(keyed_docs, aligner, common, pairs),
            "document",
            "left",
        )
    else:
        keyed_docs = keyed_docs.selectExpr("*", "0L AS n_best", "0L AS count_sum")
    keyed_docs = keyed_docs.drop("document").fillna(0, ["n_best", "count_sum"])
    schema = (
        f"{_ALIGNMENT_SCHEMA}, {_POSITIONS_SCHEMA}" if positions else _ALIGNMENT_SCHEMA
    )
    return keyed_docs.mapInArrow(
        partial(_align_batches, aligner, common, positions), schema
    )


class _PairLookup:
    """Lookup table of the broadcast pairs, sorted for binary search. Missing pairs map to a trailing sentinel."""

    def __init__(self, pairs: pa.Table):
        pairs = pairs.sort_by("pair")
        self._pairs = np.r_[pairs["pair"].to_numpy(), np.iinfo(np.int64).max]
        self._counts = np.r_[pairs["count"].to_numpy(), 0]
        self._best = np.r_[pairs["is_best"].to_numpy(), False]

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(self._pairs, pairs)
        indices[self._pairs[indices] != pairs] = -1
        return self._counts[indices], self._best[indices]


def _find_rare_count_threshold(pairs: DataFrame, limit: int) -> int:
    """Return the smallest threshold of the form ``2**k - 1`` that at most ``limit`` pair counts exceed."""
    bit_length_histogram = pairs.groupBy(length(F.bin("count"))).count().collect()
    for bit_length, num_pairs in sorted(bit_length_histogram, reverse=True):
        if (limit := limit - num_pairs) < 0:
            return 2**bit_length - 1
    return 0


def _compute_rare_pair_support(
    docs: DataFrame, aligner: WorkerSingleton, common: WorkerSingleton, pairs: DataFrame
) -> DataFrame:
    """Compute the contribution of non-broadcast pairs to ``n_best`` and ``count_sum`` for each ``document``.

    Deduplicating first would shuffle all texts, so the sums are divided by the number of contributing rows instead.
    """

    def extract_rare_links(batches: Batches) -> Batches:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ):
            alignment = aligner.get()(chunk["text"])
            link_pairs = alignment.pairs()[alignment.in_text_order("links")]
            is_rare = common.get().look_up(link_pairs)[0] == 0
            row_indices = np.arange(len(chunk)).repeat(alignment.count("links"))
            columns = [
                chunk["document"].take(row_indices[is_rare]),
                link_pairs[is_rare],
                np.diff(row_indices[is_rare], prepend=-1) > 0,
            ]
            yield pa.record_batch(columns, ["document", "pair", "opens_row"])

    schema = f"document {docs.schema['document'].dataType.simpleString()}, pair long, opens_row boolean"
    rare_links = docs.select("document", "text").mapInArrow(extract_rare_links, schema)
    return (
        rare_links.join(pairs, "pair", "left")
        .groupBy("document")
        .agg(
            expr("count_if(is_best) div count_if(opens_row) AS n_best"),
            expr("sum(count) div count_if(opens_row) AS count_sum"),
        )
    )


def _align_batches(
    aligner: WorkerSingleton, common: WorkerSingleton, positions: bool, batches: Batches
) -> Batches:
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        alignment = aligner.get()(chunk["text"])
        counts, is_best = common.get().look_up(alignment.pairs())
        columns = {
            "doc_id": chunk["doc_id"],
            **{f"n_{field}": alignment.count(field) for field in _COUNT_FIELDS},
            "n_best": alignment.sum_over_links(is_best) + chunk["n_best"].to_numpy(),
            "count_sum": alignment.sum_over_links(counts)
            + chunk["count_sum"].to_numpy(),
            "groups": alignment.written(aligner.get().labels),
        }
        yield pa.record_batch(columns | alignment.positions() if positions else columns)


def _sum_counts_by_pair(counts: pa.Table) -> pa.Table:
    return (
        counts.group_by("pair", use_threads=False)
        .aggregate([("count", "sum")])
        .rename_columns(["pair", "count"])
    )

"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Each shard of a language's texts is checkpointed as an FM-index, so the texts are read only once. Shards then generate
candidate phrases one length at a time, and the counts are summed across shards. A phrase can only be frequent if its
prefix and suffix are both frequent, so all other candidates are pruned (Apriori). Shards test for frequent phrases
with a size-bounded Bloom filter. A saturated filter gives more false positives but never changes the result.
Phrases are hashed into buckets (the ``lane`` column) and shuffled in compressed bundles, since most occur only a few
times.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from cohortflow.functions.hashing import mix64
from cohortflow.llm.batches import Batches, flatten_binary_array, slice_by_bytes
from cohortflow.llm.documents import valid_utf8_text
from cohortflow.llm.fm_index import (
    SEPARATOR_SYMBOL,
    LEFT,
    FmIndex,
    Phrases,
    burrows_wheeler,
)
from cohortflow.llm.language import UNDETERMINED
from cohortflow.llm.words import build_byte_classes, hash_words, split_runs
from cohortflow.runtime import broadcast_if_small, checkpoint_to_parquet

BLOOM_FILTER_CELLS = 8 << 20
FILTER_CELLS = 1 << 22
PHRASES_PER_CELL = 3
WORDS_PER_BUCKET = 1_000_000
BUNDLE_BYTES = 16 << 20
RANKING_BUCKETS = 256

# Delimiters that a phrase cannot cross. Spaces and tabs only separate words.
_DELIMITER_PATTERN = rb"[.,;:!?\x0A-\x0D]"
_BYTE_CLASSES = build_byte_classes(_DELIMITER_PATTERN, rb"[^\x20\x09]")

_INDEX_SCHEMA = "lang string, n_words long, vocabulary binary, transforms binary"
_BUNDLE_SCHEMA = "lang string, lane int, phrases binary, counts binary"
_COUNT_DTYPE = "<u4"
# Each index is a single multi-megabyte row, so Parquet must check its buffer size after every row.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


class PhraseCounts(NamedTuple):
    """Frequent ``phrases`` (``lang``, ``phrase``, ``words``, ``count``) and per-language word ``totals`` (``n``)."""

    phrases: DataFrame
    totals: DataFrame


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    *,
    shard_bytes: int = BLOOM_FILTER_CELLS,
    filter_cells: int = FILTER_CELLS,
) -> PhraseCounts:
    """Return exact counts per ``lang`` of phrases of 1 to ``max_words`` words that occur at least ``min_count`` times.

    ASCII letters are lowercased. Words are separated by spaces and tabs, and no phrase crosses a line break or any of
    ``.,;:!?``. Occurrences may overlap. ``shard_bytes`` and ``filter_cells`` limit memory use and do not affect the
    result.

    A null language becomes ``und``. Null and empty texts are ignored, an oversized text gets its own shard, and
    duplicate rows are counted each time. Other columns are ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 1:
        raise ValueError("Phrases need at least one word and one occurrence.")
    language = make_valid_utf8(
        coalesce(col("lang").cast("string"), lit(UNDETERMINED))
    ).alias("lang")
    indexed = docs.select(language, valid_utf8_text()).mapInArrow(
        partial(_index_shards, shard_bytes), _INDEX_SCHEMA
    )
    shards = checkpoint_to_parquet(indexed, "phrase-index", _LARGE_ROW_PARQUET_OPTIONS)
    totals = shards.groupBy("lang").agg(F.sum("n_words").alias("n"))
    num_buckets = math.ceil((totals.agg(F.max("n")).first()[0] or 0) / WORDS_PER_BUCKET)
    num_buckets = max(num_buckets, docs.sparkSession.sparkContext.defaultParallelism)

    def aggregate_bucket(bundles: pa.Table) -> pa.Table:
        return _count_frequent_in_bucket(bundles, min_count)

    phrases, filters = None, []
    for length in range(1, max_words + 1):
        bundles = shards.mapInArrow(
            partial(_bundle_phrases, tuple(filters), num_buckets), _BUNDLE_SCHEMA
        )
        by_bucket = bundles.repartition(num_buckets, "lang", "lane").groupBy(
            "lang", "lane"
        )
        phrase_counts = by_bucket.applyInArrow(
            aggregate_bucket, "lang string, phrase string, count long"
        )
        frequent = checkpoint_to_parquet(
            phrase_counts.withColumn("words", lit(length)), "phrases"
        )
        phrases = frequent if phrases is None else phrases.union(frequent)
        if length == max_words or not (num_frequent := frequent.count()):
            break
        filters.append(
            _build_bloom_filter(
                frequent,
                length,
                min(math.ceil(num_frequent / PHRASES_PER_CELL), filter_cells),
            )
        )
    for bloom_filter in filters:
        bloom_filter.destroy()
    return PhraseCounts(phrases, totals)


def rank_collocations(
    counts: PhraseCounts, top_k: int = 2000, subsumption_threshold: float = 1.0
) -> DataFrame:
    """Return each language's ``top_k`` multi-word phrases, ranked by ``score``, then count, then byte order.

    A phrase with count ``a``, split into parts with counts ``l`` and ``r``, scores ``1000 * a * n / (l * r)`` using
    exact floor division. The lowest-scoring split point (``cut``) is used, with ties going to the first. ``left_word``
    and ``right_word`` are the most frequent adjacent words that extend it to another counted phrase, or null. If either
    accounts for at least ``subsumption_threshold`` of its occurrences, it is dropped as a fragment of a longer phrase.
    """
    threshold = Fraction(str(subsumption_threshold))
    candidates = counts.phrases.where("words > 1").withColumnRenamed("count", "a")
    with_extensions = _find_weakest_splits(candidates, counts).join(
        _find_most_frequent_extensions(candidates), ["lang", "phrase"], "left"
    )
    collocations = with_extensions.where(
        f"nvl(greatest(left.a, right.a) * {threshold.denominator} < a * {threshold.numerator}, true)"
    )

    # Rank within hash buckets first, so that no single task sorts all phrases of a language.
    sort_order = [desc("score"), desc("a"), "phrase"]
    for partition_keys in (
        ["lang", pmod(xxhash64("phrase"), lit(RANKING_BUCKETS))],
        ["lang"],
    ):
        rank = row_number().over(
            Window.partitionBy(*partition_keys).orderBy(*sort_order)
        )
        collocations = collocations.withColumn("rank", rank.cast("long")).where(
            col("rank") <= top_k
        )
    neighbour_exprs = (f"{side}.word AS {side}_word" for side in ("left", "right"))
    return collocations.selectExpr(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score", "cut", *neighbour_exprs
    )


def _find_weakest_splits(candidates: DataFrame, counts: PhraseCounts) -> DataFrame:
    splits = candidates.selectExpr(
        "lang", "phrase", "a", "words", "explode(sequence(1, words - 1)) AS cut"
    )
    parts_expr = "array(substring_index(phrase, ' ', cut), substring_index(phrase, ' ', cut - words))"
    parts = splits.selectExpr("*", f"posexplode({parts_expr}) AS (side, part)").join(
        counts.phrases.selectExpr("lang", "phrase AS part", "count"), ["lang", "part"]
    )
    side_count_exprs = (
        expr(f"max(IF(side = {side}, count, NULL)) AS {name}")
        for side, name in enumerate("lr")
    )
    split_counts = (
        parts.groupBy("lang", "phrase", "a", "cut")
        .agg(*side_count_exprs)
        .join(broadcast_if_small(counts.totals), "lang")
    )
    score_expr = "({a} * {n} * 1000) div ({l} * {r})".format(
        **{name: f"CAST({name} AS decimal(18))" for name in "anlr"}
    )
    weakest_split = expr(f"min(struct({score_expr} AS score, cut, l, r)) AS weakest")
    return (
        split_counts.groupBy("lang", "phrase", "a", "n")
        .agg(weakest_split)
        .select("lang", "phrase", "a", "n", "weakest.*")
    )


def _find_most_frequent_extensions(candidates: DataFrame) -> DataFrame:
    """Return the count and added word of each phrase's most frequent ``left`` and ``right`` extension."""
    exploded = candidates.where("words > 2").selectExpr(
        "*", "explode(array(true, false)) AS is_left"
    )
    extensions = exploded.selectExpr(
        *("lang", "a", "is_left"),
        "substring_index(phrase, ' ', IF(is_left, 1, -1)) AS word",
        "substring_index(phrase, ' ', IF(is_left, 1 - words, words - 1)) AS phrase",
    )
    return extensions.groupBy("lang", "phrase").agg(
        expr("max(IF(is_left, struct(a, word), NULL)) AS left"),
        expr("max(IF(is_left, NULL, struct(a, word))) AS right"),
    )


def _index_shards(shard_bytes: int, batches: Batches) -> Batches:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for vocabulary, symbols in (
                _encode_symbols(texts[row_slice])
                for row_slice in slice_by_bytes(texts, shard_bytes)
            ):
                if len(vocabulary):
                    yield _build_index_row(language.as_py(), vocabulary, symbols)
            pa.default_memory_pool().release_unused()


def _build_index_row(
    language: str, vocabulary: pa.Array, symbols: np.ndarray
) -> pa.RecordBatch:
    # Group bytes by significance, since the high-order bytes compress very well.
    byte_planes = burrows_wheeler(symbols).astype("<i4").view(np.uint8).reshape(-1, 4).T
    row = (
        language,
        np.count_nonzero(symbols),
        b" ".join(vocabulary.to_pylist()),
        byte_planes.tobytes(),
    )
    return pa.record_batch(
        [[value] for value in row], ["lang", "n_words", "vocabulary", "transforms"]
    )


def _encode_symbols(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the vocabulary and the texts as 1-based word ids, with separators at delimiters and after each text."""
    tokenized_chunks = [
        split_runs(pc.ascii_lower(texts[row_slice]), _BYTE_CLASSES)
        for row_slice in slice_by_bytes(texts)
    ]
    runs = pa.concat_arrays(
        [chunk_runs for chunk_runs, _ in tokenized_chunks]
    ).dictionary_encode()
    data, offsets = flatten_binary_array(runs.dictionary)
    is_word = np.frombuffer(_BYTE_CLASSES, np.uint8)[data[offsets[:-1]]] == 2
    symbol_ids = np.where(is_word, np.cumsum(is_word, dtype=np.int32), SEPARATOR_SYMBOL)
    text_ends = np.cumsum(
        np.concatenate([np.diff(text_offsets) for _, text_offsets in tokenized_chunks])
    )
    return runs.dictionary.filter(is_word), np.insert(
        symbol_ids[runs.indices.to_numpy()], text_ends, SEPARATOR_SYMBOL
    )


def _list_candidate_phrases(
    shard: pa.RecordBatch, filters: Sequence[Broadcast], lanes: int
) -> pa.Table:
    """List a shard's phrases of ``len(filters) + 1`` words whose prefix and suffix both pass the Bloom filters."""
    vocabulary = pc.split_pattern(shard["vocabulary"], b" ").flatten()
    byte_planes = np.frombuffer(shard["transforms"][0].as_buffer(), np.uint8).reshape(
        4, -1
    )
    index = FmIndex(np.stack(byte_planes, axis=1).view("<i4").reshape(2, -1))
    word_hashes = hash_words(vocabulary)
    phrases = (
        _enumerate_phrases(index, word_hashes, filters) if filters else index.words()
    )
    phrase_texts = pc.binary_join_element_wise(
        *(vocabulary.take(word_ids - 1) for word_ids in phrases.words), b" "
    )
    bucket_ids = (mix64(*word_hashes[phrases.words - 1]) % lanes).astype(np.int32)
    return pa.table(
        {
            "lane": bucket_ids,
            "phrase": phrase_texts,
            "count": phrases.count.astype(_COUNT_DTYPE),
        }
    )


def _bundle_phrases(
    filters: Sequence[Broadcast], lanes: int, batches: Batches
) -> Batches:
    """Yield compressed newline-delimited phrases and their counts per language and bucket, buffered across shards."""
    compress = zstandard.ZstdCompressor().compress
    buffers = defaultdict(list)

    def flush_buffers():
        while buffers:
            language, tables = buffers.popitem()
            bucket_ids, phrases, counts = (
                column.combine_chunks()
                for column in pa.concat_tables(tables).sort_by("lane").columns
            )
            offsets = np.flatnonzero(np.diff(bucket_ids, prepend=-1, append=lanes))
            payloads = pc.binary_join(pa.ListArray.from_arrays(offsets, phrases), b"\n")
            compressed_phrases = [compress(payload.as_buffer()) for payload in payloads]
            compressed_counts = [
                compress(counts[start:stop].to_numpy())
                for start, stop in pairwise(offsets)
            ]
            if compressed_phrases:
                columns = [
                    [language] * len(compressed_phrases),
                    bucket_ids.take(offsets[:-1]),
                    compressed_phrases,
                    compressed_counts,
                ]
                yield pa.record_batch(columns, ["lang", "lane", "phrases", "counts"])

    for shard in (
        batch[row : row + 1] for batch in batches for row in range(len(batch))
    ):
        buffers[shard["lang"][0].as_py()].append(
            _list_candidate_phrases(shard, filters, lanes)
        )
        if (
            sum(table.nbytes for tables in buffers.values() for table in tables)
            > BUNDLE_BYTES
        ):
            yield from flush_buffers()
        pa.default_memory_pool().release_unused()
    yield from flush_buffers()


def _count_frequent_in_bucket(bundles: pa.Table, min_count: int) -> pa.Table:
    decompress = zstandard.ZstdDecompressor().decompress
    payloads, counts = (
        list(map(decompress, bundles[name].to_pylist()))
        for name in ("phrases", "counts")
    )
    phrases = pc.split_pattern(pa.array(payloads), b"\n").flatten()
    counts = np.frombuffer(b"".join(counts), _COUNT_DTYPE)
    partial_counts = pa.table(
        {"phrase": phrases.cast(pa.string()), "count": counts.astype(np.int64)}
    )
    totals = partial_counts.group_by("phrase", use_threads=False).aggregate(
        [("count", "sum")]
    )
    frequent = totals.filter(
        pc.greater_equal(totals["count_sum"], min_count)
    ).rename_columns(["phrase", "count"])
    return frequent.add_column(0, "lang", pa.repeat(bundles["lang"][0], len(frequent)))


def _enumerate_phrases(
    index: FmIndex, word_hashes: np.ndarray, filters: Sequence[Broadcast]
) -> Phrases:
    def apply_bloom_filter(phrases):
        bits = filters[len(phrases.words) - 1].value
        cells, masks = _compute_bloom_bits(word_hashes[phrases.words - 1], len(bits))
        return phrases.where(bits[cells] & masks == masks)

    phrases = words = apply_bloom_filter(index.words())
    for _ in filters[1:]:
        phrases = apply_bloom_filter(index.extend(phrases, LEFT, words))
    return index.overlaps(phrases, words)


def _build_bloom_filter(frequent: DataFrame, length: int, num_cells: int) -> Broadcast:
    """Broadcast a Bloom filter of ``num_cells`` longs for phrases of ``length`` words. Executors compute its bits."""

    def compute_masks(batches: Batches) -> Batches:
        for batch in batches:
            words = pc.split_pattern(batch["phrase"].cast(pa.binary()), b" ").flatten()
            yield pa.record_batch(
                list(
                    _compute_bloom_bits(
                        hash_words(words).reshape(-1, length).T, num_cells
                    )
                ),
                ["cell", "mask"],
            )

    masks_df = frequent.select("phrase").mapInArrow(
        compute_masks, "cell long, mask long"
    )
    cells, masks = masks_df.groupBy("cell").agg(bit_or("mask")).toArrow().columns
    bits = np.zeros(num_cells, np.int64)
    bits[cells.to_numpy()] = masks.to_numpy()
    return frequent.sparkSession.sparkContext.broadcast(bits)


def _compute_bloom_bits(
    word_hashes: np.ndarray, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a Bloom filter cell index and a mask with up to three bits set for each column of word hashes."""
    hashes, one = mix64(*word_hashes), np.uint64(1)
    masks = (
        one << (hashes & 63) | one << (hashes >> 6 & 63) | one << (hashes >> 12 & 63)
    )
    return ((hashes >> 32) * num_cells >> 32).view(np.int64), masks.view(np.int64)

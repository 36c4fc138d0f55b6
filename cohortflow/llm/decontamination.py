"""Detect and remove documents that overlap verbatim with an evaluation benchmark.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. Words are compared exactly rather than by hash, and no text is shuffled. The
benchmark is broadcast in size-limited blocks, with one corpus scan per block.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from cohortflow.llm.batches import (
    WorkerSingleton,
    sizes_to_offsets,
    offsets_to_segment_ids,
)
from cohortflow.llm.documents import add_text_metrics, document_key, valid_utf8_text
from cohortflow.llm.suffix_array import SENTINEL, SuffixArray
from cohortflow.llm.words import Words, build_byte_classes, split_runs
from cohortflow.runtime import broadcast_if_small, checkpoint_to_parquet

BLOCK_BYTES = 8 << 20

_WORD_BYTE_CLASSES = build_byte_classes(rb"[a-z0-9\x80-\xff]")
_MATCH_SCHEMA = """n_words long, hit_words array<int>, item_ids array<string>,
    longest struct<words: long, start: long, item_id: string, item_start: long>"""

BenchmarkItem = tuple[str | None, str]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one row per document describing its verbatim overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. An item's windows are
    its n-grams of ``window`` words, or the whole item if it is shorter. Output columns:

    - ``doc_id``, ``document`` (the document key) and ``n_words``.
    - ``n_hit``: the number of words covered by a matching window. ``contaminated`` is true if it is positive.
    - ``item_ids``: the distinct ids of the items with a matching window, as sorted strings.
    - ``match_words``, ``match_start``, ``match_item_id`` and ``match_item_start``: the longest word sequence shared
      with any item and its zero-based word offsets in the document and the item. Ties are broken by earliest start,
      then lowest id. If no word matches, ``match_words`` is 0 and the others are null.

    Null and empty texts have no words in either input. Documents are deduplicated by id and text. Items with the same
    id, including null, count as one. An empty benchmark flags no documents, and an empty corpus returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    texts = docs.select(document_key(), "text")
    matches = reduce(
        DataFrame.union,
        (
            _search_block(texts, items, window)
            for items in _blocks(benchmark, block_bytes)
        ),
    )
    merged = matches.groupBy("document").agg(
        F.max("n_words").alias("n_words"),
        expr("bigint(size(array_distinct(flatten(collect_set(hit_words))))) AS n_hit"),
        expr("array_sort(array_distinct(flatten(collect_set(item_ids)))) AS item_ids"),
        expr("min_by(longest, struct(-longest.words, longest)) AS longest"),
    )
    return merged.selectExpr(
        "document.doc_id",
        "document",
        "n_words",
        "n_hit",
        "n_hit > 0 AS contaminated",
        "item_ids",
        *(
            f"longest.{name} AS match_{name}"
            for name in ("words", "start", "item_id", "item_start")
        ),
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``. Other rows, including duplicates, are unchanged."""
    contaminated_keys = (
        find_contamination(docs, benchmark, window)
        .where("contaminated")
        .select("document")
    )
    keyed_docs = docs.select(document_key(), struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(contaminated_keys), "document", "left_anti"
    ).select("row.*")


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[BenchmarkItem]]:
    """Yield one or more blocks of items, each up to ``block_bytes``. An oversized item gets its own block."""
    items, total_bytes = [], 0
    for item_id, text in benchmark.select(
        col("item_id").cast("string"), valid_utf8_text()
    ).toLocalIterator():
        item_bytes = len(f"{item_id}{text}".encode())
        if items and total_bytes + item_bytes > block_bytes:
            yield items
            items, total_bytes = [], 0
        items.append((item_id, text))
        total_bytes += item_bytes
    yield items


def _search_block(
    texts: DataFrame, items: list[BenchmarkItem], window: int
) -> DataFrame:
    block = WorkerSingleton(texts.sparkSession, BenchmarkBlock, items, window)
    matches = checkpoint_to_parquet(
        add_text_metrics(
            texts, lambda shard: block.get().search(shard), _MATCH_SCHEMA
        ).drop("text"),
        "matches",
    )
    block.release()
    return matches


def _split_words(texts: pa.Array) -> Words:
    return split_runs(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)


class BenchmarkBlock:
    """A worker-side block of benchmark items, concatenated into one query sequence of word ids."""

    def __init__(self, items: list[BenchmarkItem], window: int):
        items = sorted(set(items), key=lambda item: (item[0] is not None, item))
        words, offsets = _split_words(
            pa.array([text for _, text in items], pa.string())
        )
        self._ids = [item_id for item_id, _ in items]
        self._vocabulary = words.unique()
        self._query, self._offsets = self._numbered(words, offsets)
        self._item_at = offsets_to_segment_ids(self._offsets)
        self._window_at = np.minimum(np.diff(offsets), window)[self._item_at]

    def search(self, texts: pa.Array) -> dict:
        """Index one shard of documents and return per-document match metrics."""
        word_ids, offsets = self._numbered(*_split_words(texts))
        index = SuffixArray(word_ids)
        # Per suffix: the longest match length, that match's start in the query, and the longest matching window.
        match_lengths, query_starts, window_lengths = np.zeros(
            (3, len(word_ids)), np.int32
        )
        items_by_range = defaultdict(set)
        for length, starts, low, high in index.search(self._query, self._window_at):
            positions, first_match = _find_occurrences(index, low, high)
            match_lengths[positions], query_starts[positions] = (
                length,
                starts[first_match],
            )
            is_full_window = self._window_at[starts] == length
            window_lengths[
                _find_occurrences(index, low[is_full_window], high[is_full_window])[0]
            ] = length
            for item_idx, start, end in np.column_stack(
                [self._item_at[starts], low, high]
            )[is_full_window].tolist():
                items_by_range[start, end].add(self._ids[item_idx])

        doc_indices = offsets_to_segment_ids(offsets)
        item_ids = [set() for _ in range(len(texts))]
        for (start, end), ids in items_by_range.items():
            for doc_idx in set(doc_indices[index.positions[start:end]].tolist()):
                item_ids[doc_idx] |= ids
        word_positions = np.arange(len(word_ids))
        is_hit = np.maximum.accumulate(word_positions + window_lengths) > word_positions
        doc_spans = list(map(slice, offsets[:-1], offsets[1:]))
        return {
            "n_words": np.diff(offsets) - 1,
            "hit_words": [np.flatnonzero(is_hit[span]).tolist() for span in doc_spans],
            "item_ids": list(map(list, item_ids)),
            "longest": [
                self._longest_match(match_lengths[span], query_starts[span])
                for span in doc_spans
            ],
        }

    def _numbered(
        self, words: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode words as ids, with a sentinel after each text. Unknown words cannot match, so become sentinels too."""
        ids = pc.index_in(words, self._vocabulary).fill_null(SENTINEL).to_numpy()
        return np.insert(ids, offsets[1:], SENTINEL), offsets + np.arange(len(offsets))

    def _longest_match(self, lengths: np.ndarray, query_starts: np.ndarray) -> dict:
        start = lengths.argmax()
        if not lengths[start]:
            return {"words": 0}
        item_idx = self._item_at[query_starts[start]]
        item_start = query_starts[start] - self._offsets[item_idx]
        return {
            "words": lengths[start],
            "start": start,
            "item_id": self._ids[item_idx],
            "item_start": item_start,
        }


def _find_occurrences(
    index: SuffixArray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct text position and the first range containing it. Ranges must be equal or disjoint."""
    _, unique_idx = np.unique(low, return_index=True)
    offsets = sizes_to_offsets(high[unique_idx] - low[unique_idx])
    range_ids = offsets_to_segment_ids(offsets)
    return (
        index.positions[
            low[unique_idx][range_ids] + np.arange(len(range_ids)) - offsets[range_ids]
        ],
        unique_idx[range_ids],
    )

"""Deduplicate spans of text by hashing paragraphs, lines or clauses.

Units are normalised, hashed to 128 bits and grouped by digest across the corpus. The first occurrence by ``doc_id``
and offset is kept. Each batch of documents is deduplicated locally before the shuffle to limit skew: even a line found
in a third of all documents sends only one row per batch to its group.

Short units recur by chance, so spans of units are also hashed to distinguish copied text from reordered units.
"""

import re
import unicodedata
from bisect import bisect_left
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate, batched, chain, count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_set, isnull, struct, when

from cohortflow.functions.columns import quote
from cohortflow.llm.batches import (
    Batches,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_by_bytes,
)
from cohortflow.llm.documents import (
    add_text_metrics,
    doc_id,
    document_key,
    text_hash,
    valid_utf8_text,
)

BATCH_BYTES = 32 << 20

# Delimiter pattern for each unit type. Splitting on clauses also detects passages pasted into the middle of a line.
UNIT_DELIMITERS = {
    "paragraph": r"\n(?:[^\S\n]*+\n)+",
    "line": r"\n",
    "clause": r"[.,;:!?] +|[\n。，；！？]",
}
# Scripts that are written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han. Each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)

# A digest's position is encoded as first unit index * multiplier + span length, with length 0 for a standalone unit.
_POSITION_MULTIPLIER = 1 << 32
# Hash seeds that keep line and passage digests distinct from each other and from unit digests.
_LINE, _PASSAGE = 1, 2

_UNIT_SCHEMA = "doc_id long, text_hash long, place long, high long, low long"
_REMOVAL_SCHEMA = "kept string, removed array<struct<start: int, end: int, words: int>>"


class _Unit(NamedTuple):
    number: int
    start: int
    end: int
    line: int
    words: int
    normalised: bytes


def remove_duplicate_spans(
    docs: DataFrame, unit: str = "line", min_words: int = 1, min_unit_words: int = 1
) -> DataFrame:
    """Return every row with its duplicate spans removed from ``text`` and listed in ``removed``.

    A duplicate span is a maximal run of units that all occurred earlier, in the same document or one with a smaller
    id. It must have at least ``min_words`` words. Units shorter than ``min_unit_words`` recur by chance, so they count
    only within a passage of ``min_words`` words whose units occurred earlier in the same order. In clause mode, a fully
    duplicated line is removed regardless of length. In scripts without spaces, each character counts as a word.
    Each span is reported with its total ``words`` and with ``start`` (inclusive) and ``end`` (exclusive) as zero-based
    code point offsets into the original text. A span that starts mid-line leaves its trailing newline in place. Units
    are compared after NFKC normalisation, case folding and collapsing whitespace.

    Blank units are never duplicates and do not interrupt a run. Texts with nothing to remove are unchanged, including
    null and empty ones, and a fully removed text becomes empty. Rows with the same id and text are treated as one
    document: they are not deduplicated against each other and get identical results. Null ids sort last, and an empty
    input returns no rows.
    """
    if unit not in UNIT_DELIMITERS:
        raise ValueError(f"The unit must be one of {', '.join(UNIT_DELIMITERS)}.")
    unit_end = re.compile(UNIT_DELIMITERS[unit])
    input_df = docs.drop("removed")
    keyed_df = input_df.select(document_key(), struct("*").alias("row"))
    digests_of = partial(
        _compute_digests, unit_end, unit == "clause", min_words, min_unit_words
    )
    keyed_df = keyed_df.join(
        _find_duplicate_positions(docs, digests_of), "document", "left"
    ).select("row", "row.text", "repeated")
    deduplicated_df = add_text_metrics(
        keyed_df,
        partial(_remove_spans, unit_end, min_words, min_unit_words),
        _REMOVAL_SCHEMA,
        "repeated",
    )
    text_expr = "IF(size(removed) = 0, row.text, kept) AS text"
    return deduplicated_df.selectExpr(
        *(
            text_expr if name == "text" else f"row.{quote(name)}"
            for name in input_df.columns
        ),
        "removed",
    )


def _find_duplicate_positions(docs: DataFrame, digests_of: Callable) -> DataFrame:
    """Return, per ``document``, the positions of units and spans that are not the first occurrence of their digest."""
    units = docs.select(doc_id(), text_hash(), valid_utf8_text()).mapInArrow(
        partial(_hash_units, digests_of), _UNIT_SCHEMA
    )
    # Duplicates found within a batch have a null digest and need no grouping, so salt them by position to avoid skew.
    is_batch_duplicate = isnull("high")
    digest_window = Window.partitionBy(
        "high", "low", when(is_batch_duplicate, F.hash("doc_id", "text_hash", "place"))
    )
    rank = F.rank().over(
        digest_window.orderBy(asc_nulls_last("doc_id"), "text_hash", "place")
    )
    duplicates = units.withColumn("rank", rank).where(
        is_batch_duplicate | (col("rank") > 1)
    )
    by_document = duplicates.groupBy("doc_id", "text_hash").agg(
        collect_set("place").alias("repeated")
    )
    return by_document.select(document_key(col("text_hash")), "repeated")


def _split_units(text: str, unit_end: re.Pattern) -> Iterator[_Unit]:
    unit_counter = count()
    line = 0
    has_unspaced = not text.isascii() and _UNSPACED_SCRIPT_PATTERN.search(text)
    for start, end in pairwise(
        chain([0], (match.end() for match in unit_end.finditer(text)), [len(text)])
    ):
        normalised = unicodedata.normalize("NFKC", text[start:end]).casefold()
        if words := (
            _UNSPACED_SCRIPT_PATTERN.sub(r" \g<0> ", normalised)
            if has_unspaced
            else normalised
        ).split():
            yield _Unit(
                next(unit_counter),
                start,
                end,
                line,
                len(words),
                " ".join(words).encode(),
            )
        line += text[end - 1 : end] == "\n"


def _iter_passage_spans(
    sizes: list[int], min_words: int, min_unit_words: int
) -> Iterator[tuple[int, int]]:
    """Yield the shortest span of at least ``min_words`` words starting at each unit.

    Spans that already reach ``min_words`` counting only units of at least ``min_unit_words`` words are skipped.
    """
    cumulative_words = [0, *accumulate(sizes)]
    cumulative_long_unit_words = [
        0,
        *accumulate(size if size >= min_unit_words else 0 for size in sizes),
    ]
    for first in range(len(sizes)):
        stop = bisect_left(
            cumulative_words, cumulative_words[first] + min_words, first + 1
        )
        if (
            stop < len(cumulative_words)
            and cumulative_long_unit_words[stop] - cumulative_long_unit_words[first]
            < min_words
        ):
            yield first, stop


def _compute_digests(
    unit_end: re.Pattern,
    with_lines: bool,
    min_words: int,
    min_unit_words: int,
    text: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded positions of a text's units and spans, and their digests as pairs of 64-bit integers."""
    units = list(_split_units(text, unit_end))
    contents = [unit.normalised for unit in units]
    positions = list(range(0, len(units) * _POSITION_MULTIPLIER, _POSITION_MULTIPLIER))
    digests = list(map(xxhash.xxh3_128_digest, contents))
    if with_lines and units:
        line_starts = (
            unit.number
            for previous, unit in pairwise(units)
            if unit.line != previous.line
        )
        for first, stop in pairwise([0, *line_starts, len(units)]):
            positions.append(first * _POSITION_MULTIPLIER + stop - first)
            digests.append(
                xxhash.xxh3_128_digest(b" ".join(contents[first:stop]), _LINE)
            )
    for first, stop in _iter_passage_spans(
        [unit.words for unit in units], min_words, min_unit_words
    ):
        positions.append(first * _POSITION_MULTIPLIER + stop - first)
        digests.append(
            xxhash.xxh3_128_digest(b"\n".join(contents[first:stop]), _PASSAGE)
        )
    return np.array(positions, np.int64), np.frombuffer(
        b"".join(digests), np.int64
    ).reshape(-1, 2)


def _hash_units(digests_of: Callable, batches: Batches) -> Batches:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], BATCH_BYTES)
    ):
        keys = pa.table(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "row": np.arange(len(chunk)),
            }
        )
        distinct_docs = keys.group_by(
            ["doc_id", "text_hash"], use_threads=False
        ).aggregate([("row", "min")])
        rows = distinct_docs.sort_by(
            [("doc_id", "ascending"), ("text_hash", "ascending")]
        )["row_min"].to_numpy()

        positions, digests_by_doc = zip(
            *(digests_of(chunk["text"][row].as_py()) for row in rows), strict=True
        )
        digests, offsets = pd.DataFrame(
            np.concatenate(digests_by_doc)
        ), sizes_to_offsets([len(doc_digests) for doc_digests in digests_by_doc])
        doc_indices, is_batch_duplicate = (
            offsets_to_segment_ids(offsets),
            digests.duplicated().to_numpy(),
        )
        yield pa.record_batch(
            {
                name: chunk[name].take(rows[doc_indices])
                for name in ("doc_id", "text_hash")
            }
            | {"place": np.concatenate(positions)}
            | {
                name: pa.array(digests[half], mask=is_batch_duplicate)
                for half, name in enumerate(("high", "low"))
            }
        )


def _remove_spans(
    unit_end: re.Pattern,
    min_words: int,
    min_unit_words: int,
    texts: pa.Array,
    repeated: pa.Array,
) -> dict:
    def iter_spans_to_remove(text, positions):
        spans = [divmod(position, _POSITION_MULTIPLIER) for position in positions]
        copied_units = {
            index
            for first, length in spans
            if length
            for index in range(first, first + length)
        }
        duplicate_units = copied_units.union(first for first, _ in spans)
        runs = groupby(
            _split_units(text, unit_end), lambda unit: unit.number in duplicate_units
        )
        for run in (list(units) for is_duplicate, units in runs if is_duplicate):
            eligible_words = sum(
                unit.words
                for unit in run
                if unit.words >= min_unit_words or unit.number in copied_units
            )
            segments = groupby(
                run,
                lambda unit: eligible_words >= min_words or unit.number in copied_units,
            )
            for segment in (
                list(units) for should_remove, units in segments if should_remove
            ):
                start, end = segment[0].start, segment[-1].end
                keep_newline = (
                    start > 0 and text[start - 1] != "\n" and text[end - 1] == "\n"
                )
                yield start, end - keep_newline, sum(unit.words for unit in segment)

    cleaned_texts, removed_spans = [], []
    for text, positions in zip(texts.to_pylist(), repeated.to_pylist(), strict=True):
        removed_spans.append(
            list(iter_spans_to_remove(text, positions)) if positions else []
        )
        bounds = [
            0,
            *(bound for start, end, _ in removed_spans[-1] for bound in (start, end)),
            len(text),
        ]
        cleaned_texts.append(
            "".join(text[start:end] for start, end in batched(bounds, 2))
            if removed_spans[-1]
            else None
        )
    return {"kept": cleaned_texts, "removed": removed_spans}

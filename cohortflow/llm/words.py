"""Vectorized word tokenization, with caching so that expensive work runs once per distinct word."""

import re
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import (
    Batches,
    to_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    slice_by_bytes,
)
from cohortflow.llm.documents import valid_utf8_text

CACHE_BYTES = 48 << 20
MAX_UNCACHED_WORD_BYTES = 64 << 10

# A flat binary array of all words in a batch of texts, and the offset of each text's first word.
Words = tuple[pa.Array, np.ndarray]


def build_byte_classes(*patterns: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping each byte to the 1-based index of its first matching pattern, or 0."""
    return bytes(
        next(
            (
                class_id
                for class_id, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


def split_runs(texts: pa.Array, byte_classes: bytes) -> Words:
    """Split texts into maximal runs of same-class bytes. Class 0 bytes are delimiters and are dropped."""
    data, offsets = flatten_binary_array(texts)
    class_ids = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    runs = np.flatnonzero(class_ids[bounds[:-1]])
    return to_binary_array(
        data[class_ids > 0], sizes_to_offsets(np.diff(bounds)[runs])
    ), np.searchsorted(bounds[runs], offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, deterministic across tasks."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )


def count_words(
    docs: DataFrame,
    tokenize: Callable[[pa.Array], Words],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count occurrences of each ``word``, grouped by the string columns ``group_cols``. Pre-aggregates in each task."""

    def count_partition(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in (batch[rows] for rows in slice_by_bytes(batch["text"])):
                words, offsets = tokenize(chunk["text"])
                occurrences = pa.table(
                    {
                        name: chunk[name].take(offsets_to_segment_ids(offsets))
                        for name in group_cols
                    }
                    | {"word": words}
                )
                counts = occurrences.group_by(
                    [*group_cols, "word"], use_threads=False
                ).aggregate([([], "count_all")])
                yield from counts.to_batches()

    schema = ", ".join(
        [*(f"{name} string" for name in group_cols), "word binary", "count_all long"]
    )
    partial_counts = docs.select(*group_cols, valid_utf8_text()).mapInArrow(
        count_partition, schema
    )
    return partial_counts.groupBy(*group_cols, "word").agg(
        F.sum("count_all").alias("count")
    )


class WordCache:
    """Memoizes ``compute``, a vectorized function that returns one value per word.

    The cache is cleared once it exceeds ``max_bytes``, which affects performance but not results.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        value_type: pa.DataType,
        max_bytes: int = CACHE_BYTES,
    ):
        self._compute, self._limit = compute, max_bytes
        self._words = pa.array([], pa.binary())
        self._values = pa.array([], value_type)

    def __call__(self, words: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the values of the distinct words and each input word's index into those values."""
        if self._words.nbytes + self._values.nbytes > self._limit:
            self._words, self._values = self._words[:0], self._values[:0]
        encoded = words.dictionary_encode()
        hits = pc.index_in(self._words, encoded.dictionary)
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()

        misses = encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        computed = [
            self._compute(misses[rows])
            for rows in slice_by_bytes(misses, MAX_UNCACHED_WORD_BYTES)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._values = pa.concat_arrays([self._values, *computed])
        pa.default_memory_pool().release_unused()
        return self._values.take(cache_indices), encoded.indices.to_numpy()

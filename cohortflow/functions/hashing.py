"""Deterministic pseudorandom values hashed from keys, independent of row order, partitioning and task retries."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    conv,
    lit,
    md5,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from cohortflow.functions.columns import as_column


def seeded_hash(seed: int | str, *keys: Column | str) -> Column:
    """Return a 64-bit hash of the keys. Different seeds give independent hashes."""
    return xxhash64(lit(str(seed)), *map(as_column, keys))


def seeded_uniform(seed: int | str, *keys: Column | str) -> Column:
    """Return a uniform value in [0, 1) that is deterministic for the given seed and keys."""
    return shiftrightunsigned(seeded_hash(seed, *keys), 11) / float(2**53)


def md5_bucket(text: Column | str, num_buckets: int, start: int = 1) -> Column:
    """Assign a bucket reproducible in any tool: eight MD5 hex digits from ``start``, modulo ``num_buckets``."""
    hash_value = conv(substring(md5(as_column(text)), start, 8), 16, 10)
    return (hash_value.cast("long") % num_buckets).cast("int")


def mix64(*values: np.ndarray | int) -> np.ndarray:
    """Mix the inputs into deterministic 64-bit hashes using the SplitMix64 finalizer."""
    state = np.zeros(1, dtype=np.uint64)
    for value in values:
        state = (
            state + np.asarray(value).astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        )
        state = (state ^ state >> 30) * np.uint64(0xBF58476D1CE4E5B9)
        state = (state ^ state >> 27) * np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state

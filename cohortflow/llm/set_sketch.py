"""Word shingle sets and their SetSketches (Ertl, 2021).

Each element is hashed to one exponentially distributed value per register. A register stores the minimum, quantized on
a logarithmic scale so that a smaller minimum gives a higher register value. The sketch of a union is therefore the
element-wise maximum of the sketches, and two sets match in a register with probability at least their Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortflow.functions.hashing import mix64
from cohortflow.llm.batches import offsets_to_segment_ids, slice_by_size
from cohortflow.llm.words import build_byte_classes, hash_words, split_runs

# The paper's parameters for two-byte registers: the base of the log scale and the rate of the exponential distribution.
BASE = 1.001
RATE = 20
REGISTER_DTYPE = "<u2"

ELEMENTS_PER_CHUNK = 1 << 16

_WORD_BYTE_CLASSES = build_byte_classes(rb"[^\x20\x09-\x0D]")
_LOW_32_BITS_MASK = 0xFFFFFFFF


class ShingleSets(NamedTuple):
    """Each text's distinct shingles as collision-free ``ids`` delimited by ``offsets``, with ``hashes`` indexed by ID."""

    ids: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> ShingleSets:
    """Lowercase A-Z, split on ASCII whitespace and shingle. Texts under ``shingle_words`` words form one shingle."""
    words, word_offsets = split_runs(pc.ascii_lower(texts), _WORD_BYTE_CLASSES)
    words = words.dictionary_encode()
    text_ids = offsets_to_segment_ids(word_offsets)
    word_ids = words.indices.to_numpy()
    positions = np.arange(len(words))
    starts = np.flatnonzero(
        (positions + shingle_words <= word_offsets[text_ids + 1])
        | (positions == word_offsets[text_ids])
    )
    text_ids = text_ids[starts]
    padding_id = len(words.dictionary)

    hashes = word_hashes = np.append(hash_words(words.dictionary), np.uint64(0))
    shingle_ids = word_ids[starts]
    ends = word_offsets[text_ids + 1]
    for step in range(1, shingle_words):
        next_word_ids = np.where(
            starts + step < ends, word_ids.take(starts + step, mode="clip"), padding_id
        )
        ngrams = pa.array(
            shingle_ids.astype(np.int64) << 32 | next_word_ids
        ).dictionary_encode()
        shingle_ids = ngrams.indices.to_numpy()
        packed_ids = ngrams.dictionary.to_numpy()
        hashes = mix64(
            hashes[packed_ids >> 32], word_hashes[packed_ids & _LOW_32_BITS_MASK]
        )
    members = np.sort(text_ids << 32 | shingle_ids)
    members = members[np.diff(members, prepend=-1) != 0]
    return ShingleSets(
        members & _LOW_32_BITS_MASK,
        np.searchsorted(members, np.arange(len(word_offsets)) << 32),
        hashes,
    )


def compute_sketches(sets: ShingleSets, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set. Empty sets get all zeros."""
    salts, multipliers = (
        mix64(np.arange(num_registers), seed).astype(np.uint32) for seed in range(2)
    )
    elements = sets.hashes.astype(np.uint32)[sets.ids]
    sizes = np.diff(sets.offsets)
    nonempty = np.flatnonzero(sizes)
    min_hashes = np.empty((num_registers, len(nonempty)), np.uint32)
    for rows in slice_by_size(sizes[nonempty], ELEMENTS_PER_CHUNK):
        starts = sets.offsets[nonempty[rows]]
        chunk = elements[starts[0] : sets.offsets[nonempty[rows][-1] + 1]]
        starts = starts - starts[0]
        hashes = np.empty_like(chunk)
        for minima, salt, multiplier in zip(
            min_hashes[:, rows], salts, multipliers | 1, strict=True
        ):
            np.multiply(np.bitwise_xor(chunk, salt, out=hashes), multiplier, out=hashes)
            np.minimum.reduceat(hashes, starts, out=minima)
    # The uniform-to-exponential transform is monotonic, so only the minimum needs converting.
    exponential = -np.log1p(-(min_hashes.T + 0.5) / 2**32) / RATE
    sketches = np.zeros((len(sizes), num_registers), REGISTER_DTYPE)
    sketches[nonempty] = np.clip(
        np.floor(1 - np.log(exponential) / np.log(BASE)),
        0,
        np.iinfo(REGISTER_DTYPE).max,
    )
    return sketches


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches, given their register comparisons and set sizes."""

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_size: np.ndarray,
        right_size: np.ndarray,
    ):
        self._higher = (left > right).sum(axis=1, dtype=np.uint16)
        self._lower = (left < right).sum(axis=1, dtype=np.uint16)
        self._equal = left.shape[1] - self._higher - self._lower
        self._share = left_size / (left_size + right_size)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of ``similarity``.

        A register is higher in one sketch if an element unique to that set has the strict minimum after quantization.
        """
        u, v = self._share, 1 - self._share
        p_higher, p_lower = (
            -np.log1p(-np.maximum(exclusive_fraction, 1e-12) * (1 - 1 / BASE))
            / np.log(BASE)
            for exclusive_fraction in (u - v * similarity, v - u * similarity)
        )
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-12)
        return (
            self._higher * np.log(p_higher)
            + self._lower * np.log(p_lower)
            + self._equal * np.log(p_equal)
        )

    def estimate(self) -> np.ndarray:
        """Return the maximum-likelihood similarity, using the closed form that holds when ``BASE`` is close to 1."""
        u, v = self._share, 1 - self._share
        left = u * u * (self._equal + self._lower)
        right = v * v * (self._equal + self._higher)
        root = np.sqrt(
            np.square(left - right) + np.square(2 * u * v) * self._higher * self._lower
        )
        return (left + right - root) / (
            2 * u * v * (self._equal + self._higher + self._lower)
        )

    def evidence_below(self, threshold: float) -> np.ndarray:
        """Return the log-likelihood ratio against a similarity of at least ``threshold``; 0 if the estimate reaches it."""
        estimate = self.estimate()
        return self.log_at(estimate) - self.log_at(np.maximum(estimate, threshold))

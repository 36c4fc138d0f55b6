"""How many tokens a unigram tokenizer would make of each text, without making them.

The counts are exactly those of the ``tokenizers`` library's ``Unigram`` model behind its ``Metaspace`` step:

- A space becomes U+2581, a text starts with one, and each of them starts a word that is segmented on its own.
- Scores add up in double precision, and among equal sums the longest last piece wins.
- A character that is no piece scores 10 below the worst piece. It takes one token per UTF-8 byte if the vocabulary
  has byte pieces; otherwise a whole run of them is one token.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from cohortflow.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
)
from cohortflow.llm.documents import add_text_metrics
from cohortflow.llm.lattice import Lattice, PieceMatcher
from cohortflow.llm.vocabularies import UnigramVocabulary
from cohortflow.llm.words import WordCache, Words

WORD_START = "▁"
UNKNOWN_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = [0x80, 0x800, 0x10000]


def count_tokens(docs: DataFrame, vocabulary: UnigramVocabulary) -> DataFrame:
    """Add ``n_tokens`` for the whole text of every row; 0 if it is null or empty. Nothing is shuffled.

    Repeated rows get equal counts, other columns stay, and an empty table gives no rows.
    """
    if not vocabulary.pieces:
        raise ValueError("The vocabulary has no pieces.")
    counter = WorkerSingleton(docs.sparkSession, TokenCounter, *vocabulary)
    return add_text_metrics(
        docs, lambda texts: {"n_tokens": counter.get()(texts)}, "n_tokens long"
    )


class TokenCounter:
    """Counts inside a task, running Viterbi once per distinct word."""

    def __init__(
        self, pieces: Sequence[str], scores: Sequence[float], byte_fallback: bool
    ):
        self._matcher = PieceMatcher(pieces)
        self._byte_fallback = byte_fallback
        self._scores = np.array([*scores, min(scores) - UNKNOWN_PENALTY])
        self._cache = WordCache(self._count_words, pa.int64())

    def __call__(self, texts: pa.Array) -> np.ndarray:
        words, offsets = _split_before_spaces(texts)
        distinct, places = self._cache(words)
        return np.diff(sizes_to_offsets(distinct.to_numpy()[places])[offsets])

    def _count_words(self, words: pa.Array) -> pa.Array:
        marked = [
            WORD_START + word.removeprefix(" ")
            for word in words.cast(pa.string()).to_pylist()
        ]
        lattice = Lattice(self._matcher, marked)
        tokens = np.ones(len(lattice.piece), np.int64)
        if self._byte_fallback:
            unknown = lattice.piece == self._matcher.unknown
            code_points = np.frombuffer("".join(marked).encode("utf-32-le"), "<u4")
            tokens[unknown] += np.digitize(
                code_points[lattice.last_character[unknown]], UTF8_LENGTH_BOUNDARIES
            )
        return pa.array(
            lattice.best_path_tokens(
                self._scores, tokens, fuse_unknown=not self._byte_fallback
            )
        )


def _split_before_spaces(texts: pa.Array) -> Words:
    data, offsets = flatten_binary_array(pc.replace_substring(texts, WORD_START, " "))
    is_cut = np.append(data == ord(" "), True)
    is_cut[offsets] = True
    cuts = np.flatnonzero(is_cut)
    return to_binary_array(data, cuts), np.searchsorted(cuts, offsets)

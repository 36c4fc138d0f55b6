"""Language identification using unigram models marginalised over all segmentations.

All languages share a fixed byte-level vocabulary and differ only in their piece probabilities. The forward algorithm
sums a text's likelihood over all segmentations, so no tokenizer's preferred split biases the result towards one
language. Texts are split into lowercase runs of letters, each prefixed with a space. Pieces never cross word
boundaries, so training and scoring process each distinct word only once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from cohortflow.functions.columns import as_column
from cohortflow.llm.batches import (
    SLICE_BYTES,
    WorkerSingleton,
    offsets_to_segment_ids,
    slice_by_bytes,
    aggregate_count_tables,
)
from cohortflow.llm.documents import add_text_metrics
from cohortflow.llm.lattice import Lattice, PieceMatcher
from cohortflow.llm.words import (
    MAX_UNCACHED_WORD_BYTES,
    WordCache,
    Words,
    build_byte_classes,
    split_runs,
    count_words,
)
from cohortflow.runtime import collect_small, checkpoint_to_parquet

UNDETERMINED = "und"

_LETTER_BYTE_CLASSES = build_byte_classes(rb"[a-z\x80-\xff]")


@dataclass(frozen=True)
class LanguageModel:
    """Stores ``log_probabilities[piece, language]`` for a vocabulary that includes all 256 single bytes."""

    pieces: Sequence[bytes]
    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(
    docs: DataFrame,
    pieces: Sequence[bytes],
    *,
    label: str = "lang",
    iterations: int = 3,
    smoothing: float = 0.01,
    max_languages: int = 512,
) -> LanguageModel:
    """Fit piece probabilities by expectation maximisation on the full text of all rows with a non-null ``label``.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over the vocabulary. The model
    is broadcast, so more than ``max_languages`` distinct labels raise an error. Rows are not deduplicated. Labels
    with no words are omitted, and an empty input produces a model with no languages.
    """
    if len({piece for piece in pieces if len(piece) == 1}) < 256:
        raise ValueError("The vocabulary must have a piece for every single byte.")
    labelled = docs.select(as_column(label).cast("string").alias("lang"), "text").where(
        "lang IS NOT NULL"
    )
    word_counts = checkpoint_to_parquet(
        count_words(labelled, _split_letter_runs, ["lang"]), "language-words"
    )
    languages = sorted(
        row.lang
        for row in collect_small(word_counts.select("lang").distinct(), max_languages)
    )

    log_probs = np.full((len(pieces), len(languages)), -np.log(len(pieces)), np.float32)
    for _ in range(iterations if languages else 0):
        scorer = WorkerSingleton(
            docs.sparkSession, _Scorer, pieces, languages, log_probs
        )
        expected = aggregate_count_tables(
            word_counts, partial(_add_expected_counts, scorer), log_probs.shape
        )
        log_probs = np.log(
            (1 - smoothing) * expected / expected.sum(axis=0) + smoothing / len(pieces),
            dtype=np.float32,
        )
        scorer.release()
    return LanguageModel(pieces, languages, log_probs)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full text, and ``score``, its posterior under a uniform prior.

    Only ``text`` is read, and no rows are dropped. Returns ``und`` with score 0 if the text is null or has no letters,
    or if the model has no languages. Ties are broken by language sort order.
    """
    scorer = WorkerSingleton(
        docs.sparkSession,
        _Scorer,
        model.pieces,
        model.languages,
        model.log_probabilities,
    )
    return add_text_metrics(
        docs,
        lambda texts: scorer.get().identify(texts),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
    *,
    fill_missing: bool = False,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all in the model) with a score of at least ``min_score``.

    Rows are unchanged, except that ``fill_missing`` replaces a null ``lang`` with the predicted language.
    A model with no languages cannot classify text, so it drops only the rows without letters.
    """
    if not model.languages:
        return docs.where(col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", struct("*").alias("row")), model
    )
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    filtered = predictions.where(
        col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    )
    if not fill_missing:
        return filtered.select("row.*")
    filled_lang = coalesce(col("row.lang").cast("string"), "lang_pred")
    return filtered.select(
        *(
            (filled_lang if name == "lang" else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _split_letter_runs(texts: pa.Array) -> Words:
    return split_runs(pc.utf8_lower(texts), _LETTER_BYTE_CLASSES)


def _add_expected_counts(
    scorer: WorkerSingleton, batch: pa.RecordBatch, expected: np.ndarray
) -> None:
    for language in batch["lang"].unique():
        group = batch.filter(pc.equal(batch["lang"], language))
        lang_idx = scorer.get().languages.index(language.as_py())
        for rows in slice_by_bytes(group["word"], MAX_UNCACHED_WORD_BYTES):
            expected[:, lang_idx] += scorer.get().expected_counts(
                group["word"][rows], group["count"][rows], lang_idx
            )


class _Scorer:
    """A worker-side language scorer. The automaton matches strings, so bytes are decoded as Latin-1."""

    def __init__(
        self, pieces: Sequence[bytes], languages: list[str], log_probs: np.ndarray
    ):
        self.languages, self._table = languages, log_probs
        self._matcher = PieceMatcher([piece.decode("latin-1") for piece in pieces])
        self._cache = WordCache(
            self._score_words, pa.list_(pa.float32(), len(languages))
        )

    def expected_counts(
        self, words: pa.Array, counts: pa.Array, lang_idx: int
    ) -> np.ndarray:
        lattice = self._lattice(words)
        edge_counts = (
            lattice.edge_posteriors(self._table[:, lang_idx])
            * counts.to_numpy()[lattice.word]
        )
        return np.bincount(lattice.piece, edge_counts, len(self._table))

    def identify(self, texts: pa.Array) -> dict:
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        # Each distinct word stores one score per language, so use smaller batches when there are more languages.
        slices = slice_by_bytes(texts, SLICE_BYTES * 16 // len(self.languages))
        log_likelihoods = np.concatenate(
            [self._log_likelihoods(texts[rows]) for rows in slices]
        )
        posterior = 1 / np.exp(
            log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
        ).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pa.array(self.languages).take(log_likelihoods.argmax(axis=1))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, posterior, 0.0),
        }

    def _log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        words, offsets = _split_letter_runs(texts)
        word_scores, word_indices = self._cache(words)
        lang_scores = (
            word_scores.flatten().to_numpy().reshape(-1, len(self.languages)).T
        )
        doc_indices = offsets_to_segment_ids(offsets)
        return np.column_stack(
            [
                np.bincount(doc_indices, scores[word_indices], len(texts))
                for scores in lang_scores
            ]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        slices = slice_by_bytes(
            words, MAX_UNCACHED_WORD_BYTES * 16 // len(self.languages)
        )
        scores = np.concatenate(
            [self._lattice(words[rows]).log_marginals(self._table) for rows in slices]
        )
        return pa.FixedSizeListArray.from_arrays(
            scores.astype(np.float32).ravel(), len(self.languages)
        )

    def _lattice(self, words: pa.Array) -> Lattice:
        return Lattice(
            self._matcher, [" " + word.decode("latin-1") for word in words.to_pylist()]
        )

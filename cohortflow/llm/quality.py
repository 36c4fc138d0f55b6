"""Quality filtering: two fixed rules, followed by outlier detection per language and source."""

import string
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, sqrt, to_json, when

from cohortflow.functions.columns import as_column
from cohortflow.llm.documents import add_text_metrics, doc_id
from cohortflow.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from cohortflow.runtime import broadcast_if_small, checkpoint_to_parquet

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
]

# Feature expression -> lower bound on its spread. Each feature is transformed to be approximately normal:
# log for sizes and arcsine square root for proportions.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.08,
    "asin(sqrt(n_symbols / word_chars))": 0.04,
    "asin(sqrt(n_capitals / word_chars))": 0.06,
    "asin(sqrt(n_dup_lines / n_lines))": 0.2,
    "asin(sqrt(n_repeat_words / n_words))": 0.125,
}


def text_counts(text: str) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` for a text. Words are split on ASCII whitespace, and blank lines are ignored."""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    repeat_starts = (
        [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        if len(counts) < len(ngrams)
        else []
    )
    return (
        len(words),
        len(text) - (len(raw) - sum(map(len, words))),
        len(raw) - len(raw.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        len(
            {
                start + offset
                for start in repeat_starts
                for offset in range(REPEAT_WINDOW)
            }
        ),
        len(lines),
        len(raw) - len(raw.translate(None, string.ascii_uppercase.encode())),
    )


def evaluate_quality(
    docs: DataFrame,
    by: Sequence[str] = ("lang", "source"),
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    support: float = 0.75,
    confidence: float = 0.999,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS``, ``base_failed``, ``distance`` and ``kept`` for each input row.

    A text fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    them fall in repeated word trigrams. The remaining rows are used to fit a minimum covariance determinant (MCD)
    estimate of the ``FEATURES`` for each ``by`` group. A row is kept if its Mahalanobis ``distance`` is within the
    cutoff given by the chi-square quantile at ``confidence``. Rows that fail the base rules have a null distance.

    Null and empty texts have no words and fail. Nulls in ``by`` are grouped like any other value. Duplicate rows count
    each time and get identical results. A group with a single row, or only identical rows, has no outliers. An empty
    input returns no rows.
    """

    def compute_counts(texts: pa.Array) -> dict:
        return dict(
            zip(
                COUNT_COLUMNS,
                np.array([text_counts(text) for text in texts.to_pylist()]).T,
                strict=True,
            )
        )

    group_key = to_json(array(*(as_column(name).cast("string") for name in by))).alias(
        "group"
    )
    counts_df = add_text_metrics(
        docs.select(doc_id(), group_key, "text"),
        compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
    )
    base_failed = expr(
        f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    )
    feature_vector = when(~base_failed, array(*map(expr, FEATURES)))
    features_df = checkpoint_to_parquet(
        counts_df.drop("text").withColumns(
            {"base_failed": base_failed, "point": feature_vector}
        ),
        "text-counts",
    )

    training_df = features_df.where("NOT base_failed").select("group", "point")
    estimates_df = fit_robust_covariance(training_df, list(FEATURES.values()), support)
    distance = sqrt(squared_distance(len(FEATURES))).alias("distance")
    joined_df = features_df.join(broadcast_if_small(estimates_df), "group", "left")
    scored_df = joined_df.select("doc_id", *COUNT_COLUMNS, "base_failed", distance)
    is_inlier = col("distance") <= chi_square_quantile(confidence, len(FEATURES)) ** 0.5
    return scored_df.withColumn("kept", ~col("base_failed") & is_inlier)

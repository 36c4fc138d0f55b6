"""Synthetic test documents."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from cohortflow.runtime import create_small_df


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"


def prose(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate random words without digits or punctuation. Output is deterministic for a given seed."""
    digit_to_letter = str.maketrans("0123456789", "aeiostnrlm")
    return " ".join(
        map(str, np.random.default_rng(seed).integers(0, vocab_size, num_words))
    ).translate(digit_to_letter)


def edge_case_docs() -> list[Doc]:
    """Return documents covering nulls in each column, blank and very long texts, and duplicate texts, rows and IDs."""
    return [
        Doc(1, None),
        Doc(2, ""),
        Doc(3, " \t\r\n\x0b\x0c"),
        Doc(4, prose(0, 80), None, None),
        Doc(5, prose(0, 80)),
        Doc(6, prose(1, 70)),
        Doc(6, prose(1, 70)),
        Doc(7, prose(2, 60)),
        Doc(7, prose(3, 60)),
        Doc(None, prose(4, 60)),
        Doc(
            -8,
            "Été À ΣΊΣΥΦΟΣ İ é 日本語。 😀ꙮ\x00 it's  <|endoftext|> a  b \n\n c,d; 12.5% ▁x ",
            "fr",
        ),
        Doc(2**40, "\n".join(prose(seed, 600) for seed in range(10, 110))),
        Doc(9, "ab" * 3000),
        Doc(10, "1234 !!"),
    ]


def make_documents_df(spark: SparkSession, docs: list[Doc]) -> DataFrame:
    rows = [(*doc, None if doc.text is None else len(doc.text)) for doc in docs]
    return create_small_df(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    ).coalesce(3)

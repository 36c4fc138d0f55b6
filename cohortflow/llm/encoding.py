"""Encode text with the ``tokenizers`` library, caching token ids so each distinct word is tokenized only once."""

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortflow.llm.batches import (
    WorkerSingleton,
    to_binary_array,
    flatten_binary_array,
)
from cohortflow.llm.words import WordCache, Words, build_byte_classes

TOKEN_ID_DTYPE = "<u4"

# Latin, Greek and Cyrillic letters that no normalizer below merges or splits. A run of them is one pre-token.
PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-žΑ-ΡΣ-ώЀ-џ]+")

# Tokenizer pipeline steps known to be independent of context across the boundaries from ``split_at_word_ends``.
LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LOCAL_PRE_TOKENIZERS = [
    [
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": True,
        }
    ],
    [
        {
            "type": "Split",
            "pattern": {"Regex": WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
]

_SPACE, _MARK, _LETTER = 1, 2, 3
_BYTE_CLASSES = build_byte_classes(rb"[ \n]", rb"[!-/:-@]", rb"[A-Za-z]")


def preserves_word_boundaries(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to give the same ids as encoding the whole text."""

    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return stage.get(steps_key, [stage]) if stage else []

    return (
        all(
            step in LOCAL_NORMALIZERS
            for step in get_steps(config["normalizer"], "normalizers")
        )
        and get_steps(config["pre_tokenizer"], "pretokenizers") in LOCAL_PRE_TOKENIZERS
        and all(token["special"] for token in config["added_tokens"])
    )


def split_at_word_ends(texts: pa.Array) -> Words:
    """Split texts losslessly where whitespace begins and between an ASCII letter and a punctuation mark."""
    data, offsets = flatten_binary_array(texts)
    classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three starting with E1 to E3.
    may_end_space = data <= 0x20
    may_end_space[1:] |= data[:-1] == 0xC2
    may_end_space[2:] |= (data[:-2] >= 0xE1) & (data[:-2] <= 0xE3)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (classes[1:] == _SPACE) & ~may_end_space[:-1] | (
        classes[1:] == _MARK
    ) & (classes[:-1] == _LETTER)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class DocumentEncoder:
    """Encodes texts and appends ``end_id``. Adds no other special tokens and treats their strings as plain text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.by_word = preserves_word_boundaries(json.loads(tokenizer_json))
        plain_chars = (
            [" ", *filter(PLAIN_WORD.fullmatch, map(chr, range(0x500)))]
            if self.by_word
            else []
        )
        self._spelling = {ord(char): self._pre_token(char) for char in plain_chars}
        self._cache = WordCache(self.encode_words, pa.list_(pa.uint32()))
        self._end_id = end_id

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        words, word_offsets = (
            split_at_word_ends(texts)
            if self.by_word
            else (texts, np.arange(len(texts) + 1))
        )
        encodings, word_indices = self._cache(words.cast(pa.binary()))
        ids = encodings.take(word_indices)
        offsets = ids.offsets.to_numpy()[word_offsets]
        return np.insert(
            ids.values.to_numpy(), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. ``PLAIN_WORD`` matches go directly to the model to skip expensive offset tracking."""
        tokenize = self._tokenizer.model.tokenize
        ids = [
            (
                [token.id for token in tokenize(word.translate(self._spelling))]
                if self.by_word and PLAIN_WORD.fullmatch(word)
                else self._tokenizer.encode(word, add_special_tokens=False).ids
            )
            for word in words.cast(pa.string()).to_numpy(zero_copy_only=False)
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _pre_token(self, char: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a character."""
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(char) if normalizer else char
        return "".join(
            piece
            for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: Path | str, end_id: int
) -> WorkerSingleton:
    """Broadcast a tokenizer file to provide one ``DocumentEncoder`` per Python worker."""
    return WorkerSingleton(
        spark, DocumentEncoder, Path(tokenizer_path).read_text("utf-8"), end_id
    )


def get_max_token_id(tokenizer_path: Path | str) -> int:
    """Return the largest token id defined in a tokenizer file."""
    return max(Tokenizer.from_file(str(tokenizer_path)).get_vocab().values())

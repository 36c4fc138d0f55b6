"""Brute-force reference implementations of the corpus operators, written from their definitions."""

import re
from collections import Counter

import duckdb
import numpy as np
import xxhash
from tokenizers import Tokenizer, models, pre_tokenizers

from cohortflow.llm.vocabularies import UnigramVocabulary, resolve_tokenizer_path

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def query_documents(statement: str, documents) -> list[tuple]:
    with duckdb.connect() as connection:
        return connection.register("documents", documents).sql(statement).fetchall()


def token_ids(texts, tokenizer_name: str, end_id: int) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, end_id] for encoding in encodings]


def unigram_token_counts(texts, vocabulary: UnigramVocabulary) -> list[int]:
    reserved = [
        "<unk>",
        *(f"<0x{byte:02X}>" for byte in range(256 * vocabulary.byte_fallback)),
    ]
    entries = [
        *((piece, 0.0) for piece in reserved),
        *zip(vocabulary.pieces, vocabulary.scores),
    ]
    tokenizer = Tokenizer(models.Unigram(entries, 0, vocabulary.byte_fallback))
    tokenizer.pre_tokenizer = pre_tokenizers.Metaspace()
    return [
        len(encoding.ids)
        for encoding in tokenizer.encode_batch([text or "" for text in texts])
    ]


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = WHITESPACE_TOKEN_PATTERN.findall(text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if WHITESPACE_TOKEN_PATTERN.search(line)
    ]
    trigram_counts = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated_mask = np.zeros(len(words), bool)
    for i in range(len(words) - 2):
        if trigram_counts[tuple(words[i : i + 3])] > 1:
            repeated_mask[i : i + 3] = True
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    repeated_line_count = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        repeated_line_count,
        repeated_mask.sum(),
    )


def overlaps(texts, items, window_size: int) -> list[tuple[int, int, list[str]]]:
    """Return the word count, matched word count and matching benchmark item IDs for each text."""
    ids_by_ngram = {}
    for item_id, text in items:
        words = WORD_PATTERN.findall(lower_ascii(text))
        for i in range(max(len(words) - window_size, 0) + 1 if words else 0):
            ids_by_ngram.setdefault(tuple(words[i : i + window_size]), set()).add(
                str(item_id)
            )
    results = []
    for text in texts:
        words = WORD_PATTERN.findall(lower_ascii(text))
        matched_positions = set()
        item_ids = set()
        for size in set(map(len, ids_by_ngram)):
            for i in range(len(words) - size + 1):
                if matched_ids := ids_by_ngram.get(tuple(words[i : i + size])):
                    matched_positions.update(range(i, i + size))
                    item_ids |= matched_ids
        results.append((len(words), len(matched_positions), sorted(item_ids)))
    return results


def simhash(text: str | None, shingle_size: int = 4) -> int:
    words = WHITESPACE_TOKEN_PATTERN.findall(lower_ascii(text))
    shingles = (
        [
            " ".join(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        ]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_component_labels(fingerprints, max_distance: int) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    labels = np.full(len(fingerprints), -1)
    for root in range(len(values)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            neighbors = np.flatnonzero(
                (np.bitwise_count(values ^ values[stack.pop()]) <= max_distance)
                & (labels < 0)
            )
            labels[neighbors] = root
            stack += neighbors.tolist()
    return labels.tolist()


def count_best_fit_sequences(lengths, capacity: int) -> int:
    bins_by_free_space = np.zeros(capacity + 1, int)
    bins_by_free_space[capacity] = len(lengths)
    for length in sorted(lengths, reverse=True):
        free_space = length + np.flatnonzero(bins_by_free_space[length:])[0]
        bins_by_free_space[free_space] -= 1
        bins_by_free_space[free_space - length] += 1
    return len(lengths) - bins_by_free_space[capacity]

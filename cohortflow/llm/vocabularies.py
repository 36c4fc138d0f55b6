"""Readers for public tokenizer files. Vocabularies are small enough to ship to the executors with the job."""

import base64
import os
from pathlib import Path
from typing import NamedTuple

import sentencepiece


class UnigramVocabulary(NamedTuple):
    """Pieces with their scores, and whether out-of-vocabulary characters fall back to one token per byte."""

    pieces: list[str]
    scores: list[float]
    byte_fallback: bool


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Resolve ``name`` against ``folder``, which defaults to ``$TOKENIZER_DIR``. Absolute paths are returned as is."""
    return (
        Path(name)
        if Path(name).is_absolute()
        else Path(folder or os.environ["TOKENIZER_DIR"], name)
    )


def read_byte_pieces(path: Path | str) -> list[bytes]:
    """Read the non-empty pieces of a ``.tiktoken`` rank file, sorted by rank."""
    entries = [line.split() for line in Path(path).read_bytes().splitlines() if line]
    pieces = [
        base64.b64decode(piece)
        for piece, _ in sorted(entries, key=lambda entry: int(entry[1]))
    ]
    return [piece for piece in pieces if piece]


def read_whole_words(path: Path | str) -> list[str]:
    """Read the lowercase words of three or more letters that appear as one space-prefixed piece in a rank file."""
    candidates = (
        piece[1:] for piece in read_byte_pieces(path) if piece.startswith(b" ")
    )
    return [
        word.decode()
        for word in candidates
        if len(word) >= 3 and word.isalpha() and word.islower()
    ]


def read_scored_pieces(path: Path | str) -> UnigramVocabulary:
    """Read a SentencePiece model's normal pieces and scores. Special and byte pieces never match text and are skipped."""
    model = sentencepiece.SentencePieceProcessor(model_file=str(path))
    ids = range(model.get_piece_size())
    reserved_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    normal_ids = [
        piece_id
        for piece_id in ids
        if not any(check(piece_id) for check in reserved_checks)
    ]
    return UnigramVocabulary(
        model.id_to_piece(normal_ids),
        model.get_score(normal_ids),
        any(map(model.is_byte, ids)),
    )

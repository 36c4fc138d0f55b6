"""Align the output of two tokenizers by coalescing token byte intervals into groups and linking overlapping tokens."""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from cohortflow.llm.batches import (
    to_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from cohortflow.llm.encoding import DocumentEncoder, split_at_word_ends
from cohortflow.llm.words import WordCache

# The separator preceding an id in serialized groups: within a side, at the start of a group, and between its sides.
_SEPARATORS = ",;|"
_ID_LIST_TYPE = pa.list_(pa.uint32())
# The protobuf for normalizer_spec.add_dummy_prefix = false. Appended to a model, it overrides the model's own value.
_DISABLE_DUMMY_PREFIX = b"\x1a\x02\x18\x00"


class CoalescedIntervals(NamedTuple):
    """Token indices of group boundaries (each start, then the final end) and of links. Row 0 is A and row 1 is B."""

    groups: np.ndarray
    links: np.ndarray


def coalesce(bounds_a: np.ndarray, bounds_b: np.ndarray) -> CoalescedIntervals:
    """Align two segmentations of the same bytes, each given as ascending boundaries from 0 to the total length.

    With tokens sorted by start offset, a token begins a new group if no earlier token extends past its start. Any
    other token overlaps the most recent token from the opposite side, which accounts for all overlaps.
    """
    starts = np.r_[bounds_a[:-1], bounds_b[:-1]]
    ends = np.r_[bounds_a[1:], bounds_b[1:]]
    is_b = np.arange(len(starts)) >= len(bounds_a) - 1
    order = np.lexsort((is_b, starts))
    is_group_start = starts[order] >= np.r_[0, np.maximum.accumulate(ends[order])][:-1]
    cum_counts_b = sizes_to_offsets(is_b[order])
    cum_counts = np.stack([np.arange(len(cum_counts_b)) - cum_counts_b, cum_counts_b])
    return CoalescedIntervals(
        cum_counts.compress(np.r_[is_group_start, True], axis=1),
        cum_counts[:, 1:].compress(~is_group_start, axis=1) - 1,
    )


class Alignment:
    """Token alignment for a batch of texts, computed once per distinct word.

    ``words`` holds the word indices of all texts, and ``text_offsets`` the offset of each text within it. For each of
    A and B, ``ids`` holds the token ids of each distinct word and ``sizes`` the byte length of each token by id.
    """

    def __init__(
        self,
        words: np.ndarray,
        text_offsets: np.ndarray,
        ids: list[pa.Array],
        sizes: list[np.ndarray],
    ):
        self._words, self._firsts = words, text_offsets
        self._ids = [side.flatten().to_numpy().astype(np.int64) for side in ids]
        self._bounds = [
            sizes_to_offsets(side_sizes[side_ids])
            for side_sizes, side_ids in zip(sizes, self._ids, strict=True)
        ]
        self._groups, self._links = coalesce(*self._bounds)
        a, b = (sizes_to_offsets(side.value_lengths()) for side in ids)
        group_offsets = np.searchsorted(self._groups[0], a)
        self._offsets = {
            "a": a,
            "b": b,
            "groups": group_offsets,
            "links": a + b - group_offsets,
            "bytes": self._bounds[0][a],
        }

    def pairs(self) -> np.ndarray:
        """Pack each link of the distinct words into an int64, with the A id in the high 32 bits and B in the low 32."""
        return self._ids[0][self._links[0]] << 32 | self._ids[1][self._links[1]]

    def occurrences(self) -> np.ndarray:
        """Count how often each entry of ``pairs`` occurs in the texts."""
        links_per_word = np.diff(self._offsets["links"])
        return np.bincount(self._words, minlength=len(links_per_word)).repeat(
            links_per_word
        )

    def count(self, kind: str) -> np.ndarray:
        """Count the ``a`` or ``b`` tokens, ``groups``, ``links`` or ``bytes`` in each text."""
        return sum_segments(np.diff(self._offsets[kind])[self._words], self._firsts)

    def sum_over_links(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each text's links, given one value per entry of ``pairs``."""
        return sum_segments(
            sum_segments(values, self._offsets["links"])[self._words], self._firsts
        )

    def in_text_order(self, kind: str) -> np.ndarray:
        """Return the indices that expand the distinct words' tokens, groups or links into text order."""
        offsets = self._offsets[kind]
        return concat_ranges(offsets[self._words], np.diff(offsets)[self._words])

    def written(self, labels: pa.Array) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``. ``labels`` holds each id with each separator prefix."""
        label_indices = np.empty(sum(map(len, self._ids)), np.int64)
        other_side_offsets = self._groups[1, :-1], self._groups[0, 1:]
        for side, (ids, starts) in enumerate(zip(self._ids, self._groups, strict=True)):
            side_label_indices = ids * len(_SEPARATORS)
            side_label_indices[starts[:-1]] += 1 + side
            label_indices[
                np.arange(len(ids)) + other_side_offsets[side].repeat(np.diff(starts))
            ] = side_label_indices
        words = _concat_segments(
            labels.take(label_indices), self._offsets["a"] + self._offsets["b"]
        )
        return pc.binary_replace_slice(
            _concat_segments(words.take(self._words), self._firsts), 0, 1, b""
        ).cast(pa.string())

    def positions(self) -> dict[str, pa.Array]:
        """Return each text's token ids, the end byte offset of each group, and the two token indices of each link."""

        def collect_per_text(kind, values, offset_unit=None):
            values = values[self.in_text_order(kind)]
            if offset_unit:
                distinct_offsets = self._offsets[offset_unit]
                batch_offsets = sizes_to_offsets(np.diff(distinct_offsets)[self._words])
                shift = (
                    batch_offsets[:-1]
                    - batch_offsets[self._firsts][offsets_to_segment_ids(self._firsts)]
                    - distinct_offsets[self._words]
                )
                values = values + shift.repeat(
                    np.diff(self._offsets[kind])[self._words]
                )
            return pa.ListArray.from_arrays(
                sizes_to_offsets(self.count(kind)), values.astype(np.int32)
            )

        return {
            "a_ids": collect_per_text("a", self._ids[0]),
            "b_ids": collect_per_text("b", self._ids[1]),
            "group_ends": collect_per_text(
                "groups", self._bounds[0][self._groups[0, 1:]], "bytes"
            ),
            "link_a": collect_per_text("links", self._links[0], "a"),
            "link_b": collect_per_text("links", self._links[1], "b"),
        }


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece model (B), prepending a space to each text for both.

    Texts are aligned word by word if neither tokenizer can merge bytes across a word boundary, otherwise as a whole.
    """

    def __init__(self, definition_a: str, model_b: bytes):
        self._a = DocumentEncoder(definition_a, end_id=0)
        self._b = sentencepiece.SentencePieceProcessor(
            model_proto=model_b + _DISABLE_DUMMY_PREFIX
        )
        self._spellings = [
            _get_byte_level_token_bytes(json.loads(definition_a)),
            _get_sentence_piece_token_bytes(self._b),
        ]
        self._sizes = [pc.binary_length(side).to_numpy() for side in self._spellings]
        no_multiword_pieces = len(
            split_at_word_ends(self._spellings[1])[0]
        ) == np.count_nonzero(self._sizes[1])
        self.by_word = self._a.by_word and no_multiword_pieces
        self.labels = pa.array(
            f"{sep}{n}".encode()
            for n in range(max(map(len, self._sizes)))
            for sep in _SEPARATORS
        )
        self._cache = WordCache(
            self._encode,
            pa.struct({"a": _ID_LIST_TYPE, "b": _ID_LIST_TYPE, "faithful": pa.bool_()}),
        )

    def __call__(self, texts: pa.Array) -> Alignment:
        """Align a batch of texts. A text has no words if it is empty or either tokenizer fails to round-trip it."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        ).cast(pa.binary())
        words, text_offsets = (
            split_at_word_ends(prefixed)
            if self.by_word
            else (prefixed, np.arange(len(texts) + 1))
        )
        encoded, word_indices = self._cache(words)
        *ids, is_lossless_word = encoded.flatten()
        is_lossless_text = (
            sum_segments(
                ~is_lossless_word.to_numpy(zero_copy_only=False)[word_indices],
                text_offsets,
            )
            == 0
        )
        word_counts = np.diff(text_offsets)
        return Alignment(
            word_indices[is_lossless_text.repeat(word_counts)],
            sizes_to_offsets(word_counts * is_lossless_text),
            ids,
            self._sizes,
        )

    def _encode(self, words: pa.Array) -> pa.Array:
        piece_ids = self._b.encode(words.cast(pa.string()).to_pylist(), num_threads=1)
        ids_by_side = [self._a.encode_words(words), pa.array(piece_ids, _ID_LIST_TYPE)]
        decoded = (
            _concat_segments(token_bytes.take(ids.values), ids.offsets)
            for token_bytes, ids in zip(self._spellings, ids_by_side, strict=True)
        )
        is_lossless = pc.and_(*(pc.equal(side, words) for side in decoded))
        valid_ids = [
            pc.if_else(is_lossless, ids, pa.scalar([], _ID_LIST_TYPE))
            for ids in ids_by_side
        ]
        return pa.StructArray.from_arrays(
            [*valid_ids, is_lossless], ["a", "b", "faithful"]
        )


def _concat_segments(parts: pa.Array, offsets) -> pa.Array:
    data, bounds = flatten_binary_array(parts)
    return to_binary_array(data, bounds[np.asarray(offsets)])


def _get_byte_level_token_bytes(definition: dict) -> pa.Array:
    """Return the bytes for each token id. Visible Latin-1 bytes map to themselves, and the rest to U+0100 onward."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    to_latin1 = dict(
        enumerate((byte for byte in range(256) if byte not in visible_bytes), 256)
    )
    id_to_token = {
        token_id: token for token, token_id in definition["model"]["vocab"].items()
    }
    return pa.array(
        id_to_token.get(token_id, "").translate(to_latin1).encode("latin-1")
        for token_id in range(max(id_to_token) + 1)
    )


def _get_sentence_piece_token_bytes(
    model: sentencepiece.SentencePieceProcessor,
) -> pa.Array:
    """Return the bytes for each token id. Control and unknown pieces decode to empty bytes."""

    def decode_piece(piece_id):
        piece = model.id_to_piece(piece_id)
        if model.is_byte(piece_id):
            return bytes([int(piece[1:-1], 16)])
        return (
            b""
            if model.is_control(piece_id) or model.is_unknown(piece_id)
            else piece.replace("▁", " ").encode()
        )

    return pa.array(map(decode_piece, range(model.get_piece_size())))

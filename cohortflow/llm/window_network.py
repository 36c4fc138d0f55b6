"""A small neural network that predicts a masked token from its left and right context."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from itertools import compress, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cohortflow.llm.batches import (
    flatten_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# In a network with byte fallback, token ids below this value represent raw bytes.
NUM_BYTE_VALUES = 256
# Logits up to this magnitude can be exponentiated and summed in float32 without overflow.
MAX_SAFE_LOGIT = 80
PATHS_PER_CHUNK = 1 << 16
# Copying this many table rows is cheaper than gathering the rows used by a single token.
IDS_PER_TOKEN = 3
# Tokens of one class pass through all layers in chunks of this size so that activations stay in the CPU cache.
TOKENS_PER_CHUNK = 1872
# BLAS multiplies matrices of this size without repacking them, about twice as fast as larger ones.
TOKENS_PER_MATMUL = 624
# NumPy copies rows shorter than its ufunc buffer before operating on them.
BUFFER_ELEMENTS = 256


class _Layers(NamedTuple):
    """Views into the flat weights. ``outputs`` has a row per group, then per class, with biases in the last column."""

    embeddings: np.ndarray
    mixing: np.ndarray
    offsets: np.ndarray
    outputs: np.ndarray
    narrowing: np.ndarray
    forks: np.ndarray


class _ClassBatch(NamedTuple):
    """Tokens of one class: context ids, tree paths, ``outputs`` rows, softmax sizes and targets, and batch indices."""

    neighbours: np.ndarray
    passed: np.ndarray
    ways: np.ndarray
    rows: np.ndarray
    choices: list[tuple[int, np.ndarray | int]]
    places: np.ndarray


class TokenTree(NamedTuple):
    """A vocabulary hierarchy: each token's ``rank`` by descending frequency, plus group and class boundaries."""

    rank: np.ndarray
    group_of: np.ndarray
    groups: np.ndarray
    classes: np.ndarray

    @classmethod
    def of_counts(cls, counts: np.ndarray, fanout: int) -> "TokenTree":
        """Build a tree of at most ``fanout`` classes with up to ``fanout`` groups each, balanced by frequency."""
        order = np.argsort(-counts, kind="stable")
        cum_counts = np.r_[0, np.cumsum(counts[order])]
        rank = np.argsort(order).astype(np.int32)

        def iter_starts(start, stop):
            for remaining in range(fanout, 0, -1):
                if start < stop:
                    yield start
                    target_count = (cum_counts[stop] - cum_counts[start]) / remaining
                    start = max(
                        int(
                            np.searchsorted(
                                cum_counts, cum_counts[start] + target_count
                            )
                        ),
                        start + 1,
                    )

        by_class = [
            list(iter_starts(*ranks))
            for ranks in pairwise([*iter_starts(0, len(counts)), len(counts)])
        ]
        groups = np.concatenate([*by_class, [len(counts)]])
        return cls(
            rank,
            offsets_to_segment_ids(groups).astype(np.uint16)[rank],
            groups,
            sizes_to_offsets(list(map(len, by_class))),
        )

    def paths(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the internal nodes and branch signs on each token's path through its group's binary tree.

        Both arrays have shape (levels, tokens). Signs are -1 or 1, padded with 0 above the root.
        In a group of s tokens, node n has children 2n and 2n + 1, and the nodes from s onward are the leaves.
        """
        return next(
            self.paths_of(
                tokens, _take_rows(self.group_of, tokens).astype(np.intp), [slice(None)]
            )
        )

    def paths_of(
        self, tokens: np.ndarray, groups: np.ndarray, chunks: Iterable[slice]
    ) -> Iterator[tuple]:
        """Yield the ``paths`` for each chunk of tokens, given their precomputed group ids."""
        group_starts = _take_rows(self.groups, groups)
        leaves = _take_rows(self.rank, tokens) + _take_rows(
            self.groups[1:] - 2 * self.groups[:-1], groups
        )
        signs = np.zeros(leaves.max() + 1, np.float32)
        signs[2::2], signs[3::2] = -1, 1
        levels = np.arange(len(signs).bit_length())[:, None]
        for chunk in chunks:
            nodes = leaves[chunk] >> levels[: int(leaves[chunk].max()).bit_length()]
            yield group_starts[chunk] + nodes[1:], _take_rows(signs, nodes[:-1])


@dataclass(frozen=True, eq=False)
class WindowNetwork:
    """Embeddings of ``radius`` tokens on each side, a tanh layer and a hierarchical softmax (Morin and Bengio, 2005).

    A token's probability is P(class) * P(group | class) * P(path | group), with up to ``side`` classes, up to ``side``
    groups per class and a binary tree per group. The distribution is exactly normalised. Frequent tokens get their
    own group, and the cost of a rare token is logarithmic in the vocabulary size.

    Each context row ends with ``prefix`` extra ids: the preceding bytes of a token being predicted byte by byte.
    The weights are one flat vector, so replicas are easy to average.
    """

    side: int = 16
    radius: int = 2
    embedding: int = 8
    hidden: int = 32
    prefix: int = 0
    tree: TokenTree | None = None

    def for_counts(self, counts: np.ndarray) -> "WindowNetwork":
        """Return a copy of the network with a token tree built from ``counts``."""
        return replace(self, tree=TokenTree.of_counts(counts, self.side))

    @property
    def tokens(self) -> int:
        """The vocabulary size, which is also the padding id for positions outside a document."""
        return len(self.tree.rank)

    def initial_weights(self, counts: np.ndarray, seed: int) -> np.ndarray:
        """Return weights that predict the unigram distribution of ``counts``, regardless of context."""
        rng = np.random.default_rng(seed)
        weights = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        embeddings, hidden_weights, _, outputs, projection, node_weights = self._layers(
            weights
        )
        embeddings[:] = 0.3 * rng.standard_normal(embeddings.shape, np.float32)
        hidden_weights[:] = rng.normal(
            0, hidden_weights.shape[1] ** -0.5, hidden_weights.shape
        )
        projection[:] = rng.normal(0, self.hidden**-0.5, projection.shape)
        by_group = np.bincount(self.tree.group_of, counts)
        by_class = np.add.reduceat(by_group, self.tree.classes[:-1])
        outputs[:, -1] = np.log(
            np.r_[
                by_group / by_class[offsets_to_segment_ids(self.tree.classes)],
                by_class / counts.sum(),
            ]
        )
        branch_counts = np.full(2 * self.tokens, 1e-30)
        for tokens in np.split(
            np.arange(self.tokens), range(PATHS_PER_CHUNK, self.tokens, PATHS_PER_CHUNK)
        ):
            nodes, signs = (array.T for array in self.tree.paths(tokens))
            np.add.at(
                branch_counts,
                (2 * nodes + (signs > 0)).ravel(),
                (counts[tokens, None] * (signs != 0)).ravel(),
            )
        node_weights[:, -1] = np.log(branch_counts[1::2] / branch_counts[::2])
        return weights

    def log_probabilities(
        self,
        weights: np.ndarray,
        contexts: np.ndarray,
        targets: np.ndarray,
        gradient: np.ndarray | None = None,
        spelled: pa.Array = pa.array([], pa.binary()),
    ) -> np.ndarray:
        """Return each target's log probability given its context, adding the gradient of their sum to ``gradient``.

        Context id ``tokens + 1 + k`` refers to ``spelled[k]``, embedded as a position-weighted sum of byte embeddings.
        """
        layers = self._layers(weights)
        if (
            gradient is None
            and len(targets) * IDS_PER_TOKEN
            >= self.tokens + len(spelled) * self.embedding
        ):
            embeddings = np.vstack(
                [layers.embeddings, *_iter_word_embeddings(spelled, layers.embeddings)]
            )
            full_layers = layers._replace(
                embeddings=embeddings, outputs=self._all_outputs(layers)
            )
            return self._through(
                full_layers, None, self._runs(contexts, targets), len(targets)
            )
        log_probs, used_rows, grads = self._evaluate(
            layers, contexts, targets, spelled, gradient is not None
        )
        if grads:
            for total, rows, grad in zip(
                self._layers(gradient), used_rows, grads, strict=True
            ):
                total[rows] += grad
            log_probs, *_ = self._evaluate(
                layers, contexts, targets, spelled, learning=False
            )
        return log_probs

    def learn(
        self, weights: np.ndarray, rate: float, batches: Iterable[tuple]
    ) -> np.ndarray:
        """Return the weights after sparse AdaGrad updates over ``(contexts, targets, spelled)`` batches."""
        weights, squared_grads = weights.copy(), np.ones_like(weights)
        layers = self._layers(weights)
        accumulators = self._layers(squared_grads)
        for batch in batches:
            _, used_rows, grads = self._evaluate(layers, *batch, learning=True)
            for params, accumulator, rows, grad in zip(
                layers, accumulators, used_rows, grads, strict=True
            ):
                _put_rows(
                    accumulator,
                    rows,
                    total := _take_rows(accumulator, rows) + np.square(grad),
                )
                grad *= np.divide(rate, np.sqrt(total, out=total), out=total)
                _put_rows(
                    params, rows, np.add(_take_rows(params, rows), grad, out=grad)
                )
        return weights

    def _evaluate(
        self, layers: _Layers, contexts, targets, spelled, learning: bool
    ) -> tuple:
        """Compute log probabilities or, when ``learning``, the rows used in each layer and their gradients.

        The used rows are first gathered into compact tables, with an extra row for each distinct byte-fallback token.
        """
        batches = list(self._runs(contexts, targets))
        byte_embeddings = layers.embeddings[:NUM_BYTE_VALUES]
        context_ids, context_index = _compact_ids(
            [batch.neighbours for batch in batches],
            self.tokens + 1 + len(spelled),
            len(byte_embeddings),
        )
        # Nearly all nodes of the frequent classes are visited, so they keep their original indices.
        bounds = self.tree.groups[self.tree.classes]
        num_frequent = bounds[bounds <= len(targets) // IDS_PER_TOKEN].max()
        is_rare = [
            batch.passed.size and batch.passed[0, 0] >= num_frequent
            for batch in batches
        ]
        node_ids, node_index = _compact_ids(
            [batch.passed for batch in compress(batches, is_rare)],
            self.tokens,
            num_frequent,
        )
        vocab_ids, oov_ids = np.split(
            context_ids, [np.searchsorted(context_ids, self.tokens + 1)]
        )
        vocab_embeddings = _take_rows(layers.embeddings, vocab_ids)
        words = spelled.take(oov_ids - self.tokens - 1)
        compact = layers._replace(
            outputs=self._all_outputs(layers), forks=_take_rows(layers.forks, node_ids)
        )
        remapped = (
            _ClassBatch(
                _take_rows(context_index, batch.neighbours),
                _take_rows(node_index, batch.passed) if needs_remap else batch.passed,
                *batch[2:],
            )
            for batch, needs_remap in zip(batches, is_rare)
        )
        if not learning:
            compact = compact._replace(
                embeddings=np.vstack(
                    [vocab_embeddings, *_iter_word_embeddings(words, byte_embeddings)]
                )
            )
            return self._through(compact, None, remapped, len(targets)), None, None
        byte_ids, byte_weights = _spellings(words)
        compact = compact._replace(
            embeddings=np.vstack(
                [vocab_embeddings, byte_weights @ byte_embeddings[byte_ids]]
            )
        )
        grads = _Layers(
            _planes(compact.embeddings),
            *map(np.zeros_like, compact[1:-1]),
            _planes(compact.forks),
        )
        self._through(compact, grads, remapped, len(targets))
        embedding_grads = _copy_from_planes(grads.embeddings, compact.embeddings)
        node_grads = _copy_from_planes(grads.forks, compact.forks)
        embedding_grads[byte_ids] += (
            embedding_grads[len(vocab_ids) :].T @ byte_weights
        ).T
        output_grads, projection_grads = np.split(grads.outputs, [len(layers.outputs)])
        used_rows = _Layers(
            vocab_ids, *(np.arange(len(layer)) for layer in layers[1:-1]), node_ids
        )
        return (
            None,
            used_rows,
            _Layers(
                embedding_grads[: len(vocab_ids)],
                *grads[1:3],
                output_grads,
                projection_grads[:-1, :-1].copy(),
                node_grads,
            ),
        )

    def _all_outputs(self, layers: _Layers) -> np.ndarray:
        """Stack the output weights, the projection and a constant 1 for the node biases so they share one matmul."""
        projection = np.zeros(
            (self.embedding + 1, self.hidden + 1), layers.outputs.dtype
        )
        projection[:-1, :-1], projection[-1, -1] = layers.narrowing, 1
        return np.vstack([layers.outputs, projection])

    def _runs(self, contexts: np.ndarray, targets: np.ndarray) -> Iterator[_ClassBatch]:
        groups = _take_rows(self.tree.group_of, targets)
        order = np.argsort(groups, kind="stable")
        groups = _take_rows(groups, order).astype(np.intp)
        class_ids, chunks = zip(*self._by_class(groups))
        for class_id, chunk, paths in zip(
            class_ids,
            chunks,
            self.tree.paths_of(_take_rows(targets, order), groups, chunks),
        ):
            class_groups, all_rows, softmax_rows = self._rivals[class_id]
            softmaxes = [(len(self._rivals), class_id)]
            if len(class_groups) > 1:
                first = int(groups[chunk.start])
                last = int(groups[chunk.stop - 1])
                softmaxes.append(
                    (
                        len(class_groups),
                        (first if first == last else groups[chunk])
                        - class_groups.start,
                    )
                )
            rows = all_rows if len(paths[0]) else softmax_rows
            yield _ClassBatch(
                _take_rows(contexts, order[chunk]).astype(np.intp),
                *paths,
                rows,
                softmaxes,
                order[chunk],
            )

    def _through(
        self,
        layers: _Layers,
        grads: _Layers | None,
        batches: Iterable[_ClassBatch],
        num_tokens: int,
    ) -> np.ndarray:
        """Compute log probabilities for all batches or, if ``grads`` is given, accumulate their gradients instead."""
        transposed = layers._replace(
            mixing=np.asfortranarray(layers.mixing), forks=layers.forks.T.copy()
        )
        may_overflow = (
            np.abs(layers.outputs[: -self.embedding - 1]).sum(axis=1).max()
            > MAX_SAFE_LOGIT
        )
        log_probs = np.empty(num_tokens)
        # Exiting the context manager restores the buffer size.
        with np.errstate():
            np.setbufsize(BUFFER_ELEMENTS)
            for batch in batches:
                if grads:
                    self._add_slopes(
                        transposed, layers.mixing, grads, batch, may_overflow
                    )
                else:
                    log_probs[batch.places] = self._score(
                        transposed, batch, may_overflow
                    )
        return log_probs

    def _by_class(self, groups: np.ndarray) -> Iterator[tuple[int, slice]]:
        """Split tokens sorted by group into single-class chunks, yielding ``(class_id, slice)`` pairs."""
        for class_id, (first, stop) in enumerate(
            pairwise(groups.searchsorted(self.tree.classes).tolist())
        ):
            for start in range(first, stop, TOKENS_PER_CHUNK):
                yield class_id, slice(start, min(start + TOKENS_PER_CHUNK, stop))

    @cached_property
    def _rivals(self) -> list[tuple[range, np.ndarray, np.ndarray]]:
        """Each class's group ids and required output rows, with and without the projection rows."""
        class_offsets = self.tree.classes.tolist()
        class_rows = class_offsets[-1] + np.arange(len(class_offsets) - 1)
        projection_rows = class_rows[-1] + 1 + np.arange(self.embedding + 1)
        groups_by_class = [range(*bounds) for bounds in pairwise(class_offsets)]
        softmax_rows = [
            np.r_[class_rows, groups] if len(groups) > 1 else class_rows
            for groups in groups_by_class
        ]
        return [
            (groups, np.r_[rows, projection_rows], rows)
            for groups, rows in zip(groups_by_class, softmax_rows)
        ]

    def _forward(self, layers: _Layers, batch: _ClassBatch) -> tuple:
        """Run the forward pass and return the inputs, output weights, hidden activations, logits and matmul tiles."""
        inputs = _take_rows(layers.embeddings, batch.neighbours).reshape(
            len(batch.neighbours), -1
        )
        output_weights = _take_rows(layers.outputs, batch.rows)
        num_tokens = len(inputs)
        hidden, logits = (
            np.empty((num_rows, num_tokens), inputs.dtype)
            for num_rows in (self.hidden + 1, len(output_weights))
        )
        tiles = [
            slice(start, start + TOKENS_PER_MATMUL)
            for start in range(0, num_tokens, TOKENS_PER_MATMUL)
        ]
        hidden[-1], activations = 1, hidden[:-1]
        for tile in tiles:
            np.matmul(layers.mixing, inputs[tile].T, out=activations[:, tile])
        np.tanh(
            np.add(activations, layers.offsets[:, None], out=activations),
            out=activations,
        )
        for tile in tiles:
            np.matmul(output_weights, hidden[:, tile], out=logits[:, tile])
        return inputs, output_weights, hidden, logits, tiles

    def _score(
        self, layers: _Layers, batch: _ClassBatch, may_overflow: bool
    ) -> np.ndarray:
        """Return the log probability of each token in the batch."""
        log_probs = np.zeros(len(batch.places))
        remaining = self._forward(layers, batch)[3]
        for size, targets in batch.choices:
            log_probs += _log_softmax(
                _stabilize_logits(remaining[:size], may_overflow), targets
            )
            remaining = remaining[size:]
        if len(batch.passed):
            signs = batch.ways.astype(remaining.dtype, copy=False)
            branch_log_probs = _compute_branch_log_probs(
                layers.forks.take(batch.passed, axis=1, mode="clip"), remaining, signs
            )
            log_probs += np.einsum("lt,lt->t", branch_log_probs, np.abs(signs))
        return log_probs

    def _add_slopes(
        self,
        layers: _Layers,
        hidden_weights: np.ndarray,
        grads: _Layers,
        batch: _ClassBatch,
        may_overflow: bool,
    ) -> None:
        """Add the batch's log-probability gradients to ``grads``. ``hidden_weights`` is row-major ``layers.mixing``."""
        inputs, output_weights, hidden, logits, tiles = self._forward(layers, batch)
        remaining, activations = logits, hidden[:-1]
        for size, targets in batch.choices:
            _compute_softmax_gradients(
                _stabilize_logits(remaining[:size], may_overflow), targets
            )
            remaining = remaining[size:]
        if len(batch.passed):
            _accumulate_branch_gradients(
                layers.forks, grads.forks, remaining, batch.passed, batch.ways
            )
        grad = reduce(np.add, [logits[:, tile] @ hidden[:, tile].T for tile in tiles])
        grads.outputs[batch.rows] = np.add(
            grad, _take_rows(grads.outputs, batch.rows), out=grad
        )
        np.subtract(1, np.square(activations, out=activations), out=activations)
        for tile in tiles:
            hidden_grad = output_weights[:, :-1].T @ logits[:, tile]
            hidden_grad *= activations[:, tile]
            np.add(grads.offsets, hidden_grad @ hidden[-1, tile], out=grads.offsets)
            np.add(grads.mixing, hidden_grad @ inputs[tile], out=grads.mixing)
            # The inputs are no longer needed, so reuse their buffer for the input gradients.
            np.matmul(hidden_grad.T, hidden_weights, out=inputs[tile])
        for plane, grad in zip(
            grads.embeddings,
            _view_as_complex_pairs(inputs.reshape(-1, self.embedding)),
            strict=True,
        ):
            np.add.at(plane, batch.neighbours.ravel(), grad)

    def _shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.tokens + 1, self.embedding),
            (self.hidden, (2 * self.radius + self.prefix) * self.embedding),
            (self.hidden,),
            (len(self.tree.groups) + len(self.tree.classes) - 2, self.hidden + 1),
            (self.embedding, self.hidden),
            (self.tokens, self.embedding + 1),
        ]

    def _layers(self, weights: np.ndarray) -> _Layers:
        parts = np.split(
            weights,
            sizes_to_offsets([math.prod(shape) for shape in self._shapes()])[1:-1],
        )
        return _Layers(*map(np.reshape, parts, self._shapes()))


def _stabilize_logits(logits: np.ndarray, may_overflow: bool) -> np.ndarray:
    """Return the logits, subtracting each column's maximum in place if they may overflow."""
    return (
        np.subtract(logits, logits.max(axis=0), out=logits) if may_overflow else logits
    )


def _get_flat_target_indices(
    targets: np.ndarray | int, num_columns: int
) -> np.ndarray | slice:
    """Return the index of each column's target row in the flattened matrix."""
    if isinstance(targets, int):
        return slice(targets * num_columns, (targets + 1) * num_columns)
    return targets * num_columns + np.arange(num_columns)


def _log_softmax(logits: np.ndarray, targets: np.ndarray | int) -> np.ndarray:
    """Return each column's log-softmax at its target row. Overwrites ``logits``."""
    target_logits = logits.reshape(-1)[
        _get_flat_target_indices(targets, logits.shape[1])
    ].copy()
    return target_logits - np.log(np.add.reduce(np.exp(logits, out=logits)))


def _compute_softmax_gradients(logits: np.ndarray, targets: np.ndarray | int) -> None:
    """Overwrite ``logits`` with the gradient of ``_log_softmax``."""
    logits *= -1 / np.add.reduce(np.exp(logits, out=logits))
    logits.reshape(-1)[_get_flat_target_indices(targets, logits.shape[1])] += 1


def _compute_branch_log_probs(
    node_weights: np.ndarray, projected: np.ndarray, signs: np.ndarray
) -> np.ndarray:
    """Return the (levels, tokens) log probabilities of the branches taken, given the projected hidden state."""
    logits = signs * np.einsum("klt,kt->lt", node_weights, projected)
    return np.minimum(logits, np.zeros_like(logits)) - np.log(
        1 + np.exp(-np.abs(logits))
    )


def _accumulate_branch_gradients(
    table: np.ndarray,
    grads: list,
    projected: np.ndarray,
    nodes: np.ndarray,
    directions: np.ndarray,
) -> None:
    """Add the gradients of ``nodes`` (``table`` columns) to ``grads`` and overwrite ``projected`` with its gradient."""
    node_weights = table.take(nodes, axis=1, mode="clip")
    signs = directions.astype(projected.dtype, copy=False)
    errors = signs * (
        1 - np.exp(_compute_branch_log_probs(node_weights, projected, signs))
    )
    errors_by_dtype = {
        dtype: errors.astype(dtype, copy=False)
        for dtype in {plane.dtype for plane in grads}
    }
    for plane, inputs in zip(
        grads, _view_as_complex_pairs(projected.T.copy()), strict=True
    ):
        np.add.at(
            plane, nodes.ravel(), (errors_by_dtype[plane.dtype] * inputs.copy()).ravel()
        )
    np.einsum("lt,klt->kt", errors, node_weights, out=projected)


def _take_rows(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return ``table[rows]`` for indices known to be valid. Bounds checking would double the runtime."""
    return table.take(rows, axis=0, mode="clip")


def _compact_ids(
    id_arrays: Iterable[np.ndarray], limit: int, num_reserved: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct ids and a lookup table from id to compact index.

    All ids must be below ``limit``. The first ``num_reserved`` ids are always included.
    """
    seen = np.zeros(limit, bool)
    id_to_index = np.empty(limit, np.intp)
    seen[:num_reserved] = True
    for ids in id_arrays:
        seen[ids.ravel()] = True
    distinct = np.flatnonzero(seen)
    id_to_index[distinct] = np.arange(len(distinct))
    return distinct, id_to_index


def _view_as_complex_pairs(table: np.ndarray) -> list[np.ndarray]:
    """View each pair of adjacent columns as one complex column. An unpaired last column stays real."""
    num_paired = table.shape[1] // 2 * 2
    pairs = table[:, :num_paired].view(
        np.complex64 if table.itemsize == 4 else np.complex128
    )
    return [pairs[:, i] for i in range(num_paired // 2)] + [
        table[:, i] for i in range(num_paired, table.shape[1])
    ]


def _planes(table: np.ndarray) -> list[np.ndarray]:
    """Allocate a contiguous zeroed buffer per column pair, since ``np.add.at`` is only fast on 1-D arrays."""
    return [
        np.zeros(len(column), column.dtype) for column in _view_as_complex_pairs(table)
    ]


def _copy_from_planes(planes: list[np.ndarray], table: np.ndarray) -> np.ndarray:
    """Copy the column-pair buffers into ``table`` and return it."""
    for column, plane in zip(_view_as_complex_pairs(table), planes, strict=True):
        column[:] = plane
    return table


def _put_rows(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign ``table[rows] = values``, copying each row as a single element."""
    row_dtype = f"V{table[:1].nbytes}"
    table.view(row_dtype).put(rows, values.view(row_dtype))


def _iter_word_embeddings(
    words: pa.Array, embeddings: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield word embeddings composed from byte embeddings, in chunks of bounded size."""
    for start in range(0, len(words), TOKENS_PER_CHUNK):
        byte_ids, byte_weights = _spellings(words[start : start + TOKENS_PER_CHUNK])
        yield byte_weights @ embeddings[byte_ids]


def _spellings(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct bytes and a (words, bytes) matrix of summed position weights.

    Position weights increase along each word and have unit L2 norm.
    """
    data, offsets = flatten_binary_array(words)
    data = data.astype(np.intp)
    sizes = np.diff(offsets)
    position_weights = np.sqrt(
        concat_ranges(1, sizes) * (2 / (sizes * (sizes + 1))).repeat(sizes),
        dtype=np.float32,
    )
    byte_ids, byte_index = _compact_ids([data], NUM_BYTE_VALUES)
    byte_weights = np.zeros((len(words), len(byte_ids)), np.float32)
    np.add.at(
        byte_weights.reshape(-1),
        offsets_to_segment_ids(offsets) * len(byte_ids) + _take_rows(byte_index, data),
        position_weights,
    )
    return byte_ids, byte_weights

"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) using a window network trained on a corpus.

Tokens are lower-case runs of letters and digits, or of punctuation. Every sufficiently frequent token gets its own id,
so the vocabulary grows with the corpus. Rare tokens use byte fallback: the network predicts each of their bytes from
the tokens on both sides and the immediately preceding bytes. As context, a rare token is represented by all its bytes.

Training runs for one epoch over all tokens, with documents hash-partitioned into rounds. In each round, replicas start
from the same weights and train on their own files of token ids. They emit sparse weight updates, which executors
average block by block. A failed replica is simply retried.
"""

import math
import pickle
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod, xxhash64

from cohortflow.llm.batches import (
    Batches,
    WorkerSingleton,
    to_binary_array,
    flatten_binary_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    slice_by_bytes,
    aggregate_count_tables,
)
from cohortflow.llm.documents import add_text_metrics, doc_id
from cohortflow.llm.window_network import NUM_BYTE_VALUES, WindowNetwork
from cohortflow.llm.words import Words, build_byte_classes, split_runs, count_words
from cohortflow.runtime import checkpoint_to_parquet

# Terminates the bytes of a rare token. A space is safe because tokens never contain one.
END = ord(" ")
PREFIX_BYTES = 2
PRIOR_COUNT = 0.01
# Avoid a power of two, which would make all rows of a layer compete for the same cache lines.
BATCH_TOKENS = 16_000
SCORED_TOKENS = 600_000
SHUFFLE_BYTES = 2 << 20
WEIGHTS_PER_BLOCK = 1 << 17

_TOKEN_BYTE_CLASSES = build_byte_classes(rb"[a-z0-9\x80-\xff]", rb"\S")
_WEIGHT_UPDATE_SCHEMA = "block long, tokens long, changed binary, steps binary"


@dataclass(frozen=True)
class MaskedModel:
    """A network, its weights and its vocabulary of frequent tokens, whose ids start after the byte ids."""

    vocabulary: pa.Array
    network: WindowNetwork
    weights: np.ndarray


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    *,
    min_count: int = 20,
    max_vocabulary: int = 4_000_000,
    rounds: int = 4,
    replica_tokens: int = 2_000_000,
    learning_rate: float = 0.15,
    seed: int = 0,
) -> MaskedModel:
    """Train on every token of every row. In each of the ``rounds``, a replica processes ``replica_tokens`` or more.

    Tokens that occur at least ``min_count`` times get an id. The model is broadcast (68 bytes per id by default), so
    the vocabulary size is checked first: ``min_count`` is doubled until it fits within ``max_vocabulary``, and the
    remaining tokens use byte fallback. Null and empty texts are ignored, and duplicate rows count each time. If there
    are no tokens, the model is uniform.
    """
    word_counts = checkpoint_to_parquet(count_words(docs, _tokenize), "token-counts")
    sc = docs.sparkSession.sparkContext
    is_frequent = col("count") >= min_count
    while word_counts.where(is_frequent).count() > max_vocabulary:
        is_frequent = col("count") >= (min_count := max(2 * min_count, 1))
    frequent = (
        word_counts.where(is_frequent)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    byte_counts = PRIOR_COUNT + aggregate_count_tables(
        word_counts.where(~is_frequent), _count_bytes, (NUM_BYTE_VALUES,)
    )
    vocabulary = sc.broadcast(frequent["word"].combine_chunks())
    counts = np.r_[byte_counts, frequent["count"]]
    network = replace(network, prefix=PREFIX_BYTES).for_counts(counts)
    weights = network.initial_weights(counts, seed)

    def encode(texts: pa.Array) -> dict:
        ids, offsets, n_tokens = _encode(texts, vocabulary.value)
        return {"ids": to_binary_array(ids, offsets), "n_tokens": n_tokens}

    encoded = add_text_metrics(
        docs.select(doc_id(), "text"), encode, "ids binary, n_tokens long"
    )
    shuffle_key = xxhash64(lit(seed), "doc_id", "ids")
    training_df = encoded.where("n_tokens > 0").withColumn(
        "round", pmod(shuffle_key, lit(rounds))
    )
    training_df = training_df.sortWithinPartitions("round", shuffle_key).select(
        "ids", "n_tokens", "round"
    )
    training_df = checkpoint_to_parquet(
        training_df,
        "token-ids",
        {"parquet.compression.codec.zstd.level": 1},
        partition_by=["round"],
    )
    for round_index, round_tokens in sorted(
        training_df.groupBy("round").agg(F.sum("n_tokens")).collect()
    ):
        round_df = training_df.where(col("round") == round_index).coalesce(
            math.ceil(round_tokens / replica_tokens)
        )
        broadcast_model = _shared(docs.sparkSession, network, weights)
        train = partial(
            _train_replica,
            broadcast_model,
            learning_rate / math.sqrt(1 + round_index),
            seed,
        )
        updates = round_df.mapInArrow(train, _WEIGHT_UPDATE_SCHEMA).repartition("block")
        for block, mean in updates.mapInArrow(
            partial(_average_weight_updates, round_tokens), "block long, mean binary"
        ).collect():
            block_weights = weights[block * WEIGHTS_PER_BLOCK :][:WEIGHTS_PER_BLOCK]
            block_weights += np.frombuffer(mean, np.float32, len(block_weights))
        broadcast_model.release()
    return MaskedModel(vocabulary.value, network, weights)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity``, computed over each row's full text.

    ``pseudo_log_likelihood`` sums the natural log probability of each token given its left and right context.
    ``pseudo_perplexity`` is ``exp(-pseudo_log_likelihood / n_tokens)``. A null text or one with no tokens gets 0, 0 and
    null. Duplicate rows get identical results, existing columns are preserved unless they have one of these names, and
    an empty input returns no rows.
    """
    broadcast_model = _shared(
        docs.sparkSession, model.vocabulary, model.network, model.weights
    )

    def score(texts: pa.Array) -> dict:
        vocabulary, network, weights = broadcast_model.get()
        ids, offsets, n_tokens = _encode(texts, vocabulary)
        scores = np.zeros(len(ids))
        for positions, context_ids, rare_tokens in _iter_context_windows(
            network, ids, offsets
        ):
            scores[positions] = network.log_probabilities(
                weights, context_ids, ids[positions], spelled=rare_tokens
            )
        return {
            "n_tokens": n_tokens,
            "pseudo_log_likelihood": np.bincount(
                offsets_to_segment_ids(offsets), scores, len(texts)
            ),
        }

    scored = add_text_metrics(
        docs, score, "n_tokens long, pseudo_log_likelihood double"
    )
    return scored.withColumn(
        "pseudo_perplexity", expr("exp(-try_divide(pseudo_log_likelihood, n_tokens))")
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_runs(pc.utf8_lower(texts), _TOKEN_BYTE_CLASSES)


def _encode(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return flattened ids with per-text offsets and token counts. A rare token is encoded as its bytes and ``END``."""
    words, offsets = _tokenize(texts)
    ranks = _look_up_ranks(words, vocabulary)
    is_rare = ranks < 0
    sizes = np.ones(len(ranks), np.int64)
    data, starts = flatten_binary_array(words.filter(is_rare))
    sizes[is_rare] += np.diff(starts)
    ids = np.repeat(ranks + NUM_BYTE_VALUES, sizes).astype(np.int32, copy=False)
    ids[ids < NUM_BYTE_VALUES] = np.insert(data, starts[1:], END)
    return ids, sizes_to_offsets(sizes)[offsets], np.diff(offsets)


def _look_up_ranks(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in the vocabulary, or -1 if it is missing.

    The hash table is built on the distinct input words, which are far fewer than the vocabulary entries.
    """
    encoded = words.dictionary_encode()
    matches = pc.index_in(vocabulary, encoded.dictionary)
    ranks = np.full(len(encoded.dictionary), -1, np.int32)
    ranks[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return ranks.take(encoded.indices.to_numpy(), mode="clip")


def _count_bytes(rare: pa.RecordBatch, table: np.ndarray) -> None:
    counts, (data, starts) = rare["count"].to_numpy(), flatten_binary_array(
        rare["word"]
    )
    table += np.bincount(data, counts[offsets_to_segment_ids(starts)], NUM_BYTE_VALUES)
    table[END] += counts.sum()


def _iter_context_windows(
    network: WindowNetwork,
    ids: np.ndarray,
    offsets: np.ndarray,
    order: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray | slice, np.ndarray, pa.Array]]:
    """Yield batches of positions in ``order``, their context ids within the document, and the referenced rare tokens.

    If ``order`` is None, positions are sequential, in batches that are too large for training but cheaper to score.
    """
    is_byte = ids < NUM_BYTE_VALUES
    bounds = np.r_[0, np.flatnonzero(~is_byte | (ids == END)) + 1]
    tokens = ids.take(bounds[:-1])
    sizes = np.diff(bounds)
    rare_indices = np.flatnonzero(tokens < NUM_BYTE_VALUES)
    byte_positions = np.flatnonzero(is_byte)
    rare_tokens = to_binary_array(
        ids.take(byte_positions).astype(np.uint8), sizes_to_offsets(sizes[rare_indices])
    )
    tokens[rare_indices] = network.tokens + 1 + np.arange(len(rare_indices))

    padded_indices = np.arange(len(tokens)) + network.radius * offsets_to_segment_ids(
        np.searchsorted(bounds, offsets)
    )
    padded = np.full(
        len(tokens) + network.radius * len(offsets), network.tokens, np.int32
    )
    padded[network.radius :][padded_indices] = tokens
    window_starts = padded_indices.repeat(sizes)
    offsets_in_token = concat_ranges(0, sizes[rare_indices])
    context_ids = np.full(
        (len(ids), 2 * network.radius + network.prefix), network.tokens, np.int32
    )
    for slot in range(2 * network.radius):
        context_ids[:, slot] = padded[slot + (slot >= network.radius) :].take(
            window_starts, mode="clip"
        )
    for lag in range(1, network.prefix + 1):
        prefixed_positions = byte_positions[offsets_in_token >= lag]
        context_ids[:, -lag][prefixed_positions] = ids.take(prefixed_positions - lag)
    if order is None:
        for positions in (
            slice(start, start + SCORED_TOKENS)
            for start in range(0, len(ids), SCORED_TOKENS)
        ):
            yield positions, context_ids[positions], rare_tokens
    else:
        for positions in (
            order[start : start + BATCH_TOKENS]
            for start in range(0, len(order), BATCH_TOKENS)
        ):
            yield positions, context_ids.take(
                positions, axis=0, mode="clip"
            ), rare_tokens


def _train_replica(
    start: WorkerSingleton, rate: float, seed: int, batches: Batches
) -> Batches:
    """Run AdaGrad over a partition's tokens, shuffled a few megabytes at a time, and yield weight deltas per block."""
    (network, weights), rng, n_tokens = start.get(), np.random.default_rng(seed), 0

    def iter_minibatches():
        nonlocal n_tokens
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["ids"], SHUFFLE_BYTES)
        ):
            ids, offsets = flatten_binary_array(chunk["ids"], np.int32)
            for positions, context_ids, rare_tokens in _iter_context_windows(
                network, ids, offsets, rng.permutation(len(ids))
            ):
                yield context_ids, ids[positions], rare_tokens
            n_tokens += pc.sum(chunk["n_tokens"]).as_py()

    deltas = (network.learn(weights, rate, iter_minibatches()) - weights).astype(
        np.float16
    )
    for block, block_deltas in enumerate(
        np.split(deltas, range(WEIGHTS_PER_BLOCK, len(deltas), WEIGHTS_PER_BLOCK))
    ):
        if (changed := block_deltas != 0).any():
            row = (
                block,
                n_tokens,
                np.packbits(changed).tobytes(),
                block_deltas[changed].tobytes(),
            )
            yield pa.record_batch(
                [[value] for value in row], ["block", "tokens", "changed", "steps"]
            )


def _average_weight_updates(all_tokens: int, batches: Batches) -> Batches:
    """Average the weight deltas per block, weighting each replica by its fraction of the round's tokens."""
    means = defaultdict(lambda: np.zeros(WEIGHTS_PER_BLOCK))
    for row in (row for batch in batches for row in batch.to_pylist()):
        changed = np.flatnonzero(np.unpackbits(np.frombuffer(row["changed"], np.uint8)))
        means[row["block"]][changed] += np.frombuffer(
            row["steps"], np.float16
        ) * np.float64(row["tokens"] / all_tokens)
    for block, mean in means.items():
        yield pa.record_batch(
            {"block": [block], "mean": [mean.astype(np.float32).tobytes()]}
        )


def _shared(spark: SparkSession, *values) -> WorkerSingleton:
    """Broadcast values to all workers. Their classes are pickled too, so executors need not have them installed."""
    return WorkerSingleton(spark, pickle.loads, cloudpickle.dumps(values))

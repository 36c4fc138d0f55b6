"""On-disk token id storage with one zstandard frame per document, so fetching any document takes one small read.

Short documents compress poorly alone, so all frames share a dictionary trained on serialized id arrays. Store layout:

- ``shards/*.zst``: concatenated frames, in ascending ``doc_id`` order across the sorted file names,
- ``dictionary``: the shared compression dictionary,
- ``manifest.json``: the dictionary's SHA-256, the token id dtype, the end token id and the tokenizer's SHA-256,
- ``index``: Parquet rows of ``doc_id``, ``start``, ``n_tokens``, ``shard``, ``byte_offset`` and ``byte_length``.

Each task attempt writes uniquely named shards, and only the attempt that Spark commits is recorded in the index.
Orphaned shards from a lost executor are therefore never read. Executors access the folder through ``pyarrow.fs``.
"""

import hashlib
import json
import re
import uuid
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    expr,
    floor,
    lit,
    percentile_approx,
    substring,
)

from cohortflow.llm.batches import (
    Batches,
    WorkerSingleton,
    to_binary_array,
    sizes_to_offsets,
    slice_by_bytes,
    slice_by_size,
)
from cohortflow.llm.documents import (
    add_text_metrics,
    bounded_sample,
    doc_id,
    valid_utf8_text,
)
from cohortflow.llm.encoding import TOKEN_ID_DTYPE, get_max_token_id, broadcast_encoder
from cohortflow.operators.running import with_running_aggregates
from cohortflow.runtime import broadcast_if_small, checkpoint_to_parquet
from cohortflow.sources.folders import qualify_path, write_folder

SAMPLE_BYTES_PER_DOCUMENT = 8 << 10
SHARDS_PER_CHUNK = 1024

_FRAME_SCHEMA = "doc_id long, number int, shard string, byte_offset long, byte_length long, start long, n_tokens long"


def write_token_store(
    docs: DataFrame,
    parent: str,
    tokenizer_path: Path | str,
    end_id: int,
    *,
    shards: int | None = None,
    level: int = 3,
    dictionary_bytes: int = 112 << 10,
    dictionary_documents: int = 4096,
) -> str:
    """Tokenize each full text, append ``end_id``, write a store to a new folder under ``parent`` and return its path.

    Only dictionary training uses a sample: up to 8 KB from each of at most ``dictionary_documents`` documents. The
    dictionary affects file size but not token ids, and is empty if there is too little training data. ``shards``
    defaults to the session's shuffle partition count.

    Every row gets a frame, including duplicates. A null or empty text encodes to just ``end_id``. Rows with the same
    ``doc_id`` are ordered by text, and null ids sort last. Empty input produces a store with an empty index.
    """
    spark = docs.sparkSession
    texts_df = docs.select(doc_id(), valid_utf8_text())
    encoder = broadcast_encoder(spark, tokenizer_path, end_id)
    id_type = (
        "<u2"
        if max(get_max_token_id(tokenizer_path), end_id) < 1 << 16
        else TOKEN_ID_DTYPE
    )
    sample_df = bounded_sample(texts_df, dictionary_documents, "doc_id")
    dictionary = _train_dictionary(sample_df, encoder, id_type, dictionary_bytes, level)
    manifest = {
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
        "id_type": id_type,
        "end_id": end_id,
        "tokenizer_sha256": hashlib.sha256(
            Path(tokenizer_path).read_bytes()
        ).hexdigest(),
    }
    partitioned_df = _repartition_by_id_range(
        texts_df, shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    )

    def write_store(folder: str) -> None:
        fs, root = _resolve_filesystem(folder)
        fs.create_dir(f"{root}/shards")
        for name, content in (
            ("dictionary", dictionary),
            ("manifest.json", json.dumps(manifest).encode()),
        ):
            with fs.open_output_stream(f"{root}/{name}") as file:
                file.write(content)
        write_shard = partial(_write_shard, folder, encoder, id_type, dictionary, level)
        frames_df = partitioned_df.sortWithinPartitions(
            asc_nulls_last("doc_id"), "text"
        ).mapInArrow(write_shard, _FRAME_SCHEMA)
        _with_global_starts(checkpoint_to_parquet(frames_df, "frames")).write.parquet(
            f"{folder}/index"
        )

    return write_folder(spark, qualify_path(spark, parent), "tokens", write_store)


def read_token_store(
    spark: SparkSession, folder: str, predicate: Column | str = "true"
) -> DataFrame:
    """Return the index rows matching ``predicate``, each with its ``ids`` as little-endian unsigned 32-bit integers.

    Only matching frames are read. A dictionary checksum mismatch or a corrupt frame raises an error.
    """
    folder = qualify_path(spark, folder)
    manifest = json.loads(_read_file(f"{folder}/manifest.json"))
    dictionary = _read_file(f"{folder}/dictionary")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {folder} is not the one that its documents were compressed with."
        )
    index_df = spark.read.parquet(f"{folder}/index").where(predicate)
    read_frames = partial(_read_frames, folder, manifest["id_type"], dictionary)
    frames_df = index_df.mapInArrow(
        read_frames, f"{index_df.schema.toDDL()}, ids binary"
    )
    return frames_df.withColumn("dictionary_sha256", lit(manifest["dictionary_sha256"]))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))


def _read_file(uri: str) -> bytes:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_file(path) as file:
        return file.read()


def _repartition_by_id_range(df: DataFrame, shards: int) -> DataFrame:
    """Range-partition with bounds computed from ``doc_id`` alone. ``repartitionByRange`` sampling would rescan all text."""
    quantiles = np.linspace(0, 1, shards + 1)[1:].tolist()
    bounds = (
        df.agg(percentile_approx("doc_id", quantiles, 100 * shards)).first()[0] or []
    )
    inner_bounds_sql = f"array({', '.join(map(str, bounds[:-1]))})"
    # Binary search for the partition id, which is the number of bounds below doc_id.
    partition_id_sql = f"""aggregate(sequence({shards.bit_length()}, 0), 0,
        (passed, bit) -> passed + IF(get({inner_bounds_sql}, passed + shiftleft(1, bit) - 1) < doc_id, shiftleft(1, bit), 0))"""
    return df.repartitionById(
        shards, expr(f"IF(doc_id IS NULL, {shards - 1}, {partition_id_sql})")
    )


def _train_dictionary(
    sample_df: DataFrame, encoder: WorkerSingleton, id_type: str, size: int, level: int
) -> bytes:
    def serialize(texts: pa.Array) -> dict:
        ids, offsets = encoder.get()(texts)
        return {"ids": to_binary_array(ids.astype(id_type), offsets)}

    ids_df = add_text_metrics(sample_df, serialize, "ids binary").select(
        substring("ids", 1, SAMPLE_BYTES_PER_DOCUMENT)
    )
    try:
        return zstandard.train_dictionary(
            size, sorted(ids_df.toArrow()[0].to_pylist()), level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _write_shard(
    folder: str,
    encoder: WorkerSingleton,
    id_type: str,
    dictionary: bytes,
    level: int,
    batches: Batches,
) -> Batches:
    sub_batches = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    )
    if (first := next(sub_batches, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    shard_name = f"{partition_id:07d}-{uuid.uuid4().hex}.zst"
    compressor = zstandard.ZstdCompressor(
        level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    fs, root = _resolve_filesystem(folder)
    with fs.open_output_stream(f"{root}/shards/{shard_name}", compression=None) as file:
        tokens_written = 0
        for sub_batch in chain([first], sub_batches):
            ids, offsets = encoder.get()(sub_batch["text"])
            frames = [
                compressor.compress(doc_tokens.tobytes())
                for doc_tokens in np.split(ids.astype(id_type), offsets[1:-1])
            ]
            byte_offsets = file.tell() + sizes_to_offsets(
                [len(frame) for frame in frames]
            )
            file.write(b"".join(frames))
            yield pa.record_batch(
                {
                    "doc_id": sub_batch["doc_id"],
                    "number": np.full(len(sub_batch), partition_id, np.int32),
                    "shard": [shard_name] * len(sub_batch),
                    "byte_offset": byte_offsets[:-1],
                    "byte_length": np.diff(byte_offsets),
                    "start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
            )
            tokens_written += len(ids)


def _with_global_starts(frames_df: DataFrame) -> DataFrame:
    """Convert ``start`` from a shard-relative token offset to a global offset within the store."""
    shards_df = frames_df.groupBy("number").agg(F.sum("n_tokens").alias("size"))
    shards_df = shards_df.withColumn("chunk", floor(col("number") / SHARDS_PER_CHUNK))
    offsets_df = with_running_aggregates(
        shards_df, [], "chunk", ["number"], {"earlier": ("sum", col("size"))}
    ).select("number", "earlier")
    index_df = frames_df.join(broadcast_if_small(offsets_df), "number").withColumn(
        "start", col("start") + col("earlier")
    )
    return index_df.select(
        "doc_id", "start", "n_tokens", "shard", "byte_offset", "byte_length"
    )


def _read_frames(
    folder: str, id_type: str, dictionary: bytes, batches: Batches
) -> Batches:
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    fs, root = _resolve_filesystem(folder)
    for batch in batches:
        for row_slice in slice_by_size(
            batch["n_tokens"].to_numpy() * np.dtype(TOKEN_ID_DTYPE).itemsize
        ):
            id_arrays = []
            for shard_name, entries in groupby(
                batch[row_slice].to_pylist(), itemgetter("shard")
            ):
                with fs.open_input_file(f"{root}/shards/{shard_name}") as file:
                    frames = _read_ranges(
                        file,
                        [
                            (entry["byte_offset"], entry["byte_length"])
                            for entry in entries
                        ],
                    )
                id_arrays += [
                    np.frombuffer(decompressor.decompress(frame), id_type)
                    for frame in frames
                ]
            ids = to_binary_array(
                np.concatenate(id_arrays).astype(TOKEN_ID_DTYPE),
                sizes_to_offsets([len(array) for array in id_arrays]),
            )
            yield batch[row_slice].append_column("ids", ids)


def _read_ranges(file: pa.NativeFile, ranges: list[tuple[int, int]]) -> list[bytes]:
    """Read each (offset, length) byte range, coalescing adjacent ranges into one request."""
    offsets, lengths = np.array(ranges).T
    split_indices = np.flatnonzero(offsets[1:] != offsets[:-1] + lengths[:-1]) + 1
    contents = []
    for starts, sizes in zip(
        np.split(offsets, split_indices), np.split(lengths, split_indices), strict=True
    ):
        buffer = file.read_at(int(sizes.sum()), int(starts[0]))
        contents += [
            buffer[start : start + size]
            for start, size in zip(starts - starts[0], sizes, strict=True)
        ]
    return contents

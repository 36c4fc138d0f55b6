"""Build a manifest of a Parquet directory tree from a single listing and the file footers.

Spark reads a column that is missing from a file as null, so a misnamed sensor column would look like a wearer with no
movement. Executors therefore read every footer first, and rows are only read from files that pass validation.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    coalesce,
    concat,
    lit,
    map_keys,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortflow.runtime import checkpoint
from cohortflow.sources.folders import locate, qualify_path
from cohortflow.sources.task_files import FileSystemResolver

PARQUET_MAGIC = b"PAR1"
PATHS_PER_BATCH = 2048

_FOOTER_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "rows": pa.int64(),
        "types": pa.map_(pa.string(), pa.string()),
        "damage": pa.string(),
    }
)


def build_series_manifest(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Return one row per data file in a wearer's partition folder at any depth under ``folders``.

    The columns are ``path``, ``rows``, ``types`` (the Spark read type of each numeric column) and ``damage`` (the
    error message if the footer is unreadable). Hidden files, files outside an ``id=`` folder and files that lack
    the Parquet extension or magic bytes are skipped.
    """
    sc = spark.sparkContext
    root_paths = [(qualify_path(spark, folder),) for folder in folders]
    for fs, hadoop_path in (locate(spark, folder) for folder in folders):
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(f"Path does not exist: {hadoop_path}")
    # Use an RDD: with a local list, Spark would assume all data read from these folders is small enough to broadcast.
    id_folders_df = spark.createDataFrame(
        sc.parallelize(root_paths, 1), "path string"
    ).mapInArrow(_find_id_folders, "path string")
    repartitioned_df = id_folders_df.repartition(sc.defaultParallelism)
    return checkpoint(
        repartitioned_df.mapInArrow(_read_footers, from_arrow_schema(_FOOTER_SCHEMA))
    )


def is_direct_partition_of(spark: SparkSession, tree: str) -> Column:
    """Check whether a file's ``id=`` folder is directly under ``tree`` rather than in a nested copy."""
    return regexp_replace("path", "/[^/]*/[^/]*$", "") == qualify_path(spark, tree)


def file_validation_error(names: Sequence[str]) -> Column:
    """Return an error message if a listed file is corrupt or lacks a numeric column in ``names``, otherwise null."""
    missing_columns = array_except(lit(list(names)), map_keys("types"))
    missing_message = concat(
        lit("needs a numeric column of each of these names: "),
        array_join(missing_columns, ", "),
    )
    reason = coalesce(
        concat(lit("is damaged: "), "damage"),
        when(size(missing_columns) > 0, missing_message),
    )
    return concat("path", lit(" "), reason)


def _is_id_folder(path: str) -> bool:
    return path.rpartition("/")[2].startswith("id=")


def _find_id_folders(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the outermost ``id=`` folders without listing their contents."""
    resolver = FileSystemResolver()

    def walk(folder):
        if _is_id_folder(folder):
            return [folder]
        return (
            id_folder
            for path, is_folder in resolver.children(folder)
            if is_folder
            for id_folder in walk(path)
        )

    root_paths = (root for batch in batches for root in batch["path"].to_pylist())
    for paths in batched(chain.from_iterable(map(walk, root_paths)), PATHS_PER_BATCH):
        yield pa.record_batch({"path": paths})


def _read_footers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolver = FileSystemResolver()
    read_footer = _FooterReader()

    def iter_footers(folder):
        for path, is_folder in resolver.children(folder):
            if is_folder:
                yield from iter_footers(path)
            elif path.endswith(".parquet") and _is_id_folder(folder):
                fs, fs_path = resolver.locate(path)
                with fs.open_input_file(fs_path) as file:
                    if file.read(len(PARQUET_MAGIC)) == PARQUET_MAGIC:
                        yield {"path": path} | read_footer(file)

    folders = (folder for batch in batches for folder in batch["path"].to_pylist())
    for footers in batched(
        chain.from_iterable(map(iter_footers, folders)), PATHS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(footers), _FOOTER_SCHEMA)


class _FooterReader:
    """Reads Parquet footers, reusing the cached type mapping while consecutive files share a schema."""

    def __init__(self):
        self._schema, self._types = pa.schema([]), []

    def __call__(self, file: pa.NativeFile) -> dict:
        try:
            parquet_file = pq.ParquetFile(file)
        except pa.ArrowInvalid as error:
            return {"damage": str(error)}
        if not (schema := parquet_file.schema_arrow).equals(self._schema):
            types = {field.name: _readable_as(field.type) for field in schema}
            self._schema, self._types = schema, [
                (name, spark_type) for name, spark_type in types.items() if spark_type
            ]
        return {"rows": parquet_file.metadata.num_rows, "types": self._types}


def _readable_as(stored: pa.DataType) -> str | None:
    if pa.types.is_dictionary(stored):
        return _readable_as(stored.value_type)
    if pa.types.is_integer(stored):
        bits = stored.bit_width + pa.types.is_unsigned_integer(stored)
        return "int" if bits <= 32 else "bigint" if bits <= 64 else "decimal(20,0)"
    if pa.types.is_decimal(stored):
        return f"decimal({stored.precision},{stored.scale})"
    return {pa.float32(): "float", pa.float64(): "double", pa.null(): "int"}.get(stored)

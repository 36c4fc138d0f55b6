"""The document schema and helpers shared by all corpus operators.

A document table has an integer ``doc_id`` and a ``text`` column. Null text is treated as empty, and invalid UTF-8 as
U+FFFD. Unique ids are recommended but not required: rows with the same id and text count as one document, and null
ids sort last. Other columns are read only when named by an argument. Output columns overwrite those of the same name.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    isnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.llm.batches import slice_by_bytes


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, with columns ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the evaluation items to exclude from the corpus, with columns ``item_id`` and ``text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def valid_utf8_text() -> Column:
    """Return ``text`` as valid UTF-8, with nulls replaced by empty strings."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def text_hash() -> Column:
    """Hash the text to distinguish documents that share an id."""
    return xxhash64(valid_utf8_text()).alias("text_hash")


def document_key(hash_col: Column | None = None) -> Column:
    """Build a non-null document key that sorts by id (nulls last), then by text hash."""
    hash_col = text_hash() if hash_col is None else hash_col
    # Match the stored type. Otherwise a join with stored keys would cast this side and shuffle it again.
    key = struct(isnull("doc_id"), doc_id(), hash_col)
    return key.cast("struct<unnumbered: boolean, doc_id: long, text_hash: long>").alias(
        "document"
    )


def add_text_metrics(
    docs: DataFrame, metrics_fn: Callable[..., dict], schema: str, *input_cols: str
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``metrics_fn(texts, *input_cols)`` on batches of a few megabytes."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @arrow_udf(spark_schema)
    def compute_metrics(*columns: pa.Array) -> pa.Array:
        batch_metrics = (
            metrics_fn(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0])
        )
        batches = [pa.record_batch(metrics, arrow_schema) for metrics in batch_metrics]
        pa.default_memory_pool().release_unused()
        return (
            pa.Table.from_batches(batches, arrow_schema)
            .to_struct_array()
            .combine_chunks()
        )

    # The generator blocks predicate pushdown, so downstream filters do not evaluate the UDF a second time.
    return docs.drop(*spark_schema.names).select(
        "*", inline(array(compute_metrics(valid_utf8_text(), *input_cols)))
    )


def bounded_sample(df: DataFrame, max_rows: int, *keys: str) -> DataFrame:
    """Sample up to ``max_rows`` rows by a hash of ``keys``. Return all rows if the input is within the limit."""
    row_count = df.count()
    if row_count <= max_rows:
        return df
    hash_bucket = pmod(xxhash64(*keys), lit(row_count))
    return df.where(hash_bucket < max_rows).orderBy(hash_bucket).limit(max_rows)

"""Transform raw documents into packed training sequences. Each stage consumes the previous stage's full output.

Every stage processes texts without truncation and returns no rows for empty input. All but the last preserve extra
columns, regardless of their names. Duplicate rows are treated identically until the second stage deduplicates them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cohortflow.llm import presets
from cohortflow.llm.decontamination import remove_contaminated
from cohortflow.llm.documents import read_benchmark, read_documents
from cohortflow.llm.language import filter_by_language, train_language_model
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.secret_scan import redact_documents
from cohortflow.llm.simhash import drop_near_duplicates
from cohortflow.llm.vocabularies import read_byte_pieces, resolve_tokenizer_path
from cohortflow.runtime import Scratch, checkpoint_to_parquet


def language_id(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = presets.TARGET_LANGUAGES,
) -> DataFrame:
    """Train a classifier on labelled documents and keep texts that are over 50% likely to be in ``languages``.

    A null ``lang`` is filled with the predicted language. Null texts and texts with no letters are dropped.
    """
    pieces = read_byte_pieces(resolve_tokenizer_path(presets.LANGUAGE_PIECES))
    return filter_by_language(
        docs, train_language_model(docs, pieces), languages=languages, fill_missing=True
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest ID per group. Blank texts form one group."""
    return drop_near_duplicates(
        docs, presets.SHINGLE_WORDS, presets.MAX_HAMMING_DISTANCE
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null and empty texts never match."""
    return remove_contaminated(
        docs, read_benchmark(spark, sf_dir), presets.BENCHMARK_WINDOW
    )


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and update ``n_chars``. All rows are retained, and rows without secrets are unchanged."""
    return redact_documents(docs, presets.build_secret_forest(spark))


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk's token IDs, checksum and sequence position.

    A null or empty text produces only the end-of-document token.
    """
    tokenizer_path = resolve_tokenizer_path(presets.PACKING_TOKENIZER)
    chunks = pack_documents(
        docs, tokenizer_path, presets.PACKING_END_ID, presets.SEQUENCE_LENGTH
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", language_id),
    ("simhash_near_dedup", simhash_near_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each stage's output to Parquet.

    After each checkpoint, the stage's intermediate tables and the previous checkpoint are released.
    """
    docs = read_documents(spark, sf_dir)
    stage_scratch = Scratch(spark)
    for name, stage in STAGES:
        with stage_scratch:
            stage_output = stage(spark, docs, sf_dir)
        with Scratch(spark) as output_scratch:
            docs = checkpoint_to_parquet(stage_output, name)
        stage_scratch.release()
        stage_scratch = output_scratch
    return docs

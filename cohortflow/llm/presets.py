"""Production settings shared by the corpus jobs and the corpus pipeline."""

from pyspark.sql import SparkSession

from cohortflow.llm.secret_scan import SecretForest, train_secret_forest
from cohortflow.llm.starter_findings import generate_starter_findings
from cohortflow.llm.vocabularies import read_whole_words, resolve_tokenizer_path

# Public tokenizer files.
STORE_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"
ENGLISH_PIECES = "byte_bpe_50k.tiktoken"
SCORED_PIECES = "piece_bpe_32k.model"

STORE_END_ID = 1
PACKING_END_ID = 2
SEQUENCE_LENGTH = 1024
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
BENCHMARK_WINDOW = 10
# Languages the pipeline keeps; None keeps every language labelled in the input.
TARGET_LANGUAGES = None


def build_secret_forest(
    spark: SparkSession, findings_table: str | None = None
) -> SecretForest:
    """Train the secret-detection forest on a Parquet table of reviewed findings, defaulting to the starter set."""
    findings = (
        spark.read.parquet(findings_table)
        if findings_table
        else generate_starter_findings(spark)
    )
    return train_secret_forest(
        findings, read_whole_words(resolve_tokenizer_path(ENGLISH_PIECES))
    )

"""The corpus jobs. Each applies one operator to all of ``<data_dir>/documents.parquet``.

Tokenizer and vocabulary files are named by an absolute path, or by their name in the folder ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, expr, lit

from cohortflow.llm import presets
from cohortflow.llm.alignment import align_documents, count_links, broadcast_aligner
from cohortflow.llm.collocations import count_phrases, rank_collocations
from cohortflow.llm.decontamination import find_contamination
from cohortflow.llm.documents import read_benchmark, read_documents
from cohortflow.llm.language import identify_languages, train_language_model
from cohortflow.llm.packing import pack_documents
from cohortflow.llm.pseudo_likelihood import score_documents, train_masked_model
from cohortflow.llm.quality import evaluate_quality
from cohortflow.llm.repeats import remove_duplicate_spans
from cohortflow.llm.secret_scan import scan_secrets
from cohortflow.llm.simhash import find_near_duplicate_groups
from cohortflow.llm.similar_sets import similar_groups
from cohortflow.llm.token_counts import count_tokens
from cohortflow.llm.token_store import read_token_store, write_token_store
from cohortflow.llm.vocabularies import (
    read_byte_pieces,
    read_scored_pieces,
    resolve_tokenizer_path,
)
from cohortflow.runtime import resolve_output_dir


def store_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = presets.STORE_TOKENIZER,
    end_id: int = presets.STORE_END_ID,
) -> DataFrame:
    """Write documents as compressed token ids, read them back, and return each document's offset and checksum."""
    base_dir = resolve_output_dir(spark, output_dir, "token-store")
    store_dir = write_token_store(
        read_documents(spark, data_dir),
        base_dir,
        resolve_tokenizer_path(tokenizer),
        end_id,
    )
    return read_token_store(spark, store_dir).selectExpr(
        "doc_id",
        "start",
        "n_tokens",
        "crc32(ids) AS ids_crc32",
        "byte_length",
        "dictionary_sha256",
    )


def redact_secrets(
    spark: SparkSession, data_dir: str, findings_table: str | None = None
) -> DataFrame:
    """Detect and redact credentials in every document.

    ``findings_table`` is a Parquet table of reviewed findings to train on. If omitted, the starter set is used.
    """
    scanned = scan_secrets(
        read_documents(spark, data_dir),
        presets.build_secret_forest(spark, findings_table),
    )
    return scanned.selectExpr(
        "doc_id",
        "size(findings) AS n_candidates",
        "size(filter(findings, finding -> finding.is_secret)) AS n_secrets",
        "findings",
        "text",
    )


def predict_languages(
    spark: SparkSession, data_dir: str, vocabulary: str = presets.LANGUAGE_PIECES
) -> DataFrame:
    """Train a language identifier on two thirds of the corpus and predict the language of every document."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    docs = read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    model = train_language_model(
        docs.where("NOT held_out"), read_byte_pieces(resolve_tokenizer_path(vocabulary))
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def score_pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a window-based masked language model on the corpus and score each document's pseudo-likelihood."""
    docs = read_documents(spark, data_dir)
    scored = score_documents(docs, train_masked_model(docs))
    return scored.select(
        "doc_id", "n_tokens", "pseudo_log_likelihood", "pseudo_perplexity"
    )


def flag_quality_outliers(
    spark: SparkSession, data_dir: str, confidence: float = 0.999
) -> DataFrame:
    """Flag documents that are short, repetitive, or outliers for their language and source."""
    evaluated = evaluate_quality(read_documents(spark, data_dir), confidence=confidence)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def find_benchmark_overlap(
    spark: SparkSession, data_dir: str, window: int = presets.BENCHMARK_WINDOW
) -> DataFrame:
    """Report each document's matching benchmark items and longest verbatim match."""
    matches = find_contamination(
        read_documents(spark, data_dir), read_benchmark(spark, data_dir), window
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
        "match_words",
        "match_start",
        "match_item_id",
        "match_item_start",
    )


def group_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    shingle_words: int = presets.SHINGLE_WORDS,
    max_distance: int = presets.MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, max_distance
    )
    return groups.selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def pack_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = presets.PACKING_TOKENIZER,
    end_id: int = presets.PACKING_END_ID,
    capacity: int = presets.SEQUENCE_LENGTH,
) -> DataFrame:
    """Pack all documents into training sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_documents(spark, data_dir),
        resolve_tokenizer_path(tokenizer),
        end_id,
        capacity,
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def remove_duplicate_passages(
    spark: SparkSession,
    data_dir: str,
    unit: str = "clause",
    min_words: int = 20,
    min_unit_words: int = 4,
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence, and report the removed spans.

    Duplicate lines are removed regardless of length. Within lines, clauses are compared, and duplicates shorter than
    ``min_words`` words are kept as common phrases. Clauses shorter than ``min_unit_words`` words count as duplicates
    only when they also repeat in the same order.
    """
    return remove_duplicate_spans(
        read_documents(spark, data_dir), unit, min_words, min_unit_words
    ).selectExpr(
        "doc_id",
        "size(removed) AS n_removed",
        "aggregate(removed, 0L, (total, stretch) -> total + stretch.words) AS removed_words",
        "removed",
        "text",
    )


def count_unigram_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str = presets.SCORED_PIECES
) -> DataFrame:
    """Count each document's tokens using a unigram tokenizer with pieces and scores from a SentencePiece file."""
    pieces = read_scored_pieces(resolve_tokenizer_path(vocabulary))
    return count_tokens(read_documents(spark, data_dir), pieces).select(
        "doc_id", "n_tokens"
    )


def group_similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, threshold: float = 0.8
) -> DataFrame:
    """Group documents by the similarity of their word shingle sets and flag the first document in each group."""
    return similar_groups(read_documents(spark, data_dir), shingle_words, threshold)


def mine_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 100,
    max_words: int = 5,
    top: int = 2000,
) -> DataFrame:
    """Rank each language's frequent phrases by observed frequency relative to that expected from their parts."""
    return rank_collocations(
        count_phrases(read_documents(spark, data_dir), min_count, max_words), top
    )


def align_tokenizers(
    spark: SparkSession,
    data_dir: str,
    byte_level: str = presets.PACKING_TOKENIZER,
    sentence_piece: str = presets.SCORED_PIECES,
) -> DataFrame:
    """Align two tokenizations of each document and report link coverage by the corpus's common token id pairs."""
    docs = read_documents(spark, data_dir)
    aligner = broadcast_aligner(
        spark,
        resolve_tokenizer_path(byte_level),
        resolve_tokenizer_path(sentence_piece),
    )
    aligned = align_documents(docs, aligner, count_links(docs, aligner))
    return aligned.withColumn(
        "groups_sha256", expr("IF(groups = '', '', sha2(groups, 256))")
    ).drop("groups")

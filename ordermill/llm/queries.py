"""Queries that run each text operator with production settings on a full table from a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import credentials, pii_candidates
from ordermill.llm.corpus import read_table
from ordermill.llm.decontamination import flag_contamination
from ordermill.llm.near_duplicates import cluster_near_duplicates
from ordermill.llm.piece_model import read_tokenizer_file
from ordermill.llm.pieces import encode_pieces
from ordermill.llm.pii import find_pii, fit_pii_model
from ordermill.llm.pii_examples import generate_synthetic_examples
from ordermill.llm.quality_model import fit_quality_model, score_quality
from ordermill.llm.repetition import REPETITION_COLUMNS, measure_repetition
from ordermill.llm.spans import span_report_columns
from ordermill.llm.token_counts import TokenCounter, count_tokens
from ordermill.session import new_scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
QUALITY_THRESHOLD = 0.7
FOLDS, HELD_OUT_FOLD = 4, 2


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that share a word 13-gram with each document, allowing up to two substitutions."""
    return flag_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of base matches, and all spans including linked weak matches."""
    scanned = credentials.scan_secrets(read_table(spark, data_dir, "documents"))
    return scanned.select(
        "doc_id", *span_report_columns("secret_spans", credentials.BASE_KINDS)
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition metrics, and whether it passes the quality rules."""
    return measure_repetition(read_table(spark, data_dir, "documents")).select(
        "doc_id", *REPETITION_COLUMNS
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` fold (one of four)."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag those that exceed the context window. The cache starts empty."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs,
        TokenCounter.from_file(PIECE_MODEL),
        new_scratch_path(spark, "token-counts"),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids, with checks for parity between both libraries and round-trip decoding."""
    encoded = encode_pieces(
        read_table(spark, data_dir, "documents"), read_tokenizer_file(PIECE_MODEL)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "parity", "round_trip")


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "class_id", "is_duplicate"
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest of base matches, and all spans including model detections."""
    docs = read_table(spark, data_dir, "documents")
    findings = find_pii(docs, fit_pii_model(generate_synthetic_examples(docs)))
    return findings.select(
        "doc_id", *span_report_columns("pii_spans", pii_candidates.BASE_KINDS)
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD

"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All but the last
preserve the input columns, including any extra ones. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.corpus import read_table
from ordermill.llm.credentials import redact_secrets
from ordermill.llm.decontamination import drop_contaminated
from ordermill.llm.near_duplicates import drop_near_duplicates
from ordermill.llm.piece_model import read_tokenizer_file
from ordermill.llm.pieces import encode_pieces
from ordermill.llm.queries import PIECE_MODEL
from ordermill.llm.repetition import drop_repetitive
from ordermill.session import build_session, new_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive documents. Duplicate rows are all kept or all dropped."""
    return drop_repetitive(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Rows with a null id are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars``. No rows are dropped and nulls are preserved."""
    text_length = F.coalesce(F.length("text"), F.lit(0))
    masked = redact_secrets(docs.withColumn("n_chars", F.col("n_chars") - text_length))
    return masked.withColumn("n_chars", F.col("n_chars") + text_length)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with verified ``token_ids`` and a token count. Null or empty text yields no tokens."""
    return encode_pieces(docs, read_tokenizer_file(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_overlaps),
    ("secret_scan", mask_secrets),
    ("sentencepiece", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result as Parquet to the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

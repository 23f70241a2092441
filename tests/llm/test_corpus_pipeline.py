"""End-to-end tests for the five-stage corpus pipeline. The secret token in these tests is fake."""

from pyspark.sql import functions as F

import corpus_pipeline
from ordermill.llm.piece_model import read_tokenizer_file
from ordermill.llm.pieces import decode_pieces
from ordermill.llm.queries import PIECE_MODEL
from tests.builders import write_parquet
from tests.compare import rows
from tests.llm.texts import generate_text, replace_words, words

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def write_corpus_tables(data_dir, records, benchmark_texts):
    write_parquet(
        data_dir / "documents.parquet",
        DOCUMENT_SCHEMA,
        [dict(zip(DOCUMENT_SCHEMA, record)) for record in records],
    )
    write_parquet(
        data_dir / "benchmark.parquet",
        BENCHMARK_SCHEMA,
        [{"text": text} for text in benchmark_texts],
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    text_with_secret = f"{generate_text(30, 3)} token=madeup123"
    records = [
        *[(1, None), (2, ""), (3, "spam " * 50)],
        *[
            (4, generate_text(100)),
            (4, generate_text(100)),
            (5, generate_text(100)),
            (6, replace_words(words(100), [50])),
        ],
        *[
            (7, f"{generate_text(30, 1)} {generate_text(15, 2)}"),
            (8, text_with_secret, "en", "web", len(text_with_secret)),
            (None, generate_text(50_000, 4)),
        ],
    ]
    write_corpus_tables(tmp_path, records, [generate_text(15, 2)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumns(
        {"kept": F.lit(0), "class_id": F.lit(0)}
    )
    input_dtypes, doc_ids_by_stage = docs.dtypes, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        doc_ids_by_stage.append([doc_id for (doc_id,) in rows(docs, "doc_id")])

    assert doc_ids_by_stage == [
        [None, 4, 4, 5, 6, 7, 8],
        [None, 4, 7, 8],
        *[[None, 4, 8]] * 3,
    ]
    masked_text = text_with_secret.replace("madeup123", "[SECRET]")
    decoded = decode_pieces(docs.filter("doc_id = 8"), read_tokenizer_file(PIECE_MODEL))
    assert rows(decoded, "decoded", "n_chars", "parity", "kept") == [
        (masked_text, len(masked_text), True, 0)
    ]
    assert rows(docs.filter("doc_id = 4"), "lang", "n_chars") == [(None, None)]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_corpus_tables(tmp_path, [], [])
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.isEmpty() and "token_ids" in result.columns

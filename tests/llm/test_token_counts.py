import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm import joins
from ordermill.llm.queries import PIECE_MODEL, token_counts
from ordermill.llm.token_counts import TokenCounter, count_tokens
from tests.compare import to_sorted_tuples, rows
from tests.llm.texts import (
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_records,
)


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.from_file(PIECE_MODEL)


def test_token_counts_match_sentencepiece_on_corpus(spark, data_dir, counter):
    encode = SentencePieceProcessor(model_proto=counter.content).encode
    texts = [
        (row["doc_id"], row["text"] or "")
        for row in read_parquet_records(data_dir, "documents")
    ]
    counts = [(doc_id, len(text.encode()), len(encode(text))) for doc_id, text in texts]
    assert rows(token_counts(spark, data_dir)) == sorted(
        (*row, row[2] > 4096) for row in counts
    )


def test_only_distinct_misses_are_added_to_the_cache(
    spark, tmp_path, counter, monkeypatch
):
    def run_with_cache(*texts):
        counts_df = count_tokens(
            make_numbered_documents(spark, texts), counter, str(tmp_path)
        )
        return [
            cached for _, cached in rows(counts_df, "doc_id", "cached")
        ], spark.read.parquet(str(tmp_path)).count()

    assert run_with_cache("a b", "a▁b", None, "", "c", "d", "e") == ([False] * 7, 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert run_with_cache("a b", "c", "new", "twice", "twice") == (
        [True, True, False, False, False],
        7,
    )
    monkeypatch.setattr(TokenCounter, "kernel", None)
    assert run_with_cache("new", "") == ([True, True], 7)


def test_edge_case_counts_are_cached_separately_per_tokenizer(spark, tmp_path, counter):
    records = [
        (1, "é▁<s> <|endoftext|>"),
        (1, "é▁<s> <|endoftext|>"),
        (1, "x"),
        (None, generate_text(100_000)),
        (2, None),
    ]
    docs = documents(spark, *records).withColumns(
        dict.fromkeys(["digest", "n_tokens", "content"], F.lit(0))
    )
    hf_counter = TokenCounter.from_file("word_bpe_49k.json")
    tokenizer = Tokenizer.from_buffer(hf_counter.content)
    encoders = {
        counter: SentencePieceProcessor(model_proto=counter.content).encode,
        hf_counter: lambda text: tokenizer.encode(text, add_special_tokens=False).ids,
    }
    for token_counter, encode in encoders.items():
        expected = [
            (doc_id, len((text or "").encode()), len(encode(text or "")), False)
            for doc_id, text in records
        ]
        assert rows(
            count_tokens(docs, token_counter, str(tmp_path))
        ) == to_sorted_tuples(expected)


def test_handles_duplicate_cache_entries_and_empty_input(spark, tmp_path, counter):
    assert count_tokens(documents(spark), counter, str(tmp_path)).isEmpty()
    count_tokens(make_numbered_documents(spark, ["a"]), counter, str(tmp_path))
    for path in list(tmp_path.rglob("*.parquet")):
        path.with_name(f"again-{path.name}").write_bytes(path.read_bytes())
    assert rows(
        count_tokens(make_numbered_documents(spark, ["a"]), counter, str(tmp_path))
    ) == [(0, 1, 1, True)]


def test_rejects_unsupported_tokenizer_file_type():
    with pytest.raises(ValueError, match="neither"):
        TokenCounter.from_file("ranks.txt")

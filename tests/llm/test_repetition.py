import re
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.llm.queries import repetition_verdicts
from ordermill.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    measure_repetition,
    compute_repeat_lengths,
)
from ordermill.llm.units import split_words
from tests.compare import rows
from tests.llm.texts import (
    index_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_records,
    words,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def find_repeated_ngram_positions(tokens, n):
    ngrams = [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def compute_reference_counts(text):
    tokens = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    n_repeat_words = len(find_repeated_ngram_positions(tokens, 8))
    word_chars = sum(map(len, tokens))
    return {
        "n_words": len(tokens),
        "word_chars": word_chars,
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens),
        "covered_fraction": sum(
            len(tokens[position])
            for position in find_repeated_ngram_positions(tokens, 4)
        )
        / max(word_chars, 1),
    }


@settings(deadline=None, database=None)
@given(st.lists(st.text("abc", max_size=30), min_size=1, max_size=4))
def test_repeat_lengths_match_brute_force_suffix_comparison(texts):
    def get_longest_repeat_length(text, start):
        other_starts = [other for other in range(len(text)) if other != start]
        prefixes = (text[start:end] for end in range(start + 1, len(text) + 1))
        return sum(
            any(text.startswith(prefix, other) for other in other_starts)
            for prefix in prefixes
        )

    lengths = compute_repeat_lengths(
        split_words(pa.array([" ".join(text) for text in texts]))
    )
    assert lengths.tolist() == [
        get_longest_repeat_length(text, start)
        for text in texts
        for start in range(len(text))
    ]


def test_metrics_match_reference_on_corpus(spark, data_dir):
    results = index_by_id(repetition_verdicts(spark, data_dir))
    for document in read_parquet_records(data_dir, "documents"):
        row = results.pop(document["doc_id"])
        assert compute_reference_counts(document["text"] or "").items() <= row.items()
        assert not (row["kept"] and row["base_failed"])
    assert not results


def test_metrics_match_reference_on_edge_cases_and_long_texts(spark):
    texts = [
        None,
        "",
        " \n\t\n \n",
        "a b\x1fc\x0b𝄞<é>\r\nx\nx\nx\r\n",
        "a " * 9,
        "la " * 150_000,
        generate_text(200_000),
    ]
    results = index_by_id(measure_repetition(make_numbered_documents(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert compute_reference_counts(text or "").items() <= results[doc_id].items()
    assert results[5]["longest_repeat_words"] == 149_999


def test_each_threshold_rejects_documents_that_pass_the_base_rule(spark):
    repeated_phrase_text = " ".join(
        f"buy cheap lamps here today {word}" for word in words(10)
    )
    repeated_passage_text = (
        f"{generate_text(40)} {generate_text(300, 1)} {generate_text(40)}"
    )
    metrics_df = measure_repetition(
        make_numbered_documents(
            spark, [repeated_phrase_text, repeated_passage_text, generate_text(20)]
        ),
        RepetitionRules(max_repeat_words=39),
    )
    assert rows(metrics_df, "doc_id", "base_failed", "kept") == [
        (0, False, False),
        (1, False, False),
        (2, False, True),
    ]
    assert rows(metrics_df.filter("doc_id = 1").select(F.inline("repeated_spans"))) == [
        (0, 40),
        (340, 380),
    ]


def test_filtering_preserves_duplicate_rows_null_ids_and_conflicting_columns(spark):
    clean_text = generate_text(30)
    docs = documents(
        spark,
        (1, clean_text),
        (1, clean_text),
        (None, clean_text),
        (2, None),
        (3, generate_text(19)),
    )
    conflicting_df = docs.withColumns({"Kept": F.lit("mine"), "result": F.lit(7)})
    assert rows(drop_repetitive(conflicting_df)) == [
        (None, clean_text, "mine", 7),
        *[(1, clean_text, "mine", 7)] * 2,
    ]
    assert rows(
        measure_repetition(conflicting_df).filter("doc_id = 2"), "kept", "result"
    ) == [(False, 7)]
    assert measure_repetition(documents(spark)).isEmpty()

"""Tests for PII detection and redaction. All addresses and numbers are fake or published test values."""

import re
from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.llm.pii import find_pii, fit_pii_model, redact_pii
from ordermill.llm.pii_candidates import BASE_KINDS
from ordermill.llm.pii_examples import generate_synthetic_examples
from ordermill.llm.queries import personal_data_findings
from ordermill.llm.spans import span_report_columns
from tests.compare import rows
from tests.llm.texts import (
    index_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_records,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def passes_luhn(value):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(extract_digits(value)[::-2])
        + sum(doubled[digit] for digit in extract_digits(value)[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_base_matches(row, text):
    expected = [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest(), text
    assert all(
        row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
        for kind in REFERENCE_PATTERNS
    )
    assert set(expected) <= set(row["spans"].split(","))


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(
        generate_synthetic_examples(
            make_numbered_documents(
                spark, [None, "", *[generate_text(50, seed) for seed in range(20)]] * 2
            )
        )
    )


def test_base_spans_match_regex_reference_on_corpus(spark, data_dir):
    results = index_by_id(personal_data_findings(spark, data_dir))
    for document in read_parquet_records(data_dir, "documents"):
        assert_base_matches(results.pop(document["doc_id"]), document["text"])
    assert not results


def test_base_spans_match_regex_reference_on_fuzzed_texts(spark, model):
    fragments = [
        "a",
        "b.c",
        "_",
        "@",
        ".",
        "+",
        "1",
        "0255",
        "256",
        "1.2.",
        "4242 ",
        "4242",
        "-",
        " ",
        "(",
        ")",
        "𝄞",
    ]
    rng = Random(4)
    texts = [None, "", *("".join(rng.choices(fragments, k=40)) for _ in range(1_500))]
    results = index_by_id(
        find_pii(make_numbered_documents(spark, texts), model).select(
            "doc_id", *span_report_columns("pii_spans", BASE_KINDS)
        )
    )
    for doc_id, text in enumerate(texts):
        assert_base_matches(results[doc_id], text)
    assert all(any(row[f"n_{kind}"] for row in results.values()) for kind in BASE_KINDS)


def test_precision_and_recall_are_high_on_held_out_examples(spark, model):
    examples = generate_synthetic_examples(
        make_numbered_documents(
            spark, [generate_text(50, seed) for seed in range(100, 110)]
        ),
        n_examples=2_000,
    )
    positives = true_positives = model_detections = false_positives = 0
    for row in find_pii(examples, model).collect():
        (label,) = row.labels
        overlapping_spans = [
            span
            for span in row.pii_spans
            if span.start < label.end and label.start < span.end
        ]
        positives += bool(label.kind)
        true_positives += bool(label.kind and overlapping_spans)
        model_detections += sum(not span.base for span in overlapping_spans)
        false_positives += sum(
            not span.base and not label.kind for span in overlapping_spans
        )
    assert (
        true_positives >= 0.95 * positives
        and false_positives <= 0.03 * model_detections
    )


def test_model_uses_context_to_detect_pii_missed_by_base_patterns(spark, model):
    expected = {
        "write to ana [at] example [dot] com today": "write to [EMAIL] today",
        "card 4242 4242 4242 4242 12/29 expires": "card [CARD] 12/29 expires",
        "please call 2025550143 today": "please call [PHONE] today",
        "ssn 219-19-9999 and DE89 3704 0044 0532 0130 00 here": "ssn [SSN] and [IBAN] here",
        "your order 2025550143 shipped": "your order 2025550143 shipped",
        "on 2018-03-14 we sold 4242424242424241 of them": "on 2018-03-14 we sold 4242424242424241 of them",
    }
    assert rows(redact_pii(make_numbered_documents(spark, expected), model)) == list(
        enumerate(expected.values())
    )


def test_redaction_preserves_other_columns_on_edge_cases_and_long_texts(spark, model):
    filler = f"{'a' * 1_000_000} {'7' * 100_000}.1.1.1 "
    docs = documents(
        spark,
        (1, "a@b.co"),
        (1, "a@b.co"),
        (None, filler + "10.0.0.1"),
        (2, None),
        (3, ""),
    )
    conflicting_df = docs.withColumns({"redacted": F.lit(1), "pii_spans": F.lit(2)})
    expected = [
        (None, filler + "[IP]"),
        (1, "[EMAIL]"),
        (1, "[EMAIL]"),
        (2, None),
        (3, ""),
    ]
    assert rows(redact_pii(conflicting_df, model)) == [(*row, 1, 2) for row in expected]


def test_model_fit_on_empty_corpus_uses_only_base_patterns(spark):
    untrained_model = fit_pii_model(generate_synthetic_examples(documents(spark)))
    assert rows(
        redact_pii(
            make_numbered_documents(spark, ["a@b.co call 2025550143"]), untrained_model
        )
    ) == [(0, "[EMAIL] call 2025550143")]
    assert find_pii(documents(spark), untrained_model).isEmpty()

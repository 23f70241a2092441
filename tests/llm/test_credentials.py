"""Tests for secret scanning. All keys, passwords and hosts in these tests are fake."""

import re
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F

from ordermill.llm.credentials import BASE_KINDS, redact_secrets, scan_secrets
from ordermill.llm.queries import secret_findings
from ordermill.llm.spans import span_report_columns
from tests.compare import rows
from tests.llm.texts import (
    index_by_id,
    documents,
    make_numbered_documents,
    read_parquet_records,
)

ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET = "mAdeUp0Secret1For2Tests3Only4Zq/XyWvKjHg"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}


def assert_base_matches(row, text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    expected = [
        f"{kind}:{start}:{end}"
        for kind, start, end in sorted(spans, key=lambda span: span[1])
    ]
    assert row["base_sha256"] == sha256(",".join(expected).encode()).hexdigest(), text
    assert all(
        row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
        for kind in REFERENCE_PATTERNS
    )
    assert set(expected) <= set(row["spans"].split(","))


def get_detected_spans(spark, *texts):
    results = rows(scan_secrets(make_numbered_documents(spark, texts)))
    return [
        [(span.kind, text[span.start : span.end], span.credential) for span in spans]
        for _, text, spans in results
    ]


def test_base_spans_match_regex_reference_on_corpus(spark, data_dir):
    results = index_by_id(secret_findings(spark, data_dir))
    for document in read_parquet_records(data_dir, "documents"):
        assert_base_matches(results.pop(document["doc_id"]), document["text"])
    assert not results


def test_base_spans_match_regex_reference_on_edge_cases_and_long_texts(spark):
    fragments = [
        "ToKen",
        "api_key",
        "ſecret",
        "=",
        " : ",
        '"',
        "AKIA",
        "ABCDEFGH",
        "0123456789ab",
        "𝄞",
        "\n\n",
        "user=",
    ]
    rng = Random(1)
    texts = ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        None,
        "",
        "a" * 2_000_000,
        "x " * 1_000_000 + ACCESS_KEY,
        "://" * 50_000,
        "user=u1 pwd=1234 " * 20_000,
    ]
    results = index_by_id(
        scan_secrets(make_numbered_documents(spark, texts)).select(
            "doc_id", *span_report_columns("secret_spans", BASE_KINDS)
        )
    )
    for doc_id, text in enumerate(texts):
        assert_base_matches(results[doc_id], text)


def test_weak_matches_require_a_nearby_complementary_match(spark):
    unpaired_texts = [
        FAKE_SECRET,
        "user=ana host=db.example.com",
        "pwd=h0rse!",
        f"https://example.com/{FAKE_SECRET}",
    ]
    assert get_detected_spans(spark, *unpaired_texts) == [[]] * 4
    paired_texts = [
        f"{ACCESS_KEY},{FAKE_SECRET}",
        "pg://ana:h0rse!@db.example.com:5432/x",
        "login: ana token=abcdef",
    ]
    assert get_detected_spans(spark, *paired_texts) == [
        [("access", ACCESS_KEY, 0), ("opaque", FAKE_SECRET, 0)],
        [
            ("url_user", "ana", 0),
            ("url_password", "h0rse!", 0),
            ("url_host", "db.example.com:5432", 0),
        ],
        [("user", "ana", 0), ("assign", "token=abcdef", 0)],
    ]


def test_spans_are_linked_only_within_max_distance_and_same_scope(spark):
    gaps = [" " * 200, " " * 201, "\n\n", "\n[other]\n", "\r\n---\r\n"]
    spans = get_detected_spans(
        spark,
        *[f"{FAKE_SECRET}{gap}{ACCESS_KEY}" for gap in gaps],
        "uid=a1 pwd=1111\n\nuid=b2 pwd=2222",
    )
    assert spans[0] == [("opaque", FAKE_SECRET, 0), ("access", ACCESS_KEY, 0)]
    assert spans[1:5] == [[("access", ACCESS_KEY, None)]] * 4
    assert [credential for *_, credential in spans[5]] == [0, 0, 1, 1]


def test_redaction_replaces_only_secret_values(spark):
    secret_text = f'é token = "{"ab" * 20}" user=ana host=db.example.com'
    docs = documents(
        spark,
        (1, secret_text),
        (1, secret_text),
        (None, "user=ana"),
        (2, None),
        (3, ""),
    )
    conflicting_df = docs.withColumns({"redacted": F.lit(1), "secret_spans": F.lit(2)})
    assert rows(redact_secrets(conflicting_df)) == [
        (None, "user=ana", 1, 2),
        *[(1, 'é token = "[SECRET]" user=[SECRET] host=db.example.com', 1, 2)] * 2,
        (2, None, 1, 2),
        (3, "", 1, 2),
    ]
    assert (
        rows(scan_secrets(redact_secrets(conflicting_df)), "secret_spans")
        == [([],)] * 5
    )
    assert scan_secrets(documents(spark)).isEmpty()

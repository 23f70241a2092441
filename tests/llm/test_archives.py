"""Tests for ARC-to-WARC conversion. All captures are synthetic, and some files are deliberately corrupt."""

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from ordermill.errors import SourceError
from ordermill.llm.archive_formats import created, read_arc
from ordermill.llm.archives import convert_arc, read_warc
from tests.compare import rows

HTTP_RESPONSE_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"


def make_archive_record(
    url,
    block,
    timestamp="19961104142103",
    content_type="text/html",
    address="192.0.2.1",
):
    return f"{url} {address} {timestamp} {content_type}", block


def arc(version, *captures, compress=bytes):
    file_header = make_archive_record(
        "filedesc://test.arc", f"{version} 0 test\nfield names\n".encode(), address="0"
    )
    v2_fields = "200 - - 0 test.arc " if version == 2 else ""
    records = [
        f"{header} {v2_fields}{len(block)}\n".encode() + block + b"\n"
        for header, block in (file_header, *captures)
    ]
    return b"".join(map(compress, records))


@pytest.fixture
def convert(spark, tmp_path):
    def run_conversion(contents, **options):
        source = tmp_path / "old files"
        target = str(tmp_path / "new files")
        source.mkdir(exist_ok=True)
        for name, content in contents.items():
            (source / name).write_bytes(content)
        return convert_arc(spark, str(source), target, **options), read_warc(
            spark, target
        )

    return run_conversion


def test_conversion_preserves_payloads_for_both_arc_versions(convert):
    header_like_payload = (
        b"\nhttp://a.test/ 192.0.2.1 19961104142103 text/html 3\nWARC/1.1\r\n\r\n\xff"
    )
    payloads = [b"", header_like_payload, "é𝄞".encode(), b"long " * 1_500_000]
    captures = [
        make_archive_record(f"http://a.test/{i}", HTTP_RESPONSE_HEADER + payload)
        for i, payload in enumerate(payloads)
    ]
    concatenated = arc(1, captures[0]) + arc(2, captures[1])
    report, records = convert(
        {
            "a.arc": concatenated,
            "b.arc.gz": arc(2, *captures[2:], compress=gzip.compress),
        }
    )
    assert rows(report, "n_records", "n_revisits", "error") == [
        (3, 0, None),
        (4, 0, None),
    ]
    assert rows(
        records.filter("record_type = 'response'"),
        "url",
        "payload",
        "payload_digest",
        "intact",
    ) == [
        (
            f"http://a.test/{i}",
            payload,
            "sha1:" + b32encode(sha1(payload).digest()).decode(),
            True,
        )
        for i, payload in enumerate(payloads)
    ]
    assert records.select("record_id").distinct().count() == 7


def test_derives_record_types_timestamps_and_ip_addresses(convert):
    captures = [
        make_archive_record(
            "dns:a.test",
            b"a.test. 60 IN A 192.0.2.1",
            "20010203",
            "text/dns",
            "0.0.0.0",
        ),
        make_archive_record(
            "ftp://a.test/read me", b"hello", "200102030405", "no-type"
        ),
        make_archive_record(
            "http://a.test/", b"<p>no headers", content_type="text/html; charset=utf-8"
        ),
    ]
    _, records = convert({"a.arc": arc(1, *captures)})
    assert rows(
        records,
        "position",
        "record_type",
        "url",
        "captured_at",
        "ip_address",
        "content_type",
    ) == [
        (0, "warcinfo", None, "1996-11-04T14:21:03Z", None, "text/plain"),
        (1, "response", "dns:a.test", "2001-02-03T00:00:00Z", None, "text/dns"),
        (
            2,
            "resource",
            "ftp://a.test/read%20me",
            "2001-02-03T04:05:00Z",
            "192.0.2.1",
            "application/octet-stream",
        ),
        (
            3,
            "resource",
            "http://a.test/",
            "1996-11-04T14:21:03Z",
            "192.0.2.1",
            "text/html; charset=utf-8",
        ),
    ]


@pytest.mark.parametrize(
    "by_url, original", [(False, "http://b.test/"), (True, "http://a.test/")]
)
def test_duplicates_across_files_become_revisits_of_first_capture(
    convert, by_url, original
):
    later_capture = make_archive_record(
        "http://a.test/", HTTP_RESPONSE_HEADER + b"same", "2001" + "01" * 5
    )
    small_capture = make_archive_record("http://c.test/", HTTP_RESPONSE_HEADER + b"x")
    contents = {
        "a.arc": arc(1, later_capture, later_capture, small_capture),
        "b.arc": arc(
            2,
            make_archive_record("http://b.test/", HTTP_RESPONSE_HEADER + b"same"),
            small_capture,
        ),
    }
    _, records = convert(
        contents, precedence=F.col("url") if by_url else None, min_revisit_bytes=2
    )
    (response,) = records.filter(F.col("payload") == b"same").collect()
    assert (response.url, response.position) == (original, 1)
    revisits = rows(
        records.filter("record_type = 'revisit'"),
        "refers_to",
        "payload_digest",
        "payload",
        "http_head",
    )
    assert (
        revisits
        == [
            (
                response.record_id,
                response.payload_digest,
                b"",
                HTTP_RESPONSE_HEADER.decode(),
            )
        ]
        * 2
    )


def test_corrupt_files_are_reported_and_excluded_from_deduplication(convert):
    page = make_archive_record("http://a.test/", HTTP_RESPONSE_HEADER + b"same")
    contents = {
        "cut.arc": arc(1, page, page)[:-5],
        "cut.arc.gz": arc(1, page, page, compress=gzip.compress)[:-9],
        "date.arc": arc(
            1, page, make_archive_record("http://a.test/", b"", "19961345")
        ),
        "junk.arc": b"hello\n",
        "sound.arc": arc(1, page),
        "version.arc": arc(3, page),
    }
    report, records = convert(contents)
    assert [
        path.rpartition("/")[2]
        for path, error in rows(report, "path", "error")
        if not error
    ] == ["sound.arc"]
    assert report.count() == 6 and rows(records, "record_type") == [
        ("response",),
        ("warcinfo",),
    ]
    with pytest.raises(SourceError, match="not empty"):
        convert({})


def test_empty_input_produces_no_files(convert):
    report, records = convert({"empty.arc": b""})
    assert report.isEmpty() and records.isEmpty()


def test_task_retry_is_deterministic_and_interrupted_write_leaves_no_visible_file(
    tmp_path,
):
    (tmp_path / "a.arc").write_bytes(
        arc(1, make_archive_record("http://a.test/", HTTP_RESPONSE_HEADER))
    )
    first_attempt, second_attempt = (
        [record.compressed() for record in read_arc(f"file:{tmp_path}/a.arc")]
        for _ in range(2)
    )
    assert first_attempt == second_attempt
    assert gzip.decompress(first_attempt[1]).endswith(
        b"\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n"
        % (len(HTTP_RESPONSE_HEADER), HTTP_RESPONSE_HEADER)
    )
    with pytest.raises(KeyboardInterrupt), created(f"file:{tmp_path}", "a.warc.gz"):
        raise KeyboardInterrupt
    assert not (tmp_path / "a.warc.gz").exists()


def test_reads_folded_and_mixed_case_warc_headers(spark, tmp_path):
    headers = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-TARGET-URI: a:b\r\ncontent-type: text/plain;\r\n x=1\r\n"
    (tmp_path / "a.warc").write_bytes(headers + b"content-length: 2\r\n\r\nhi\r\n\r\n")
    actual = rows(
        read_warc(spark, str(tmp_path)),
        "record_type",
        "url",
        "content_type",
        "payload",
        "intact",
    )
    assert actual == [("resource", "a:b", "text/plain; x=1", b"hi", None)]

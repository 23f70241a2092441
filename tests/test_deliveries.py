"""Test CSV delivery ingestion. The malformed files are synthetic and intentionally corrupted."""

import csv
import io
import random
import re
from collections import Counter
from datetime import datetime
from decimal import ROUND_DOWN, Decimal

import pyarrow.parquet as pq

from ordermill.jobs.delivery_load import DeliveryStore
from ordermill.jobs.queries import shop_csv_load
from ordermill.schemas import (
    INTEGER,
    ORDER_PAYMENTS,
    ORDER_REVIEWS,
    SELLERS,
    SHOP_TABLES,
    SOURCE_MONEY,
    TEXT,
    TIMESTAMP_NTZ,
)
from ordermill.sources import deliveries, queries
from ordermill.sources.landing import read_files
from ordermill.storage.tables import UnpartitionedTable
from tests.builders import make_csv_bytes, delivery, landing
from tests.compare import to_sorted_tuples, rows
from tests.stopping import stopped_at

BYTE_ORDER_MARK = b"\xef\xbb\xbf"
TYPE_PARSERS = {
    TEXT: (r"(?s).*", str),
    INTEGER: (r"[+-]?[0-9]{1,9}", int),
    SOURCE_MONEY: (
        r"[+-]?[0-9]{1,10}(\.[0-9]+)?",
        lambda text: Decimal(text).quantize(Decimal("0.01"), ROUND_DOWN),
    ),
    TIMESTAMP_NTZ: (
        r"[0-9-]{10}([ T][0-9:]{8}(\.[0-9]+)?)?",
        lambda text: datetime.fromisoformat(text[:19]),
    ),
}


def make_delivery_files_df(spark, *named_deliveries):
    return deliveries.filter_delivery_files(
        landing(spark, {k: v for files in named_deliveries for k, v in files.items()})
    )


def parse(text, data_type):
    pattern, convert = TYPE_PARSERS[data_type]
    try:
        return convert(text) if text and re.fullmatch(pattern, text) else None
    except ValueError:
        return None


def parse_reference_csv(content, table):
    """Parse a file with Python's csv module and return its header, typed rows and violation counts."""
    header, *records = list(
        csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    ) or [[]]
    typed_rows = []
    violation_counts = Counter()
    seen_keys = set()
    for record in records if header == list(table.columns) else []:
        if len(record) != len(header):
            violation_counts["field count"] += 1
            continue
        raw = dict(zip(header, record))
        values = {name: parse(text, table.columns[name]) for name, text in raw.items()}
        key = tuple(values[name] for name in table.key)
        violation_counts["bad value"] += any(
            raw[name] and values[name] is None for name in raw
        )
        violation_counts["null value"] += not all(raw[name] for name in table.required)
        violation_counts["duplicate key"] += (
            bool(key) and None not in key and key in seen_keys
        )
        seen_keys.add(key)
        typed_rows.append(tuple(values.values()))
    return header, typed_rows, +violation_counts


def test_csv_queries_match_python_reference_parser(spark, data_dir):
    files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    contents_by_path = {file["file_path"]: file["file_bytes"] for file in files}
    headers = []
    violations = []
    reviews = []
    load_results = []
    for name in {
        path.split("/")[1] for path in contents_by_path if path.startswith("shop/")
    }:
        row_counts, errors = {}, set()
        for table in SHOP_TABLES:
            content = contents_by_path.get(f"shop/{name}/{table.name}.csv")
            header, typed_rows, violation_counts = parse_reference_csv(
                content or b"", table
            )
            status = (
                "missing file"
                if content is None
                else "ok" if header == list(table.columns) else "wrong header"
            )
            headers.append(
                (name, table.name, status, None if content is None else len(header))
            )
            violations += [
                (name, table.name, *violation) for violation in violation_counts.items()
            ]
            reviews += [
                (name, *row)
                for row in typed_rows
                if table is ORDER_REVIEWS and not violation_counts
            ]
            errors.add(
                "header error"
                if status != "ok"
                else "data error" if violation_counts else ""
            )
            row_counts[table.name] = len(typed_rows)
        error = max(errors)
        load_results += [
            (name, dataset, error or "loaded", 0 if error else count)
            for dataset, count in row_counts.items()
        ]

    assert violations and reviews
    assert rows(queries.csv_header_check(spark, data_dir)) == to_sorted_tuples(headers)
    assert rows(queries.csv_constraint_violations(spark, data_dir)) == to_sorted_tuples(
        violations
    )
    assert rows(queries.csv_reviews_typed(spark, data_dir)) == to_sorted_tuples(reviews)
    assert rows(shop_csv_load(spark, data_dir)) == to_sorted_tuples(load_results)


def test_headers_must_match_in_spelling_case_and_order(spark):
    header = make_csv_bytes(SELLERS)
    variants = {
        "bare": (header.rstrip(), "ok", 4),
        "marked": (
            BYTE_ORDER_MARK + make_csv_bytes(SELLERS, quoting=csv.QUOTE_ALL),
            "ok",
            4,
        ),
        "absent": (None, "missing file", None),
        "empty": (b"", "wrong header", 0),
        "only marked": (BYTE_ORDER_MARK, "wrong header", 0),
        "upper": (header.upper(), "wrong header", 4),
        "wide": (header.rstrip() + b",\n", "wrong header", 5),
        "two lines": (b'"a\nb","c,d"\n', "wrong header", 2),
    }
    unexpected_files = {
        "shop/notes only/notes.txt": b"hello",
        "shop/too/deep/sellers.csv": header,
        "shop/sellers.csv": header,
    }
    files_df = make_delivery_files_df(
        spark,
        unexpected_files,
        *[delivery(name, sellers=variant[0]) for name, variant in variants.items()],
    )
    actual = rows(
        deliveries.check_headers(files_df).filter("dataset = 'sellers'").drop("dataset")
    )
    expected = [
        (name, status, column_count)
        for name, (_, status, column_count) in variants.items()
    ]
    assert actual == sorted([*expected, ("notes only", "missing file", None)])


def test_each_violation_type_is_counted_once_per_record(spark):
    bodies = {
        "width": b"a,1,card,1\n\na,x,card,1,5,extra\n",
        "values": b"a,one,card,two,5\nb,1,card,1,10000000000\nc,1,,,5.999\n",
        "required": b',1,card,1,""\n,1,card,1,x\n',
        "keys": b"a,1,card,1,5\na,01,card,1,5\na,+1,card,1,5\nA,1,card,1,5\n",
        "open quote": b'a,1,card,1,"5\n',
        "stray quote": b'a,1,"ca"rd,1,5\n',
        "encoding": b"a,1,caf\xe9,1,5\nb,1,card,1,5\n",
    }
    header = make_csv_bytes(ORDER_PAYMENTS)
    files_df = make_delivery_files_df(
        spark,
        *[
            delivery(name, order_payments=header + body)
            for name, body in bodies.items()
        ],
    )
    assert rows(
        deliveries.violations(deliveries.records(files_df)).drop("dataset")
    ) == [
        ("encoding", "bad value", 1),
        ("keys", "duplicate key", 2),
        ("open quote", "bad value", 1),
        ("required", "bad value", 1),
        ("required", "null value", 2),
        ("stray quote", "bad value", 1),
        ("values", "bad value", 2),
        ("width", "field count", 3),
    ]


def test_review_comments_round_trip_across_quoting_styles(spark):
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\\",
        "ó",
        "😠",
        "�",
        "﻿",
        " ",
        "text",
    ]
    comments = [
        "".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(200)
    ] + ['say "no",\n' * 20_000]
    records = [("r", "o", "", "", comment, "", "") for comment in comments]
    csv_by_style = {
        "minimal": make_csv_bytes(ORDER_REVIEWS, records),
        "quoted": BYTE_ORDER_MARK
        + make_csv_bytes(
            ORDER_REVIEWS, records, quoting=csv.QUOTE_ALL, lineterminator="\n"
        )[:-1],
    }
    parsed_df = deliveries.records(
        make_delivery_files_df(
            spark,
            *[
                delivery(name, order_reviews=content)
                for name, content in csv_by_style.items()
            ],
        )
    )
    assert deliveries.violations(parsed_df).isEmpty()
    actual = rows(
        deliveries.parse_typed_rows(parsed_df, ORDER_REVIEWS),
        "delivery",
        "review_comment_message",
    )
    assert actual == to_sorted_tuples(
        (name, comment or None) for name in csv_by_style for comment in comments
    )


def test_delivery_load_is_atomic_and_idempotent(spark, tmp_path):
    store = DeliveryStore(spark, str(tmp_path))
    sellers_csv = make_csv_bytes(SELLERS, [("s1", "00420", " ", "")])
    initial_df = landing(
        spark,
        delivery("kept", sellers=sellers_csv)
        | delivery("emptied", sellers=sellers_csv),
    )
    store.load(initial_df)
    written_files = sorted(tmp_path.rglob("*.parquet"))
    store.load(initial_df)
    assert sorted(tmp_path.rglob("*.parquet")) == written_files

    updated_df = landing(
        spark,
        delivery("kept", orders=None)
        | delivery("emptied")
        | delivery("new", sellers=sellers_csv),
    )
    original_append = UnpartitionedTable.append
    with stopped_at(UnpartitionedTable, "append", after=original_append):
        store.load(updated_df)
    assert rows(store.read(SELLERS), "delivery") == [("emptied",), ("kept",)]

    errors_df = store.load(updated_df).dropna()
    assert rows(errors_df) == [
        ("kept", "orders", "header error", 0, "shop/kept/orders.csv: missing file")
    ]
    assert rows(store.read(SELLERS)) == [
        (name, "s1", "00420", " ", None) for name in ("kept", "new")
    ]


def test_read_files_handles_empty_files_and_special_characters_in_paths(
    spark, tmp_path
):
    contents = {"shop/a b+c%20é/orders.csv": b"x", "shop/d/empty one.csv": b""}
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_bytes(content)
    assert (
        dict(rows(read_files(spark, str(tmp_path)), "file_path", "file_bytes"))
        == contents
    )

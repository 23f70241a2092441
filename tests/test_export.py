"""Test ingestion of a full shop CSV export. The malformed files are synthetic and intentionally corrupted."""

import csv
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.errors import SourceError
from ordermill.jobs.export_load import ExportStore
from ordermill.schemas import ORDER_PAYMENTS, ORDER_REVIEWS, SELLERS, SHOP_TABLES
from ordermill.session import checkpoint
from ordermill.sources import deliveries
from ordermill.sources.export import Export, read_export
from ordermill.storage.tables import UnpartitionedTable
from tests.builders import make_csv_bytes, delivery, landing
from tests.compare import to_sorted_tuples, get_physical_plan, rows, settings
from tests.stopping import stopped_at


@pytest.fixture
def export(tmp_path):
    for table in SHOP_TABLES:
        (tmp_path / f"{table.name}.csv").write_bytes(
            "\ufeff".encode() + make_csv_bytes(table)
        )
    return tmp_path


def read_export_and_landing(spark, export_dir, **contents):
    """Parse the same bytes with the export reader and the landing file reader, and return both results."""
    for dataset, content in contents.items():
        (export_dir / f"{dataset}.csv").write_bytes(content)
    landing_records_df = deliveries.records(
        deliveries.filter_delivery_files(landing(spark, delivery("", **contents)))
    )
    return Export.scan(spark, str(export_dir)), landing_records_df


def test_read_export_preserves_text_and_rejects_invalid_values(spark, export):
    path = export / "order_reviews.csv"
    path.write_bytes(
        make_csv_bytes(
            ORDER_REVIEWS,
            [("007", "o", "4", "", 'a "b",\nc', "", "")],
            quoting=csv.QUOTE_ALL,
        )
    )
    assert rows(read_export(spark, str(export)).order_reviews) == [
        ("007", "o", 4, None, 'a "b",\nc', None, None)
    ]
    path.write_bytes(
        make_csv_bytes(ORDER_REVIEWS, [("r", "o", "four", "", "", "", "")])
    )
    with pytest.raises(SourceError, match=r"order_reviews.csv: bad value \(1\)"):
        read_export(spark, str(export))


def test_export_and_landing_readers_return_same_records_and_violations(spark, export):
    payments = b'a,1,x,1,"12,50"\nb,1,x,1,1e3\nc,1,x,1,1.999\r\n\nc,01,x,1,5\nd,1,caf\xe9,1,5\r\n,1,x,1,5\ne,1,x,1,5\r'
    export_scan, landing_records_df = read_export_and_landing(
        spark,
        export,
        order_payments=make_csv_bytes(ORDER_PAYMENTS) + payments,
        order_reviews=make_csv_bytes(ORDER_REVIEWS)
        + b'r,o,1,,,2017,\nr,o,1,"ti"tle,,,\n',
        sellers=make_csv_bytes(SELLERS) + b's,1,"open,x\nt,2,y,z',
    )
    assert to_sorted_tuples(export_scan.counts) == rows(
        deliveries.count_violations(landing_records_df)
    )
    assert [row[1:] for row in to_sorted_tuples(export_scan.counts)] == [
        ("order_payments", 8, 1, 3, 1, 1),
        ("order_reviews", 2, 0, 2, 0, 0),
        ("sellers", 1, 1, 0, 0, 0),
    ]
    assert rows(export_scan.records) == rows(landing_records_df)
    assert ("c", Decimal("1.99")) in rows(
        deliveries.parse_typed_rows(landing_records_df, ORDER_PAYMENTS),
        "order_id",
        "payment_value",
    )


def test_large_file_splits_across_partitions_even_inside_quoted_fields(spark, export):
    rng = Random(1)
    comments = [
        "".join(rng.choices(['"', ",", "\n", "\r\n", "é", "text "], k=index % 9))
        for index in range(300)
    ]
    comments += ["plain"] * 200 + ["r,o,1,,,,\n" * 300]
    content = make_csv_bytes(
        ORDER_REVIEWS,
        [
            (review_id, "o", 1, "", text, "", "")
            for review_id, text in enumerate(comments)
        ],
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        export_scan, landing_records_df = read_export_and_landing(
            spark, export, order_reviews=content
        )
    assert export_scan.records.select(F.spark_partition_id()).distinct().count() > 4
    assert rows(export_scan.records) == rows(landing_records_df)
    actual = rows(
        export_scan.shop().order_reviews.selectExpr(
            "int(review_id)", "ifnull(review_comment_message, '')"
        )
    )
    assert actual == list(enumerate(comments))


def test_single_line_records_are_tokenized_once_without_shuffle(
    spark, export, monkeypatch
):
    plans = []

    def checkpoint_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr("ordermill.sources.export.checkpoint", checkpoint_spy)
    (export / "sellers.csv").write_bytes(
        make_csv_bytes(SELLERS, [("s1", "007", "a,b", "")])
    )
    export_scan = Export.scan(spark, str(export))
    tokenization_plans = [plan for plan in plans if "AS fields" in plan]
    assert tokenization_plans and not any(
        "Exchange" in plan for plan in tokenization_plans
    )
    assert "lambdafunction" not in get_physical_plan(
        deliveries.count_violations(export_scan.records)
    )
    sellers_df = export_scan.shop().sellers
    assert get_physical_plan(sellers_df).count(
        "Scan"
    ) == 1 and "split(" not in get_physical_plan(sellers_df)
    assert rows(sellers_df) == [("s1", "007", "a,b", None)]


def test_only_first_line_is_treated_as_header(spark, export):
    records = [("s1", "1", "seller_id", "x"), tuple(SELLERS.columns)]
    (export / "sellers.csv").write_bytes(make_csv_bytes(SELLERS, records))
    assert rows(read_export(spark, str(export)).sellers) == records
    (export / "sellers.csv").write_bytes(b"s1,1,x,y\n" + make_csv_bytes(SELLERS))
    with pytest.raises(SourceError, match="sellers.csv: wrong header"):
        read_export(spark, str(export))


def test_scan_accepts_mixed_quoting_and_flags_misplaced_quotes(spark, export):
    parsed_values = {
        "": "",
        "é ": "é ",
        '""': "",
        '" b"': " b",
        '","': ",",
        '""""': '"',
        '""","""': '","',
    }
    valid_lines = {
        ",".join(raw_fields): [parsed_values[field] for field in raw_fields]
        for raw_fields in product(parsed_values, repeat=3)
    }
    malformed_lines = ['a"b",c', '"a"b,c', 'a, "b"', 'a,b""', '"a"b"c"']
    (export / "sellers.csv").write_bytes(
        make_csv_bytes(SELLERS) + "\n".join([*valid_lines, *malformed_lines]).encode()
    )
    records_df = Export.scan(spark, str(export)).records
    assert rows(records_df.filter("well_formed"), "fields") == sorted(
        (fields,) for fields in valid_lines.values()
    )
    assert records_df.filter("NOT well_formed").count() == len(malformed_lines)


def test_rejected_or_interrupted_load_preserves_stored_tables(spark, tmp_path):
    export_dir = tmp_path / "export"
    store = ExportStore(spark, str(tmp_path / "store"))

    def write_part_file(table, filename, *records):
        (export_dir / f"{table.name}.csv").mkdir(parents=True, exist_ok=True)
        (export_dir / f"{table.name}.csv" / filename).write_bytes(
            make_csv_bytes(table, records)
        )

    for table in SHOP_TABLES:
        write_part_file(table, "a")
    write_part_file(SELLERS, "a", ("s1", "007", "", ""))
    valid_export = Export.scan(spark, str(export_dir))
    for _ in range(2):
        store.load(valid_export)
    write_part_file(SELLERS, "b", ("s1", "", "", ""))
    with pytest.raises(SourceError, match=r"sellers.csv: duplicate key \(1\)"):
        store.load(str(export_dir))
    original_overwrite = UnpartitionedTable.overwrite
    with stopped_at(
        UnpartitionedTable,
        "overwrite",
        after=lambda table, _: original_overwrite(table, table.empty()),
    ):
        store.load(valid_export)
    assert rows(store.shop().sellers) == [("s1", "007", None, None)]


@pytest.mark.parametrize(
    "content", [b"", make_csv_bytes(SELLERS).upper(), b"seller_id\n"]
)
def test_invalid_header_error_includes_filename(spark, export, content):
    (export / "sellers.csv").write_bytes(content)
    with pytest.raises(SourceError, match="sellers.csv: wrong header"):
        read_export(spark, str(export))


def test_missing_file_error_includes_filename(spark, tmp_path):
    with pytest.raises(SourceError, match="orders.csv: missing file"):
        read_export(spark, str(tmp_path))

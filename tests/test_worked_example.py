"""Test the pipeline on a synthetic five-order dataset with manually calculated expected results."""

from datetime import date

import pytest

from ordermill.dates import Dates
from ordermill.errors import RevenueMismatchError
from ordermill.jobs import daily
from ordermill.jobs.catalog_ingest import ingest_workbook
from ordermill.plans import silver
from ordermill.quality import reconcile
from ordermill.storage.warehouse import Warehouse
from tests.builders import (
    bronze,
    item,
    order,
    payment,
    raw_item,
    raw_order,
    make_raw_payment,
    shop,
    workbook,
)
from tests.compare import rows

D, D2 = date(2017, 11, 24), date(2017, 11, 25)
MINI_SHOP = {
    "orders": [
        order("o1", "2017-11-24 10:00:00"),
        order("o2", "2017-11-24 11:00:00", "canceled"),
        order("o3", "2017-11-24 23:59:59"),
        order("o4", "2017-11-25 00:00:00"),
        order("o5", "2017-11-24 12:00:00", "unavailable"),
    ],
    "order_items": [
        item("o1", 1, "p1", "100.00"),
        item("o1", 2, "p2", "50.00"),
        item("o2", 1, "p1", "30.00"),
        item("o3", 1, "p3", "20.00"),
        item("o4", 1, "p1", "70.00"),
    ],
    "order_payments": [
        payment("o1", 1),
        payment("o1", 2),
        payment("o2"),
        payment("o3"),
        payment("o4"),
    ],
}
PRODUCTS = [("p1", "brinquedos"), ("p2",), ("p3", "pc_gamer")]
TRANSLATIONS = [("brinquedos", "toys"), ("cama_mesa_banho", "bed_bath_table")]


def test_mini_dataset_produces_expected_report(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    source = shop(spark, **MINI_SHOP)
    dates = Dates([D, D2])
    catalog_path = tmp_path / "catalog.xlsx"
    catalog_path.write_bytes(workbook(PRODUCTS, TRANSLATIONS))
    daily.backfill(warehouse, source, D, D2, str(catalog_path))
    expected_toy_rows = [(D, "toys", 100, 1, 1), (D2, "toys", 70, 1, 1)]
    assert rows(daily.summarize_stored_dates(warehouse, dates)) == [
        (D, 4, 4, 4, 0, 170),
        (D2, 1, 1, 1, 0, 70),
    ]
    assert rows(warehouse.report()) == [
        (D, "Uncategorized", 50, 1, 1),
        (D, "pc_gamer", 20, 1, 1),
        *expected_toy_rows,
    ]
    assert tuple(reconcile.assert_reconciled(warehouse, source, dates)) == (
        240,
        240,
        0,
        True,
    )

    catalog_path.write_bytes(workbook(PRODUCTS[:2], TRANSLATIONS))
    ingest_workbook(warehouse, str(catalog_path))
    daily.run_day(warehouse, None, D, "dimensions")
    assert rows(warehouse.report()) == [
        (D, "Uncategorized", 70, 2, 2),
        *expected_toy_rows,
    ]

    warehouse.facts.clear(D2)
    with pytest.raises(RevenueMismatchError):
        reconcile.assert_reconciled(warehouse, source, dates)


def test_deduplication_keeps_expected_records(spark):
    original = raw_item("o1", price="100.00", freight_value="10.00")
    duplicates = [
        raw_item("o1", "01", price="99.00"),
        raw_item("o1", price="-5.00"),
        raw_item("o1", price="100.00", freight_value="1.00"),
    ]
    orders = [
        raw_order("o1"),
        raw_order("o1", order_status="approved", order_purchase_timestamp="not-a-date"),
    ]
    payments = [
        make_raw_payment("o1", payment_type=payment_type)
        for payment_type in ("voucher", "boleto")
    ]
    snapshot = bronze(spark, orders, [original, *duplicates], payments).snapshot()
    assert rows(
        silver.order_items(snapshot, "order_status"), "price", "freight", "order_status"
    ) == [(100, 1, "delivered")]
    assert rows(silver.payments(snapshot), "payment_type") == [("boleto",)]

"""Test silver validation rules and deduplication order. All invalid values are synthetic."""

from decimal import Decimal

import pytest

from ordermill.operators import ordered
from ordermill.plans import silver
from ordermill.sources.folder import read_bronze
from tests.builders import (
    FRIDAY,
    SATURDAY,
    at,
    bronze,
    make_catalog_commit,
    raw_item,
    raw_order,
    make_raw_payment,
    make_shop_commit,
)
from tests.compare import rows

PARENT_ORDERS = [raw_order("good"), raw_order("bad", order_status="lost")]


def get_quarantined_rows(results, entity):
    return rows(
        results.quarantine().filter(f"entity = '{entity}'"),
        "record_key",
        "failure_reason",
    )


def test_order_is_quarantined_with_first_failed_rule(spark):
    orders = [
        raw_order(None, customer_id=None),
        raw_order(None, customer_id=None),
        raw_order(""),
        raw_order("a", order_delivered_customer_date="soon"),
        raw_order("a", customer_id=None),
        raw_order("b", customer_id=None, order_status=None),
        raw_order("c", order_purchase_timestamp="yesterday", order_status=None),
        raw_order("d", order_status=None),
        raw_order("e", order_status="Delivered"),
    ]
    results = silver.validate_all(bronze(spark, orders).snapshot())
    assert get_quarantined_rows(results, "order") == [
        ("(missing)", "missing order_id"),
        ("(missing)", "missing order_id"),
        ("a", "duplicate order_id"),
        ("b", "missing customer_id"),
        ("c", "invalid order_purchase_timestamp"),
        ("d", "missing order_status"),
        ("e", "unknown order_status"),
    ]
    assert rows(silver.ORDER.accepted(results.orders), "order_id", "delivered_at") == [
        ("", None),
        ("a", None),
    ]
    assert rows(results.orders.filter("order_id IS NULL"), "occurrence") == [
        (None,),
        (None,),
    ]


def test_item_is_quarantined_with_first_failed_rule(spark):
    items = [
        raw_item("good", "1", seller_id=None, price="0", freight_value="-0.004"),
        raw_item(None, "one"),
        raw_item("absent", product_id=None),
        raw_item("bad", product_id=None),
        raw_item("good", "+1", price="-1"),
        raw_item("good", "2", product_id=None, price=None),
        raw_item("good", "3", product_id="Lamp", price=None),
        raw_item("good", "4", price="1,50", freight_value=None),
        raw_item("good", "5", price="-0.01", freight_value=None),
        raw_item("good", "6", freight_value=""),
        raw_item("good", "7", freight_value="-3"),
        raw_item("good", None),
    ]
    results = silver.validate_all(bronze(spark, PARENT_ORDERS, items).snapshot())
    assert get_quarantined_rows(results, "order_item") == [
        ("?/one", "missing order_id"),
        ("absent/1", "unknown order"),
        ("bad/1", "parent order quarantined"),
        ("good/+1", "duplicate order item"),
        ("good/2", "missing product_id"),
        ("good/3", "unknown product"),
        ("good/4", "invalid price"),
        ("good/5", "negative price"),
        ("good/6", "invalid freight_value"),
        ("good/7", "negative freight_value"),
        ("good/?", "invalid order_item_id"),
    ]
    assert rows(silver.ITEM.accepted(results.order_items)) == [
        (FRIDAY, "good", 1, "lamp", None, 0, 0)
    ]


def test_payment_is_quarantined_with_first_failed_rule(spark):
    payments = [
        make_raw_payment("good", "1", payment_type=None, payment_installments="many"),
        make_raw_payment(None),
        make_raw_payment("absent", payment_value=None),
        make_raw_payment("bad", payment_value=None),
        make_raw_payment("good", "01", payment_value="-1"),
        make_raw_payment("good", "2", payment_value="1e2"),
        make_raw_payment("good", "3", payment_value="-0.50"),
        make_raw_payment("good", "4 "),
    ]
    results = silver.validate_all(
        bronze(spark, PARENT_ORDERS, payments=payments).snapshot()
    )
    assert get_quarantined_rows(results, "payment") == [
        ("?/1", "missing order_id"),
        ("absent/1", "unknown order"),
        ("bad/1", "parent order quarantined"),
        ("good/01", "duplicate payment"),
        ("good/2", "invalid payment_value"),
        ("good/3", "negative payment_value"),
        ("good/4 ", "invalid payment_sequential"),
    ]
    assert rows(silver.PAYMENT.accepted(results.payments)) == [
        (FRIDAY, "good", 1, None, None, Decimal("11.00"))
    ]


@pytest.mark.parametrize("arrange", [list, reversed])
def test_duplicates_are_ranked_by_raw_text_with_nulls_last(spark, arrange):
    items = [
        raw_item("good", "1", price="9.00"),
        raw_item("good", "01", price="10.00"),
        raw_item("good", "2", seller_id=None),
        raw_item("good", "2", seller_id="z"),
    ]
    valid_df = silver.order_items(
        bronze(spark, PARENT_ORDERS, arrange(items)).snapshot()
    )
    assert rows(valid_df, "order_item_id", "seller_id", "price") == [
        (1, "s1", 10),
        (2, "z", 10),
    ]


def test_both_duplicates_are_quarantined_when_top_ranked_has_unknown_product(spark):
    duplicates = [raw_item("good"), raw_item("good", product_id="gone")]
    results = silver.validate_all(bronze(spark, PARENT_ORDERS, duplicates).snapshot())
    assert get_quarantined_rows(results, "order_item") == [
        ("good/1", "duplicate order item"),
        ("good/1", "unknown product"),
    ]


def test_validation_runs_per_date_and_preserves_bronze_business_date(spark):
    orders = [raw_order("twice"), raw_order("twice", SATURDAY), raw_order("once")]
    loads = [
        make_shop_commit(FRIDAY),
        make_shop_commit(SATURDAY),
        make_catalog_commit(),
    ]
    snapshot = bronze(
        spark, orders, [raw_item("once", day=SATURDAY)], loads=loads
    ).snapshot()
    purchased_at = at("2018-03-09 10:00")
    assert rows(
        silver.orders(snapshot), "business_date", "order_id", "purchased_at"
    ) == [
        (FRIDAY, "once", purchased_at),
        (FRIDAY, "twice", purchased_at),
        (SATURDAY, "twice", purchased_at),
    ]
    assert rows(silver.validate_order_items(snapshot), "failure_reason") == [
        ("unknown order",)
    ]


@pytest.mark.parametrize("every", [1, 2], ids=["all buckets", "every other bucket"])
def test_hot_key_handling_does_not_change_validation_results(
    spark, data_dir, monkeypatch, every
):
    snapshot = read_bronze(spark, data_dir).snapshot()
    single_window_rows = rows(silver.validate_order_items(snapshot))
    monkeypatch.setattr(
        ordered, "hot_buckets", lambda *_: list(range(0, ordered.PROBE_BUCKETS, every))
    )
    assert rows(silver.validate_order_items(snapshot)) == single_window_rows

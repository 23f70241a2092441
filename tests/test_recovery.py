"""Test that jobs recover when they are interrupted at critical points and restarted."""

from datetime import UTC, date, datetime

import pytest

from ordermill.dates import Dates
from ordermill.errors import CheckFailedError
from ordermill.jobs import daily, recovery, release, transform, upsert
from ordermill.jobs.build import Build
from ordermill.storage.logs import BatchTable
from ordermill.storage.tables import UnpartitionedTable
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.launch import start_job
from tests.builders import (
    FIRST_LOAD,
    FRIDAY,
    EMPTY_DAY,
    SATURDAY,
    SECOND_LOAD,
    SMALL_SHOP,
    THIRD_LOAD,
    bronze,
    make_catalog_commit,
    item,
    order,
    make_product,
    raw_item,
    raw_order,
    shop,
    make_shop_commit,
)
from tests.compare import rows
from tests.stopping import stopped_at, unreadable

WEEKEND = Dates.between(FRIDAY, EMPTY_DAY)
APRIL = date(2018, 4, 2)

ITEM_VERSIONS = [
    raw_item("moved", price="1.00"),
    raw_item("moved", "01", APRIL, SECOND_LOAD, price="2.00"),
    raw_item("moved", "1", APRIL, THIRD_LOAD, price="-3.00"),
    raw_item("tied", "1", APRIL, THIRD_LOAD, seller_id=None),
    raw_item("tied", "1", APRIL, THIRD_LOAD, seller_id="z"),
    raw_item("uncommitted", day=SATURDAY),
]
COMMITS = [
    make_shop_commit(FRIDAY, FIRST_LOAD),
    make_shop_commit(APRIL, SECOND_LOAD),
    make_shop_commit(APRIL, THIRD_LOAD),
]


def assert_merged(warehouse):
    table = upsert.get_latest_items_table(warehouse)
    summary = table.read().selectExpr(
        "order_id", "business_date", "seller_id", "price", "first_loaded_at < loaded_at"
    )
    assert rows(summary) == [
        ("moved", APRIL, "s1", 2, True),
        ("tied", APRIL, "z", 10, False),
    ]
    assert rows(table.quarantine.read(), "record_key", "failure_reason") == [
        ("moved/1", "negative price")
    ]


def test_resume_recovers_from_failures_before_and_after_commit(spark, tmp_path):
    # Simulate clock skew: the interrupted load has a timestamp far in the future.
    uncommitted = [raw_order("leftover", loaded_at=datetime(2200, 1, 1, tzinfo=UTC))]
    state = bronze(
        spark,
        uncommitted,
        loads=[
            make_shop_commit(FRIDAY),
            make_shop_commit(SATURDAY),
            make_catalog_commit(),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path), state)
    source = shop(spark, **SMALL_SHOP)
    unfinished = [(FRIDAY, "unfinished reload"), (EMPTY_DAY, "never committed")]

    with stopped_at(UnpartitionedTable, "append_at_once"):
        recovery.resume(warehouse, source, WEEKEND)
    assert rows(recovery.find_unfinished_dates(warehouse, WEEKEND)) == unfinished

    with stopped_at(transform, "store_facts"):
        recovery.resume(warehouse, source, WEEKEND)
    assert rows(recovery.resume(warehouse, source, WEEKEND)) == [
        (day, "unfinished build") for day, _ in unfinished
    ]

    counts = rows(daily.summarize_stored_dates(warehouse, WEEKEND).drop("revenue"))
    assert counts == [
        (FRIDAY, 4, 4, 3, 0),
        (SATURDAY, 0, 0, 0, 0),
        (EMPTY_DAY, 0, 0, 0, 0),
    ]
    assert recovery.resume(warehouse, source, WEEKEND).isEmpty()


def test_upserts_are_independent_of_load_order(spark, warehouse):
    for commits in (COMMITS[1:], COMMITS, COMMITS + COMMITS):
        upsert.merge_item_loads(
            warehouse, bronze(spark, items=ITEM_VERSIONS, loads=commits)
        )
    assert_merged(warehouse)


def test_upsert_recovers_from_partial_batch_write_without_data_loss(spark, warehouse):
    def write_empty_batch(table, df, batch):
        write_batch(table, df.limit(0), batch)

    write_batch = BatchTable.write_batch
    upsert.merge_item_loads(
        warehouse, bronze(spark, items=ITEM_VERSIONS, loads=COMMITS[:2]), batches=2
    )
    full_bronze = bronze(spark, items=ITEM_VERSIONS, loads=COMMITS)
    with stopped_at(BatchTable, "write_batch", after=write_empty_batch):
        upsert.merge_item_loads(warehouse, full_bronze)
    upsert.merge_item_loads(warehouse, full_bronze)
    assert_merged(warehouse)


def test_small_upsert_does_not_read_or_rewrite_existing_rows(
    spark, warehouse, tmp_path
):
    upsert.merge_item_loads(
        warehouse, bronze(spark, items=ITEM_VERSIONS, loads=COMMITS[:2])
    )
    with unreadable(tmp_path / "warehouse/silver/latest_order_items/rows"):
        upsert.merge_item_loads(
            warehouse, bronze(spark, items=ITEM_VERSIONS, loads=COMMITS)
        )
    assert_merged(warehouse)


def test_stale_silver_does_not_overwrite_facts_refreshed_by_stream(spark, tmp_path):
    def make_source(price):
        return shop(spark, orders=[order("a")], order_items=[item("a", price=price)])

    def read_stored_prices():
        return [
            table.read().first().price
            for table in (warehouse.order_items, warehouse.facts)
        ]

    warehouse = Warehouse(spark, str(tmp_path), bronze(spark).catalog_only())
    daily.run_day(warehouse, make_source("100.00"), FRIDAY)
    daily.run_day(warehouse, make_source("70.00"), FRIDAY, "bronze")
    start_job("fact-refresh", warehouse, None).awaitTermination()
    for step in ("facts", "dimensions"):
        daily.run_day(warehouse, None, FRIDAY, step)
    assert read_stored_prices() == [100, 70]
    assert rows(recovery.find_unfinished_dates(warehouse, Dates([FRIDAY]))) == [
        (FRIDAY, "unfinished build")
    ]

    assert rows(recovery.apply_reloads(warehouse), "business_date") == [(FRIDAY,)]
    assert read_stored_prices() == [70, 70]
    assert recovery.find_unfinished_dates(warehouse, Dates([FRIDAY])).isEmpty()


def test_reload_with_duplicate_order_across_dates_is_not_published(spark, tmp_path):
    orders = [raw_order("a"), raw_order("a", SATURDAY)]
    commits = [
        make_shop_commit(FRIDAY),
        make_shop_commit(SATURDAY),
        make_catalog_commit(),
    ]
    warehouse = Warehouse(
        spark, str(tmp_path), bronze(spark, orders, [raw_item("a")], loads=commits)
    )
    with pytest.raises(CheckFailedError, match=r"unique\(order_id\)"):
        recovery.apply_reloads(warehouse)
    assert warehouse.facts.read().isEmpty()


def test_quarantine_release_rebuilds_only_affected_dates_after_failure(spark, tmp_path):
    items = [
        raw_item("a/b", "1", product_id="new", price="5.00"),
        raw_item("a/b", "2", product_id="new", price="-1.00"),
        raw_item("a/b", "3", product_id="gone"),
        raw_item("c", "1", SATURDAY, product_id="gone"),
        # Only the first duplicate is quarantined as "unknown product", and the new catalog also lacks its product.
        *[raw_item("c", "2", SATURDAY, product_id=name) for name in ("absent", "new")],
    ]
    catalogs = [make_product("gone", "old"), make_product("new", "fresh", SECOND_LOAD)]
    commits = [
        make_shop_commit(FRIDAY),
        make_shop_commit(SATURDAY),
        make_catalog_commit(),
        make_catalog_commit(SECOND_LOAD),
    ]
    history = bronze(
        spark,
        [raw_order("a/b"), raw_order("c", SATURDAY)],
        items,
        catalog=catalogs,
        loads=commits,
    )
    warehouse = Warehouse(spark, str(tmp_path), history)
    Build.of_loads(warehouse, history.current_loads(), history.previous_catalog()).run()

    with stopped_at(transform, "store_facts"):
        release.release_items(warehouse)
    assert rows(release.release_items(warehouse)) == [(FRIDAY, 1, 1, 1, 10, 5)]
    assert rows(warehouse.report()) == [
        (FRIDAY, "fresh", 5, 1, 1),
        (SATURDAY, "Uncategorized", 10, 1, 1),
    ]
    assert not release.affected_dates(warehouse)

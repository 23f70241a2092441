"""Test streaming jobs with late and out-of-order input, and recovery from mid-batch failures."""

from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from ordermill.dates import Dates
from ordermill.definitions import get_sql_definition
from ordermill.errors import SourceError
from ordermill.jobs.compaction import compact_warehouse
from ordermill.jobs.extract import extract_shop
from ordermill.jobs.transform import store_dim_product
from ordermill.schemas import ORDER_ITEMS, ORDER_REVIEWS, ORDERS
from ordermill.storage.logs import BatchTable
from ordermill.storage.tables import UnpartitionedTable
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming import sales
from ordermill.streaming.landing import OrderLanding
from ordermill.streaming.launch import start_job
from ordermill.streaming.layers import FactRefresh, LatestOrders
from ordermill.streaming.queries import stream_orders_to_bronze
from ordermill.streaming.reviews import ReviewScores, UnreviewedDeliveries
from ordermill.streaming.runner import STATE_STORE_SETTINGS
from tests.builders import (
    FIRST_LOAD,
    FRIDAY,
    SATURDAY,
    SECOND_LOAD,
    SMALL_SHOP,
    THIRD_LOAD,
    at,
    bronze,
    delivered,
    make_df,
    item,
    order,
    raw_order,
    review,
    shop,
    write_parquet,
)
from tests.compare import assert_matches_sql, rows
from tests.stopping import stopped_at, unreadable


class StreamingHarness:
    """Write input files to topic directories and run streaming jobs on the available data."""

    def __init__(self, topics_dir, warehouse):
        self._folder = topics_dir
        self._warehouse = warehouse
        self._numbers = count()

    def send(self, table, *records):
        write_parquet(
            self._folder / table.name / f"{next(self._numbers)}.parquet",
            table.columns,
            records,
        )

    def run(self, job_name):
        start_job(job_name, self._warehouse, str(self._folder)).awaitTermination()


@pytest.fixture
def topics(tmp_path, warehouse):
    return StreamingHarness(tmp_path / "topics", warehouse)


def test_replay_ingests_all_orders_across_multiple_loads(spark, data_dir):
    bronze_df = stream_orders_to_bronze(spark, data_dir)
    assert_matches_sql(
        bronze_df.drop("_loaded_at"), data_dir, get_sql_definition("extracted_orders")
    )
    assert bronze_df.select("_loaded_at").dropna().distinct().count() == 3
    assert not any(spark.conf.get(key, None) for key in STATE_STORE_SETTINGS)


def test_orders_are_ingested_exactly_once_despite_pre_and_post_commit_failures(
    warehouse, topics
):
    topics.send(ORDERS, order("a"), order("b", "2018-03-10 00:00"))
    with stopped_at(UnpartitionedTable, "append_at_once"):
        topics.run("order-landing")
    assert OrderLanding(warehouse).result().isEmpty()
    with stopped_at(
        UnpartitionedTable, "append_at_once", after=UnpartitionedTable.append_at_once
    ):
        topics.run("order-landing")

    topics.send(ORDERS, order("late", "2017-01-01 00:00"))
    topics.run("order-landing")
    ingested_rows = rows(OrderLanding(warehouse).result(), "order_id", "_business_date")
    assert ingested_rows == [("a", FRIDAY), ("b", SATURDAY), ("late", date(2017, 1, 1))]
    assert rows(warehouse.loads.read(), "stream_batch", "row_counts.orders") == [
        (0, 1),
        (0, 1),
        (1, 1),
    ]
    assert warehouse.bronze().snapshot().orders.isEmpty()

    compacted = Warehouse(warehouse.spark, f"{warehouse.root}-compact")
    compact_warehouse(warehouse, compacted)
    assert (
        rows(OrderLanding(compacted).result())
        == rows(compacted.bronze().orders)
        == rows(OrderLanding(warehouse).result())
    )


def test_stale_or_invalid_version_does_not_overwrite_latest_order(
    spark, warehouse, topics
):
    def append_to_bronze(*versions):
        warehouse.bronze_table(ORDERS).append(
            make_df(spark, ORDERS.bronze_columns, versions)
        )

    append_to_bronze(
        raw_order("a", FRIDAY, SECOND_LOAD, order_status="shipped"), raw_order("b")
    )
    topics.run("latest-orders")
    append_to_bronze(
        raw_order("a", FRIDAY, FIRST_LOAD, order_status="approved"),
        raw_order("a", FRIDAY, THIRD_LOAD, order_status="lost"),
        raw_order("b", SATURDAY, order_status="canceled"),
    )
    with stopped_at(BatchTable, "write_batch", after=BatchTable.write_batch):
        topics.run("latest-orders")
    topics.run("latest-orders")

    job = LatestOrders(warehouse)
    latest_orders = rows(job.result(), "order_id", "business_date", "order_status")
    assert latest_orders == [("a", FRIDAY, "shipped"), ("b", SATURDAY, "canceled")]
    assert rows(job.table.quarantine.read(), "record_key", "failure_reason") == [
        ("a", "unknown order_status")
    ]


def test_each_commit_refreshes_facts_for_its_date_even_when_empty(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), bronze(spark).catalog_only())
    topics = StreamingHarness(tmp_path, warehouse)
    extract_shop(warehouse, shop(spark, **SMALL_SHOP), Dates([FRIDAY, SATURDAY]))
    topics.run("fact-refresh")
    refreshed_df = FactRefresh(warehouse).result()
    assert rows(refreshed_df.drop("loaded_at")) == [
        (FRIDAY, 4, Decimal("145.40")),
        (SATURDAY, 1, 60),
    ]

    extract_shop(warehouse, shop(spark), Dates([FRIDAY]))
    with stopped_at(Warehouse, "record_build"):
        topics.run("fact-refresh")
    topics.run("fact-refresh")
    refreshed_df = FactRefresh(warehouse).result()
    assert rows(refreshed_df.drop("loaded_at")) == [(FRIDAY, 0, 0), (SATURDAY, 1, 60)]
    assert rows(refreshed_df, "business_date", "loaded_at") == rows(
        warehouse.bronze().current_loads()
    )


def test_items_are_counted_once_whether_they_arrive_before_or_after_their_order(
    spark, warehouse, topics, tmp_path
):
    store_dim_product(warehouse, bronze(spark).current_catalog())
    topics.send(ORDERS, order("first"), order("lost", status="canceled"))
    topics.send(
        ORDER_ITEMS,
        item("first", 1),
        item("last", 1, "unlisted", "-4.00"),
        item("orphan"),
    )
    topics.run("live-revenue")
    topics.send(ORDER_ITEMS, item("lost"))
    with unreadable(tmp_path / "warehouse/silver/waiting_items"):
        topics.run("live-revenue")
    assert rows(sales.LiveRevenue(warehouse).result()) == [(FRIDAY, "lights", 10, 1, 1)]

    topics.send(ORDERS, order("last"))
    topics.send(ORDER_ITEMS, item("first", 2))
    with stopped_at(sales, "daily_revenue"):
        topics.run("live-revenue")
    topics.run("live-revenue")
    report = rows(sales.LiveRevenue(warehouse).result())
    assert report == [(FRIDAY, "Uncategorized", -4, 1, 1), (FRIDAY, "lights", 20, 1, 2)]

    topics.send(ORDER_ITEMS, item("last", 2, "unlisted"))
    with unreadable(tmp_path / "warehouse/silver/waiting_items"):
        topics.run("live-revenue")
    assert rows(sales.LiveRevenue(warehouse).result())[0] == (
        FRIDAY,
        "Uncategorized",
        6,
        1,
        2,
    )


def test_late_order_is_counted_in_all_four_sliding_windows(warehouse, topics):
    topics.send(ORDERS, order("a", "2018-03-09 10:00"), order("z", "2018-10-01 00:00"))
    topics.run("hourly-orders")
    topics.send(ORDERS, order("late", "2018-03-09 09:59:59.5", "canceled"))
    with stopped_at(BatchTable, "write_batch", after=BatchTable.write_batch):
        topics.run("hourly-orders")
    topics.run("hourly-orders")

    windows = rows(
        sales.HourlyOrders(warehouse)
        .result()
        .filter("window_start < '2018-04-01'")
        .drop("window_end")
    )
    expected = [
        ("09:00", 1, 1),
        ("09:15", 2, 1),
        ("09:30", 2, 1),
        ("09:45", 2, 1),
        ("10:00", 1, 0),
    ]
    assert windows == [
        (at(f"2018-03-09 {start}"), *counts) for start, *counts in expected
    ]


def test_redelivered_review_is_appended_to_bronze_but_counted_once(warehouse, topics):
    topics.send(
        ORDER_REVIEWS,
        review("r", "a", 5),
        review("bad", "a", 9),
        review("open", "a", answered=None),
    )
    topics.run("review-scores")
    topics.send(
        ORDER_REVIEWS,
        review("r", "a", 5),
        review("r", "a", 5, message=""),
        review("s", "b", 2),
    )
    with stopped_at(BatchTable, "write_batch"):
        topics.run("review-scores")
    topics.run("review-scores")

    job = ReviewScores(warehouse)
    assert rows(job.result()) == [(date(2018, 3, 20), 3, 1, 4.0)]
    assert job.bronze.committed_rows().count() == 6
    assert rows(job.quarantine.read(), "record_key", "failure_reason") == [
        ("a/bad", "invalid review_score"),
        ("a/open", "missing review_answer_timestamp"),
    ]


def test_review_matches_only_within_inclusive_one_week_window_after_delivery(
    warehouse, topics
):
    answer_times = {
        "too early": ["2018-03-10 11:59:59.999999"],
        "at once": ["2018-03-10 12:00"],
        "last moment": ["2018-03-17 12:00"],
        "too late": ["2018-03-17 12:00:00.000001"],
        "either side": ["2018-03-09 12:00", "2018-03-18 12:00", None],
    }
    deliveries = [
        delivered(order_id, "2018-03-01", "2018-03-10 12:00")
        for order_id in (*answer_times, "ahead", "silent")
    ]
    topics.send(ORDERS, *deliveries[:-2])
    topics.send(ORDER_REVIEWS, review("r", "ahead", None, "2018-03-12"))
    topics.run("unreviewed-deliveries")
    assert UnreviewedDeliveries(warehouse).result().count() == len(answer_times)

    topics.send(ORDERS, *deliveries[-2:])
    topics.send(
        ORDER_REVIEWS,
        *[
            review("r", order_id, answered=time)
            for order_id, times in answer_times.items()
            for time in times
        ],
    )
    with stopped_at(BatchTable, "write_batch", after=BatchTable.write_batch):
        topics.run("unreviewed-deliveries")
    topics.run("unreviewed-deliveries")
    unreviewed = rows(UnreviewedDeliveries(warehouse).result(), "order_id", "due_at")
    assert unreviewed == [
        (order_id, at("2018-03-17 12:00"))
        for order_id in ("either side", "silent", "too early", "too late")
    ]


def test_job_reading_shop_data_requires_topics_directory(warehouse):
    with pytest.raises(SourceError, match="topics folder"):
        start_job("hourly-orders", warehouse, None)

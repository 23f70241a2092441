"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from ordermill.dates import BUSIEST_DATE, Dates
from ordermill.operators import ordered
from ordermill.plans import gold, silver
from ordermill.registry import all_queries
from ordermill.session import checkpoint
from ordermill.sources.folder import read_bronze, read_shop
from ordermill.sources.shop import extract_orders
from tests.compare import get_physical_plan, rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Spark's thresholds for splitting a skewed join partition, scaled down to the test data.
SKEW_JOIN_CONF = {
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
}


def find_file_scan(table, plan):
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    )


def test_date_filter_is_pushed_down_to_bronze_and_shop_scans(spark, data_dir):
    dates = Dates([BUSIEST_DATE])
    facts_plan = get_physical_plan(
        gold.facts(read_bronze(spark, data_dir).on(dates).snapshot())
    )
    for table in ("bronze_orders", "bronze_order_items"):
        assert f"GreaterThanOrEqual(_business_date,{BUSIEST_DATE})" in find_file_scan(
            table, facts_plan
        )
    extract_plan = get_physical_plan(
        extract_orders(read_shop(spark, data_dir).orders, dates)
    )
    assert "LessThan(order_purchase_timestamp,2017-11-25" in find_file_scan(
        "shop_orders", extract_plan
    )


def test_report_view_date_filter_is_pushed_down_to_both_scans(spark, data_dir):
    all_queries()["daily_revenue_by_category"](spark, data_dir)
    plan = get_physical_plan(
        spark.sql(
            f"SELECT * FROM {gold.REPORT_NAME} WHERE business_date = DATE '{BUSIEST_DATE}'"
        )
    )
    for table in ("bronze_orders", "bronze_order_items"):
        assert f"EqualTo(_business_date,{BUSIEST_DATE})" in find_file_scan(table, plan)


def test_hot_key_detection_reads_only_key_columns(spark, data_dir, monkeypatch):
    probe_plans = []
    monkeypatch.setattr(
        ordered,
        "hot_buckets",
        lambda df, keys: probe_plans.append(get_physical_plan(df.select(keys))),
    )
    silver.validate_order_items(read_bronze(spark, data_dir).snapshot())
    read_schema = find_file_scan("bronze_order_items", *probe_plans).partition(
        "ReadSchema:"
    )[2]
    assert re.findall(r"(\w+):", read_schema) == [
        "order_id",
        "order_item_id",
        "_business_date",
        "_loaded_at",
    ]


def test_items_and_payments_share_parent_order_lookup(spark, data_dir):
    snapshot = read_bronze(spark, data_dir).snapshot()
    plans = []
    silver.validate_all(
        snapshot, keep=lambda df: plans.append(get_physical_plan(df)) or checkpoint(df)
    )
    assert "".join(plans).count("/bronze_orders.parquet") == 1

    with settings(spark, NO_BROADCAST_CONF):
        quarantine = silver.validate_all(snapshot).quarantine()
        quarantine.collect()
    assert (
        get_physical_plan(quarantine)
        .partition("\n+- == Initial Plan ==")[0]
        .count("/bronze_orders.parquet")
        == 2
    )


def test_reconciliation_does_not_checkpoint_intermediate_results(spark, data_dir):
    assert "ExistingRDD" not in get_physical_plan(
        all_queries()["reconcile_by_date"](spark, data_dir)
    )


def test_report_does_not_read_payments_or_product_measurements(spark, data_dir):
    plan = get_physical_plan(
        all_queries()["daily_revenue_by_category"](spark, data_dir)
    )
    assert "bronze_order_payments" not in plan
    assert "product_weight_g" not in plan


def test_orders_are_partially_deduplicated_before_single_shuffle(spark, data_dir):
    plan = get_physical_plan(silver.orders(read_bronze(spark, data_dir).snapshot()))
    assert re.search(
        r"Exchange hashpartitioning\(order_id.*\n.*WindowGroupLimit.*Partial", plan
    )
    assert plan.count("Exchange hashpartitioning(order_id") == 1


def test_only_current_load_list_is_broadcast_regardless_of_size(spark, data_dir):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(
            silver.validate_all(read_bronze(spark, data_dir).snapshot()).quarantine()
        )
    join_keys = {
        re.sub(r"#\d+", "", match)
        for match in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan)
    }
    assert join_keys == {"_business_date, _loaded_at"}


def test_report_uses_skew_join_when_catalog_is_too_large_to_broadcast(spark, large_dir):
    query = all_queries()["daily_revenue_by_category"]
    broadcast_rows = rows(query(spark, large_dir))
    with settings(spark, NO_BROADCAST_CONF | SKEW_JOIN_CONF):
        shuffled_df = query(spark, large_dir)
        assert rows(shuffled_df) == broadcast_rows
        assert "SortMergeJoin(skew=true) [product_id" in get_physical_plan(shuffled_df)


@pytest.mark.parametrize(
    "name",
    [
        "order_items_checked",
        "require_bronze_load",
        "reconcile_revenue",
        "category_revenue_trend",
        "csv_reviews_typed",
    ],
)
def test_plans_have_no_cross_joins_or_python_stages(spark, odd_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython|InArrow|InPandas",
        get_physical_plan(all_queries()[name](spark, odd_dir)),
    )

"""Test audits that have no SQL definition, and verify that audits detect data quality issues."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ordermill.definitions import get_sql_definition
from ordermill.errors import CheckFailedError
from ordermill.jobs.queries import rerun_fingerprint
from ordermill.plans import silver
from ordermill.quality import assertions, fingerprint, queries, rejects
from ordermill.quality.shop import get_tables_with_constraints
from tests.builders import FRIDAY, bronze, item, order, raw_order, review, shop
from tests.compare import assert_matches_sql, rows, query_rows

REPORT_TOTALS_SQL = f"""
    SELECT business_date, count(*) AS report_rows, sum(revenue)::DECIMAL(28, 2) AS revenue, true AS unchanged
    FROM ({get_sql_definition("daily_revenue_by_category")}) GROUP BY business_date
"""


def test_violation_details_match_check_counts(spark, odd_dir):
    expected = {
        row[:3]: row[3]
        for row in query_rows(odd_dir, get_sql_definition("warehouse_checks"))
        if row[3]
    }
    assert expected
    assert (
        Counter(
            row[:3] for row in rows(queries.warehouse_check_violations(spark, odd_dir))
        )
        == expected
    )


def test_valid_shop_data_passes_source_constraints(spark, data_dir):
    assert rows(queries.source_constraints(spark, data_dir), "passed") == [(True,)] * 23


def test_enforce_assertions_reports_null_columns_and_duplicate_keys(spark):
    invalid_shop = shop(
        spark,
        orders=[order("a", status=None), order("b", status=None)],
        order_items=[item("a")] * 3,
        order_reviews=[review("r", "a")] * 2,
    )
    message = r"order_items unique\(order_id,order_item_id\): 1; orders not_null\(order_status\): 2$"
    with pytest.raises(CheckFailedError, match=message):
        assertions.enforce_assertions(get_tables_with_constraints(invalid_shop))


def test_row_count_reconciliation_detects_dropped_row(spark):
    source = bronze(spark, [raw_order("kept"), raw_order("lost"), raw_order(None)])
    validated = silver.validate_all(source.snapshot())
    incomplete = replace(
        validated, orders=validated.orders.filter("order_id IS DISTINCT FROM 'lost'")
    )
    assert rows(
        rejects.reconcile_row_counts(
            source.current_loads(), source.snapshot(), incomplete
        )
    ) == [
        (FRIDAY, "order", 3, 1, 1, False),
        (FRIDAY, "order_item", 0, 0, 0, True),
        (FRIDAY, "payment", 0, 0, 0, True),
    ]


def test_rerun_leaves_fingerprints_unchanged(spark, odd_dir):
    assert_matches_sql(
        rerun_fingerprint(spark, odd_dir).drop("fingerprint"),
        odd_dir,
        REPORT_TOTALS_SQL,
    )


def test_fingerprint_ignores_partitioning_but_detects_category_revenue_changes(spark):
    report_df = spark.range(50).select(
        F.lit(FRIDAY).alias("business_date"),
        F.col("id").alias("product_category"),
        F.col("id").alias("revenue"),
    )
    variants = [
        report_df,
        report_df.repartition(7),
        report_df.withColumn("revenue", 49 - F.col("revenue")),
    ]
    baseline, repartitioned, modified = [
        fingerprint.compute_report_fingerprints(df).first() for df in variants
    ]
    assert baseline == repartitioned
    assert (
        baseline.revenue == modified.revenue
        and baseline.fingerprint != modified.fingerprint
    )

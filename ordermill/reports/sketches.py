"""Approximate aggregations using fixed-size sketches that are built per task and merged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.calendar import month_of
from ordermill.plans.catalog import with_category
from ordermill.schemas import TEXT
from ordermill.sources.shop import Shop
from ordermill.storage.tables import UnpartitionedTable

# 2**14 registers: at most 16 KiB per sketch, with a standard error below 1%.
HLL_PRECISION = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
PRICE_PERCENTILES = (5, 25, 50, 75, 95, 99)
# The count error is below 0.03% of all rows, so a 0.15% threshold reports every value
# with a frequency of at least 0.2% and none with a frequency below 0.1%.
TRACKED_VALUES = 10_000
FREQUENT_SHARE = 0.0015
MERGE_GROUPS = 512

_CUSTOMER_SKETCHES_SCHEMA = {
    "month": "date",
    "product_category": TEXT,
    "item_count": "bigint",
    "customers": "binary",
}


def customer_sketch_table(spark: SparkSession, path: str) -> UnpartitionedTable:
    """Return the table that stores ``customer_sketches`` so they can be merged into any rollup later."""
    return UnpartitionedTable(
        spark, path, _CUSTOMER_SKETCHES_SCHEMA, ("month", "product_category")
    )


def customer_sketches(shop: Shop, dim_product: DataFrame) -> DataFrame:
    """Count items sold and build a HyperLogLog sketch of their customers per month and category."""
    orders = shop.revenue_orders().join(shop.customers, "customer_id")
    return (
        with_category(shop.order_items, dim_product)
        .join(orders, "order_id")
        .groupBy(
            month_of("order_purchase_timestamp").alias("month"), "product_category"
        )
        .agg(
            F.count("*").alias("item_count"),
            F.hll_sketch_agg("customer_unique_id", HLL_PRECISION).alias("customers"),
        )
    )


def estimate_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a cube of month and category. Null marks a rolled-up dimension."""
    return sketches.cube("month", "product_category").agg(
        F.sum("item_count").alias("item_count"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )


def estimate_price_quantiles(items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Estimate price percentiles per category. Each estimate is an actual price from that category."""
    probabilities = [percentile / 100 for percentile in PRICE_PERCENTILES]
    per_category = (
        with_category(items, dim_product)
        .groupBy("product_category")
        .agg(
            F.count("*").alias("item_count"),
            F.percentile_approx("price", probabilities, QUANTILE_ACCURACY).alias(
                "prices"
            ),
        )
    )
    quantiles = F.explode(F.map_from_arrays(F.lit(list(PRICE_PERCENTILES)), "prices"))
    return per_category.select(
        "*", quantiles.alias("percentile", "approx_price")
    ).select("product_category", "percentile", "item_count", "approx_price")


def estimate_frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the heavy hitters in each of ``columns`` in a single pass, without shuffling by value.

    Per-task sketches are merged with a two-level aggregation so that no single task has to merge them all.
    """
    top_k = int(1 / FREQUENT_SHARE) * 2
    sketch_exprs = [
        F.expr(f"approx_top_k_accumulate({name}, {TRACKED_VALUES})").alias(name)
        for name in columns
    ]
    merge_exprs = [
        F.expr(f"approx_top_k_combine({name}, {TRACKED_VALUES})").alias(name)
        for name in columns
    ]
    estimate_exprs = [
        f"approx_top_k_estimate({name}, {top_k}) AS {name}" for name in columns
    ]
    return (
        df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("group_rows"), *sketch_exprs)
        .groupBy(F.lit("all"))
        .agg(F.sum("group_rows").alias("total_rows"), *merge_exprs)
        .selectExpr("total_rows", *estimate_exprs)
        .unpivot("total_rows", None, "key_column", "leaders")
        .select(
            "key_column",
            F.inline("leaders").alias("key_value", "approx_rows"),
            "total_rows",
        )
        .filter(
            F.col("key_value").isNotNull()
            & (F.col("approx_rows") >= F.col("total_rows") * FREQUENT_SHARE)
        )
    )

"""Revenue by month, category, product, payment type and route.

``sales`` always refers to the fact rows that count as revenue, with their ``product_category``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.functions.calendar import month_of
from ordermill.functions.commerce import sum_money, safe_divide
from ordermill.operators.ordered import get_top_n_per_group, add_preceding_aggregates
from ordermill.schemas import MONEY_TOTAL
from ordermill.session import checkpoint
from ordermill.sources.shop import Shop


def compute_monthly_order_value(sales: DataFrame) -> DataFrame:
    """Compute the monthly average order value as revenue divided by distinct order count."""
    return (
        sales.groupBy(month_of("business_date").alias("month"))
        .agg(
            sum_money("price").alias("revenue"),
            sum_money("freight").alias("freight"),
            F.count_distinct("order_id").alias("order_count"),
        )
        .withColumn(
            "average_order_value", safe_divide(F.col("revenue"), F.col("order_count"))
        )
    )


def build_calendar_rollup(sales: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Roll up revenue and exact order counts by month, year and all time, per category and overall. Nulls mark totals."""
    # Pre-aggregate by order to reduce the rows expanded across the six grouping sets.
    per_order = (
        sales.join(dim_date, F.col("business_date") == F.col("calendar_date"))
        .groupBy("order_id", "year", "month", "product_category")
        .agg(
            F.sum("price").alias("price"),
            F.sum(F.when(F.col("is_weekend"), F.col("price"))).alias("weekend_price"),
            F.count("*").alias("items"),
        )
    )
    grouping_sets = [
        period + category
        for period in (["year", "month"], ["year"], [])
        for category in (["product_category"], [])
    ]
    return per_order.groupingSets(
        grouping_sets, "year", "month", "product_category"
    ).agg(
        sum_money("price").alias("revenue"),
        sum_money("weekend_price").alias("weekend_revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.sum("items").alias("order_item_count"),
    )


def build_daily_series(daily_revenue: DataFrame, dates: Dates) -> DataFrame:
    """Return each category's revenue for every date in a range, filling missing dates with 0."""
    day = F.col("business_date")
    category_window = Window.partitionBy("product_category").orderBy(day)
    spans = daily_revenue.filter(dates.include("business_date")).select(
        "product_category",
        "revenue",
        F.unix_date(day).alias("sold_on"),
        F.unix_date(
            F.when(F.lag(day).over(category_window).isNull(), dates.first).otherwise(
                day
            )
        ).alias("first"),
        F.unix_date(
            F.coalesce(
                F.date_sub(F.lead(day).over(category_window), 1), F.lit(dates.last)
            )
        ).alias("last"),
    )
    return spans.withColumn("day", F.explode(F.sequence("first", "last"))).select(
        F.date_from_unix_date("day").alias("business_date"),
        "product_category",
        F.when(F.col("day") == F.col("sold_on"), F.col("revenue"))
        .otherwise(0)
        .cast(MONEY_TOTAL)
        .alias("revenue"),
    )


def compute_category_trend(daily_revenue: DataFrame, dates: Dates) -> DataFrame:
    """Return daily revenue per category with a 7-day rolling sum, week-over-week ratio and running total."""
    # Each window partition holds one row per date, regardless of the category's order volume.
    category_window = Window.partitionBy("product_category").orderBy("business_date")
    cumulative_window = category_window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        build_daily_series(daily_revenue, dates)
        .withColumn(
            "revenue_7d",
            F.sum("revenue").over(category_window.rowsBetween(-6, 0)).cast(MONEY_TOTAL),
        )
        .withColumn(
            "weekly_growth",
            safe_divide(
                F.col("revenue_7d"), F.lag("revenue_7d", 7).over(category_window)
            ),
        )
        .withColumn(
            "running_revenue",
            F.sum("revenue").over(cumulative_window).cast(MONEY_TOTAL),
        )
    )


def get_top_products(sales: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the top products by revenue for each month and category, with their share of the group's revenue."""
    group_cols = ["month", "product_category"]
    grouped_sales = sales.groupBy(
        month_of("business_date").alias("month"), "product_category", "product_id"
    )
    per_product = checkpoint(
        grouped_sales.agg(
            sum_money("price").alias("revenue"), F.count("*").alias("item_count")
        )
    )
    totals = per_product.groupBy(*group_cols).agg(
        F.sum("revenue").alias("category_revenue")
    )
    top_products = get_top_n_per_group(
        per_product,
        group_cols,
        [F.desc("revenue"), F.asc("product_id")],
        top_n,
        "product_rank",
    )
    share = safe_divide(F.col("revenue"), F.col("category_revenue")).alias(
        "category_share"
    )
    return top_products.join(totals, group_cols).select(
        *group_cols, "product_rank", "product_id", "revenue", "item_count", share
    )


def compute_product_concentration(sold_items: DataFrame) -> DataFrame:
    """Rank all products by revenue and compute the cumulative revenue share at each rank."""
    revenue = F.col("revenue")
    per_product = checkpoint(
        sold_items.groupBy("product_id").agg(sum_money("price").alias("revenue"))
    )
    ranked_products = add_preceding_aggregates(
        per_product,
        [],
        [revenue.desc(), F.asc("product_id")],
        sums={"ahead": F.lit(1), "revenue_ahead": revenue},
    )
    cumulative_revenue = (F.col("revenue_ahead") + revenue).cast(MONEY_TOTAL)
    return ranked_products.select(
        "product_id",
        "revenue",
        (F.col("ahead") + 1).alias("product_rank"),
        cumulative_revenue.alias("cumulative_revenue"),
        safe_divide(cumulative_revenue, per_product.agg(F.sum(revenue)).scalar()).alias(
            "cumulative_share"
        ),
    )


def compute_monthly_payment_mix(payments: DataFrame) -> DataFrame:
    """Aggregate value, orders and installments by month and payment type. Null types form their own group."""
    per_type = payments.groupBy(
        month_of("business_date").alias("month"), "payment_type"
    ).agg(
        F.count("*").alias("payment_count"),
        F.count_distinct("order_id").alias("order_count"),
        sum_money("payment_value").alias("total_value"),
        F.avg("payment_installments").alias("mean_installments"),
    )
    share = safe_divide(
        F.col("total_value"), F.sum("total_value").over(Window.partitionBy("month"))
    )
    return per_type.select(
        *per_type.drop("mean_installments").columns,
        share.alias("value_share"),
        "mean_installments"
    )


def compute_freight_by_route(shop: Shop) -> DataFrame:
    """Compute the freight-to-revenue ratio by seller state and customer state. Unknown states are null."""
    orders = shop.revenue_orders().join(shop.customers, "customer_id", "left")
    return (
        shop.order_items.join(shop.sellers, "seller_id", "left")
        .join(orders, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.count("*").alias("item_count"),
            F.count_distinct("order_id").alias("order_count"),
            sum_money("price").alias("revenue"),
            sum_money("freight_value").alias("freight"),
        )
        .withColumn("freight_ratio", safe_divide(F.col("freight"), F.col("revenue")))
    )

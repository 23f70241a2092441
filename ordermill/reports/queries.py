"""Report queries that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.dates import HISTORY, Dates
from ordermill.plans import catalog, gold, silver
from ordermill.reports import (
    baskets,
    customers,
    delivery,
    revenue,
    reviews,
    sellers,
    sketches,
)
from ordermill.session import new_scratch_path
from ordermill.sources.folder import read_bronze, read_shop


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average order value per month."""
    return revenue.compute_monthly_order_value(_read_sales(spark, data_dir))


def revenue_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue and exact order counts by month, year and category, with subtotals."""
    return revenue.build_calendar_rollup(
        _read_sales(spark, data_dir), gold.dim_date(read_bronze(spark, data_dir).loads)
    )


def category_revenue_trend(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Build a gap-filled daily revenue series per category, with 7-day rolling sum, growth and running total."""
    return revenue.compute_category_trend(
        gold.daily_revenue(_read_sales(spark, data_dir)), dates
    )


def top_products_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each month and category."""
    return revenue.get_top_products(_read_sales(spark, data_dir))


def product_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by revenue, with their cumulative share for Pareto analysis."""
    return revenue.compute_product_concentration(
        read_shop(spark, data_dir).sold_items()
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize payments by month and payment type."""
    return revenue.compute_monthly_payment_mix(
        silver.payments(read_bronze(spark, data_dir).snapshot())
    )


def freight_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the freight-to-revenue ratio for each route from seller state to customer state."""
    return revenue.compute_freight_by_route(read_shop(spark, data_dir))


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's revenue, on-time performance and reviews."""
    return sellers.build_scorecard(read_shop(spark, data_dir))


def seller_history_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seller's point-in-time delivery history as of purchase, for each order and seller."""
    return sellers.compute_history_at_purchase(read_shop(spark, data_dir))


def late_delivery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the late delivery rate per month and customer state."""
    orders = silver.orders(read_bronze(spark, data_dir).snapshot())
    return delivery.compute_late_rates(orders, read_shop(spark, data_dir).customers)


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of delivery time per customer state."""
    return delivery.compute_duration_percentiles(read_shop(spark, data_dir))


def open_order_backlog(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Count the undelivered and overdue orders at the end of each day."""
    return delivery.compute_backlog(read_shop(spark, data_dir), dates)


def latest_review_per_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid review for each existing order."""
    shop = read_shop(spark, data_dir)
    return reviews.get_latest_reviews(shop.order_reviews).join(
        shop.orders.select("order_id"), "order_id"
    )


def review_score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores by the number of days an order was early or late."""
    return reviews.compute_scores_by_lateness(read_shop(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly cohort who order again in later months."""
    return customers.compute_cohort_retention(read_shop(spark, data_dir))


def customer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(
        customers.compute_rfm_metrics(read_shop(spark, data_dir))
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders, with their lift."""
    return baskets.find_product_pairs(
        baskets.get_basket_products(read_shop(spark, data_dir))
    )


def copurchase_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into families, the connected components of the co-purchase graph."""
    return baskets.find_product_families(
        baskets.get_basket_products(read_shop(spark, data_dir))
    )


def copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank centrality of each product in the co-purchase graph."""
    return baskets.compute_centrality(
        baskets.get_basket_products(read_shop(spark, data_dir))
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers from stored sketches, per month and category and in total."""
    table = sketches.customer_sketch_table(
        spark, new_scratch_path(spark, "customer-sketches")
    )
    table.overwrite(
        sketches.customer_sketches(
            read_shop(spark, data_dir), _read_dim_product(spark, data_dir)
        )
    )
    return sketches.estimate_distinct_customers(table.read())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles for each category in bounded memory."""
    return sketches.estimate_price_quantiles(
        read_shop(spark, data_dir).order_items, _read_dim_product(spark, data_dir)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent products and sellers in raw Bronze items, using bounded memory."""
    return sketches.estimate_frequent_values(
        read_bronze(spark, data_dir).order_items, ["product_id", "seller_id"]
    )


def _read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.sales(read_bronze(spark, data_dir).snapshot())


def _read_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.dim_product(read_bronze(spark, data_dir).current_catalog())

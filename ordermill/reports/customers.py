"""Retention and value of customers. A customer is a ``customer_unique_id``, never a per-order record."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.functions.calendar import day_of, month_of, calendar_months_between
from ordermill.functions.commerce import sum_money, safe_divide
from ordermill.operators.ordered import compute_value_positions
from ordermill.schemas import MONEY_TOTAL
from ordermill.session import checkpoint
from ordermill.sources.shop import Shop

SCORE_LEVELS = 5


def compute_cohort_retention(shop: Shop) -> DataFrame:
    """Compute monthly active customers and retention for each cohort, defined by month of first purchase."""
    customer_months = (
        shop.revenue_orders()
        .join(shop.customers, "customer_id")
        .select(
            "customer_unique_id", month_of("order_purchase_timestamp").alias("month")
        )
        .distinct()
    )
    # In both windows, a partition holds at most one row per calendar month.
    cohorts = (
        customer_months.withColumn(
            "cohort_month",
            F.min("month").over(Window.partitionBy("customer_unique_id")),
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("month", "cohort_month").alias("months_since"),
        )
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
    )
    return cohorts.withColumn(
        "retention", safe_divide(F.col("active_customers"), F.col("cohort_size"))
    )


def compute_rfm_metrics(shop: Shop) -> DataFrame:
    """Compute days since last order, order count and revenue for each customer with sold items."""
    purchase_date = day_of("order_purchase_timestamp")
    as_of_date = shop.orders.agg(F.max(purchase_date)).scalar()
    order_totals = shop.order_items.groupBy("order_id").agg(
        F.sum("price").alias("price")
    )
    return (
        shop.revenue_orders()
        .join(order_totals, "order_id")
        .join(shop.customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(
            F.max(purchase_date).alias("last"),
            F.count("*").alias("order_count"),
            sum_money("price").alias("revenue"),
        )
        .select(
            "customer_unique_id",
            F.datediff(as_of_date, "last").alias("recency_days"),
            "order_count",
            "revenue",
        )
    )


def compute_rfm_scores(metrics: DataFrame) -> DataFrame:
    """Score each RFM metric from 1 to 5 by the share of customers ranked strictly lower. Ties get the same score."""
    higher_is_better = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "revenue_score": F.col("revenue"),
    }
    metrics = checkpoint(metrics)
    values = metrics.select(
        [
            value.cast(MONEY_TOTAL).alias(name)
            for name, value in higher_is_better.items()
        ]
    )
    # Find the minimum value for each metric and score. Safe to collect: at most fifteen rows.
    thresholds = (
        compute_value_positions(
            values.unpivot([], None, "measure", "value"), ["measure"], "value"
        )
        .groupBy(
            "measure",
            F.expr(f"1 + {SCORE_LEVELS} * smaller_count DIV group_size").alias("score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )

    def score_metric(name: str) -> Column:
        eligible_scores = [
            F.when(higher_is_better[name] >= row.lowest, row.score)
            for row in thresholds
            if row.measure == name
        ]
        return F.array_max(F.array(F.lit(1), *eligible_scores))

    return metrics.withColumns({name: score_metric(name) for name in higher_is_better})

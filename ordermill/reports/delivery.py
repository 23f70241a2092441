"""Delivery reports: duration percentiles, late delivery rates and open order backlog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.functions.calendar import (
    SECONDS_PER_DAY,
    day_of,
    month_of,
    seconds_between,
)
from ordermill.functions.commerce import is_late, safe_divide
from ordermill.operators.combine import sum_by_key
from ordermill.operators.ordered import compute_value_positions
from ordermill.sources.shop import Shop

PERCENTILES = {"median_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}


def compute_late_rates(silver_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute the late delivery rate per month and customer state, among orders whose lateness is known."""
    late_flag = is_late("delivered_at", "estimated_delivery_at")
    return (
        silver_orders.join(customers, "customer_id", "left")
        .groupBy(month_of("business_date").alias("month"), "customer_state")
        .agg(
            F.count("*").alias("order_count"),
            F.count(late_flag).alias("judged_orders"),
            F.count_if(late_flag).alias("late_orders"),
        )
        .withColumn(
            "late_rate", safe_divide(F.col("late_orders"), F.col("judged_orders"))
        )
    )


def compute_duration_percentiles(shop: Shop) -> DataFrame:
    """Compute exact, linearly interpolated percentiles of days from purchase to delivery, per customer state.

    Avoids Spark's built-in exact percentile, which would hold all of a state's durations in one task.
    """
    durations = (
        shop.orders.withColumn(
            "seconds",
            seconds_between(
                "order_delivered_customer_date", "order_purchase_timestamp"
            ),
        )
        .filter((F.col("order_status") == "delivered") & (F.col("seconds") >= 0))
        .join(shop.customers, "customer_id", "left")
    )

    def get_days_at(position: Column) -> Column:
        offset = position - F.col("smaller_count")
        seconds = F.max(
            F.when((offset >= 0) & (offset < F.col("value_count")), F.col("seconds"))
        )
        return seconds.cast("double") / SECONDS_PER_DAY

    def interpolate_percentile(quantile: float) -> Column:
        position = (F.col("group_size") - 1) * quantile
        lower = get_days_at(F.floor(position))
        upper = get_days_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return (
        compute_value_positions(durations, ["customer_state"], "seconds")
        .groupBy("customer_state")
        .agg(
            F.max("group_size").alias("order_count"),
            *[
                interpolate_percentile(quantile).alias(name)
                for name, quantile in PERCENTILES.items()
            ],
        )
    )


def compute_backlog(shop: Shop, dates: Dates) -> DataFrame:
    """Count the open and overdue orders at the end of each date in a range.

    Each order emits a +1 delta on its open date and a -1 delta on its delivery date, which avoids
    exploding it into one row per day. The running sum has one row per date.
    """
    delivery_date = day_of("order_delivered_customer_date")
    estimated_date = day_of("order_estimated_delivery_date")
    open_date = F.greatest(day_of("order_purchase_timestamp"), F.lit(dates.first))
    overdue_date = F.when(
        estimated_date.isNotNull(), F.greatest(open_date, F.date_add(estimated_date, 1))
    )
    start_dates = {"open_orders": open_date, "overdue_orders": overdue_date}

    def build_delta(metric: str, day: Column, delta: int) -> Column:
        start = start_dates[metric]
        enters_backlog = start.isNotNull() & (
            delivery_date.isNull() | (start < delivery_date)
        )
        delta_cols = [
            F.lit(delta if name == metric else 0).alias(name) for name in start_dates
        ]
        return F.struct(F.when(enters_backlog, day).alias("calendar_date"), *delta_cols)

    deltas = [
        build_delta(name, day, delta)
        for name, start in start_dates.items()
        for day, delta in ((start, 1), (delivery_date, -1))
    ]
    eligible_orders = shop.revenue_orders().filter(
        (F.col("order_status") != "delivered") | delivery_date.isNotNull()
    )
    daily_deltas = sum_by_key(
        ["calendar_date"],
        dates.to_frame(shop.orders.sparkSession, "calendar_date"),
        eligible_orders.select(F.inline(F.array(*deltas))).filter(
            F.col("calendar_date") <= dates.last
        ),
    )
    return daily_deltas.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("calendar_date"))
            for name in start_dates
        }
    )

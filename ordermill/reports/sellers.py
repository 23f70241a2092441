"""Seller performance metrics, both overall and as of each purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.commerce import is_late, sum_money, safe_divide
from ordermill.operators.combine import join_lookup
from ordermill.operators.ordered import add_preceding_aggregates
from ordermill.reports.reviews import get_latest_reviews
from ordermill.session import checkpoint
from ordermill.sources.shop import Shop


def build_scorecard(shop: Shop) -> DataFrame:
    """Aggregate revenue, missed shipping limits, late deliveries and reviews per seller, counting each order once."""
    orders = shop.revenue_orders().join(
        get_latest_reviews(shop.order_reviews), "order_id", "left"
    )
    per_order = (
        join_lookup(shop.order_items, orders, ["order_id"], "inner")
        .groupBy(
            "order_id", "seller_id", is_late().cast("int").alias("late"), "review_score"
        )
        .agg(
            F.sum("price").alias("price"),
            F.count_if(
                F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
            ).alias("missed"),
        )
    )
    return per_order.groupBy("seller_id").agg(
        sum_money("price").alias("revenue"),
        F.count("*").alias("order_count"),
        F.sum("missed").alias("missed_limit_items"),
        F.avg("late").alias("late_rate"),
        F.avg("review_score").alias("mean_review_score"),
    )


def compute_history_at_purchase(shop: Shop) -> DataFrame:
    """For each order and seller, summarize the seller's other deliveries completed before the purchase.

    This gives as-of join semantics without a range join. Purchases and deliveries form one event timeline
    per seller, and each purchase takes the running totals of the preceding events.
    """
    timeline = add_preceding_aggregates(
        checkpoint(_events(shop)),
        ["seller_id"],
        [F.col("at"), F.col("is_delivery"), F.col("order_id")],
        sums={
            "deliveries": F.col("is_delivery").cast("int"),
            "late_deliveries": F.col("late"),
        },
        maxima={"last_delivery_at": F.when(F.col("is_delivery"), F.col("at"))},
    )
    state = F.struct("at", "late", "deliveries", "late_deliveries", "last_delivery_at")
    per_order = timeline.groupBy("order_id", "seller_id").agg(
        F.max(F.when(~F.col("is_delivery"), state)).alias("purchase"),
        F.max(F.when(F.col("is_delivery"), state)).alias("delivery"),
    )

    # Bad data can date an order's delivery before its purchase. Exclude that delivery from the order's own history.
    purchase = F.col("purchase")
    own_delivery = F.when(
        F.col("delivery.at") < F.col("purchase.at"), F.col("delivery")
    )
    prior_deliveries = purchase["deliveries"] - own_delivery.isNotNull().cast("int")
    prior_late = purchase["late_deliveries"] - F.coalesce(
        own_delivery["late"], F.lit(0)
    )
    own_delivery_is_latest = own_delivery["deliveries"] == prior_deliveries
    return per_order.select(
        "order_id",
        "seller_id",
        prior_deliveries.alias("prior_deliveries"),
        prior_late.alias("prior_late"),
        safe_divide(prior_late, prior_deliveries).alias("prior_late_rate"),
        F.when(own_delivery_is_latest, own_delivery)
        .otherwise(purchase)["last_delivery_at"]
        .alias("last_delivery_at"),
    )


def _events(shop: Shop) -> DataFrame:
    purchase = F.struct(
        F.col("order_purchase_timestamp").alias("at"),
        F.lit(False).alias("is_delivery"),
        F.lit(0).alias("late"),
    )
    delivery = F.struct(
        F.col("order_delivered_customer_date").alias("at"),
        F.lit(True).alias("is_delivery"),
        is_late().cast("int").alias("late"),
    )
    sales = (
        shop.order_items.select("order_id", "seller_id")
        .distinct()
        .join(shop.orders, "order_id")
    )
    return sales.select(
        "order_id", "seller_id", F.inline(F.array(purchase, delivery))
    ).filter(F.col("late").isNotNull())

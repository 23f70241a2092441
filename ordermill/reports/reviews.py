"""Deduplication of the review table, which has no primary key, and review scores by delivery delay."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.calendar import day_of, latest_first_sort_key
from ordermill.functions.commerce import has_low_score, has_valid_score, is_late
from ordermill.functions.text import blank_to_null
from ordermill.sources.shop import Shop


def get_latest_reviews(reviews: DataFrame) -> DataFrame:
    """Return each order's most recently answered review and distinct review count, ignoring invalid scores."""
    message = F.col("review_comment_message")
    sort_key = F.struct(
        latest_first_sort_key("review_answer_timestamp"),
        latest_first_sort_key("review_creation_date"),
        "review_id",
        "review_score",
        message.isNull(),
        message,
        "review_answer_timestamp",
    )
    per_review = (
        reviews.filter(has_valid_score())
        .groupBy("order_id", "review_id")
        .agg(F.min(sort_key).alias("best"))
    )
    per_order = per_review.groupBy("order_id").agg(
        F.min("best").alias("best"), F.count("*").alias("review_count")
    )
    return per_order.select(
        "order_id",
        "best.review_id",
        "best.review_score",
        blank_to_null(F.col("best.review_comment_message")).alias("review_comment"),
        F.col("best.review_answer_timestamp").alias("answered_at"),
        "review_count",
    )


def compute_scores_by_lateness(shop: Shop) -> DataFrame:
    """Aggregate review scores by ``days_late``, which is negative for early deliveries."""
    days_late = F.datediff(
        day_of("order_delivered_customer_date"), day_of("order_estimated_delivery_date")
    )
    return (
        shop.orders.filter(is_late().isNotNull())
        .join(get_latest_reviews(shop.order_reviews), "order_id", "left")
        .groupBy(days_late.alias("days_late"))
        .agg(
            F.count("*").alias("order_count"),
            F.count("review_score").alias("reviewed_orders"),
            F.avg("review_score").alias("mean_score"),
            F.avg(has_low_score().cast("int")).alias("low_score_share"),
        )
    )

"""Streaming jobs for review score metrics and unreviewed deliveries."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.dates import Dates
from ordermill.functions.calendar import day_of
from ordermill.functions.commerce import has_low_score
from ordermill.functions.text import as_text, record_key, row_checksum
from ordermill.jobs.stream_loads import StreamLoads
from ordermill.operators.combine import stack
from ordermill.operators.validation import ValidationRule, first_failure_reason
from ordermill.schemas import ORDER_REVIEWS, TEXT, TIMESTAMP_NTZ
from ordermill.session import run_concurrently
from ordermill.storage.logs import BatchTable, keep_latest_batch_per
from ordermill.storage.warehouse import QUARANTINE_SCHEMA, Warehouse
from ordermill.streaming.runner import start_foreach_batch

REVIEW_RULES = (
    ValidationRule("missing review_score", "review_score IS NULL"),
    ValidationRule(
        "invalid review_score", "CAST(review_score AS int) NOT BETWEEN 1 AND 5"
    ),
    ValidationRule(
        "missing review_answer_timestamp", "review_answer_timestamp IS NULL"
    ),
)
REVIEW_WINDOW_DAYS = 7

_SCORES_SCHEMA = {
    "answer_date": "date",
    "review_count": "bigint",
    "low_score_count": "bigint",
    "mean_score": "double",
}
_DELIVERY_EVENTS_SCHEMA = {
    "order_id": TEXT,
    "customer_id": TEXT,
    "delivered_at": TIMESTAMP_NTZ,
    "due_at": TIMESTAMP_NTZ,
    "reviewed": "boolean",
}


class ReviewScores:
    """Ingests a review stream into Bronze and maintains deduplicated score metrics per answer date.

    Duplicates of a row share its date, so recomputing a batch's dates from Bronze finds them all
    without keeping every review in streaming state.
    """

    def __init__(self, warehouse: Warehouse):
        self._spark = spark = warehouse.spark
        self.bronze = StreamLoads(warehouse, ORDER_REVIEWS)
        self.quarantine = BatchTable(
            spark,
            f"{warehouse.root}/silver/review_quarantine",
            QUARANTINE_SCHEMA,
            ("record_key",),
        )
        path = f"{warehouse.root}/gold/review_scores"
        self._scores = BatchTable(
            spark,
            path,
            _SCORES_SCHEMA,
            ("answer_date",),
            keep_latest_batch_per("answer_date"),
        )
        self._progress = f"{warehouse.root}/progress/review_scores"

    def start(self, reviews: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on typed shop reviews. Unanswered reviews use their creation date as the business date."""
        business_date = F.coalesce(
            day_of("review_answer_timestamp"),
            day_of("review_creation_date"),
            F.current_date(),
        )
        raw_reviews = reviews.select(
            *as_text(ORDER_REVIEWS.columns), business_date.alias("_business_date")
        )
        return start_foreach_batch(raw_reviews, self._refresh, self._progress, interval)

    def result(self) -> DataFrame:
        """Return the current review count, low-score count and mean score of distinct valid reviews per answer date."""
        return self._scores.read()

    def _refresh(self, batch_df: DataFrame, batch_id: int) -> None:
        validated = self.bronze.land(batch_df, batch_id).select(
            F.col("_business_date").alias("business_date"),
            F.lit("review").alias("entity"),
            record_key("order_id", "review_id").alias("record_key"),
            first_failure_reason(REVIEW_RULES).alias("failure_reason"),
            F.col("_loaded_at").alias("loaded_at"),
        )
        is_valid = F.col("failure_reason").isNull()
        metrics = self._figures(
            Dates.found_in(validated.filter(is_valid), "business_date")
        )
        outputs = [
            (self.quarantine, validated.filter(~is_valid)),
            (self._scores, metrics),
        ]
        run_concurrently(
            self._spark,
            [partial(table.write_batch, df, batch_id) for table, df in outputs],
        )

    def _figures(self, dates: Dates) -> DataFrame:
        valid_reviews = self.bronze.rows.read(dates).filter(
            first_failure_reason(REVIEW_RULES).isNull()
        )
        deduplicated = valid_reviews.select(
            F.col("_business_date").alias("answer_date"),
            F.col("review_score").cast("int"),
            row_checksum(ORDER_REVIEWS.columns),
        ).distinct()
        return deduplicated.groupBy("answer_date").agg(
            F.count("*").alias("review_count"),
            F.count_if(has_low_score()).alias("low_score_count"),
            F.avg("review_score").alias("mean_score"),
        )


class UnreviewedDeliveries:
    """Finds deliveries with no review within a week, allowing arbitrarily late data on either stream.

    A delivery's review window overlaps two fixed weekly buckets. It contains a review if the first
    bucket's last review is not before the delivery, or the second bucket's first review is not after
    the deadline. The streams can therefore be joined through an aggregation with one small state row
    per order and week, regardless of how many reviews an order has.
    """

    def __init__(self, warehouse: Warehouse):
        path = f"{warehouse.root}/gold/delivery_events"
        self._events = BatchTable(
            warehouse.spark, path, _DELIVERY_EVENTS_SCHEMA, ("order_id",)
        )
        self._progress = f"{warehouse.root}/progress/unreviewed_deliveries"

    def start(
        self, orders: DataFrame, reviews: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on streams of typed shop orders and reviews."""
        delivered_col = "order_delivered_customer_date"
        answered_col = "review_answer_timestamp"
        deliveries = orders.filter(
            (F.col("order_status") == "delivered") & F.col(delivered_col).isNotNull()
        ).select(
            "order_id",
            F.explode(
                F.array(_week_bucket(delivered_col), _week_bucket(delivered_col) + 1)
            ).alias("week"),
            "customer_id",
            delivered_col,
        )
        answers = reviews.filter(F.col(answered_col).isNotNull()).select(
            "order_id", _week_bucket(answered_col).alias("week"), answered_col
        )
        in_review_window = (F.col("last_answer") >= F.col("delivered_at")) & (
            F.col("first_answer") <= F.col("due_at")
        )
        events = (
            stack([deliveries, answers])
            .groupBy("order_id", "week")
            .agg(
                F.max("customer_id").alias("customer_id"),
                F.max(delivered_col).alias("delivered_at"),
                F.min(answered_col).alias("first_answer"),
                F.max(answered_col).alias("last_answer"),
            )
            .filter(F.col("delivered_at").isNotNull())
            .withColumn(
                "due_at",
                F.col("delivered_at") + F.make_dt_interval(F.lit(REVIEW_WINDOW_DAYS)),
            )
            .withColumn("reviewed", F.coalesce(in_review_window, F.lit(False)))
        )
        return start_foreach_batch(
            events,
            self._events.write_batch,
            self._progress,
            interval,
            output_mode="update",
        )

    def result(self) -> DataFrame:
        """Return deliveries with no review in their window so far, including those whose window is still open."""
        deliveries = self._events.read().groupBy(
            "order_id", "customer_id", "delivered_at", "due_at"
        )
        return (
            deliveries.agg(F.bool_or("reviewed").alias("reviewed"))
            .filter("NOT reviewed")
            .drop("reviewed")
        )


def _week_bucket(timestamp_col: str) -> Column:
    return F.floor(F.unix_date(day_of(timestamp_col)) / REVIEW_WINDOW_DAYS)

"""Run each streaming job over a data directory's full history, writing to a new scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.jobs.transform import store_dim_product
from ordermill.sources.folder import read_bronze, read_shop
from ordermill.storage.warehouse import create_scratch_warehouse
from ordermill.streaming.landing import OrderLanding
from ordermill.streaming.layers import FactRefresh, LatestOrders
from ordermill.streaming.reviews import ReviewScores, UnreviewedDeliveries
from ordermill.streaming.runner import replay
from ordermill.streaming.sales import HourlyOrders, LiveRevenue


def stream_orders_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of orders into Bronze in micro-batches and return the committed rows."""
    job = OrderLanding(create_scratch_warehouse(spark))
    job.start(_replay_orders(spark, data_dir)).awaitTermination()
    return job.result()


def stream_latest_order_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest valid version of each order from a stream of Bronze rows."""
    job = LatestOrders(create_scratch_warehouse(spark))
    job.start(
        replay(read_bronze(spark, data_dir).orders, "_loaded_at")
    ).awaitTermination()
    return job.result()


def stream_commit_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a date's facts as each commit record arrives, and return the final state of each date."""
    bronze = read_bronze(spark, data_dir)
    job = FactRefresh(create_scratch_warehouse(spark, bronze))
    job.start(replay(bronze.loads, "_loaded_at")).awaitTermination()
    return job.result()


def stream_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily revenue by category from separate streams of orders and items."""
    warehouse = create_scratch_warehouse(spark)
    store_dim_product(warehouse, read_bronze(spark, data_dir).current_catalog())
    items = replay(read_shop(spark, data_dir).order_items, "shipping_limit_date")
    job = LiveRevenue(warehouse)
    job.start(_replay_orders(spark, data_dir), items).awaitTermination()
    return job.result()


def stream_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of reviews into Bronze and maintain score metrics per answer date."""
    job = ReviewScores(create_scratch_warehouse(spark))
    job.start(_replay_reviews(spark, data_dir)).awaitTermination()
    return job.result()


def stream_hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a stream of orders in one-hour windows that slide every fifteen minutes."""
    job = HourlyOrders(create_scratch_warehouse(spark))
    job.start(_replay_orders(spark, data_dir)).awaitTermination()
    return job.result()


def stream_unreviewed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streams of orders and reviews to find deliveries with no review within a week."""
    job = UnreviewedDeliveries(create_scratch_warehouse(spark))
    job.start(
        _replay_orders(spark, data_dir), _replay_reviews(spark, data_dir)
    ).awaitTermination()
    return job.result()


def _replay_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(read_shop(spark, data_dir).orders, "order_purchase_timestamp")


def _replay_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return replay(read_shop(spark, data_dir).order_reviews, "review_answer_timestamp")

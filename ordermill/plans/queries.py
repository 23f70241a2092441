"""Queries that compute each layer from a data directory's Bronze tables without persisting results."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.operators.validation import EntitySpec
from ordermill.plans import catalog, gold, silver
from ordermill.sources.folder import read_bronze

MID_2018 = datetime(2018, 7, 1, tzinfo=UTC)


def current_load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze orders that feed Silver: the latest committed load for each date."""
    return read_bronze(spark, data_dir).snapshot().orders


def latest_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of both sheets in the latest committed catalog."""
    return read_bronze(spark, data_dir).current_catalog()


def orders_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current orders with parsed timestamps, before validation. Unparseable values become null."""
    return _typed(silver.ORDER, read_bronze(spark, data_dir).snapshot().orders)


def order_items_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current items with parsed item number, price and freight, before validation."""
    return _typed(silver.ITEM, read_bronze(spark, data_dir).snapshot().order_items)


def payments_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current payments with parsed sequence number, installments and value, before validation."""
    return _typed(
        silver.PAYMENT, read_bronze(spark, data_dir).snapshot().order_payments
    )


def orders_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current order with its rank among duplicates and its first failed rule."""
    validated = silver.validate_orders(read_bronze(spark, data_dir).snapshot())
    return _select_validation_results(
        validated, "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    )


def order_items_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current item with its rank among duplicates and its first failed rule."""
    validated = silver.validate_order_items(read_bronze(spark, data_dir).snapshot())
    return _select_validation_results(
        validated, "order_id", "order_item_id", "product_id", "price", "freight_value"
    )


def payments_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every current payment with its rank among duplicates and its first failed rule."""
    validated = silver.validate_payments(read_bronze(spark, data_dir).snapshot())
    return _select_validation_results(
        validated, "order_id", "payment_sequential", "payment_type", "payment_value"
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog's products, deduplicated by ID."""
    return catalog.products(read_bronze(spark, data_dir).current_catalog())


def silver_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current catalog's category translations, deduplicated by name."""
    return catalog.get_category_translations(
        read_bronze(spark, data_dir).current_catalog()
    )


def daily_revenue_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily revenue report with a single join to the product dimension and register it as a temp view."""
    report = gold.daily_revenue(gold.sales(read_bronze(spark, data_dir).snapshot()))
    report.createOrReplaceTempView(gold.REPORT_NAME)
    return report


def report_as_of(
    spark: SparkSession, data_dir: str, timestamp: datetime = MID_2018
) -> DataFrame:
    """Return the daily revenue report that a full rebuild would have produced at ``timestamp``."""
    return gold.daily_revenue(
        gold.sales(read_bronze(spark, data_dir).as_of(timestamp).snapshot())
    )


def _typed(entity: EntitySpec, df: DataFrame) -> DataFrame:
    return entity.typed(df).select(entity.output_columns())


def _select_validation_results(validated: DataFrame, *raw_columns: str) -> DataFrame:
    business_date = F.col("_business_date").alias("business_date")
    return validated.select(
        business_date, *raw_columns, F.col("occurrence").cast("int"), "failure_reason"
    )

"""Queries that read and validate the landing files in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.dates import HISTORY, Dates
from ordermill.operators.combine import join_lookup
from ordermill.schemas import ORDER_REVIEWS
from ordermill.session import checkpoint
from ordermill.sources import deliveries, workbooks
from ordermill.sources.folder import read_landing_files, read_shop
from ordermill.sources.shop import extract_children, extract_orders


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery has all six files with exactly the expected headers."""
    return deliveries.check_headers(
        deliveries.filter_delivery_files(read_landing_files(spark, data_dir))
    )


def csv_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each file that violate field count, type, not-null or primary key constraints."""
    files = deliveries.filter_delivery_files(read_landing_files(spark, data_dir))
    return deliveries.violations(deliveries.records(files))


def csv_reviews_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed rows from review files with no violations, preserving comments verbatim."""
    files = deliveries.filter_delivery_files(read_landing_files(spark, data_dir))
    records = checkpoint(
        deliveries.records(files.filter(F.col("dataset") == ORDER_REVIEWS.name))
    )
    valid_records = records.join(
        deliveries.violations(records), "delivery", "left_anti"
    )
    return deliveries.parse_typed_rows(valid_records, ORDER_REVIEWS)


def workbook_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each catalog workbook is readable and has both sheets with exactly the expected headers."""
    files = workbooks.filter_workbook_files(read_landing_files(spark, data_dir))
    return workbooks.check_sheets(workbooks.decode(files))


def workbook_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows from both sheets of every valid workbook, with cell values as strings."""
    files = workbooks.filter_workbook_files(read_landing_files(spark, data_dir))
    cells = checkpoint(workbooks.decode(files))
    return join_lookup(
        workbooks.extract_sheet_rows(cells),
        workbooks.get_valid_files(cells),
        ["file_path"],
        "left_semi",
    )


def child_day_extract(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Extract the items of orders purchased on ``dates`` as Bronze string columns, with each order's business date."""
    shop = read_shop(spark, data_dir)
    return extract_children(shop.order_items, extract_orders(shop.orders, dates))

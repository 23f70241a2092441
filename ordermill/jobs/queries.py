"""Run the write jobs on a data directory. Each uses a new scratch warehouse and returns the stored result."""

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordermill.dates import BUSIEST_DATE, HISTORY, Dates
from ordermill.functions.commerce import sum_money
from ordermill.jobs import daily, recovery, release, transform, upsert
from ordermill.jobs.build import Build
from ordermill.jobs.catalog_ingest import copy_current_catalog, ingest_workbooks
from ordermill.jobs.compaction import compact_bronze
from ordermill.jobs.delivery_load import DeliveryStore
from ordermill.jobs.extract import committed_row_counts, extract_shop
from ordermill.operators.combine import stack
from ordermill.plans import gold, silver
from ordermill.plans.bronze import Bronze
from ordermill.quality import fingerprint
from ordermill.schemas import MONEY_TOTAL
from ordermill.session import (
    apply_defaults,
    checkpoint,
    run_concurrently,
    new_scratch_path,
)
from ordermill.sources.folder import read_bronze, read_landing_files, read_shop
from ordermill.sources.workbooks import filter_workbook_files
from ordermill.storage.tables import DatePartitionedTable
from ordermill.storage.warehouse import (
    PUBLIC_TABLES,
    Warehouse,
    create_scratch_warehouse,
)


def run_business_date(
    spark: SparkSession, data_dir: str, business_date: date = BUSIEST_DATE
) -> DataFrame:
    """Process one business date through Bronze, Silver and Gold and return its published report."""
    warehouse = create_scratch_warehouse(
        spark, read_bronze(spark, data_dir).catalog_only()
    )
    daily.run_day(warehouse, read_shop(spark, data_dir), business_date)
    return warehouse.report()


def backfill_date_range(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Backfill a date range from the shop and return the stored row counts and revenue per date."""
    warehouse = create_scratch_warehouse(
        spark, read_bronze(spark, data_dir).catalog_only()
    )
    daily.backfill(warehouse, read_shop(spark, data_dir), dates.first, dates.last)
    return daily.summarize_stored_dates(warehouse, dates)


def shop_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV deliveries from the landing zone and return the outcome and row count per delivery and dataset."""
    store = DeliveryStore(spark, new_scratch_path(spark, "deliveries"))
    return store.load(read_landing_files(spark, data_dir)).drop("problem")


def shop_extract_to_bronze(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Extract shop data to Bronze, one load per date, and return the committed row counts."""
    warehouse = create_scratch_warehouse(spark)
    extract_shop(warehouse, read_shop(spark, data_dir), dates)
    return committed_row_counts(warehouse).drop("loaded_at")


def catalog_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks from the landing zone on top of the existing catalogs and return each workbook's outcome."""
    warehouse = create_scratch_warehouse(spark, read_bronze(spark, data_dir))
    return ingest_workbooks(
        warehouse, filter_workbook_files(read_landing_files(spark, data_dir))
    )


def restart_after_stop(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Rerun only the dates with an incomplete extract and return a summary of their stored data."""
    warehouse = create_scratch_warehouse(spark, read_bronze(spark, data_dir))
    resumed_df = recovery.resume(warehouse, read_shop(spark, data_dir), dates)
    return resumed_df.join(
        daily.summarize_stored_dates(warehouse, dates), "business_date"
    )


def replace_reloaded_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build from each date's first load, apply reloads, and return before/after totals per replaced date."""
    bronze = read_bronze(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, bronze)
    # Old loads may duplicate an order across dates. warehouse_checks reports this; it must not fail a replay.
    Build.of_loads(warehouse, bronze.oldest_loads(), checked=False).run()
    return recovery.apply_reloads(warehouse, checked=False)


def release_quarantined_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build with the previous catalog, release items listed in the current one, and return the changes per date."""
    bronze = read_bronze(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, bronze)
    Build.of_loads(
        warehouse, bronze.current_loads(), bronze.previous_catalog(), checked=False
    ).run()
    return release.release_items(warehouse, checked=False)


def publish_named_tables(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Summarize each published table as read by a new session, before and after two more daily runs."""
    warehouse = Warehouse(
        spark, new_scratch_path(spark, "warehouse"), prefix=f"shop_{uuid.uuid4().hex}_"
    )
    shop = read_shop(spark, data_dir)
    copy_current_catalog(warehouse, read_bronze(spark, data_dir))
    daily.run_dates(warehouse, shop, Dates(set(dates) - {dates.last}))
    stats_before = _summarize_published_tables(spark.newSession(), warehouse.prefix)
    for business_date in (dates.last, BUSIEST_DATE):
        daily.run_day(warehouse, shop, business_date)
    stats_after = _summarize_published_tables(spark.newSession(), warehouse.prefix)
    return spark.createDataFrame(
        [
            (*old.name.split("."), old.rows, new.rows, old.revenue, new.revenue)
            for old, new in zip(stats_before, stats_after)
        ],
        "layer string, table_name string, rows_before bigint, rows_after bigint, "
        f"revenue_before {MONEY_TOTAL}, revenue_after {MONEY_TOTAL}",
    )


def star_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema and return its view of order items joined to date, product, customer and seller."""
    bronze = read_bronze(spark, data_dir)
    warehouse = create_scratch_warehouse(spark, bronze)
    snapshot = bronze.snapshot()
    dates = bronze.committed_dates()
    writes = [
        partial(transform.store_star, warehouse, snapshot, dates),
        partial(warehouse.orders.replace, silver.orders(snapshot), dates),
        partial(transform.store_dim_date, warehouse),
    ]
    run_concurrently(spark, writes)
    transform.rebuild_party_dimensions(warehouse, read_shop(spark, data_dir))
    return spark.table(warehouse.publish_star())


def report_after_catalog_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report with the previous catalog, then return it after refreshing only the product dimension."""
    bronze = read_bronze(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    transform.store_star(
        warehouse,
        bronze.snapshot(catalog=bronze.previous_catalog()),
        bronze.committed_dates(),
    )
    view_name = warehouse.publish_report()
    transform.store_dim_product(warehouse, bronze.current_catalog())
    return spark.table(view_name)


def rerun_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check idempotency by building the star schema twice in one warehouse and comparing report fingerprints per date."""
    bronze = read_bronze(spark, data_dir)
    snapshot = bronze.snapshot()
    dates = bronze.committed_dates()
    warehouse = create_scratch_warehouse(spark)
    transform.store_star(warehouse, snapshot, dates)
    before_df = checkpoint(fingerprint.compute_report_fingerprints(warehouse.report()))
    transform.store_star(warehouse, snapshot, dates)
    return fingerprint.compare_fingerprints(
        before_df, fingerprint.compute_report_fingerprints(warehouse.report())
    )


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed, validated and deduplicated orders from each date's current load."""
    bronze = read_bronze(spark, data_dir)
    return _write_and_read_back(
        create_scratch_warehouse(spark).orders, silver.orders(bronze.snapshot()), bronze
    )


def silver_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid items that reference an accepted order and a product in the catalog."""
    bronze = read_bronze(spark, data_dir)
    return _write_and_read_back(
        create_scratch_warehouse(spark).order_items,
        silver.order_items(bronze.snapshot()),
        bronze,
    )


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid payments that reference an accepted order."""
    bronze = read_bronze(spark, data_dir)
    return _write_and_read_back(
        create_scratch_warehouse(spark).payments,
        silver.payments(bronze.snapshot()),
        bronze,
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every rejected order, item and payment with its failure reason and a reference to its Bronze source."""
    bronze = read_bronze(spark, data_dir)
    return _write_and_read_back(
        create_scratch_warehouse(spark).quarantine,
        silver.validate_all(bronze.snapshot()).quarantine(),
        bronze,
    )


def fact_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table: one row per accepted item, with its order status and revenue flag."""
    bronze = read_bronze(spark, data_dir)
    return _write_and_read_back(
        create_scratch_warehouse(spark).facts, gold.facts(bronze.snapshot()), bronze
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dimension from the current catalog."""
    warehouse = create_scratch_warehouse(spark)
    transform.store_dim_product(
        warehouse, read_bronze(spark, data_dir).current_catalog()
    )
    return warehouse.dim_product.read()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension for 2016 to 2018, extended by full years to cover all Bronze loads."""
    warehouse = create_scratch_warehouse(spark, read_bronze(spark, data_dir))
    transform.store_dim_date(warehouse)
    return warehouse.dim_date.read()


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customer dimension: one row per unique customer, with their latest address."""
    warehouse = create_scratch_warehouse(spark)
    transform.store_dim_customer(warehouse, read_shop(spark, data_dir))
    return warehouse.dim_customer.read()


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the seller dimension, including unregistered sellers."""
    warehouse = create_scratch_warehouse(spark)
    facts_df = gold.facts(read_bronze(spark, data_dir).snapshot())
    transform.store_dim_seller(warehouse, read_shop(spark, data_dir), facts_df)
    return warehouse.dim_seller.read()


def bronze_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy Bronze without superseded or uncommitted loads and return the retained row counts per table and month."""
    return compact_bronze(read_bronze(spark, data_dir), create_scratch_warehouse(spark))


def upsert_latest_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all committed loads in two batches and return the latest valid row per item."""
    warehouse = create_scratch_warehouse(spark)
    upsert.merge_item_loads(warehouse, read_bronze(spark, data_dir), batches=2)
    items_df = upsert.get_latest_items_table(warehouse).read()
    return items_df.select(
        "order_id", "order_item_id", *items_df.drop("order_id", "order_item_id").columns
    )


def _summarize_published_tables(spark: SparkSession, prefix: str) -> list[Row]:
    """Return the row count of each public table, plus total revenue for the report, sorted by table name."""
    apply_defaults(spark)

    def summarize_table(table_name: str) -> DataFrame:
        revenue = (
            sum_money("revenue")
            if table_name.endswith(gold.REPORT_NAME)
            else F.lit(None).cast(MONEY_TOTAL)
        )
        agg_exprs = [
            F.lit(table_name).alias("name"),
            F.count("*").alias("rows"),
            revenue.alias("revenue"),
        ]
        return spark.table(prefix + table_name).agg(*agg_exprs)

    return sorted(stack(map(summarize_table, PUBLIC_TABLES)).collect())


def _write_and_read_back(
    table: DatePartitionedTable, df: DataFrame, bronze: Bronze
) -> DataFrame:
    table.replace(df, bronze.committed_dates())
    return table.read()

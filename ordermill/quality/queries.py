"""Data quality checks and audits for a data directory. Failures are returned as rows, never raised."""

from pyspark.sql import DataFrame, SparkSession

from ordermill.dates import HISTORY, Dates
from ordermill.functions.commerce import counts_as_revenue
from ordermill.operators.combine import stack
from ordermill.plans import catalog, gold, silver
from ordermill.plans.bronze import Snapshot
from ordermill.quality import assertions, loads, reconcile, rejects, shop
from ordermill.quality.catalog import audit_catalog, diff_versions
from ordermill.session import checkpoint
from ordermill.sources.folder import read_bronze, read_shop


def warehouse_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sixteen not-null and uniqueness assertions on Silver and Gold across all dates."""
    return assertions.evaluate(
        _build_tables_with_assertions(read_bronze(spark, data_dir).snapshot())
    )


def warehouse_check_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys that violate each failed assertion so the records can be fixed."""
    tables = _build_tables_with_assertions(read_bronze(spark, data_dir).snapshot())
    return stack(checks.violations(df) for checks, df in tables.items())


def source_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the not-null and primary key constraints of the shop tables."""
    return assertions.evaluate(
        shop.get_tables_with_constraints(read_shop(spark, data_dir))
    )


def reconcile_revenue(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Reconcile total Gold revenue with source revenue over a date range."""
    results = silver.validate_all(read_bronze(spark, data_dir).on(dates).snapshot())
    return reconcile.reconcile_totals(
        read_shop(spark, data_dir),
        reconcile.compute_metrics_from_results(results),
        dates,
    )


def reconcile_by_date(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Reconcile Gold revenue with source revenue for each business date."""
    bronze = read_bronze(spark, data_dir).on(dates)
    metrics = reconcile.compute_metrics_from_results(
        silver.validate_all(bronze.snapshot())
    )
    return reconcile.by_date(
        read_shop(spark, data_dir), metrics, bronze.current_loads(), dates
    )


def reconcile_item_differences(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Return the order items that cause Gold revenue to differ from source revenue."""
    facts = gold.facts(read_bronze(spark, data_dir).on(dates).snapshot())
    return reconcile.find_item_differences(read_shop(spark, data_dir), facts, dates)


def parse_bronze_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the parse results of each numeric and timestamp Bronze column across all loads."""
    bronze = read_bronze(spark, data_dir)
    tables = [
        (silver.ORDER, bronze.orders),
        (silver.ITEM, bronze.order_items),
        (silver.PAYMENT, bronze.order_payments),
    ]
    return stack(loads.profile_parsed_columns(entity, df) for entity, df in tables)


def require_bronze_load(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Report which dates are ready to transform. An empty load counts as ready; a missing load does not."""
    return read_bronze(spark, data_dir).readiness(dates)


def bronze_load_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every shop load with its status and size, including aborted and empty loads."""
    return loads.build_load_inventory(read_bronze(spark, data_dir))


def order_changes_between_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted, deleted or updated by each date's latest reload."""
    return loads.find_order_changes(read_bronze(spark, data_dir))


def stale_business_dates(
    spark: SparkSession, data_dir: str, dates: Dates = HISTORY
) -> DataFrame:
    """Return the dates to re-extract because their current load no longer matches the source."""
    return loads.find_stale_dates(
        read_shop(spark, data_dir), read_bronze(spark, data_dir), dates
    )


def catalog_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or recategorized by each catalog load."""
    return diff_versions(read_bronze(spark, data_dir))


def catalog_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the current catalog for dropped rows, missing categories and missing translations."""
    return audit_catalog(read_bronze(spark, data_dir).current_catalog())


def row_conservation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each current load's row count equals its Silver rows plus its quarantined rows."""
    bronze = read_bronze(spark, data_dir)
    snapshot = bronze.snapshot()
    return rejects.reconcile_row_counts(
        bronze.current_loads(), snapshot, silver.validate_all(snapshot)
    )


def quarantine_reason_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of loaded rows rejected per month, entity and failure reason."""
    snapshot = read_bronze(spark, data_dir).snapshot()
    return rejects.compute_reason_trend(
        snapshot, silver.validate_all(snapshot).quarantine()
    )


def quarantined_item_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full Bronze records for quarantined order items."""
    snapshot = read_bronze(spark, data_dir).snapshot()
    return rejects.get_quarantined_items(
        silver.ITEM.rejected(silver.validate_order_items(snapshot)),
        snapshot.order_items,
    )


def unknown_product_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the withheld revenue and last listing time of each product missing from the current catalog."""
    bronze = read_bronze(spark, data_dir)
    return rejects.compute_unknown_product_exposure(
        silver.validate_deduplicated_items(bronze.snapshot()),
        bronze.committed_catalogs(),
    )


def source_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned foreign keys in the shop database."""
    return shop.find_orphan_keys(read_shop(spark, data_dir))


def payment_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find shop orders whose payment total differs from item prices plus freight."""
    return shop.find_unbalanced_orders(read_shop(spark, data_dir))


def _report(results: silver.ValidationResults) -> DataFrame:
    items = silver.ITEM.accepted(
        results.order_items, "order_status", "product_category"
    )
    return gold.daily_revenue(items.filter(counts_as_revenue()))


def _build_tables_with_assertions(
    snapshot: Snapshot,
) -> dict[assertions.TableAssertions, DataFrame]:
    results = silver.validate_all(snapshot, keep=checkpoint)
    items = silver.ITEM.accepted(results.order_items, "order_status")
    return {
        assertions.SILVER_ORDERS: silver.ORDER.accepted(results.orders),
        assertions.SILVER_ORDER_ITEMS: items,
        assertions.SILVER_PAYMENTS: silver.PAYMENT.accepted(results.payments),
        assertions.QUARANTINE: results.quarantine(),
        assertions.FACTS: gold.to_fact_rows(items),
        assertions.DIM_PRODUCT: catalog.dim_product(snapshot.catalog),
        assertions.REPORT: _report(results),
    }

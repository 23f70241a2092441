"""Reconciliation of Gold revenue with revenue computed directly from the shop database."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.errors import RevenueMismatchError
from ordermill.functions.calendar import day_of
from ordermill.functions.commerce import counts_as_revenue
from ordermill.operators.combine import stack, sum_by_key
from ordermill.plans.silver import ITEM, ValidationResults
from ordermill.schemas import MONEY, MONEY_TOTAL
from ordermill.sources.shop import Shop
from ordermill.storage.warehouse import Warehouse

ITEM_KEY = ["business_date", "order_id", "order_item_id"]


def get_source_sales(shop: Shop, dates: Dates) -> DataFrame:
    """Return the unvalidated source items that count as revenue, with their purchase date.

    The revenue filter is duplicated here on purpose: reusing the Gold filter would prevent
    reconciliation from catching bugs in it.
    """
    status = F.col("order_status")
    orders = shop.orders.filter((status != "canceled") & (status != "unavailable"))
    order_dates = orders.select(
        "order_id", day_of("order_purchase_timestamp").alias("business_date")
    )
    return shop.order_items.join(
        _filter_by_dates(order_dates, dates), "order_id"
    ).select(*ITEM_KEY, "price")


def read_warehouse_metrics(warehouse: Warehouse, dates: Dates) -> DataFrame:
    """Read rows of ``business_date``, ``gold_revenue`` and ``quarantined_rows`` that sum to the warehouse totals."""
    revenue = warehouse.report().select(
        "business_date", F.col("revenue").alias("gold_revenue")
    )
    rejects = warehouse.quarantine.read(dates).select(
        "business_date", F.lit(1).alias("quarantined_rows")
    )
    return stack([revenue, rejects])


def compute_metrics_from_results(results: ValidationResults) -> DataFrame:
    """Compute reconciliation metrics in one pass over each entity's validation results, without materializing them."""
    is_rejected = F.col("failure_reason").isNotNull()
    metric_cols = [
        F.col("_business_date").alias("business_date"),
        is_rejected.cast("int").alias("quarantined_rows"),
    ]
    revenue = F.when(
        ~is_rejected & counts_as_revenue(), F.col(ITEM.output["price"])
    ).alias("gold_revenue")
    rejects = [
        df.filter(is_rejected).select(metric_cols)
        for df in (results.orders, results.payments)
    ]
    return stack([results.order_items.select(revenue, *metric_cols), *rejects])


def reconcile_totals(shop: Shop, metrics: DataFrame, dates: Dates) -> DataFrame:
    """Compare source and Gold revenue, returning a single row for the whole date range."""
    return _with_match_flag(
        sum_by_key(
            [],
            *[
                df.drop("business_date")
                for df in _get_source_and_target(shop, metrics, dates)
            ],
        )
    )


def by_date(
    shop: Shop, metrics: DataFrame, loads: DataFrame, dates: Dates
) -> DataFrame:
    """Compare source and Gold revenue per date, so that errors on different dates cannot cancel out."""
    date_spine = dates.to_frame(loads.sparkSession)
    loaded_dates = _filter_by_dates(
        loads.select(
            F.col("_business_date").alias("business_date"), F.lit(1).alias("loads")
        ),
        dates,
    )
    daily_totals = sum_by_key(
        ["business_date"],
        date_spine,
        loaded_dates,
        *_get_source_and_target(shop, metrics, dates),
    )
    return _with_match_flag(
        daily_totals.select(
            "business_date",
            "source_revenue",
            "gold_revenue",
            (F.col("source_revenue") - F.col("gold_revenue"))
            .cast(MONEY_TOTAL)
            .alias("difference"),
            "quarantined_rows",
            (F.col("loads") > 0).alias("has_load"),
        )
    )


def find_item_differences(shop: Shop, facts: DataFrame, dates: Dates) -> DataFrame:
    """Find revenue items missing from either side or priced differently. These account for the entire discrepancy."""
    source = get_source_sales(shop, dates).select(
        *ITEM_KEY, F.col("price").cast(MONEY).alias("source_price")
    )
    gold = _filter_by_dates(facts.filter("counts_as_revenue"), dates).select(
        *ITEM_KEY, F.col("price").alias("gold_price")
    )
    difference_type = (
        F.when(F.col("gold_price").isNull(), "only in source")
        .when(F.col("source_price").isNull(), "only in gold")
        .when(F.col("source_price") != F.col("gold_price"), "price differs")
    )
    return (
        source.join(gold, ITEM_KEY, "full")
        .select(
            *ITEM_KEY,
            difference_type.alias("difference_type"),
            "source_price",
            "gold_price",
        )
        .filter(F.col("difference_type").isNotNull())
    )


def assert_reconciled(warehouse: Warehouse, shop: Shop, dates: Dates) -> Row:
    """Reconcile a built warehouse and return the totals, raising ``RevenueMismatchError`` if they differ."""
    result = reconcile_totals(
        shop, read_warehouse_metrics(warehouse, dates), dates
    ).first()
    if not result.matches:
        raise RevenueMismatchError(
            f"From {dates.first} to {dates.last} the shop has revenue {result.source_revenue} but Gold has "
            f"{result.gold_revenue}; {result.quarantined_rows} rows are quarantined"
        )
    return result


def _get_source_and_target(
    shop: Shop, metrics: DataFrame, dates: Dates
) -> list[DataFrame]:
    source = get_source_sales(shop, dates).select(
        "business_date", F.col("price").alias("source_revenue")
    )
    return [source, _filter_by_dates(metrics, dates)]


def _filter_by_dates(df: DataFrame, dates: Dates) -> DataFrame:
    return df.filter(dates.include("business_date"))


def _with_match_flag(df: DataFrame) -> DataFrame:
    return df.withColumn("matches", F.col("source_revenue") == F.col("gold_revenue"))

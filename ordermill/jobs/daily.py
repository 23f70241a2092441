"""The four-step daily job, and the backfill that runs it over many dates at once."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.jobs.build import TRANSFORMS, Build, logged
from ordermill.jobs.catalog_ingest import ingest_workbook
from ordermill.jobs.extract import extract_shop
from ordermill.operators.combine import sum_by_key
from ordermill.session import run_concurrently
from ordermill.sources.shop import Shop
from ordermill.storage.tables import DatePartitionedTable
from ordermill.storage.warehouse import Warehouse

STEPS = ("bronze", *TRANSFORMS)


def run_day(
    warehouse: Warehouse,
    shop: Shop | None,
    business_date: date,
    step: str = "all",
    workbook_path: str | None = None,
) -> None:
    """Run one step, or all in order, for one business date. Reruns are idempotent downstream of Bronze.

    Only the bronze step requires ``shop``. It first ingests the catalog at ``workbook_path``, if given.
    """
    run_dates(warehouse, shop, Dates([business_date]), step, workbook_path)


def backfill(
    warehouse: Warehouse,
    shop: Shop,
    start: date,
    end: date,
    workbook_path: str | None = None,
) -> None:
    """Backfill a date range in one pass, producing the same tables as one daily run per date."""
    run_dates(warehouse, shop, Dates.between(start, end), "all", workbook_path)


def run_dates(
    warehouse: Warehouse,
    shop: Shop | None,
    dates: Dates,
    step: str = "all",
    workbook_path: str | None = None,
) -> None:
    """Run one step, or all in order, for any set of dates."""
    if step not in (*STEPS, "all"):
        raise ValueError(
            f"Unknown step {step!r}; choose from {', '.join(STEPS)} or all"
        )
    if step in ("bronze", "all"):
        if shop is None:
            raise ValueError("The bronze step needs a shop to extract from")
        warehouse.publish_tables()
        with logged("bronze", dates):
            if workbook_path:
                ingest_workbook(warehouse, workbook_path)
            extract_shop(warehouse, shop, dates)
    if step != "bronze":
        run_transforms(warehouse, dates, step)


def run_transforms(warehouse: Warehouse, dates: Dates, step: str = "all") -> None:
    """Run the steps downstream of Bronze. Raise if a date has no committed load or an assertion fails."""
    bronze = warehouse.bronze(dates)
    bronze.require(dates)
    Build(warehouse, dates, bronze.current_loads(), bronze.snapshot()).run(step)


def summarize_stored_dates(warehouse: Warehouse, dates: Dates) -> DataFrame:
    """Return the stored row counts and revenue per date, with zeros for dates without orders."""

    def read_measures(
        table: DatePartitionedTable, count_col: str, *measures: Column
    ) -> DataFrame:
        return table.read(dates).select(
            "business_date", F.lit(1).alias(count_col), *measures
        )

    revenue = F.when(F.col("counts_as_revenue"), F.col("price")).alias("revenue")
    read_tasks = [
        partial(read_measures, warehouse.orders, "order_count"),
        partial(read_measures, warehouse.facts, "item_count", revenue),
        partial(read_measures, warehouse.payments, "payment_count"),
        partial(read_measures, warehouse.quarantine, "quarantined_rows"),
    ]
    totals = sum_by_key(
        ["business_date"],
        dates.to_frame(warehouse.spark),
        *run_concurrently(warehouse.spark, read_tasks),
    )
    return totals.select(
        "business_date",
        "order_count",
        "item_count",
        "payment_count",
        "quarantined_rows",
        "revenue",
    )

"""Typed shop database tables, independent of the source they are read from."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermill.dates import Dates
from ordermill.functions.calendar import day_of
from ordermill.functions.commerce import counts_as_revenue
from ordermill.functions.text import as_text
from ordermill.operators.combine import join_lookup
from ordermill.schemas import ORDERS, SourceTable


@dataclass(frozen=True)
class Shop:
    """The current state of the operational tables. Referential integrity is not enforced."""

    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    customers: DataFrame
    sellers: DataFrame
    order_reviews: DataFrame

    def table(self, table: SourceTable) -> DataFrame:
        return getattr(self, table.name)

    def revenue_orders(self) -> DataFrame:
        """Return the orders that are neither canceled nor unavailable."""
        return self.orders.filter(counts_as_revenue())

    def sold_items(self) -> DataFrame:
        """Return the items of revenue orders, joined with their order's columns."""
        return self.order_items.join(self.revenue_orders(), "order_id")


def to_bronze_orders(orders: DataFrame) -> DataFrame:
    """Convert shop orders to Bronze string columns and add the purchase date as the business date."""
    return orders.select(
        *as_text(ORDERS.columns),
        day_of("order_purchase_timestamp").alias("_business_date")
    )


def extract_orders(orders: DataFrame, dates: Dates) -> DataFrame:
    """Extract the orders purchased on ``dates`` as Bronze string columns."""
    return to_bronze_orders(orders).filter(dates.include("_business_date"))


def extract_children(children: DataFrame, extracted_orders: DataFrame) -> DataFrame:
    """Return the items or payments of extracted orders as Bronze string columns, with each order's business date."""
    # A source without enforced keys may contain duplicate orders, so deduplicate to avoid join fan-out.
    joined = join_lookup(
        children,
        extracted_orders.select("order_id", "_business_date").distinct(),
        ["order_id"],
        "inner",
    )
    return joined.select(*as_text(children.columns), "_business_date")

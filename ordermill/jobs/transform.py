"""Write the Silver and Gold tables. Functions that take ``dates`` overwrite exactly those dates."""

from functools import partial

from pyspark.sql import DataFrame

from ordermill.dates import Dates
from ordermill.plans import catalog, gold, silver
from ordermill.plans.bronze import Snapshot
from ordermill.session import run_concurrently
from ordermill.sources.shop import Shop
from ordermill.storage.warehouse import Warehouse


def store_silver(
    warehouse: Warehouse, verdicts: silver.ValidationResults, dates: Dates
) -> None:
    """Write the three Silver tables, the quarantine table and the order ID index. Cache ``verdicts`` before calling."""
    orders_df = silver.ORDER.accepted(verdicts.orders)
    outputs = [
        (warehouse.orders, orders_df),
        (warehouse.order_items, silver.ITEM.accepted(verdicts.order_items)),
        (warehouse.payments, silver.PAYMENT.accepted(verdicts.payments)),
        (warehouse.quarantine, verdicts.quarantine()),
    ]
    writes = [partial(table.replace, df, dates) for table, df in outputs]
    run_concurrently(
        warehouse.spark, [*writes, partial(warehouse.order_index.add, orders_df)]
    )


def store_facts(warehouse: Warehouse, rows: DataFrame, dates: Dates) -> None:
    """Overwrite ``dates`` in the fact table with ``rows``."""
    warehouse.facts.replace(rows, dates)


def store_dim_product(warehouse: Warehouse, catalog_rows: DataFrame) -> None:
    """Rebuild the product dimension from one catalog. Historical revenue is restated under its categories."""
    warehouse.dim_product.overwrite(catalog.dim_product(catalog_rows))


def store_dim_date(warehouse: Warehouse) -> None:
    """Rebuild the date dimension."""
    warehouse.dim_date.overwrite(gold.dim_date(warehouse.commit_records()))


def store_dim_customer(warehouse: Warehouse, shop: Shop) -> None:
    """Rebuild the customer dimension from the shop's customers and orders."""
    warehouse.dim_customer.overwrite(gold.dim_customer(shop.customers, shop.orders))


def store_dim_seller(warehouse: Warehouse, shop: Shop, facts: DataFrame) -> None:
    """Rebuild the seller dimension so that every seller in ``facts`` has a row."""
    warehouse.dim_seller.overwrite(gold.dim_seller(shop.sellers, facts))


def rebuild_party_dimensions(warehouse: Warehouse, shop: Shop) -> None:
    """Rebuild the customer and seller dimensions and the mapping from per-order customer records to unique customers."""
    run_concurrently(
        warehouse.spark,
        [
            partial(store_dim_customer, warehouse, shop),
            partial(warehouse.customer_links.overwrite, shop.customers),
            partial(store_dim_seller, warehouse, shop, warehouse.facts.read()),
        ],
    )


def store_star(warehouse: Warehouse, snapshot: Snapshot, dates: Dates) -> None:
    """Write the report's inputs (the fact table and product dimension) without materializing Silver."""
    run_concurrently(
        warehouse.spark,
        [
            partial(store_facts, warehouse, gold.facts(snapshot), dates),
            partial(store_dim_product, warehouse, snapshot.catalog),
        ],
    )

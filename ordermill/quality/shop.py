"""Audits of the source shop database, which enforces neither foreign keys nor payment totals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.operators.combine import stack, sum_by_key
from ordermill.quality.assertions import TableAssertions
from ordermill.schemas import MONEY_TOTAL
from ordermill.sources.shop import Shop

# (child, parent) pairs, where the child table references the parent's primary key.
FOREIGN_KEYS = (
    (schemas.ORDER_ITEMS, schemas.ORDERS),
    (schemas.ORDER_PAYMENTS, schemas.ORDERS),
    (schemas.ORDER_REVIEWS, schemas.ORDERS),
    (schemas.ORDER_ITEMS, schemas.SELLERS),
    (schemas.ORDERS, schemas.CUSTOMERS),
)


def get_tables_with_constraints(shop: Shop) -> dict[TableAssertions, DataFrame]:
    """Return the six shop tables, keyed by their not-null and primary key assertions."""
    return {
        TableAssertions(table.name, table.required, table.key): shop.table(table)
        for table in schemas.SHOP_TABLES
    }


def find_orphan_keys(shop: Shop) -> DataFrame:
    """Find foreign key values missing from their parent table, with the number of rows referencing each."""
    orphan_dfs = []
    for child, parent in FOREIGN_KEYS:
        (key,) = parent.key
        orphans = (
            shop.table(child)
            .groupBy(key)
            .count()
            .join(shop.table(parent), key, "left_anti")
        )
        orphan_dfs.append(
            orphans.select(
                F.lit(f"{child.name}.{key}").alias("reference_name"),
                F.col(key).alias("missing_id"),
                F.col("count").alias("row_count"),
            )
        )
    return stack(orphan_dfs)


def find_unbalanced_orders(shop: Shop) -> DataFrame:
    """Find orders whose payment total differs from item prices plus freight."""
    amounts = sum_by_key(
        ["order_id"],
        shop.orders.select("order_id"),
        shop.order_items.select(
            "order_id",
            (F.col("price") + F.col("freight_value")).alias("amount_due"),
            F.lit(1).alias("items"),
        ),
        shop.order_payments.select(
            "order_id",
            F.col("payment_value").alias("amount_paid"),
            F.lit(1).alias("payments"),
        ),
    )
    difference = (F.col("amount_paid") - F.col("amount_due")).cast(MONEY_TOTAL)
    finding = (
        F.when(F.col("items") == 0, "no items")
        .when(F.col("payments") == 0, "no payments")
        .when(difference > 0, "overpaid")
        .otherwise("underpaid")
    )
    return (
        amounts.filter(difference != 0)
        .join(shop.orders, "order_id")
        .select(
            "order_id",
            "order_status",
            "amount_due",
            "amount_paid",
            difference.alias("difference"),
            finding.alias("finding"),
        )
    )

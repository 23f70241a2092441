"""Order features available at checkout, the only point at which a prediction is useful."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.calendar import day_of, iso_weekday
from ordermill.functions.commerce import is_late, sum_money
from ordermill.operators.combine import join_lookup
from ordermill.plans.catalog import get_product_measures
from ordermill.schemas import INTEGER, MONEY_TOTAL, TEXT, TIMESTAMP_NTZ
from ordermill.sources.shop import Shop
from ordermill.storage.tables import UnpartitionedTable

CHECKOUT_FEATURES = {
    "purchased_at": TIMESTAMP_NTZ,
    "purchase_weekday": INTEGER,
    "promised_days": INTEGER,
    "item_count": "bigint",
    "seller_count": "bigint",
    "total_price": MONEY_TOTAL,
    "total_freight": MONEY_TOTAL,
    "total_weight_g": "bigint",
    "customer_state": TEXT,
    "cross_state_items": "bigint",
}


def feature_table(spark: SparkSession, path: str) -> UnpartitionedTable:
    """Return the table of features and their label. The label is its only post-purchase column."""
    return UnpartitionedTable(
        spark,
        path,
        {"order_id": TEXT, **CHECKOUT_FEATURES, "is_late": "boolean"},
        ("purchased_at",),
    )


def require_known_at_checkout(features: Iterable[str]) -> None:
    """Reject features that are unavailable at checkout. They cause target leakage, however well they score."""
    if leaky_features := sorted(set(features) - set(CHECKOUT_FEATURES)):
        raise ValueError(f"Not known at checkout: {', '.join(leaky_features)}")


def build_order_features(shop: Shop, catalog_df: DataFrame) -> DataFrame:
    """Build one row of checkout features and training outcomes for each order that has items.

    The outcomes are ``is_late``, ``delivered_at`` and ``actual_days``. Each is null when unknown.
    """
    items_df = join_lookup(
        shop.order_items, get_product_measures(catalog_df), ["product_id"]
    ).join(shop.sellers, "seller_id", "left")
    seller_totals_df = items_df.groupBy("order_id", "seller_id", "seller_state").agg(
        F.count("*").alias("items"),
        *[
            F.sum(name).alias(name)
            for name in ("price", "freight_value", "product_weight_g")
        ],
    )

    purchase_date = day_of("order_purchase_timestamp")
    delivered_at = F.col("order_delivered_customer_date")
    has_valid_delivery = (F.col("order_status") == "delivered") & (
        delivered_at >= F.col("order_purchase_timestamp")
    )
    orders_df = shop.orders.join(shop.customers, "customer_id", "left").select(
        "order_id",
        F.col("order_purchase_timestamp").alias("purchased_at"),
        iso_weekday(purchase_date).alias("purchase_weekday"),
        F.datediff(day_of("order_estimated_delivery_date"), purchase_date).alias(
            "promised_days"
        ),
        "customer_state",
        is_late().alias("is_late"),
        delivered_at.alias("delivered_at"),
        F.when(
            has_valid_delivery, F.datediff(delivered_at.cast("date"), purchase_date)
        ).alias("actual_days"),
    )
    return (
        seller_totals_df.join(orders_df, "order_id")
        .groupBy(*orders_df.columns)
        .agg(
            F.sum("items").alias("item_count"),
            F.count("*").alias("seller_count"),
            sum_money("price").alias("total_price"),
            sum_money("freight_value").alias("total_freight"),
            F.sum("product_weight_g").alias("total_weight_g"),
            F.sum(
                F.when(
                    F.col("seller_state") != F.col("customer_state"), F.col("items")
                ).otherwise(0)
            ).alias("cross_state_items"),
        )
    )

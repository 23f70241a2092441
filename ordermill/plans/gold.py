"""Gold layer: a star schema at order item grain and the daily revenue report."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.dates import CALENDAR, Dates
from ordermill.functions.calendar import date_parts, latest_first_sort_key
from ordermill.functions.commerce import UNCATEGORIZED, counts_as_revenue
from ordermill.plans import silver
from ordermill.plans.bronze import Snapshot, get_latest_shop_loads
from ordermill.schemas import MONEY_TOTAL

REPORT_NAME = "daily_revenue_by_category"
STAR_NAME = "sales"

# The report is SQL so that it can be published as a view. Views are evaluated at query time, so historical
# revenue is categorized by the current catalog, and revenue from removed products is still included.
_CATEGORY = (
    f"coalesce(nullif(product_category, ''), '{UNCATEGORIZED}') AS product_category"
)
_SALES = f"""
    SELECT business_date, order_id, price, {_CATEGORY}
    FROM {{facts}} LEFT JOIN {{products}} USING (product_id)
    WHERE counts_as_revenue
"""
_DAILY_TOTALS = f"""
    SELECT business_date, product_category,
           CAST(sum(price) AS {MONEY_TOTAL}) AS revenue,
           count(DISTINCT order_id) AS order_count,
           count(*) AS order_item_count
    FROM {{sales}}
    GROUP BY business_date, product_category
"""
REPORT_SQL = _DAILY_TOTALS.format(sales=f"({_SALES})")

# Each left join is on the right table's unique key, so fact rows are never dropped or duplicated.
STAR_SQL = f"""
    SELECT fact.business_date, fact.order_id, order_item_id, fact.product_id, fact.seller_id, fact.order_status,
           price, freight, counts_as_revenue, day_of_week, is_weekend, {_CATEGORY},
           link.customer_unique_id, customer_city, customer_state, seller_city, seller_state
    FROM {{facts}} fact
    LEFT JOIN {{orders}} parent ON parent.order_id = fact.order_id AND parent.business_date = fact.business_date
    LEFT JOIN {{links}} link ON link.customer_id = parent.customer_id
    LEFT JOIN {{customers}} person ON person.customer_unique_id = link.customer_unique_id
    LEFT JOIN {{products}} product ON product.product_id = fact.product_id
    LEFT JOIN {{sellers}} seller ON seller.seller_id = fact.seller_id
    LEFT JOIN {{dates}} ON calendar_date = fact.business_date
"""


def build_facts_from_silver(order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Build fact rows from stored Silver items, taking the status from the order with the same ID and date."""
    return to_fact_rows(order_items.join(orders, ["order_id", "business_date"]))


def facts(snapshot: Snapshot) -> DataFrame:
    """Build fact rows directly from Bronze, reusing the order status joined during validation."""
    return to_fact_rows(silver.order_items(snapshot, "order_status"))


def sales(snapshot: Snapshot) -> DataFrame:
    """Return the order items that count as revenue, with their ``product_category``."""
    return silver.order_items(snapshot, "order_status", "product_category").filter(
        counts_as_revenue()
    )


def daily_revenue(categorized_sales: DataFrame) -> DataFrame:
    """Aggregate revenue, distinct order count and item count by business date and category."""
    return categorized_sales.sparkSession.sql(_DAILY_TOTALS, sales=categorized_sales)


def report(fact_rows: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Compute daily revenue from the facts and product dimension, using the same query as the published view."""
    return fact_rows.sparkSession.sql(REPORT_SQL, facts=fact_rows, products=dim_product)


def dim_date(commit_records: DataFrame) -> DataFrame:
    """Build the date dimension: the standard calendar, extended by whole years to cover all loaded business dates."""
    loaded_dates = Dates.found_in(
        get_latest_shop_loads(commit_records), "_business_date"
    )
    days = (
        Dates([*CALENDAR, *loaded_dates])
        .whole_years()
        .to_frame(commit_records.sparkSession, "calendar_date")
    )
    return days.withColumns(date_parts(F.col("calendar_date")))


def dim_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate per-order customer records to one row per unique customer, with the address of their latest purchase."""
    purchases = orders.groupBy("customer_id").agg(
        F.count("*").alias("order_count"),
        F.min("order_purchase_timestamp").alias("first_purchase_at"),
        F.max("order_purchase_timestamp").alias("last_purchase_at"),
    )
    address = F.struct("customer_zip_code_prefix", "customer_city", "customer_state")
    return (
        customers.join(purchases, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.min_by(
                address,
                F.struct(latest_first_sort_key("last_purchase_at"), "customer_id"),
            ).alias("address"),
            F.coalesce(F.sum("order_count"), F.lit(0)).alias("order_count"),
            F.min("first_purchase_at").alias("first_purchase_at"),
            F.max("last_purchase_at").alias("last_purchase_at"),
        )
        .select(
            "customer_unique_id",
            "address.*",
            "order_count",
            "first_purchase_at",
            "last_purchase_at",
        )
    )


def dim_seller(sellers: DataFrame, fact_rows: DataFrame) -> DataFrame:
    """Build the seller dimension, including unregistered sellers with sales to preserve referential integrity."""
    activity = (
        fact_rows.filter(F.col("seller_id").isNotNull())
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("item_count"),
            F.min("business_date").alias("first_sale_date"),
            F.max("business_date").alias("last_sale_date"),
        )
    )
    registered = sellers.withColumn("is_registered", F.lit(True))
    return registered.join(activity, "seller_id", "full").fillna(
        {"is_registered": False, "item_count": 0}
    )


def to_fact_rows(items_with_status: DataFrame) -> DataFrame:
    """Project Silver items with an ``order_status`` column onto the fact table schema."""
    return items_with_status.select(
        "business_date",
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "order_status",
        "price",
        "freight",
        counts_as_revenue().alias("counts_as_revenue"),
    )

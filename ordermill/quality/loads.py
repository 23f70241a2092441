"""Bronze audits: load contents, changes between loads, and drift from the source shop."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.operators.combine import stack, sum_by_key
from ordermill.operators.validation import EntitySpec
from ordermill.plans import silver
from ordermill.plans.bronze import LOAD_KEY, Bronze
from ordermill.schemas import EXTRACTED_TABLES, ORDERS
from ordermill.sources.shop import Shop, extract_children, extract_orders


def profile_parsed_columns(entity: EntitySpec, df: DataFrame) -> DataFrame:
    """Return null, parsed and failed counts and the min and max values for each parsed column of an entity."""
    profiles = [
        F.struct(
            F.lit(column.source).alias("column_name"),
            (F.count("*") - F.count(column.source)).alias("null_count"),
            F.count(name).alias("parsed_count"),
            (F.count(column.source) - F.count(name)).alias("failed_count"),
            F.min(name).cast("string").alias("min_value"),
            F.max(name).cast("string").alias("max_value"),
        )
        for name, column in entity.parsed.items()
    ]
    return (
        entity.typed(df)
        .agg(F.array(*profiles).alias("profiles"))
        .select(F.inline("profiles"))
    )


def build_load_inventory(bronze: Bronze) -> DataFrame:
    """List every shop load with its row counts and state: current, superseded or uncommitted."""
    tables_to_count = {
        "commits": bronze.shop_loads(),
        "order_rows": bronze.orders,
        "item_rows": bronze.order_items,
        "payment_rows": bronze.order_payments,
    }
    loads = sum_by_key(
        LOAD_KEY,
        *[
            df.select(*LOAD_KEY, F.lit(1).alias(name))
            for name, df in tables_to_count.items()
        ],
    )
    is_committed = F.col("commits") > 0
    latest_loaded_at = F.max(F.when(is_committed, F.col("_loaded_at"))).over(
        Window.partitionBy("_business_date")
    )
    state = (
        F.when(~is_committed, "uncommitted")
        .when(F.col("_loaded_at") == latest_loaded_at, "current")
        .otherwise("superseded")
    )
    return loads.select(
        F.col("_business_date").alias("business_date"),
        F.col("_loaded_at").alias("loaded_at"),
        state.alias("state"),
        "order_rows",
        "item_rows",
        "payment_rows",
    )


def find_order_changes(bronze: Bronze) -> DataFrame:
    """Return the Silver orders inserted, deleted or updated by each date's latest reload."""
    join_keys = ["business_date", "order_id"]

    def get_order_versions(loads: DataFrame, alias: str) -> DataFrame:
        orders = silver.orders(bronze.snapshot(loads))
        return orders.select(
            *join_keys, F.struct(*orders.drop(*join_keys).columns).alias(alias)
        )

    previous_loads = bronze.previous_loads()
    reloads = bronze.current_loads().join(previous_loads, "_business_date", "left_semi")
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .otherwise("updated")
    )
    return (
        get_order_versions(previous_loads, "old")
        .join(get_order_versions(reloads, "new"), join_keys, "full")
        .filter(~old.eqNullSafe(new))
        .select(
            *join_keys,
            change_type.alias("change_type"),
            old["order_status"].alias("old_status"),
            new["order_status"].alias("new_status"),
        )
    )


def find_stale_dates(shop: Shop, bronze: Bronze, dates: Dates) -> DataFrame:
    """Count the rows that differ between a fresh source extract and the current load, per date and table."""
    snapshot = bronze.on(dates).snapshot()
    orders = extract_orders(shop.orders, dates)
    table_diffs = []
    for table in EXTRACTED_TABLES:
        source_df = (
            orders if table is ORDERS else extract_children(shop.table(table), orders)
        )
        compare_columns = ["_business_date", *table.columns]
        signed_counts = [
            source_df.select(*compare_columns, F.lit(1).alias("balance")),
            snapshot.table(table).select(*compare_columns, F.lit(-1).alias("balance")),
        ]
        table_diffs.append(
            sum_by_key(compare_columns, *signed_counts).select(
                "_business_date", F.lit(table.name).alias("table_name"), "balance"
            )
        )
    count_diff = F.col("balance")
    return (
        stack(table_diffs)
        .filter(count_diff != 0)
        .groupBy(F.col("_business_date").alias("business_date"), "table_name")
        .agg(
            F.sum(F.greatest(count_diff, F.lit(0))).alias("only_in_source"),
            F.sum(F.greatest(-count_diff, F.lit(0))).alias("only_in_bronze"),
        )
    )

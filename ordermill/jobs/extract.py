"""Extract shop data to Bronze, writing the rows before the commit record."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.operators.combine import stack, sum_by_key
from ordermill.plans.bronze import LOAD_KEY, SHOP_LOAD
from ordermill.schemas import (
    EXTRACTED_TABLES,
    ORDER_ITEMS,
    ORDER_PAYMENTS,
    ORDERS,
    SourceTable,
)
from ordermill.session import run_concurrently
from ordermill.sources.shop import Shop, extract_children, extract_orders
from ordermill.storage.warehouse import Warehouse, next_load_time


def extract_shop(warehouse: Warehouse, shop: Shop, dates: Dates) -> None:
    """Append and commit one load per date, including dates with no rows. Existing loads are not modified."""
    warehouse.create_bronze_tables()
    bronze = warehouse.bronze(dates)
    load_time_dfs = [
        df.select("_loaded_at")
        for df in (bronze.loads, *map(bronze.table, EXTRACTED_TABLES))
    ]
    loaded_at = F.timestamp_micros(F.lit(next_load_time(stack(load_time_dfs))))

    def append_and_read_back(table: SourceTable, df: DataFrame) -> DataFrame:
        warehouse.bronze_table(table).append(df.withColumn("_loaded_at", loaded_at))
        return (
            warehouse.bronze_table(table)
            .read(dates)
            .filter(F.col("_loaded_at") == loaded_at)
        )

    # Join child tables to the orders written to Bronze, since a live source may have changed after the first read.
    orders_df = append_and_read_back(ORDERS, extract_orders(shop.orders, dates))
    items_df, payments_df = run_concurrently(
        warehouse.spark,
        [
            partial(
                append_and_read_back,
                table,
                extract_children(shop.table(table), orders_df),
            )
            for table in (ORDER_ITEMS, ORDER_PAYMENTS)
        ],
    )
    loads_df = dates.to_frame(warehouse.spark, "_business_date").withColumn(
        "_loaded_at", loaded_at
    )
    table_dfs = {
        ORDERS.name: orders_df,
        ORDER_ITEMS.name: items_df,
        ORDER_PAYMENTS.name: payments_df,
    }
    warehouse.commit(commit_records(loads_df, table_dfs))


def commit_records(
    loads_df: DataFrame,
    table_dfs: Mapping[str, DataFrame],
    load_kind: str = SHOP_LOAD,
    batch_id: int | None = None,
) -> DataFrame:
    """Build one commit record per load in ``loads_df``, with the actual stored row count for each table."""
    counts_df = sum_by_key(
        LOAD_KEY,
        loads_df,
        *[df.select(*LOAD_KEY, F.lit(1).alias(name)) for name, df in table_dfs.items()],
    )
    return counts_df.select(
        F.lit(load_kind).alias("load_kind"),
        *LOAD_KEY,
        F.map_from_arrays(F.lit(list(table_dfs)), F.array(*table_dfs)).alias(
            "row_counts"
        ),
        F.lit(batch_id).cast("long").alias("stream_batch"),
    )


def committed_row_counts(warehouse: Warehouse) -> DataFrame:
    """Return the row counts from the warehouse's shop commit records, one row per load and table."""
    commits_df = warehouse.loads.read().filter(F.col("load_kind") == SHOP_LOAD)
    return commits_df.select(
        F.col("_business_date").alias("business_date"),
        F.col("_loaded_at").alias("loaded_at"),
        F.explode("row_counts").alias("table_name", "row_count"),
    )

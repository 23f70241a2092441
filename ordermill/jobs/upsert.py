"""Upsert the latest valid row per key, for loads too small and frequent to justify overwriting entire dates."""

from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.validation import EntitySpec
from ordermill.plans import silver
from ordermill.plans.bronze import LOAD_KEY, Bronze
from ordermill.schemas import Columns
from ordermill.session import cached, checkpoint, run_concurrently
from ordermill.storage.logs import BatchTable, LogTable
from ordermill.storage.warehouse import (
    QUARANTINE_SCHEMA,
    SILVER_ORDER_ITEMS_SCHEMA,
    SILVER_ORDERS_SCHEMA,
    Warehouse,
)

_MERGED_LOADS_SCHEMA = {
    "_business_date": "date",
    "_loaded_at": "timestamp",
    "batch": "bigint",
}


class UpsertTable:
    """A merge-on-read table with one row per entity key across all dates.

    Deduplication keeps the row with the latest load timestamp, breaking ties by latest business date
    and then by raw text in ascending order. These ordering columns are stored with each row, so the
    result does not depend on how the input was batched, ordered or replayed.

    Each batch is deduplicated and written without reading existing data. Batches are merged on read
    and during the batch table's periodic compaction.
    """

    def __init__(
        self, warehouse: Warehouse, name: str, entity: EntitySpec, columns: Columns
    ):
        self.path = f"{warehouse.root}/silver/{name}"
        self._spark = spark = warehouse.spark
        self._entity = entity
        self._key = key_cols = tuple(
            name for name, source in entity.output.items() if source in entity.key
        )
        self._columns = {
            **columns,
            "first_loaded_at": "timestamp",
            "loaded_at": "timestamp",
        }
        storage_schema = {**self._columns, "raw_text": "array<string>"}
        self._rows = BatchTable(
            spark, f"{self.path}/rows", storage_schema, key_cols, self._winners
        )
        self.quarantine = BatchTable(
            spark,
            f"{self.path}/quarantine",
            QUARANTINE_SCHEMA,
            ("business_date", "record_key"),
        )

    def read(self) -> DataFrame:
        """Return the latest row per key, with the key's first and last load timestamps."""
        return self._rows.read().select(*self._columns)

    def upsert(self, bronze_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch's valid rows and quarantine the invalid ones."""
        validated_df = self._entity.typed(bronze_df).withColumn(
            "failure_reason", self._entity.own_failure()
        )
        with cached(validated_df):
            write_valid = partial(
                self._rows.write_batch,
                self._winners(self._versions(validated_df)),
                batch_id,
            )
            write_rejected = partial(
                self.quarantine.write_batch,
                self._entity.rejected(validated_df),
                batch_id,
            )
            run_concurrently(self._spark, [write_valid, write_rejected])

    def _versions(self, validated_df: DataFrame) -> DataFrame:
        # The prefixes sort nulls last in array comparisons, matching the order used to rank duplicates.
        raw_text = [
            F.coalesce(F.concat(F.lit("0"), name), F.lit("1"))
            for name in self._entity.tie_breakers
        ]
        loaded_at = F.col("_loaded_at")
        lineage_cols = {
            "first_loaded_at": loaded_at,
            "loaded_at": loaded_at,
            "raw_text": F.array(raw_text),
        }
        return self._entity.accepted(
            validated_df.withColumns(lineage_cols), *lineage_cols
        )

    def _winners(self, versions_df: DataFrame) -> DataFrame:
        sort_key = F.struct(
            -F.unix_micros("loaded_at"), -F.unix_date("business_date"), "raw_text"
        )
        value_struct = F.struct(
            *versions_df.drop(*self._key, "first_loaded_at").columns
        )
        return (
            versions_df.groupBy(*self._key)
            .agg(
                F.min_by(value_struct, sort_key).alias("winner"),
                F.min("first_loaded_at").alias("first_loaded_at"),
            )
            .select(*self._key, "winner.*", "first_loaded_at")
        )


def latest_orders(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table containing the latest valid row per order."""
    return UpsertTable(warehouse, "latest_orders", silver.ORDER, SILVER_ORDERS_SCHEMA)


def get_latest_items_table(warehouse: Warehouse) -> UpsertTable:
    """Return the upsert table containing the latest valid row per order item."""
    return UpsertTable(
        warehouse, "latest_order_items", silver.ITEM, SILVER_ORDER_ITEMS_SCHEMA
    )


def merge_item_loads(warehouse: Warehouse, bronze: Bronze, batches: int = 1) -> None:
    """Upsert items from all committed loads not yet merged, oldest first, in at most ``batches`` batches."""
    table = get_latest_items_table(warehouse)
    merge_log = LogTable(
        warehouse.spark,
        f"{table.path}/merged_loads",
        _MERGED_LOADS_SCHEMA,
        tuple(LOAD_KEY),
    )
    pending_df = checkpoint(
        bronze.shop_loads().join(merge_log.read(), LOAD_KEY, "left_anti")
    )
    load_time = F.unix_micros("_loaded_at")
    quantiles = [(index + 1) / batches for index in range(batches)]
    min_load_time, upper_bounds = pending_df.agg(
        F.min(load_time), F.percentile_approx(load_time, quantiles)
    ).first()
    if min_load_time is None:
        return
    first_batch_id = (
        merge_log.read().agg(F.coalesce(F.max("batch") + 1, F.lit(0))).first()[0]
    )
    for batch_id, (lower, upper) in enumerate(
        pairwise([min_load_time - 1, *sorted(set(upper_bounds))]), first_batch_id
    ):
        in_range = F.col("_loaded_at").between(
            *[F.timestamp_micros(F.lit(bound)) for bound in (lower + 1, upper)]
        )
        loads_df = pending_df.filter(in_range)
        table.upsert(
            bronze.order_items.filter(in_range).join(loads_df, LOAD_KEY, "left_semi"),
            batch_id,
        )
        merge_log.append_at_once(loads_df.withColumn("batch", F.lit(batch_id)))

"""Atomically replace the six typed shop tables from a full CSV export."""

from functools import partial

from pyspark.sql import SparkSession

from ordermill.schemas import SHOP_TABLES, SourceTable
from ordermill.session import run_concurrently
from ordermill.sources.export import Export
from ordermill.sources.shop import Shop
from ordermill.storage.tables import UnpartitionedTable
from ordermill.storage.versions import BlueGreenSlots


class ExportStore:
    """Typed shop tables stored under ``root``, swapped atomically after all six are written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._slots = BlueGreenSlots(spark, root)

    def shop(self) -> Shop:
        """Return the most recently loaded export, or empty tables if none has been loaded."""
        slot_dir = self._slots.current()
        return Shop(*[self._table(slot_dir, table).read() for table in SHOP_TABLES])

    def load(self, export: Export | str) -> None:
        """Replace the tables from an export or its directory. An invalid export raises before any write."""
        source = (
            Export.scan(self.spark, export) if isinstance(export, str) else export
        ).shop()
        with self._slots.replacement() as slot_dir:
            writes = [
                partial(self._table(slot_dir, table).overwrite, source.table(table))
                for table in SHOP_TABLES
            ]
            run_concurrently(self.spark, writes)

    def _table(self, slot_dir: str, table: SourceTable) -> UnpartitionedTable:
        return UnpartitionedTable(
            self.spark,
            f"{slot_dir}/{table.name}",
            table.columns,
            table.key or table.required,
        )

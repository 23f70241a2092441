"""Atomic table overwrites, so readers never see a missing or partially written table."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ordermill.storage import files
from ordermill.storage.tables import StoredTable, UnpartitionedTable, to_sql_literal

_VERSION_MARKER_PREFIX = "_version="


@dataclass(frozen=True)
class BlueGreenSlots:
    """Two alternating directories. Data is written to the inactive slot, then a version marker activates it."""

    spark: SparkSession
    path: str

    def version(self) -> int:
        """Return the number of completed writes."""
        names = [
            name
            for slot in (0, 1)
            for name in files.list_dir(self.spark, self._slot(slot))
        ]
        return max(
            (
                int(name.removeprefix(_VERSION_MARKER_PREFIX))
                for name in names
                if name.startswith(_VERSION_MARKER_PREFIX)
            ),
            default=0,
        )

    def current(self) -> str:
        """Return the path of the active slot, which holds no data before the first write."""
        return self._slot(self.version())

    @contextmanager
    def replacement(self) -> Iterator[str]:
        """Yield the path of the inactive slot for writing, and activate it only if the block succeeds."""
        version = self.version() + 1
        yield self._slot(version)
        files.make_dir(
            self.spark, f"{self._slot(version)}/{_VERSION_MARKER_PREFIX}{version}"
        )

    def _slot(self, version: int) -> str:
        return f"{self.path}/slot-{version % 2}"


@dataclass(frozen=True)
class BlueGreenTable(StoredTable):
    """A table updated by full refresh. Readers see the previous version until the new one is complete."""

    def exists(self) -> bool:
        return self._slots.version() > 0

    def read(self) -> DataFrame:
        return self._in(self._slots.current()).read()

    def overwrite(self, df: DataFrame) -> None:
        with self._slots.replacement() as slot_path:
            self._in(slot_path).overwrite(df)
        self._announce()

    @property
    def _slots(self) -> BlueGreenSlots:
        return BlueGreenSlots(self.spark, self.path)

    def _in(self, slot_path: str) -> UnpartitionedTable:
        return UnpartitionedTable(self.spark, slot_path, self.columns, self.order_by)

    def _location(self) -> str:
        return self._slots.current()

    def _update_catalog(self) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name} SET LOCATION {to_sql_literal(self._location())}"
        )
        super()._update_catalog()

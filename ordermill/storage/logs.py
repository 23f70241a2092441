"""Log-structured tables that compact many small writes so that reads open few files.

Writes go to numbered segment directories. At regular intervals, the segments below a boundary are compacted into one
directory. The boundary's lowest set bit gives the range size: 48 covers 32 to 47, and 64 covers 0 to 63. A reader
therefore opens O(log n) compacted directories plus the few newer segments, and each row is rewritten O(log n) times.
Nothing is deleted, so compaction is safe for concurrent readers and streams.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import JobError
from ordermill.schemas import Columns, to_ddl
from ordermill.storage import files
from ordermill.storage.tables import StoredTable, UnpartitionedTable

APPENDS_PER_FOLDER = 16
_DIR_PREFIX = "part-"


@dataclass(frozen=True)
class CompactingTable(StoredTable):
    """A table compacted every ``merge_every`` segments, which must be a power of two.

    ``condense`` optionally drops superseded rows during compaction.
    """

    condense: Callable[[DataFrame], DataFrame] | None = None
    merge_every: int = 1

    def read(self) -> DataFrame:
        return self._read_all().select(*self.columns)

    @property
    def _stored_columns(self) -> Columns:
        return self.columns

    def _numbers(self) -> set[int]:
        names = files.list_dir(self.spark, self.path)
        return {
            int(name.removeprefix(_DIR_PREFIX))
            for name in names
            if name.startswith(_DIR_PREFIX)
        }

    def _newest(self) -> int:
        return max(self._numbers(), default=0)

    def _folder(self, name: str) -> UnpartitionedTable:
        return UnpartitionedTable(
            self.spark, f"{self.path}/{name}", self._stored_columns, self.order_by
        )

    def _numbered(self, number: int) -> UnpartitionedTable:
        return self._folder(f"{_DIR_PREFIX}{number}")

    def _read_all(self) -> DataFrame:
        return self._read_between(0, self._newest() + 1)

    def _read_between(self, start: int, stop: int) -> DataFrame:
        segment_numbers, paths = self._numbers(), []
        start = max(start, min(segment_numbers, default=stop))
        while stop > start:
            if compacted_path := self._merged_below(stop):
                paths.append(compacted_path)
                stop -= stop & -stop
            else:
                stop -= 1
                paths += [self._numbered(stop).path] if stop in segment_numbers else []
        if not paths:
            return self._numbered(0).empty()
        return self.spark.read.schema(to_ddl(self._stored_columns)).parquet(
            *paths, recursiveFileLookup=True
        )

    def _merged_below(self, stop: int) -> str | None:
        """Return the path of a completed compaction of the segments below ``stop``, if any.

        Each attempt has its own directory, which isolates interrupted and concurrent attempts.
        """
        if stop % self.merge_every:
            return None
        parent = f"{self.path}/_merged/{stop}"
        attempt_paths = [
            f"{parent}/{name}" for name in files.list_dir(self.spark, parent)
        ]
        return next(
            (
                path
                for path in attempt_paths
                if files.exists(self.spark, f"{path}/_complete")
            ),
            None,
        )

    def _merge_if_due(self, stop: int) -> None:
        if stop and stop % self.merge_every == 0 and not self._merged_below(stop):
            df = self._read_between(stop - (stop & -stop), stop)
            compacted_table = self._folder(f"_merged/{stop}/{uuid.uuid4()}")
            compacted_table.overwrite(
                (self.condense(df) if self.condense else df).hint("rebalance")
            )
            files.make_dir(self.spark, f"{compacted_table.path}/_complete")


@dataclass(frozen=True)
class LogTable(CompactingTable):
    """An append-only table that supports concurrent writers. Readers must tolerate duplicate rows."""

    def append(self, rows: DataFrame) -> None:
        self._write(lambda segment: segment.append(rows))

    def append_at_once(self, rows: DataFrame) -> None:
        """Atomically append a small number of metadata rows."""
        self._write(lambda segment: segment.append_at_once(rows))

    def _write(self, write_fn: Callable[[UnpartitionedTable], None]) -> None:
        # Exclude the segment that just filled up from compaction, as other jobs may still be writing to it.
        number = self._newest()
        if (
            len(files.list_dir(self.spark, self._numbered(number).path))
            >= APPENDS_PER_FOLDER
        ):
            self._numbered(number + 1).create()
            self._merge_if_due(number)
            number += 1
        write_fn(self._numbered(number))
        if self._newest() > number + 1:
            # Retry, since the segment may have been compacted before this write finished.
            self._write(write_fn)
        self._announce()


@dataclass(frozen=True)
class BatchTable(CompactingTable):
    """A table with one segment per batch ID, so replaying the latest batch is idempotent."""

    merge_every: int = 16

    def read(self) -> DataFrame:
        """Read all batches and apply ``condense``, whose input includes the ``batch`` column."""
        df = self._read_all()
        return (self.condense(df) if self.condense else df).select(*self.columns)

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Write a batch, overwriting any previous attempt with the same batch ID."""
        if batch < self._newest():
            raise JobError(
                f"{self.path} is already past batch {batch}; was its progress folder lost?"
            )
        self._merge_if_due(batch)
        self._numbered(batch).overwrite(
            rows.withColumn("batch", F.lit(batch)).hint("rebalance")
        )

    @property
    def _stored_columns(self) -> Columns:
        return {**self.columns, "batch": "bigint"}


def keep_latest_batch_per(key_column: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps, for each value of ``key_column``, the rows from its latest batch."""

    def keep_latest_batch(rows: DataFrame) -> DataFrame:
        return rows.join(
            rows.groupBy(key_column).agg(F.max("batch").alias("batch")),
            [key_column, "batch"],
            "left_semi",
        )

    return keep_latest_batch

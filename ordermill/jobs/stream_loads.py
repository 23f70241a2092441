"""Write streaming micro-batches to Bronze, committing each as its own load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.jobs.extract import commit_records
from ordermill.plans.bronze import LOAD_KEY
from ordermill.schemas import SourceTable
from ordermill.storage.warehouse import Warehouse, next_load_time


class StreamLoads:
    """Streaming loads appended to the Bronze copy of one shop table.

    They are committed with a separate ``load_kind``. A streaming load covers only part of a date, so
    the daily job must not treat it as that date's current load.
    """

    def __init__(self, warehouse: Warehouse, table: SourceTable):
        self.rows = warehouse.bronze_table(table)
        self._warehouse = warehouse
        self._table = table
        self._kind = f"{table.name}_stream"

    def land(self, raw_df: DataFrame, batch_id: int) -> DataFrame:
        """Idempotently append and commit a micro-batch, and return it with its load timestamp.

        An attempt interrupted before its commit leaves orphaned rows whose load timestamp has no commit record.
        """
        commits_df = self._warehouse.loads.read()
        batch_commits_df = commits_df.filter(
            (F.col("load_kind") == self._kind) & (F.col("stream_batch") == batch_id)
        )
        committed_at = batch_commits_df.agg(F.unix_micros(F.max("_loaded_at"))).first()[
            0
        ]
        loaded_at = committed_at or next_load_time(commits_df)
        batch_df = raw_df.withColumn("_loaded_at", F.timestamp_micros(F.lit(loaded_at)))
        if committed_at is None:
            self.rows.append(batch_df)
            new_commits_df = commit_records(
                batch_df.select(LOAD_KEY),
                {self._table.name: batch_df},
                self._kind,
                batch_id,
            )
            self._warehouse.commit(new_commits_df)
        return batch_df

    def committed_rows(self) -> DataFrame:
        """Return the rows from all committed batches."""
        commits_df = self._commits()
        return (
            self.rows.read()
            .join(commits_df, LOAD_KEY, "left_semi")
            .select(*self.rows.columns)
        )

    def copy_to(self, target: Warehouse) -> None:
        """Append the committed batches to another warehouse, writing the rows before the commit records."""
        commits_df = self._commits()
        if not commits_df.isEmpty():
            target.bronze_table(self._table).append(
                self.rows.read().join(commits_df, LOAD_KEY, "left_semi")
            )
            target.commit(commits_df)

    def _commits(self) -> DataFrame:
        return self._warehouse.loads.read().filter(F.col("load_kind") == self._kind)

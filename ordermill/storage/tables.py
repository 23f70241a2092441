"""Parquet tables with a declared schema.

Each append writes to its own subdirectory, because Spark jobs that append to the same directory share
temporary files. Multiple jobs can therefore append, or overwrite different partitions, concurrently.
"""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.functions.calendar import month_of
from ordermill.schemas import TEXT, Columns, to_ddl
from ordermill.session import run_concurrently
from ordermill.storage import files


@dataclass(frozen=True)
class StoredTable:
    """A directory of Parquet files, each sorted by ``order_by``. A table that was never written reads as empty.

    Once a table is published under its ``name``, every write refreshes its Spark catalog entry.
    """

    spark: SparkSession
    path: str
    columns: Columns
    order_by: tuple[str, ...]
    name: str | None = field(default=None, kw_only=True)

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def create(self) -> None:
        """Create the table directory if it does not exist."""
        files.make_dir(self.spark, self.path)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        null_columns = ", ".join(
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in self.columns.items()
        )
        return self.spark.sql(f"SELECT {null_columns} WHERE false")

    def publish(self) -> None:
        """Register or refresh the table in the Spark catalog. It is external, so dropping it deletes no files."""
        if not self.spark.catalog.tableExists(self.name):
            files.make_dir(self.spark, self._location())
            storage_clause = f"USING parquet {self._layout()} LOCATION {to_sql_literal(self._location())}"
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self.name} ({to_ddl(self.columns)}) {storage_clause}"
            )
        self._update_catalog()

    def _location(self) -> str:
        return self.path

    def _layout(self) -> str:
        return "OPTIONS (recursiveFileLookup true)"

    def _announce(self) -> None:
        if self.name and self.spark.catalog.tableExists(self.name):
            self._update_catalog()

    def _update_catalog(self) -> None:
        if self.spark.conf.get("spark.sql.filesourceTableRelationCacheSize") != "0":
            self.spark.catalog.refreshTable(self.name)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            ]
        )


@dataclass(frozen=True)
class UnpartitionedTable(StoredTable):
    """A table without partitions."""

    def read(self) -> DataFrame:
        if not self.exists():
            return self.empty()
        return self.spark.read.schema(to_ddl(self.columns)).parquet(
            self.path, recursiveFileLookup=True
        )

    def append(self, df: DataFrame) -> None:
        self._sorted(df).write.parquet(f"{self.path}/{_new_write_id()}")
        self._announce()

    def append_at_once(self, df: DataFrame) -> None:
        """Atomically append a small number of metadata rows by writing them as a single file."""
        self.append(df.coalesce(1))

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, keeping no history."""
        self._sorted(df).write.parquet(self.path, mode="overwrite")

    def _sorted(self, df: DataFrame) -> DataFrame:
        return self._conform(df).sortWithinPartitions(*self.order_by)


@dataclass(frozen=True)
class DatePartitionedTable(StoredTable):
    """A table partitioned by date, or by month if ``monthly``.

    Appends and partition overwrites must not be mixed on one table. Writes are rebalanced by the partition
    column, so a small partition gets one file and a large one is split as needed.
    """

    date_column: str = "business_date"
    monthly: bool = False

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read all rows, or only those for ``dates`` without listing files in other partitions."""
        if dates is None:
            return self._scan(self.path) if self.exists() else self.empty()
        existing = self.stored_folders()
        selected = existing & self._folders_of(dates)
        if not selected:
            return self.empty()
        paths = (
            [self.path]
            if selected == existing
            else [self._folder_path(partition) for partition in sorted(selected)]
        )
        return self._scan(*paths).filter(dates.include(self.date_column))

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing data."""
        tagged_df = self._arrange(df).withColumn("write_id", F.lit(_new_write_id()))
        self._write_folders(tagged_df, [self._folder_column, "write_id"])
        self._announce()

    def replace(self, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the partitions containing ``dates`` with ``df``, leaving other partitions unchanged."""
        partitions = self._folders_of(dates)
        stale_partitions = self.stored_folders() & partitions
        observation = Observation()
        prepared_df = self._confined_to(partitions, self._arrange(df))
        observed_df = prepared_df.observe(
            observation, F.collect_set(self._folder_column).alias("folders")
        )
        self._write_folders(observed_df, [self._folder_column])
        if stale_partitions:
            # Dynamic partition overwrite skips partitions with no new rows, so clear their stale data explicitly.
            to_clear = stale_partitions - set(observation.get["folders"])
            run_concurrently(
                self.spark,
                [
                    partial(self._write_empty, partition)
                    for partition in sorted(to_clear)
                ],
            )
        self._announce()

    def clear(self, partition: date) -> None:
        """Truncate one partition, preserving its schema."""
        self._write_empty(partition)
        self._announce()

    def stored_folders(self) -> set[date]:
        """Return the start date of each existing partition."""
        prefix = f"{self._folder_column}="
        names = files.list_dir(self.spark, self.path)
        return {
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        }

    @property
    def _folder_column(self) -> str:
        return "business_month" if self.monthly else self.date_column

    def _layout(self) -> str:
        return (
            super()._layout()
            if self.monthly
            else f"PARTITIONED BY ({self.date_column})"
        )

    def _update_catalog(self) -> None:
        """Register new daily partitions in the catalog, so queries can prune partitions without listing them."""
        if not self.monthly:
            registered = {
                row.partition
                for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
            }
            if new_dates := [
                day
                for day in self.stored_folders()
                if f"{self.date_column}={day}" not in registered
            ]:
                partition_specs = " ".join(
                    f"PARTITION ({self.date_column} = '{day}')" for day in new_dates
                )
                self.spark.sql(
                    f"ALTER TABLE {self.name} ADD IF NOT EXISTS {partition_specs}"
                )
        super()._update_catalog()

    def _write_empty(self, partition: date) -> None:
        self.empty().drop(self._folder_column).write.parquet(
            self._folder_path(partition), mode="overwrite"
        )

    def _folders_of(self, dates: Iterable[date]) -> set[date]:
        return {day.replace(day=1) if self.monthly else day for day in dates}

    def _folder_path(self, partition: date) -> str:
        return f"{self.path}/{self._folder_column}={partition}"

    def _scan(self, *paths: str) -> DataFrame:
        reader = self.spark.read.schema(
            to_ddl({**self.columns, self._folder_column: "date", "write_id": TEXT})
        )
        return (
            reader.option("basePath", self.path).parquet(*paths).select(*self.columns)
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        df = self._conform(df)
        if self.monthly:
            df = df.withColumn(self._folder_column, month_of(self.date_column))
        return df.hint("rebalance", self._folder_column)

    def _confined_to(self, partitions: set[date], df: DataFrame) -> DataFrame:
        """Fail the write on any row outside ``partitions``. Avoids a filter, which Spark might push down."""
        column = self._folder_column
        partition_error = F.raise_error(
            f"{self.path} got a date that is not being replaced"
        )
        return df.withColumn(
            column,
            F.when(Dates(partitions).include(column), F.col(column)).otherwise(
                partition_error
            ),
        )

    def _write_folders(self, df: DataFrame, partition_by: list[str]) -> None:
        """Overwrite only the partitions present in ``df``. Output is staged and then moved into place."""
        sort_columns = dict.fromkeys([*partition_by, self.date_column, *self.order_by])
        options = {
            "partitionOverwriteMode": "dynamic",
            **files.writer_options(self.path),
        }
        writer = df.sortWithinPartitions(*sort_columns).write.options(**options)
        writer.parquet(self.path, mode="overwrite", partitionBy=partition_by)


def to_sql_literal(value: str) -> str:
    """Quote and escape a string as a SQL literal, for statements that do not support parameters."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _new_write_id() -> str:
    return str(uuid.uuid4())

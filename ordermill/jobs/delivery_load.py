"""Load CSV deliveries into six typed shop tables, committing each delivery atomically."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.functions.text import checksum
from ordermill.operators.combine import join_lookup
from ordermill.schemas import SHOP_TABLES, TEXT, SourceTable
from ordermill.session import cached, checkpoint, run_concurrently
from ordermill.sources import deliveries
from ordermill.sources.deliveries import FILE_KEY
from ordermill.sources.shop import Shop
from ordermill.storage.tables import UnpartitionedTable
from ordermill.storage.warehouse import next_load_time

_COMMIT_SCHEMA = {"delivery": TEXT, "checksum": TEXT, "_loaded_at": "timestamp"}


class DeliveryStore:
    """Typed shop tables stored under ``root``, with each row tagged by delivery.

    As in Bronze, rows are visible only after their commit record is written, and reads use only the
    latest load of each delivery. All six tables therefore update atomically, and a load never
    rewrites rows from other deliveries.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._commits = UnpartitionedTable(
            spark, f"{root}/commits", _COMMIT_SCHEMA, ("delivery",)
        )

    def read(self, table: SourceTable) -> DataFrame:
        """Return the rows from the latest committed load of each delivery."""
        committed_df = join_lookup(
            self._table(table).read(),
            self._current(),
            ["delivery", "_loaded_at"],
            "left_semi",
        )
        return committed_df.drop("_loaded_at")

    def shop(self) -> Shop:
        """Return the loaded deliveries as a ``Shop`` source for a warehouse."""
        return Shop(*[self.read(table).drop("delivery") for table in SHOP_TABLES])

    def load(self, landing_df: DataFrame) -> DataFrame:
        """Load valid deliveries from the landing files, skipping those already stored with the same checksum.

        Returns one row per delivery and dataset with the delivery's ``outcome``, the stored row count
        and, for each invalid file, a ``problem`` message that includes its path.
        """
        files_df = deliveries.filter_delivery_files(landing_df)
        with cached(deliveries.records(files_df)) as records_df:
            outcomes_df = checkpoint(_build_file_outcomes(files_df, records_df))
            valid_df = outcomes_df.filter(F.col("outcome") == "loaded")
            changed_df = checkpoint(
                _compute_delivery_checksums(files_df)
                .join(valid_df, "delivery", "left_semi")
                .join(self._current(), ["delivery", "checksum"], "left_anti")
            )
            if not changed_df.isEmpty():
                self._write(
                    records_df.join(changed_df, "delivery", "left_semi"), changed_df
                )
        return outcomes_df

    def _write(self, records_df: DataFrame, commits_df: DataFrame) -> None:
        loaded_at = F.timestamp_micros(F.lit(next_load_time(self._commits.read())))

        def append_to_table(table: SourceTable) -> None:
            self._table(table).append(
                deliveries.parse_typed_rows(records_df, table).withColumn(
                    "_loaded_at", loaded_at
                )
            )

        run_concurrently(
            self.spark, [partial(append_to_table, table) for table in SHOP_TABLES]
        )
        self._commits.append(commits_df.withColumn("_loaded_at", loaded_at))

    def _table(self, table: SourceTable) -> UnpartitionedTable:
        columns = {"delivery": TEXT, **table.columns, "_loaded_at": "timestamp"}
        return UnpartitionedTable(
            self.spark, f"{self.root}/{table.name}", columns, ("delivery", *table.key)
        )

    def _current(self) -> DataFrame:
        latest_aggs = [
            F.max("_loaded_at").alias("_loaded_at"),
            F.max_by("checksum", "_loaded_at").alias("checksum"),
        ]
        return self._commits.read().groupBy("delivery").agg(*latest_aggs)


def _build_file_outcomes(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    violations_agg = F.array_join(
        F.sort_array(F.collect_list("violation")), ", "
    ).alias("violations")
    file_checks_df = (
        deliveries.check_headers(files_df)
        .join(
            deliveries.violations(records_df).groupBy(*FILE_KEY).agg(violations_agg),
            FILE_KEY,
            "left",
        )
        .join(records_df.groupBy(*FILE_KEY).count(), FILE_KEY, "left")
    )
    delivery_window = Window.partitionBy("delivery")
    header_error = F.nullif("status", F.lit("ok"))
    outcome = (
        F.when(F.count(header_error).over(delivery_window) > 0, "header error")
        .when(F.count("violations").over(delivery_window) > 0, "data error")
        .otherwise("loaded")
    )
    error_message = F.concat(
        F.format_string("shop/%s/%s.csv: ", *FILE_KEY),
        F.coalesce(header_error, "violations"),
    )
    stored_row_count = F.coalesce(
        F.when(F.col("outcome") == "loaded", F.col("count")), F.lit(0)
    )
    return file_checks_df.withColumn("outcome", outcome).select(
        *FILE_KEY,
        "outcome",
        stored_row_count.alias("row_count"),
        error_message.alias("problem"),
    )


def _compute_delivery_checksums(files_df: DataFrame) -> DataFrame:
    file_checksums_df = files_df.filter(F.col("dataset").isNotNull()).select(
        "delivery", F.concat("dataset", checksum(F.col("file_bytes"))).alias("part")
    )
    concatenated_checksums = F.array_join(F.sort_array(F.collect_list("part")), ",")
    return file_checksums_df.groupBy("delivery").agg(
        checksum(concatenated_checksums).alias("checksum")
    )

"""Helpers for reading Parquet as a stream and running foreachBatch queries."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.schemas import Columns, to_ddl
from ordermill.session import (
    cached,
    new_scratch_path,
    shuffle_partitions,
    temporary_defaults,
)

BatchHandler = Callable[[DataFrame, int], object]

# State grows without bound when there is no watermark, so keep it on disk in RocksDB instead of on the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_parquet_stream(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from a directory, using an explicit schema."""
    reader = spark.readStream.schema(to_ddl(columns)).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def replay(df: DataFrame, event_time_col: str, num_batches: int = 3) -> DataFrame:
    """Replay a static DataFrame as a stream, to run a streaming job over historical data.

    Rows are written unchanged and range-partitioned by ``event_time_col``, so each batch touches few
    dates. Files are read in the order their writes finished, which may differ from event-time order.
    """
    spark = df.sparkSession
    files_per_batch = shuffle_partitions(spark)
    path = new_scratch_path(spark, "replay")
    df.repartitionByRange(
        num_batches * files_per_batch, event_time_col, F.xxhash64(*df.columns)
    ).write.parquet(path)
    return read_parquet_stream(spark, path, dict(df.dtypes), files_per_batch)


def start_foreach_batch(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint_path: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler`` on each micro-batch, resuming from ``checkpoint_path``.

    With a trigger ``interval`` such as "1 minute", the query runs until stopped. Without one, it
    processes all available data and then terminates.
    """

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            handler(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_path
    )
    with temporary_defaults(stream.sparkSession, STATE_STORE_SETTINGS):
        return writer.trigger(**trigger).foreachBatch(process_cached_batch).start()

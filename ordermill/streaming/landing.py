"""Streaming ingestion of orders into Bronze as a series of small committed loads."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.jobs.stream_loads import StreamLoads
from ordermill.schemas import ORDERS
from ordermill.sources.shop import to_bronze_orders
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.runner import start_foreach_batch


class OrderLanding:
    """Ingests a stream of shop orders into Bronze with exactly-once semantics."""

    def __init__(self, warehouse: Warehouse):
        self._loads = StreamLoads(warehouse, ORDERS)
        self._progress = f"{warehouse.root}/progress/order_landing"

    def start(
        self, orders_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of typed shop orders."""
        return start_foreach_batch(
            to_bronze_orders(orders_df), self._loads.land, self._progress, interval
        )

    def result(self) -> DataFrame:
        """Return the orders committed to Bronze so far, with source columns as strings."""
        return self._loads.committed_rows()

"""Launch streaming jobs by name, using file sources as input."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ordermill.errors import SourceError
from ordermill.schemas import ORDERS, SHOP_TABLES
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.landing import OrderLanding
from ordermill.streaming.layers import FactRefresh, LatestOrders
from ordermill.streaming.reviews import ReviewScores, UnreviewedDeliveries
from ordermill.streaming.runner import read_parquet_stream
from ordermill.streaming.sales import HourlyOrders, LiveRevenue

# Maps each job name to its class and input streams, which are shop tables or the warehouse's Bronze tables.
STREAMING_JOBS = {
    "order-landing": (OrderLanding, ["orders"]),
    "latest-orders": (LatestOrders, ["bronze_orders"]),
    "fact-refresh": (FactRefresh, ["bronze_loads"]),
    "live-revenue": (LiveRevenue, ["orders", "order_items"]),
    "hourly-orders": (HourlyOrders, ["orders"]),
    "review-scores": (ReviewScores, ["order_reviews"]),
    "unreviewed-deliveries": (UnreviewedDeliveries, ["orders", "order_reviews"]),
}


def start_job(
    name: str, warehouse: Warehouse, topics_dir: str | None, interval: str | None = None
) -> StreamingQuery:
    """Start the named job. Shop tables are streamed from Parquet files in ``topics_dir``/TABLE."""
    job_cls, inputs = STREAMING_JOBS[name]
    return job_cls(warehouse).start(
        *[_stream(table, warehouse, topics_dir) for table in inputs], interval=interval
    )


def read_job_result(name: str, warehouse: Warehouse) -> DataFrame:
    """Read the output that the named job has written so far."""
    job_cls, _ = STREAMING_JOBS[name]
    return job_cls(warehouse).result()


def _stream(name: str, warehouse: Warehouse, topics_dir: str | None) -> DataFrame:
    bronze_tables = {
        "bronze_orders": warehouse.bronze_table(ORDERS),
        "bronze_loads": warehouse.loads,
    }
    if table := bronze_tables.get(name):
        table.create()
        return read_parquet_stream(warehouse.spark, table.path, table.columns)
    if topics_dir is None:
        raise SourceError(f"This job needs a topics folder from which to read {name}")
    columns = next(table.columns for table in SHOP_TABLES if table.name == name)
    return read_parquet_stream(warehouse.spark, f"{topics_dir}/{name}", columns)

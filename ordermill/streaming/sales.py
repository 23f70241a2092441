"""Streaming jobs for order volume and revenue."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.dates import Dates
from ordermill.functions.calendar import day_of
from ordermill.functions.commerce import counts_as_revenue
from ordermill.operators.combine import stack
from ordermill.plans.catalog import with_category
from ordermill.plans.gold import daily_revenue
from ordermill.schemas import INTEGER, MONEY, MONEY_TOTAL, TEXT, TIMESTAMP_NTZ
from ordermill.session import cached, run_concurrently
from ordermill.storage.logs import BatchTable, keep_latest_batch_per
from ordermill.storage.tables import DatePartitionedTable
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.runner import start_foreach_batch

_WINDOWS_SCHEMA = {
    "window_start": TIMESTAMP_NTZ,
    "window_end": TIMESTAMP_NTZ,
    "order_count": "bigint",
    "lost_orders": "bigint",
}
_ITEMS_SCHEMA = {
    "order_id": TEXT,
    "order_item_id": INTEGER,
    "product_id": TEXT,
    "price": MONEY,
}
_PENDING_ITEMS_SCHEMA = {**_ITEMS_SCHEMA, "seen_at": "bigint"}
_SOLD_ITEMS_SCHEMA = {"business_date": "date", **_ITEMS_SCHEMA}
_REPORT_SCHEMA = {
    "business_date": "date",
    "product_category": TEXT,
    "revenue": MONEY_TOTAL,
    "order_count": "bigint",
    "order_item_count": "bigint",
}


class HourlyOrders:
    """Counts orders in one-hour windows that slide every fifteen minutes, by purchase time.

    State is one row per window (96 per day), so keeping every window open is cheap.
    """

    def __init__(self, warehouse: Warehouse):
        path = f"{warehouse.root}/gold/hourly_orders"
        self._windows = BatchTable(
            warehouse.spark,
            path,
            _WINDOWS_SCHEMA,
            ("window_start",),
            keep_latest_batch_per("window_start"),
        )
        self._progress = f"{warehouse.root}/progress/hourly_orders"

    def start(self, orders: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query on a stream of typed shop orders."""
        counts = (
            orders.groupBy(F.window("order_purchase_timestamp", "1 hour", "15 minutes"))
            .agg(
                F.count("*").alias("order_count"),
                F.count_if(~counts_as_revenue()).alias("lost_orders"),
            )
            .withColumns(
                {
                    "window_start": F.col("window.start"),
                    "window_end": F.col("window.end"),
                }
            )
        )
        return start_foreach_batch(
            counts,
            self._windows.write_batch,
            self._progress,
            interval,
            output_mode="update",
        )

    def result(self) -> DataFrame:
        """Return each window's current order count and number of canceled or unavailable orders."""
        return self._windows.read()


class LiveRevenue:
    """Maintains daily revenue by category from streams of orders and items that arrive in any order.

    A stream-stream join would keep every item in state indefinitely and send all items of a hot order
    to one task. Instead, state is one small row per order, and items that arrive before their order are
    buffered in an append-only table. State tracks the range of batches containing each order's items, so
    a batch reads only the range for its new orders and skips the read if none of them has pending items.

    Distinct order counts are not additive across batches. Matched items are therefore stored, and each
    batch recomputes only the affected dates, using the warehouse's current product dimension.
    """

    def __init__(self, warehouse: Warehouse):
        spark, root = warehouse.spark, warehouse.root
        self._warehouse = warehouse
        self._waiting = BatchTable(
            spark, f"{root}/silver/waiting_items", _PENDING_ITEMS_SCHEMA, ("seen_at",)
        )
        self._sold = DatePartitionedTable(
            spark,
            f"{root}/silver/live_items",
            _SOLD_ITEMS_SCHEMA,
            ("order_id",),
            monthly=True,
        )
        keep_latest = keep_latest_batch_per("business_date")
        self._report = BatchTable(
            spark,
            f"{root}/gold/live_revenue",
            _REPORT_SCHEMA,
            ("business_date",),
            keep_latest,
        )
        self._progress = f"{root}/progress/live_revenue"

    def start(
        self, orders: DataFrame, items: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on streams of typed shop orders and items."""
        timestamped_items = items.select(
            *_ITEMS_SCHEMA, _batch_timestamp().alias("seen_at")
        )
        events = stack(
            [timestamped_items, _get_referenced_orders(orders, timestamped_items)]
        )
        return start_foreach_batch(
            events, self._refresh, self._progress, interval, output_mode="update"
        )

    def result(self) -> DataFrame:
        """Return the current revenue, distinct order count and item count per business date and category."""
        return self._report.read()

    def _refresh(self, events: DataFrame, batch_id: int) -> None:
        # Both sides of the join below read the batch. Materialize it first so that state is updated only once.
        events.count()
        if dates := self._match(events, batch_id):
            # Deduplicate because a replayed batch appends its items again.
            sales = with_category(
                self._sold.read(dates).distinct(), self._warehouse.dim_product.read()
            )
            self._report.write_batch(daily_revenue(sales), batch_id)

    def _match(self, events: DataFrame, batch_id: int) -> Dates:
        """Join items to orders, store sold items and buffer unmatched ones. Return the sold items' business dates."""
        has_order = F.col("business_date").isNotNull()
        orders = events.filter(has_order).select(
            "order_id", "business_date", "counts_as_revenue"
        )
        items = (
            events.filter(~has_order)
            .select(*_PENDING_ITEMS_SCHEMA)
            .unionByName(self._released(events.filter("awaited")))
        )
        with cached(items.join(orders, "order_id", "left")) as joined:
            sold_items = joined.filter("counts_as_revenue")
            dates = Dates.found_in(sold_items, "business_date")
            buffer_unmatched = partial(
                self._waiting.write_batch, joined.filter(~has_order), batch_id
            )
            run_concurrently(
                self._warehouse.spark,
                [partial(self._sold.append, sold_items), buffer_unmatched],
            )
        return dates

    def _released(self, late_orders: DataFrame) -> DataFrame:
        """Return the buffered items for these orders. An order is flagged ``awaited`` only in the batch it arrives in."""
        min_seen_at, max_seen_at = late_orders.agg(
            F.min("first_item_at"), F.max("last_item_at")
        ).first()
        if min_seen_at is None:
            return self._waiting.empty()
        candidates = self._waiting.read().filter(
            F.col("seen_at").between(min_seen_at, max_seen_at)
        )
        return candidates.join(late_orders.select("order_id"), "order_id", "left_semi")


def _batch_timestamp() -> Column:
    """Return the timestamp that identifies a row's micro-batch. It stays the same when the batch is replayed."""
    return F.unix_micros(F.current_timestamp())


def _get_referenced_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Emit each batch's new orders, plus any earlier orders referenced by its items."""
    incoming_orders = orders.select(
        "order_id",
        day_of("order_purchase_timestamp").alias("business_date"),
        counts_as_revenue().alias("counts_as_revenue"),
        _batch_timestamp().alias("arrived_at"),
    )
    has_earlier_items = (F.col("first_item_at") != _batch_timestamp()) | (
        F.col("last_item_at") != _batch_timestamp()
    )
    return (
        stack([incoming_orders, items.select("order_id", "seen_at")])
        .groupBy("order_id")
        .agg(
            F.max("business_date").alias("business_date"),
            F.max("counts_as_revenue").alias("counts_as_revenue"),
            F.min("arrived_at").alias("arrived_at"),
            F.min("seen_at").alias("first_item_at"),
            F.max("seen_at").alias("last_item_at"),
        )
        .filter(F.col("business_date").isNotNull())
        .withColumn(
            "awaited", (F.col("arrived_at") == _batch_timestamp()) & has_earlier_items
        )
    )

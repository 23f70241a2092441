"""Incremental updates to Silver and Gold from streams of Bronze rows and commit records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermill.dates import Dates
from ordermill.functions.commerce import sum_money
from ordermill.jobs.upsert import latest_orders
from ordermill.plans import gold
from ordermill.plans.bronze import get_latest_shop_loads
from ordermill.session import checkpoint
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.runner import start_foreach_batch


class LatestOrders:
    """Upserts a stream of Bronze order versions into a table of the latest valid row per order."""

    def __init__(self, warehouse: Warehouse):
        self.table = latest_orders(warehouse)
        self._progress = f"{warehouse.root}/progress/latest_orders"

    def start(
        self, bronze_orders_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of Bronze order rows."""
        return start_foreach_batch(
            bronze_orders_df, self.table.upsert, self._progress, interval
        )

    def result(self) -> DataFrame:
        """Return one Silver row per order, with the load time of its latest valid version."""
        return self.table.read().drop("first_loaded_at")


class FactRefresh:
    """Consumes the Bronze commit log and overwrites a date's fact partition whenever a newer load is committed.

    Silver lags until the next ``apply_reloads`` or ``resume``, but stale Silver data cannot overwrite these facts.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._progress = f"{warehouse.root}/progress/fact_refresh"

    def start(
        self, commits_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of commit records."""
        return start_foreach_batch(
            commits_df,
            lambda batch_df, _: self._apply(batch_df),
            self._progress,
            interval,
        )

    def result(self) -> DataFrame:
        """Return the latest applied load time, item count and revenue for each date."""
        applied_loads_df = self._warehouse.built_loads("facts").toDF(
            "business_date", "loaded_at"
        )
        revenue = F.when(F.col("counts_as_revenue"), F.col("price"))
        daily_totals_df = (
            self._warehouse.facts.read()
            .groupBy("business_date")
            .agg(F.count("*").alias("item_count"), sum_money(revenue).alias("revenue"))
        )
        return applied_loads_df.join(daily_totals_df, "business_date", "left").fillna(0)

    def _apply(self, commits_df: DataFrame) -> None:
        loads_df = checkpoint(
            self._warehouse.newer_than_built(get_latest_shop_loads(commits_df), "facts")
        )
        if dates := Dates.found_in(loads_df, "_business_date"):
            self._warehouse.facts.replace(
                gold.facts(self._warehouse.bronze(dates).snapshot(loads_df)), dates
            )
            self._warehouse.record_build("facts", loads_df)

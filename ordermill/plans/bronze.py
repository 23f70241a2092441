"""Resolve committed and current Bronze loads and read their rows.

Bronze is append-only. A load becomes visible once its commit record exists, so rows from an interrupted
load are ignored, and an empty committed load supersedes earlier loads for the same date.
"""

from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.errors import MissingLoadError
from ordermill.operators.ordered import get_top_n_per_group
from ordermill.schemas import SourceTable

SHOP_LOAD = "shop"
CATALOG_LOAD = "catalog"
LOAD_KEY = ["_business_date", "_loaded_at"]


@dataclass(frozen=True)
class Snapshot:
    """Input to the Silver layer: one shop load per business date and one catalog load."""

    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    catalog: DataFrame

    def table(self, table: SourceTable) -> DataFrame:
        return getattr(self, table.name)


@dataclass(frozen=True)
class Bronze:
    """Bronze tables across all loads, with the commit records in ``loads``."""

    orders: DataFrame
    order_items: DataFrame
    order_payments: DataFrame
    catalog: DataFrame
    loads: DataFrame

    def table(self, table: SourceTable) -> DataFrame:
        return getattr(self, table.name)

    def on(self, dates: Dates) -> "Bronze":
        """Filter shop loads to ``dates``. The catalog has no business date and is not filtered."""
        date_filter = dates.include("_business_date")
        return Bronze(
            self.orders.filter(date_filter),
            self.order_items.filter(date_filter),
            self.order_payments.filter(date_filter),
            self.catalog,
            self.loads.filter(date_filter | (F.col("load_kind") == CATALOG_LOAD)),
        )

    def catalog_only(self) -> "Bronze":
        """Keep the catalog loads and filter out all shop loads."""
        return self.on(Dates([]))

    def as_of(self, timestamp: datetime) -> "Bronze":
        """Return a point-in-time view of Bronze that excludes commits after ``timestamp``."""
        if timestamp.tzinfo is None:
            raise ValueError("Load times are instants, so the moment needs a time zone")
        return replace(
            self, loads=self.loads.filter(F.col("_loaded_at") <= F.lit(timestamp))
        )

    def union(self, other: "Bronze") -> "Bronze":
        """Union each table, including the commit records, with its counterpart in ``other``."""
        return Bronze(
            *[
                getattr(self, field.name).unionByName(getattr(other, field.name))
                for field in fields(self)
            ]
        )

    def shop_loads(self) -> DataFrame:
        """Return the distinct committed shop loads."""
        return _filter_shop_commits(self.loads).distinct()

    def committed_dates(self) -> Dates:
        """Return the dates with a committed shop load, including empty loads."""
        return Dates.found_in(_filter_shop_commits(self.loads), "_business_date")

    def current_loads(self) -> DataFrame:
        """Return the latest committed load for each date."""
        return get_latest_shop_loads(self.loads)

    def oldest_loads(self) -> DataFrame:
        """Return the earliest committed load for each date."""
        return (
            _filter_shop_commits(self.loads)
            .groupBy("_business_date")
            .agg(F.min("_loaded_at").alias("_loaded_at"))
        )

    def previous_loads(self) -> DataFrame:
        """Return the second most recent committed load for each reloaded date."""
        latest_two = get_top_n_per_group(
            self.shop_loads(),
            ["_business_date"],
            [F.col("_loaded_at").desc()],
            2,
            "age",
        )
        return latest_two.filter(F.col("age") == 2).drop("age")

    def catalog_commits(self) -> DataFrame:
        """Return the checksum and load timestamp of each catalog commit record."""
        return self.loads.filter(F.col("load_kind") == CATALOG_LOAD).select(
            "_source_checksum", "_loaded_at"
        )

    def catalog_versions(self) -> DataFrame:
        """Return the distinct load timestamps of committed catalogs."""
        return self.catalog_commits().select("_loaded_at").distinct()

    def committed_catalogs(self) -> DataFrame:
        """Return the rows of all committed catalogs."""
        return self.catalog.join(self.catalog_commits(), "_loaded_at", "left_semi")

    def current_catalog(self) -> DataFrame:
        """Return the rows of the latest committed catalog."""
        return self._catalog_at(self.catalog_commits().agg(F.max("_loaded_at")))

    def previous_catalog(self) -> DataFrame:
        """Return the rows of the previous catalog, or of the current one if there is only one version."""
        latest_two = self.catalog_versions().orderBy(F.desc("_loaded_at")).limit(2)
        return self._catalog_at(latest_two.agg(F.min("_loaded_at")))

    def snapshot(
        self, loads: DataFrame | None = None, catalog: DataFrame | None = None
    ) -> Snapshot:
        """Build a snapshot from ``loads`` (at most one per date) and ``catalog``. Both default to the current ones."""
        loads = self.current_loads() if loads is None else loads
        # Safe to broadcast: there is at most one row per date.
        shop_tables = [
            df.join(F.broadcast(loads), LOAD_KEY, "left_semi").select(df.columns)
            for df in (self.orders, self.order_items, self.order_payments)
        ]
        return Snapshot(
            *shop_tables, self.current_catalog() if catalog is None else catalog
        )

    def readiness(self, dates: Dates) -> DataFrame:
        """Return each date's current load timestamps and whether it is ready to transform. Empty loads count as loaded."""
        catalog_loaded_at = self.catalog_commits().agg(F.max("_loaded_at")).scalar()
        return (
            dates.to_frame(self.loads.sparkSession, "_business_date")
            .join(self.current_loads(), "_business_date", "left")
            .select(
                F.col("_business_date").alias("business_date"),
                F.col("_loaded_at").alias("shop_loaded_at"),
                catalog_loaded_at.alias("catalog_loaded_at"),
            )
            .withColumn(
                "ready",
                F.col("shop_loaded_at").isNotNull()
                & F.col("catalog_loaded_at").isNotNull(),
            )
        )

    def require(self, dates: Dates) -> None:
        """Raise if the catalog or any date has no committed load, so that missing data is not treated as empty."""
        load_kind = F.col("load_kind")
        loaded_dates, catalog_count = self.loads.agg(
            F.collect_set(F.when(load_kind == SHOP_LOAD, F.col("_business_date"))),
            F.count_if(load_kind == CATALOG_LOAD),
        ).first()
        if not catalog_count:
            raise MissingLoadError(f"Bronze has no committed catalog load for {dates}")
        if missing_dates := Dates(set(dates) - set(loaded_dates)):
            raise MissingLoadError(
                f"Bronze has no committed shop load for {missing_dates}"
            )

    def _catalog_at(self, loaded_at_df: DataFrame) -> DataFrame:
        # The scalar subquery is pushed down to the scan, which then skips the other catalog loads.
        return self.catalog.filter(F.col("_loaded_at") == loaded_at_df.scalar())


def get_latest_shop_loads(commit_records: DataFrame) -> DataFrame:
    """Return the latest shop load for each date in ``commit_records``."""
    return (
        _filter_shop_commits(commit_records)
        .groupBy("_business_date")
        .agg(F.max("_loaded_at").alias("_loaded_at"))
    )


def _filter_shop_commits(commit_records: DataFrame) -> DataFrame:
    is_shop_load = (F.col("load_kind") == SHOP_LOAD) & F.col(
        "_business_date"
    ).isNotNull()
    return commit_records.filter(is_shop_load).select(LOAD_KEY)

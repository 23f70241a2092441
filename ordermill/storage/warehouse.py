"""Table definitions for a warehouse stored under a single root directory."""

import hashlib
import time
from collections.abc import Mapping
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.dates import Dates
from ordermill.errors import JobError
from ordermill.plans import gold
from ordermill.plans.bronze import CATALOG_LOAD, LOAD_KEY, SHOP_LOAD, Bronze
from ordermill.schemas import (
    INTEGER,
    MONEY,
    TEXT,
    TIMESTAMP_NTZ,
    SourceTable,
    text_columns,
)
from ordermill.session import new_scratch_path
from ordermill.storage import files
from ordermill.storage.key_index import KeyIndex
from ordermill.storage.logs import LogTable
from ordermill.storage.tables import (
    DatePartitionedTable,
    StoredTable,
    UnpartitionedTable,
    to_sql_literal,
)
from ordermill.storage.versions import BlueGreenTable

T = TypeVar("T", bound=StoredTable)

_PRIVATE_PREFIX = "private_"

# Tables that the daily run keeps up to date for other sessions to query.
PUBLIC_TABLES = (
    *(f"bronze.{table.name}" for table in schemas.EXTRACTED_TABLES),
    *(
        f"bronze.{name}"
        for name in (*schemas.SHEET_HEADERS, "shop_loads", "catalog_loads")
    ),
    *(f"silver.{name}" for name in ("orders", "order_items", "payments", "quarantine")),
    *(
        f"gold.{name}"
        for name in ("fact_order_items", "dim_product", "dim_date", gold.REPORT_NAME)
    ),
)

COMMIT_RECORDS_SCHEMA = {
    **schemas.BRONZE_LOADS,
    "row_counts": "map<string,bigint>",
    "stream_batch": "bigint",
    "arrival": "struct<received_at:timestamp,file_path:string>",
}
BUILDS_SCHEMA = {
    "step": TEXT,
    "_business_date": "date",
    "_loaded_at": "timestamp",
    "recorded_at": "timestamp",
}
SILVER_ORDERS_SCHEMA = {
    "business_date": "date",
    **text_columns(["order_id", "customer_id", "order_status"]),
    "purchased_at": TIMESTAMP_NTZ,
    "estimated_delivery_at": TIMESTAMP_NTZ,
    "delivered_at": TIMESTAMP_NTZ,
}
_ITEM_ID_COLUMNS = {
    "business_date": "date",
    "order_id": TEXT,
    "order_item_id": INTEGER,
    "product_id": TEXT,
    "seller_id": TEXT,
}
SILVER_ORDER_ITEMS_SCHEMA = {**_ITEM_ID_COLUMNS, "price": MONEY, "freight": MONEY}
SILVER_PAYMENTS_SCHEMA = {
    "business_date": "date",
    "order_id": TEXT,
    "payment_sequential": INTEGER,
    "payment_type": TEXT,
    "payment_installments": INTEGER,
    "payment_value": MONEY,
}
QUARANTINE_SCHEMA = {
    "business_date": "date",
    **text_columns(["entity", "record_key", "failure_reason"]),
    "loaded_at": "timestamp",
}
FACTS_SCHEMA = {
    **_ITEM_ID_COLUMNS,
    "order_status": TEXT,
    "price": MONEY,
    "freight": MONEY,
    "counts_as_revenue": "boolean",
}
DIM_PRODUCT_SCHEMA = text_columns(
    ["product_id", "product_category_name", "product_category"]
)
DIM_DATE_SCHEMA = {
    "calendar_date": "date",
    **dict.fromkeys(["year", "month", "day_of_month", "day_of_week"], INTEGER),
    "is_weekend": "boolean",
}
DIM_CUSTOMER_SCHEMA = {
    **text_columns(
        [
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ]
    ),
    "order_count": "bigint",
    "first_purchase_at": TIMESTAMP_NTZ,
    "last_purchase_at": TIMESTAMP_NTZ,
}
CUSTOMER_LINKS_SCHEMA = text_columns(["customer_id", "customer_unique_id"])
DIM_SELLER_SCHEMA = {
    **schemas.SELLERS.columns,
    "is_registered": "boolean",
    "item_count": "bigint",
    "first_sale_date": "date",
    "last_sale_date": "date",
}


class Warehouse:
    """The Bronze, Silver and Gold tables under ``root``.

    ``inherited`` is read-only Bronze history stored elsewhere and included in this warehouse's reads.
    With a ``prefix``, which may be empty, runs register the warehouse's own tables in the Spark catalog as
    ``PREFIXsilver.orders`` and so on. Later runs detect the prefix and keep those entries up to date.
    Without a prefix, only the report is published, under a private name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        inherited: Bronze | None = None,
        prefix: str | None = None,
    ):
        self.spark = spark
        self.root = root = files.qualify_path(spark, root)
        self.inherited = inherited
        prefix = self._earlier_prefix() if prefix is None else prefix
        self._publishes_all = prefix is not None
        self.prefix = (
            prefix
            if self._publishes_all
            else f"{_PRIVATE_PREFIX}{hashlib.sha256(root.encode()).hexdigest()[:16]}_"
        )
        if self._publishes_all:
            self._require_own_prefix()

        item_key = ("order_id", "order_item_id")
        self.catalog = self._table(
            UnpartitionedTable,
            "bronze.catalog",
            schemas.BRONZE_CATALOG,
            "_loaded_at",
            "sheet_name",
        )
        self.loads = self._table(
            LogTable, "bronze.loads", COMMIT_RECORDS_SCHEMA, "_loaded_at"
        )
        self.builds = LogTable(
            spark, f"{root}/builds", BUILDS_SCHEMA, ("_business_date",)
        )
        self.orders = self._table(
            DatePartitionedTable, "silver.orders", SILVER_ORDERS_SCHEMA, "order_id"
        )
        self.order_index = KeyIndex(
            self.orders, "order_id", f"{root}/silver/order_index"
        )
        self.order_items = self._table(
            DatePartitionedTable,
            "silver.order_items",
            SILVER_ORDER_ITEMS_SCHEMA,
            *item_key,
        )
        self.payments = self._table(
            DatePartitionedTable,
            "silver.payments",
            SILVER_PAYMENTS_SCHEMA,
            "order_id",
            "payment_sequential",
        )
        self.quarantine = self._table(
            DatePartitionedTable,
            "silver.quarantine",
            QUARANTINE_SCHEMA,
            "entity",
            "record_key",
        )
        self.facts = self._table(
            DatePartitionedTable, "gold.fact_order_items", FACTS_SCHEMA, *item_key
        )
        self.dim_product = self._table(
            BlueGreenTable, "gold.dim_product", DIM_PRODUCT_SCHEMA, "product_id"
        )
        self.dim_date = self._table(
            BlueGreenTable, "gold.dim_date", DIM_DATE_SCHEMA, "calendar_date"
        )
        self.dim_customer = self._table(
            BlueGreenTable,
            "gold.dim_customer",
            DIM_CUSTOMER_SCHEMA,
            "customer_unique_id",
        )
        self.customer_links = self._table(
            BlueGreenTable, "gold.customer_links", CUSTOMER_LINKS_SCHEMA, "customer_id"
        )
        self.dim_seller = self._table(
            BlueGreenTable, "gold.dim_seller", DIM_SELLER_SCHEMA, "seller_id"
        )

    def bronze_table(self, table: SourceTable) -> DatePartitionedTable:
        """Return the Bronze table for a shop table, partitioned by month and sorted by business date and load time."""
        options = {"date_column": "_business_date", "monthly": True}
        return self._table(
            DatePartitionedTable,
            f"bronze.{table.name}",
            table.bronze_columns,
            "_loaded_at",
            **options,
        )

    def create_bronze_tables(self) -> None:
        """Create any missing Bronze tables."""
        for table in (
            *map(self.bronze_table, schemas.EXTRACTED_TABLES),
            self.catalog,
            self.loads,
        ):
            table.create()

    def bronze(self, dates: Dates | None = None) -> Bronze:
        """Read the current state of Bronze, optionally filtered to ``dates``."""
        # List the commit log first, so every load it references is complete when the data files are listed.
        loads_df = self.loads.read().select(*schemas.BRONZE_LOADS)
        shop_dfs = [
            self.bronze_table(table).read(dates) for table in schemas.EXTRACTED_TABLES
        ]
        bronze = Bronze(*shop_dfs, self.catalog.read(), loads_df)
        if self.inherited is not None:
            bronze = bronze.union(self.inherited)
        return bronze if dates is None else bronze.on(dates)

    def commit(self, commits_df: DataFrame) -> None:
        """Make loads visible by appending their commit records. Columns that do not apply may be omitted."""
        self.loads.append_at_once(
            self.loads.empty().unionByName(commits_df, allowMissingColumns=True)
        )

    def commit_records(self) -> DataFrame:
        """Return the commit records for all dates, including inherited ones, without listing any data files."""
        commits_df = self.loads.read().select(*schemas.BRONZE_LOADS)
        return (
            commits_df
            if self.inherited is None
            else commits_df.unionByName(self.inherited.loads)
        )

    def built_loads(self, *steps: str) -> DataFrame:
        """Return the latest load per date that all ``steps`` have processed."""
        latest_per_step = [
            F.max(F.when(F.col("step") == step, F.col("_loaded_at"))).alias(step)
            for step in steps
        ]
        completed_df = (
            self.builds.read().groupBy("_business_date").agg(*latest_per_step).dropna()
        )
        return completed_df.select(
            "_business_date", F.array_min(F.array(*steps)).alias("_loaded_at")
        )

    def newer_than_built(self, loads_df: DataFrame, *steps: str) -> DataFrame:
        """Filter ``loads_df`` (one load per date) to the loads still pending for at least one of ``steps``."""
        built_df = self.built_loads(*steps).withColumnRenamed("_loaded_at", "built")
        is_newer = F.col("built").isNull() | (F.col("_loaded_at") > F.col("built"))
        return (
            loads_df.join(built_df, "_business_date", "left")
            .filter(is_newer)
            .select(LOAD_KEY)
        )

    def record_build(self, step: str, loads_df: DataFrame) -> None:
        """Record the loads that a step has processed. This must be the step's final action."""
        self.builds.append_at_once(
            loads_df.withColumns(
                {"step": F.lit(step), "recorded_at": F.current_timestamp()}
            )
        )

    def publish_tables(self) -> None:
        """Register all three layers in the Spark catalog if a prefix is set. Called at the start of every run."""
        if not self._publishes_all or self.spark.catalog.tableExists(
            f"{self.prefix}gold.{gold.STAR_NAME}"
        ):
            return
        silver_tables = [self.orders, self.order_items, self.payments, self.quarantine]
        self._publish(*map(self.bronze_table, schemas.EXTRACTED_TABLES), *silver_tables)
        for sheet, header in schemas.SHEET_HEADERS.items():
            columns = ", ".join([*header, "_source_checksum", "_loaded_at"])
            query = f"SELECT {columns} FROM {{rows}} WHERE sheet_name = '{sheet}'"
            self._view(f"bronze.{sheet}", query, {"rows": self.catalog})
        for kind, column in (
            (SHOP_LOAD, "_business_date"),
            (CATALOG_LOAD, "_source_checksum"),
        ):
            query = f"SELECT {column}, _loaded_at, row_counts FROM {{rows}} WHERE load_kind = '{kind}'"
            self._view(f"bronze.{kind}_loads", query, {"rows": self.loads})
        self.publish_report()
        self.publish_star()

    def publish_report(self) -> str:
        """Create the report view over the registered fact table and product dimension, and return its name."""
        tables = {"facts": self.facts, "products": self.dim_product}
        return self._view(f"gold.{gold.REPORT_NAME}", gold.REPORT_SQL, tables)

    def publish_star(self) -> str:
        """Create the view joining facts to the date, product, customer and seller dimensions, and return its name."""
        tables = {
            "facts": self.facts,
            "orders": self.orders,
            "links": self.customer_links,
            "dates": self.dim_date,
            "products": self.dim_product,
            "customers": self.dim_customer,
            "sellers": self.dim_seller,
        }
        return self._view(f"gold.{gold.STAR_NAME}", gold.STAR_SQL, tables)

    def report(self) -> DataFrame:
        """Return the current report, including changes from runs that used a separate Spark catalog."""
        if not self.dim_product.exists():
            raise JobError(
                f"{self.root} has no product dimension yet; run the dimensions step first"
            )
        return self.spark.table(self.publish_report())

    def register_views(self) -> None:
        """Register the current state of each table and the report as temporary views in this session."""
        bronze = self.bronze()
        views = {
            **{
                f"bronze_{table.name}": bronze.table(table)
                for table in schemas.EXTRACTED_TABLES
            },
            "bronze_catalog": bronze.catalog,
            "bronze_loads": bronze.loads,
            "silver_orders": self.orders.read(),
            "silver_order_items": self.order_items.read(),
            "silver_payments": self.payments.read(),
            "silver_quarantine": self.quarantine.read(),
            "fact_order_items": self.facts.read(),
            "dim_product": self.dim_product.read(),
            "dim_date": self.dim_date.read(),
            "dim_customer": self.dim_customer.read(),
            "dim_seller": self.dim_seller.read(),
        }
        views[gold.REPORT_NAME] = gold.report(
            views["fact_order_items"], views["dim_product"]
        )
        for name, df in views.items():
            df.createOrReplaceTempView(name)

    def _table(
        self,
        kind: type[T],
        name: str,
        columns: schemas.Columns,
        *order_by: str,
        **options: object,
    ) -> T:
        path = f"{self.root}/{name.replace('.', '/')}"
        return kind(
            self.spark, path, columns, order_by, name=self.prefix + name, **options
        )

    def _earlier_prefix(self) -> str | None:
        databases = files.list_dir(self.spark, f"{self.root}/databases")
        public_databases = [
            name
            for name in databases
            if name.endswith("gold") and not name.startswith(_PRIVATE_PREFIX)
        ]
        return min(public_databases).removesuffix("gold") if public_databases else None

    def _require_own_prefix(self) -> None:
        database = f"{self.prefix}gold"
        catalog = self.spark.catalog
        if (
            catalog.databaseExists(database)
            and catalog.getDatabase(database).description != self.root
        ):
            raise JobError(
                f"The database {database} does not belong to {self.root}; choose another prefix"
            )

    def _publish(self, *tables: StoredTable) -> None:
        for database in {table.name.partition(".")[0] for table in tables}:
            # Dropping a database deletes its directory, so keep its location separate from the table data.
            owner = to_sql_literal(self.root)
            location = to_sql_literal(f"{self.root}/databases/{database}")
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database} COMMENT {owner} LOCATION {location}"
            )
        for table in tables:
            table.publish()

    def _view(self, name: str, query: str, tables: Mapping[str, StoredTable]) -> str:
        self._publish(*tables.values())
        view_name = self.prefix + name
        if not self.spark.catalog.tableExists(view_name):
            statement = query.format(
                **{placeholder: table.name for placeholder, table in tables.items()}
            )
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view_name} AS {statement}")
        return view_name


def create_scratch_warehouse(
    spark: SparkSession, inherited: Bronze | None = None
) -> Warehouse:
    """Create an empty warehouse in the session's shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), inherited)


def next_load_time(previous_loads_df: DataFrame) -> int:
    """Return the current time in epoch microseconds, or just after the latest ``_loaded_at`` if the clock is behind."""
    latest_micros = previous_loads_df.agg(F.unix_micros(F.max("_loaded_at"))).first()[0]
    return max(time.time_ns() // 1_000, (latest_micros or 0) + 1)

"""Not-null and uniqueness assertions, needed because Parquet does not enforce key constraints."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.errors import CheckFailedError
from ordermill.operators.combine import stack
from ordermill.storage.warehouse import Warehouse


@dataclass(frozen=True)
class TableAssertions:
    """Constraints on one table: non-nullable columns and a unique key."""

    table_name: str
    not_null: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()

    def results(self, df: DataFrame) -> DataFrame:
        """Return one row per assertion with its ``violations`` count, computed in a single pass over ``df``."""
        totals = self._per_key(df).selectExpr(
            "count(repeated) AS repeated",
            *[
                f"coalesce(sum(null_{name}), 0) AS null_{name}"
                for name in self.not_null
            ],
        )
        return totals.select(self._per_assertion("violations"))

    def violations(self, df: DataFrame) -> DataFrame:
        """Return one row per assertion and violating key. The key is serialized as JSON, omitting null fields."""
        failures = (
            self._per_key(df)
            .select(*self.unique, self._per_assertion("row_count"))
            .filter("row_count > 0")
        )
        key_json = F.to_json(F.struct(*self.unique)).alias("key_value")
        return failures.select(
            "table_name", "check_type", "column_names", key_json, "row_count"
        )

    def _per_key(self, df: DataFrame) -> DataFrame:
        """For each key, count its rows (``repeated``, null if unique) and the nulls in each ``not_null`` column."""
        null_counts = [
            F.expr(f"count_if({name} IS NULL) AS null_{name}") for name in self.not_null
        ]
        return df.groupBy(*self.unique).agg(
            F.expr("nullif(count(*), 1) AS repeated"), *null_counts
        )

    def _per_assertion(self, count_col: str) -> Column:
        """Unpivot the count columns into one labeled row per assertion."""
        entries = [f"'not_null', '{name}', null_{name}" for name in self.not_null]
        if self.unique:
            entries.append(f"'unique', '{','.join(self.unique)}', repeated")
        values = ", ".join(f"'{self.table_name}', {entry}" for entry in entries)
        return F.expr(
            f"stack({len(entries)}, {values}) AS (table_name, check_type, column_names, {count_col})"
        )


SILVER_ORDERS = TableAssertions(
    "silver_orders", ("business_date", "order_id"), ("order_id",)
)
SILVER_ORDER_ITEMS = TableAssertions(
    "silver_order_items", ("order_id", "product_id"), ("order_id", "order_item_id")
)
SILVER_PAYMENTS = TableAssertions(
    "silver_payments", ("order_id",), ("order_id", "payment_sequential")
)
QUARANTINE = TableAssertions("silver_quarantine", ("failure_reason",))
FACTS = TableAssertions(
    "fact_order_items",
    ("business_date", "product_id"),
    ("business_date", "order_id", "order_item_id"),
)
DIM_PRODUCT = TableAssertions(
    "dim_product", ("product_id", "product_category"), ("product_id",)
)
REPORT = TableAssertions(
    "daily_revenue_by_category", unique=("business_date", "product_category")
)


def read_tables_with_assertions(
    warehouse: Warehouse,
) -> dict[TableAssertions, DataFrame]:
    """Read each warehouse table that has assertions, unfiltered."""
    return {
        SILVER_ORDERS: warehouse.orders.read(),
        SILVER_ORDER_ITEMS: warehouse.order_items.read(),
        SILVER_PAYMENTS: warehouse.payments.read(),
        QUARANTINE: warehouse.quarantine.read(),
        FACTS: warehouse.facts.read(),
        DIM_PRODUCT: warehouse.dim_product.read(),
        REPORT: warehouse.report(),
    }


def evaluate(tables: Mapping[TableAssertions, DataFrame]) -> DataFrame:
    """Evaluate each table's assertions and union the results."""
    results = stack(assertions.results(df) for assertions, df in tables.items())
    return results.withColumn("passed", F.col("violations") == 0)


def enforce_assertions(tables: Mapping[TableAssertions, DataFrame]) -> None:
    """Fail the calling job if any assertion is violated."""
    failures = evaluate(tables).filter(~F.col("passed")).collect()
    if failures:
        details = [
            f"{row.table_name} {row.check_type}({row.column_names}): {row.violations}"
            for row in failures
        ]
        raise CheckFailedError(f"Violated assertions: {'; '.join(sorted(details))}")

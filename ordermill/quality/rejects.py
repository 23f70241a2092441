"""Quarantine audits: row count reconciliation, failure reasons and revenue impact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.calendar import month_of
from ordermill.functions.commerce import counts_as_revenue, sum_money, safe_divide
from ordermill.operators.combine import join_lookup, stack, sum_by_key
from ordermill.plans import catalog
from ordermill.plans.bronze import Snapshot
from ordermill.plans.silver import ITEM, ORDER, PAYMENT, ValidationResults
from ordermill.schemas import PRODUCTS_SHEET

ENTITIES = (ORDER, ITEM, PAYMENT)


def reconcile_row_counts(
    loads: DataFrame, snapshot: Snapshot, results: ValidationResults
) -> DataFrame:
    """Compare Bronze row counts with Silver plus quarantine for each committed date and entity.

    Bronze is counted in a separate scan to detect rows dropped or duplicated during validation.
    """
    key_cols = ["business_date", "entity"]
    expected_keys = loads.select(
        F.col("_business_date").alias("business_date"),
        F.explode(F.lit([entity.name for entity in ENTITIES])).alias("entity"),
    )
    accepted_flag = F.col("failure_reason").isNull().cast("int")
    outcomes = _union_by_entity(
        results.orders, results.order_items, results.payments, keep=["failure_reason"]
    ).select(
        *key_cols,
        accepted_flag.alias("silver_rows"),
        (1 - accepted_flag).alias("quarantined_rows")
    )
    counts = sum_by_key(
        key_cols,
        expected_keys,
        _get_loaded_rows(snapshot).withColumn("bronze_rows", F.lit(1)),
        outcomes,
    )
    return counts.withColumn(
        "balanced",
        F.col("bronze_rows") == F.col("silver_rows") + F.col("quarantined_rows"),
    )


def compute_reason_trend(snapshot: Snapshot, quarantine: DataFrame) -> DataFrame:
    """Count rejected rows per month, entity and reason, with the reject rate and the date with the most rejects."""
    month = month_of("business_date").alias("month")
    loaded_counts = (
        _get_loaded_rows(snapshot)
        .groupBy(month, "entity")
        .agg(F.count("*").alias("loaded_rows"))
    )
    daily_rejects = quarantine.groupBy(
        "business_date", "entity", "failure_reason"
    ).count()
    monthly_rejects = daily_rejects.groupBy(month, "entity", "failure_reason").agg(
        F.sum("count").alias("rejected_rows"),
        F.count("*").alias("affected_dates"),
        F.min_by("business_date", F.struct(-F.col("count"), "business_date")).alias(
            "worst_date"
        ),
    )
    return monthly_rejects.join(loaded_counts, ["month", "entity"]).select(
        "month",
        "entity",
        "failure_reason",
        "rejected_rows",
        "affected_dates",
        safe_divide(F.col("rejected_rows"), F.col("loaded_rows")).alias("reject_share"),
        "worst_date",
    )


def get_quarantined_items(quarantine: DataFrame, bronze_items: DataFrame) -> DataFrame:
    """Return the full Bronze item rows matching quarantine entries, including accepted rows with the same key."""
    join_keys = ["business_date", "loaded_at", "record_key"]
    rejects_by_key = (
        quarantine.filter(F.col("entity") == ITEM.name)
        .groupBy(*join_keys)
        .agg(
            F.array_join(F.sort_array(F.collect_set("failure_reason")), ",").alias(
                "failure_reasons"
            ),
            F.count("*").alias("reject_count"),
        )
    )
    items = bronze_items.withColumnsRenamed(
        {"_business_date": "business_date", "_loaded_at": "loaded_at"}
    )
    matched_items = join_lookup(
        items.withColumn("record_key", ITEM.record_key()),
        rejects_by_key,
        join_keys,
        "inner",
    )
    return matched_items.select(
        "business_date",
        "record_key",
        "failure_reasons",
        "reject_count",
        *items.drop(*join_keys).columns
    )


def compute_unknown_product_exposure(
    validated_items: DataFrame, committed_catalogs: DataFrame
) -> DataFrame:
    """Compute the revenue that would be recovered by adding each missing product to the current catalog."""
    is_recoverable = ITEM.own_failure().isNull() & counts_as_revenue()
    exposure = (
        validated_items.filter(F.col("failure_reason") == "unknown product")
        .groupBy("product_id")
        .agg(
            F.count("*").alias("item_count"),
            F.min("_business_date").alias("first_date"),
            F.max("_business_date").alias("last_date"),
            sum_money(F.when(is_recoverable, F.col("parsed_price"))).alias(
                "withheld_revenue"
            ),
        )
    )
    listings = catalog.sheet(committed_catalogs, PRODUCTS_SHEET)
    last_listed = listings.groupBy("product_id").agg(
        F.max("_loaded_at").alias("last_listed_at")
    )
    return exposure.join(last_listed, "product_id", "left")


def _get_loaded_rows(snapshot: Snapshot) -> DataFrame:
    return _union_by_entity(
        snapshot.orders, snapshot.order_items, snapshot.order_payments, keep=[]
    )


def _union_by_entity(*tables: DataFrame, keep: list[str]) -> DataFrame:
    return stack(
        df.select(
            F.col("_business_date").alias("business_date"),
            F.lit(entity.name).alias("entity"),
            *keep
        )
        for entity, df in zip(ENTITIES, tables, strict=True)
    )

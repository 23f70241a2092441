"""Releasing items that were quarantined as unknown products, once the catalog lists those products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.jobs.build import Build
from ordermill.operators.combine import join_lookup, sum_by_key
from ordermill.plans import catalog
from ordermill.plans.silver import ITEM
from ordermill.session import checkpoint
from ordermill.storage.warehouse import Warehouse

_RELEASE_START_MARKER = "release"


def affected_dates(warehouse: Warehouse) -> Dates:
    """Return the dates with an interrupted release or a quarantined item whose product is now in the catalog."""
    quarantined_df = checkpoint(
        _get_unknown_product_items(warehouse.quarantine.read()).toDF(
            "_business_date", "record_key"
        )
    )
    snapshot = warehouse.bronze(
        Dates.found_in(quarantined_df, "_business_date")
    ).snapshot(warehouse.built_loads("silver"))

    # Quarantine stores only keys. Get the product from the top-ranked Bronze duplicate, the only one that can fail this check.
    order_keys_df = quarantined_df.withColumn(
        "order_id", F.regexp_replace("record_key", r"/[^/]*\z", "")
    )
    bronze_items_df = snapshot.order_items.join(
        order_keys_df, ["order_id", "_business_date"], "left_semi"
    )
    items_df = (
        ITEM.first_copies(bronze_items_df)
        .withColumn("record_key", ITEM.record_key())
        .join(quarantined_df, quarantined_df.columns, "left_semi")
    )
    releasable_df = join_lookup(
        items_df, catalog.products(snapshot.catalog), ["product_id"], "left_semi"
    )
    return Dates.found_in(
        releasable_df.select("_business_date").union(
            _find_interrupted_releases(warehouse)
        ),
        "_business_date",
    )


def release_items(warehouse: Warehouse, checked: bool = True) -> DataFrame:
    """Rebuild the affected dates from their last built loads with the current catalog and return the changes per date.

    Each date is fully rebuilt, so items whose product was removed from the catalog are withdrawn in the same run.
    """
    dates = affected_dates(warehouse)
    loads_df = checkpoint(
        warehouse.built_loads("silver").filter(dates.include("_business_date"))
    )
    before_df = checkpoint(_read_fact_items(warehouse, dates, "before"))
    warehouse.record_build(_RELEASE_START_MARKER, loads_df)
    Build.of_loads(warehouse, loads_df, checked=checked).run(
        "all" if dates else "dimensions"
    )

    items_df = sum_by_key(
        ["business_date", "order_id", "order_item_id"],
        before_df,
        _read_fact_items(warehouse, dates, "after"),
    )
    changes_df = items_df.select(
        "business_date",
        (F.col("after") > F.col("before")).cast("int").alias("released_items"),
        (F.col("after") < F.col("before")).cast("int").alias("withdrawn_items"),
        F.lit(0).alias("unknown_items"),
        "revenue_before",
        "revenue_after",
    )
    unknown_df = _get_unknown_product_items(warehouse.quarantine.read(dates)).select(
        "business_date", F.lit(1).alias("unknown_items")
    )
    return sum_by_key(
        ["business_date"], dates.to_frame(warehouse.spark), changes_df, unknown_df
    )


def _get_unknown_product_items(quarantine_df: DataFrame) -> DataFrame:
    is_unknown_product = (F.col("entity") == ITEM.name) & (
        F.col("failure_reason") == "unknown product"
    )
    return quarantine_df.filter(is_unknown_product).select(
        "business_date", "record_key"
    )


def _find_interrupted_releases(warehouse: Warehouse) -> DataFrame:
    """Return the dates with a release start marker but no subsequent facts build.

    A release interrupted after Silver cannot be detected from the quarantine table.
    """
    build_log_df = warehouse.builds.read().filter(
        F.col("step").isin(_RELEASE_START_MARKER, "facts")
    )
    last_steps_df = build_log_df.groupBy("_business_date").agg(
        F.max_by("step", "recorded_at").alias("step")
    )
    return last_steps_df.filter(F.col("step") == _RELEASE_START_MARKER).select(
        "_business_date"
    )


def _read_fact_items(warehouse: Warehouse, dates: Dates, phase: str) -> DataFrame:
    revenue = F.when(F.col("counts_as_revenue"), F.col("price")).alias(
        f"revenue_{phase}"
    )
    facts_df = warehouse.facts.read(dates)
    return facts_df.select(
        "business_date", "order_id", "order_item_id", F.lit(1).alias(phase), revenue
    )

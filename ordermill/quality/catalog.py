"""Audits of the product catalog, whose invalid rows are dropped instead of quarantined."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.combine import stack
from ordermill.plans import catalog
from ordermill.plans.bronze import Bronze
from ordermill.schemas import PRODUCTS_SHEET, TRANSLATION_SHEET


def diff_versions(bronze: Bronze) -> DataFrame:
    """Return the products added, removed or recategorized between consecutive committed catalog versions."""
    # An unpartitioned window is safe here: it covers one row per catalog version, not per product.
    version_window = Window.orderBy("_loaded_at")
    versions = bronze.catalog_versions().select(
        "_loaded_at",
        F.when(
            F.lag("_loaded_at").over(version_window).isNotNull(), F.col("_loaded_at")
        ).alias("new_in"),
        F.lead("_loaded_at").over(version_window).alias("old_in"),
    )
    product_versions = catalog.dim_product(
        bronze.committed_catalogs(), within=["_loaded_at"]
    ).join(versions, "_loaded_at")

    # Each product row is the new side of its own version's diff and the old side of the next version's.
    unpivoted = product_versions.unpivot(
        ["product_id", "product_category"], ["old_in", "new_in"], "side", "loaded_at"
    )
    compared = (
        unpivoted.filter(F.col("loaded_at").isNotNull())
        .groupBy("loaded_at", "product_id")
        .agg(
            F.max(F.when(F.col("side") == "old_in", F.col("product_category"))).alias(
                "old_category"
            ),
            F.max(F.when(F.col("side") == "new_in", F.col("product_category"))).alias(
                "new_category"
            ),
        )
    )
    old = F.col("old_category")
    new = F.col("new_category")
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .otherwise("recategorized")
    )
    return compared.filter(~old.eqNullSafe(new)).select(
        "loaded_at", "product_id", change_type.alias("change_type"), old, new
    )


def audit_catalog(catalog_df: DataFrame) -> DataFrame:
    """Return seven data quality counts for one catalog, covering dropped rows and category and translation gaps."""
    category_name = F.col("product_category_name")
    product_counts = (
        catalog.products(catalog_df)
        .groupBy(category_name)
        .agg(F.count("*").alias("products"))
    )
    categories = product_counts.join(
        catalog.get_category_translations(catalog_df), "product_category_name", "full"
    )
    is_untranslated = (
        category_name.isNotNull() & F.col("product_category_name_english").isNull()
    )
    gap_counts = {
        "uncategorized product": F.when(category_name.isNull(), F.col("products")),
        "untranslated product": F.when(is_untranslated, F.col("products")),
        "unused translation": F.when(F.col("products").isNull(), 1),
    }
    return stack(
        [
            _count_dropped_rows(
                catalog.sheet(catalog_df, PRODUCTS_SHEET),
                "product_id",
                "missing product_id",
                "surplus product row",
            ),
            _count_dropped_rows(
                catalog.sheet(catalog_df, TRANSLATION_SHEET),
                "product_category_name",
                "missing category name",
                "surplus translation row",
            ),
            _sum_findings(categories, gap_counts),
        ]
    )


def _count_dropped_rows(
    sheet_df: DataFrame, key_col: str, missing_label: str, duplicate_label: str
) -> DataFrame:
    has_key = F.col(key_col).isNotNull()
    row_count = F.col("count")
    counts = {
        missing_label: F.when(~has_key, row_count),
        duplicate_label: F.when(has_key, row_count - 1),
    }
    return _sum_findings(sheet_df.groupBy(key_col).count(), counts)


def _sum_findings(df: DataFrame, counts: dict[str, Column]) -> DataFrame:
    totals = df.agg(
        *[
            F.coalesce(F.sum(count), F.lit(0)).alias(finding)
            for finding, count in counts.items()
        ]
    )
    return totals.unpivot([], None, "finding", "finding_count")

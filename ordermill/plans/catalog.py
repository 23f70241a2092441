"""Derive products, translations and categories from a catalog load.

``within`` lists extra grouping columns that identify a catalog version, so one job can process many versions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.commerce import UNCATEGORIZED
from ordermill.functions.parsing import parse_integer
from ordermill.functions.text import blank_to_null
from ordermill.operators.combine import join_lookup
from ordermill.schemas import PRODUCT_MEASURES, PRODUCTS_SHEET, TRANSLATION_SHEET


def sheet(catalog: DataFrame, name: str) -> DataFrame:
    return catalog.filter(F.col("sheet_name") == name)


def products(catalog: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per product ID with its cleaned category name."""
    return _min_value_per_key(
        sheet(catalog, PRODUCTS_SHEET), within, "product_id", "product_category_name"
    )


def get_category_translations(
    catalog: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per untrimmed category name with its cleaned English name."""
    translations = sheet(catalog, TRANSLATION_SHEET)
    return _min_value_per_key(
        translations, within, "product_category_name", "product_category_name_english"
    )


def get_translated_products(
    catalog: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``products`` with the English category name, where available."""
    return products(catalog, within).join(
        get_category_translations(catalog, within),
        [*within, "product_category_name"],
        "left",
    )


def dim_product(catalog: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build the product dimension. The category falls back from the English name to the original, then to Uncategorized."""
    category = F.coalesce(
        "product_category_name_english", "product_category_name", F.lit(UNCATEGORIZED)
    )
    return get_translated_products(catalog, within).select(
        *within,
        "product_id",
        "product_category_name",
        category.alias("product_category")
    )


def with_category(df: DataFrame, dimension: DataFrame) -> DataFrame:
    """Add ``product_category`` by joining on ``product_id``. Unmatched products default to Uncategorized."""
    categorized = join_lookup(
        df, dimension.select("product_id", "product_category"), ["product_id"]
    )
    return categorized.fillna({"product_category": UNCATEGORIZED})


def get_product_measures(catalog: DataFrame) -> DataFrame:
    """Return the maximum of each numeric attribute per product, or null if no value is a positive integer."""
    max_exprs = [
        F.max(parse_integer(F.col(name))).alias(name) for name in PRODUCT_MEASURES
    ]
    measures = (
        sheet(catalog, PRODUCTS_SHEET)
        .filter(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(*max_exprs)
    )
    return measures.withColumns(
        {name: F.when(F.col(name) > 0, F.col(name)) for name in PRODUCT_MEASURES}
    )


def _min_value_per_key(
    df: DataFrame, within: Sequence[str], key_col: str, value_col: str
) -> DataFrame:
    # The minimum is taken before cleaning, so a blank duplicate takes precedence over a non-blank name.
    return (
        df.filter(F.col(key_col).isNotNull())
        .groupBy(*within, key_col)
        .agg(blank_to_null(F.min(value_col)).alias(value_col))
    )

"""Predict a product's category from its dimensions, weight and listing attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.combine import join_lookup
from ordermill.plans import catalog
from ordermill.schemas import PRODUCT_MEASURES
from ordermill.session import checkpoint

FOLDS = 10
MIN_VARIANCE = 1e-6


def suggest_categories(catalog_df: DataFrame) -> DataFrame:
    """Return each product's ``known_category``, if any, and the category predicted from its measures.

    Uses Gaussian naive Bayes on log-transformed measures with variances pooled across categories, which
    suits rare categories and allows missing measures to be skipped. Predictions are out-of-fold: each
    fold is scored by a model trained on the other folds, to avoid label leakage.
    """
    known_category = F.when(
        F.col("product_category_name").isNotNull(), F.col("product_category")
    )
    products = checkpoint(
        catalog.dim_product(catalog_df)
        .join(catalog.get_product_measures(catalog_df), "product_id")
        .select(
            "product_id",
            known_category.alias("known_category"),
            F.pmod(F.xxhash64("product_id"), F.lit(FOLDS)).cast("int").alias("fold"),
            *[F.log(name).alias(name) for name in PRODUCT_MEASURES],
        )
    )
    predicted_category = F.array_min(F.transform("profiles", _category_cost))[
        "category"
    ]
    scored = join_lookup(products, _fit_fold_models(products), ["fold"])
    return scored.select(
        "product_id", "known_category", predicted_category.alias("suggested_category")
    )


def _fit_fold_models(products: DataFrame) -> DataFrame:
    """Return one row per fold, fitted on the other folds: per-category profiles and pooled means and variances."""
    other_folds = F.array_remove(F.sequence(F.lit(0), F.lit(FOLDS - 1)), F.col("fold"))
    category_stats = (
        products.filter(F.col("known_category").isNotNull())
        .withColumn("fold", F.explode(other_folds))
        .groupBy("fold", F.col("known_category").alias("category"))
        .agg(
            F.count("*").alias("products"),
            *[F.count(name).alias(f"count_{name}") for name in PRODUCT_MEASURES],
            *[F.avg(name).alias(f"mean_{name}") for name in PRODUCT_MEASURES],
            *[F.var_pop(name).alias(f"variance_{name}") for name in PRODUCT_MEASURES],
        )
    )
    profile = F.struct(
        "category", "products", *[f"mean_{name}" for name in PRODUCT_MEASURES]
    )
    pooled_stats = [
        _pooled_statistic(statistic, name)
        for statistic in ("mean", "variance")
        for name in PRODUCT_MEASURES
    ]
    return category_stats.groupBy("fold").agg(
        F.collect_list(profile).alias("profiles"), *pooled_stats
    )


def _pooled_statistic(statistic: str, measure: str) -> Column:
    """Average a statistic across categories, weighted by each category's non-null count."""
    name = f"{statistic}_{measure}"
    weight = F.col(f"count_{measure}")
    return F.try_divide(F.sum(weight * F.col(name)), F.sum(weight)).alias(name)


def _category_cost(profile: Column) -> Column:
    """Return a struct of the category's negative log posterior for the product, up to a constant, and its name."""
    cost = -F.log(profile["products"])
    for name in PRODUCT_MEASURES:
        deviation = F.col(name) - F.coalesce(profile[f"mean_{name}"], f"mean_{name}")
        variance = F.greatest(f"variance_{name}", F.lit(MIN_VARIANCE))
        cost += F.coalesce(deviation**2 / (2 * variance), F.lit(0.0))
    return F.struct(cost.alias("cost"), profile["category"].alias("category"))

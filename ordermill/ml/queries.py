"""Queries that train models on the earlier records in a data directory and apply them to the later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.ml import (
    categories,
    comments,
    delivery,
    features,
    forecast,
    recommendations,
    segments,
)
from ordermill.ml.training import HOLDOUT_START, evaluate_classifier
from ordermill.plans import gold
from ordermill.reports.customers import compute_rfm_metrics
from ordermill.reports.queries import latest_review_per_order
from ordermill.session import checkpoint, new_scratch_path
from ordermill.sources.folder import read_bronze, read_shop

FINAL_FOUR_WEEKS_CUTOFF = date(2018, 9, 19)


def late_delivery_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of checkout features used to predict late delivery."""
    table = features.feature_table(
        spark, new_scratch_path(spark, "late-delivery-features")
    )
    table.overwrite(_load_order_features(spark, data_dir))
    return table.read()


def late_delivery_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout order is late, and save evaluation metrics next to the model."""
    orders_df = checkpoint(_load_order_features(spark, data_dir))
    output_dir = new_scratch_path(spark, "late-delivery")
    delivery.train_lateness(orders_df, cutoff, f"{output_dir}/model")
    scored_df = checkpoint(
        delivery.score_lateness(
            delivery.filter_purchased_since(orders_df, cutoff), f"{output_dir}/model"
        )
    )
    evaluate_classifier(scored_df, "late_probability", "is_late").write.parquet(
        f"{output_dir}/quality"
    )
    return scored_df


def delivery_estimate_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the 90th percentile delivery time in days for each holdout order."""
    orders_df = checkpoint(_load_order_features(spark, data_dir))
    model_path = new_scratch_path(spark, "delivery-estimate")
    delivery.train_estimate(orders_df, cutoff, model_path)
    return delivery.predict_delivery_days(
        delivery.filter_purchased_since(orders_df, cutoff), model_path
    )


def category_revenue_forecast(
    spark: SparkSession, data_dir: str, last_known: date = FINAL_FOUR_WEEKS_CUTOFF
) -> DataFrame:
    """Return four weeks of forecast and actual daily revenue for every category."""
    report_df = gold.daily_revenue(gold.sales(read_bronze(spark, data_dir).snapshot()))
    return forecast.forecast_revenue(report_df, last_known)


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and revenue."""
    return segments.segment_customers(compute_rfm_metrics(read_shop(spark, data_dir)))


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Recommend ten products that each customer has not yet purchased, ranked best first."""
    return recommendations.recommend(
        recommendations.get_purchases_before(read_shop(spark, data_dir), cutoff)
    )


def review_complaint_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each holdout comment is a complaint, using only its text."""
    labeled_df = checkpoint(
        comments.label_comments(latest_review_per_order(spark, data_dir))
    )
    model_path = new_scratch_path(spark, "complaints")
    comments.train_complaint_model(labeled_df, cutoff, model_path)
    return comments.score_complaints(
        labeled_df.filter(F.col("answered_on") >= cutoff), model_path
    )


def product_category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A category for each uncategorized product, and a second opinion for the others."""
    return categories.suggest_categories(read_bronze(spark, data_dir).current_catalog())


def review_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each low-score comment its dominant topic."""
    return comments.assign_complaint_topics(read_shop(spark, data_dir).order_reviews)


def _load_order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.build_order_features(
        read_shop(spark, data_dir), read_bronze(spark, data_dir).current_catalog()
    )

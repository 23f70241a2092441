"""Customer segmentation by recency, frequency and revenue (RFM)."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpoint, run_concurrently

KMEANS_RUNS = 3


def segment_customers(rfm_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means. Segments are numbered in ascending order of revenue.

    Order count and revenue are log-transformed and all three features are standardized, so that neither scale
    nor outliers dominate. K-means can converge to a poor local optimum, so the lowest-cost of several runs is kept.
    """
    rfm_df = checkpoint(rfm_df)
    features = [
        F.col("recency_days"),
        F.log("order_count"),
        F.log1p(F.greatest("revenue", F.lit(0))),
    ]
    customer_count, means, stddevs = rfm_df.agg(
        F.count("*"),
        F.array(*map(F.avg, features)),
        F.array(*map(F.stddev_pop, features)),
    ).first()
    output_cols = [
        "customer_unique_id",
        "segment",
        "recency_days",
        "order_count",
        "revenue",
    ]
    if customer_count == 0:
        return rfm_df.withColumn("segment", F.lit(0)).select(output_cols)

    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(features, means, stddevs, strict=True)
    ]
    features_df = rfm_df.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    fit_jobs = [
        partial(
            KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01).fit, features_df
        )
        for seed in range(KMEANS_RUNS)
    ]
    best_model = min(
        run_concurrently(rfm_df.sparkSession, fit_jobs),
        key=lambda model: model.summary.trainingCost,
    )

    centers = best_model.clusterCenters()
    clusters_by_revenue = sorted(
        range(len(centers)), key=lambda cluster: centers[cluster][-1]
    )
    segment = (
        F.array_position(F.lit(clusters_by_revenue), F.col("prediction")).cast("int")
        - 1
    )
    return (
        best_model.transform(features_df)
        .withColumn("segment", segment)
        .select(output_cols)
    )

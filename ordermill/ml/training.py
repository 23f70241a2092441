"""Shared helpers for model training and evaluation."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.combine import stack
from ordermill.session import cached

# Models are trained on data before this date and evaluated on data from this date onward.
HOLDOUT_START = date(2018, 5, 1)


def fit(
    examples_df: DataFrame,
    encoders: Sequence[Transformer],
    estimator: Estimator,
    prior_labels: Sequence[float],
) -> PipelineModel:
    """Encode ``examples_df``, which must have a ``label`` column, and fit the estimator to it.

    Each value in ``prior_labels`` adds one synthetic example with null features. These have negligible
    weight on real data, but keep the fit well-defined on very small or single-class training sets.
    """
    prior_df = examples_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(prior_labels))).alias("label")
    )
    encoded_df = PipelineModel(list(encoders)).transform(stack([examples_df, prior_df]))
    with cached(encoded_df.select("features", "label")) as training_df:
        return PipelineModel([*encoders, estimator.fit(training_df)])


def positive_probability() -> Column:
    """Return the positive-class (label 1) probability from a binary classifier's output."""
    return vector_to_array(F.col("probability"))[1]


def evaluate_classifier(
    scored_df: DataFrame, probability_col: str, label_col: str
) -> DataFrame:
    """Compute one row of metrics over the labeled rows. ROC AUC is null unless both classes are present."""
    labeled_df = scored_df.filter(F.col(label_col).isNotNull()).select(
        probability_col, F.col(label_col).cast("double").alias("label")
    )
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=probability_col).evaluate(
            labeled_df
        )
        if labeled_df.head()
        else None
    )
    return labeled_df.agg(
        F.count("*").alias("labeled_rows"),
        F.avg("label").alias("positive_share"),
        F.avg(probability_col).alias("mean_probability"),
        F.when(F.min("label") < F.max("label"), F.lit(auc).cast("double")).alias(
            "area_under_roc"
        ),
    )

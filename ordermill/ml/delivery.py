"""Checkout-time models for late delivery classification and delivery date estimation."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.calendar import day_of
from ordermill.ml import training
from ordermill.ml.features import require_known_at_checkout

# Numeric features are skewed, so they are log-transformed. Each categorical feature is derived by a SQL expression.
NUMERIC_FEATURES = (
    "promised_days",
    "item_count",
    "seller_count",
    "total_weight_g",
    "total_freight",
)
CATEGORICAL_FEATURES = {
    "customer_state": "customer_state",
    "cross_state_items": "cross_state_items > 0",
    "purchased_at": "month(purchased_at) >= 11",
}
NUM_HASHED_FEATURES = 512
COVERAGE = 0.9


def train_lateness(
    features: DataFrame,
    cutoff: date,
    path: str,
    amounts: Sequence[str] = NUMERIC_FEATURES,
) -> None:
    """Fit a logistic regression to the orders whose outcome was known before ``cutoff``, and save it."""
    train_df = _filter_delivered_before(features, cutoff).withColumn(
        "label", F.col("is_late").cast("double")
    )
    estimator = LogisticRegression(regParam=0.005, maxIter=50, tol=1e-4)
    training.fit(
        train_df.dropna(subset="label"),
        _build_feature_stages(amounts, CATEGORICAL_FEATURES),
        estimator,
        [0.0, 1.0],
    ).save(path)


def score_lateness(features: DataFrame, path: str) -> DataFrame:
    """Predict each order's ``late_probability`` with the saved model."""
    scored = PipelineModel.load(path).transform(features)
    return scored.select(
        "order_id", training.positive_probability().alias("late_probability"), "is_late"
    )


def train_estimate(
    features: DataFrame,
    cutoff: date,
    path: str,
    amounts: Sequence[str] = NUMERIC_FEATURES,
) -> None:
    """Fit a delivery time regression, add a margin that covers 90% of the training orders, and save it.

    The target is log-transformed, so the margin in days grows with the predicted delivery time.
    """
    train_df = (
        _filter_delivered_before(features, cutoff)
        .withColumn("label", F.log1p("actual_days"))
        .dropna(subset="label")
    )
    base_model = training.fit(
        train_df,
        _build_feature_stages(amounts, CATEGORICAL_FEATURES),
        LinearRegression(regParam=0.005),
        [0.0],
    )
    # Log residuals rounded to two decimals have low cardinality, so the exact percentile is cheap and deterministic.
    residual_percentile = (
        F.percentile(F.rint(100 * (F.col("label") - F.col("prediction"))), COVERAGE)
        / 100
    )
    margin = base_model.transform(train_df).agg(residual_percentile).first()[0] or 0.0
    proposed_days_expr = f"CAST(greatest(rint(expm1(least(prediction + {margin!r}D, 20))), 0) AS int) AS proposed_days"
    PipelineModel(
        [
            *base_model.stages,
            SQLTransformer(statement=f"SELECT *, {proposed_days_expr} FROM __THIS__"),
        ]
    ).save(path)


def predict_delivery_days(features: DataFrame, path: str) -> DataFrame:
    """Predict the number of delivery days to promise for each order with the saved model."""
    return (
        PipelineModel.load(path)
        .transform(features)
        .select("order_id", "proposed_days", "actual_days")
    )


def filter_purchased_since(features: DataFrame, cutoff: date) -> DataFrame:
    """Return the orders purchased on or after ``cutoff``, a holdout set for models trained up to that date."""
    return features.filter(day_of("purchased_at") >= cutoff)


def _filter_delivered_before(features: DataFrame, cutoff: date) -> DataFrame:
    return features.filter(
        (day_of("purchased_at") < cutoff) & (day_of("delivered_at") < cutoff)
    )


def _build_feature_stages(
    amounts: Sequence[str], categorical_features: Mapping[str, str]
) -> list[Transformer]:
    """Build stateless feature stages that handle null and unseen values. They are saved with the model."""
    require_known_at_checkout([*amounts, *categorical_features])
    numeric = {f"log_{name}": f"log1p(greatest({name}, 0))" for name in amounts}
    numeric |= {f"no_{name}": f"{name} IS NULL" for name in amounts}
    categorical = {
        f"level_{name}": expression for name, expression in categorical_features.items()
    }
    select_exprs = ", ".join(
        f"{expression} AS {name}"
        for name, expression in (numeric | categorical).items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_exprs} FROM __THIS__"),
        FeatureHasher(
            inputCols=list(categorical),
            outputCol="levels",
            numFeatures=NUM_HASHED_FEATURES,
        ),
        VectorAssembler(inputCols=[*numeric, "levels"], outputCol="features"),
    ]

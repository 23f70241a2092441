"""Daily revenue forecasts for all categories at once."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.functions.commerce import safe_divide
from ordermill.reports.revenue import build_daily_series
from ordermill.schemas import MONEY_TOTAL
from ordermill.session import checkpoint

HALF_LIFE_DAYS = 28


def forecast_revenue(
    report_df: DataFrame,
    last_known: date,
    horizon_days: int = 28,
    cap_quantile: float | None = None,
) -> DataFrame:
    """Forecast daily revenue after ``last_known`` and join each forecast to the report's actual revenue.

    A forecast is the category's level (an exponentially weighted mean of daily revenue) times a weekday
    factor. The factors are pooled across categories, since most have too little data to estimate their own.
    If ``cap_quantile`` is set, historical daily revenue is capped at that quantile within each category.
    """
    report_df = checkpoint(
        report_df.select("business_date", "product_category", "revenue")
    )
    first_known = min([*Dates.found_in(report_df, "business_date"), last_known])
    revenue = F.col("revenue").cast("double")
    if cap_quantile is not None:
        revenue_cap = F.percentile(F.nullif(revenue, F.lit(0)), cap_quantile).over(
            Window.partitionBy("product_category")
        )
        revenue = F.least(revenue, revenue_cap)
    history_df = build_daily_series(
        report_df, Dates.between(first_known, last_known)
    ).withColumn("sales", revenue)

    weight = F.pow(0.5, F.datediff(F.lit(last_known), "business_date") / HALF_LIFE_DAYS)
    levels_df = history_df.groupBy("product_category").agg(
        (F.sum(weight * F.col("sales")) / F.sum(weight)).alias("level")
    )
    weekday_means_df = history_df.groupBy(
        F.weekday("business_date").alias("weekday")
    ).agg(F.avg("sales").alias("mean"))
    factors_df = weekday_means_df.select(
        "weekday",
        safe_divide(F.col("mean"), weekday_means_df.agg(F.avg("mean")).scalar()).alias(
            "factor"
        ),
    )

    forecast_dates = [
        last_known + timedelta(days=offset) for offset in range(1, horizon_days + 1)
    ]
    return (
        levels_df.withColumn("business_date", F.explode(F.lit(forecast_dates)))
        .join(factors_df, F.weekday("business_date") == F.col("weekday"), "left")
        .join(report_df, ["business_date", "product_category"], "left")
        .select(
            "business_date",
            "product_category",
            F.greatest(
                F.col("level") * F.coalesce("factor", F.lit(1.0)), F.lit(0.0)
            ).alias("forecast_revenue"),
            F.coalesce("revenue", F.lit(0)).cast(MONEY_TOTAL).alias("actual_revenue"),
        )
    )

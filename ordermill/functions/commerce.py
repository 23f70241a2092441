"""Marketplace business rules for revenue, categories and late delivery."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.calendar import day_of
from ordermill.schemas import MONEY_TOTAL

# All valid order statuses, and the subset excluded from revenue.
ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)
LOST_STATUSES = ("canceled", "unavailable")

UNCATEGORIZED = "Uncategorized"


def counts_as_revenue() -> Column:
    """Return whether ``order_status`` is neither canceled nor unavailable."""
    return ~F.col("order_status").isin(*LOST_STATUSES)


def is_late(
    delivered_col: str = "order_delivered_customer_date",
    estimated_col: str = "order_estimated_delivery_date",
) -> Column:
    """Return whether an order arrived after its estimated date, or null if undelivered or a date is missing."""
    return F.when(
        F.col("order_status") == "delivered",
        day_of(delivered_col) > day_of(estimated_col),
    )


def has_valid_score() -> Column:
    """Return whether ``review_score`` is between 1 and 5 inclusive."""
    return F.col("review_score").between(1, 5)


def has_low_score() -> Column:
    """Return whether ``review_score`` is 1 or 2, which counts as a complaint."""
    return F.col("review_score").between(1, 2)


def sum_money(amount: Column | str) -> Column:
    """Return an exact decimal sum, with 0 instead of null for empty input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division would lose precision. Return null if ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))

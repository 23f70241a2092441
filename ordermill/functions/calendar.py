"""Date and TIMESTAMP_NTZ arithmetic with no time zone conversion."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def day_of(column: str) -> Column:
    """Return the date part of a TIMESTAMP_NTZ column, without time zone conversion."""
    return F.col(column).cast("date")


def month_of(column: str) -> Column:
    """Truncate a date or TIMESTAMP_NTZ column to the first day of the month."""
    return F.trunc(day_of(column), "month")


def calendar_months_between(end_col: str, start_col: str) -> Column:
    """Return the number of calendar months between two dates, ignoring the day of the month."""
    return (
        (F.year(end_col) - F.year(start_col)) * 12
        + F.month(end_col)
        - F.month(start_col)
    )


def iso_weekday(date_col: Column) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def seconds_between(end_col: str, start_col: str) -> Column:
    """Return the exact wall-clock difference in seconds, with microsecond precision."""
    return (F.col(end_col) - F.col(start_col)).cast("decimal(18,6)")


def latest_first_sort_key(column: str) -> Column:
    """Build an ascending sort key that puts the latest timestamp first and nulls last."""
    return F.struct(
        F.col(column).isNull(), F.expr("TIMESTAMP_NTZ '1970-01-01'") - F.col(column)
    )


def date_parts(date_col: Column) -> dict[str, Column]:
    """Return the date dimension attributes, keyed by column name."""
    return {
        "year": F.year(date_col),
        "month": F.month(date_col),
        "day_of_month": F.dayofmonth(date_col),
        "day_of_week": iso_weekday(date_col),
        "is_weekend": iso_weekday(date_col) >= 6,
    }

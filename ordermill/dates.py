"""Sets of business dates, the unit of work for every job.

A date set is bounded by the calendar and does not grow with order volume, so it is the only
data that jobs collect to the driver or inline as a literal filter.
"""

from collections.abc import Iterable, Iterator
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_ONE_DAY = timedelta(days=1)


class Dates:
    """Distinct dates in ascending order."""

    def __init__(self, days: Iterable[date]):
        self._days = sorted(set(days))
        if any(type(day) is not date for day in self._days):
            raise TypeError("A business date must be a datetime.date")

    @classmethod
    def between(cls, start: date, end: date) -> "Dates":
        """Return every date from ``start`` to ``end`` inclusive."""
        if end < start:
            raise ValueError(f"The range ends on {end}, before it starts on {start}")
        return cls(
            start + offset * _ONE_DAY for offset in range((end - start).days + 1)
        )

    @classmethod
    def found_in(cls, df: DataFrame, column: str) -> "Dates":
        """Collect the distinct non-null dates in a column."""
        return cls(df.agg(F.collect_set(column)).first()[0])

    def __iter__(self) -> Iterator[date]:
        return iter(self._days)

    def __len__(self) -> int:
        return len(self._days)

    def __str__(self) -> str:
        return ", ".join(
            f"{start}" if start == end else f"{start} to {end}"
            for start, end in self.runs()
        )

    @property
    def first(self) -> date:
        return self._days[0]

    @property
    def last(self) -> date:
        return self._days[-1]

    def runs(self) -> list[tuple[date, date]]:
        """Return the inclusive start and end of each contiguous date range."""
        days = set(self._days)
        starts = [day for day in self if day - _ONE_DAY not in days]
        ends = [day for day in self if day + _ONE_DAY not in days]
        return list(zip(starts, ends, strict=True))

    def whole_years(self) -> "Dates":
        """Return every date from January 1 of the earliest year to December 31 of the latest."""
        return (
            Dates.between(date(self.first.year, 1, 1), date(self.last.year, 12, 31))
            if self
            else self
        )

    def include(self, column: str) -> Column:
        """Build a predicate matching these dates that can be pushed down to Parquet and JDBC scans."""
        if not self:
            return F.lit(False)
        range_predicate = (
            f"{column} >= DATE '{self.first}' AND {column} <= DATE '{self.last}'"
        )
        if len(self) > (self.last - self.first).days:
            return F.expr(range_predicate)
        # A SQL string needs one JVM call, whereas ``isin`` would need several per date.
        date_literals = ", ".join(f"DATE '{day}'" for day in self)
        return F.expr(f"{range_predicate} AND {column} IN ({date_literals})")

    def to_frame(self, spark: SparkSession, column: str = "business_date") -> DataFrame:
        """Return a DataFrame with one row per date."""
        if not self:
            return spark.range(0).select(F.lit(None).cast("date").alias(column))
        offsets = spark.range(0, (self.last - self.first).days + 1, numPartitions=1)
        dates_df = offsets.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias(column)
        )
        return dates_df.filter(self.include(column))


# The marketplace's trading history, and the full calendar years covered by the date dimension.
HISTORY = Dates.between(date(2016, 9, 4), date(2018, 10, 17))
CALENDAR = Dates.between(date(2016, 1, 1), date(2018, 12, 31))
BUSIEST_DATE = date(2017, 11, 24)

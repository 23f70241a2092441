"""Joins and unions."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ordermill.functions.commerce import sum_money


def stack(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def sum_by_key(keys: Sequence[str], *frames: DataFrame) -> DataFrame:
    """Sum every non-key column by key, defaulting to 0 where a DataFrame has no values for a key.

    Equivalent to full outer joins of separate aggregates, but uses a single shuffle with partial aggregation.
    Pass a DataFrame with only the key columns to ensure that those keys appear in the result.
    """
    union_df = stack(frames)
    sum_exprs = [
        (
            sum_money(field.name).alias(field.name)
            if isinstance(field.dataType, DecimalType)
            else F.coalesce(F.sum(field.name), F.lit(0)).alias(field.name)
        )
        for field in union_df.schema
        if field.name not in keys
    ]
    return union_df.groupBy(*keys).agg(*sum_exprs)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` that was just aggregated by the join key.

    Spark broadcasts ``lookup_df`` if it is small enough, and otherwise splits a hot key across tasks.
    This skew join optimization needs both sides to come directly from a shuffle, which is not the case if
    one reuses its aggregation's partitioning. Replacing the first key with an equivalent expression forces
    a separate shuffle for that side. Filters on other keys, such as a date, are still pushed down to both sides.
    """
    return df.join(lookup_df.withColumn(on[0], F.greatest(on[0], on[0])), list(on), how)

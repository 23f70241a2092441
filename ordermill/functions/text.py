"""Column expressions for formatting, cleaning and hashing values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_text(columns: Iterable[str]) -> list[Column]:
    """Cast columns to Bronze's string format: money with two decimals, timestamps without trailing zeros."""
    return [F.col(column).cast("string").alias(column) for column in columns]


def blank_to_null(text: Column) -> Column:
    """Trim leading and trailing spaces (U+0020 only), then convert empty strings to null."""
    return F.nullif(F.trim(text), F.lit(""))


def record_key(*key_cols: str) -> Column:
    """Build a readable source row identifier from raw key columns, with placeholders for nulls."""
    if len(key_cols) == 1:
        return F.coalesce(key_cols[0], F.lit("(missing)"))
    return F.concat_ws("/", *[F.coalesce(key_col, F.lit("?")) for key_col in key_cols])


def checksum(content: Column) -> Column:
    """Return the SHA-256 hash as lowercase hex."""
    return F.sha2(content, 256)


def row_checksum(columns: Iterable[str]) -> Column:
    """Hash multiple columns, preserving field boundaries and distinguishing nulls from empty strings."""
    return checksum(F.to_json(F.struct(*columns)))

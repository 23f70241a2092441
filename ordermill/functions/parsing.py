"""Strict parsers from source strings to typed values. Malformed input returns null.

A plain cast is too lenient: it accepts padding and exponents, rounds "1.999" to 2.00 and reads "2017" as a
timestamp. Each parser therefore validates the format first. The regexes never backtrack, even on malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.schemas import INTEGER, MONEY, TEXT, TIMESTAMP_NTZ

_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_MONEY_PATTERN = r"\A[+-]?[0-9]++(?:\z|\.[0-9]{1,2}+(?=[0-9]*+\z))"
_TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?)?\z"


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 32-bit integer."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(INTEGER))


def parse_money(text: Column, data_type: str = MONEY) -> Column:
    """Parse a plain decimal that fits ``data_type``, truncating toward zero to whole cents."""
    return F.regexp_substr(text, F.lit(_MONEY_PATTERN)).try_cast(data_type)


def parse_timestamp(text: Column) -> Column:
    """Parse a valid date and optional time as TIMESTAMP_NTZ, truncating to whole seconds."""
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN),
        F.substring_index(text, ".", 1).try_cast(TIMESTAMP_NTZ),
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string column using the parser for ``data_type``."""
    if data_type == TEXT:
        return text
    if data_type == INTEGER:
        return parse_integer(text)
    if data_type == TIMESTAMP_NTZ:
        return parse_timestamp(text)
    if data_type.startswith("decimal"):
        return parse_money(text, data_type)
    raise ValueError(f"No parser for type {data_type}")

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.functions.parsing import (
    parse_as,
    parse_integer,
    parse_money,
    parse_timestamp,
)
from ordermill.functions.text import blank_to_null, record_key, row_checksum
from ordermill.plans.gold import dim_date
from tests.builders import FRIDAY, EMPTY_DAY, SATURDAY, at, bronze, make_df
from tests.compare import rows


def assert_maps(spark, transform, valid_cases, invalid_inputs):
    input_df = make_df(
        spark,
        {"text": "string"},
        [{"text": text} for text in (*valid_cases, *invalid_inputs, None)],
    )
    assert dict(
        input_df.select("text", transform(F.col("text"))).collect()
    ) == valid_cases | dict.fromkeys([*invalid_inputs, None])


# The invalid inputs in this file are synthetic.
def test_parse_integer_accepts_only_signed_32_bit_ascii_integers(spark):
    valid_cases = {
        "1": 1,
        "+1": 1,
        "-0": 0,
        "0" * 30 + "7": 7,
        "2147483647": 2**31 - 1,
        "-2147483648": -(2**31),
    }
    assert_maps(
        spark,
        parse_integer,
        valid_cases,
        ["", " 1", "1 ", "1\n", "1.0", "1e3", "２", "+", "2147483648"],
    )


def test_parse_money_truncates_toward_zero(spark):
    values = {
        "7": "7",
        "+1.5": "1.5",
        "1.999": "1.99",
        "-1.999": "-1.99",
        "-0.001": "0",
        "0" * 40 + "3.1": "3.1",
    }
    valid_cases = {
        text: Decimal(value)
        for text, value in (values | {"9" * 16 + ".999": "9" * 16 + ".99"}).items()
    }
    invalid_inputs = [
        "",
        "1.",
        ".5",
        "12,50",
        "1e3",
        " 1",
        "1.00\n",
        "1.2.3",
        "NaN",
        "１２.００",
        "9" * 17,
    ]
    assert_maps(spark, parse_money, valid_cases, [*invalid_inputs, "9" * 50_000 + "x"])


def test_parse_as_returns_null_on_decimal_overflow(spark):
    max_value = "9999999999.99"
    assert_maps(
        spark,
        lambda col: parse_as(col, "decimal(12,2)"),
        {max_value: Decimal(max_value)},
        ["10000000000"],
    )


def test_parse_timestamp_validates_and_truncates_to_seconds(spark):
    valid_cases = {
        "2016-02-29": at("2016-02-29 00:00"),
        "2018-03-09T23:59:59": at("2018-03-09 23:59:59"),
        "2018-03-09 23:59:59.9999999999": at("2018-03-09 23:59:59"),
    }
    out_of_range = [
        "2017-02-29",
        "0000-01-01",
        "2018-03-09 24:00:00",
        "2018-03-09 23:59:60",
    ]
    too_short = ["", "2018", "2018-3-9", "2018-03-09 10:00"]
    too_long = [" 2018-03-09", "2018-03-09 10:00:00Z", "2018-03-09 10:00:00."]
    assert_maps(
        spark, parse_timestamp, valid_cases, out_of_range + too_short + too_long
    )


def test_blank_to_null_treats_only_ascii_spaces_as_blank(spark):
    assert_maps(
        spark, blank_to_null, {" a b ": "a b", " ": " ", "\ta": "\ta"}, ["", "   "]
    )


def test_record_key_uses_placeholders_for_nulls(spark):
    keys_df = make_df(
        spark, {"a": "string", "b": "string"}, [{"a": "x", "b": "01"}, {"a": ""}, {}]
    )
    assert rows(keys_df, record_key("a"), record_key("a", "b")) == [
        ("", "/?"),
        ("(missing)", "?/?"),
        ("x", "x/01"),
    ]


def test_row_checksum_distinguishes_similar_rows(spark):
    similar_rows = [
        {"a": "x", "b": ""},
        {"a": "x"},
        {"b": "x"},
        {"a": "", "b": "x"},
        {"a": 'x","b":"'},
    ]
    assert len(
        set(
            rows(
                make_df(spark, {"a": "string", "b": "string"}, similar_rows),
                row_checksum(["a", "b"]),
            )
        )
    ) == len(similar_rows)


def test_dim_date_numbers_weekdays_from_monday(spark):
    days = {row[0]: row[1:] for row in rows(dim_date(bronze(spark).loads))}
    assert (len(days), min(days), max(days)) == (
        1096,
        date(2016, 1, 1),
        date(2018, 12, 31),
    )
    assert days[FRIDAY] == (2018, 3, 9, 5, False)
    assert days[EMPTY_DAY] == (2018, 3, 11, 7, True)


@pytest.mark.parametrize(
    "days", [[], [FRIDAY], [FRIDAY, SATURDAY], [FRIDAY, EMPTY_DAY]]
)
def test_dates_round_trip_through_dataframe(spark, days):
    assert list(Dates.found_in(Dates(days).to_frame(spark), "business_date")) == days


def test_dates_format_consecutive_days_as_ranges():
    assert (
        str(Dates([date(2018, 1, 1), FRIDAY, SATURDAY, EMPTY_DAY]))
        == "2018-01-01, 2018-03-09 to 2018-03-11"
    )


def test_dates_reject_null_date_and_reversed_range():
    with pytest.raises(TypeError):
        Dates([None])
    with pytest.raises(ValueError, match="before it starts"):
        Dates.between(SATURDAY, FRIDAY)

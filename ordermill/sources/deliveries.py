"""CSV deliveries from other storefronts: a ``shop/DELIVERY`` directory with one file per shop table.

Each file arrives as a row of binary content and is split into records by the task that reads it. The records
are then rebalanced across the cluster for parsing, casting and validation. Spark's CSV reader is unsuitable
because it skips blank lines, repairs stray quotes and does not report a record's field count.
"""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.parsing import parse_as
from ordermill.schemas import SHOP_TABLES, TEXT, SourceTable

FILE_KEY = ["delivery", "dataset"]
VIOLATIONS = ("field count", "bad value", "null value", "duplicate key")
# Longer records are rejected on the assumption that an unclosed quote consumed the rest of the file.
MAX_RECORD_BYTES = 16 << 20

# RFC 4180 with LF or CRLF line endings. A record ends at the first line ending outside quotes.
_RECORD = r'(?!\z)((?:[^"\r\n]++|"[^"]*+"?|\r(?!\n|\z))*+)\r?(?:\n|\z)'
_FIELD_AND_COMMA = r'\G("(?:[^"]++|"")*+"|[^,]*+),'
_VALID_QUOTING = r'\A(?:(?:"(?:[^"]++|"")*+"|[^,"]*+),)*+\z'
# Quotes only enclose whole fields, and no field contains a comma or a quote.
_SIMPLE_QUOTING = r'\A(?:"[^,"]*+"|[^,"]*+)(?:,(?:"[^,"]*+"|[^,"]*+))*+\z'


def filter_delivery_files(landing: DataFrame) -> DataFrame:
    """Return the files in delivery directories. ``dataset`` is null for unrecognized file names."""
    path_parts = F.split("file_path", "/")
    dataset = F.coalesce(
        *[
            F.when(F.get(path_parts, 2) == f"{table.name}.csv", table.name)
            for table in SHOP_TABLES
        ]
    )
    return landing.filter(
        F.col("file_path").startswith("shop/") & (F.size(path_parts) == 3)
    ).select(
        F.get(path_parts, 1).alias("delivery"), dataset.alias("dataset"), "file_bytes"
    )


def check_headers(files: DataFrame) -> DataFrame:
    """Report 'ok', 'wrong header' or 'missing file' and the header field count per delivery and expected dataset."""
    header = F.when(_file_text().isin("", "\ufeff"), F.array()).otherwise(
        _split_fields(_header_record())
    )
    actual_headers = files.filter(F.col("dataset").isNotNull()).select(
        *FILE_KEY, header.alias("header")
    )
    datasets = F.explode(F.lit([table.name for table in SHOP_TABLES]))
    expected_files = files.select("delivery").distinct().withColumn("dataset", datasets)
    header_checks = actual_headers.select(
        *FILE_KEY,
        F.when(_is_expected_header(F.col("header")), "ok")
        .otherwise("wrong header")
        .alias("status"),
        F.size("header").alias("header_fields"),
    )
    return expected_files.join(header_checks, FILE_KEY, "left").fillna(
        {"status": "missing file"}
    )


def records(files: DataFrame) -> DataFrame:
    """Parse the data records of every file with a valid header into ``fields`` arrays."""
    lines = (
        files.filter(is_header(_header_record()))
        .select(
            *FILE_KEY,
            F.is_valid_utf8(_file_text()).alias("valid_encoding"),
            _file_text().alias("text"),
        )
        .select(
            *FILE_KEY,
            "valid_encoding",
            F.posexplode(F.regexp_extract_all("text", F.lit(_RECORD))),
        )
    )
    return split_records(
        lines.filter(F.col("pos") > 0)
        .withColumnRenamed("col", "line")
        .hint("rebalance")
    )


def split_records(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Split each ``line`` (a complete record) into ``fields``, add ``well_formed`` and keep ``extra_columns``."""
    line = F.col("line")
    # Decoding replaces invalid bytes with U+FFFD, which identifies the affected records.
    decodable = F.col("valid_encoding") | ~line.contains("\ufffd")
    valid_quoting = _has_simple_quoting(line) | F.concat(line, F.lit(",")).rlike(
        _VALID_QUOTING
    )
    well_formed = decodable & valid_quoting & (F.octet_length(line) <= MAX_RECORD_BYTES)
    return lines.select(
        *FILE_KEY,
        _split_fields(line).alias("fields"),
        well_formed.alias("well_formed"),
        *extra_columns,
    )


def is_header(record: Column) -> Column:
    """Check whether a record exactly matches the expected header for the row's ``dataset``."""
    return _is_expected_header(_split_fields(record))


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether a line has an odd number of quotes, meaning it opens or closes a multiline field."""
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending. Operates on bytes so invalid UTF-8 remains detectable."""
    stripped = F.substr(line.cast("binary"), F.lit(1), F.octet_length(line) - 1).cast(
        "string"
    )
    return F.when(line.endswith("\r"), stripped).otherwise(line)


def violations(all_records: DataFrame) -> DataFrame:
    """Return the record count per file and violation type, omitting zero counts."""
    counts = count_violations(all_records).unpivot(
        FILE_KEY, list(VIOLATIONS), "violation", "record_count"
    )
    return counts.filter(F.col("record_count") > 0)


def count_violations(all_records: DataFrame) -> DataFrame:
    """Count total ``records`` and each of ``VIOLATIONS`` per file.

    A record with the wrong field count is not counted under any other violation.
    """
    record_checks = all_records.select(
        *FILE_KEY,
        (
            F.size("fields") == _by_dataset(lambda table: F.lit(len(table.columns)))
        ).alias("right_width"),
        (~F.col("well_formed") | _by_dataset(_has_parse_failure)).alias("bad_value"),
        _by_dataset(_lacks_required_field).alias("null_value"),
        _by_dataset(_normalized_key).alias("key"),
    )
    field_count_matches = F.col("right_width")
    per_key = record_checks.groupBy(
        *FILE_KEY, F.when(field_count_matches, F.col("key")).alias("key")
    ).agg(
        F.count("*").alias("copies"),
        F.count_if(~field_count_matches).alias("field count"),
        F.count_if(field_count_matches & F.col("bad_value")).alias("bad value"),
        F.count_if(field_count_matches & F.col("null_value")).alias("null value"),
    )
    return per_key.groupBy(*FILE_KEY).agg(
        F.sum("copies").alias("records"),
        *[
            F.sum(violation).alias(violation)
            for violation in ("field count", "bad value", "null value")
        ],
        F.sum(F.when(F.col("key").isNotNull(), F.col("copies") - 1).otherwise(0)).alias(
            "duplicate key"
        ),
    )


def parse_typed_rows(all_records: DataFrame, table: SourceTable) -> DataFrame:
    """Parse one dataset's records using the table's schema. Empty fields become null."""
    typed_columns = [_parse_field(table, name).alias(name) for name in table.columns]
    return all_records.filter(F.col("dataset") == table.name).select(
        "delivery", *typed_columns
    )


def _file_text() -> Column:
    return F.col("file_bytes").cast("string")


def _header_record() -> Column:
    """Extract the header without its BOM. Decode past the first line only if it has an unclosed quote."""
    line = F.substring_index(_file_text(), "\n", 1)
    return F.regexp_extract(
        F.when(has_unbalanced_quotes(line), _file_text()).otherwise(line),
        f"\ufeff?+{_RECORD}",
        1,
    )


def _split_fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(
            field
        )

    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_FIELD_AND_COMMA)
    )
    simple_fields = F.split(F.replace(line, F.lit('"')), ",")
    return F.when(_has_simple_quoting(line), simple_fields).otherwise(
        F.transform(raw_fields, unquote)
    )


def _has_simple_quoting(line: Column) -> Column:
    """Check that no field has an embedded comma or quote. Most records qualify and are cheap to split."""
    return ~line.contains('"') | line.rlike(_SIMPLE_QUOTING)


def _by_dataset(build_expr: Callable[[SourceTable], Column]) -> Column:
    """Select the ``build_expr`` expression for the table that matches each row's dataset."""
    return F.coalesce(
        *[
            F.when(F.col("dataset") == table.name, build_expr(table))
            for table in SHOP_TABLES
        ]
    )


def _is_expected_header(header: Column) -> Column:
    return header == _by_dataset(lambda table: F.lit(list(table.columns)))


def _raw_field(table: SourceTable, name: str) -> Column:
    # Per-field checks use codegen, whereas a higher-order function over the array would be interpreted.
    return F.get("fields", list(table.columns).index(name))


def _parse_field(table: SourceTable, name: str) -> Column:
    """Parse a field as its column's type. Return null if it is empty or fails to parse."""
    field = _raw_field(table, name)
    return F.when(field != "", parse_as(field, table.columns[name]))


def _has_parse_failure(table: SourceTable) -> Column:
    non_text_columns = [
        name for name, data_type in table.columns.items() if data_type != TEXT
    ]
    return _any(
        (_raw_field(table, name) != "") & _parse_field(table, name).isNull()
        for name in non_text_columns
    )


def _lacks_required_field(table: SourceTable) -> Column:
    return _any(_raw_field(table, name) == "" for name in table.required)


def _normalized_key(table: SourceTable) -> Column:
    """Normalize the primary key so that "01" equals "1". Return null if any part is null or the table has no key."""
    if not table.key:
        return F.lit(None)
    key_parts = [_parse_field(table, name).cast(TEXT) for name in table.key]
    return F.when(~_any(part.isNull() for part in key_parts), F.array(key_parts))


def _any(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))

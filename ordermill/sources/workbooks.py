"""Decode catalog workbooks on the executors, validate their structure and extract their rows."""

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordermill.schemas import (
    PRODUCTS_SHEET,
    SHEET_COLUMNS,
    SHEET_HEADERS,
    TRANSLATION_SHEET,
)
from ordermill.sources import xlsx

cloudpickle.register_pickle_by_value(xlsx)


def filter_workbook_files(landing: DataFrame) -> DataFrame:
    """Return the landing files that are catalog workbooks."""
    path = F.col("file_path")
    return landing.where(path.startswith("catalog/") & path.endswith(".xlsx"))


def decode(files: DataFrame) -> DataFrame:
    """Decode both sheets of each file into cells. Rebalance first, as decompression costs far more than a shuffle."""
    decoder = partial(xlsx.decode_batches, sheet_names=tuple(SHEET_HEADERS))
    rebalanced = files.select("file_path", "file_bytes").hint("rebalance", "file_path")
    return rebalanced.mapInArrow(decoder, from_arrow_schema(xlsx.CELL_ROWS_SCHEMA))


def check_sheets(cells: DataFrame) -> DataFrame:
    """Per file and expected sheet: 'ok', 'unreadable file', 'missing sheet' or 'wrong header'."""
    statuses = [
        F.when(F.col("unreadable"), "unreadable file")
        .when(F.col(name).isNull(), "missing sheet")
        .when(F.col(name), "ok")
        .otherwise("wrong header")
        .alias(name)
        for name in SHEET_HEADERS
    ]
    return (
        _validate_workbooks(cells)
        .select("file_path", *statuses)
        .unpivot("file_path", None, "sheet_name", "status")
    )


def get_valid_files(cells: DataFrame) -> DataFrame:
    """Return the paths of files that are readable and have both sheets with the expected headers."""
    is_valid = ~F.col("unreadable") & F.col(PRODUCTS_SHEET) & F.col(TRANSLATION_SHEET)
    return _validate_workbooks(cells).where(is_valid).select("file_path")


def extract_sheet_rows(cells: DataFrame) -> DataFrame:
    """Extract data rows, mapping cells to columns by position. Missing cells are null and extra cells are dropped."""

    def get_cell(column: str) -> Column:
        sheet_exprs = [
            F.when(F.col("sheet_name") == name, F.get("cells", header.index(column)))
            for name, header in SHEET_HEADERS.items()
            if column in header
        ]
        return F.coalesce(*sheet_exprs).alias(column)

    return cells.where(F.col("sheet_row") > 1).select(
        "file_path", "sheet_name", "sheet_row", *map(get_cell, SHEET_COLUMNS)
    )


def _validate_workbooks(cells: DataFrame) -> DataFrame:
    """Return each file's ``unreadable`` flag and whether each sheet's header matches (null if the sheet is missing)."""
    header_checks = [
        F.bool_and(
            F.when(F.col("sheet_name") == name, F.col("cells") == F.lit(list(header)))
        ).alias(name)
        for name, header in SHEET_HEADERS.items()
    ]
    headers = cells.where(F.col("sheet_row") == 1)
    return headers.groupBy("file_path").agg(
        F.bool_or(F.col("sheet_name").isNull()).alias("unreadable"), *header_checks
    )

"""XLSX decoding on executors. Spark has no built-in XLSX reader; all other processing is done in Spark.

This module imports nothing from the package, so it can be pickled by value and sent to executors.
"""

import io
import posixpath
import re
import zipfile
import zlib
from collections.abc import Collection, Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa

CELL_ROWS_SCHEMA = pa.schema(
    [
        ("file_path", pa.string()),
        ("sheet_name", pa.string()),
        ("sheet_row", pa.int32()),
        ("cells", pa.list_(pa.string())),
    ]
)
_BATCH_ROWS = 10_000
# Errors raised by a truncated or corrupt archive, and by malformed XML inside a valid archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    EOFError,
    OSError,
    RuntimeError,
)
_CORRUPT_CONTENT_ERRORS = (ElementTree.ParseError, LookupError, ValueError)
_CELL_REFERENCE = re.compile(r"([A-Z]{1,3})[0-9]+")
_ESCAPED_CODE_UNITS = re.compile(r"(?:_x[0-9A-Fa-f]{4}_)+")

Cells = list[str | None]


def decode_batches(
    batches: Iterator[pa.RecordBatch], sheet_names: Collection[str]
) -> Iterator[pa.RecordBatch]:
    """Decode batches of ``file_path`` and ``file_bytes`` into the rows of the requested sheets.

    Row 1 is emitted for every requested sheet, with null cells if the sheet is missing. A corrupt file
    emits a row 1 with a null sheet name.
    """
    rows = (
        (path.as_py(), *row)
        for batch in batches
        for path, content in zip(batch["file_path"], batch["file_bytes"], strict=True)
        for row in _iter_workbook_rows(content.as_py(), sheet_names)
    )
    while chunk := list(islice(rows, _BATCH_ROWS)):
        yield pa.record_batch(list(zip(*chunk, strict=True)), schema=CELL_ROWS_SCHEMA)


def _iter_workbook_rows(
    content: bytes, sheet_names: Collection[str]
) -> Iterator[tuple[str | None, int, Cells | None]]:
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            sheet_parts, shared_strings = _read_workbook_metadata(archive)
            for name in sheet_names:
                rows = (
                    _iter_sheet_rows(archive, sheet_parts[name], shared_strings)
                    if name in sheet_parts
                    else [(1, None)]
                )
                for row_number, cells in rows:
                    yield name, row_number, cells
    except (*_CORRUPT_ARCHIVE_ERRORS, *_CORRUPT_CONTENT_ERRORS):
        yield None, 1, None


def _read_workbook_metadata(
    archive: zipfile.ZipFile,
) -> tuple[dict[str, str], list[str]]:
    """Return a mapping of sheet names to archive paths, and the shared strings table."""
    relationships = [
        dict(rel.attrib)
        for rel in _iter_elements(archive, "xl/_rels/workbook.xml.rels", "Relationship")
    ]
    parts = {
        rel["Id"]: posixpath.normpath(posixpath.join("/xl", rel["Target"]))[1:]
        for rel in relationships
    }
    sheets = [
        {_local_name(name): value for name, value in sheet.attrib.items()}
        for sheet in _iter_elements(archive, "xl/workbook.xml", "sheet")
    ]
    string_parts = [
        parts[rel["Id"]]
        for rel in relationships
        if rel["Type"].endswith("/sharedStrings")
    ]
    shared_strings = [
        _extract_rich_text(item)
        for part in string_parts
        for item in _iter_elements(archive, part, "si")
    ]
    return {sheet["name"]: parts[sheet["id"]] for sheet in sheets}, shared_strings


def _iter_sheet_rows(
    archive: zipfile.ZipFile, part: str, shared_strings: list[str]
) -> Iterator[tuple[int, Cells]]:
    row_number, header = 0, []
    for row in _iter_elements(archive, part, "row"):
        row_number = int(row.get("r", row_number + 1))
        cells = _parse_cells(row, shared_strings)
        if row_number == 1:
            header = cells
        elif cells:
            yield row_number, cells
    yield 1, header


def _parse_cells(row: ElementTree.Element, shared_strings: list[str]) -> Cells:
    """Return the row's values from column A through the last populated cell."""
    namespace = row.tag.removesuffix("row")
    values, column = {}, 0
    for cell in row.findall(f"{namespace}c"):
        column = _column_number(cell_ref) if (cell_ref := cell.get("r")) else column + 1
        if (inline_string := cell.find(f"{namespace}is")) is not None:
            values[column] = _extract_rich_text(inline_string)
        elif raw_value := cell.findtext(f"{namespace}v"):
            values[column] = (
                shared_strings[int(raw_value)] if cell.get("t") == "s" else raw_value
            )
    return [values.get(position) for position in range(1, max(values, default=0) + 1)]


def _column_number(cell_ref: str) -> int:
    """Return the 1-based column number of a cell reference, e.g. 1 for A7 and 28 for AB7."""
    if not (match := _CELL_REFERENCE.fullmatch(cell_ref)):
        raise ValueError(f"Not a cell name: {cell_ref}")
    number = 0
    for letter in match[1]:
        number = 26 * number + ord(letter) - ord("A") + 1
    return number


def _extract_rich_text(item: ElementTree.Element) -> str:
    """Concatenate the text of a string item and its rich text runs, excluding phonetic hints."""
    namespace = item.tag.removesuffix(_local_name(item.tag))
    text = "".join(
        run.findtext(f"{namespace}t", "")
        for run in (item, *item.findall(f"{namespace}r"))
    )
    return _ESCAPED_CODE_UNITS.sub(_decode_escapes, text)


def _decode_escapes(escapes: re.Match) -> str:
    """Decode escaped UTF-16 code units, combining surrogate pairs. Unpaired surrogates become U+FFFD."""
    return bytes.fromhex(re.sub("[_x]", "", escapes[0])).decode(
        "utf-16-be", errors="replace"
    )


def _iter_elements(
    archive: zipfile.ZipFile, part: str, name: str
) -> Iterator[ElementTree.Element]:
    """Stream XML elements with the given local name, clearing each after use to free memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == name:
                yield element
                element.clear()


def _local_name(qualified_name: str) -> str:
    return qualified_name.rpartition("}")[2]

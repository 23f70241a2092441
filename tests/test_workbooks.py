"""Test catalog workbook parsing and ingestion. The malformed files are synthetic and deliberately corrupted."""

import hashlib
import html
import io
import re
import zipfile

import pyarrow.parquet as pq
import pytest

from ordermill.errors import SourceError
from ordermill.jobs.catalog_ingest import ingest_workbook, ingest_workbooks
from ordermill.jobs.queries import catalog_workbook_ingest
from ordermill.schemas import (
    PRODUCTS_SHEET,
    SHEET_COLUMNS,
    SHEET_HEADERS,
    TRANSLATION_SHEET,
)
from ordermill.sources import queries, workbooks
from tests.builders import (
    SECOND_LOAD,
    landing,
    make_sheet_xml,
    workbook,
    make_workbook_from_xml,
)
from tests.compare import to_sorted_tuples, rows

HEADERS = {name: make_sheet_xml([header]) for name, header in SHEET_HEADERS.items()}


def make_workbook_files_df(spark, received_at=None, **contents):
    return workbooks.filter_workbook_files(
        landing(
            spark, {f"catalog/{k}.xlsx": v for k, v in contents.items()}, received_at
        )
    )


def parse_sheets_with_regex(content):
    """Parse a workbook with regexes and return its rows by sheet and row number, or None if it is invalid."""
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        parts = {name: archive.read(name).decode() for name in archive.namelist()}
    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.S
    )
    sheets = {}
    for name, sheet_id in re.findall(
        r'<sheet name="(.*?)" sheetId="(\d+)"', parts["xl/workbook.xml"]
    ):
        cells = re.findall(
            r'<c r="([A-Z])(\d+)"(.*?)>(.*?)</c>',
            parts[f"xl/worksheets/sheet{sheet_id}.xml"],
            re.S,
        )
        for column_letter, row_number, type_attr, cell_xml in cells:
            cell_xml = (
                shared_strings[int(cell_xml[3:-4])]
                if type_attr == ' t="s"'
                else cell_xml
            )
            text = html.unescape(re.sub(r"<.*?>", "", cell_xml))
            sheets.setdefault(name, {}).setdefault(int(row_number), {})[
                ord(column_letter) - ord("A")
            ] = text
    is_valid = all(
        sheets.get(name, {}).pop(1, None) == dict(enumerate(header))
        for name, header in SHEET_HEADERS.items()
    )
    return {name: sheets[name] for name in SHEET_HEADERS} if is_valid else None


def test_workbook_queries_match_python_reference(spark, data_dir):
    landing_files = pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist()
    seen_checksums = set(
        pq.read_table(f"{data_dir}/bronze_loads.parquet")[
            "_source_checksum"
        ].to_pylist()
    )
    expected_rows, outcomes = [], []
    for _, path, content in sorted(
        (f["received_at"], f["file_path"], f["file_bytes"]) for f in landing_files
    ):
        if not path.endswith(".xlsx"):
            continue
        checksum = hashlib.sha256(content).hexdigest()
        sheets = parse_sheets_with_regex(content)
        for name, rows_by_number in (sheets or {}).items():
            positions = {
                column: index for index, column in enumerate(SHEET_HEADERS[name])
            }
            for row_number, cells in rows_by_number.items():
                expected_rows.append(
                    (
                        path,
                        name,
                        row_number,
                        *[cells.get(positions.get(column)) for column in SHEET_COLUMNS],
                    )
                )
        if sheets and checksum not in seen_checksums:
            outcomes.append((path, checksum, "loaded", *map(len, sheets.values())))
            current_path = path
        else:
            outcomes.append(
                (path, checksum, "skipped" if sheets else "rejected", None, None)
            )
        seen_checksums.add(checksum)

    assert rows(queries.workbook_sheet_rows(spark, data_dir)) == to_sorted_tuples(
        expected_rows
    )
    assert rows(catalog_workbook_ingest(spark, data_dir)) == sorted(
        (*row, row[0] == current_path) for row in outcomes
    )
    invalid_df = (
        queries.workbook_contract_check(spark, data_dir)
        .filter("status <> 'ok'")
        .select("file_path")
        .distinct()
    )
    assert rows(invalid_df) == sorted(
        row[:1] for row in outcomes if row[2] == "rejected"
    )


def test_sheet_validation_returns_first_matching_status(spark):
    header = SHEET_HEADERS[TRANSLATION_SHEET]
    cases = {
        "reordered": (
            make_workbook_from_xml(
                {"notes": "<broken", **dict(reversed(HEADERS.items()))}
            ),
            "ok",
        ),
        "empty": (b"", "unreadable file"),
        "cut": (workbook()[:-30], "unreadable file"),
        "garbled": (
            make_workbook_from_xml(
                HEADERS | {PRODUCTS_SHEET: HEADERS[PRODUCTS_SHEET] + "<row"}
            ),
            "unreadable file",
        ),
        "renamed": (
            make_workbook_from_xml(
                {name.title(): xml for name, xml in HEADERS.items()}
            ),
            "missing sheet",
        ),
        "blank": (
            make_workbook_from_xml(HEADERS | {TRANSLATION_SHEET: ""}),
            "wrong header",
        ),
        "lowered": (
            make_workbook_from_xml(
                HEADERS | {TRANSLATION_SHEET: make_sheet_xml([(), header])}
            ),
            "wrong header",
        ),
        "shifted": (
            make_workbook_from_xml(
                HEADERS | {TRANSLATION_SHEET: make_sheet_xml([(None, *header)])}
            ),
            "wrong header",
        ),
        "wide": (
            make_workbook_from_xml(
                HEADERS | {TRANSLATION_SHEET: make_sheet_xml([(*header, "note")])}
            ),
            "wrong header",
        ),
    }
    files_df = make_workbook_files_df(
        spark, **{name: content for name, (content, _) in cases.items()}
    )
    status_df = workbooks.check_sheets(workbooks.decode(files_df)).filter(
        f"sheet_name = '{TRANSLATION_SHEET}'"
    )
    assert dict(rows(status_df, "file_path", "status")) == {
        f"catalog/{k}.xlsx": v[1] for k, v in cases.items()
    }


def test_parses_shared_strings_numeric_cells_and_sparse_rows(spark):
    shared_strings_xml = "<si><r><t>lu</t></r><r><t>zes </t></r><rPh><t>hint</t></rPh></si><si><t>a_x000D_b &amp; c</t></si>"
    rows_xml = (
        '<row r="2"><c r="A2" t="s"><v>0</v></c><c r="B2"><v>12.5</v></c><c r="C2"><v>9</v></c></row>'
        '<row r="3"><c r="A3" s="1"/></row>'
        '<row r="7"><c r="AB7"><v>1</v></c></row>'
        '<row><c/><c t="s"><v>1</v></c></row>'
    )
    content = make_workbook_from_xml(
        HEADERS | {TRANSLATION_SHEET: HEADERS[TRANSLATION_SHEET] + rows_xml},
        shared_strings_xml,
    )
    parsed_df = workbooks.extract_sheet_rows(
        workbooks.decode(make_workbook_files_df(spark, only=content))
    )
    assert rows(
        parsed_df, "sheet_row", *SHEET_HEADERS[TRANSLATION_SHEET], "product_id"
    ) == [
        (2, "luzes ", "12.5", None),
        (7, None, None, None),
        (8, None, "a\rb & c", None),
    ]


def test_ingest_loads_workbooks_in_arrival_order_and_skips_duplicates(spark, warehouse):
    lamp_xlsx = workbook([("lamp", "luzes", 225)], [("luzes", "lights")])
    received_at = {"catalog/a.xlsx": SECOND_LOAD}
    files_df = make_workbook_files_df(
        spark,
        received_at,
        a=workbook([("rug",)]),
        b=lamp_xlsx,
        c=lamp_xlsx,
        d=workbook(),
        e=b"",
    )
    assert rows(ingest_workbooks(warehouse, files_df).drop("checksum")) == [
        ("catalog/a.xlsx", "loaded", 1, 0, True),
        ("catalog/b.xlsx", "loaded", 1, 1, False),
        ("catalog/c.xlsx", "skipped", None, None, False),
        ("catalog/d.xlsx", "loaded", 0, 0, False),
        ("catalog/e.xlsx", "rejected", None, None, False),
    ]
    assert rows(warehouse.bronze().current_catalog(), "product_id") == [("rug",)]
    assert (
        ingest_workbooks(warehouse, files_df)
        .filter("outcome = 'loaded' OR is_current IS NOT FALSE")
        .isEmpty()
    )
    assert (warehouse.catalog.read().count(), warehouse.loads.read().count()) == (3, 3)


def test_previous_catalog_is_restored_only_with_allow_revert(spark, warehouse):
    old_xlsx = workbook([("old",)])
    ingest_workbooks(
        warehouse, make_workbook_files_df(spark, a=old_xlsx, b=workbook([("new",)]))
    )
    for allow_revert, expected_product_id in ((False, "new"), (True, "old")):
        ingest_workbooks(
            warehouse, make_workbook_files_df(spark, c=old_xlsx), allow_revert
        )
        assert rows(warehouse.bronze().current_catalog(), "product_id") == [
            (expected_product_id,)
        ]


def test_ingest_with_allow_revert_is_idempotent(spark, warehouse):
    old_xlsx = workbook([("old",)])
    files_df = make_workbook_files_df(
        spark, a=old_xlsx, b=workbook([("new",)]), c=old_xlsx, d=old_xlsx
    )
    for expected in (["loaded", "loaded", "loaded", "skipped"], ["skipped"] * 4):
        outcomes = rows(
            ingest_workbooks(warehouse, files_df, allow_revert=True),
            "file_path",
            "outcome",
        )
        assert [outcome for _, outcome in outcomes] == expected
        assert rows(warehouse.bronze().current_catalog(), "product_id") == [("old",)]


def test_decodes_ooxml_escape_sequences(spark):
    cases = {
        "_x20AC_5": "€5",
        "_xD83D__xde00_": "😀",
        "_x005F_x20AC_": "_x20AC_",
        "a_xD83D_": "a\ufffd",
    }
    parsed_df = workbooks.extract_sheet_rows(
        workbooks.decode(
            make_workbook_files_df(spark, only=workbook([(text,) for text in cases]))
        )
    )
    assert [text for _, text in rows(parsed_df, "sheet_row", "product_id")] == list(
        cases.values()
    )


def test_ingest_workbook_raises_on_missing_or_invalid_file(warehouse, tmp_path):
    path = tmp_path / "catalog.xlsx"
    with pytest.raises(SourceError, match="No such file"):
        ingest_workbook(warehouse, str(path))
    for content, expected_error in (
        (b"", "unreadable file"),
        (make_workbook_from_xml({"notes": ""}), "missing sheet"),
    ):
        path.write_bytes(content)
        with pytest.raises(
            SourceError, match=f"catalog.xlsx, sheet products: {expected_error}"
        ):
            ingest_workbook(warehouse, str(path))
    assert not warehouse.catalog.exists()

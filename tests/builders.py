"""Builders for small test inputs. All orders, products, comments and files are synthetic."""

import csv
import io
import zipfile
from datetime import UTC, date, datetime
from decimal import Decimal
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill import schemas
from ordermill.plans.bronze import Bronze
from ordermill.sources.shop import Shop

FRIDAY = date(2018, 3, 9)
SATURDAY = date(2018, 3, 10)
EMPTY_DAY = date(2018, 3, 11)
FIRST_LOAD, SECOND_LOAD, THIRD_LOAD = (
    datetime(2018, 3, day, 4, tzinfo=UTC) for day in (12, 13, 14)
)


def at(text):
    return datetime.fromisoformat(text)


def make_arrow_table(columns, records):
    """Build an Arrow table from dicts, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(records), to_arrow_schema(StructType.fromDDL(schemas.to_ddl(columns)))
    )


def make_df(spark, columns, records):
    return spark.createDataFrame(
        make_arrow_table(columns, records), StructType.fromDDL(schemas.to_ddl(columns))
    )


def write_parquet(path, columns, records):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(columns, records), path)


def order(order_id, purchased_at="2018-03-09 10:00", status="delivered", **overrides):
    fields = {
        "customer_id": f"c-{order_id}",
        "order_status": status,
        "order_purchase_timestamp": at(purchased_at),
    }
    return {"order_id": order_id, **fields, **overrides}


def delivered(
    order_id, purchased_at, delivered_at, estimated_delivery=None, **overrides
):
    timestamps = {
        "order_delivered_customer_date": delivered_at,
        "order_estimated_delivery_date": estimated_delivery,
    }
    return order(
        order_id,
        purchased_at,
        **{name: text and at(text) for name, text in timestamps.items()},
        **overrides,
    )


def item(
    order_id, item_number=1, product="lamp", price="10.00", seller="s1", **overrides
):
    fields = {
        "product_id": product,
        "seller_id": seller,
        "price": Decimal(price),
        "freight_value": Decimal("1.50"),
    }
    return {"order_id": order_id, "order_item_id": item_number, **fields, **overrides}


def payment(order_id, sequence=1, value="10.00"):
    return {
        "order_id": order_id,
        "payment_sequential": sequence,
        "payment_type": "card",
        "payment_value": Decimal(value),
    }


def review(
    review_id, order_id, score=5, answered="2018-03-20 12:00", message=None, **overrides
):
    fields = {
        "review_score": score,
        "review_answer_timestamp": answered and at(answered),
    }
    return {
        "review_id": review_id,
        "order_id": order_id,
        "review_comment_message": message,
        **fields,
        **overrides,
    }


def shop(spark, **tables):
    return Shop(
        *[
            make_df(spark, table.columns, tables.get(table.name, []))
            for table in schemas.SHOP_TABLES
        ]
    )


SMALL_SHOP = {
    "orders": [
        order("a", "2018-03-09 00:00:00"),
        order("b", "2018-03-09 11:00:00.250", "canceled"),
        order("c", "2018-03-09 23:59:59.999999"),
        order("d", "2018-03-09 12:00:00", "unavailable"),
        order("e", "2018-03-10 00:00:00"),
    ],
    "order_items": [
        item("a", 1, "lamp", "80.00"),
        item("a", 2, "crate", "45.50"),
        item("b", 1, "lamp", "33.00"),
        item("c", 1, "rug", "19.90"),
        item("e", 1, "lamp", "60.00"),
        item("deleted", 1, "lamp", "7.00"),
    ],
    "order_payments": [
        payment("a", 1, "28.50"),
        payment("a", 2, "100.00"),
        payment("c"),
        payment("e"),
    ],
}


def _with_load_metadata(fields, day, loaded_at):
    return {**fields, "_business_date": day, "_loaded_at": loaded_at}


def raw_order(order_id, day=FRIDAY, loaded_at=FIRST_LOAD, **overrides):
    fields = {
        "customer_id": "c1",
        "order_status": "delivered",
        "order_purchase_timestamp": "2018-03-09 10:00:00",
    }
    return _with_load_metadata(
        {"order_id": order_id, **fields, **overrides}, day, loaded_at
    )


def raw_item(order_id, item_number="1", day=FRIDAY, loaded_at=FIRST_LOAD, **overrides):
    fields = {
        "product_id": "lamp",
        "seller_id": "s1",
        "price": "10.00",
        "freight_value": "1.00",
    }
    return _with_load_metadata(
        {"order_id": order_id, "order_item_id": item_number, **fields, **overrides},
        day,
        loaded_at,
    )


def make_raw_payment(
    order_id, sequence="1", day=FRIDAY, loaded_at=FIRST_LOAD, **overrides
):
    fields = {
        "payment_type": "card",
        "payment_installments": "1",
        "payment_value": "11.00",
    }
    return _with_load_metadata(
        {"order_id": order_id, "payment_sequential": sequence, **fields, **overrides},
        day,
        loaded_at,
    )


def make_product(product_id, category, loaded_at=FIRST_LOAD, **measurements):
    fields = {
        "product_id": product_id,
        "product_category_name": category,
        **measurements,
    }
    return {
        "sheet_name": "products",
        **fields,
        "_source_checksum": str(loaded_at),
        "_loaded_at": loaded_at,
    }


def make_translation(category, english_name, loaded_at=FIRST_LOAD):
    fields = {
        "sheet_name": "category_translation",
        "product_category_name_english": english_name,
    }
    return {**make_product(None, category, loaded_at), **fields}


def make_shop_commit(day=FRIDAY, loaded_at=FIRST_LOAD):
    return _with_load_metadata({"load_kind": "shop"}, day, loaded_at)


def make_catalog_commit(loaded_at=FIRST_LOAD):
    return {
        "load_kind": "catalog",
        "_source_checksum": str(loaded_at),
        "_loaded_at": loaded_at,
    }


SMALL_CATALOG = [
    make_product("lamp", "luzes"),
    make_product("crate", None),
    make_product("rug", "tapetes"),
    make_translation("luzes", "lights"),
]


def bronze(spark, orders=(), items=(), payments=(), catalog=None, loads=None):
    """Build Bronze tables, defaulting to SMALL_CATALOG and one committed load for FRIDAY."""
    return Bronze(
        make_df(spark, schemas.ORDERS.bronze_columns, orders),
        make_df(spark, schemas.ORDER_ITEMS.bronze_columns, items),
        make_df(spark, schemas.ORDER_PAYMENTS.bronze_columns, payments),
        make_df(
            spark, schemas.BRONZE_CATALOG, SMALL_CATALOG if catalog is None else catalog
        ),
        make_df(
            spark,
            schemas.BRONZE_LOADS,
            [make_shop_commit(), make_catalog_commit()] if loads is None else loads,
        ),
    )


def landing(spark, contents, received_at_by_path=None):
    """Build a DataFrame of landing files from a mapping of path to bytes."""
    files = [
        {
            "file_path": path,
            "received_at": (received_at_by_path or {}).get(path, FIRST_LOAD),
            "file_bytes": content,
        }
        for path, content in contents.items()
    ]
    return make_df(spark, schemas.LANDING_FILES, files)


def make_csv_bytes(table, records=(), **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([list(table.columns), *records])
    return buffer.getvalue().encode()


def delivery(name, **contents):
    """Build a delivery's six CSV files. Unspecified datasets are header-only; pass None to omit a file."""
    files = {
        table.name: make_csv_bytes(table) for table in schemas.SHOP_TABLES
    } | contents
    return {
        f"shop/{name}/{dataset}.csv": content
        for dataset, content in files.items()
        if content is not None
    }


def make_workbook_from_xml(sheets, shared_strings=""):
    """Build an XLSX workbook from each sheet's row XML and the shared strings XML."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    relationships = [
        f'<Relationship Id="s" Type="{rels_ns}/sharedStrings" Target="/xl/strings.xml"/>'
    ]
    parts = {"xl/strings.xml": f"<sst {main_xmlns}>{shared_strings}</sst>"}
    sheet_elements = []
    for index, (name, sheet_rows) in enumerate(sheets.items()):
        sheet_elements.append(
            f'<sheet name="{name}" sheetId="{index + 1}" r:id="w{index}"/>'
        )
        relationships.append(
            f'<Relationship Id="w{index}" Type="{rels_ns}/worksheet" Target="worksheets/{index}.xml"/>'
        )
        parts[f"xl/worksheets/{index}.xml"] = (
            f"<worksheet {main_xmlns}><sheetData>{sheet_rows}</sheetData></worksheet>"
        )
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets>{"".join(sheet_elements)}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(relationships)}</Relationships>"
    )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml)
    return buffer.getvalue()


def make_sheet_xml(sheet_rows):
    def render_cell(value, cell_ref):
        if isinstance(value, str):
            return f'<c r="{cell_ref}" t="inlineStr"><is><t xml:space="preserve">{escape(value)}</t></is></c>'
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    def render_cells(values, row_number):
        return "".join(
            render_cell(value, f"{chr(ord('A') + column)}{row_number}")
            for column, value in enumerate(values)
        )

    return "".join(
        f'<row r="{row_number}">{render_cells(values, row_number)}</row>'
        for row_number, values in enumerate(sheet_rows, 1)
    )


def workbook(products=(), translations=()):
    """Build a valid catalog workbook with the given rows below its headers."""
    sheets = zip(schemas.SHEET_HEADERS.items(), (products, translations), strict=True)
    return make_workbook_from_xml(
        {
            name: make_sheet_xml([header, *data_rows])
            for (name, header), data_rows in sheets
        }
    )

"""Explicit schemas for every source and Bronze table. Schemas are never inferred."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

TEXT = "string"
INTEGER = "int"
TIMESTAMP_NTZ = "timestamp_ntz"
SOURCE_MONEY = "decimal(12,2)"
MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(28,2)"

Columns = Mapping[str, str]


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def text_columns(names: Iterable[str]) -> dict[str, str]:
    return dict.fromkeys(names, TEXT)


@dataclass(frozen=True)
class SourceTable:
    """Schema of a shop database table: ordered columns, required columns and primary key."""

    name: str
    columns: Columns
    required: tuple[str, ...]
    key: tuple[str, ...]

    @property
    def bronze_columns(self) -> Columns:
        """The source columns as strings, followed by the two metadata columns that identify a shop load."""
        return {
            **text_columns(self.columns),
            "_business_date": "date",
            "_loaded_at": "timestamp",
        }


# The six tables of the shop database, which are also the six datasets of a CSV delivery.
ORDERS = SourceTable(
    "orders",
    {
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIMESTAMP_NTZ,
        "order_approved_at": TIMESTAMP_NTZ,
        "order_delivered_carrier_date": TIMESTAMP_NTZ,
        "order_delivered_customer_date": TIMESTAMP_NTZ,
        "order_estimated_delivery_date": TIMESTAMP_NTZ,
    },
    required=("order_id", "customer_id", "order_status", "order_purchase_timestamp"),
    key=("order_id",),
)
ORDER_ITEMS = SourceTable(
    "order_items",
    {
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIMESTAMP_NTZ,
        "price": SOURCE_MONEY,
        "freight_value": SOURCE_MONEY,
    },
    required=(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
    ),
    key=("order_id", "order_item_id"),
)
ORDER_PAYMENTS = SourceTable(
    "order_payments",
    {
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": SOURCE_MONEY,
    },
    required=("order_id", "payment_sequential", "payment_value"),
    key=("order_id", "payment_sequential"),
)
CUSTOMERS = SourceTable(
    "customers",
    text_columns(
        [
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ]
    ),
    required=("customer_id", "customer_unique_id"),
    key=("customer_id",),
)
SELLERS = SourceTable(
    "sellers",
    text_columns(
        ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
    ),
    required=("seller_id",),
    key=("seller_id",),
)
ORDER_REVIEWS = SourceTable(
    "order_reviews",
    {
        "review_id": TEXT,
        "order_id": TEXT,
        "review_score": INTEGER,
        "review_comment_title": TEXT,
        "review_comment_message": TEXT,
        "review_creation_date": TIMESTAMP_NTZ,
        "review_answer_timestamp": TIMESTAMP_NTZ,
    },
    required=("review_id", "order_id"),
    key=(),
)

SHOP_TABLES = (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS, CUSTOMERS, SELLERS, ORDER_REVIEWS)
EXTRACTED_TABLES = (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS)

# Catalog workbook sheets and their headers. The misspelling "lenght" matches the source workbooks.
PRODUCTS_SHEET = "products"
TRANSLATION_SHEET = "category_translation"
SHEET_HEADERS = {
    PRODUCTS_SHEET: (
        "product_id",
        "product_category_name",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
    TRANSLATION_SHEET: ("product_category_name", "product_category_name_english"),
}
PRODUCT_MEASURES = SHEET_HEADERS[PRODUCTS_SHEET][2:]
SHEET_COLUMNS = text_columns(
    name for header in SHEET_HEADERS.values() for name in header
)

BRONZE_CATALOG = {
    "sheet_name": TEXT,
    **SHEET_COLUMNS,
    "_source_checksum": TEXT,
    "_loaded_at": "timestamp",
}
BRONZE_LOADS = {
    "load_kind": TEXT,
    "_business_date": "date",
    "_source_checksum": TEXT,
    "_loaded_at": "timestamp",
}
LANDING_FILES = {"file_path": TEXT, "received_at": "timestamp", "file_bytes": "binary"}

"""Generate a small synthetic dataset with frequent ties, nulls, duplicates and invalid values.

Values come from small pools to force collisions. Shop tables still satisfy their key and not-null constraints.
"""

import random
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

from ordermill import schemas
from tests.builders import delivery, workbook, write_parquet

# Includes the order history's boundary dates, a day outside each, and a day when Brazilian DST skips midnight.
DAYS = [
    date.fromisoformat(text)
    for text in "2016-09-03 2016-09-04 2017-10-15 2017-11-24 2017-11-25 2018-05-01 2018-10-17 2018-10-18".split()
]
TIMES = [time(0), time(0, 30), time(12), time(23, 59, 59, 999_000)]
LOAD_TIMES = [datetime(2018, month, 1, tzinfo=UTC) for month in (1, 7, 9, 12)]
# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "a", "A", "a ", "a/1", "\uff5e", "\U0001f600"]
ORDER_IDS = [*EDGE_CASE_IDS, *(f"o{index}" for index in range(150))]
PRODUCT_IDS = [*EDGE_CASE_IDS, *(f"p{index}" for index in range(16))]
STATUSES = ["delivered"] * 7 + ["shipped", "canceled", "unavailable", "Canceled", ""]
STATES = ["SP", "SP", "sp", "RJ ", "", None]
CATEGORIES = [
    "luzes",
    "luzes",
    " luzes ",
    "Luzes",
    "tapetes",
    "cestos",
    " ",
    "Uncategorized",
    None,
]
NUMBERS = ["1", "1", "2", "3", "01", "+2", "-1", "1.0", "", None]
AMOUNTS = ["10.00", "9.50", "100", "0", "7.999", "-0.004"] * 3 + [
    "-2.00",
    "1,50",
    "1e3",
    None,
]
TIMESTAMP_STRINGS = [
    "2017-11-24 10:00:00",
    "2017-11-30T23:59:59.9",
    "2017-10-15",
] * 3 + ["2017-02-30", "", None]


def write_edge_case_dataset(output_dir, seed=0):
    draw = random.Random(seed)
    shop = _generate_shop_tables(draw)
    bronze = _generate_bronze_tables(draw)
    for table in schemas.SHOP_TABLES:
        write_parquet(
            output_dir / f"shop_{table.name}.parquet", table.columns, shop[table.name]
        )
    for table in schemas.EXTRACTED_TABLES:
        write_parquet(
            output_dir / f"bronze_{table.name}.parquet",
            table.bronze_columns,
            bronze[table.name],
        )
    write_parquet(
        output_dir / "bronze_catalog.parquet",
        schemas.BRONZE_CATALOG,
        _generate_catalog_records(draw),
    )
    write_parquet(
        output_dir / "bronze_loads.parquet", schemas.BRONZE_LOADS, _commits(draw)
    )
    contents = delivery("headers only") | {
        "catalog/empty.xlsx": b"",
        "catalog/bare.xlsx": workbook(),
    }
    files = [
        {"file_path": path, "received_at": LOAD_TIMES[0], "file_bytes": body}
        for path, body in contents.items()
    ]
    write_parquet(output_dir / "landing_files.parquet", schemas.LANDING_FILES, files)


def _generate_record(draw, **value_pools):
    return {column: draw.choice(pool) for column, pool in value_pools.items()}


def _generate_records_with_duplicates(draw, count, **value_pools):
    records = [_generate_record(draw, **value_pools) for _ in range(count)]
    return records + draw.sample(records, count // 10)


def _generate_shop_tables(draw):
    def generate_timestamps(days):
        return [
            datetime.combine(day, time_of_day) for day in days for time_of_day in TIMES
        ]

    def generate_order(order_id):
        day = draw.choice(DAYS)
        nearby_timestamps = [None] * 3 + generate_timestamps(
            day + timedelta(days=offset) for offset in (-1, 0, 1, 3, 8)
        )
        timestamp_pools = dict.fromkeys(
            list(schemas.ORDERS.columns)[4:], nearby_timestamps
        ) | {"order_purchase_timestamp": generate_timestamps([day])}
        return _generate_record(
            draw,
            order_id=[order_id],
            customer_id=ORDER_IDS[:60],
            order_status=STATUSES,
            **timestamp_pools,
        )

    def generate_order_lines(sequence_column, **value_pools):
        keys = [
            (order_id, seq)
            for order_id in ORDER_IDS
            for seq in draw.sample([-1, 1, 2, 3, 9], draw.randrange(5))
        ]
        return [
            {
                "order_id": order_id,
                sequence_column: seq,
                **_generate_record(draw, **value_pools),
            }
            for order_id, seq in keys
        ]

    amounts = [
        Decimal(text)
        for text in ("10.00", "10.00", "9.50", "0.00", "-10.00", "9999999999.99")
    ]
    nullable_timestamps = [None] * 8 + generate_timestamps(
        day + timedelta(days=offset) for day in DAYS for offset in (0, 7)
    )
    return {
        "orders": [generate_order(order_id) for order_id in ORDER_IDS[:-5]],
        "order_items": generate_order_lines(
            "order_item_id",
            product_id=PRODUCT_IDS,
            seller_id=EDGE_CASE_IDS,
            shipping_limit_date=nullable_timestamps,
            price=amounts,
            freight_value=amounts,
        ),
        "order_payments": generate_order_lines(
            "payment_sequential",
            payment_type=["card", "", None],
            payment_installments=[0, None],
            payment_value=amounts,
        ),
        "customers": [
            _generate_record(
                draw,
                customer_id=[key],
                customer_unique_id=ORDER_IDS[:25],
                customer_state=STATES,
            )
            for key in ORDER_IDS[:55]
        ],
        "sellers": [
            _generate_record(draw, seller_id=[key], seller_state=STATES)
            for key in (*EDGE_CASE_IDS[:-1], "idle")
        ],
        "order_reviews": _generate_records_with_duplicates(
            draw,
            400,
            review_id=EDGE_CASE_IDS,
            order_id=ORDER_IDS[::2],
            review_score=[None, 0, 1, 2, 3, 5, 6],
            review_comment_message=[
                None,
                " ",
                "não chegou",
                "NÃO CHEGOU ",
                "muito bom",
                "\U0001f620",
            ],
            review_creation_date=nullable_timestamps[6:10],
            review_answer_timestamp=nullable_timestamps,
        ),
    }


def _generate_bronze_tables(draw):
    common_pools = {
        "order_id": [*EDGE_CASE_IDS, None],
        "_business_date": DAYS,
        "_loaded_at": LOAD_TIMES,
    }
    timestamp_pools = dict.fromkeys(list(schemas.ORDERS.columns)[3:], TIMESTAMP_STRINGS)
    return {
        "orders": _generate_records_with_duplicates(
            draw,
            700,
            customer_id=[*EDGE_CASE_IDS, None],
            order_status=[*STATUSES, None],
            **timestamp_pools,
            **common_pools,
        ),
        "order_items": _generate_records_with_duplicates(
            draw,
            1500,
            order_item_id=NUMBERS,
            product_id=[*PRODUCT_IDS, None],
            seller_id=[*EDGE_CASE_IDS, None],
            shipping_limit_date=TIMESTAMP_STRINGS,
            price=AMOUNTS,
            freight_value=AMOUNTS,
            **common_pools,
        ),
        "order_payments": _generate_records_with_duplicates(
            draw,
            700,
            payment_sequential=NUMBERS,
            payment_type=["card", "Card", "", None],
            payment_installments=NUMBERS,
            payment_value=AMOUNTS,
            **common_pools,
        ),
    }


def _generate_catalog_records(draw):
    common_pools = {
        "product_category_name": CATEGORIES,
        "_source_checksum": ["0" * 64],
        "_loaded_at": LOAD_TIMES,
    }
    measure_pools = dict.fromkeys(schemas.PRODUCT_MEASURES, NUMBERS)
    english_names = ["lights", "rugs ", "", None]
    return [
        *_generate_records_with_duplicates(
            draw,
            180,
            sheet_name=["products"],
            product_id=[*PRODUCT_IDS, None],
            **measure_pools,
            **common_pools,
        ),
        *_generate_records_with_duplicates(
            draw,
            30,
            sheet_name=["category_translation"],
            product_category_name_english=english_names,
            **common_pools,
        ),
    ]


def _commits(draw):
    load_kinds = ["shop"] * 9 + ["SHOP"]
    shop_commits = _generate_records_with_duplicates(
        draw,
        20,
        load_kind=load_kinds,
        _business_date=[*DAYS[:-2], DAYS[-1], None],
        _loaded_at=LOAD_TIMES,
    )
    return shop_commits + [
        {"load_kind": "catalog", "_loaded_at": loaded_at}
        for loaded_at in LOAD_TIMES[:3] * 2
    ]

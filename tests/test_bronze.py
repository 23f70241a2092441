"""Test bronze load visibility and building the product dimension from a catalog load."""

import pytest

from ordermill.dates import Dates
from ordermill.errors import MissingLoadError
from ordermill.plans import catalog
from ordermill.quality.catalog import audit_catalog, diff_versions
from tests.builders import (
    FIRST_LOAD,
    FRIDAY,
    EMPTY_DAY,
    SATURDAY,
    SECOND_LOAD,
    THIRD_LOAD,
    at,
    bronze,
    make_catalog_commit,
    make_product,
    raw_order,
    make_shop_commit,
    make_translation,
)
from tests.compare import rows


@pytest.fixture
def history(spark):
    orders = [
        raw_order("superseded"),
        raw_order("current", loaded_at=SECOND_LOAD),
        raw_order("stopped", loaded_at=THIRD_LOAD),
        raw_order("emptied", SATURDAY),
        raw_order("never committed", EMPTY_DAY),
    ]
    loads = [
        *[
            make_shop_commit(day, loaded_at)
            for day in (FRIDAY, SATURDAY)
            for loaded_at in (FIRST_LOAD, SECOND_LOAD, SECOND_LOAD)
        ],
        make_shop_commit(None, THIRD_LOAD),
        make_shop_commit(FRIDAY, THIRD_LOAD) | {"load_kind": "Shop"},
        make_catalog_commit(),
    ]
    return bronze(spark, orders, loads=loads)


def test_snapshot_contains_only_latest_committed_load_per_date(history):
    assert rows(history.snapshot().orders, "order_id") == [("current",)]


def test_as_of_returns_point_in_time_snapshot(history):
    assert rows(history.as_of(FIRST_LOAD).snapshot().orders, "order_id") == [
        ("emptied",),
        ("superseded",),
    ]
    with pytest.raises(ValueError, match="time zone"):
        history.as_of(at("2018-03-12"))


def test_require_accepts_empty_load_and_reports_missing_dates(history):
    history.require(Dates([FRIDAY, SATURDAY]))
    with pytest.raises(MissingLoadError, match="shop load for 2018-03-11$"):
        history.require(Dates.between(FRIDAY, EMPTY_DAY))


def test_require_raises_without_catalog_load(spark):
    with pytest.raises(MissingLoadError, match="catalog"):
        bronze(spark, loads=[make_shop_commit()]).require(Dates([FRIDAY]))


def test_dim_product_deduplicates_by_min_raw_category(spark):
    catalog_records = [
        make_product("translated", " luzes "),
        make_product("translated", None),
        make_product("blank wins", "luzes"),
        make_product("blank wins", " "),
        make_product("padded key", "cestos"),
        make_product("blank english", "tapetes"),
        make_product(None, "luzes"),
        make_product("uncommitted", "luzes", SECOND_LOAD),
        make_translation("luzes", "lights"),
        make_translation("luzes", "lamps "),
        make_translation("cestos ", "baskets"),
        make_translation("tapetes", ""),
        make_translation(None, "nothing"),
    ]
    catalog_df = bronze(spark, catalog=catalog_records).current_catalog()
    assert rows(catalog.dim_product(catalog_df)) == [
        ("blank english", "tapetes", "tapetes"),
        ("blank wins", None, "Uncategorized"),
        ("padded key", "cestos", "cestos"),
        ("translated", "luzes", "lamps"),
    ]
    assert dict(rows(audit_catalog(catalog_df))) == {
        "missing product_id": 1,
        "surplus product row": 2,
        "missing category name": 1,
        "surplus translation row": 1,
        "uncategorized product": 1,
        "untranslated product": 2,
        "unused translation": 1,
    }


def test_uncommitted_catalog_is_empty_and_has_no_audit_findings(spark):
    empty_catalog_df = bronze(spark, loads=[]).current_catalog()
    assert catalog.dim_product(empty_catalog_df).isEmpty()
    assert rows(audit_catalog(empty_catalog_df), "finding_count") == [(0,)] * 7


def test_previous_catalog_equals_current_for_first_version(spark):
    single_version = bronze(spark)
    assert rows(single_version.previous_catalog()) == rows(
        single_version.current_catalog()
    )
    assert diff_versions(single_version).isEmpty()


def test_empty_catalog_version_removes_all_products(spark):
    loads = [
        make_catalog_commit(loaded_at)
        for loaded_at in (FIRST_LOAD, SECOND_LOAD, THIRD_LOAD)
    ]
    versions = bronze(
        spark,
        catalog=[make_product("p", "luzes"), make_product("p", None, THIRD_LOAD)],
        loads=loads,
    )
    changes = [
        tuple(row)[1:] for row in diff_versions(versions).orderBy("loaded_at").collect()
    ]
    assert changes == [
        ("p", "removed", "luzes", None),
        ("p", "added", None, "Uncategorized"),
    ]

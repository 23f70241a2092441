"""Test the CLI end to end, from ingesting landing files to querying the warehouse with SQL."""

import pyarrow.parquet as pq
import pytest

from ordermill import schemas
from ordermill.cli import main
from tests.builders import (
    FRIDAY,
    SATURDAY,
    SMALL_SHOP,
    make_csv_bytes,
    workbook,
    write_parquet,
)

WEEKEND_ARGS = ["--from", FRIDAY, "--to", SATURDAY]


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr()).replace(" ", "")

    return run_command


@pytest.fixture
def landed(tmp_path):
    landing_dir = tmp_path / "landing"
    for subdir in ("shop/north", "catalog"):
        (landing_dir / subdir).mkdir(parents=True)
    for table in schemas.SHOP_TABLES:
        records = [
            [record.get(column) for column in table.columns]
            for record in SMALL_SHOP.get(table.name, [])
        ]
        (landing_dir / f"shop/north/{table.name}.csv").write_bytes(
            make_csv_bytes(table, records)
        )
    products = [("lamp", "luzes"), ("crate",), ("rug", "tapetes")]
    (landing_dir / "catalog/spring.xlsx").write_bytes(
        workbook(products, [("luzes", "lights")])
    )
    return landing_dir


def test_landing_files_load_into_warehouse_and_reconcile(run, landed, tmp_path):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    shop_args = ["--shop-deliveries", tmp_path / "shop"]
    assert "|loaded|1|" in run(
        "load-deliveries", "--landing", landed, "--store", tmp_path / "shop"
    )
    assert "|loaded|1|" in run("ingest-catalogs", "--landing", landed, *warehouse_args)
    run("run", "--business-date", FRIDAY, *warehouse_args, *shop_args)
    assert "205.40" in run(
        "reconcile", *WEEKEND_ARGS, *warehouse_args, *shop_args, status=1
    )

    assert f"|{SATURDAY}|nevercommitted|" in run(
        "resume", *WEEKEND_ARGS, *warehouse_args, *shop_args
    )
    assert str(SATURDAY) not in run(
        "resume", *WEEKEND_ARGS, *warehouse_args, *shop_args
    )
    assert "205.40" in run(
        "reconcile",
        *WEEKEND_ARGS,
        *warehouse_args,
        "--shop-export",
        landed / "shop/north",
    )
    run("check", *warehouse_args)
    report_join_sql = (
        "daily_revenue_by_category JOIN dim_date ON business_date = calendar_date"
    )
    assert f"|{SATURDAY}|lights|60.00|1|1|" in run(
        "sql", f"SELECT * FROM {report_join_sql} WHERE is_weekend", *warehouse_args
    )


def test_backfilled_warehouse_supports_reload_and_compaction(run, landed, tmp_path):
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    shop_args = ["--shop-store", tmp_path / "shop"]
    run("load-export", "--export", landed / "shop/north", "--store", tmp_path / "shop")
    run(
        "backfill",
        *WEEKEND_ARGS,
        *warehouse_args,
        *shop_args,
        "--workbook",
        landed / "catalog/spring.xlsx",
    )
    initial_fingerprints = run("fingerprint", *WEEKEND_ARGS, *warehouse_args)
    run(
        "run",
        "--business-date",
        SATURDAY,
        "--step",
        "bronze",
        *warehouse_args,
        *shop_args,
    )
    reload_output = run("apply-reloads", *warehouse_args)
    assert str(SATURDAY) in reload_output and str(FRIDAY) not in reload_output
    assert run("fingerprint", *WEEKEND_ARGS, *warehouse_args) == initial_fingerprints

    run("build-parties", *warehouse_args, *shop_args)
    assert "|s1|false|5|" in run(
        "sql",
        "SELECT seller_id, is_registered, item_count FROM dim_seller",
        *warehouse_args,
    )
    assert "|5|" in run(
        "sql",
        "SELECT count(*) FROM cli_gold.sales",
        "--prefix",
        "cli_",
        *warehouse_args,
    )
    assert str(FRIDAY) not in run("release-items", *warehouse_args)
    assert "|orders|6|5|" in run(
        "compact", "--target", tmp_path / "compact", *warehouse_args
    )


def test_job_exits_with_status_one_on_missing_or_invalid_input(run, landed, tmp_path):
    daily_run_args = [
        "run",
        "--business-date",
        FRIDAY,
        "--warehouse",
        tmp_path / "warehouse",
    ]
    assert "--shop-url" in run(*daily_run_args, status=1)
    assert str(FRIDAY) in run(*daily_run_args, "--step", "silver", status=1)
    (landed / "shop/north/sellers.csv").write_bytes(
        make_csv_bytes(schemas.SELLERS, [("s1", "", "", "")] * 2)
    )
    assert "sellers.csv:duplicatekey(1)" in run(
        *daily_run_args, "--shop-export", landed / "shop/north", status=1
    )
    assert not (tmp_path / "warehouse").exists()


def test_business_date_is_required(run, tmp_path):
    with pytest.raises(SystemExit, match="2"):
        run("run", "--warehouse", tmp_path)


def test_named_query_writes_full_result(run, odd_dir, tmp_path):
    run(
        "query",
        "require_bronze_load",
        "--data",
        odd_dir,
        "--output",
        tmp_path / "result",
    )
    assert pq.read_table(tmp_path / "result").num_rows == 774


def test_stream_processes_available_data(run, tmp_path):
    write_parquet(
        tmp_path / "topics/orders/0.parquet",
        schemas.ORDERS.columns,
        SMALL_SHOP["orders"],
    )
    warehouse_args = ["--warehouse", tmp_path / "warehouse"]
    assert "|b|c-b|canceled|" in run(
        "stream", "order-landing", "--topics", tmp_path / "topics", *warehouse_args
    )
    assert "|5|" in run("sql", "SELECT count(*) FROM bronze_orders", *warehouse_args)

"""Command-line interface. Commands exit with status 1 on a data error so a scheduler can detect the failure."""

import argparse
import logging
import os
import sys
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.errors import JobError, SourceError
from ordermill.jobs import daily, recovery, release, transform
from ordermill.jobs.catalog_ingest import ingest_workbooks
from ordermill.jobs.compaction import compact_warehouse
from ordermill.jobs.delivery_load import DeliveryStore
from ordermill.jobs.export_load import ExportStore
from ordermill.quality import assertions, fingerprint, reconcile
from ordermill.registry import all_queries
from ordermill.session import build_session
from ordermill.sources.database import ShopDatabase
from ordermill.sources.export import read_export
from ordermill.sources.folder import read_bronze, read_shop
from ordermill.sources.landing import read_files
from ordermill.sources.shop import Shop
from ordermill.sources.workbooks import filter_workbook_files
from ordermill.storage.warehouse import Warehouse
from ordermill.streaming.launch import STREAMING_JOBS, read_job_result, start_job

Command = Callable[[SparkSession, argparse.Namespace], None]

# Maps JDBC properties to environment variables, which keeps credentials off the command line.
CREDENTIAL_ENV_VARS = {"user": "ORDERMILL_DB_USER", "password": "ORDERMILL_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ordermill").setLevel(logging.INFO)
    try:
        args.command(build_session(), args)
    except JobError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one step, or all, for one business date."""
    shop = (
        _open_shop_source(spark, args, Dates([args.business_date]))
        if args.step in ("bronze", "all")
        else None
    )
    daily.run_day(
        _warehouse(spark, args), shop, args.business_date, args.step, args.workbook
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill every date in a range."""
    daily.backfill(
        _warehouse(spark, args),
        _open_shop_source(spark, args, _get_date_range(args)),
        args.first,
        args.last,
        args.workbook,
    )


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume interrupted runs in a date range."""
    warehouse = _warehouse(spark, args)
    # Narrow the range first to avoid fetching completed dates from a database source.
    dates = Dates.found_in(
        recovery.find_unfinished_dates(warehouse, _get_date_range(args)),
        "business_date",
    )
    recovery.resume(warehouse, _open_shop_source(spark, args, dates), dates).orderBy(
        "business_date"
    ).show(len(dates))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile Gold revenue against shop revenue for a date range."""
    result = reconcile.assert_reconciled(
        _warehouse(spark, args),
        _open_shop_source(spark, args, _get_date_range(args)),
        _get_date_range(args),
    )
    print(
        f"The shop and Gold both have revenue {result.gold_revenue}; {result.quarantined_rows} rows are quarantined"
    )


def _fingerprint(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a digest of each date's report rows, to compare before and after a rerun."""
    dates = _get_date_range(args)
    report = _warehouse(spark, args).report().filter(dates.include("business_date"))
    fingerprint.compute_report_fingerprints(report).orderBy("business_date").show(
        len(dates), truncate=False
    )


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run all assertions over the whole warehouse."""
    assertions.enforce_assertions(
        assertions.read_tables_with_assertions(_warehouse(spark, args))
    )


def _build_parties(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the customer and seller dimensions."""
    warehouse = _warehouse(spark, args)
    transform.rebuild_party_dimensions(
        warehouse, _open_shop_source(spark, args, warehouse.bronze().committed_dates())
    )


def _ingest_catalogs(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest the workbooks under LANDING/catalog."""
    files = filter_workbook_files(read_files(spark, args.landing))
    ingest_workbooks(_warehouse(spark, args), files, args.allow_revert).groupBy(
        "outcome"
    ).count().show()


def _load_deliveries(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the CSV deliveries under LANDING/shop into typed shop tables."""
    outcomes = DeliveryStore(spark, args.store).load(read_files(spark, args.landing))
    outcomes.groupBy("outcome").agg(
        F.count_distinct("delivery").alias("deliveries")
    ).show()
    for row in outcomes.select("problem").dropna().toLocalIterator():
        print(row.problem)


def _load_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Overwrite the six typed shop tables from a full CSV export of any size, or reject the entire export."""
    ExportStore(spark, args.store).load(args.export)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy Bronze to a new warehouse, excluding superseded and uncommitted loads."""
    counts = compact_warehouse(_warehouse(spark, args), Warehouse(spark, args.target))
    counts.groupBy("table_name").sum("rows_before", "rows_kept").show()


def _apply_reloads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild dates that have been reloaded into Bronze since their last build."""
    changes = recovery.apply_reloads(_warehouse(spark, args))
    changes.orderBy("business_date").show(changes.count())


def _release_quarantined_items(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild dates with quarantined items whose products are now in the catalog."""
    changes = release.release_items(_warehouse(spark, args))
    changes.orderBy("business_date").show(changes.count())


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job from its last checkpoint and show the result."""
    warehouse = _warehouse(spark, args)
    start_job(args.job, warehouse, args.topics, args.interval).awaitTermination()
    _write_or_show(read_job_result(args.job, warehouse), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the result of a SQL query over the warehouse's tables."""
    warehouse = _warehouse(spark, args)
    if args.prefix is None:
        warehouse.register_views()
    else:
        warehouse.publish_tables()
    _write_or_show(spark.sql(args.statement), args)


def _run_named_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named job, audit, report or model on a folder of Parquet tables."""
    _write_or_show(args.query(spark, args.data), args)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _get_date_range(args: argparse.Namespace) -> Dates:
    return Dates.between(args.first, args.last)


def _warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(
        spark,
        args.warehouse,
        read_bronze(spark, args.history) if args.history else None,
        args.prefix,
    )


def _open_shop_source(
    spark: SparkSession, args: argparse.Namespace, dates: Dates
) -> Shop:
    if args.shop:
        return read_shop(spark, args.shop)
    if args.shop_deliveries:
        return DeliveryStore(spark, args.shop_deliveries).shop()
    if args.shop_export:
        return read_export(spark, args.shop_export)
    if args.shop_store:
        return ExportStore(spark, args.shop_store).shop()
    if args.shop_url:
        properties = {
            name: os.environ[env_var]
            for name, env_var in CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        return ShopDatabase(args.shop_url, properties, args.shop_schema).shop(
            spark, dates
        )
    raise SourceError(
        "Name the shop with --shop, --shop-deliveries, --shop-export, --shop-store or --shop-url"
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse, shop, date_range, workbook, landing, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse.add_argument(
        "--prefix",
        help="publish the tables as PREFIXsilver.orders and so on; may be empty",
    )
    warehouse.add_argument(
        "--history", help="folder with earlier bronze_* tables, which are only read"
    )
    source_group = shop.add_mutually_exclusive_group()
    source_group.add_argument("--shop", help="folder with the shop_* Parquet tables")
    source_group.add_argument(
        "--shop-deliveries", help="folder that load-deliveries has filled"
    )
    source_group.add_argument(
        "--shop-export", help="folder with one CSV file per shop table"
    )
    source_group.add_argument("--shop-store", help="folder that load-export has filled")
    source_group.add_argument("--shop-url", help="JDBC URL of the shop database")
    shop.add_argument("--shop-schema", help="database schema of the shop's tables")
    date_range.add_argument(
        "--from", dest="first", required=True, type=date.fromisoformat
    )
    date_range.add_argument("--to", dest="last", required=True, type=date.fromisoformat)
    workbook.add_argument("--workbook", help="catalog workbook to ingest first")
    landing.add_argument("--landing", required=True, help="folder of received files")
    output.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show when there is no --output"
    )

    parser = argparse.ArgumentParser(prog="ordermill")
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=command.__doc__)
        subparser.set_defaults(command=command)
        return subparser

    run = add_command("run", _run, warehouse, shop, workbook)
    run.add_argument("--business-date", required=True, type=date.fromisoformat)
    run.add_argument("--step", default="all", choices=[*daily.STEPS, "all"])
    add_command("backfill", _backfill, warehouse, shop, date_range, workbook)
    add_command("resume", _resume, warehouse, shop, date_range)
    add_command("apply-reloads", _apply_reloads, warehouse)
    add_command("release-items", _release_quarantined_items, warehouse)
    add_command("reconcile", _reconcile, warehouse, shop, date_range)
    add_command("fingerprint", _fingerprint, warehouse, date_range)
    add_command("check", _check, warehouse)
    add_command("build-parties", _build_parties, warehouse, shop)
    ingest = add_command("ingest-catalogs", _ingest_catalogs, warehouse, landing)
    ingest.add_argument(
        "--allow-revert",
        action="store_true",
        help="load an old catalog again if it is resent",
    )
    add_command("load-deliveries", _load_deliveries, landing).add_argument(
        "--store", required=True, help="folder to fill"
    )
    load_export = add_command("load-export", _load_export)
    load_export.add_argument(
        "--export",
        required=True,
        help="folder with TABLE.csv, a file or folder, per shop table",
    )
    load_export.add_argument(
        "--store", required=True, help="folder of the typed tables"
    )
    add_command("compact", _compact, warehouse).add_argument(
        "--target", required=True, help="root of the new warehouse"
    )
    stream = add_command("stream", _stream, warehouse, output)
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--topics",
        help="folder with a subfolder of arriving Parquet files per shop table",
    )
    stream.add_argument(
        "--interval", help='keep running, with a batch every "1 minute" or the like'
    )
    add_command("sql", _run_sql, warehouse, output).add_argument("statement")
    query_subparsers = add_command("query", _run_named_query).add_subparsers(
        required=True, metavar="NAME"
    )
    for name, query in all_queries().items():
        query_parser = query_subparsers.add_parser(
            name, parents=[output], help=query.__doc__
        )
        query_parser.add_argument(
            "--data",
            required=True,
            help="folder with the shop_*, bronze_* and landing_files tables",
        )
        query_parser.set_defaults(query=query)
    return parser

"""Compact Bronze by copying it without superseded or uncommitted shop loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.errors import JobError
from ordermill.functions.calendar import month_of
from ordermill.jobs.extract import commit_records
from ordermill.jobs.stream_loads import StreamLoads
from ordermill.operators.combine import stack, sum_by_key
from ordermill.plans.bronze import CATALOG_LOAD, Bronze
from ordermill.schemas import EXTRACTED_TABLES, SHOP_TABLES
from ordermill.session import run_concurrently
from ordermill.storage import files
from ordermill.storage.warehouse import Warehouse


def compact_warehouse(source: Warehouse, target: Warehouse) -> DataFrame:
    """Run ``compact_bronze`` on a warehouse and also copy all committed streaming loads."""
    counts = compact_bronze(source.bronze(), target)
    for table in SHOP_TABLES:
        StreamLoads(source, table).copy_to(target)
    return counts


def compact_bronze(source: Bronze, target: Warehouse) -> DataFrame:
    """Write the current shop loads and the committed catalogs of ``source`` to a new warehouse.

    The source is not modified. An interrupted copy leaves no commits; retry with a new target directory.
    Returns row counts before and after compaction, per shop table and month.
    """
    if files.list_dir(target.spark, target.root):
        raise JobError(
            f"{target.root} already holds something; compact into a new folder"
        )
    snapshot = source.snapshot()
    copy_tasks = [
        partial(target.bronze_table(table).append, snapshot.table(table))
        for table in EXTRACTED_TABLES
    ]
    run_concurrently(
        target.spark,
        [*copy_tasks, partial(target.catalog.append, source.committed_catalogs())],
    )

    compacted_tables = {
        table.name: target.bronze_table(table).read() for table in EXTRACTED_TABLES
    }
    catalog_commits = (
        source.catalog_commits().distinct().withColumn("load_kind", F.lit(CATALOG_LOAD))
    )
    target.commit(
        stack(
            [commit_records(source.current_loads(), compacted_tables), catalog_commits]
        )
    )

    month = month_of("_business_date").alias("month")
    return sum_by_key(
        ["table_name", "month"],
        *[
            df.select(
                F.lit(table.name).alias("table_name"), month, F.lit(1).alias(measure)
            )
            for table in EXTRACTED_TABLES
            for measure, df in (
                ("rows_before", source.table(table)),
                ("rows_kept", compacted_tables[table.name]),
            )
        ],
    )

"""Ingest catalog workbooks into Bronze, each as a full catalog snapshot."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.errors import SourceError
from ordermill.functions.text import checksum
from ordermill.operators.combine import sum_by_key
from ordermill.operators.ordered import get_top_n_per_group, add_preceding_aggregates
from ordermill.plans.bronze import CATALOG_LOAD, Bronze
from ordermill.schemas import PRODUCTS_SHEET, SHEET_HEADERS, TRANSLATION_SHEET
from ordermill.session import checkpoint
from ordermill.sources import workbooks
from ordermill.sources.landing import read_files
from ordermill.storage.warehouse import Warehouse, next_load_time


def ingest_workbooks(
    warehouse: Warehouse, files: DataFrame, allow_revert: bool = False
) -> DataFrame:
    """Load valid workbooks with new content in arrival order and return the outcome for each file.

    Previously loaded content is skipped, so resending an old catalog does not restore it by default.
    With ``allow_revert``, a file that arrived after the last loaded one is skipped only if it duplicates
    the preceding file. Both modes are idempotent: rerunning on the same files loads nothing.
    """
    # Checkpoint so that files are read once and each checksum always matches the rows stored with it.
    files = checkpoint(files.withColumn("checksum", checksum(F.col("file_bytes"))))
    # Deduplicate by checksum so that identical content is decoded once, from the earliest file.
    cells = checkpoint(
        workbooks.decode(
            get_top_n_per_group(files, ["checksum"], _arrival_order(), 1, "copy")
        )
    )
    file_metadata = files.drop("file_bytes")
    valid_files = checkpoint(
        file_metadata.join(workbooks.get_valid_files(cells), "file_path", "left_semi")
    )

    commits = warehouse.bronze(Dates([])).catalog_commits()
    files_to_load = valid_files.join(
        commits, F.col("checksum") == F.col("_source_checksum"), "left_anti"
    )
    if allow_revert:
        unprocessed_files = _filter_unprocessed_files(
            file_metadata.join(valid_files, "checksum", "left_semi"), warehouse
        )
        files_to_load = _filter_changed_files(
            files_to_load.unionByName(unprocessed_files).distinct(), commits
        )
    loads = _with_load_times(files_to_load, commits)
    sheet_rows = workbooks.extract_sheet_rows(cells).join(
        valid_files.select("file_path", "checksum"), "file_path"
    )
    catalog_rows = sheet_rows.drop("file_path").join(loads, "checksum")
    sheet_indicators = [
        (F.col("sheet_name") == name).cast("int").alias(name) for name in SHEET_HEADERS
    ]
    loads_with_counts = checkpoint(
        sum_by_key(
            loads.columns, loads, catalog_rows.select(*loads.columns, *sheet_indicators)
        )
    )
    if not loads_with_counts.isEmpty():
        warehouse.catalog.append(
            catalog_rows.withColumnRenamed("checksum", "_source_checksum")
        )
        warehouse.commit(_build_commit_records(loads_with_counts))
    return _build_file_outcomes(file_metadata, valid_files, loads_with_counts)


def copy_current_catalog(warehouse: Warehouse, source: Bronze) -> None:
    """Seed a warehouse with the raw rows and commit record of the current catalog in ``source``."""
    warehouse.catalog.append(source.current_catalog())
    latest_loads = get_top_n_per_group(
        source.loads,
        ["load_kind"],
        [F.desc("_loaded_at"), F.col("_source_checksum")],
        1,
        "age",
    )
    warehouse.commit(latest_loads.filter(F.col("load_kind") == CATALOG_LOAD))


def ingest_workbook(
    warehouse: Warehouse, path: str, allow_revert: bool = False
) -> DataFrame:
    """Load the workbook at ``path`` unless already loaded. Raise ``SourceError`` if it is missing or invalid."""
    files = read_files(warehouse.spark, path)
    outcomes = ingest_workbooks(warehouse, files, allow_revert)
    if not outcomes.filter(F.col("outcome") == "rejected").isEmpty():
        failed_check = (
            workbooks.check_sheets(workbooks.decode(files))
            .filter(F.col("status") != "ok")
            .first()
        )
        raise SourceError(
            f"{failed_check.file_path}, sheet {failed_check.sheet_name}: {failed_check.status}"
        )
    return outcomes


def _arrival_order() -> list[Column]:
    return [F.col("received_at"), F.col("file_path")]


def _filter_unprocessed_files(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Keep files past the high-water mark, which is the latest ``arrival`` in the commit records."""
    last_arrival = warehouse.loads.read().agg(F.max("arrival")).scalar()
    return files.filter(
        F.coalesce(F.struct(*_arrival_order()) > last_arrival, F.lit(True))
    )


def _filter_changed_files(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Keep files whose checksum differs from the previous file's. The first is compared with the current catalog."""
    with_previous = add_preceding_aggregates(
        files,
        [],
        _arrival_order(),
        {},
        {"previous": F.struct(*_arrival_order(), "checksum")},
    )
    current_checksum = commits.agg(F.max_by("_source_checksum", "_loaded_at")).scalar()
    return with_previous.filter(
        ~F.col("checksum").eqNullSafe(F.coalesce("previous.checksum", current_checksum))
    ).drop("previous")


def _with_load_times(files: DataFrame, commits: DataFrame) -> DataFrame:
    """Assign ``_loaded_at`` timestamps one microsecond apart, in arrival order."""
    ranked_files = add_preceding_aggregates(
        files, [], _arrival_order(), sums={"place": F.lit(1)}
    )
    loaded_at = F.timestamp_micros(F.col("place") + next_load_time(commits))
    return checkpoint(
        ranked_files.select(
            "file_path", "received_at", "checksum", loaded_at.alias("_loaded_at")
        )
    )


def _build_commit_records(loads_with_counts: DataFrame) -> DataFrame:
    return loads_with_counts.select(
        F.lit(CATALOG_LOAD).alias("load_kind"),
        F.col("checksum").alias("_source_checksum"),
        "_loaded_at",
        F.map_from_arrays(F.lit(list(SHEET_HEADERS)), F.array(*SHEET_HEADERS)).alias(
            "row_counts"
        ),
        F.struct(*_arrival_order()).alias("arrival"),
    )


def _build_file_outcomes(
    files: DataFrame, valid_files: DataFrame, loads_with_counts: DataFrame
) -> DataFrame:
    files_with_validity = files.join(
        valid_files.select("checksum", F.lit(True).alias("is_sound")),
        "checksum",
        "left",
    )
    is_loaded = F.col("_loaded_at").isNotNull()
    latest_load_time = loads_with_counts.agg(F.max("_loaded_at")).scalar()
    return files_with_validity.join(
        loads_with_counts.drop("checksum"), "file_path", "left"
    ).select(
        "file_path",
        "checksum",
        F.when(is_loaded, "loaded")
        .when(F.col("is_sound"), "skipped")
        .otherwise("rejected")
        .alias("outcome"),
        F.col(PRODUCTS_SHEET).alias("product_rows"),
        F.col(TRANSLATION_SHEET).alias("translation_rows"),
        (is_loaded & (F.col("_loaded_at") == latest_load_time)).alias("is_current"),
    )

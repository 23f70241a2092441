"""Read a full CSV export of the shop directly from storage, using the same strict grammar as deliveries.

Files of any size are split across tasks at line boundaries. A newline inside quotes does not end a record, and the
number of preceding quotes determines whether a line starts inside a quoted field. A first pass counts lines with
unbalanced quotes per input split, so that only splits with multiline records need to be sorted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ordermill.errors import SourceError
from ordermill.operators.combine import stack
from ordermill.schemas import SHOP_TABLES, SourceTable
from ordermill.session import checkpoint, run_concurrently, get_shared_dir
from ordermill.sources import deliveries
from ordermill.sources.shop import Shop
from ordermill.storage import files

_FILE = ["file"]
_SPLIT = [*_FILE, "split"]


@dataclass(frozen=True)
class Export:
    """An export's ``records``, with record and ``deliveries.VIOLATIONS`` counts for each non-empty dataset."""

    folder: str
    records: DataFrame
    counts: Sequence[Row]

    @classmethod
    def scan(cls, spark: SparkSession, folder: str) -> "Export":
        """Read ``TABLE.csv`` (a file or directory) for all six tables. Raise ``SourceError`` on a header mismatch."""
        read_actions = []
        for table in SHOP_TABLES:
            path = f"{folder}/{table.name}.csv"
            if not files.exists(spark, path):
                raise SourceError(f"{path}: missing file")
            read_actions.append(partial(_read_records, spark, table, path))
        # Initialize the shared directory up front, or each concurrent read could create its own.
        get_shared_dir(spark)
        records = stack(run_concurrently(spark, read_actions))
        return cls(folder, records, deliveries.count_violations(records).collect())

    def shop(self) -> Shop:
        """Return the six typed tables, or raise ``SourceError`` listing every dataset with violations."""
        errors = [
            f"{row.dataset}.csv: {violation} ({row[violation]})"
            for row in sorted(self.counts)
            for violation in deliveries.VIOLATIONS
            if row[violation]
        ]
        if errors:
            raise SourceError(f"{self.folder} is refused: {'; '.join(errors)}")
        return Shop(*map(self._typed, SHOP_TABLES))

    def _typed(self, table: SourceTable) -> DataFrame:
        return deliveries.parse_typed_rows(self.records, table).drop("delivery")


def read_export(spark: SparkSession, folder: str) -> Shop:
    """Validate an export and return its shop tables. Any violation rejects the entire export."""
    return Export.scan(spark, folder).shop()


def _read_records(spark: SparkSession, table: SourceTable, path: str) -> DataFrame:
    """Read one dataset's data records. Datasets are checkpointed separately so each table scans only its own data."""
    raw_lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    file_key = {"delivery": F.lit(""), "dataset": F.lit(table.name)}
    lines = (
        _assemble_records(_add_line_metadata(table, raw_lines))
        .withColumn("line", deliveries.strip_carriage_return(F.col("line")))
        .withColumns(
            {
                **file_key,
                "valid_encoding": F.is_valid_utf8("line"),
                "line": F.make_valid_utf8("line"),
            }
        )
    )
    # Checkpoint so the data validated here is the data loaded later, even if the files change in between.
    records = checkpoint(deliveries.split_records(lines, "opens_file").drop(*file_key))

    header_matches = F.col("fields") == F.lit(list(table.columns))
    if dict(records.filter("opens_file").groupBy(header_matches).count().collect()) != {
        True: files.count_input_files(raw_lines)
    }:
        raise SourceError(f"{path}: wrong header; expected {', '.join(table.columns)}")
    return (
        records.filter(~F.col("opens_file"))
        .withColumns(file_key)
        .select(*file_key, "fields", "well_formed")
    )


def _add_line_metadata(table: SourceTable, raw_lines: DataFrame) -> DataFrame:
    split_offset = F.col("_metadata.file_block_start")
    return raw_lines.select(
        F.col("_metadata.file_path").alias("file"),
        split_offset.alias("split"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line"),
        deliveries.has_unbalanced_quotes(F.col("value")).cast("int").alias("toggles"),
        (
            (split_offset == 0) & F.col("value").contains(next(iter(table.columns)))
        ).alias("like_header"),
    )


def _assemble_records(lines: DataFrame) -> DataFrame:
    """Assemble one ``line`` per CSV record and flag each file's first record with ``opens_file``.

    A first line that does not resemble a header may be left unflagged.
    """
    file_window = Window.partitionBy(*_FILE).orderBy("split")
    # The header is identified by its content, unless a later line in the same split also resembles a header.
    ambiguous_header = F.max(F.when(F.col("like_header"), F.col("position"))) > F.min(
        "position"
    )
    split_stats = (
        lines.groupBy(*_SPLIT)
        .agg(F.sum("toggles").alias("own"), ambiguous_header.alias("ambiguous"))
        .withColumn("carried", F.sum("own").over(file_window) - F.col("own"))
    )
    needs_sort = F.col("ambiguous") | (F.col("own") > 0) | (F.col("carried") % 2 == 1)
    splits_to_sort = checkpoint(
        split_stats.filter(needs_sort).select(*_SPLIT, "carried")
    )
    single_line_columns = ["line", F.col("like_header").alias("opens_file")]
    if splits_to_sort.isEmpty():
        return lines.select(single_line_columns)
    # There is one row per split, so the broadcast size is bounded by the number of scan tasks.
    splits_to_sort = F.broadcast(splits_to_sort)

    split_window = Window.partitionBy(*_SPLIT).orderBy("position")
    prior_toggles = (
        F.col("carried") + F.sum("toggles").over(split_window) - F.col("toggles")
    )
    ordered_lines = lines.join(splits_to_sort, _SPLIT).withColumns(
        {
            "opens_file": (F.col("split") == 0)
            & (F.row_number().over(split_window) == 1),
            "record": F.when(
                (F.col("toggles") == 1) | (prior_toggles % 2 == 1),
                F.floor(prior_toggles / 2),
            ),
        }
    )
    records = stack(
        [
            lines.join(splits_to_sort, _SPLIT, "left_anti").select(single_line_columns),
            ordered_lines.filter(F.col("record").isNull()),
            _concat_record_parts(
                _concat_record_parts(
                    ordered_lines.filter(F.col("record").isNotNull()),
                    _SPLIT,
                    "position",
                ),
                _FILE,
                "split",
            ),
        ]
    )
    return records.select(F.coalesce("line", F.lit('"')).alias("line"), "opens_file")


def _concat_record_parts(
    parts: DataFrame, group_keys: Sequence[str], order_by: str
) -> DataFrame:
    """Concatenate each record's parts in order. ``line`` is null if it is too long, e.g. after an unclosed quote."""
    sorted_parts = F.sort_array(F.collect_list(F.struct(order_by, "line")))["line"]
    within_limit = (F.count("line") == F.count("*")) & (
        F.sum(F.octet_length("line")) <= deliveries.MAX_RECORD_BYTES
    )
    return parts.groupBy(*group_keys, "record").agg(
        F.when(within_limit, F.array_join(sorted_parts, "\n")).alias("line"),
        F.max("opens_file").alias("opens_file"),
    )

"""Convert legacy ARC archives to deduplicated WARC files, and read WARC files as a DataFrame.

Tasks stream one file at a time, record by record, from any filesystem that both Spark and Arrow support. Only paths
and record headers are shuffled, never payloads.
"""

import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordermill.errors import SourceError
from ordermill.llm.archive_formats import (
    ArchiveError,
    WarcRecord,
    created,
    digest,
    read_arc,
    read_warc_file,
)
from ordermill.operators.combine import join_lookup
from ordermill.session import apply_defaults, checkpoint
from ordermill.storage import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BATCH_BYTES = 4 << 20
# Maps each output column to its WARC header.
_HEADER_COLUMNS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "url": "WARC-Target-URI",
    "captured_at": "WARC-Date",
    "ip_address": "WARC-IP-Address",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
}
_SUMMARY_SCHEMA = (
    "path string, position long, http_head string, payload_bytes long, "
    + ", ".join(f"{column} string" for column in _HEADER_COLUMNS)
)


def convert_arc(
    spark: SparkSession,
    arc_path: str,
    warc_dir: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write one WARC file per ARC file to an empty directory, and return a summary row for each ARC file.

    The output columns are ``path``, ``warc_name``, ``n_records``, ``n_revisits`` and ``error``. A corrupt file is
    neither converted nor referenced by revisit records; its row contains the error. Empty input directories and
    files produce no rows.

    HTTP responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated, including empty
    payloads and repeated records. The first remains a response and the rest become revisit records that refer to
    it. Records are ordered by ascending ``precedence``, an expression over the header columns of ``read_warc`` that
    defaults to the capture time, with path and position as tiebreakers. A missing IP address is omitted, and a
    missing content type falls back to a generic one. There is no limit on record size.
    """
    apply_defaults(spark)
    output_dir = files.qualify_path(spark, warc_dir)
    if files.list_dir(spark, output_dir):
        raise SourceError(f"{warc_dir} is not empty")
    files.make_dir(spark, output_dir)

    index = checkpoint(
        _flat_map_files(
            _list_files(spark, arc_path),
            _index_arc_file,
            f"{_SUMMARY_SCHEMA}, error string",
        )
    )
    sources = checkpoint(index.groupBy("path").agg(F.max("error").alias("error")))
    valid_files = sources.where(F.col("error").isNull()).select("path")
    responses = index.where(
        (F.col("http_head") != "") & (F.col("payload_bytes") >= min_revisit_bytes)
    )
    revisits = _find_revisits(
        responses.join(valid_files, "path"),
        F.col("captured_at") if precedence is None else precedence,
    )

    # Each row is tiny but represents a whole file to convert, so partitions must not be coalesced by size.
    pending_files = valid_files.join(revisits, "path", "left").repartition(
        max(valid_files.count(), 1)
    )
    schema = "path string, warc_name string, n_records long, n_revisits long"
    converted_files = checkpoint(
        _flat_map_files(
            pending_files,
            lambda source: [_convert_arc_file(source, output_dir)],
            schema,
        )
    )
    return sources.join(converted_files, "path", "left").select(
        *converted_files.columns, "error"
    )


def read_warc(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """Read the plain or gzipped WARC files at ``path`` into one row per record. A corrupt file fails the job.

    The output columns are ``path``, ``position``, ``http_head``, ``payload_bytes``, the main WARC headers,
    ``intact`` (whether the block matches its declared SHA-1, or null if none is declared) and ``payload``, which
    is null unless ``with_payload`` is set.
    """

    def read_records(source: dict) -> Iterator[dict]:
        for position, record in enumerate(read_warc_file(source["path"])):
            expected_digest = record.headers.get("WARC-Block-Digest", "")
            yield _summarize_record(source["path"], position, record) | {
                "intact": (
                    expected_digest == digest(record.block)
                    if expected_digest.startswith("sha1:")
                    else None
                ),
                "payload": record.payload if with_payload else None,
            }

    return _flat_map_files(
        _list_files(spark, path),
        read_records,
        f"{_SUMMARY_SCHEMA}, intact boolean, payload binary",
    )


def _list_files(spark: SparkSession, path: str) -> DataFrame:
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(path)
        .select("path")
    )


def _flat_map_files(
    sources: DataFrame, process_file: Callable[[dict], Iterator[dict]], ddl: str
) -> DataFrame:
    """Apply ``process_file`` to each file and emit the resulting rows in Arrow batches of bounded size."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for source in batch.to_pylist()
            for row in process_file(source)
        ):
            rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row.values() if isinstance(value, (str, bytes))
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return sources.mapInArrow(process_partition, ddl)


def _summarize_record(path: str, position: int, record: WarcRecord) -> dict:
    http_head = record.http_head
    return {
        "path": path,
        "position": position,
        "http_head": http_head.decode("latin-1"),
        "payload_bytes": len(record.block) - len(http_head),
        **{
            column: record.headers.get(header)
            for column, header in _HEADER_COLUMNS.items()
        },
    }


def _index_arc_file(source: dict) -> Iterator[dict]:
    try:
        for position, record in enumerate(read_arc(source["path"])):
            yield _summarize_record(source["path"], position, record)
    except (ArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        yield {"path": source["path"], "error": str(error)}


def _find_revisits(responses: DataFrame, precedence: Column) -> DataFrame:
    """Collect each file's records with duplicate payloads, along with references to the original responses."""
    record = F.struct(
        precedence.alias("precedence"),
        "path",
        "position",
        "record_id",
        "url",
        "captured_at",
    )
    originals = (
        responses.groupBy("payload_digest")
        .agg(F.min(record).alias("original"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    reference = F.struct(
        "position", "original.record_id", "original.url", "original.captured_at"
    )
    return (
        join_lookup(responses, originals, ["payload_digest"], "inner")
        .where(F.col("record_id") != F.col("original.record_id"))
        .groupBy("path")
        .agg(F.collect_list(reference).alias("revisits"))
    )


def _convert_arc_file(source: dict, output_dir: str) -> dict:
    path = source["path"]
    originals = {revisit["position"]: revisit for revisit in source["revisits"] or []}
    stem = re.sub(r"(\.arc)?(\.gz)?$", "", path.rpartition("/")[2])
    warc_name = f"{stem}-{hashlib.sha1(path.encode()).hexdigest()[:16]}.warc.gz"
    n_records = 0
    with created(output_dir, warc_name) as output:
        for position, record in enumerate(read_arc(path)):
            output.write(
                (
                    _to_revisit_record(record, originals[position])
                    if position in originals
                    else record
                ).compressed()
            )
            n_records += 1
    return {
        "path": path,
        "warc_name": warc_name,
        "n_records": n_records,
        "n_revisits": len(originals),
    }


def _to_revisit_record(record: WarcRecord, original: dict) -> WarcRecord:
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["url"],
        "WARC-Refers-To-Date": original["captured_at"],
        "WARC-Truncated": "length",
    }
    return WarcRecord({**record.headers, **revisit_headers}, record.http_head)

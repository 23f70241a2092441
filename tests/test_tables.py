from dataclasses import replace
from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest

from ordermill.dates import Dates
from ordermill.errors import JobError
from ordermill.session import run_concurrently
from ordermill.storage import logs
from ordermill.storage.key_index import KeyIndex
from ordermill.storage.logs import BatchTable, LogTable, keep_latest_batch_per
from ordermill.storage.tables import DatePartitionedTable, UnpartitionedTable
from ordermill.storage.versions import BlueGreenTable
from tests.builders import FRIDAY, EMPTY_DAY, SATURDAY, make_df
from tests.compare import rows, settings

COLUMNS = {"business_date": "date", "name": "string"}


def make_table_df(spark, *records):
    return make_df(spark, COLUMNS, [dict(zip(COLUMNS, record)) for record in records])


@pytest.fixture
def table(spark, tmp_path):
    return DatePartitionedTable(spark, str(tmp_path / "table"), COLUMNS, ("name",))


@pytest.mark.parametrize(
    "kind",
    [UnpartitionedTable, DatePartitionedTable, BatchTable, LogTable, BlueGreenTable],
)
def test_unwritten_table_reads_as_empty(spark, tmp_path, kind):
    empty_table = kind(spark, str(tmp_path / "table"), COLUMNS, ("name",))
    for _ in range(2):
        assert empty_table.read().dtypes == list(COLUMNS.items())
        assert empty_table.read().isEmpty()
        empty_table.create()


def test_replace_clears_dates_without_rows_and_preserves_other_partitions(
    spark, table, tmp_path
):
    initial_df = make_table_df(
        spark, (FRIDAY, "old"), (SATURDAY, "old"), (EMPTY_DAY, "kept")
    )
    table.replace(initial_df, Dates.between(FRIDAY, EMPTY_DAY))
    untouched_files = sorted(
        (tmp_path / "table" / f"business_date={EMPTY_DAY}").iterdir()
    )

    table.replace(make_table_df(spark, (FRIDAY, "new")), [FRIDAY, SATURDAY])
    assert rows(table.read()) == [(FRIDAY, "new"), (EMPTY_DAY, "kept")]
    table.replace(table.empty(), [FRIDAY])
    assert rows(spark.read.parquet(table.path), *COLUMNS) == [(EMPTY_DAY, "kept")]
    assert all(path.exists() for path in untouched_files)


def test_replace_rejects_rows_outside_target_dates(spark, table):
    table.replace(make_table_df(spark, (SATURDAY, "kept")), [SATURDAY])
    with pytest.raises(Exception, match="not being replaced"):
        table.replace(
            make_table_df(spark, (FRIDAY, "new"), (SATURDAY, "stray")), [FRIDAY]
        )
    assert rows(table.read()) == [(SATURDAY, "kept")]


def test_read_by_date_prunes_partitions(spark, tmp_path):
    monthly_table = DatePartitionedTable(
        spark, str(tmp_path / "table"), COLUMNS, ("name",), monthly=True
    )
    monthly_table.append(
        make_table_df(spark, (FRIDAY, "a"), (SATURDAY, "b"), (date(2018, 4, 1), "c"))
    )
    friday_df = monthly_table.read(Dates([FRIDAY]))
    assert rows(friday_df) == [(FRIDAY, "a")]
    assert {path.split("/")[-3] for path in friday_df.inputFiles()} == {
        "business_month=2018-03-01"
    }


def test_skewed_partition_is_split_into_multiple_sorted_files(spark, table, tmp_path):
    ids_df = spark.range(40_000, numPartitions=8)
    skewed_df = ids_df.selectExpr(
        f"DATE '{FRIDAY}' AS business_date", "md5(string(id)) AS name"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}):
        table.replace(skewed_df, [FRIDAY])
    names_per_file = [
        pq.ParquetFile(path).read()["name"].to_pylist()
        for path in tmp_path.glob("table/*/*.parquet")
    ]
    assert len(names_per_file) > 3
    assert sum(map(len, names_per_file)) == 40_000
    assert all(names == sorted(names) for names in names_per_file)


def test_appended_files_are_sorted_by_date_and_key(spark, tmp_path):
    monthly_table = DatePartitionedTable(
        spark, str(tmp_path), COLUMNS, ("name",), monthly=True
    )
    monthly_table.append(
        make_table_df(spark, (SATURDAY, "a"), (FRIDAY, "c"), (FRIDAY, "b"))
    )
    (path,) = tmp_path.rglob("*.parquet")
    assert pq.ParquetFile(path).read()["name"].to_pylist() == ["b", "c", "a"]


def test_write_batch_is_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path / "table"), COLUMNS, ("name",))
    batch_table.write_batch(make_table_df(spark, (FRIDAY, "z"), (SATURDAY, "only")), 9)
    for _ in range(2):
        batch_table.write_batch(make_table_df(spark, (FRIDAY, "a")), 10)
    assert batch_table.read().count() == 3
    latest_batch_table = replace(
        batch_table, condense=keep_latest_batch_per("business_date")
    )
    assert rows(latest_batch_table.read()) == [(FRIDAY, "a"), (SATURDAY, "only")]
    with pytest.raises(JobError, match="already past"):
        batch_table.write_batch(batch_table.empty(), 9)


def test_read_uses_compacted_batches_instead_of_originals(spark, tmp_path):
    batch_table = BatchTable(
        spark,
        str(tmp_path),
        COLUMNS,
        ("name",),
        keep_latest_batch_per("business_date"),
        merge_every=2,
    )
    for batch_id in range(7):
        batch_table.write_batch(
            make_table_df(spark, (FRIDAY if batch_id else SATURDAY, str(batch_id))),
            batch_id,
        )
    assert rows(batch_table.read()) == [(FRIDAY, "6"), (SATURDAY, "0")]
    assert len(batch_table.read().inputFiles()) == 3


def test_log_compaction_reduces_file_count_without_losing_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "APPENDS_PER_FOLDER", 2)
    log = LogTable(spark, str(tmp_path), COLUMNS, ("name",))
    entries = [(FRIDAY, f"{n:02}") for n in range(19)]
    for entry in entries[:11]:
        log.append_at_once(make_table_df(spark, entry))
    assert rows(log.read()) == entries[:11] and len(log.read().inputFiles()) == 4
    run_concurrently(
        spark,
        [
            partial(log.append_at_once, make_table_df(spark, entry))
            for entry in entries[11:]
        ],
    )
    assert rows(log.read().distinct()) == entries


def test_key_index_prunes_partitions_that_cannot_match(spark, table, tmp_path):
    index = KeyIndex(table, "name", str(tmp_path / "index"))
    run_date = date(2018, 4, 1)
    indexed_df = make_table_df(spark, (FRIDAY, "a"), (FRIDAY, "z"), (SATURDAY, "m"))
    index.add(indexed_df)
    table.replace(
        indexed_df.union(make_table_df(spark, (EMPTY_DAY, "n"))),
        Dates.between(FRIDAY, EMPTY_DAY),
    )
    matched_df = index.namesakes(
        make_table_df(spark, (run_date, "m"), (run_date, "n"), (run_date, "o")),
        Dates([run_date]),
    )
    assert rows(matched_df, *COLUMNS) == [(SATURDAY, "m"), (EMPTY_DAY, "n")]
    assert not any(str(FRIDAY) in path for path in matched_df.inputFiles())

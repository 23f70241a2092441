"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def query_arrow_table(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return pa.table(connection.sql(sql))


def query_rows(data_dir, sql):
    return list(
        zip(
            *[column.to_pylist() for column in query_arrow_table(data_dir, sql).columns]
        )
    )


def assert_matches_sql(df, data_dir, sql):
    """Assert that the schema and rows match the DuckDB result, ignoring row order and comparing floats approximately."""
    actual = _normalize_types(df.toArrow())
    expected = _normalize_types(query_arrow_table(data_dir, sql))
    assert list(actual.schema) == list(expected.schema)
    assert actual.num_rows == expected.num_rows
    fields_floats_last = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in fields_floats_last]
    actual = actual.sort_by(sort_keys)
    expected = expected.sort_by(sort_keys)
    for field in fields_floats_last:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(
                expected_col
            ), f"{field.name}: {_describe_first_mismatch(actual_col, expected_col)}"


def rows(df, *columns):
    """Collect a small DataFrame as a sorted list of tuples."""
    return to_sorted_tuples((df.select(*columns) if columns else df).collect())


def to_sorted_tuples(records):
    """Convert records to a sorted list of tuples, with nulls first."""
    return sorted(
        map(tuple, records),
        key=lambda record: [(value is not None, value) for value in record],
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan as text, raising the truncation limit to show long filters and paths."""
    buffer = StringIO()
    with settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ), redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()


def _describe_first_mismatch(actual, expected):
    return next(
        f"{a!r} is not {b!r}"
        for a, b in zip(actual.to_pylist(), expected.to_pylist())
        if a != b
    )


def _normalize_types(table):
    def normalize_type(data_type):
        return (
            pa.timestamp("us", "UTC")
            if pa.types.is_timestamp(data_type) and data_type.tz
            else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )

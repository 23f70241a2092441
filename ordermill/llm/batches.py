"""Run vectorized kernels over text columns in chunks of bounded size, without a shuffle."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ordermill.session import set_missing_configs

Kernel = Callable[..., Mapping[str, Sequence]]

CHUNK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64
# Several copies of each batch are held off-heap, in the JVM and in Python. Spark's default limit is 64 MB.
_ARROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


def with_kernel_columns(
    df: DataFrame,
    text_columns: Sequence[str],
    kernel_factory: Callable[[], Kernel],
    output_fields: Mapping[str, pa.DataType],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the ``output_fields`` that a kernel computes from ``text_columns``, replacing columns of the same name.

    Each task creates one kernel and calls it with one Arrow array per text column, about ``chunk_bytes``
    at a time. Nulls become empty strings and invalid UTF-8 bytes become U+FFFD. A value is never split
    across chunks. Other columns stay in the JVM.
    """
    limit_arrow_batch_size(df.sparkSession)
    result_type = pa.struct(output_fields.items())

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in batches:
            for texts in _iter_chunks(batch.flatten(), chunk_bytes):
                result = kernel(*texts)
                arrays = [
                    pa.array(result[field.name], field.type) for field in result_type
                ]
                yield pa.StructArray.from_arrays(arrays, fields=list(result_type))

    # Marked nondeterministic only to stop the optimizer from inlining the UDF into a later filter and running it twice.
    kernel_udf = F.arrow_udf(compute, from_arrow_type(result_type)).asNondeterministic()
    texts = F.struct(
        *[
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in text_columns
        ]
    )
    result_column = unique_column_name(df, "result")
    result_df = df.withColumn(result_column, kernel_udf(texts))
    return result_df.withColumns(
        {name: F.col(result_column)[name] for name in output_fields}
    ).drop(result_column)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already configures a limit."""
    set_missing_configs(spark, _ARROW_SETTINGS)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def to_python_list(texts: pa.Array) -> list:
    """Convert a string or binary array to a list. Equivalent to ``to_pylist``, but several times faster."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), values
    )


def _iter_chunks(columns: list[pa.Array], chunk_bytes: int) -> Iterator[list[pa.Array]]:
    row_sizes = (
        sum(pc.binary_length(texts).to_numpy().astype(np.int64) for texts in columns)
        + _ROW_OVERHEAD_BYTES
    )
    chunk_starts = np.flatnonzero(
        np.diff(np.cumsum(row_sizes) // chunk_bytes, prepend=-1)
    )
    for start, stop in pairwise([*chunk_starts, len(row_sizes)]):
        yield [texts[start:stop] for texts in columns]

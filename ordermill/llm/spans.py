"""Text span utilities. Offsets are zero-based code point positions, and end offsets are exclusive."""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("base", pa.bool_()),
]


def prefilter_texts(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield the index and value of each text that matches ``pattern``. Only these are converted to Python strings."""
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, pattern)
    ).to_pylist():
        yield index, texts[index].as_py()


def replace_ranges(text: str, ranges: Iterable[tuple[int, int, str]]) -> str:
    """Replace each range with its placeholder. Overlapping ranges are merged and use the first placeholder."""
    parts, cursor = [], 0
    for start, end, placeholder in sorted(ranges):
        if start >= cursor:
            parts += [text[cursor:start], placeholder]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def span_report_columns(spans_col: str, kinds: Sequence[str]) -> list[Column]:
    """Build flat audit columns: ``n_KIND`` and ``base_sha256`` for the base spans, and all ``spans`` as a string."""
    base_spans = F.filter(spans_col, lambda span: span["base"])
    counts = [_count_of_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds]
    return [
        *counts,
        F.sha2(_format_spans(base_spans), 256).alias("base_sha256"),
        _format_spans(F.col(spans_col)).alias("spans"),
    ]


def _count_of_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("long")


def _format_spans(spans: Column) -> Column:
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")

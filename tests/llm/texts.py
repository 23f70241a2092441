"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import pyarrow.parquet as pq

from tests.builders import make_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}


def documents(spark, *records):
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return make_df(
        spark,
        DOCUMENT_SCHEMA,
        [dict(zip(DOCUMENT_SCHEMA, record)) for record in records],
    )


def make_numbered_documents(spark, texts):
    return documents(spark, *enumerate(texts))


def words(count, seed=0):
    """Generate random words that are very unlikely to repeat within a call or across seeds."""
    rng = Random(seed)
    return ["".join(rng.choices("ghijklmnopqrstuvwxyz", k=7)) for _ in range(count)]


def generate_text(count, seed=0):
    return " ".join(words(count, seed))


def replace_words(original_words, positions, suffix="x"):
    """Join the words with spaces, appending ``suffix`` to those at ``positions``."""
    position_set = set(positions)
    return " ".join(
        f"{word}{suffix}" if position in position_set else word
        for position, word in enumerate(original_words)
    )


def read_parquet_records(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def index_by_id(df, key="doc_id"):
    records = df.toArrow().to_pylist()
    assert len({row[key] for row in records}) == len(records)
    return {row[key]: row for row in records}

"""Deterministic, size-bounded sampling for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import checkpoint


def sample_by_hash(df: DataFrame, key_cols: Sequence[str], size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest key hash, or all rows if there are fewer. Keys should be unique.

    A plain top-k would send ``size`` rows from every partition to one task. Hashes are uniformly distributed, so a
    hash threshold derived from the row count prefilters the input to about twice ``size`` rows before the sort.
    """
    df = checkpoint(df)
    key_hash = F.xxhash64(*key_cols)
    fraction = (2 * size + 100) / max(df.count(), 1)
    return checkpoint(
        df.filter(key_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(key_hash, *key_cols)
        .limit(size)
    )

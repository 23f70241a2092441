"""Semi and anti joins between a corpus and a key table, shuffling as little text as the table's size allows."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.batches import unique_column_name
from ordermill.session import checkpoint

MAX_BROADCAST_KEYS = 1_000_000
# Spark config key for raising the broadcast limit on clusters with spare memory.
BROADCAST_LIMIT_SETTING = "spark.ordermill.maxBroadcastKeys"
MAX_FILTER_BLOCKS = 1 << 21

_HASHES_PER_BLOCK = 4
# At this load the false positive rate exceeds 50%, so the filter is no longer worth its cost.
_SATURATED_HASHES_PER_BLOCK = 32
# The six hash bits starting at each of these offsets select one bit in the block.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter on 64-bit hashes, stored as a DataFrame of at most ``MAX_FILTER_BLOCKS`` integer pairs.

    That bound makes it safe to broadcast for any number of hashes. The false positive rate is about 0.5% with up
    to four hashes per block, and rises gradually beyond that.
    """

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, rows: DataFrame, key_hash: Column, count: int) -> "BloomFilter":
        """Build a filter on ``key_hash``, sized for about ``count`` values."""
        n_blocks = min(count // _HASHES_PER_BLOCK + 1, MAX_FILTER_BLOCKS)
        return cls(
            rows.groupBy(F.pmod(key_hash, F.lit(n_blocks))).agg(
                F.bit_or(_bloom_mask(key_hash))
            ),
            n_blocks,
        )

    def passed(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash is in the filter, plus any false positives, without a shuffle."""
        return self._probe(rows, key_hash, "left_semi")

    def ruled_out(self, rows: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose hash is definitely not in the filter: the complement of ``passed``."""
        return self._probe(rows, key_hash, "left_anti")

    def _probe(self, rows: DataFrame, key_hash: Column, how: str) -> DataFrame:
        block_column = unique_column_name(rows, "filter_block")
        bits_column = unique_column_name(rows, "filter_bits")
        missing_bits = _bloom_mask(key_hash).bitwiseAND(F.bitwise_not(bits_column))
        join_condition = (
            F.pmod(key_hash, F.lit(self.n_blocks)) == F.col(block_column)
        ) & (missing_bits == 0)
        return rows.join(
            F.broadcast(self.blocks.toDF(block_column, bits_column)),
            join_condition,
            how,
        )


def with_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is in the single-column DataFrame ``keys`` (left semi join)."""
    return _filter_by_keys(rows, key, keys, "left_semi")


def without_keys(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is null or not in the single-column DataFrame ``keys`` (left anti join)."""
    return _filter_by_keys(rows, key, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, key: Column, keys: DataFrame, how: str
) -> DataFrame:
    """Semi or anti join ``rows`` with ``keys``, choosing the join strategy by key count.

    Keys are IDs or digests, so their count bounds their size. Above the broadcast limit a sort-merge join is used,
    and only rows that pass a Bloom filter of the keys are shuffled, unless the filter would be saturated.
    """
    key_column = unique_column_name(rows, "listed_key")
    checkpointed_keys = checkpoint(keys.toDF(key_column))
    count = checkpointed_keys.count()
    join_condition = key == F.col(key_column)
    if count <= int(
        rows.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(MAX_BROADCAST_KEYS))
    ):
        return rows.join(F.broadcast(checkpointed_keys), join_condition, how)
    if count > MAX_FILTER_BLOCKS * _SATURATED_HASHES_PER_BLOCK:
        return rows.join(checkpointed_keys.hint("merge"), join_condition, how)

    # Cast the keys first, because equal values of different types can hash differently.
    key_type = rows.select(key).dtypes[0][1]
    bloom = BloomFilter.of(
        checkpointed_keys, F.xxhash64(F.col(key_column).try_cast(key_type)), count
    )
    joined = bloom.passed(rows, F.xxhash64(key)).join(
        checkpointed_keys.hint("merge"), join_condition, how
    )
    return (
        joined
        if how == "left_semi"
        else joined.union(bloom.ruled_out(rows, F.xxhash64(key)))
    )


def _bloom_mask(key_hash: Column) -> Column:
    bit_positions = (
        F.shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BLOOM_HASH_SHIFTS
    )
    return reduce(
        lambda mask, bit: mask.bitwiseOR(bit),
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )

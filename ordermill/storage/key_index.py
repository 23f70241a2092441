"""Data-skipping index for looking up keys in other date partitions without a full scan."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.dates import Dates
from ordermill.schemas import TEXT
from ordermill.storage.logs import LogTable
from ordermill.storage.tables import DatePartitionedTable

KEYS_PER_BLOCK = 8192
_BLOCKS_SCHEMA = {
    "business_date": "date",
    "first_key": TEXT,
    "last_key": TEXT,
    "hashes": "array<bigint>",
}


class KeyIndex:
    """Index on a date-partitioned table's string ``key``, with a key range and 8-byte key hashes per date and block.

    The index is append-only. Stale entries for an overwritten partition may cause an extra scan, never wrong results.
    """

    def __init__(self, table: DatePartitionedTable, key: str, path: str):
        self._table = table
        self._key = key
        self._blocks = LogTable(table.spark, path, _BLOCKS_SCHEMA, ("first_key",))

    def add(self, df: DataFrame) -> None:
        """Index rows that are being written to the table."""
        block_id = F.floor(F.monotonically_increasing_id() / KEYS_PER_BLOCK)
        aggregations = {
            "first_key": F.min,
            "last_key": F.max,
            "hashes": lambda key: F.collect_list(F.xxhash64(key)),
        }
        blocks = df.select("business_date", self._key, block_id.alias("block")).groupBy(
            "business_date", "block"
        )
        self._blocks.append(
            blocks.agg(
                *[
                    agg_fn(self._key).alias(name)
                    for name, agg_fn in aggregations.items()
                ]
            )
        )

    def namesakes(self, df: DataFrame, dates: Dates) -> DataFrame:
        """Return the stored rows outside ``dates`` whose key also appears in ``df``.

        Only partitions with a matching hash and unindexed partitions are scanned.
        """
        other_dates = self._table.stored_folders() - set(dates)
        if not other_dates:
            return self._table.empty()
        blocks_df = self._blocks.read()
        min_key, max_key = df.agg(F.min(self._key), F.max(self._key)).first()
        overlaps_range = (F.col("last_key") >= min_key) & (
            F.col("first_key") <= max_key
        )
        matches_df = (
            blocks_df.filter(overlaps_range & ~dates.include("business_date"))
            .select("business_date", F.explode("hashes").alias("hash"))
            .join(df.select(F.xxhash64(self._key).alias("hash")), "hash", "left_semi")
        )
        pruned_dates = set(Dates.found_in(blocks_df, "business_date")) - set(
            Dates.found_in(matches_df, "business_date")
        )
        return self._table.read(Dates(other_dates - pruned_dates)).join(
            df.select(self._key), self._key, "left_semi"
        )

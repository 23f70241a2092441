"""Ranks and running totals over groups that may be far too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.operators.combine import join_lookup
from ordermill.session import checkpoint, shuffle_partitions

# Groups below this size are not worth splitting, regardless of their share of the data.
MIN_HOT_GROUP_ROWS = 20_000
PROBE_BUCKETS = 1024


def get_top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit on the map side as well, so a hot group shuffles at most ``count`` rows
    per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    rank_col: str,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as ``rank_col``.

    A scan of only the key columns detects groups that are too large for one task. These are numbered across
    range partitions, and all others use a regular window. ``probe`` is an optional, cheaper DataFrame to scan
    for potentially hot keys.
    """
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("long")
    )
    hot_bucket_ids = hot_buckets(rows if probe is None else probe, keys)
    if not hot_bucket_ids:
        return rows.withColumn(rank_col, row_number)
    is_hot = _hash_bucket(keys).isin(hot_bucket_ids)
    hot_ranked_df = add_preceding_aggregates(
        rows.filter(is_hot), keys, order_by, sums={rank_col: F.lit(1)}
    ).withColumn(rank_col, F.col(rank_col) + 1)
    return (
        rows.filter(~is_hot).withColumn(rank_col, row_number).unionByName(hot_ranked_df)
    )


def hot_buckets(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hash buckets that may contain a group larger than the average shuffle partition.

    Small groups hash evenly across buckets, so a bucket's excess over the smallest bucket indicates a hot group.
    """
    bucket_counts = dict(rows.groupBy(_hash_bucket(keys)).count().collect())
    min_count = min(bucket_counts.get(bucket, 0) for bucket in range(PROBE_BUCKETS))
    avg_partition_rows = sum(bucket_counts.values()) / shuffle_partitions(
        rows.sparkSession
    )
    return [
        bucket
        for bucket, count in bucket_counts.items()
        if count - min_count > max(avg_partition_rows, MIN_HOT_GROUP_ROWS)
    ]


def add_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    sums: Mapping[str, Column],
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums and maxima within each group, excluding the current row.

    The first row of a group gets 0 for a sum and null for a maximum. If ``keys`` is empty, the whole
    input is one group. Rows are split into evenly sized range partitions. Each is aggregated locally and then
    combined with the group's offset from earlier partitions, so no task has to process a whole group.
    """
    maxima = maxima or {}
    agg_funcs = {**dict.fromkeys(sums, F.sum), **dict.fromkeys(maxima, F.max)}
    partitioned_df = _range_partition(
        rows.withColumns({**sums, **maxima}), keys, order_by
    )

    local_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_aggs_df = partitioned_df.withColumns(
        {
            name: agg_func(name).over(local_window)
            for name, agg_func in agg_funcs.items()
        }
    )
    offsets_df = _compute_partition_offsets(
        _get_boundary_groups(partitioned_df) if keys else partitioned_df, agg_funcs
    )
    joined_df = local_aggs_df.join(
        F.broadcast(offsets_df), ["_slice", "_group"], "left"
    )

    merged_cols = {
        name: F.coalesce(name, F.lit(0)) + F.coalesce(f"_carried.{name}", F.lit(0))
        for name in sums
    }
    merged_cols |= {name: F.greatest(name, f"_carried.{name}") for name in maxima}
    return joined_df.withColumns(merged_cols).drop("_slice", "_group", "_carried")


def compute_value_positions(
    rows: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Return one row per distinct ``value`` in each group, with its position in the group's sort order.

    Each value occupies ``value_count`` of the ``group_size`` positions, starting at the 0-based index
    ``smaller_count``. This is sufficient to compute exact quantiles.
    """
    histogram_df = checkpoint(
        rows.groupBy(*keys, value).agg(F.count("*").alias("value_count"))
    )
    positions_df = add_preceding_aggregates(
        histogram_df, keys, [F.col(value)], sums={"smaller_count": F.col("value_count")}
    )
    group_key = F.struct(*keys).alias("_group")
    group_sizes_df = (
        histogram_df.groupBy(*keys)
        .agg(F.sum("value_count").alias("group_size"))
        .select(group_key, "group_size")
    )
    return join_lookup(
        positions_df.select("*", group_key), group_sizes_df, ["_group"], "inner"
    ).drop("_group")


def _hash_bucket(keys: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PROBE_BUCKETS))


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    # Break ties by input partition ID so that even identical rows can spread over several partitions.
    # Range boundaries vary between evaluations, so checkpoint to keep them stable.
    partitioned_df = rows.withColumn(
        "_slice", F.spark_partition_id()
    ).repartitionByRange(*keys, *order_by, "_slice")
    return checkpoint(
        partitioned_df.withColumns(
            {"_slice": F.spark_partition_id(), "_group": F.struct(F.lit(0), *keys)}
        )
    )


def _get_boundary_groups(partitioned_df: DataFrame) -> DataFrame:
    """Return the rows of groups that may continue into a later partition: the last group of each partition."""
    last_groups_df = (
        partitioned_df.groupBy("_slice")
        .agg(F.max("_group").alias("_group"))
        .select("_group")
    )
    return partitioned_df.join(F.broadcast(last_groups_df), "_group", "left_semi")


def _compute_partition_offsets(
    partitioned_df: DataFrame, agg_funcs: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """Compute each group's aggregates over its preceding partitions. Returns at most two rows per partition."""
    partition_aggs_df = partitioned_df.groupBy("_group", "_slice").agg(
        *[agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    )
    preceding_window = (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        agg_func(name).over(preceding_window).alias(name)
        for name, agg_func in agg_funcs.items()
    ]
    return partition_aggs_df.select(
        "_group", "_slice", F.struct(*offset_cols).alias("_carried")
    )

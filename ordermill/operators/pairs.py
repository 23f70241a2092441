"""Exact co-occurrence counts for member pairs that share at least two groups, without enumerating all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.combine import join_lookup
from ordermill.session import checkpoint

MEMBERS_PER_BLOCK = 256


def find_frequent_pairs(
    memberships_df: DataFrame, block_members: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Find member pairs that co-occur in two or more groups, given distinct (``group``, ``member``) rows.

    Returns ``member_a`` < ``member_b``, their ``shared_groups`` count and each member's total group count
    (``groups_a`` and ``groups_b``).

    This is a set overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006). A member's prefix
    is all of its groups except the largest. Members that share two groups must have overlapping prefixes, so
    only the prefixes are joined, and one lookup per candidate pair checks the excluded group. The largest group
    overall is never expanded into pairs, and other groups are expanded only for members also in a larger group.
    """
    group_sizes_df = memberships_df.groupBy("group").agg(F.count("*").alias("size"))
    sized_memberships_df = checkpoint(
        join_lookup(memberships_df, group_sizes_df, ["group"], "inner")
    )
    member_stats_df = sized_memberships_df.groupBy("member").agg(
        F.count("*").alias("groups"), F.max(F.struct("size", "group")).alias("largest")
    )
    prefixes_df = join_lookup(
        sized_memberships_df, member_stats_df, ["member"], "inner"
    ).filter(F.col("group") != F.col("largest.group"))
    candidates_df = _count_cooccurrences(
        checkpoint(prefixes_df.select("group", "member", "groups", "largest")),
        block_members,
    )

    # Only the smaller of the two excluded groups can contain both members.
    lookup_key = F.when(
        F.col("largest_a") <= F.col("largest_b"),
        F.struct("largest_a.group", F.col("member_b").alias("member")),
    ).otherwise(F.struct("largest_b.group", F.col("member_a").alias("member")))
    membership_lookup_df = sized_memberships_df.select(
        "group", "member", F.lit(1).alias("present")
    )
    return (
        candidates_df.withColumns(
            {"group": lookup_key["group"], "member": lookup_key["member"]}
        )
        .join(membership_lookup_df, ["group", "member"], "left")
        .withColumn(
            "shared_groups", F.col("meetings") + F.coalesce("present", F.lit(0))
        )
        .filter(F.col("shared_groups") >= 2)
        .select("member_a", "member_b", "shared_groups", "groups_a", "groups_b")
    )


def _count_cooccurrences(prefixes_df: DataFrame, block_members: int) -> DataFrame:
    """Count co-occurrences per member pair. Large groups are split into blocks to spread the self-join across tasks."""
    block_counts_df = prefixes_df.groupBy("group").agg(
        F.ceil(F.count("*") / block_members).alias("blocks")
    )
    members_df = join_lookup(prefixes_df, block_counts_df, ["group"], "inner")
    member_cols = ["member", "groups", "largest"]
    replicated_df = members_df.select(
        "group",
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
        *[F.col(name).alias(f"{name}_a") for name in member_cols],
    )
    salted_df = members_df.select(
        "group",
        F.pmod(F.xxhash64("member"), "blocks").alias("block"),
        *[F.col(name).alias(f"{name}_b") for name in member_cols],
    )
    # Force a sort-merge join: a broadcast join would leave all of a group's blocks in the task that read it.
    pairs_df = replicated_df.join(salted_df.hint("merge"), ["group", "block"])
    return (
        pairs_df.filter(F.col("member_a") < F.col("member_b"))
        .groupBy(*[f"{name}_{side}" for name in member_cols for side in "ab"])
        .agg(F.count("*").alias("meetings"))
    )

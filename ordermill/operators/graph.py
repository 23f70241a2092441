"""Graph algorithms built on joins and aggregations. Each undirected edge is a row of ``node_a`` and ``node_b``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.operators.combine import join_lookup, sum_by_key
from ordermill.session import cached, checkpoint, shuffle_partitions

EDGES_PER_SHARD = 50_000
ITERATIONS_PER_CHECKPOINT = 5


def component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component. Roots have no row.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which collapse even
    a long chain in a logarithmic number of iterations.
    """
    normalized_df = edges_df.select(
        F.greatest("node_a", "node_b").alias("high"),
        F.least("node_a", "node_b").alias("low"),
    )
    current_edges_df = checkpoint(
        normalized_df.filter(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges_df):
        current_edges_df = checkpoint(_small_star(_large_star(current_edges_df)))
    return current_edges_df.select(
        F.col("high").alias("node"), F.col("low").alias("root")
    )


def page_rank(
    edges_df: DataFrame,
    iterations: int,
    damping: float = 0.85,
    shard_edges: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each ``node`` from edges with a ``weight`` column.

    The edges are partitioned once and cached, so each iteration shuffles only the scores. The edges of a
    high-degree node are split into shards, and its score is replicated to each shard.
    """
    directed_edges_df = checkpoint(
        edges_df.select(
            F.inline(
                F.array(
                    _directed_edge("node_a", "node_b"),
                    _directed_edge("node_b", "node_a"),
                )
            ),
            "weight",
        )
    )
    nodes_df = checkpoint(
        directed_edges_df.groupBy("node")
        .agg(F.count("*").alias("degree"), F.sum("weight").alias("total_weight"))
        .withColumn("shards", F.ceil(F.col("degree") / shard_edges))
    )
    node_count = max(nodes_df.count(), 1)
    targets_df = nodes_df.select(
        F.col("node").alias("target"), F.col("shards").alias("target_shards")
    )
    transitions_df = (
        join_lookup(
            join_lookup(directed_edges_df, nodes_df, ["node"], "inner"),
            targets_df,
            ["target"],
            "inner",
        )
        .select(
            "node",
            F.pmod(F.xxhash64("target"), "shards").alias("shard"),
            "target",
            "target_shards",
            (F.col("weight") / F.col("total_weight")).alias("share"),
        )
        .repartition(shuffle_partitions(edges_df.sparkSession), "node", "shard")
        .sortWithinPartitions("node", "shard")
    )

    scores_df = nodes_df.select("node", "shards", F.lit(1 / node_count).alias("score"))
    next_score = (1 - damping) / node_count + damping * F.sum(
        F.col("score") * F.col("share")
    )
    with cached(transitions_df):
        for iteration in range(1, iterations + 1):
            replicated_scores_df = scores_df.select(
                "node",
                F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
                "score",
            )
            scores_df = (
                transitions_df.join(
                    replicated_scores_df.hint("merge"), ["node", "shard"]
                )
                .groupBy(
                    F.col("target").alias("node"),
                    F.col("target_shards").alias("shards"),
                )
                .agg(next_score.alias("score"))
            )
            if iteration % ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores_df = checkpoint(scores_df)
    return nodes_df.join(scores_df, "node").select("node", "degree", "score")


def _directed_edge(source_col: str, target_col: str) -> Column:
    return F.struct(F.col(source_col).alias("node"), F.col(target_col).alias("target"))


def _find_min_neighbors(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = _find_min_neighbors(edges_df).withColumnRenamed("high", "low")
    return join_lookup(edges_df, min_neighbors_df, ["low"]).select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Keep each node's edge to its minimum neighbor and reconnect its other smaller neighbors to that minimum."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = join_lookup(edges_df, _find_min_neighbors(edges_df), ["high"], "inner")
    return joined_df.select(
        new_high.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    endpoint_counts_df = sum_by_key(
        ["node"],
        *[
            edges_df.select(F.col(endpoint).alias("node"), F.lit(1).alias(endpoint))
            for endpoint in ("high", "low")
        ],
    )
    return endpoint_counts_df.filter(
        (F.col("high") > 0) & (F.col("high") + F.col("low") > 1)
    ).isEmpty()

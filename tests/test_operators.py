"""Compare the generic operators with brute-force results on inputs with hot keys, ties and nulls."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from ordermill.definitions import get_sql_definition
from ordermill.operators import graph, ordered, pairs
from ordermill.operators.combine import sum_by_key
from ordermill.reports import queries as reports
from tests.builders import make_df
from tests.compare import rows, settings, query_rows


@pytest.fixture
def many_slices(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def make_edges_df(spark, edges):
    columns = {"node_a": "string", "node_b": "string", "weight": "bigint"}
    return make_df(spark, columns, [dict(zip(columns, edge)) for edge in edges])


def make_membership_df(spark, groups):
    members = [
        {"group": name, "member": member}
        for name, group in groups.items()
        for member in group
    ]
    return make_df(spark, {"group": "string", "member": "string"}, members)


def brute_force_rank(edges, iterations):
    weights = defaultdict(dict)
    for a, b, weight in edges:
        weights[a][b] = weights[b][a] = weight
    totals = {node: sum(neighbors.values()) for node, neighbors in weights.items()}
    scores = dict.fromkeys(weights, 1 / len(weights))
    for _ in range(iterations):
        scores = {
            node: 0.15 / len(weights)
            + 0.85 * sum(scores[src] * w / totals[src] for src, w in neighbors.items())
            for node, neighbors in weights.items()
        }
    return sorted(
        (node, len(weights[node]), pytest.approx(score))
        for node, score in scores.items()
    )


def test_sum_by_key_fills_missing_values_with_zero(spark):
    keys = spark.range(3).toDF("key")
    totals = sum_by_key(
        ["key"],
        keys,
        keys.filter("key > 0").withColumn("a", F.lit(2)),
        keys.selectExpr("2L key", "0.5 b"),
    )
    assert rows(totals) == [(0, 0, 0), (1, 2, 0), (2, 2, 1.5)]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_preceding_aggregates_match_sequential_computation(spark, many_slices, keys):
    rng = random.Random(1)
    records = []
    for index in range(600):
        key = rng.choice(["hot", "hot", None, f"k{rng.randrange(40)}"])
        records.append(
            {"key": key, "at": index, "value": rng.choice([None, -index, index])}
        )
    expected, values_by_key = [], defaultdict(list)
    for record in records:
        preceding = values_by_key[tuple(record[key] for key in keys)]
        expected.append((record["at"], sum(preceding), max(preceding, default=None)))
        preceding.extend([] if record["value"] is None else [record["value"]])

    shuffled_df = make_df(
        spark,
        {"key": "string", "at": "int", "value": "int"},
        rng.sample(records, len(records)),
    )
    result = ordered.add_preceding_aggregates(
        shuffled_df,
        keys,
        [F.col("at")],
        {"sum": F.col("value")},
        {"max": F.col("value")},
    )
    assert rows(result, "at", "sum", "max") == expected


def test_hot_key_duplicates_are_numbered_across_partitions(spark, many_slices):
    skewed_df = spark.range(90_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "'same' AS text"
    )
    assert len(ordered.hot_buckets(skewed_df, ["key"])) == 1
    assert not ordered.hot_buckets(skewed_df.filter("key > 0"), ["key"])

    ranked_df = ordered.add_row_numbers(
        skewed_df, ["key"], [F.col("text")], "rank"
    ).withColumn("task", F.spark_partition_id())
    grouped = ranked_df.groupBy(F.col("key") < 0)
    summary = grouped.agg(
        F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")
    )
    assert rows(summary) == [
        (False, 60_000, 1, 1, 1),
        (True, 30_000, 30_000, 1, 30_000),
    ]
    assert ranked_df.filter("key < 0").select("task").distinct().count() > 1


def test_value_positions_count_ties_and_keep_null_keys(spark, many_slices):
    values = [
        {"key": key, "value": value}
        for key, value in [("a", 5), ("a", 1), ("a", 5), ("a", 9), (None, 2)]
    ]
    positions = ordered.compute_value_positions(
        make_df(spark, {"key": "string", "value": "int"}, values), ["key"], "value"
    )
    assert rows(positions) == [
        (None, 2, 1, 0, 1),
        ("a", 1, 1, 0, 4),
        ("a", 5, 2, 1, 4),
        ("a", 9, 1, 3, 4),
    ]


@pytest.mark.parametrize("seed", range(3))
def test_frequent_pairs_match_brute_force(spark, seed):
    rng = random.Random(seed)
    names = ["", " m1", *(f"m{index}" for index in range(58))]
    groups = {
        f"g{index}": rng.sample(names, rng.choice([1, 2, 2, 3, 5, 30]))
        for index in range(40)
    }
    groups["copy"] = groups["g0"]
    totals = Counter(member for group in groups.values() for member in group)
    pair_counts = Counter(
        pair for group in groups.values() for pair in combinations(sorted(group), 2)
    )
    expected = sorted(
        (a, b, count, totals[a], totals[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    )
    assert (
        rows(
            pairs.find_frequent_pairs(
                make_membership_df(spark, groups), block_members=4
            )
        )
        == expected
    )


def test_frequent_pairs_avoid_pair_explosion_for_large_group(spark):
    # Enumerating all pairs in the large group would produce 20 billion rows.
    members = spark.range(200_000).selectExpr(
        "id AS member", "explode(array(-1, id DIV 2)) AS group"
    )
    assert rows(
        pairs.find_frequent_pairs(members).groupBy("shared_groups").count()
    ) == [(2, 100_000)]


def test_connected_components_handle_long_chains_hubs_and_cycles(spark):
    chain = random.Random(2).sample([f"c{index:03}" for index in range(300)], 300)
    cycle = [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x")]
    edges = [*pairwise(chain), *[("hub", f"b{index}") for index in range(9)], *cycle]
    roots = dict(
        rows(graph.component_roots(make_edges_df(spark, [*edges, ("alone", "alone")])))
    )
    assert Counter(roots.values()) == {"c000": 299, "b0": 9, "x": 2}


def test_page_rank_with_sharded_hub_matches_brute_force(spark):
    edges = [
        *[("hub", f"n{index}", index + 1) for index in range(12)],
        ("n0", "n1", 7),
        ("x", "y", 2),
    ]
    assert rows(
        graph.page_rank(make_edges_df(spark, edges), 7, shard_edges=5)
    ) == brute_force_rank(edges, 7)


def test_graph_operators_handle_empty_input(spark):
    assert graph.component_roots(make_edges_df(spark, [])).isEmpty()
    assert graph.page_rank(make_edges_df(spark, []), 2).isEmpty()


def test_copurchase_rank_matches_brute_force(spark, data_dir):
    edges = [
        pair[:3]
        for pair in query_rows(data_dir, get_sql_definition("products_bought_together"))
    ]
    assert rows(reports.copurchase_rank(spark, data_dir)) == brute_force_rank(edges, 20)

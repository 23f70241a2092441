"""Product recommendations based on MinHash clustering of customers with similar purchases (Das et al., 2007).

For each hash function, a customer is assigned to the group of their minimum-hash product, so the chance that
two customers collide approximates the Jaccard similarity of their purchases. Each purchase contributes to all
of the customer's groups. Cost and candidate counts therefore grow linearly, even if a customer bought everything.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.functions.calendar import day_of
from ordermill.operators.combine import join_lookup, stack
from ordermill.operators.ordered import add_row_numbers, get_top_n_per_group
from ordermill.session import checkpoint, shuffle_partitions
from ordermill.sources.shop import Shop

CUSTOMER_KEY = "customer_unique_id"
NUM_HASH_FUNCTIONS = 16
# Smoothing term added to a group's weight so that a single chance purchase does not score highly.
SHRINKAGE = 3
SCORE_DIGITS = 12
# Ranked lists are joined page by page. Hot pages are replicated to spread their requests across tasks.
PAGE_SIZE = 20
READERS_PER_REPLICA = 1_000
CANDIDATES_PER_TASK = 1_000_000

_PAGE_KEY = ["list", "page"]


def get_purchases_before(shop: Shop, cutoff: date) -> DataFrame:
    """Return the distinct products that each customer purchased before ``cutoff``."""
    prior_orders_df = shop.revenue_orders().filter(
        day_of("order_purchase_timestamp") < cutoff
    )
    orders_df = prior_orders_df.join(shop.customers, "customer_id")
    return (
        shop.order_items.join(orders_df, "order_id")
        .select(CUSTOMER_KEY, "product_id")
        .distinct()
    )


def assign_customer_groups(purchases_df: DataFrame) -> DataFrame:
    """Assign customers to MinHash groups keyed by an ``anchor`` product. ``owns`` is the customer's product count."""
    # Use the same hash functions for all customers so that those with the same minimum-hash product share a group.
    min_hash_products = [
        F.min_by("product_id", F.xxhash64(F.lit(seed), "product_id"))
        for seed in range(NUM_HASH_FUNCTIONS)
    ]
    signatures_df = purchases_df.groupBy(CUSTOMER_KEY).agg(
        F.count("*").alias("owns"), F.array(min_hash_products).alias("anchors")
    )
    return signatures_df.select(
        CUSTOMER_KEY, "owns", F.explode(F.array_distinct("anchors")).alias("anchor")
    )


def recommend(purchases_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products that each customer has not purchased.

    A product's score is its largest share in any of the customer's groups, plus its popularity. A customer
    with n products excludes at most n entries from any ranked list. Reading the lists of their groups (at most
    ``NUM_HASH_FUNCTIONS``) to depth n + ``count`` therefore gives the same result as scoring every product.
    """
    purchases_df = checkpoint(purchases_df)
    groups_df = checkpoint(assign_customer_groups(purchases_df))
    requests_df = build_list_requests(groups_df, count)
    # Spark would size partitions by the input requests, ignoring their fan-out into many more candidates.
    num_candidates = requests_df.agg(F.sum("depth")).first()[0] or 0
    num_partitions = max(
        shuffle_partitions(purchases_df.sparkSession),
        num_candidates // CANDIDATES_PER_TASK,
    )
    candidates_df = fetch_top_candidates(
        requests_df, _build_ranked_lists(purchases_df, groups_df), num_partitions
    )
    owned_df = purchases_df.select(
        CUSTOMER_KEY, "product_id", F.lit(True).alias("owned")
    )
    scored_df = (
        stack([candidates_df, owned_df])
        # A customer's lists are read by different tasks, so map-side aggregation would only waste memory.
        .repartition(num_partitions, CUSTOMER_KEY, "product_id")
        .groupBy(CUSTOMER_KEY, "product_id")
        .agg(F.max("score").alias("score"), F.max("owned").alias("owned"))
        .filter(F.col("owned").isNull())
    )
    return get_top_n_per_group(
        scored_df, [CUSTOMER_KEY], _ranking_order(), count, "list_rank"
    ).select(CUSTOMER_KEY, "list_rank", "product_id")


def build_list_requests(groups_df: DataFrame, count: int) -> DataFrame:
    """Build a request (``list`` and ``depth``) for each of a customer's group lists and for the popularity list."""
    depth = (F.col("owns") + count).alias("depth")
    popularity_requests_df = checkpoint(
        groups_df.select(CUSTOMER_KEY, depth).distinct()
    ).select("*", _list_key(None))
    return stack(
        [
            groups_df.select(CUSTOMER_KEY, depth, _list_key(F.col("anchor"))),
            popularity_requests_df,
        ]
    )


def fetch_top_candidates(
    requests_df: DataFrame, ranked_lists_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Fetch the top ``depth`` entries of each requested list, salting the join to spread hot lists evenly over partitions."""
    page_requests_df = requests_df.withColumn(
        "page", F.explode(F.sequence(F.lit(0), _page_index(F.col("depth"))))
    )
    replica_counts_df = page_requests_df.groupBy(*_PAGE_KEY).agg(
        F.ceil(F.count("*") / READERS_PER_REPLICA).alias("copies")
    )
    # Each partition fits only a few hot pages, so the partition count bounds the size of this broadcast.
    hot_pages_df = F.broadcast(
        checkpoint(replica_counts_df.filter(F.col("copies") > 1))
    )
    num_replicas = F.coalesce("copies", F.lit(1))

    salted_requests_df = page_requests_df.join(
        hot_pages_df, _PAGE_KEY, "left"
    ).withColumn("copy", F.pmod(F.xxhash64(CUSTOMER_KEY), num_replicas))
    replicated_pages_df = (
        ranked_lists_df.withColumn("page", _page_index(F.col("place")))
        .join(hot_pages_df, _PAGE_KEY, "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
    )
    return (
        salted_requests_df.repartition(num_partitions, *_PAGE_KEY, "copy")
        .join(replicated_pages_df, [*_PAGE_KEY, "copy"])
        .filter(F.col("place") <= F.col("depth"))
        .select(CUSTOMER_KEY, "product_id", "score")
    )


def _build_ranked_lists(purchases_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Rank each group's non-anchor products by score, and add a global list of all products by popularity."""
    total_purchases = purchases_df.agg(F.count("*")).scalar()
    popularity_df = (
        purchases_df.groupBy("product_id")
        .count()
        .select("product_id", (F.col("count") / total_purchases).alias("score"))
    )

    co_purchases_df = purchases_df.join(groups_df, CUSTOMER_KEY).filter(
        F.col("product_id") != F.col("anchor")
    )
    # Down-weight heavy buyers, whose purchases are weak evidence that any two products are related.
    pair_weights_df = checkpoint(
        co_purchases_df.groupBy("anchor", "product_id").agg(
            F.sum(1 / (F.col("owns") - 1)).alias("weight")
        )
    )
    group_weights_df = pair_weights_df.groupBy("anchor").agg(
        F.sum("weight").alias("group_weight")
    )
    share = F.col("weight") / (F.col("group_weight") + SHRINKAGE)
    # Round off floating-point differences due to summation order so that equal scores tie in every run.
    score = F.round(share + F.col("score"), SCORE_DIGITS).alias("score")
    group_products_df = join_lookup(
        join_lookup(pair_weights_df, group_weights_df, ["anchor"], "inner"),
        popularity_df,
        ["product_id"],
        "inner",
    )
    entry_dfs = [
        group_products_df.select("product_id", score, _list_key(F.col("anchor"))),
        popularity_df.select("*", _list_key(None)),
    ]
    return add_row_numbers(
        checkpoint(stack(entry_dfs)), ["list"], _ranking_order(), "place"
    )


def _list_key(anchor: Column | None) -> Column:
    """Build a list's join key: an array holding the group's anchor, or an empty array for the popularity list."""
    return (
        F.array().cast("array<string>") if anchor is None else F.array(anchor)
    ).alias("list")


def _page_index(place: Column) -> Column:
    return F.floor((place - 1) / PAGE_SIZE)


def _ranking_order() -> list[Column]:
    return [F.desc("score"), F.asc("product_id")]

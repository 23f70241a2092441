"""Market basket analysis: co-purchased product pairs, connected components and centrality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.operators.combine import join_lookup
from ordermill.operators.graph import component_roots, page_rank
from ordermill.operators.pairs import find_frequent_pairs
from ordermill.session import checkpoint
from ordermill.sources.shop import Shop

# A pair is a strong edge if at least 1 / LINK_RARITY of the more popular product's baskets contain both.
LINK_RARITY = 10
RANK_ITERATIONS = 20


def get_basket_products(shop: Shop) -> DataFrame:
    """Return the distinct products in each order that counts as revenue."""
    return checkpoint(shop.sold_items().select("order_id", "product_id").distinct())


def find_product_pairs(baskets: DataFrame) -> DataFrame:
    """Find product pairs in at least two baskets. ``lift`` is their observed frequency over that expected by chance."""
    pairs = find_frequent_pairs(
        baskets.select(
            F.col("order_id").alias("group"), F.col("product_id").alias("member")
        )
    )
    basket_count = baskets.agg(F.count_distinct("order_id").cast("double")).scalar()
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    ).withColumn(
        "lift",
        basket_count
        * F.col("pair_orders")
        / (F.col("orders_a").cast("double") * F.col("orders_b")),
    )


def find_product_families(baskets: DataFrame) -> DataFrame:
    """Assign products to connected components. Weak edges are dropped so a bestseller cannot merge them all."""
    is_strong_edge = F.col("pair_orders") * LINK_RARITY >= F.greatest(
        "orders_a", "orders_b"
    )
    roots = component_roots(
        _to_edges(find_product_pairs(baskets).filter(is_strong_edge))
    )
    family_sizes = roots.groupBy(F.col("root").alias("family_id")).agg(
        (F.count("*") + 1).alias("family_size")
    )
    members = (
        baskets.select("product_id")
        .distinct()
        .join(roots, F.col("product_id") == F.col("node"), "left")
        .select("product_id", F.coalesce("root", "product_id").alias("family_id"))
    )
    return (
        join_lookup(members, family_sizes, ["family_id"])
        .fillna({"family_size": 1})
        .select(*members.columns, "family_size")
    )


def compute_centrality(baskets: DataFrame) -> DataFrame:
    """Compute PageRank for each product in the co-purchase graph, with edges weighted by basket count."""
    return page_rank(_to_edges(find_product_pairs(baskets)), RANK_ITERATIONS).toDF(
        "product_id", "neighbor_count", "score"
    )


def _to_edges(pairs: DataFrame) -> DataFrame:
    return pairs.select("product_a", "product_b", "pair_orders").toDF(
        "node_a", "node_b", "weight"
    )

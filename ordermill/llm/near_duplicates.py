"""Near-duplicate document clustering with Order MinHash and banded alignment.

Two texts match when the edit similarity of their word shingle sequences (1 - edit distance / longer length)
is at least the threshold. A cluster is a connected component of the resulting match graph.

The algorithm avoids both all-pairs expansion of buckets and bucket size caps:

1. Deduplicate texts with identical words into a single node.
2. Align each member of a sketch bucket with the bucket's first member. This resolves nearly all buckets.
3. Buckets that still span multiple clusters may contain more matches, which an exact prefix filter finds: similar
   texts must share one of their rarest shingles, while texts that only share a passage do not. Align the texts in
   each prefix bucket with its most typical text (the pivot) first, then compare across the remaining clusters.
"""

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.batches import with_kernel_columns, to_list_array, unique_column_name
from ordermill.llm.components import find_component_roots
from ordermill.llm.joins import with_keys, without_keys
from ordermill.llm.order_minhash import Shingles, within_edit_distance
from ordermill.operators.combine import join_lookup
from ordermill.session import apply_defaults, checkpoint

BLOCK_TEXTS = 256
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash parameters. By default, two texts at the threshold share a bucket with ~99.9% probability."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_sketches: int = 20
    n_minima: int = 3

    @property
    def edit_share(self) -> float:
        return 1 - self.threshold + _ROUNDING_TOLERANCE


def cluster_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, ``class_id``, ``is_duplicate`` and ``n_rows``.

    ``class_id`` is the smallest document id in the cluster. Full texts are compared, ignoring case and whitespace.
    A text shorter than one shingle matches only its exact duplicates; null and empty texts are duplicates of each
    other. Rows with the same id count as one document of ``n_rows`` rows, which is assigned the smallest cluster id
    among its texts. Rows with a null id are dropped, other columns are ignored, and empty input gives empty output.
    """
    apply_defaults(docs.sparkSession)
    texts = docs.select(F.col(doc_id).alias("node"), F.col(text).alias("text")).filter(
        F.col("node").isNotNull()
    )
    fields = {"digest": pa.binary(), "keys": pa.list_(pa.int64())}
    sketched = with_kernel_columns(
        texts, ["text"], lambda: partial(_compute_sketches, method), fields
    )
    sketches = checkpoint(sketched.select(F.col("node").alias("document"), *fields))
    nodes = checkpoint(sketches.groupBy(*fields).agg(F.min("document").alias("node")))
    buckets = checkpoint(
        _deduplicate_buckets(
            nodes.select("node", F.explode("keys").alias("key"))
        ).distinct()
    )
    candidates = checkpoint(
        with_keys(texts, F.col("node"), buckets.select("node").distinct()).distinct()
    )

    clusters = _with_cluster(
        nodes.select("digest", "node"), _resolve_clusters(buckets, candidates, method)
    )
    return (
        sketches.join(clusters, "digest")
        .groupBy("document")
        .agg(F.min("class").alias("class_id"), F.count("*").alias("n_rows"))
        .select(
            F.col("document").alias(doc_id),
            "class_id",
            (F.col("class_id") != F.col("document")).alias("is_duplicate"),
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unchanged row for the smallest document id in each cluster, plus all rows with a null id."""
    clusters = cluster_near_duplicates(docs, method, doc_id, text)
    affected = checkpoint(
        clusters.filter(F.col("is_duplicate") | (F.col("n_rows") > 1))
    )
    unaffected = without_keys(docs, F.col(doc_id), affected.select(doc_id))
    repeated_ids = affected.filter(~F.col("is_duplicate")).select(doc_id)
    if repeated_ids.isEmpty():
        return unaffected
    row_col = unique_column_name(docs, "row")
    repeated_rows = with_keys(docs, F.col(doc_id), repeated_ids).select(
        doc_id, F.struct("*").alias(row_col)
    )
    deduplicated = repeated_rows.groupBy(doc_id).agg(
        F.min_by(row_col, F.to_json(row_col)).alias(row_col)
    )
    return unaffected.union(deduplicated.select(f"{row_col}.*"))


def _resolve_clusters(
    buckets: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Map each matched ``node`` to its component ``root``, so that similar members of a bucket share a root."""
    initial_pairs = buckets.select(
        F.col("list.first").alias("node_a"), F.col("node").alias("node_b")
    )
    roots = find_component_roots(_filter_similar_pairs(initial_pairs, texts, method))

    large_buckets = buckets.filter(F.col("list.size") > 2)
    texts = with_keys(
        texts,
        F.col("node"),
        _find_multi_cluster_buckets(large_buckets, roots, F.lit(0))
        .select("node")
        .distinct(),
    )
    members = prefix_buckets = checkpoint(_build_prefix_filter_buckets(texts, method))
    for generate_pairs in (_pair_with_pivot, _pair_across_clusters):
        members = checkpoint(
            _find_multi_cluster_buckets(
                members.select(prefix_buckets.columns), roots, F.col("typicality")
            )
        )
        if members.isEmpty():
            break
        edges = _filter_similar_pairs(generate_pairs(members), texts, method)
        if not edges.isEmpty():
            roots = find_component_roots(edges.union(roots))
    return roots


def _deduplicate_buckets(members: DataFrame) -> DataFrame:
    """Replace ``key`` with ``list``, a bucket id shared by keys with the same nodes. Drop singleton buckets."""
    aggregates = {
        "digest": F.bit_xor(F.xxhash64("node")),
        "first": F.min("node"),
        "size": F.count("*"),
    }
    buckets = members.groupBy("key").agg(
        F.struct([expr.alias(name) for name, expr in aggregates.items()]).alias("list")
    )
    return join_lookup(
        members, buckets.filter(F.col("list.size") > 1), ["key"], "inner"
    ).drop("key")


def _with_cluster(members: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        members.join(roots, "node", "left")
        .withColumn("class", F.coalesce("root", "node"))
        .drop("root")
    )


def _find_multi_cluster_buckets(
    buckets: DataFrame, roots: DataFrame, pivot_score: Column
) -> DataFrame:
    """Return the members of buckets that span more than one cluster.

    Adds ``class`` (the member's cluster), ``pivot`` (the bucket member with the highest ``pivot_score``) and
    ``outside`` (whether the member is in a different cluster from the pivot).
    """
    members = _with_cluster(buckets, roots)
    summary = members.groupBy("list").agg(
        F.max(F.struct(pivot_score, "node", "class")).alias("pivot"),
        (F.min("class") < F.max("class")).alias("mixed"),
    )
    multi_cluster_members = join_lookup(
        members, summary.filter("mixed").drop("mixed"), ["list"], "inner"
    )
    return multi_cluster_members.withColumn(
        "outside", F.col("class") != F.col("pivot.class")
    )


def _build_prefix_filter_buckets(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Bucket texts with a prefix filter so that every similar pair shares at least one bucket.

    A text must share ``needed`` shingles with any similar text. With shingles sorted rarest first, ``remaining``
    counts the text's shingles from the current one onward. The text is indexed under each shingle for which
    ``remaining >= needed``.
    """
    keyed_texts = with_kernel_columns(
        texts,
        ["text"],
        lambda: partial(_compute_shingle_keys, method),
        {"keys": pa.list_(pa.int64())},
    )
    version = F.xxhash64("text").alias("version")
    shingles = keyed_texts.select(
        "node", version, F.size("keys").alias("length"), F.explode("keys").alias("key")
    )
    frequencies = (
        shingles.groupBy("key")
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") > 1)
    )
    frequency_window = Window.partitionBy("node", "version").orderBy(
        F.desc("frequency"), "key"
    )
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = join_lookup(shingles, frequencies, ["key"], "inner").select(
        "key",
        "node",
        F.row_number().over(frequency_window).alias("remaining"),
        (F.col("length") - F.floor(F.col("length") * method.edit_share)).alias(
            "needed"
        ),
        (F.sum("frequency").over(unbounded_window) / F.col("length")).alias(
            "typicality"
        ),
    )
    prefixes = checkpoint(ranked.filter(F.col("remaining") >= F.col("needed")))
    loosest_bounds = [
        F.max("remaining").alias("remaining"),
        F.min("needed").alias("needed"),
    ]
    return (
        _deduplicate_buckets(prefixes)
        .groupBy("list", "node")
        .agg(*loosest_bounds, F.max("typicality").alias("typicality"))
    )


def _pair_with_pivot(members: DataFrame) -> DataFrame:
    return members.filter("outside").select(
        F.col("pivot.node").alias("node_a"), F.col("node").alias("node_b")
    )


def _pair_across_clusters(members: DataFrame) -> DataFrame:
    """Pair each text outside the pivot's cluster with its bucket's other clusters, using a blocked self-join."""
    n_blocks = F.ceil(F.col("list.size") / BLOCK_TEXTS)
    probes = (
        members.filter("outside")
        .withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .alias("a")
    )
    targets = members.withColumn("block", F.pmod(F.xxhash64("node"), n_blocks)).alias(
        "b"
    )
    return (
        probes.join(targets, ["list", "block"])
        .filter(~F.col("b.outside") | (F.col("a.class") < F.col("b.class")))
        .filter(
            F.least("a.remaining", "b.remaining") >= F.greatest("a.needed", "b.needed")
        )
        .select(F.col("a.node").alias("node_a"), F.col("b.node").alias("node_b"))
    )


def _filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the candidate pairs whose texts meet the similarity threshold.

    ``node_a`` can be a heavily skewed join key. It is joined last, when the rows are wide enough for adaptive
    query execution to detect the skewed partition and split it.
    """
    pairs = pairs.filter(F.col("node_a") != F.col("node_b")).distinct()
    for side in "ba":
        pairs = pairs.join(
            texts.toDF(f"node_{side}", f"text_{side}").hint("merge"), f"node_{side}"
        )
    compared = with_kernel_columns(
        pairs,
        ["text_a", "text_b"],
        lambda: partial(_compare_texts, method),
        {"similar": pa.bool_()},
    )
    return checkpoint(compared.filter("similar").select("node_a", "node_b"))


def _compute_sketches(method: OrderMinHash, texts: pa.Array) -> dict:
    shingles = Shingles.of(texts, method.shingle_words)
    return {
        "digest": [
            xxhash.xxh3_128_digest(sequence.tobytes())
            for sequence in shingles.sequences()
        ],
        "keys": list(
            shingles.sketches(method.n_sketches, method.n_minima).view("int64")
        ),
    }


def _compute_shingle_keys(method: OrderMinHash, texts: pa.Array) -> dict:
    shingles = Shingles.of(texts, method.shingle_words)
    return {"keys": to_list_array(shingles.labelled().view("int64"), shingles.counts)}


def _compare_texts(method: OrderMinHash, first: pa.Array, second: pa.Array) -> dict:
    texts = pa.concat_arrays([first, second]).dictionary_encode()
    sequences = Shingles.of(texts.dictionary, method.shingle_words).sequences()
    pairs = (
        (sequences[a], sequences[b])
        for a, b in texts.indices.to_numpy().reshape(2, -1).T
    )
    return {
        "similar": [
            within_edit_distance(a, b, int(max(len(a), len(b)) * method.edit_share))
            for a, b in pairs
        ]
    }

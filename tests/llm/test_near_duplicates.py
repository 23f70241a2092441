from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermill.llm import components, joins, near_duplicates
from ordermill.llm.near_duplicates import (
    OrderMinHash,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from ordermill.llm.order_minhash import Shingles, within_edit_distance
from ordermill.llm.queries import duplicate_classes
from tests.compare import rows
from tests.llm.texts import (
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_records,
    replace_words,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=70)


def edit_distance(first, second):
    offsets = row = np.arange(len(second) + 1)
    for symbol in first:
        costs = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (second != symbol))
        ]
        row = np.minimum.accumulate(costs - offsets) + offsets
    return int(row[-1])


def brute_force_clusters(texts):
    def hash_shingles(text):
        tokens = (text or "").lower().split()
        return np.array(
            [
                hash(tuple(tokens[start : start + 5]))
                for start in range(max(len(tokens) - 4, 1))
            ]
        )

    sequences = {doc_id: hash_shingles(text) for doc_id, text in texts.items()}
    shingle_sets = {doc_id: set(sequence) for doc_id, sequence in sequences.items()}
    clusters = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        if clusters[a] != clusters[b] and not shingle_sets[a].isdisjoint(
            shingle_sets[b]
        ):
            shorter, longer = sorted((sequences[a], sequences[b]), key=len)
            if 5 * len(shorter) >= 4 * len(longer) and 5 * edit_distance(
                shorter, longer
            ) <= len(longer):
                min_id, max_id = sorted((clusters[a], clusters[b]))
                clusters = {
                    doc_id: min_id if cluster_id == max_id else cluster_id
                    for doc_id, cluster_id in clusters.items()
                }
    return sorted(clusters.items())


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES)
def test_banded_edit_distance_is_exact_at_threshold(first, second):
    first = np.array(first, np.uint64)
    second = np.array(second, np.uint64)
    distance = edit_distance(first, second)
    assert within_edit_distance(first, second, distance) and within_edit_distance(
        first, second, distance + 7
    )
    assert not within_edit_distance(first, second, distance - 1)


def test_sketches_depend_on_order_and_repetition_but_not_batching():
    blocks = [generate_text(100, seed) for seed in range(10)]
    texts = [" ".join(blocks), " ".join(reversed(blocks)), " ".join(blocks * 4)]
    original, reordered, repeated = Shingles.of(pa.array(texts), 5).sketches(200, 3)
    assert (original == reordered).mean() < 0.1 and (original == repeated).mean() < 0.1
    assert (Shingles.of(pa.array(texts[2:]), 5).sketches(200, 3)[0] == repeated).all()


def test_lsh_recall_is_high_at_similarity_threshold():
    originals = [words(104, seed) for seed in range(1000)]
    edits = ((), (10, 30, 50, 70))
    batches = [
        pa.array([replace_words(original, positions) for original in originals])
        for positions in edits
    ]
    before, after = (
        Shingles.of(batch, 5).sketches(OrderMinHash.n_sketches, OrderMinHash.n_minima)
        for batch in batches
    )
    assert (before == after).any(axis=1).mean() >= 0.99


def test_clusters_match_brute_force_on_corpus(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in read_parquet_records(data_dir, "documents")
    }
    assert rows(
        duplicate_classes(spark, data_dir), "doc_id", "class_id"
    ) == brute_force_clusters(texts)


def test_clusters_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    rng, variants = Random(3), [words(100)]
    for i in range(150):
        positions = rng.sample(range(100), rng.randint(1, 6))
        variants.append(
            replace_words(rng.choice(variants[:25]), positions, str(i)).split()
        )
    shared_prefix_texts = [
        f"{generate_text(60, 1)} {generate_text(rng.randint(10, 30), seed)}"
        for seed in range(2, 60)
    ]
    texts = [*map(" ".join, variants[1:]), *shared_prefix_texts]
    rng.shuffle(texts)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(components, "LINKS_PER_TASK", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    clusters_df = cluster_near_duplicates(
        make_numbered_documents(spark, texts), OrderMinHash(n_sketches=12, n_minima=1)
    )
    assert rows(clusters_df, "doc_id", "class_id") == brute_force_clusters(
        dict(enumerate(texts))
    )


def test_connected_components_spanning_tasks_have_one_root_each(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    edges_df = spark.range(400, numPartitions=4).selectExpr(
        "id + 2 AS node_a", "id AS node_b"
    )
    assert rows(components.find_component_roots(edges_df)) == [
        (node, node % 2) for node in range(2, 402)
    ]


def test_deduplicates_edge_cases_and_long_texts(spark):
    long_doc_words = words(60_000)
    records = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "Two words"), (4, "Two words"), (5, "two\nWORDS"), (6, "two others")],
        *[
            (7, " ".join(long_doc_words)),
            (8, replace_words(long_doc_words, range(0, 60_000, 500))),
            (9, " ".join(long_doc_words[:40_000])),
        ],
        (None, "two words"),
    ]
    docs = documents(spark, *records).withColumns(
        dict.fromkeys(["class_id", "node", "row", "listed_key"], F.lit(0))
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df.drop("text")) == [
        (doc_id, 0, 0, 0, 0) for doc_id in (None, 1, 4, 6, 7, 9)
    ]


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark)).isEmpty()

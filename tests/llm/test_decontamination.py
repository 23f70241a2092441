from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from ordermill.llm import decontamination, joins
from ordermill.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from ordermill.llm.queries import benchmark_contamination
from ordermill.session import checkpoint
from tests.compare import get_physical_plan, rows
from tests.llm.texts import (
    index_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_records,
    replace_words,
    words,
)

BENCHMARK_WORDS = words(13, seed=100)


def benchmark(spark, *records):
    return documents(spark, *records).withColumnRenamed("doc_id", "item_id")


def test_contamination_matches_sliding_window_reference_on_corpus(spark, data_dir):
    def hash_words(text):
        return np.array(
            [
                hash(word)
                for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
            ]
        )

    def has_overlap(document, item):
        if min(len(document), len(item)) < 13:
            return False
        equal = (document[:, None] == item).astype(np.int8)
        matches = sum(
            equal[
                offset : len(document) - 12 + offset, offset : len(item) - 12 + offset
            ]
            for offset in range(13)
        )
        return matches.max() >= 11

    items = {
        row["item_id"]: hash_words(row["text"])
        for row in read_parquet_records(data_dir, "benchmark")
    }
    results = index_by_id(benchmark_contamination(spark, data_dir))
    assert any(row["contaminated"] for row in results.values())
    for document in read_parquet_records(data_dir, "documents"):
        word_hashes, row = hash_words(document["text"]), results.pop(document["doc_id"])
        expected = sorted(
            item_id for item_id, item in items.items() if has_overlap(word_hashes, item)
        )
        assert (row["contaminated"], row["item_ids"]) == (bool(expected), expected)
    assert not results


@pytest.mark.parametrize("limit", [0, 10**6], ids=["shuffled", "broadcast"])
def test_overlaps_allow_at_most_two_substitutions(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WORDS", limit)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    edits = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    docs = make_numbered_documents(
        spark,
        [
            f"{generate_text(5)} {replace_words(BENCHMARK_WORDS, positions)} {generate_text(3, 1)}"
            for positions in edits
        ],
    )
    overlaps_df = find_overlaps(docs, benchmark(spark, (1, " ".join(BENCHMARK_WORDS))))
    expected = [
        (doc_id, 5, 13, len(positions))
        for doc_id, positions in enumerate(edits)
        if len(positions) <= 2
    ]
    assert (
        rows(overlaps_df, "document.id", "start_word", "n_words", "n_substituted")
        == expected
    )


def test_large_benchmark_uses_sort_merge_join_with_bloom_filter_before_shuffle(
    spark, monkeypatch
):
    plans = []

    def capture_plan_and_checkpoint(df):
        plans.append(get_physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(decontamination, "MAX_BROADCAST_WORDS", 0)
    monkeypatch.setattr(decontamination, "checkpoint", capture_plan_and_checkpoint)
    find_overlaps(
        make_numbered_documents(spark, [generate_text(20)]),
        benchmark(spark, (1, generate_text(20))),
    )
    join_subplan = plans[-1].partition("SortMergeJoin [seed")[2]
    assert "filter_block" in join_subplan.partition("Exchange hashpartitioning(seed")[2]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        SpacedSeeds(masks=("1111111",))


def test_edge_case_rows_are_checked_independently_on_full_text(spark):
    item = " ".join(BENCHMARK_WORDS)
    short_item = words(8, 101)
    long_item = words(5_000, 102)
    items = benchmark(
        spark,
        (1, item),
        (1, item),
        (None, " ".join(short_item)),
        (3, None),
        (4, ""),
        (5, "the"),
        (6, " ".join(long_item)),
    )
    docs = documents(
        spark,
        *[(1, None), (2, ""), (3, "the")],
        *[(4, ", ".join(BENCHMARK_WORDS).upper())] * 2,
        *[(5, item), (5, "clean"), (None, item), (None, "clean")],
        *[(6, " ".join(short_item)), (7, replace_words(short_item, [0]))],
        *[
            (8, f"{generate_text(150_000)} {item}"),
            (9, " ".join(long_item[3_000:3_020])),
        ],
    ).withColumns(
        dict.fromkeys(["document", "words", "seed", "listed_key"], F.lit("mine"))
    )
    assert rows(
        flag_contamination(docs, items).filter("contaminated").drop("contaminated")
    ) == [
        (None, [1], 13),
        *[(4, [1], 13)] * 2,
        (5, [1], 13),
        (6, [], 8),
        (8, [1], 13),
        (9, [6], 20),
    ]
    clean_df = drop_contaminated(docs, items)
    assert rows(clean_df.drop("text")) == [
        (doc_id, *["mine"] * 4) for doc_id in (None, 1, 2, 3, 5, 7)
    ]


def test_overlap_across_blocks_is_reported_as_one_span(spark):
    item = words(1_000, 103)
    docs = make_numbered_documents(
        spark, [f"{generate_text(7)} {replace_words(item, [3, 255, 256, 520, 999])}"]
    )
    overlaps_df = find_overlaps(docs, benchmark(spark, (1, " ".join(item))))
    assert rows(overlaps_df, "start_word", "n_words", "n_substituted") == [
        (7, 1_000, 5)
    ]


def test_long_repetitive_texts_avoid_quadratic_comparison(spark):
    repeated_phrase = generate_text(20, 104)
    items = benchmark(
        spark,
        (1, "la " * 20_000),
        (2, f"{repeated_phrase} " * 1_000 + " ".join(BENCHMARK_WORDS)),
    )
    docs = make_numbered_documents(
        spark, ["la " * 30_000, repeated_phrase, " ".join(BENCHMARK_WORDS), "la " * 10]
    )
    assert rows(
        flag_contamination(docs, items), "doc_id", "item_ids", "longest_overlap_words"
    ) == [
        (0, [1], 20_000),
        (1, [2], 20),
        (2, [2], 13),
        (3, [], 0),
    ]


def test_empty_inputs_report_no_contamination(spark):
    assert rows(
        flag_contamination(
            make_numbered_documents(spark, [generate_text(20)]), benchmark(spark)
        )
    ) == [(0, False, [], 0)]
    assert flag_contamination(
        documents(spark), benchmark(spark, (1, generate_text(20)))
    ).isEmpty()

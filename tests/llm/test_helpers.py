import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from ordermill.llm import joins
from ordermill.llm.batches import with_kernel_columns
from ordermill.llm.joins import (
    BROADCAST_LIMIT_SETTING,
    BloomFilter,
    with_keys,
    without_keys,
)
from ordermill.llm.queries import repetition_verdicts
from ordermill.llm.sampling import sample_by_hash
from tests.compare import get_physical_plan, rows, settings
from tests.llm.texts import make_numbered_documents


def test_kernels_receive_full_texts_in_bounded_chunks(spark):
    def kernel(texts):
        return {"own": pc.utf8_length(texts), "together": [len(texts)] * len(texts)}

    # The last text is deliberately malformed: its second byte is invalid UTF-8.
    docs = make_numbered_documents(spark, ["x" * 5_000, None, *["y" * 100] * 50]).union(
        spark.sql("SELECT 52L, string(X'61FF')")
    )
    result_df = with_kernel_columns(
        docs.coalesce(1),
        ["text"],
        lambda: kernel,
        dict.fromkeys(["own", "together"], pa.int32()),
        500,
    )
    assert [length for _, length in rows(result_df, "doc_id", "own")] == [
        5_000,
        0,
        *[100] * 50,
        2,
    ]
    assert 1 < max(rows(result_df, "together"))[0] <= 5


def test_row_wise_query_prunes_columns_and_evaluates_udf_once(spark, data_dir):
    plan = get_physical_plan(repetition_verdicts(spark, data_dir).filter("kept"))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_keys_are_broadcast_only_up_to_the_limit(spark):
    for limit, threshold, is_broadcast in (
        ("3", "-1", True),
        ("2", "-1", False),
        ("2", "1g", False),
    ):
        with settings(
            spark,
            {
                BROADCAST_LIMIT_SETTING: limit,
                "spark.sql.autoBroadcastJoinThreshold": threshold,
            },
        ):
            matched_df, unmatched_df = (
                join_fn(spark.range(5), F.col("id"), spark.range(3))
                for join_fn in (with_keys, without_keys)
            )
            exact_join = next(
                line
                for line in get_physical_plan(matched_df).splitlines()
                if "Join" in line and "listed_key" in line
            )
            assert ("Broadcast" in exact_join) == is_broadcast
            assert (rows(matched_df), rows(unmatched_df)) == (
                [(0,), (1,), (2,)],
                [(3,), (4,)],
            )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hash_col = F.xxhash64("id")
    candidates = spark.range(110_000)
    bloom = BloomFilter.of(spark.range(10_000), hash_col, 10_000)
    passed_keys = {key for (key,) in rows(bloom.passed(candidates, hash_col))}
    assert passed_keys >= set(range(10_000)) and len(passed_keys) < 11_000
    assert bloom.ruled_out(candidates, hash_col).count() == 110_000 - len(passed_keys)


@pytest.mark.parametrize(
    "max_blocks, is_filtered", [(1 << 21, True), (20, True), (1, False)]
)
def test_shuffle_joins_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, max_blocks, is_filtered
):
    monkeypatch.setattr(joins, "MAX_FILTER_BLOCKS", max_blocks)
    df = spark.range(-1, 2_000).select(
        F.nullif("id", F.lit(-1)).alias("id"), F.lit("mine").alias("filter_bits")
    )
    keys = spark.range(0, 2_000, 4).select(F.col("id").cast("int"))
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        matched_df, unmatched_df = (
            join_fn(df, F.col("id"), keys) for join_fn in (with_keys, without_keys)
        )
        shuffle_subplan = get_physical_plan(matched_df).partition(
            "Exchange hashpartitioning(id"
        )[2]
        assert ("filter_block" in shuffle_subplan) == is_filtered
        assert rows(matched_df) == [(key, "mine") for key in range(0, 2_000, 4)]
        assert rows(unmatched_df) == [
            (None, "mine"),
            *[(key, "mine") for key in range(2_000) if key % 4],
        ]


def test_sample_matches_full_sort_by_hash(spark):
    ids = spark.range(20_000)
    assert rows(sample_by_hash(ids, ["id"], 50)) == rows(
        ids.orderBy(F.xxhash64("id")).limit(50)
    )
    assert sample_by_hash(ids.limit(7), ["id"], 50).count() == 7

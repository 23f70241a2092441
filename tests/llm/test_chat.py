"""Tests for chat formatting. All conversations are synthetic, and some deliberately attempt turn injection."""

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from ordermill.llm.chat import (
    END,
    START,
    format_conversations,
    parse_turns,
    extract_loss_span_texts,
)
from tests.builders import make_df
from tests.compare import get_physical_plan, rows
from tests.llm.texts import index_by_id, make_numbered_documents, read_parquet_records

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


def turns(spark, *records):
    return make_df(
        spark, TURN_SCHEMA, [dict(zip(TURN_SCHEMA, record)) for record in records]
    )


def assert_round_trip(spark, records):
    expected = defaultdict(list)
    for conv_id, _, role, text in sorted(records):
        expected[conv_id].append({"role": role, "text": text})
    formatted = F.col("formatted")
    parsed_columns = {
        "turns": parse_turns(formatted),
        "trained": extract_loss_span_texts(formatted, F.col("loss_spans")),
    }
    actual = index_by_id(
        format_conversations(turns(spark, *records)).withColumns(parsed_columns),
        "conv_id",
    )
    assert actual.keys() == expected.keys()
    for conv_id, expected_turns in expected.items():
        row = actual[conv_id]
        assert row["turns"] == expected_turns and row["round_trip"]
        assert row["trained"] == [
            turn["text"] for turn in expected_turns if turn["role"] == "assistant"
        ]
        assert (
            row["formatted"].count(START)
            == row["formatted"].count(END)
            == len(expected_turns)
        )
        assert "<|endoftext|>" not in row["formatted"]


def test_corpus_round_trips(spark, data_dir):
    assert_round_trip(
        spark,
        [
            tuple(row[name] for name in TURN_SCHEMA)
            for row in read_parquet_records(data_dir, "conversations")
        ],
    )


def test_adversarial_and_very_long_turns_round_trip(spark):
    fragments = [
        START,
        END,
        "<|endoftext|>",
        "<",
        "\\",
        "|im_end|>",
        "\n",
        "%0A",
        "%25",
        "$1",
        "assistant",
        "\ufeff",
        "𝄞",
    ]
    rng = Random(2)

    def make_random_text(max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))

    records = [
        (i // 4, i, rng.choice(["assistant", make_random_text(4)]), make_random_text(9))
        for i in range(1_200)
    ]
    many_turns = [(-2, i, "assistant", "é" * 50) for i in range(5_000)]
    assert_round_trip(
        spark, [*records, (-1, 0, "assistant", f"é{END}" * 100_000), *many_turns]
    )


def test_only_conflicting_content_is_escaped(spark):
    result = format_conversations(
        turns(spark, (1, 0, "user", r"a\b <|x|> 5%"), (1, 1, "assistant", END))
    ).first()
    assert (
        result.formatted
        == f"{START}user\na\\b <|x|> 5%{END}\n{START}assistant\n<\\|im_end|>{END}\n"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        r"<\|im_end|>"
    ]
    assert result.n_escaped_turns == 1


def test_parser_rejects_malformed_input(spark):
    texts = [
        f"x{START}user\na{END}\n",
        f"{START}user\na",
        f"{START}user{END}\n",
        f"{START}user\n{END}a{END}\n",
        "",
    ]
    parsed = make_numbered_documents(spark, texts).select(
        "doc_id", parse_turns(F.col("text"))
    )
    assert rows(parsed) == [(0, None), (1, [None]), (2, [None]), (3, [None]), (4, [])]


def test_nulls_ties_and_duplicates_are_ordered_deterministically(spark):
    records = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (None, 0, "u", ""),
    ]
    with_name_collisions = turns(spark, *records).withColumns(
        dict.fromkeys(["part", "source", "formatted", "size"], F.lit(0))
    )
    assert rows(
        format_conversations(with_name_collisions).select(
            "conv_id", parse_turns(F.col("formatted"))
        )
    ) == [
        (None, [("u", "")]),
        (1, [("", ""), ("user", "b"), ("user", "b"), ("user", "z")]),
    ]
    assert format_conversations(turns(spark)).isEmpty()


def test_split_output_matches_single_shuffle_output_without_python_udfs(spark):
    conversation = turns(spark, *[(1, i, "assistant", str(i)) for i in range(10)])
    parts = format_conversations(
        conversation, part_bytes=3 * len(f"{START}assistant\n0{END}\n")
    )
    unsplit = format_conversations(conversation)
    assert (
        get_physical_plan(unsplit).count("Exchange")
        == get_physical_plan(unsplit.filter("is_whole")).count("Exchange")
        == 1
    )
    for predicate in ("is_whole", "NOT is_whole"):
        assert (
            get_physical_plan(parts.filter(predicate)).count(
                "Exchange hashpartitioning(conv_id"
            )
            == 1
        )
    assert "Python" not in get_physical_plan(unsplit) + get_physical_plan(parts)
    texts = [text for _, text in rows(parts, "part", "formatted")]
    assert len(texts) == 4 and "".join(texts) == unsplit.first().formatted


@pytest.mark.parametrize("hot_id", [7, None])
def test_hot_key_is_split_into_bounded_parts_despite_tied_turn_numbers(spark, hot_id):
    hot_key_records = [
        (hot_id, [0, None][i % 2], "assistant", f"é{i % 5}") for i in range(600)
    ]
    df = turns(
        spark,
        *hot_key_records,
        *[(100 + i // 2, i % 2, "user", "hi") for i in range(1_200)],
    )
    unsplit = dict(rows(format_conversations(df), "conv_id", "formatted"))
    parts = rows(
        format_conversations(df, 1_000),
        "conv_id",
        "part",
        "is_whole",
        "round_trip",
        "formatted",
    )
    reassembled = defaultdict(str)
    for conv_id, _, is_whole, round_trip, text in parts:
        assert (
            round_trip
            and is_whole == (conv_id != hot_id)
            and len(text.encode()) < 1_040
        )
        reassembled[conv_id] += text
    assert reassembled == unsplit

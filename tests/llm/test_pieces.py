import struct
from random import Random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from ordermill.llm import piece_model
from ordermill.llm.piece_model import BPE, UNIGRAM, PieceModel, read_tokenizer_file
from ordermill.llm.pieces import decode_pieces, encode_pieces
from ordermill.llm.queries import PIECE_MODEL, piece_encodings
from tests.builders import make_df
from tests.compare import rows
from tests.llm.texts import (
    index_by_id,
    documents,
    make_numbered_documents,
    generate_text,
    read_parquet_records,
)


@pytest.fixture(scope="module")
def model():
    return read_tokenizer_file(PIECE_MODEL)


def make_tokenizer_model(algorithm, byte_fallback, remove_extra_whitespaces):
    """Build a serialized SentencePiece model to cover settings that the public model does not use."""

    def encode_field(field_number, value):
        tag = field_number * 8 + {bytes: 2, float: 5}.get(type(value), 0)
        tag_bytes = bytes([tag]) if tag < 128 else bytes([tag % 128 + 128, tag // 128])
        if isinstance(value, bytes):
            return tag_bytes + bytes([len(value)]) + value
        return tag_bytes + (
            struct.pack("<f", value) if isinstance(value, float) else bytes([value])
        )

    vocab = ["▁", "a", "b", "c", "ab", "▁a", "bc", "▁ab", "abc", "cc", "<", ">", "s"]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [("[x]", 0.0, piece_model.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256)
        if byte_fallback
    ]
    # These scores sum exactly in floating point, so "c cc" and "cc c" tie in both libraries.
    pieces += [
        (text, -1 - rank * 7 / 32, piece_model.NORMAL)
        for rank, text in enumerate(vocab)
    ]
    entries = [
        encode_field(1, text.encode()) + encode_field(2, score) + encode_field(3, kind)
        for text, score, kind in pieces
    ]
    serialized_pieces = b"".join(encode_field(1, entry) for entry in entries)
    return (
        serialized_pieces
        + encode_field(2, encode_field(3, algorithm) + encode_field(35, byte_fallback))
        + encode_field(3, encode_field(4, remove_extra_whitespaces))
    )


def test_token_ids_match_sentencepiece_and_round_trip_on_corpus(spark, data_dir, model):
    reference = SentencePieceProcessor(model_proto=model)
    results = index_by_id(piece_encodings(spark, data_dir))
    for document in read_parquet_records(data_dir, "documents"):
        row = results.pop(document["doc_id"])
        ids = reference.encode(document["text"] or "")
        assert (
            row["token_ids"],
            row["n_tokens"],
            row["parity"],
            row["round_trip"],
        ) == (ids, len(ids), True, True)
    assert not results


def test_edge_cases_and_long_texts_match_sentencepiece_with_verify_disabled(
    spark, model
):
    fragments = [
        " ",
        "    ",
        "\n",
        "\r",
        "\t",
        "the",
        "a",
        "=",
        "-",
        "12",
        "<s>",
        "<unk>",
        "<0x41>",
        "𝄞",
        "梦",
        "\0",
        "▁",
    ]
    rng = Random(5)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(1_000)
    ]
    texts += [
        *(" " * count + suffix for count in range(70) for suffix in ("", "x")),
        generate_text(100_000),
        "a" * 100_000,
    ]
    reference = SentencePieceProcessor(model_proto=model)
    results = index_by_id(
        decode_pieces(
            encode_pieces(make_numbered_documents(spark, texts), model, verify=False),
            model,
        )
    )
    for doc_id, text in enumerate(texts):
        assert results[doc_id]["token_ids"] == reference.encode(text), repr(text)
        assert results[doc_id]["decoded"] == text.replace("▁", " ")
        assert results[doc_id]["round_trip"] == ("▁" not in text)


@pytest.mark.parametrize("algorithm", [UNIGRAM, BPE])
@pytest.mark.parametrize(
    "byte_fallback, squeezes_spaces", [(True, False), (False, True)]
)
def test_custom_model_settings_match_sentencepiece(
    spark, algorithm, byte_fallback, squeezes_spaces
):
    model_proto = make_tokenizer_model(algorithm, byte_fallback, squeezes_spaces)
    rng = Random(6)
    texts = [
        "".join(rng.choices([*"aabbcc  é\n", "<s>", "[x]"], k=rng.randint(0, 12)))
        for _ in range(500)
    ]
    reference = SentencePieceProcessor(model_proto=model_proto)
    results = index_by_id(
        decode_pieces(
            encode_pieces(
                make_numbered_documents(spark, texts), model_proto, verify=False
            ),
            model_proto,
        )
    )
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text)
        assert (results[doc_id]["token_ids"], results[doc_id]["decoded"]) == (
            ids,
            reference.decode(ids),
        ), repr(text)


@pytest.mark.parametrize("algorithm, rule", [(UNIGRAM, "nmt_nfkc"), (BPE, "nfkc_cf")])
def test_precompiled_charsmap_normalization_matches_sentencepiece(
    spark, algorithm, rule
):
    normalizer = SentencePieceNormalizer(
        rule_name=rule,
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    # Concatenating serialized protobuf messages merges them.
    model_proto = (
        make_tokenizer_model(algorithm, True, True)
        + normalizer.serialized_model_proto()
    )
    rng = Random(7)
    fragments = [
        *"abcAB  \n\t",
        "ａ",
        "ｂ",
        "ﬁ",
        "①",
        "㈱",
        "é",
        "e\u0301",
        "\u00a0",
        "\u3000",
        "\u200b",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 12))) for _ in range(500)]
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert reference.encode("ａｂ") == reference.encode("ab")
    results = index_by_id(
        decode_pieces(
            encode_pieces(
                make_numbered_documents(spark, texts), model_proto, verify=False
            ),
            model_proto,
        )
    )
    for doc_id, text in enumerate(texts):
        ids = reference.encode(text)
        assert (results[doc_id]["token_ids"], results[doc_id]["decoded"]) == (
            ids,
            reference.decode(ids),
        ), repr(text)


def test_parity_mismatch_is_flagged_and_falls_back_to_sentencepiece_ids(
    spark, monkeypatch
):
    model_proto = make_tokenizer_model(BPE, True, False)
    monkeypatch.setattr(piece_model, "MARKER", "c")
    encoded_df = encode_pieces(make_numbered_documents(spark, ["a b"]), model_proto)
    assert rows(encoded_df, "token_ids", "parity") == [
        (SentencePieceProcessor(model_proto=model_proto).encode("a b"), False)
    ]


def test_handles_nulls_duplicates_and_conflicting_columns(spark, model):
    docs = documents(spark, (1, "a"), (1, "a"), (None, None), (2, "")).withColumn(
        "n_tokens", F.lit("mine")
    )
    expected = [(None, 0, True), (1, 1, True), (1, 1, True), (2, 0, True)]
    assert rows(encode_pieces(docs, model), "doc_id", "n_tokens", "parity") == expected
    token_ids_df = make_df(
        spark,
        {"token_ids": "array<int>"},
        [{}, {"token_ids": [1, 264, None, -1, 10**6, 2]}],
    )
    assert rows(decode_pieces(token_ids_df, model), "decoded") == [("",), ("a",)]
    assert decode_pieces(encode_pieces(documents(spark), model), model).isEmpty()


def test_rejects_truncated_model_file(model):
    with pytest.raises(ValueError, match="not a whole"):
        PieceModel.parse(model[:-3])

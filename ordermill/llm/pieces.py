"""SentencePiece encoding and decoding using the tokenizers library, with parity checks against sentencepiece."""

import os
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermill.llm.batches import (
    CHUNK_BYTES,
    Kernel,
    with_kernel_columns,
    to_list_array,
    to_python_list,
)
from ordermill.llm.piece_model import MARKER, PieceModel

THREADS_PER_TASK = 2

# Larger batches have a lower proportion of distinct words to encode.
_WORDWISE_CHUNK_BYTES = 4 << 20
_WORDS_PER_INPUT = 200
_INPUTS_PER_CALL = 64
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_OUTPUT_FIELDS = {
    "token_ids": _TOKEN_IDS_TYPE,
    "n_tokens": pa.int64(),
    "parity": pa.bool_(),
    "round_trip": pa.bool_(),
}


def encode_pieces(
    docs: DataFrame,
    model: bytes,
    verify: bool = True,
    threads: int = THREADS_PER_TASK,
    text: str = "text",
) -> DataFrame:
    """Tokenize each row of ``docs``, adding ``token_ids``, ``n_tokens``, ``parity`` and ``round_trip``.

    ``model`` is a serialized unigram or BPE model. No BOS or EOS token is added and nothing is truncated.
    With ``verify``, each full text is also encoded with the sentencepiece library and ``parity`` records whether
    the ids match. On a mismatch, such as when rounding breaks a unigram tie, the sentencepiece ids are returned.
    Without ``verify``, ``parity`` is null. ``round_trip`` records whether the tokens reproduce the text exactly.

    Null or empty texts have no tokens, duplicate rows get identical results, and empty input gives empty output.
    Existing columns with one of the four output names are overwritten; all others pass through, including nulls.
    """
    piece_model = PieceModel.parse(model)
    wordwise = piece_model.keeps_words_apart()
    surfaces = pa.array(piece_model.surfaces())
    prefix = " " * piece_model.adds_prefix
    tokenizer_json = (
        (replace(piece_model, adds_prefix=False) if wordwise else piece_model)
        .tokenizer()
        .to_str()
    )

    def make_encoder() -> Kernel:
        tokenizer = _load_tokenizer(tokenizer_json, threads)
        sp_processor = SentencePieceProcessor(model_proto=model)

        def encode(texts: pa.Array) -> dict:
            prefixed = pc.if_else(
                pc.equal(texts, ""), "", pc.binary_replace_slice(texts, 0, 0, prefix)
            )
            ids = (
                _encode_wordwise(tokenizer, surfaces, prefixed)
                if wordwise
                else _encode(tokenizer, texts)
            )
            ids, parity = (
                _verify_parity(sp_processor, texts, ids)
                if verify
                else (ids, [None] * len(texts))
            )
            reconstructed = pc.binary_join(
                pa.ListArray.from_arrays(ids.offsets, surfaces.take(ids.values)), b""
            )
            round_trip = pc.equal(reconstructed, prefixed.cast(pa.binary()))
            return dict(
                zip(
                    _OUTPUT_FIELDS, (ids, pc.list_value_length(ids), parity, round_trip)
                )
            )

        return encode

    return with_kernel_columns(
        docs,
        [text],
        make_encoder,
        _OUTPUT_FIELDS,
        _WORDWISE_CHUNK_BYTES if wordwise else CHUNK_BYTES,
    )


def decode_pieces(
    df: DataFrame,
    model: bytes,
    threads: int = THREADS_PER_TASK,
    token_ids: str = "token_ids",
) -> DataFrame:
    """Decode each row's token ids into a ``decoded`` column, overwriting any existing column of that name.

    The result is the original text after model normalization; a literal space marker decodes to a space. A null or
    empty array decodes to an empty string. Control tokens, null ids and out-of-vocabulary ids are skipped.
    """
    tokenizer_json = PieceModel.parse(model).tokenizer().to_str()

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _load_tokenizer(tokenizer_json, threads)
        for batch in batches:
            for start in range(0, len(batch), _INPUTS_PER_CALL):
                id_arrays = batch[start : start + _INPUTS_PER_CALL].to_numpy(
                    zero_copy_only=False
                )
                id_lists = [
                    [] if ids is None else ids[ids >= 0].astype(int).tolist()
                    for ids in id_arrays
                ]
                yield pa.array(tokenizer.decode_batch(id_lists), pa.string())

    return df.withColumn(
        "decoded", F.arrow_udf(decode, "string")(F.col(token_ids).cast("array<int>"))
    )


def _load_tokenizer(tokenizer_json: str, threads: int) -> Tokenizer:
    # The tokenizers library sizes its thread pool once per process and uses all cores by default.
    os.environ.update(RAYON_NUM_THREADS=str(threads), TOKENIZERS_PARALLELISM="true")
    return Tokenizer.from_str(tokenizer_json)


def _encode(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
    """Encode texts in small batches, because the tokenizer uses about 100 bytes of memory per token."""

    def encode_batch(batch: list[str]) -> pa.Array:
        encodings = tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    inputs = to_python_list(texts)
    starts = range(0, len(inputs), _INPUTS_PER_CALL)
    return pa.concat_arrays(
        [encode_batch(inputs[start : start + _INPUTS_PER_CALL]) for start in starts]
    )


def _encode_wordwise(
    tokenizer: Tokenizer, surfaces: pa.Array, prefixed: pa.Array
) -> pa.Array:
    """Encode each distinct word in the batch once, then assemble each text's ids from the per-word results."""
    words, text_offsets = _split_before_spaces(
        pc.replace_substring(prefixed, MARKER, " ").cast(pa.string())
    )
    if not len(words):
        return _encode(tokenizer, prefixed)
    dict_encoded = words.dictionary_encode()
    ids_per_word = _encode_words(tokenizer, surfaces, dict_encoded.dictionary).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(
        ids_per_word.offsets.take(text_offsets), ids_per_word.values
    )


def _split_before_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before each run of spaces. Return the words and each text's offsets into that array."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(texts) + 1)
    is_space = np.frombuffer(data_buffer, np.uint8, offsets[-1]) == ord(" ")
    is_boundary = np.r_[is_space, False] & ~np.r_[False, is_space]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), data_buffer
    ), np.searchsorted(boundaries, offsets)


def _encode_words(
    tokenizer: Tokenizer, surfaces: pa.Array, words: pa.Array
) -> pa.Array:
    """Return the token ids of each word. Words are concatenated to amortize the tokenizer's per-input overhead."""
    # End the input after a text's trailing spaces, which would otherwise merge with the next word's leading spaces.
    ends_input = pc.ends_with(words, " ").to_numpy(zero_copy_only=False)
    ends_input[::_WORDS_PER_INPUT] = ends_input[-1] = True
    encoded = _encode(
        tokenizer,
        pc.binary_join(
            to_list_array(words, np.diff(np.flatnonzero(ends_input), prepend=-1)), ""
        ),
    )

    ids = encoded.values.to_numpy()
    leading_space, trailing_space = (
        predicate(surfaces, " ").to_numpy(zero_copy_only=False)[ids]
        for predicate in (pc.starts_with, pc.ends_with)
    )
    starts_word = np.r_[leading_space, False] & ~np.r_[False, trailing_space]
    starts_word[encoded.offsets.to_numpy()] = True
    return to_list_array(ids, np.diff(np.flatnonzero(starts_word)))


def _verify_parity(
    sp_processor: SentencePieceProcessor, texts: pa.Array, ids: pa.Array
) -> tuple[pa.Array, list[bool]]:
    rows = ids.to_numpy(zero_copy_only=False)
    parity = []
    for row_idx, text in enumerate(to_python_list(texts)):
        expected = sp_processor.encode(text)
        parity.append(rows[row_idx].tolist() == expected)
        if not parity[-1]:
            rows[row_idx] = expected
    return ids if all(parity) else pa.array(rows, _TOKEN_IDS_TYPE), parity

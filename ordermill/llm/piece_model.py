"""Parse a SentencePiece model file and convert it for the tokenizers library."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "▁"

# Piece type and model type enum values from the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int


def read_tokenizer_file(name: str, directory: str | None = None) -> bytes:
    """Read a tokenizer file from ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_bytes()


@dataclass(frozen=True)
class PieceModel:
    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    marker_as_suffix: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool
    marks_spaces: bool

    @classmethod
    def parse(cls, model_proto: bytes) -> "PieceModel":
        """Parse a serialized model. Field numbers and defaults follow ``sentencepiece_model.proto``."""
        fields = list(_iter_protobuf_fields(model_proto))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normalizer = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_number)
                )
            )
            for spec_number in (2, 3)
        )
        return cls(
            pieces=[
                Piece(
                    piece[1].decode(),
                    struct.unpack("<f", piece.get(2, bytes(4)))[0],
                    piece.get(3, NORMAL),
                )
                for piece in pieces
            ],
            algorithm=trainer.get(3, UNIGRAM),
            marker_as_suffix=bool(trainer.get(24, False)),
            byte_fallback=bool(trainer.get(35, False)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer.get(2, b""),
            adds_prefix=bool(normalizer.get(3, True)),
            squeezes_spaces=bool(normalizer.get(4, True)),
            marks_spaces=bool(normalizer.get(5, True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same token ids. As in SentencePiece, ``<s>`` in the input is plain text."""
        if (
            self.algorithm not in (UNIGRAM, BPE)
            or self.marker_as_suffix
            or not self.marks_spaces
        ):
            raise ValueError(
                "Only unigram and BPE models that put the space marker before words are supported"
            )
        tokenizer = Tokenizer(
            self._unigram() if self.algorithm == UNIGRAM else self._bpe()
        )
        tokenizer.normalizer = self._normalizer()
        tokenizer.decoder = self._decoder()
        if self.algorithm == BPE and (user_symbols := self._user_defined()):
            alternatives = (
                "".join(f"\\x{{{ord(character):x}}}" for character in text)
                for text in user_symbols
            )
            tokenizer.pre_tokenizer = pre_tokenizers.Split(
                Regex("|".join(alternatives)), "isolated"
            )
        return tokenizer

    def keeps_words_apart(self) -> bool:
        """Return whether a word and its leading spaces encode to the same ids regardless of context."""
        tokens = [piece.text for piece in self.pieces]
        alters_text = self.character_map or self.squeezes_spaces or not self.adds_prefix
        return (
            not alters_text
            and MARKER in tokens
            and not any(MARKER in token.lstrip(MARKER) for token in tokens)
        )

    def surfaces(self) -> list[bytes]:
        """Return the surface form of each token id as UTF-8 bytes."""
        overrides = {CONTROL: "", UNKNOWN: self.unknown_surface.strip()}
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == BYTE
                else overrides.get(kind, text).replace(MARKER, " ").encode()
            )
            for text, _, kind in self.pieces
        ]

    def _spellings(self) -> list[str]:
        """Return the token strings, with unknown, control and unused pieces prefixed by a space.

        Normalized text contains no spaces, so the prefix prevents these pieces from matching.
        """
        return [
            f" {piece.text}" if piece.kind in (UNKNOWN, CONTROL, UNUSED) else piece.text
            for piece in self.pieces
        ]

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(UNKNOWN)

    def _user_defined(self) -> list[str]:
        return sorted(
            (piece.text for piece in self.pieces if piece.kind == USER_DEFINED),
            key=len,
            reverse=True,
        )

    def _unigram(self) -> models.Model:
        # A byte piece must score lower than any other segmentation of its literal name, such as <0x41>.
        byte_score = len("<0x00>") * min(piece.score for piece in self.pieces) - 1
        scores = [
            byte_score if piece.kind == BYTE else piece.score for piece in self.pieces
        ]
        return models.Unigram(
            list(zip(self._spellings(), scores)), self._unknown_id(), self.byte_fallback
        )

    def _bpe(self) -> models.Model:
        """Build a BPE model, deriving the merges from the vocabulary because the file has no merge list.

        Two pieces merge if their concatenation is a piece, highest score first. Ties go to the leftmost pair,
        which in a run of spaces is the one with the longer left piece.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda pair: (-scores[pair[0] + pair[1]], -len(pair[0])))
        tokens = self._spellings()
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            merges,
            unk_token=tokens[self._unknown_id()],
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
            ignore_merges=bool(self._user_defined()),
        )

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(Regex(rf"\A +|(?<= ) +|[ {MARKER}]+\z"), "")
            )
        if self.adds_prefix:
            steps.append(normalizers.Prepend(MARKER))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])

    def _decoder(self) -> decoders.Decoder:
        unk_token = self._spellings()[self._unknown_id()]
        steps = [
            decoders.Replace(unk_token, self.unknown_surface.replace(" ", MARKER)),
            decoders.Replace(Regex(r"\A .*"), ""),
            decoders.Replace(MARKER, " "),
            decoders.ByteFallback(),
            decoders.Fuse(),
        ]
        return decoders.Sequence(
            [*steps, decoders.Replace(Regex(r"\A "), "")] if self.adds_prefix else steps
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        else:
            length, position = (
                _read_varint(message, position)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), position)
            )
            if length is None or position + length > len(message):
                raise ValueError("This is not a whole SentencePiece model")
            value = message[position : position + length]
            position = position + length
        yield field_number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for position in range(start, len(message)):
        value |= (message[position] & 0x7F) << 7 * (position - start)
        if message[position] < 0x80:
            return value, position + 1
    raise ValueError("This is not a whole SentencePiece model")

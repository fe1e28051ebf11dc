"""Parse a SentencePiece model file and build an equivalent tokenizer with the tokenizers library."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

WORD_BOUNDARY_MARKER = "\u2581"
# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: int

    def spelling(self) -> bytes:
        """Return the bytes represented by a normal piece or a byte piece such as ``<0x0A>``."""
        return (
            bytes.fromhex(self.text[3:5])
            if self.kind == BYTE
            else self.text.replace(WORD_BOUNDARY_MARKER, " ").encode()
        )


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and encoding settings of a SentencePiece model. A piece's id is its index in ``pieces``."""

    serialized: bytes
    pieces: list[Piece]
    algorithm: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def load(cls, path: str) -> PieceModel:
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, serialized: bytes) -> PieceModel:
        """Parse the protobuf message. Raises ``ValueError`` for models that the tokenizers library cannot reproduce."""
        pieces, trainer_spec, normalizer_spec = [], {}, {}
        for field_number, payload in _fields(serialized):
            if field_number == 1:
                piece = dict(_fields(payload))
                (score,) = struct.unpack("<f", piece.get(2, bytes(4)))
                pieces.append(Piece(piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field_number in (2, 3):
                (trainer_spec if field_number == 2 else normalizer_spec).update(
                    _fields(payload)
                )
        model = cls(
            serialized,
            pieces,
            algorithm=trainer_spec.get(3, UNIGRAM),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=(
                trainer_spec[44].decode() if 44 in trainer_spec else " \u2047 "
            ),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            squeezes_spaces=bool(normalizer_spec.get(4, True)),
        )
        whitespace_as_suffix = trainer_spec.get(24, False)
        escape_whitespaces = normalizer_spec.get(5, True)
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or whitespace_as_suffix
            or not escape_whitespaces
        ):
            raise ValueError(
                "only unigram and BPE models that mark the start of a word are supported"
            )
        if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        return model

    def splits_at_spaces(self) -> bool:
        """Return True if no piece spans a word and the space that follows it."""
        return not any(
            WORD_BOUNDARY_MARKER in piece.text.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.pieces
        )

    def normalizer(self) -> normalizers.Normalizer | None:
        """Build the normalizer applied before the leading space is added, or return None if the model has none."""
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(
                normalizers.Replace(
                    Regex(rf"\A +|[ {WORD_BOUNDARY_MARKER}]+\z|(?<= ) +"), ""
                )
            )
        return normalizers.Sequence(steps) if steps else None

    def tokenizer(self) -> Tokenizer:
        """Build the tokenizer for normalized text. Control pieces are renamed so that input text cannot match them."""
        tokens = [
            piece.text if piece.kind in (NORMAL, BYTE) else f" {piece.text}"
            for piece in self.pieces
        ]
        unk_id = next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == UNKNOWN
        )
        steps = [
            pre_tokenizers.Metaspace(
                WORD_BOUNDARY_MARKER, prepend_scheme="never", split=False
            )
        ]
        if self.algorithm == UNIGRAM:
            token_scores = [
                (token, piece.score) for token, piece in zip(tokens, self.pieces)
            ]
            model = models.Unigram(token_scores, unk_id, self.byte_fallback)
            if self.byte_fallback:
                # Literal text such as "<0x0A>" must not be tokenized as the corresponding byte piece.
                steps.append(
                    pre_tokenizers.Split(
                        Regex("<(?=0x[0-9A-F]{2}>)"), "merged_with_previous"
                    )
                )
        else:
            vocabulary = {token: piece_id for piece_id, token in enumerate(tokens)}
            bpe_options = {
                "unk_token": tokens[unk_id],
                "fuse_unk": True,
                "byte_fallback": self.byte_fallback,
            }
            model = models.BPE(
                vocabulary, self._merges(), cache_capacity=0, **bpe_options
            )
        tokenizer = Tokenizer(model)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        return tokenizer

    def _merges(self) -> list[tuple[str, str]]:
        """Return the BPE merges, highest score first: every pair of pieces whose concatenation is also a piece.

        SentencePiece breaks ties by merging leftmost first, so a newly merged piece keeps being extended. Ranking
        merges with a longer left piece first has the same effect.
        """
        scores = {
            piece.text: piece.score for piece in self.pieces if piece.kind == NORMAL
        }
        ranked_merges = sorted(
            (-score, -split_index, text[:split_index], text[split_index:])
            for text, score in scores.items()
            for split_index in range(1, len(text))
            if text[:split_index] in scores and text[split_index:] in scores
        )
        return [(left, right) for _, _, left, right in ranked_merges]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        wire_type = tag & 7
        if wire_type == 0:
            value, position = _read_varint(message, position)
        elif wire_type in (1, 2, 5):
            size, position = (
                _read_varint(message, position)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, position)
            )
            value = message[position : position + size]
            position = position + size
        if wire_type not in (0, 1, 2, 5) or position > len(message):
            raise ValueError("not a SentencePiece model")
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 0x7F) << 7 * index
        if byte < 0x80:
            return value, start + index + 1
    raise ValueError("not a SentencePiece model")

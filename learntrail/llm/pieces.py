"""SentencePiece encoding and decoding of a corpus, implemented with the tokenizers library."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from learntrail.llm.columns import select_id_and_text
from learntrail.llm.piece_model import (
    CONTROL,
    WORD_BOUNDARY_MARKER,
    UNKNOWN,
    PieceModel,
)
from learntrail.llm.tasks import (
    BroadcastModel,
    unflatten_bytes,
    flatten_bytes,
    map_large_rows,
    lengths_to_offsets,
    to_python_list,
    slice_text_batches,
)
from learntrail.llm.word_encoder import (
    WORD_CACHE_SIZE,
    WordEncoder,
    encode_texts,
    no_cuts,
    spaces_after_words,
    set_tokenizer_threads,
)
from learntrail.operators.batches import (
    to_list_array,
    split_batches_by_elements,
    to_ragged,
)

# Appending this protobuf message to a model disables its character map, dummy prefix and extra whitespace removal.
_IDENTITY_NORMALIZER_SPEC = b"\x1a\x06\x12\x00\x18\x00\x20\x00"
_SLICE_BYTES = 1 << 20
_IDS_PER_SLICE = 1 << 19


class PieceCodec:
    """Executor-side encoder and decoder that checks every word it encodes against the sentencepiece library."""

    def __init__(self, model: PieceModel, remembered_words: int = WORD_CACHE_SIZE):
        self.model = model
        self.remembered_words = remembered_words
        self.has_disagreed = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        if normalizer := self.model.normalizer():
            texts = pa.array(
                map(normalizer.normalize_str, to_python_list(texts)), pa.string()
            )
        if self.model.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return self._words.encode(texts)

    def parity(
        self, texts: pa.Array, ids: pa.ListArray, whole_texts: bool
    ) -> np.ndarray:
        """Return a mask of the texts for which the sentencepiece library produces the same ids."""
        if not (whole_texts or self.has_disagreed or self.model.normalizer()):
            return np.ones(len(texts), bool)
        expected_ids = self._native.encode(to_python_list(texts), num_threads=1)
        return np.array(
            [
                actual == expected
                for actual, expected in zip(ids.to_pylist(), expected_ids)
            ],
            bool,
        )

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
        piece_bytes, is_control, is_word_start, unk_id = self._decoding_tables
        ids = np.where((ids >= 0) & (ids < len(is_control)), ids, unk_id)
        non_control_indices = np.flatnonzero(~is_control[ids])
        ids = ids[non_control_indices]
        id_offsets = np.searchsorted(non_control_indices, lengths_to_offsets(lengths))
        if self.model.adds_prefix:
            text_starts = id_offsets[:-1][np.diff(id_offsets) > 0]
            ids[text_starts] += len(is_control) * is_word_start[ids[text_starts]]
        data, byte_offsets = flatten_bytes(piece_bytes.take(ids))
        texts = unflatten_bytes(data, byte_offsets[id_offsets], pa.binary())
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            codecs.register_error(
                "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
            )
            return pa.array(
                [
                    text.decode(errors="replace_each_byte")
                    for text in to_python_list(texts)
                ],
                pa.string(),
            )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = encode_texts(self._tokenizer, words)
        expected = np.fromiter(
            chain.from_iterable(self._native_for_words.encode(words, num_threads=1)),
            np.int32,
        )
        self.has_disagreed |= not np.array_equal(ids, expected)
        return ids, offsets

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self.model.tokenizer()

    @cached_property
    def _words(self) -> WordEncoder:
        find_splits = spaces_after_words if self.model.splits_at_spaces() else no_cuts
        return WordEncoder(self._encode_words, find_splits, self.remembered_words)

    @cached_property
    def _native(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model.serialized)

    @cached_property
    def _native_for_words(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(
            model_proto=self.model.serialized + _IDENTITY_NORMALIZER_SPEC
        )

    @cached_property
    def _decoding_tables(self) -> tuple[pa.Array, np.ndarray, np.ndarray, int]:
        """Return the id-to-bytes lookup table, the control and word-start masks, and the id of the unknown piece.

        The second half of the table repeats each piece without its first byte, for stripping the dummy prefix.
        """
        pieces = self.model.pieces
        piece_types = np.array([piece.kind for piece in pieces])
        unk_surface = self.model.unknown_surface.encode()
        piece_bytes = [
            unk_surface if piece.kind == UNKNOWN else piece.spelling()
            for piece in pieces
        ]
        is_word_start = np.array(
            [piece.text.startswith(WORD_BOUNDARY_MARKER) for piece in pieces]
        )
        table = pa.array(
            piece_bytes + [surface[1:] for surface in piece_bytes], pa.large_binary()
        )
        return (
            table,
            piece_types == CONTROL,
            is_word_start,
            int(np.argmax(piece_types == UNKNOWN)),
        )


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    threads: int = 2,
    verify_whole_texts: bool = False,
    remembered_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Encode each ``text`` with a SentencePiece model and verify the encoding and round trip, without a shuffle.

    Returns one row per input row, including duplicates and null ids, with columns ``doc_id``, ``ids``, ``n_tokens``,
    ``round_trip`` (decoding the ids restores the text) and ``parity`` (the sentencepiece library produces the same
    ids). Null or empty texts produce no ids, and long texts are never truncated.

    Parity is checked for every distinct word. Full texts are also compared, which is several times slower, after any
    word mismatch, when ``verify_whole_texts`` is set, or when the model has a normalizer: the two libraries can apply
    a character map differently, e.g. for an accent after a ligature. Each task encodes uncached words on ``threads``
    threads; ``remembered_words`` sets the word cache size, trading memory for speed.
    """
    broadcast_codec = BroadcastModel(
        documents.sparkSession,
        PieceCodec(PieceModel.load(model_path), remembered_words),
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_tokenizer_threads(threads)
        codec = broadcast_codec.load()
        for batch in slice_text_batches(batches, budget=_SLICE_BYTES):
            texts = batch.column("text")
            ids, lengths = codec.encode(texts)
            id_lists = to_list_array(ids, lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "ids": id_lists,
                    "n_tokens": lengths,
                    "round_trip": pc.equal(codec.decode(ids, lengths), texts),
                    "parity": codec.parity(texts, id_lists, verify_whole_texts),
                }
            )

    schema = (
        "doc_id long, ids array<int>, n_tokens long, round_trip boolean, parity boolean"
    )
    return map_large_rows(select_id_and_text(documents), encode_batches, schema)


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into text. Returns ``doc_id`` and ``text``.

    Null or empty arrays decode to an empty string. Control pieces are skipped, null or out-of-range ids are treated as
    the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    broadcast_codec = BroadcastModel(
        encoded_df.sparkSession, PieceCodec(PieceModel.load(model_path))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = broadcast_codec.load()
        for batch in split_batches_by_elements(batches, "ids", _IDS_PER_SLICE):
            ids, lengths = to_ragged(batch, "ids")
            texts = codec.decode(np.nan_to_num(ids, nan=-1).astype(np.int32), lengths)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "text": texts})

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return map_large_rows(ids_df, decode_batches, "doc_id long, text string")

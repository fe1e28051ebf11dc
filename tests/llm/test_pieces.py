"""Test SentencePiece encoding and decoding against the native sentencepiece library."""

import random
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from learntrail.llm import jobs
from learntrail.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from learntrail.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from learntrail.llm.tables import read_corpus_table
from learntrail.llm.word_encoder import resolve_tokenizer_path
from learntrail.operators.batches import to_list_array
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text

# Append this protobuf message to a model to enable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
WHITESPACE_NORMALIZER_SPEC = b"\x1a\x06\x18\x01\x20\x01\x28\x01"


@pytest.fixture(scope="module")
def model_path():
    return resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE)


@pytest.fixture(scope="module")
def native(model_path):
    return SentencePieceProcessor(model_file=model_path)


@pytest.fixture(scope="module")
def codec(model_path):
    return PieceCodec(PieceModel.load(model_path))


def encode_texts(codec, texts):
    return to_list_array(*codec.encode(pa.array(texts, pa.string()))).to_pylist()


def make_unigram_model(byte_fallback, extra_pieces=()):
    """Return a serialized synthetic unigram model with the default normalizer settings."""
    pieces = [
        ("<unk>", 0, UNKNOWN),
        ("<s>", 0, CONTROL),
        ("</s>", 0, CONTROL),
        *extra_pieces,
    ]
    pieces += [(f"<0x{byte:02X}>", 0, BYTE) for byte in range(256 * byte_fallback)]
    scores = {
        "▁": -2.0,
        "a": -3.1,
        "b": -3.3,
        "c": -3.7,
        "ab": -4.2,
        "bc": -3.9,
        "▁a": -3.5,
        "▁ab": -7.9,
        "abc": -8.3,
    }
    pieces += [(text, score, NORMAL) for text, score in scores.items()]

    def encode_field(tag, payload):
        return bytes([tag, len(payload)]) + payload

    piece_protos = [
        encode_field(10, text.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in pieces
    ]
    return b"".join(encode_field(10, proto) for proto in piece_protos) + encode_field(
        18, bytes([24, 1, 0x98, 2, byte_fallback])
    )


def test_sample_corpus_ids_match_native(spark, small_dir, native):
    texts = dict(
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = jobs.sentencepiece_ids(spark, small_dir).collect()
    assert {row.doc_id: row.ids for row in actual} == {
        doc_id: native.encode(text) for doc_id, text in texts.items()
    }
    assert all(
        row.round_trip and row.parity and row.n_tokens == len(row.ids) for row in actual
    )


def test_encodes_and_decodes_edge_case_rows(spark, model_path, native):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(100_000, 0)]),
        (None, "no id"),
        (3, "one"),
    ]
    encoded_df = encode_pieces(
        make_documents(spark, rows), model_path, verify_whole_texts=True
    )
    expected = [native.encode(text or "") for _, text in rows]
    assert [tuple(row) for row in encoded_df.collect()] == [
        (doc_id, ids, len(ids), "▁" not in (text or ""), True)
        for (doc_id, text), ids in zip(rows, expected)
    ]
    assert [row.text for row in decode_pieces(encoded_df, model_path).collect()] == [
        native.decode(ids) for ids in expected
    ]


def test_empty_tables_and_edge_case_ids(spark, model_path):
    assert encode_pieces(make_documents(spark, []), model_path).isEmpty()
    edge_case_rows = [(1, None), (2, []), (3, [1, 2]), (4, [None, -5, 10**6])]
    df = spark.createDataFrame(edge_case_rows, "doc_id long, ids array<int>")
    assert [
        row.text for row in decode_pieces(df.coalesce(1), model_path).collect()
    ] == ["", "", "", " ⁇ " * 3]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text() | strategies.text(" \n▁éthe\u00a0", max_size=60), max_size=4
    )
)
def test_encoding_arbitrary_text_matches_native(codec, native, texts):
    assert encode_texts(codec, texts) == [native.encode(text) for text in texts]


def test_decoding_random_ids_matches_native(codec, native):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice([3, 400, 32000])) for _ in range(6)]
        for _ in range(500)
    ]
    actual = codec.decode(
        np.array(sequences, np.int32).ravel(), np.full(len(sequences), 6)
    )
    assert actual.to_pylist() == native.decode(sequences)


@pytest.mark.parametrize("byte_fallback", [0, 1])
def test_parsed_unigram_model_preserves_scores_and_normalizer(byte_fallback):
    serialized = make_unigram_model(byte_fallback)
    texts = ["abc", "  ab   c ab ", "cabcab bc", "aéé b", "<s> <0x41>", "", "   "]
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts)
    assert encode_texts(PieceCodec(PieceModel.parse(serialized)), texts) == expected


def test_character_map_is_applied_and_covered_by_parity_check():
    serialized = (
        make_unigram_model(1)
        + SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
        + WHITESPACE_NORMALIZER_SPEC
    )
    typical_texts = ["ａｂｃ ①", "ﬁ\u3000ab\tc", "e\u0301 ㍿", ""]
    combining_mark_texts = ["ﬁ\u0301", "ª\u0308b"]
    codec = PieceCodec(PieceModel.parse(serialized))
    texts = pa.array(typical_texts + combining_mark_texts)
    ids = to_list_array(*codec.encode(texts))
    expected = SentencePieceProcessor(model_proto=serialized).encode(texts.to_pylist())
    matches = [
        actual_ids == native_ids
        for actual_ids, native_ids in zip(ids.to_pylist(), expected)
    ]
    assert codec.model.character_map and all(matches[: len(typical_texts)])
    assert codec.parity(texts, ids, whole_texts=False).tolist() == matches


def test_parity_check_flags_only_mismatched_text():
    model = PieceModel.parse(make_unigram_model(0))
    model.pieces[-1] = model.pieces[-1]._replace(score=-0.1)
    codec = PieceCodec(model)
    texts = pa.array(["b c", "b abc"])
    assert codec.parity(
        texts, to_list_array(*codec.encode(texts)), whole_texts=False
    ).tolist() == [True, False]


def test_rejects_malformed_or_unsupported_models():
    for serialized in [
        b"\x0a\x7fshort",
        b"\xff" * 20,
        make_unigram_model(0, [("<x>", 0, USER_DEFINED)]),
    ]:
        with pytest.raises(ValueError):
            PieceModel.parse(serialized)

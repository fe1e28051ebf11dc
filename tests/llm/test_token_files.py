"""Lossless round-trip tests for the range coder and token files."""

import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from learntrail.llm import jobs
from learntrail.llm.range_coder import (
    MAX_ALPHABET_SIZE,
    CorruptBlockError,
    decode_block,
    encode_block,
)
from learntrail.llm.tables import read_corpus_table
from learntrail.llm.token_files import (
    TextTokenizer,
    read_token_files,
    write_token_files,
)
from learntrail.llm.word_encoder import resolve_tokenizer_path
from learntrail.operators.batches import to_list_array
from learntrail.sources.store import require_latest_version
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_tokenizer_path(jobs.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def whole_text_ids(tokenizer_path):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return TextTokenizer(tokenizer_path).encoder


@pytest.mark.parametrize("count", [0, 1, 2, 257, 5000, 100_003])
@pytest.mark.parametrize("alphabet", [1, 3, 50_257, MAX_ALPHABET_SIZE])
def test_blocks_round_trip(count, alphabet):
    ids = np.random.default_rng(count).zipf(1.2, count) % alphabet
    np.testing.assert_array_equal(decode_block(encode_block(ids)), ids)


def test_compression_uses_every_context_order():
    """Without order-0, order-1 and order-2 contexts respectively, these sequences need at least 13, 5 and 3.7 bits per id."""

    def bits_per_id(ids):
        return 8 * len(encode_block(ids.ravel())) / ids.size

    first, second = np.random.default_rng(0).integers(0, 16, (2, 100_000))
    assert bits_per_id(1000 * first) < 4.5
    assert bits_per_id(np.c_[first, 100 + first]) < 3
    assert bits_per_id(np.c_[first, 100 + 0 * second, 200 + first]) < 2.4


def test_rejects_corrupt_blocks_and_negative_ids():
    # Deliberately corrupt the block with bit flips and truncation.
    block = encode_block(np.arange(600) % 7)
    for offset in range(0, len(block), 3):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 4]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlockError):
            decode_block(block[:offset])
    with pytest.raises(ValueError, match="ids must lie"):
        encode_block(np.array([-1]))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.text() | strategies.text(" \n\t.,'sé1\u00a0\u2003", max_size=40),
        max_size=4,
    )
)
def test_per_word_encoding_matches_whole_text_encoding(encoder, whole_text_ids, texts):
    assert to_list_array(
        *encoder.encode(pa.array(texts, pa.string()))
    ).to_pylist() == list(map(whole_text_ids, texts))


def test_other_tokenizer_types_fall_back_to_whole_text_encoding():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = EDGE_CASE_TEXTS[1:]
    expected = [
        Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert (
        to_list_array(*TextTokenizer(path).encoder.encode(pa.array(texts))).to_pylist()
        == expected
    )


def test_sample_corpus_round_trips_in_order(spark, small_dir, whole_text_ids):
    rows = sorted(read_corpus_table(spark, small_dir, "documents").collect())
    ids_per_doc = [[*whole_text_ids(row.text), 0] for row in rows]
    expected = [
        (row.doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for row, ids, start in zip(
            rows, ids_per_doc, accumulate(map(len, ids_per_doc), initial=0)
        )
    ]
    assert sorted(jobs.token_files(spark, small_dir).collect()) == expected


@pytest.mark.usefixtures("tiny_blocks")
def test_edge_case_rows_round_trip_across_multiple_blocks(
    spark, tmp_path, tokenizer_path, whole_text_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(50_000, 0),
        *[random_text(9, seed) for seed in range(400)],
    ]
    rows = [(None, "no id"), (-1, "twice"), (-1, "twice"), *enumerate(texts)]
    manifest = write_token_files(
        make_documents(spark, rows[::-1]),
        str(tmp_path),
        tokenizer_path,
        end_id=7,
        block_ids=900,
    )
    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert [(row.doc_id, row.ids) for row in actual] == [
        (doc_id, [*whole_text_ids(text), 7]) for doc_id, text in rows
    ]
    assert [row.start for row in actual] + [manifest["n_ids"]] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ]
    assert spark.read.parquet(
        require_latest_version(spark, str(tmp_path)).path
    ).count() > len(manifest["shard_starts"])


def test_empty_table_produces_no_documents(spark, tmp_path, tokenizer_path):
    assert (
        write_token_files(make_documents(spark, []), str(tmp_path), tokenizer_path)[
            "n_ids"
        ]
        == 0
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()

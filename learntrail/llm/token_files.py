"""Write and read a corpus as compressed files of token ids, in document order.

Each shard is one file covering a range of ``doc_id``. It contains blocks of whole documents in the
:mod:`learntrail.llm.range_coder` format, each stored with the ids and lengths of its documents. Parquet is used as the
container format so that Spark can write to any storage system and commit only successful task attempts.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from learntrail.llm.columns import select_id_and_text
from learntrail.llm.range_coder import decode_block, encode_block, ids_checksum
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
    WordEncoder,
    encode_texts,
    no_cuts,
    spaces_after_words,
    set_tokenizer_threads,
)
from learntrail.operators.batches import to_list_array
from learntrail.session import get_target_parallelism
from learntrail.sources.store import require_latest_version, new_version

BLOCK_SCHEMA = "shard int, shard_start long, n_ids long, doc_ids array<long>, lengths array<long>, block binary"
IDS_PER_BLOCK = 1 << 21
DOCUMENTS_PER_SHARD = 250_000
_SLICE_BYTES = 4 << 20
_WORD_CACHE_SIZE = 680_000
_WORDS_PER_STRING = 64
# Under the byte-level pre-tokenizer's split pattern, these bytes always start a new token when they follow a letter.
_WORD_ENDINGS = b"\n,."
# Blocks are large and already compressed, so store them without further encoding and with only a few per row group.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


class TextTokenizer:
    """Executor-side tokenizer. Plain byte-level tokenizers encode word by word; all others encode full texts."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        self.is_byte_level = (
            config["normalizer"] is None
            and (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            == ("ByteLevel", False)
            and pre_tokenizer.get("use_regex", True)
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added_tokens
            )
            and not any(
                set(token["content"].encode()) & set(b" " + _WORD_ENDINGS)
                for token in added_tokens
            )
        )

    @cached_property
    def encoder(self) -> WordEncoder:
        if self.is_byte_level:
            return WordEncoder(
                self._encode_words, _find_byte_level_splits, _WORD_CACHE_SIZE
            )
        return WordEncoder(lambda texts: encode_texts(self._tokenizer, texts), no_cuts)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        word_array = pa.array(words, pa.string())
        is_plain = pc.and_(
            pc.starts_with(word_array, " "),
            pc.utf8_is_alpha(pc.utf8_slice_codeunits(word_array, 1)),
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        other_encoded = encode_texts(
            self._tokenizer, to_python_list(word_array.filter(~is_plain))
        )
        plain_encoded = self._encode_plain(word_array.filter(is_plain))
        id_lists = [
            to_list_array(ids, np.diff(offsets))
            for ids, offsets in (other_encoded, plain_encoded)
        ]
        take_indices = (
            np.where(
                is_plain, len(id_lists[0]) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        encoded = pa.concat_arrays(id_lists).take(take_indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()

    def _encode_plain(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words that consist of a leading space followed by letters.

        These need no pre-tokenization, so many are concatenated into one string and separated again by byte offset.
        """
        data, word_byte_offsets = flatten_bytes(words)
        concatenated = unflatten_bytes(
            data,
            np.append(word_byte_offsets[::_WORDS_PER_STRING], len(data)),
            pa.string(),
        )
        ids, _ = encode_texts(self._without_splitting, to_python_list(concatenated))
        token_byte_offsets = lengths_to_offsets(self._token_bytes[ids])
        id_offsets = np.searchsorted(token_byte_offsets, word_byte_offsets)
        if np.array_equal(
            token_byte_offsets.take(id_offsets, mode="clip"), word_byte_offsets
        ):
            return ids, id_offsets
        return encode_texts(self._tokenizer, to_python_list(words))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _without_splitting(self) -> Tokenizer:
        tokenizer = Tokenizer(self._tokenizer.model)
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            token_lengths[token_id] = len(token.content.encode())
        return token_lengths


def _find_byte_level_splits(data: np.ndarray) -> np.ndarray:
    split_mask = spaces_after_words(data)
    after_letter = (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    for delimiter in _WORD_ENDINGS:
        split_mask[1:] |= after_letter & (data[1:] == delimiter)
    return split_mask


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int = 0,
    block_ids: int = IDS_PER_BLOCK,
) -> dict:
    """Tokenize each ``text``, append ``end_id``, and write the token ids in ascending ``doc_id`` order.

    Writes a new version under ``output_dir`` and returns its manifest. A block is flushed once it has at least
    ``block_ids`` ids, so a very long document produces a larger block. A null or empty text is encoded as just
    ``end_id``. Every row is written, including duplicates: null ``doc_id`` values sort first, and ties are broken by a
    hash of the text. An empty input produces no blocks.
    """
    spark = documents.sparkSession
    broadcast_tokenizer = BroadcastModel(spark, TextTokenizer(tokenizer_path))
    threads = int(spark.conf.get("spark.task.cpus", "1"))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        set_tokenizer_threads(threads)
        for batch in slice_text_batches(batches, budget=_SLICE_BYTES):
            ids, lengths = broadcast_tokenizer.load().encoder.encode(
                batch.column("text")
            )
            ids_with_eos = np.insert(ids, np.cumsum(lengths), end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch.column("doc_id"),
                    "ids": to_list_array(ids_with_eos, lengths + 1),
                }
            )

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        block_start = 0
        for block in _group_into_blocks(tokenize_batches(batches), block_ids):
            ids = block.column("ids").flatten().to_numpy()
            list_offsets = [0, len(block)]
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "shard_start": [block_start],
                    "n_ids": [len(ids)],
                    "doc_ids": pa.ListArray.from_arrays(
                        list_offsets, block.column("doc_id")
                    ),
                    "lengths": pa.ListArray.from_arrays(
                        list_offsets,
                        block.column("ids").value_lengths().cast(pa.int64()),
                    ),
                    "block": [encode_block(ids)],
                }
            )
            block_start += len(ids)

    num_shards = max(
        get_target_parallelism(spark),
        math.ceil(documents.count() / DOCUMENTS_PER_SHARD),
    )
    sort_keys = (F.col("doc_id"), F.xxhash64("text"))
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    with new_version(
        spark, output_dir, tokenizer=Path(tokenizer_path).name, end_id=end_id
    ) as version:
        map_large_rows(sorted_df, compress_partition, BLOCK_SCHEMA).write.options(
            **_PARQUET_WRITE_OPTIONS
        ).parquet(version.path)
        shard_sizes = np.zeros(num_shards, np.int64)
        for shard, size in (
            spark.read.schema(BLOCK_SCHEMA)
            .parquet(version.path)
            .groupBy("shard")
            .sum("n_ids")
            .collect()
        ):
            shard_sizes[shard] = size
        *shard_starts, total_ids = lengths_to_offsets(shard_sizes).tolist()
        version.manifest.update(shard_starts=shard_starts, n_ids=total_ids)
    return version.manifest


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Group consecutive documents into blocks, flushing each at ``block_ids`` or more ids. The last may be smaller."""
    pending, flush_offset = [], block_ids
    for batch in batches:
        end_offsets = np.cumsum(batch.column("ids").value_lengths().to_numpy())
        start_row = 0
        while (last_row := np.searchsorted(end_offsets, flush_offset)) < len(batch):
            yield pa.concat_batches([*pending, batch[start_row : last_row + 1]])
            pending = []
            flush_offset = end_offsets[last_row] + block_ids
            start_row = last_row + 1
        pending.append(batch[start_row:])
        flush_offset -= end_offsets[-1]
    if sum(map(len, pending)):
        yield pa.concat_batches(pending)


def read_token_files(
    spark: SparkSession, input_dir: str, with_ids: bool = True
) -> DataFrame:
    """Decode and validate the latest version written by :func:`write_token_files`. A corrupt block fails the job.

    Returns one row per document with ``doc_id``, ``start`` (its global token offset), ``n_tokens``, ``ids_crc32`` (the
    checksum of the decoded ids as little-endian 32-bit integers) and, if ``with_ids`` is true, ``ids``.
    """
    version = require_latest_version(spark, input_dir)
    shard_starts = version.manifest["shard_starts"]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                ids, lengths = (
                    decode_block(row["block"].as_py()),
                    row["lengths"].values.to_numpy(),
                )
                offsets = lengths_to_offsets(lengths)
                columns = {
                    "doc_id": row["doc_ids"].values,
                    "start": shard_starts[row["shard"].as_py()]
                    + row["shard_start"].as_py()
                    + offsets[:-1],
                    "n_tokens": lengths,
                    "ids_crc32": [
                        ids_checksum(ids[start:stop])
                        for start, stop in zip(offsets, offsets[1:])
                    ],
                }
                yield pa.record_batch(
                    columns | ({"ids": to_list_array(ids, lengths)} if with_ids else {})
                )

    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return map_large_rows(
        spark.read.schema(BLOCK_SCHEMA).parquet(version.path), decode_batches, schema
    )

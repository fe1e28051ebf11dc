"""Remove lines repeated across many documents, such as menus, licences and signatures.

Most lines in a corpus occur once. Two Bloom filters identify duplicate candidates, and only those are shuffled for an
exact count. The filters allow false positives but no false negatives, so their size affects the cost and not the
result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from learntrail.llm.columns import select_id_and_text
from learntrail.llm.tasks import (
    unflatten_bytes,
    flatten_bytes,
    map_large_rows,
    lengths_to_offsets,
    to_python_list,
    mix64,
    slice_text_batches,
)
from learntrail.operators.batches import run_start_mask, runs, to_vector
from learntrail.operators.joins import attach
from learntrail.session import materialize

BITS_PER_LINE = 16
MAX_FILTER_BYTES = 64 << 20
_NUM_HASH_FUNCTIONS = 3
_NUM_SHARDS = 256
_HASH_BATCH_SIZE = 1 << 19


class DuplicateBloomFilter:
    """Two Bloom filters over the same bit positions, tracking bits set at least once and at least twice."""

    def __init__(self, size_bytes: int):
        self.once = np.zeros(size_bytes, np.uint8)
        self.twice = np.zeros(size_bytes, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        positions = np.sort(_bit_positions(hashes, len(self.once)), axis=None)
        byte_offsets, masks = _byte_offsets_and_masks(positions)
        is_repeat = (self.once[byte_offsets] & masks > 0) | ~run_start_mask(positions)
        np.bitwise_or.at(self.twice, byte_offsets[is_repeat], masks[is_repeat])
        np.bitwise_or.at(self.once, byte_offsets, masks)

    def merge(self, once: np.ndarray, twice: np.ndarray) -> None:
        self.twice |= twice | self.once & once
        self.once |= once

    def halved(self) -> DuplicateBloomFilter:
        """Return the filters that the same hashes would have produced at half the size."""
        folded = DuplicateBloomFilter(len(self.once) // 2)
        for once, twice in zip(np.split(self.once, 2), np.split(self.twice, 2)):
            folded.merge(once, twice)
        return folded


def _shard_index(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> 32) * shards >> 32).astype(np.int64)


def _bit_positions(hashes: np.ndarray, size_bytes: int | np.ndarray) -> np.ndarray:
    return (
        mix64(hashes + np.arange(_NUM_HASH_FUNCTIONS, dtype=np.uint64)[:, None])
        % (8 * size_bytes)
    ).astype(np.int64)


def _byte_offsets_and_masks(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return positions >> 3, (1 << (positions & 7)).astype(np.uint8)


def might_contain(
    bloom_filter: np.ndarray,
    hashes: np.ndarray,
    shard_offsets: np.ndarray | None = None,
) -> np.ndarray:
    """Return a mask of the hashes that the filter may contain. Pass ``shard_offsets`` for a sharded filter."""
    shard_offsets = (
        np.array([0, len(bloom_filter)]) if shard_offsets is None else shard_offsets
    )
    shard = _shard_index(hashes, len(shard_offsets) - 1)
    byte_offsets, masks = _byte_offsets_and_masks(
        _bit_positions(hashes, np.diff(shard_offsets).astype(np.uint64)[shard])
    )
    return (bloom_filter[shard_offsets[shard] + byte_offsets] & masks).all(axis=0)


def _normalize_lines(lines: pa.Array) -> pa.Array:
    return pc.ascii_lower(pc.ascii_trim_whitespace(lines))


def _hash_keys(keys: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, to_python_list(keys.cast(pa.binary()))),
        np.uint64,
        len(keys),
    )


def _extract_line_keys(
    batch: pa.RecordBatch, min_chars: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return ``doc_id`` and ``key`` for each normalized line of at least ``min_chars`` characters, plus the key hashes."""
    lines = pc.split_pattern(batch.column("text"), "\n")
    line_keys = pa.record_batch(
        {
            "doc_id": batch.column("doc_id").take(lines.value_parent_indices()),
            "key": _normalize_lines(lines.flatten()),
        }
    )
    line_keys = line_keys.filter(
        pc.greater_equal(pc.utf8_length(line_keys.column("key")), min_chars)
    )
    return line_keys, _hash_keys(line_keys.column("key"))


def _partition_hashes(hashes: np.ndarray, shards: int) -> pa.RecordBatch:
    """Pack hashes into one row per shard. Two copies of a hash are enough to detect a duplicate, so extras are dropped."""
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    hashes = np.repeat(unique_hashes, np.minimum(counts, 2))
    shard_ids, shard_sizes = np.unique(_shard_index(hashes, shards), return_counts=True)
    packed = unflatten_bytes(
        hashes.view(np.uint8),
        lengths_to_offsets(shard_sizes) * hashes.itemsize,
        pa.binary(),
    )
    return pa.record_batch({"shard": shard_ids, "hashes": packed})


def build_duplicate_filter(
    texts: DataFrame, min_chars: int, max_filter_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build a Bloom filter of the keys that occur more than once, and return it with its shard offsets.

    Line hashes are shuffled by shard, so a task's memory use and shuffle output scale with its own partition rather
    than with the filter, which grows with the whole corpus.
    """
    shards = max(min(_NUM_SHARDS, max_filter_bytes), 1)
    max_shard_bytes = 1 << max(max_filter_bytes // shards, 1).bit_length() - 1

    def shard_line_hashes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in slice_text_batches(batches):
            buffer.append(_extract_line_keys(batch, min_chars)[1])
            if sum(map(len, buffer)) >= _HASH_BATCH_SIZE:
                yield _partition_hashes(np.concatenate(buffer), shards)
                buffer = []
        if buffer:
            yield _partition_hashes(np.concatenate(buffer), shards)

    def build_shard_filter(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter = DuplicateBloomFilter(max_shard_bytes)
        n_hashes = 0
        for batch in batches:
            hashes = flatten_bytes(batch.column("hashes"))[0].view(np.uint64)
            bloom_filter.add(hashes)
            n_hashes += len(hashes)
        while 8 * len(bloom_filter.once) >= 2 * n_hashes * BITS_PER_LINE:
            bloom_filter = bloom_filter.halved()
        yield pa.record_batch(
            {"shard": [key[0].as_py()], "twice": [bloom_filter.twice.tobytes()]}
        )

    sharded_hashes = map_large_rows(
        texts, shard_line_hashes, "shard long, hashes binary"
    )
    filters_by_shard = dict(
        sharded_hashes.groupBy("shard")
        .applyInArrow(build_shard_filter, "shard long, twice binary")
        .collect()
    )
    filters = [filters_by_shard.get(shard, bytes(1)) for shard in range(shards)]
    return np.frombuffer(b"".join(filters), np.uint8), lengths_to_offsets(
        np.array([len(shard_filter) for shard_filter in filters])
    )


def find_duplicate_candidates(
    texts: DataFrame, broadcast_filter: Broadcast, min_chars: int
) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``key_hash``, once per document, for each key flagged as a possible duplicate.

    Keys are replaced by their SHA-256 digests, so the shuffle cost of a candidate is independent of its line length.
    """

    def select_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter, shard_offsets = broadcast_filter.value
        for batch in slice_text_batches(batches):
            line_keys, hashes = _extract_line_keys(batch, min_chars)
            is_candidate = might_contain(bloom_filter, hashes, shard_offsets)
            doc_ids, keys = line_keys.filter(is_candidate).columns
            digests = pa.array(
                [
                    sha256(key).digest()
                    for key in to_python_list(keys.cast(pa.binary()))
                ],
                pa.binary(),
            )
            candidates = pa.table(
                {
                    "doc_id": doc_ids,
                    "key": digests,
                    "key_hash": hashes[is_candidate].view(np.int64),
                }
            )
            yield from candidates.group_by(
                candidates.column_names, use_threads=False
            ).aggregate([]).to_batches()

    return map_large_rows(
        texts, select_candidates, "doc_id long, key binary, key_hash long"
    )


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove from each text the lines whose key hash is in the row's ``lost`` array."""
    for batch in slice_text_batches(batches):
        texts = batch.column("text")
        has_drops = batch.column("lost").is_valid()
        n_lines = pc.count_substring(texts, "\n").to_numpy().astype(np.int64) + 1
        n_dropped = np.zeros(len(batch), np.int64)
        line_lists = pc.split_pattern(texts.filter(has_drops), "\n")
        lines, hashes = (
            to_python_list(line_lists.flatten()),
            _hash_keys(_normalize_lines(line_lists.flatten())).view(np.int64).tolist(),
        )
        row_indices = np.flatnonzero(has_drops.to_numpy(zero_copy_only=False))
        cleaned_texts = []
        for row, line_slice, drop_hashes in zip(
            row_indices,
            runs(line_lists.value_parent_indices().to_numpy()),
            to_vector(batch, "lost")[row_indices],
        ):
            drop_set = set(drop_hashes.tolist())
            retained_lines = [
                line
                for line, key_hash in zip(lines[line_slice], hashes[line_slice])
                if key_hash not in drop_set
            ]
            cleaned_texts.append("\n".join(retained_lines))
            n_dropped[row] = n_lines[row] - len(retained_lines)
        yield pa.record_batch(
            {
                "doc_id": batch.column("doc_id"),
                "text": pc.replace_with_mask(
                    texts, has_drops, pa.array(cleaned_texts, texts.type)
                ),
                "n_lines": n_lines,
                "n_dropped": n_dropped,
                "carried": batch.column("carried"),
            }
        )


def deduplicate_lines(
    documents: DataFrame,
    min_chars: int = 20,
    min_documents: int = 3,
    keep: str = "first",
    carry: Sequence[str] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Deduplicate lines that appear in at least ``min_documents`` documents, keeping each in only one document.

    Texts are split on line feeds, and lines are compared by a normalized key: the line with ASCII whitespace trimmed
    and A to Z lowercased. Keys shorter than ``min_chars`` characters are never removed. ``keep`` selects the document
    that retains all its occurrences of a key: the "first" or the "last" by ``doc_id``.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``, ``n_dropped``, and the
    pass-through columns named in ``carry``. A null or empty text counts as one empty line. Rows that share an id count
    as one document, and rows with a null id are neither counted nor changed. A filter of up to ``max_filter_bytes`` is
    broadcast to every worker; if it is too small for the corpus, more lines are shuffled but the result is the same.
    """
    if min_documents < 2 or keep not in ("first", "last"):
        raise ValueError("min_documents must be at least 2, and keep 'first' or 'last'")
    rows = select_id_and_text(
        documents, F.struct(F.lit(0).alias("_"), *carry).alias("carried")
    )
    rows_with_id = rows.select("doc_id", "text").filter(F.col("doc_id").isNotNull())
    broadcast_filter = documents.sparkSession.sparkContext.broadcast(
        build_duplicate_filter(rows_with_id, min_chars, max_filter_bytes)
    )
    candidates = materialize(
        find_duplicate_candidates(rows_with_id, broadcast_filter, min_chars)
    )

    retained_doc_id = (F.min if keep == "first" else F.max)("doc_id")
    key_counts = candidates.groupBy("key").agg(
        F.count_distinct("doc_id").alias("holders"), retained_doc_id.alias("keeper")
    )
    duplicate_keys = materialize(
        key_counts.filter(F.col("holders") >= min_documents).drop("holders")
    )
    lines_to_drop = attach(
        candidates, duplicate_keys, ["key"], "inner", "doc_id"
    ).filter(F.col("doc_id") != F.col("keeper"))
    drops_by_doc = materialize(
        lines_to_drop.groupBy("doc_id").agg(F.collect_set("key_hash").alias("lost"))
    )

    schema = StructType.fromDDL(
        "doc_id long, text string, n_lines long, n_dropped long"
    ).add(rows.schema["carried"])
    deduplicated = map_large_rows(
        attach(rows, drops_by_doc, ["doc_id"], "left", "text"), _drop_lines, schema
    )
    return deduplicated.select(
        *schema.names[:-1], *[F.col("carried")[name].alias(name) for name in carry]
    )

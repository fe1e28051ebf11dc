"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical texts, keeping one representative of each.
2. Hash-partition the remaining documents into chunks of bounded size and compute their signatures with
   :mod:`learntrail.llm.partenum`. Signatures are counted per chunk and aggregated globally, and each chunk receives
   the frequency levels of its signatures that occur more than once.
3. Bucket documents that share one of their rarest signatures. Most documents fall into no bucket.
4. Compare each document with one anchor, the most typical document in its buckets. This connects a cluster of
   near-duplicates in a linear number of comparisons.
5. Resolve buckets that still span several components by comparing their documents tile by tile.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.llm.columns import select_id_and_text
from learntrail.llm.components import connected_components
from learntrail.llm.partenum import ID_BITS, PartEnum, ShingleSets, frequency_levels
from learntrail.llm.set_overlap import (
    TILE_SHINGLES,
    assign_tiles,
    compare_tiles,
    filter_similar_pairs,
)
from learntrail.llm.tasks import unflatten_bytes, flatten_bytes, small_footprint
from learntrail.operators.batches import to_list_array, run_start_mask, to_vector
from learntrail.operators.joins import Lookup, attach
from learntrail.session import materialize, get_target_parallelism

CHUNK_BYTES = 2 << 20
_MIN_CHUNK_BYTES = 1 << 16
_CHUNKS_PER_COUNTER = 2
# The high bits of a signature id select the counter (the partition that aggregates it); this many low bits follow.
_LOW_BITS = 32
_SMALL_BUCKET_SIZE = 32
_COUNTS_SCHEMA = "chunk long, counter long, ids binary, counts binary"
_LEVELS_SCHEMA = "chunk long, counter long, ids binary, levels binary"
_SETS_SCHEMA = "doc_id long, n_shingles long, oddness float, shingles array<long>, rare array<long>, common array<long>"


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256)).alias("digest")


def _find_representatives(texts: DataFrame) -> DataFrame:
    """Return each document's size in ``bytes`` and its ``representative``, the smallest id with identical text."""
    digests = texts.select(
        "doc_id",
        F.struct(_text_digest(), F.octet_length("text").alias("bytes")).alias("text"),
    )
    digests = materialize(
        digests.groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .select("doc_id", "text.*")
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    joined = attach(
        digests,
        materialize(groups.filter(F.col("copies") > 1)),
        ["digest"],
        "left",
        "doc_id",
    )
    return joined.select(
        "doc_id",
        "bytes",
        F.coalesce("first", "doc_id").alias("representative"),
        F.coalesce("copies", F.lit(1)).alias("copies"),
    )


def _packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of ``values`` into one binary value, which shuffles much faster than an array."""
    return unflatten_bytes(
        values.view(np.uint8), offsets * values.itemsize, pa.binary()
    )


def _unpack_binary_column(
    table: pa.Table, name: str, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(table.column(name).combine_chunks())
    return data.view(dtype), offsets // np.dtype(dtype).itemsize


def _merge_signature_counts(counted: pa.Table) -> pa.Table:
    """Sum one counter's partial counts and return the frequency levels of each chunk's repeated signatures."""
    (ids, offsets), (counts, _) = _unpack_binary_column(
        counted, "ids", np.uint32
    ), _unpack_binary_column(counted, "counts", np.uint16)
    sorted_keys = np.sort(
        ids.astype(np.uint64) << 32 | np.arange(len(ids), dtype=np.uint64)
    )
    sort_order = sorted_keys.astype(np.uint32)
    run_starts = np.flatnonzero(run_start_mask(sorted_keys >> 32))
    totals = np.add.reduceat(counts[sort_order], run_starts, dtype=np.float32)
    levels = np.empty(len(ids), np.uint8)
    levels[sort_order] = np.repeat(
        frequency_levels(totals), np.diff(run_starts, append=len(ids))
    )
    repeated_indices = np.flatnonzero(levels)
    offsets = np.searchsorted(repeated_indices, offsets)
    packed_columns = {
        "ids": _packed(ids[repeated_indices], offsets),
        "levels": _packed(levels[repeated_indices], offsets),
    }
    return pa.table(
        {"chunk": counted["chunk"], "counter": counted["counter"], **packed_columns}
    ).filter(np.diff(offsets) > 0)


class _SignatureGenerator:
    """Counts and selects a chunk's signatures in two passes. Each recomputes them, as the text is smaller."""

    def __init__(self, scheme: PartEnum, shingle_words: int):
        self.scheme = scheme
        self.shingle_words = shingle_words

    def count(self, chunk: pa.Table) -> pa.Table:
        """Return the chunk's distinct signatures and their counts, packed into one row per counter."""
        signatures = [
            band.ids[~band.is_empty] for band in self.scheme.sign(self._sets(chunk)[1])
        ]
        ids, counts = np.unique(
            np.concatenate([np.zeros(0, np.int64), *signatures]), return_counts=True
        )
        run_starts = np.flatnonzero(run_start_mask(ids >> _LOW_BITS))
        offsets = np.append(run_starts, len(ids))
        return pa.table(
            {
                "chunk": pa.repeat(chunk["chunk"][0], len(run_starts)),
                "counter": ids[run_starts] >> _LOW_BITS,
                "ids": _packed(ids.astype(np.uint32), offsets),
                "counts": _packed(
                    np.minimum(counts, 0xFFFF).astype(np.uint16), offsets
                ),
            }
        )

    def choose(self, chunk: pa.Table, signature_levels: pa.Table) -> pa.Table:
        """Return each document's shingle count, plus the shingles and selected signatures of match candidates."""
        doc_ids, shingle_sets = self._sets(chunk)
        (low_ids, offsets), (levels, _) = _unpack_binary_column(
            signature_levels, "ids", np.uint32
        ), _unpack_binary_column(signature_levels, "levels", np.uint8)
        repeated_ids = pa.array(
            np.repeat(to_vector(signature_levels, "counter"), np.diff(offsets))
            << _LOW_BITS
            | low_ids
        )
        levels = np.append(levels, np.uint8(0))

        selected = [np.zeros((2, 0), np.int64)]
        unique_fraction = np.ones(len(doc_ids))
        for band in self.scheme.sign(shingle_sets):
            level_indices = (
                pc.index_in(band.ids.ravel(), repeated_ids)
                .fill_null(len(repeated_ids))
                .to_numpy()
            )
            band_levels = levels[level_indices].reshape(band.ids.shape)
            selected.append(
                np.array(self.scheme.rarest(band, band_levels, shingle_sets.sizes))
            )
            shared_fraction = np.count_nonzero(
                band_levels, axis=(1, 2)
            ) / np.count_nonzero(~band.is_empty, axis=(1, 2))
            unique_fraction[band.members] = np.minimum(
                unique_fraction[band.members], 1 - shared_fraction
            )
        selected = np.hstack(selected)
        doc_indices, keys = selected[:, np.argsort(selected[0], kind="stable")]
        key_levels, ids = np.divmod(keys, 1 << ID_BITS)
        is_rare = key_levels <= frequency_levels(np.array(_SMALL_BUCKET_SIZE))
        rare_counts, common_counts = (
            np.bincount(doc_indices[mask], minlength=len(doc_ids))
            for mask in (is_rare, ~is_rare)
        )
        is_candidate = rare_counts + common_counts > 0
        return pa.table(
            {
                "doc_id": doc_ids,
                "n_shingles": shingle_sets.sizes,
                "oddness": unique_fraction.astype(np.float32),
                "shingles": to_list_array(
                    shingle_sets.where(is_candidate).hashes.view(np.int64),
                    shingle_sets.sizes * is_candidate,
                ),
                "rare": to_list_array(ids[is_rare], rare_counts),
                "common": to_list_array(ids[~is_rare], common_counts),
            }
        )

    def _sets(self, chunk: pa.Table) -> tuple[np.ndarray, ShingleSets]:
        chunk = chunk.sort_by([("doc_id", "ascending"), ("digest", "ascending")])
        chunk = chunk.filter(run_start_mask(to_vector(chunk, "doc_id")))
        return to_vector(chunk, "doc_id"), ShingleSets.of(
            chunk["text"].combine_chunks(), self.shingle_words
        )


def _build_signature_sets(
    texts: DataFrame, total_bytes: int, threshold: Fraction, shingle_words: int
) -> DataFrame:
    """Return one row per document, as produced by :meth:`_SignatureGenerator.choose`."""
    parallelism = min(
        get_target_parallelism(texts.sparkSession), total_bytes // _MIN_CHUNK_BYTES
    )
    n_chunks = max(math.ceil(total_bytes / CHUNK_BYTES), parallelism, 2)
    n_counters = min(
        max(n_chunks // _CHUNKS_PER_COUNTER, parallelism, 2), 1 << ID_BITS - _LOW_BITS
    )
    generator = _SignatureGenerator(
        PartEnum(threshold, n_counters << _LOW_BITS), shingle_words
    )

    def count_signatures(chunk: pa.Table) -> pa.Table:
        with small_footprint():
            return generator.count(chunk)

    def select_signatures(chunk: pa.Table, signature_levels: pa.Table) -> pa.Table:
        with small_footprint():
            return generator.choose(chunk, signature_levels)

    chunked = texts.select(
        F.pmod(F.xxhash64("doc_id"), n_chunks).alias("chunk"),
        "doc_id",
        _text_digest(),
        "text",
    )
    partial_counts = chunked.groupBy("chunk").applyInArrow(
        count_signatures, _COUNTS_SCHEMA
    )
    signature_levels = partial_counts.groupBy("counter").applyInArrow(
        _merge_signature_counts, _LEVELS_SCHEMA
    )
    cogrouped = chunked.groupBy("chunk").cogroup(signature_levels.groupBy("chunk"))
    return cogrouped.applyInArrow(select_signatures, _SETS_SCHEMA)


def _assign_buckets(signature_sets: DataFrame) -> DataFrame:
    """Return rows of ``bucket``, ``doc_id`` and ``leader``, the member with the lowest share of unique signatures.

    Buckets of rare signatures are known to be small, so their members are collected to deduplicate identical buckets.
    """
    member = F.struct("oddness", "doc_id").alias("member")
    rare, common = (
        signature_sets.select(member, F.explode(name).alias("bucket"))
        for name in ("rare", "common")
    )
    collected = (
        rare.repartition("bucket")
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("member")).alias("members"))
    )
    small_buckets = (
        collected.filter(F.size("members") > 1)
        .groupBy("members")
        .agg(F.min("bucket").alias("bucket"))
    )
    leaders = materialize(common.groupBy("bucket").agg(F.min("member").alias("leader")))
    large_buckets = attach(common, leaders, ["bucket"], "inner", "member").select(
        "bucket", "member.doc_id", "leader"
    )
    return large_buckets.union(
        small_buckets.select("bucket", F.explode("members.doc_id"), F.col("members")[0])
    )


def _compare_within_buckets(
    buckets: DataFrame,
    members: DataFrame,
    signature_sets: DataFrame,
    threshold: Fraction,
    tile_shingles: int,
) -> DataFrame:
    """Compare the documents of each bucket, unless they already have the same ``label`` in ``members``."""
    label_lookup = Lookup(members.select("doc_id", "label"), ["doc_id"])
    labelled = label_lookup.attach(buckets, "inner", "bucket")
    bucket_status = labelled.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("is_open")
    )
    unresolved_ids = materialize(bucket_status.filter("is_open").select("bucket"))
    unresolved_buckets = attach(buckets, unresolved_ids, ["bucket"], "inner", "doc_id")

    tiled = materialize(
        members.join(unresolved_buckets.select("doc_id").distinct(), "doc_id")
    )
    tiled = materialize(assign_tiles(tiled, tile_shingles))
    uniform_label = F.when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    bucket_tiles = attach(
        unresolved_buckets,
        tiled.select("doc_id", "label", "tile"),
        ["doc_id"],
        "inner",
        "bucket",
    )
    bucket_tiles = materialize(
        bucket_tiles.groupBy("bucket", "tile").agg(uniform_label)
    )
    candidate_pairs = bucket_tiles.join(
        bucket_tiles.toDF("bucket", "other_tile", "other_label"), "bucket"
    )
    is_same_component = F.coalesce(F.col("label") == F.col("other_label"), F.lit(False))
    tile_pairs = candidate_pairs.filter(
        (F.col("tile") <= F.col("other_tile")) & ~is_same_component
    ).select("tile", "other_tile")
    tiled_sets = attach(
        signature_sets,
        tiled.select("doc_id", "copies", "tile"),
        ["doc_id"],
        "inner",
        "doc_id",
    )
    return compare_tiles(tile_pairs.distinct(), tiled_sets, threshold)


def jaccard_components(
    documents: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = False,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Link documents whose sets of word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are split on ASCII whitespace, A to Z are lowercased, and shingles are compared by 64-bit hash. There are no
    false negatives at any threshold above 0.5, but signatures become unselective below about 0.7. Returns one row per
    document with ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.
    ``count_links`` adds ``n_links``, the number of similar documents, at a cost quadratic in the size of each
    near-duplicate cluster.

    A text with fewer than ``shingle_words`` words forms a single shingle. A null text or a text without words has no
    shingles and matches nothing. Texts are never truncated. Rows are deduplicated by id, keeping the text with the
    smallest SHA-256, and rows with a null id are dropped.
    """
    if not 0.5 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must lie above 0.5 and at most at 1, and shingle_words must be positive"
        )
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    texts = select_id_and_text(documents).filter(F.col("doc_id").isNotNull())
    all_docs = _find_representatives(texts)
    is_duplicate = F.col("doc_id") != F.col("representative")
    duplicate_ids = all_docs.filter(is_duplicate).select("doc_id", "copies")
    unique_texts = attach(texts, duplicate_ids, ["doc_id"], "left", "text").filter(
        F.isnull("copies")
    )
    total_bytes = (
        all_docs.filter(~is_duplicate).agg(coalesce_zero(F.sum("bytes"))).first()[0]
    )
    signature_sets = materialize(
        _build_signature_sets(unique_texts, total_bytes, threshold_ratio, shingle_words)
    )
    buckets = materialize(_assign_buckets(signature_sets))

    anchors = materialize(
        buckets.groupBy("doc_id").agg(F.min("leader")["doc_id"].alias("other_id"))
    )
    anchor_pairs = anchors.filter(
        F.lit(not count_links) & (F.col("doc_id") != F.col("other_id"))
    )
    anchor_components = connected_components(
        filter_similar_pairs(anchor_pairs, signature_sets, threshold_ratio)
    ).toDF("doc_id", "root")
    # Co-locate documents with the same anchor in tiles, separating those already in a component from the rest.
    members = (
        anchors.join(anchor_components, "doc_id", "left")
        .join(signature_sets.select("doc_id", "n_shingles"), "doc_id")
        .join(all_docs.select("doc_id", "copies"), "doc_id")
        .withColumns(
            {
                "label": F.coalesce("root", "doc_id"),
                "group": F.xxhash64("other_id", F.isnull("root")),
            }
        )
    )
    matches = materialize(
        _compare_within_buckets(
            buckets.drop("leader"),
            materialize(members),
            signature_sets,
            threshold_ratio,
            tile_shingles,
        )
    )
    components = connected_components(
        anchor_components.union(matches.select("doc_id", "root"))
    ).toDF("doc_id", "root")

    doc_stats = signature_sets.select("doc_id", "n_shingles").join(
        components, "doc_id", "left"
    )
    if count_links:
        doc_stats = doc_stats.join(
            matches.groupBy("doc_id").agg(F.sum("links").alias("links")),
            "doc_id",
            "left",
        )
    doc_stats = materialize(doc_stats.withColumnRenamed("doc_id", "representative"))
    has_words = F.col("n_shingles") > 0
    component = F.when(has_words, F.coalesce("root", "representative")).otherwise(
        F.col("doc_id")
    )
    n_links = (
        F.when(has_words, coalesce_zero("links") + F.col("copies") - 1)
        .otherwise(0)
        .alias("n_links")
    )
    result = attach(all_docs, doc_stats, ["representative"], "inner", "doc_id")
    return result.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        *([n_links] if count_links else []),
    )

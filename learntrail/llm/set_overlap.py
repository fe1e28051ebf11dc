"""Exact Jaccard similarity checks for candidate sets, either per pair or in tiles for large all-pairs comparisons."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import ceil_div
from learntrail.llm.components import find_component_roots
from learntrail.llm.tasks import map_large_rows
from learntrail.operators.joins import attach
from learntrail.session import materialize

TILE_SHINGLES = 1 << 18
# Fixed overhead added to each set's shingle count, so that the number of sets per tile is also bounded.
_SET_WEIGHT = 256
_MAX_MATRIX_CELLS = 1 << 22


def is_similar(
    intersection_size: Column | np.ndarray,
    total_size: Column | np.ndarray,
    threshold: Fraction,
) -> Column | np.ndarray:
    """Return whether two sets' Jaccard similarity meets the threshold. ``total_size`` is the sum of their sizes."""
    return (
        intersection_size * threshold.denominator
        >= (total_size - intersection_size) * threshold.numerator
    )


def filter_similar_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the (``doc_id``, ``other_id``) pairs whose sets are similar. ``other_id`` may be heavily skewed."""
    other_sets = sets.select(
        F.col("doc_id").alias("other_id"), F.col("shingles").alias("other")
    )
    other_sets = materialize(
        other_sets.join(pairs.select("other_id").distinct(), "other_id")
    )
    joined = attach(
        sets.select("doc_id", "shingles").join(pairs, "doc_id"),
        other_sets,
        ["other_id"],
        "inner",
        "doc_id",
    )
    intersection_size = F.size(F.array_intersect("shingles", "other")).cast("long")
    return joined.filter(
        is_similar(intersection_size, F.size("shingles") + F.size("other"), threshold)
    ).select(*pairs.columns)


def assign_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Add a ``tile`` column that hash-partitions each ``group`` into tiles of about ``tile_shingles`` shingles."""
    num_tiles = ceil_div(F.sum(F.col("n_shingles") + _SET_WEIGHT), tile_shingles).alias(
        "tiles"
    )
    joined = attach(
        members, members.groupBy("group").agg(num_tiles), ["group"], "inner", "doc_id"
    )
    return joined.select(
        *members.columns,
        F.xxhash64("group", F.pmod(F.xxhash64("doc_id"), "tiles")).alias("tile"),
    )


def compare_tiles(
    tile_pairs: DataFrame, tiled_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compare every set in ``tile`` with every set in ``other_tile``, for each tile pair.

    Individual matches are never emitted. Each tile pair instead produces one row per set with at least one match:
    ``doc_id``, ``root`` (the smallest id in its connected component within that tile pair) and ``links`` (the sum of
    ``copies`` over the sets it matches).
    """

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                _find_tile_links(left.values, right.values, threshold)
                for left, right in zip(*batch.columns)
            ]
            if results:
                yield pa.concat_batches(results)

    tiles = tiled_sets.groupBy("tile").agg(
        F.collect_list(F.struct("doc_id", "copies", "shingles")).alias("sets")
    )
    tiles = materialize(tiles)
    joined = tile_pairs.join(tiles, "tile").join(
        tiles.toDF("other_tile", "other_sets"), "other_tile"
    )
    other_sets = F.when(
        F.col("tile") != F.col("other_tile"), F.col("other_sets")
    ).alias("other_sets")
    return map_large_rows(
        joined.select("sets", other_sets),
        compare_batches,
        "doc_id long, root long, links long",
    )


def _find_tile_links(
    left: pa.StructArray, right: pa.StructArray | None, threshold: Fraction
) -> pa.RecordBatch:
    """Compute the :func:`compare_tiles` output for two tiles, or for the pairs within ``left`` if ``right`` is None."""
    sets = left if right is None else pa.concat_arrays([left, right])
    ids = sets.field("doc_id").to_numpy()
    copies = sets.field("copies").to_numpy()
    sizes = sets.field("shingles").value_lengths().to_numpy().astype(np.int64)
    right_start = 0 if right is None else len(left)
    intersection_sizes = _intersection_sizes(
        sets.field("shingles"), len(left), right_start
    )
    is_match = is_similar(
        intersection_sizes, sizes[: len(left), None] + sizes[right_start:], threshold
    )
    src, dst = np.nonzero(np.triu(is_match, 1) if right is None else is_match)
    dst = dst + right_start

    link_counts = np.bincount(
        np.r_[src, dst], copies[np.r_[dst, src]], len(sets)
    ).astype(np.int64)
    sorted_ids, rank = np.unique(ids, return_inverse=True)
    roots = sorted_ids[
        find_component_roots(len(sorted_ids), rank[src], rank[dst])[rank]
    ]
    return pa.record_batch({"doc_id": ids, "root": roots, "links": link_counts}).filter(
        link_counts > 0
    )


def _intersection_sizes(
    sets: pa.ListArray, num_left: int, right_start: int
) -> np.ndarray:
    """Return the pairwise intersection sizes of ``sets[:num_left]`` and ``sets[right_start:]``.

    Entries that compare a set with itself are not valid.
    """
    set_idx = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    element_idx = sets.flatten().dictionary_encode().indices.to_numpy()
    element_counts = np.bincount(element_idx)
    in_left, in_right = (
        np.bincount(element_idx[mask], minlength=len(element_counts)) > 0
        for mask in (set_idx < num_left, set_idx >= right_start)
    )
    is_shared = in_left & in_right & (element_counts > 1)
    set_idx, column_idx = (
        set_idx[is_shared[element_idx]],
        (np.cumsum(is_shared) - 1)[element_idx[is_shared[element_idx]]],
    )

    intersection_sizes = np.zeros((num_left, len(sets) - right_start), np.int64)
    num_columns = int(is_shared.sum())
    chunk_size = max(_MAX_MATRIX_CELLS // len(sets), 1)
    for start in range(0, num_columns, chunk_size):
        in_chunk = (start <= column_idx) & (column_idx < start + chunk_size)
        incidence = np.zeros(
            (len(sets), min(chunk_size, num_columns - start)), np.float32
        )
        incidence[set_idx[in_chunk], column_idx[in_chunk] - start] = 1
        intersection_sizes += (incidence[:num_left] @ incidence[right_start:].T).astype(
            np.int64
        )
    return intersection_sizes

"""Item-item similarity between questions, based on the correlation of results across users.

Correlations are derived from the Gram matrix of users' first-attempt results. A self-join of the answers would shuffle
data quadratic in each user's history length. Instead, the matrix is partitioned by row into tiles, each user's results
are sent once to every tile they contribute to, and counts are accumulated per tile. No users or pairs are sampled out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.answers import LABEL
from learntrail.operators.batches import (
    to_list_array,
    configure_malloc,
    ragged_indices,
    to_ragged,
    runs,
    to_vector,
)
from learntrail.operators.joins import Lookup
from learntrail.operators.ordering import POSITION, Blocks
from learntrail.session import checkpoint, materialize, get_target_parallelism

MAX_COUNTERS_PER_TILE = 32_000_000
PAIRS_PER_SHARD = 2_000_000_000
_PAIR_BATCH_SIZE = 1 << 18
_RESULT_SCHEMA = (
    "code long, place int, other_code long, learners long, correlation double"
)


def find_similar_questions(
    answers: DataFrame,
    count: int = 10,
    min_learners: int = 20,
    shards: int | None = None,
) -> DataFrame:
    """Return each question's top ``count`` neighbours by Pearson correlation of users' first-attempt results.

    ``shards`` is the number of tasks that each tile's users are split across. By default, each task counts far more
    pairs than its tile has cells. Tasks emit only the non-zero cells.
    """
    first_label = F.min_by(LABEL, F.struct("timestamp", "row_id")).alias("label")
    first_attempts = materialize(
        answers.groupBy("user_id", "content_id").agg(first_label)
    )
    # A question with too few users or with zero variance in its results cannot be part of any pair.
    totals = first_attempts.groupBy("content_id").agg(
        F.count("*").alias("users"), F.sum("label").alias("right")
    )
    eligible = totals.filter(
        (F.col("users") >= min_learners) & F.col("right").between(1, F.col("users") - 1)
    )
    eligible = checkpoint(eligible.select("content_id"))
    num_questions = eligible.count()
    numbered = Blocks(eligible, [], "content_id", max_rows=num_questions).numbered()
    codes = numbered.select("content_id", F.col(POSITION).alias("code"))

    num_tiles = max(
        min(math.ceil(4 * num_questions**2 / MAX_COUNTERS_PER_TILE), num_questions),
        min(get_target_parallelism(answers.sparkSession), 8),
    )
    num_pairs = (
        first_attempts.groupBy("user_id")
        .count()
        .agg(coalesce_zero(F.sum(F.pow("count", 2))))
        .first()[0]
    )
    shards = shards or max(math.ceil(num_pairs / num_tiles / PAIRS_PER_SHARD), 1)
    matrix = _CooccurrenceMatrix(num_questions, num_tiles, count, min_learners)
    user_outcomes = (
        Lookup(codes, ["content_id"], num_questions)
        .attach(first_attempts, "inner", spread_by="user_id")
        .groupBy("user_id")
        .agg(
            F.collect_list((2 * F.col("code") + F.col("label")).cast("int")).alias(
                "outcomes"
            ),
            F.collect_set(F.col("code") % num_tiles).alias("tiles"),
        )
        .select(
            "outcomes",
            F.explode("tiles").alias("tile"),
            F.pmod(F.hash("user_id"), F.lit(shards)).alias("shard"),
        )
        .repartitionById(
            num_tiles * shards, (F.col("shard") * num_tiles + F.col("tile")).cast("int")
        )
    )
    if shards == 1:
        top_pairs = user_outcomes.mapInArrow(
            lambda batches: matrix.best_partners(matrix.tile_rows(batches)),
            _RESULT_SCHEMA,
        )
    else:
        partial_counts = user_outcomes.mapInArrow(
            matrix.tile_rows, "code long, cells array<long>, counts array<int>"
        )
        top_pairs = (
            partial_counts.repartition("code")
            .sortWithinPartitions("code")
            .mapInArrow(matrix.best_partners, _RESULT_SCHEMA)
        )
    decoded = top_pairs.join(codes, "code").join(
        codes.toDF("other_id", "other_code"), "other_code"
    )
    return decoded.select("content_id", "place", "other_id", "learners", "correlation")


@dataclass(frozen=True)
class _CooccurrenceMatrix:
    """User counts per pair of outcomes, where an outcome is encoded as ``2 * code + label``."""

    questions: int
    tiles: int
    count: int
    min_learners: int

    def tile_rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Count co-occurrences in one partition and yield sparse matrix rows. All input must belong to one tile."""
        configure_malloc()
        counts = np.zeros(
            (math.ceil(self.questions / self.tiles), 4 * self.questions), np.int32
        )
        tile = 0
        for batch in batches:
            tile = batch.column("tile")[0].as_py()
            outcomes, lengths = to_ragged(batch, "outcomes")
            user_idx, positions = ragged_indices(lengths)
            # Pair each outcome in this tile with all outcomes of the same user.
            anchor_idx = np.flatnonzero(outcomes // 2 % self.tiles == tile)
            anchor_outcomes = outcomes[anchor_idx].astype(np.intp)
            row_offsets = (
                (anchor_outcomes // 2 // self.tiles * 2 + anchor_outcomes % 2)
                * 2
                * self.questions
            )
            starts = anchor_idx - positions[anchor_idx]
            sizes = lengths[user_idx[anchor_idx]]
            for chunk in runs(np.cumsum(sizes) // _PAIR_BATCH_SIZE):
                ends = np.cumsum(sizes[chunk])
                paired_idx = np.arange(ends[-1]) + np.repeat(
                    starts[chunk] + sizes[chunk] - ends, sizes[chunk]
                )
                np.add.at(
                    counts.ravel(),
                    np.repeat(row_offsets[chunk], sizes[chunk]) + outcomes[paired_idx],
                    np.int32(1),
                )
        for row in np.flatnonzero(counts.any(axis=1)):
            cells = np.flatnonzero(counts[row])[None]
            sparse_row = {
                "cells": to_list_array(cells),
                "counts": to_list_array(counts[row][cells]),
            }
            yield pa.record_batch({"code": [row * self.tiles + tile], **sparse_row})

    def best_partners(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Sum each question's partial counts, which must be consecutive, and yield its top neighbours by correlation."""
        rows = (
            row
            for batch in batches
            for row in zip(*[to_vector(batch, name) for name in batch.column_names])
        )
        for code, partial_rows in groupby(rows, key=lambda row: row[0]):
            counts = sum(
                np.bincount(cells, user_counts, 4 * self.questions)
                for _, cells, user_counts in partial_rows
            )
            (neither, other_only), (this_only, both) = counts.reshape(
                2, self.questions, 2
            ).transpose(0, 2, 1)
            num_learners = neither + other_only + this_only + both
            variance_product = (
                (this_only + both)
                * (neither + other_only)
                * (other_only + both)
                * (neither + this_only)
            )
            variance_product[code] = 0
            candidates = np.flatnonzero(
                (num_learners >= self.min_learners) & (variance_product > 0)
            )
            covariance = (both * neither - this_only * other_only)[candidates]
            correlation = _round_half_away_from_zero(
                covariance / np.sqrt(variance_product[candidates])
            )
            top_idx = np.argsort(-correlation, kind="stable")[: self.count]
            yield pa.record_batch(
                {
                    "code": np.full(len(top_idx), code),
                    "place": np.arange(1, len(top_idx) + 1, dtype=np.int32),
                    "other_code": candidates[top_idx],
                    "learners": num_learners[candidates[top_idx]].astype(np.int64),
                    "correlation": correlation[top_idx],
                }
            )


def _round_half_away_from_zero(values: np.ndarray) -> np.ndarray:
    """Round to nine decimals, half away from zero as in SQL, so equal correlations tie regardless of their counts."""
    return np.trunc(values * 1e9 + np.copysign(0.5, values)) / 1e9 + 0.0

"""A pretrained single-head attention model that weights a user's past results by similarity, recency and distance."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero, sigmoid
from learntrail.functions.timing import HEAD_SIZE, distance_bucket_table
from learntrail.functions.timing_numpy import decay_scales
from learntrail.models.parameters import weights_by_code
from learntrail.operators.answers import LABEL
from learntrail.operators.batches import to_matrix, run_start_mask, to_vector
from learntrail.operators.history import WINDOW_SIZE
from learntrail.operators.joins import Lookup
from learntrail.operators.ordering import BLOCK, IS_OWNED, build_user_blocks

_SLICE_ROWS = 512


def attention_scores(
    answers: DataFrame,
    question_weights: DataFrame,
    feature_weights: DataFrame,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Return ``n_keys``, ``recall`` and ``probability`` for each answer.

    ``n_keys`` is the number of earlier answers attended to, and ``recall`` is their attention-weighted mean label.
    Each task streams user histories in order and compares every answer with a sliding window of preceding answers.
    """
    if window_size < 2:
        raise ValueError("attention needs a window of at least two answers")
    buckets = distance_bucket_table()
    by_distance = weights_by_code(feature_weights, ["distance"], buckets[-1])[
        "distance"
    ][buckets]

    blocks = build_user_blocks(
        answers.select("user_id", "timestamp", "row_id", "content_id", LABEL)
    )
    weights = Lookup(
        question_weights.withColumnRenamed("question_id", "content_id"), ["content_id"]
    )
    rows = weights.attach_shuffled(blocks.with_lead_in(window_size - 1), blocks.spread)
    defaults = {
        "bias": coalesce_zero("bias"),
        "embedding": F.coalesce("embedding", F.array_repeat(F.lit(0.0), HEAD_SIZE)),
    }
    scored = (
        rows.sortWithinPartitions(*blocks.partition, *blocks.sort_columns)
        .withColumns(defaults)
        .mapInArrow(
            partial(_score_batches, reach=window_size - 1, by_distance=by_distance),
            "row_id long, bias double, n_keys int, recall double",
        )
    )
    probability = sigmoid(F.col("bias") + 2 * F.col("recall") - 1)
    return scored.select("row_id", "n_keys", "recall", probability.alias("probability"))


def _score_batches(
    batches: Iterator[pa.RecordBatch], reach: int, by_distance: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Score sorted rows in small chunks, prepending the previous ``reach`` rows to each chunk as context."""
    lookback = []
    for batch in batches:
        for start in range(0, batch.num_rows, _SLICE_ROWS):
            chunk = batch.slice(start, _SLICE_ROWS)
            rows = pa.concat_batches([*lookback, chunk])
            n_keys, recall = _compute_recall(rows, chunk.num_rows, reach, by_distance)
            scored = {
                "row_id": chunk["row_id"],
                "bias": chunk["bias"],
                "n_keys": n_keys,
                "recall": recall,
            }
            yield pa.record_batch(scored).filter(chunk[IS_OWNED])
            lookback = [rows[-reach:]]


def _compute_recall(
    rows: pa.RecordBatch, n_queries: int, reach: int, by_distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of attended keys and the recall for each of the last ``n_queries`` rows."""

    def key_windows(values: np.ndarray) -> np.ndarray:
        padded = np.concatenate(
            [np.zeros((reach, *values.shape[1:]), values.dtype), values[:-1]]
        )
        return sliding_window_view(padded, reach, axis=0)[-n_queries:]

    def query_key_deltas(values: np.ndarray) -> np.ndarray:
        return values[-n_queries:, None] - key_windows(values)

    timestamps = to_vector(rows, "timestamp")
    embeddings = to_matrix(rows, "embedding")
    sequence_ids = np.cumsum(
        run_start_mask(to_vector(rows, "user_id"), to_vector(rows, BLOCK))
    )
    distance = query_key_deltas(np.cumsum(run_start_mask(sequence_ids, timestamps)))
    attention_mask = (query_key_deltas(sequence_ids) == 0) & (distance > 0)

    similarity = np.matmul(embeddings[-n_queries:, None, :], key_windows(embeddings))[
        :, 0
    ]
    scores = similarity / decay_scales(query_key_deltas(timestamps)) + by_distance.take(
        distance, mode="clip"
    )
    scores -= scores.max(axis=1, where=attention_mask, initial=-np.inf, keepdims=True)
    weights = np.exp(np.minimum(scores, 0)) * attention_mask
    n_keys = attention_mask.sum(axis=1, dtype=np.int32)
    weighted_sum = np.einsum(
        "ij,ij->i", weights, key_windows(to_vector(rows, LABEL).astype(float))
    )
    return n_keys, np.divide(
        weighted_sum, weights.sum(axis=1), out=np.full(n_queries, 0.5), where=n_keys > 0
    )

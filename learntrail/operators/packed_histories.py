"""User histories packed into small ordered chunks, for training jobs that scan them many times.

A chunk stores only the fields needed to derive each answer's features for any window size. This is much cheaper to
store and re-read than the features themselves.
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.functions.timing import MAX_LAG_MINUTES, MINUTE_MS, elapsed_seconds
from learntrail.functions.timing_numpy import time_features
from learntrail.operators.answers import LABEL, PRIOR_ELAPSED
from learntrail.operators.batches import configure_malloc, run_start_mask, to_vector
from learntrail.operators.joins import Lookup
from learntrail.operators.ordering import (
    BLOCK,
    IS_OWNED,
    Frame,
    Running,
    build_user_blocks,
)
from learntrail.session import checkpoint, default_settings

# Number of Arrow batches of answers per chunk.
BATCHES_PER_CHUNK = 6
# Rows are fixed-width, so the row limit already bounds the batch size and Spark can skip its per-row size check.
_UNLIMITED_BATCH_BYTES_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)
}


class HistoryChunk:
    """Consecutive answers of one or more users. Rows where ``own`` is false only provide lookback history.

    ``arrays`` holds the passthrough columns, indexed by answer, and the question table's columns, indexed by the
    dictionary codes in ``question``.
    """

    def __init__(self, buffer: pa.Buffer):
        self.arrays = np.load(io.BytesIO(buffer))
        self.own, self.label = self.arrays["own"], self.arrays["label"].astype(np.int64)
        self.question = self.arrays["question"].astype(np.int64)
        self.time_features = time_features(
            self.arrays["lag_ms"] / MINUTE_MS, self.arrays["seconds"]
        )
        self._first, self._opened = _run_start_indices(
            self.arrays["opens_history"]
        ), _run_start_indices(self.arrays["opens_time"])
        self.previous_label = self.label[self._opened - 1]
        self._histories = {}

    def history(self, window_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of each answer's history window, as defined by ``with_history``."""
        if window_size not in self._histories:
            start = np.maximum(
                np.arange(len(self.own)) - (window_size - 1), self._first
            )
            self._histories[window_size] = start, np.maximum(self._opened, start)
        return self._histories[window_size]


def pack_histories(
    answers: DataFrame,
    questions: Lookup,
    window_size: int,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Serialize answers into one checkpointed ``block`` row per :class:`HistoryChunk`, using a single shuffle.

    Each answer is marked ``own`` in exactly one chunk.
    """
    blocks = build_user_blocks(answers)
    cross_block_aggs = (
        {"_before": Running(F.max, "timestamp", Frame.BELOW)} if blocks.crowded else {}
    )
    df = questions.attach_shuffled(
        blocks.with_lead_in(window_size, **cross_block_aggs), blocks.spread
    )
    # Sort after the join, because Spark optimizes away a sort that precedes it.
    df = df.sortWithinPartitions(*blocks.partition, *blocks.sort_columns)
    question_cols = [name for name in questions.table.columns if name != "content_id"]
    columns = dict.fromkeys(
        [
            *blocks.partition,
            IS_OWNED,
            "timestamp",
            "content_id",
            LABEL,
            *question_cols,
            *passthrough_cols,
        ]
    )
    time_cols = F.coalesce(*cross_block_aggs, "timestamp").alias(
        "_before"
    ), elapsed_seconds(PRIOR_ELAPSED).alias("seconds")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_malloc()
        lookback = {}
        for table in _coalesce_batches(batches):
            arrays = {name: to_vector(table, name) for name in table.column_names}
            arrays |= {
                name: np.concatenate([previous, arrays[name]])
                for name, previous in lookback.items()
            }
            timestamps = arrays["timestamp"]
            is_history_start = run_start_mask(arrays["user_id"], arrays[BLOCK])
            is_new_timestamp = is_history_start | run_start_mask(timestamps)
            arrays["_before"] = np.where(
                is_history_start, arrays["_before"], np.roll(timestamps, 1)
            )[_run_start_indices(is_new_timestamp)]
            question_codes = (
                pa.array(arrays["content_id"]).dictionary_encode().indices.to_numpy()
            )
            row_by_code = np.empty(question_codes.max() + 1, np.int64)
            row_by_code[question_codes] = np.arange(len(question_codes))
            buffer = io.BytesIO()
            np.savez(
                buffer,
                own=arrays[IS_OWNED],
                label=arrays[LABEL] == 1,
                opens_history=is_history_start,
                opens_time=is_new_timestamp,
                lag_ms=np.clip(
                    timestamps - arrays["_before"], 0, MAX_LAG_MINUTES * MINUTE_MS
                ).astype(np.uint32),
                seconds=arrays["seconds"],
                question=question_codes.astype(np.min_scalar_type(len(row_by_code))),
                **{name: arrays[name][row_by_code] for name in question_cols},
                **{name: arrays[name] for name in passthrough_cols},
            )
            yield pa.record_batch({"block": [buffer.getvalue()]})
            lookback = {name: values[-window_size:] for name, values in arrays.items()}
            lookback[IS_OWNED] = np.zeros_like(lookback[IS_OWNED])

    with default_settings(answers.sparkSession, _UNLIMITED_BATCH_BYTES_CONF):
        return checkpoint(
            df.select(*columns, *time_cols).mapInArrow(pack_partition, "block binary")
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if len(buffered) == BATCHES_PER_CHUNK:
            yield pa.Table.from_batches(buffered)
            buffered = []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _run_start_indices(is_run_start: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_run_start)) * is_run_start)

"""Train and score correctness models for successive time-based folds, sorting the answers only once.

Each fold's training set is a prefix of every user's history. All folds therefore share the sort order and time
features, and differ only in which answers they include and in the per-question accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero, sigmoid
from learntrail.models.correctness import (
    QuestionEase,
    PackedFeatureBuilder,
    feature_names,
)
from learntrail.models.logistic import fit_packed
from learntrail.operators.answers import LABEL
from learntrail.operators.joins import Lookup
from learntrail.operators.packed_histories import HistoryChunk, pack_histories
from learntrail.session import checkpoint


def predict_folds(
    answers: DataFrame, questions: DataFrame, num_folds: int, window_size: int
) -> tuple[DataFrame, list[int]]:
    """Score each ``fold`` from 1 to ``num_folds`` with a model trained on all higher-numbered (earlier) folds.

    Return the predictions and the size of each fold's training set.
    """
    if window_size < 1:
        raise ValueError("window sizes must be positive")
    fold_ids = range(1, num_folds + 1)
    aggregations = F.count("*").alias("attempts"), F.sum(LABEL).alias("correct")
    counts = checkpoint(answers.groupBy("content_id", "fold").agg(*aggregations))
    ease_dfs = [_fold_question_ease(counts, questions, fold) for fold in fold_ids]
    ease_lookup = Lookup(
        checkpoint(
            reduce(lambda left, right: left.join(right, "content_id", "full"), ease_dfs)
        ),
        ["content_id"],
    )
    chunks = pack_histories(
        answers, ease_lookup, window_size, ["row_id", "user_id", "fold"]
    )

    def unpack(packed: pa.Buffer) -> Iterator[dict[str, np.ndarray]]:
        chunk = HistoryChunk(packed)
        masked_folds = chunk.arrays["fold"] * chunk.own
        for fold in fold_ids:
            builder = PackedFeatureBuilder(chunk, is_training=True, suffix=f"_{fold}")
            yield from builder.examples(
                np.flatnonzero(masked_folds > fold), [window_size]
            )

    fits = fit_packed(
        chunks, unpack, [feature_names(window_size)] * num_folds, stop_separately=True
    )
    weights = {fold: fit.weights for fold, fit in zip(fold_ids, fits)}

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            HistoryChunk(packed.as_buffer())
            for batch in batches
            for packed in batch["block"]
        ):
            keys = {name: chunk.arrays[name] for name in ("row_id", "user_id", "fold")}
            for fold in fold_ids:
                row_indices = np.flatnonzero(chunk.own & (keys["fold"] == fold))
                (inputs,) = PackedFeatureBuilder(
                    chunk, is_training=False, suffix=f"_{fold}"
                ).examples(row_indices, [window_size])
                logits = sum(
                    inputs[name] * weight for name, weight in weights[fold].items()
                )
                score_columns = {
                    "label": inputs["label"].astype(np.int32),
                    "logit": logits,
                }
                yield pa.record_batch(
                    {name: values[row_indices] for name, values in keys.items()}
                    | score_columns
                )

    key_schema = answers.select("row_id", "user_id", "fold").schema
    scores = chunks.mapInArrow(
        score_batches, f"{key_schema.toNullable().toDDL()}, label int, logit double"
    )
    train_sizes = counts.agg(
        *[
            coalesce_zero(F.sum(F.when(F.col("fold") > fold, F.col("attempts"))))
            for fold in fold_ids
        ]
    )
    return scores.select(
        *key_schema.names, "label", sigmoid(F.col("logit")).alias("probability")
    ), list(train_sizes.first())


def _fold_question_ease(
    counts: DataFrame, questions: DataFrame, fold: int
) -> DataFrame:
    """Return one fold's :class:`QuestionEase` table, with its non-key columns suffixed by the fold number."""
    sums = [F.sum(name).alias(name) for name in ("attempts", "correct")]
    train_counts = counts.filter(F.col("fold") > fold).groupBy("content_id").agg(*sums)
    ease_df = QuestionEase.of_counts(train_counts, questions).lookup.table
    return ease_df.withColumnsRenamed(
        {name: f"{name}_{fold}" for name in ease_df.columns if name != "content_id"}
    )

"""Logistic regression models that predict answer correctness from question, part, timing and history features."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero, sigmoid
from learntrail.functions.timing import MAX_ELAPSED_SECONDS
from learntrail.models.logistic import (
    LogisticFit,
    fit_logistic,
    fit_packed,
    weighted_sum,
)
from learntrail.operators.answers import LABEL
from learntrail.operators.history import (
    NEUTRAL_LABEL,
    WINDOW_SIZE,
    with_answer_features,
    with_history,
    with_time_features,
)
from learntrail.operators.joins import Lookup, attach
from learntrail.operators.packed_histories import HistoryChunk, pack_histories
from learntrail.operators.questions import compute_question_counts
from learntrail.session import checkpoint
from learntrail.sources import files

# Pseudo-counts that shrink a question's accuracy toward its part's accuracy, and a user's mean residual toward 0.
QUESTION_PRIOR = 6
USER_PRIOR = 10
RECENT_WINDOW = 8


class QuestionEase:
    """Smoothed training accuracy per question. ``table`` holds each question's training counts and ``part_ease``."""

    def __init__(self, table: DataFrame):
        self.lookup = Lookup(table, ["content_id"])

    @classmethod
    def fit(cls, train_df: DataFrame, questions: DataFrame) -> QuestionEase:
        return cls.of_counts(compute_question_counts(train_df), questions)

    @classmethod
    def of_counts(cls, counts: DataFrame, questions: DataFrame) -> QuestionEase:
        question_parts = questions.select(
            F.col("question_id").alias("content_id"), "part"
        )
        counts = checkpoint(counts.join(question_parts, "content_id", "full").fillna(0))
        part_stats = counts.groupBy("part").agg(
            ((F.sum("correct") + 1) / (F.sum("attempts") + 2)).alias("part_ease")
        )
        return cls(checkpoint(counts.join(part_stats, "part").drop("part")))

    def attach(self, answers: DataFrame, is_training: bool) -> DataFrame:
        """Add ``ease`` and ``part_ease``. Training rows use leave-one-out question accuracy."""
        attempts = coalesce_zero("attempts")
        correct = coalesce_zero("correct")
        if is_training:
            attempts = attempts - 1
            correct = correct - F.col(LABEL)
        part_ease = F.coalesce("part_ease", F.lit(NEUTRAL_LABEL))
        ease = (correct + QUESTION_PRIOR * part_ease) / (attempts + QUESTION_PRIOR)
        return self.lookup.attach(answers).select(
            *answers.columns, ease.alias("ease"), part_ease.alias("part_ease")
        )


class PackedFeatureBuilder:
    """Build model features from a packed history chunk.

    The chunk must include the :class:`QuestionEase` columns, with ``suffix`` appended to their names. The features
    match those that :meth:`CorrectnessModel.score` derives from :func:`add_features`.
    """

    def __init__(self, chunk: HistoryChunk, is_training: bool, suffix: str = ""):
        attempts, correct = (
            np.nan_to_num(chunk.arrays[name + suffix])[:, None]
            for name in ("attempts", "correct")
        )
        self.part_ease = np.nan_to_num(
            chunk.arrays[f"part_ease{suffix}"], nan=NEUTRAL_LABEL
        )
        attempts = attempts - int(is_training)
        correct = correct - np.array([0, int(is_training)])
        ease_by_label = (correct + QUESTION_PRIOR * self.part_ease[:, None]) / (
            attempts + QUESTION_PRIOR
        )
        self.stretch = chunk
        self.ease = ease_by_label.ravel()[2 * chunk.question + chunk.label]
        self.surplus = np.r_[0, np.cumsum(chunk.label - self.ease)]

    def examples(
        self, row_indices: np.ndarray, window_sizes: Sequence[int]
    ) -> Iterator[dict[str, np.ndarray]]:
        """Yield ``label`` and the features of the answers at ``row_indices``, once per window size."""
        chunk, ease = self.stretch, self.ease[row_indices]
        shared_features = {
            name: values[row_indices] for name, values in chunk.time_features.items()
        }
        shared_features |= {
            "label": chunk.label[row_indices],
            "intercept": np.ones(len(row_indices)),
            "question_odds": np.log(ease / (1 - ease)),
            "part_odds": np.log(self.part_ease / (1 - self.part_ease))[
                chunk.question[row_indices]
            ],
            "log_elapsed": np.log(shared_features["elapsed_bucket"]),
        }
        previous_label = chunk.previous_label[row_indices]
        counts = {}
        for size in _history_window_sizes(window_sizes):
            start, stop = (bound[row_indices] for bound in chunk.history(size))
            counts[size] = stop - start
            shared_features[f"form_{size}"] = (
                self.surplus[stop] - self.surplus[start]
            ) / (counts[size] + USER_PRIOR)
        for size in window_sizes:
            last_result = np.where(counts[size] > 0, previous_label, NEUTRAL_LABEL)
            yield shared_features | {
                f"experience_{size}": np.log1p(counts[size]),
                f"last_result_{size}": last_result,
            }


@dataclass(frozen=True)
class CorrectnessModel:
    ease: QuestionEase
    weights: dict[str, float]
    window_size: int

    def predict(
        self, answers: DataFrame, is_target: Column, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Score the answers matching ``is_target``. ``answers`` must also include those users' histories."""
        features_df = add_features(
            self.ease.attach(answers, is_training=False), [self.window_size]
        )
        return self.score(features_df.filter(is_target), extra_columns)

    def score(
        self, features_df: DataFrame, extra_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Score rows produced by :func:`add_features` for this model's window size."""
        probability = sigmoid(weighted_sum(self.weights)).alias("probability")
        inputs = features_df.withColumns(_feature_columns(self.window_size))
        return inputs.select(
            "row_id",
            "user_id",
            F.col(LABEL).alias("label"),
            probability,
            *extra_columns,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        self.ease.lookup.table.write.parquet(f"{path}/questions")
        settings = {"weights": self.weights, "window_size": self.window_size}
        files.create(
            spark, f"{path}/settings.json", json.dumps(settings, indent=1).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CorrectnessModel:
        settings = json.loads(files.read_bytes(spark, f"{path}/settings.json"))
        return cls(QuestionEase(spark.read.parquet(f"{path}/questions")), **settings)


def fit_correctness_model(
    train_df: DataFrame, questions: DataFrame, window_size: int = WINDOW_SIZE
) -> CorrectnessModel:
    return fit_correctness_models(train_df, questions, [window_size])[0]


def fit_correctness_models(
    train_df: DataFrame, questions: DataFrame, window_sizes: Sequence[int]
) -> list[CorrectnessModel]:
    """Fit one model per window size. The models share a single shuffle of the answers and every training pass."""
    if min(window_sizes) < 1:
        raise ValueError("window sizes must be positive")
    ease = QuestionEase.fit(train_df, questions)

    def unpack(packed: pa.Buffer) -> Iterator[dict[str, np.ndarray]]:
        chunk = HistoryChunk(packed)
        return PackedFeatureBuilder(chunk, is_training=True).examples(
            np.flatnonzero(chunk.own), window_sizes
        )

    chunks = pack_histories(train_df, ease.lookup, max(window_sizes))
    fits = fit_packed(chunks, unpack, [feature_names(size) for size in window_sizes])
    return [
        CorrectnessModel(ease, fit.weights, size)
        for size, fit in zip(window_sizes, fits)
    ]


def add_features(answers: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add time features and, per window size, the history length and the sum of residuals (label minus ``ease``)."""
    sizes = _history_window_sizes(window_sizes)
    residual = F.col(LABEL) - F.col("ease")
    return with_time_features(
        with_history(
            answers, max(sizes), {"seen": F.lit(1), "surplus": residual}, sorted(sizes)
        )
    )


def fit_interpretable_model(
    answers: DataFrame, question_weights: DataFrame
) -> LogisticFit:
    """Fit a six-coefficient model showing how the supplied question bias, recent results and timing affect the odds."""
    biases = question_weights.select(F.col("question_id").alias("content_id"), "bias")
    features = {
        "intercept": F.lit(1.0),
        "bias": coalesce_zero("bias"),
        "last_label": F.col("last_label"),
        "mean_label": F.col("mean_label"),
        "log_lag": F.col("log_lag"),
        "elapsed": F.col("elapsed_seconds") / MAX_ELAPSED_SECONDS,
    }
    train_df = attach(
        with_answer_features(answers), biases, ["content_id"]
    ).withColumns(features | {"label": F.col(LABEL)})
    return fit_logistic(train_df, [list(features)])[0]


def feature_names(window_size: int) -> list[str]:
    return list(_feature_columns(window_size))


def _history_window_sizes(window_sizes: Sequence[int]) -> set[int]:
    return {*window_sizes, *(min(size, RECENT_WINDOW) for size in window_sizes)}


def _feature_columns(window_size: int) -> dict[str, Column]:
    def log_odds(name: str) -> Column:
        return F.log(F.col(name) / (1 - F.col(name)))

    def smoothed_residual(size: int) -> Column:
        return F.col(f"surplus_{size}") / (F.col(f"seen_{size}") + USER_PRIOR)

    history_length = F.col(f"seen_{window_size}")
    recent_size = min(window_size, RECENT_WINDOW)
    return {
        "intercept": F.lit(1),
        "question_odds": log_odds("ease"),
        "part_odds": log_odds("part_ease"),
        f"form_{window_size}": smoothed_residual(window_size),
        f"form_{recent_size}": smoothed_residual(recent_size),
        f"experience_{window_size}": F.log1p(history_length),
        f"last_result_{window_size}": F.when(
            history_length > 0, F.col("previous_label")
        ).otherwise(NEUTRAL_LABEL),
        "log_lag": F.col("log_lag"),
        "lag_bucket": F.col("lag_bucket"),
        "elapsed_seconds": F.col("elapsed_seconds"),
        "log_elapsed": F.log("elapsed_bucket"),
    }

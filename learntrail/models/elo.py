"""Elo ratings that track each user's skill over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrail.functions.arrays import collect_sorted
from learntrail.operators.answers import LABEL
from learntrail.operators.joins import attach
from learntrail.operators.ordering import BLOCK, Blocks
from learntrail.session import checkpoint

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
K_FACTOR = 16.0
BOUNDARY_TOLERANCE = 1e-10

_BLOCK_KEY = ["user_id", BLOCK]


def compute_question_ratings(answers: DataFrame) -> DataFrame:
    """Compute each question's rating from the smoothed odds of an incorrect answer."""
    odds = (F.count("*") - F.sum(LABEL) + 1) / (F.sum(LABEL) + 1)
    return answers.groupBy("content_id").agg(
        (INITIAL_RATING + RATING_SCALE * F.log10(odds)).alias("question_rating")
    )


def compute_learner_ratings(answers: DataFrame) -> DataFrame:
    """Compute each user's final rating, peak rating and number of ``updates`` (one per distinct timestamp).

    Elo updates are sequential, but a very long history does not have to run in a single task. Its blocks are first
    replayed in parallel from the initial rating, then replayed from the previous block's final rating until all block
    boundaries match. The effect of the starting rating decays within a few thousand updates, so one extra pass is
    usually enough.
    """
    # Answers with the same timestamp form one update and are never split. If there are too many, pre-aggregate by question.
    blocks = Blocks(answers, ["user_id"], "timestamp")
    answer_counts = blocks.rows.withColumns(
        {"attempts": F.lit(1), "correct": F.col(LABEL)}
    )
    if blocks.crowded:
        answer_counts = answer_counts.groupBy(
            *_BLOCK_KEY, "timestamp", "content_id"
        ).agg(
            F.min("row_id").alias("row_id"),
            F.sum("attempts").alias("attempts"),
            F.sum("correct").alias("correct"),
        )
    histories = (
        blocks.spread(
            attach(
                answer_counts,
                checkpoint(compute_question_ratings(answers)),
                ["content_id"],
            )
        )
        .groupBy(*_BLOCK_KEY, "timestamp")
        .agg(
            collect_sorted("question_rating", "attempts", "correct").alias("answers"),
            F.sum("attempts").alias("n"),
        )
        .groupBy(*_BLOCK_KEY)
        .agg(collect_sorted("timestamp", "n", "answers").alias("moments"))
    )
    columns = ["user_id", "updates", "rating", "peak_rating"]
    if not blocks.is_cut:
        return _replay_blocks(
            histories.withColumn("start", F.lit(INITIAL_RATING))
        ).select(*columns)
    histories = checkpoint(histories)
    block_ratings = checkpoint(
        _replay_blocks(histories.withColumn("start", F.lit(INITIAL_RATING)))
    )
    reconciled = _reconcile_block_boundaries(
        checkpoint(histories.filter(blocks.large)), block_ratings.filter(blocks.large)
    )
    split_user_ratings = reconciled.groupBy("user_id").agg(
        F.sum("updates"), F.max_by("rating", BLOCK), F.max("peak_rating")
    )
    return (
        block_ratings.filter(~blocks.large).select(*columns).union(split_user_ratings)
    )


def _reconcile_block_boundaries(
    histories: DataFrame, block_ratings: DataFrame
) -> DataFrame:
    """Replay blocks until each one starts from the previous block's final rating.

    Both inputs have one row per block, for users whose history was split.
    """
    previous_rating = F.lag("rating", 1, INITIAL_RATING).over(
        Window.partitionBy("user_id").orderBy(BLOCK)
    )
    while True:
        boundaries = block_ratings.select(
            *_BLOCK_KEY, "start", previous_rating.alias("due")
        )
        stale = boundaries.filter(
            F.abs(F.col("due") - F.col("start")) > BOUNDARY_TOLERANCE
        )
        stale = checkpoint(stale.select(*_BLOCK_KEY, F.col("due").alias("start")))
        if stale.isEmpty():
            return block_ratings
        recomputed = _replay_blocks(histories.join(F.broadcast(stale), _BLOCK_KEY))
        unchanged = block_ratings.join(F.broadcast(stale), _BLOCK_KEY, "left_anti")
        block_ratings = checkpoint(
            unchanged.unionByName(recomputed).repartition(*_BLOCK_KEY)
        )


def _replay_blocks(histories: DataFrame) -> DataFrame:
    """Compute each block's rating by applying one Elo update per element of ``moments``, starting from ``start``."""

    def update_state(state: Column, answer_group: Column) -> Column:
        def add_residual(acc: Column, answer: Column) -> Column:
            odds_against = F.pow(
                10.0, (answer["question_rating"] - state["rating"]) / RATING_SCALE
            )
            return acc + answer["correct"] - answer["attempts"] / (1 + odds_against)

        def apply_update(residual_sum: Column) -> Column:
            rating = state["rating"] + K_FACTOR * residual_sum / answer_group["n"]
            return F.struct(
                rating.alias("rating"),
                F.greatest(state["peak_rating"], rating).alias("peak_rating"),
            )

        return F.aggregate(
            answer_group["answers"], F.lit(0.0), add_residual, apply_update
        )

    initial_state = F.struct(
        F.col("start").alias("rating"), F.col("start").alias("peak_rating")
    )
    update_count = F.size("moments").cast("long").alias("updates")
    ratings = F.inline_outer(
        F.array(F.aggregate("moments", initial_state, update_state))
    )
    return histories.select(*_BLOCK_KEY, "start", update_count, ratings)

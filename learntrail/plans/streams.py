"""Backfill jobs that replay stored tables through the live tables in :mod:`learntrail.streaming`.

Each job returns the state of its table after the final micro-batch. An interrupted job resumes from its checkpoint
when rerun with the same ``output_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrail.plans.inputs import read_parts, read_supplied_model
from learntrail.session import resolve_output_folder
from learntrail.sources.tables import read_table
from learntrail.streaming import aggregates, histories
from learntrail.streaming.sources import replay_table

DEFAULT_BATCHES = 3


def stream_log_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Upsert the feed into a table with the latest version of each row, handling duplicate and late messages."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_log"
    feed = replay_table(spark, data_dir, "interaction_feed", output_path, batches)
    return aggregates.live_log(feed, output_path).catch_up()


def stream_question_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update question difficulty and popularity as answers arrive."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_question_stats"
    interactions = replay_table(spark, data_dir, "interactions", output_path, batches)
    return aggregates.live_question_stats(interactions, output_path).catch_up()


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Aggregate the feed by hour and exam part: message volume, correct answers, distinct users and late arrivals."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_hourly_activity"
    feed = replay_table(spark, data_dir, "interaction_feed", output_path, batches)
    lookup_tables = read_parts(spark, data_dir), read_table(spark, data_dir, "lectures")
    return aggregates.live_hourly_activity(feed, *lookup_tables, output_path).catch_up()


def stream_model_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join served predictions to the answers that arrive later, and track each model's daily log loss and timeouts."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_model_monitor"
    scores, interactions = (
        replay_table(spark, data_dir, name, output_path, batches)
        for name in ("served_scores", "interactions")
    )
    return aggregates.live_model_monitor(scores, interactions, output_path).catch_up()


def stream_user_context(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain each user's most recent answers as the input history for predicting their next answer."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_user_contexts"
    interactions = replay_table(spark, data_dir, "interactions", output_path, batches)
    return histories.live_user_contexts(
        interactions, read_parts(spark, data_dir), output_path
    ).catch_up()


def stream_study_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Sessionize incoming interactions, merging study sessions when a late row bridges the gap between them."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_study_sessions"
    interactions = replay_table(spark, data_dir, "interactions", output_path, batches)
    return histories.live_study_sessions(interactions, output_path).catch_up()


def stream_bundle_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update each bundle's time lag, and populate its feedback columns when the next bundle arrives."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_bundle_features"
    interactions = replay_table(spark, data_dir, "interactions", output_path, batches)
    return histories.live_bundle_features(interactions, output_path).catch_up()


def stream_answer_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Score incoming answers with the pretrained model, and rescore them when earlier history arrives late."""
    output_path = f"{resolve_output_folder(spark, output_dir)}/live_answer_scores"
    interactions = replay_table(spark, data_dir, "interactions", output_path, batches)
    return histories.live_answer_scores(
        interactions, read_supplied_model(spark, data_dir), output_path
    ).catch_up()

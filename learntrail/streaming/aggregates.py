"""Live tables built on Spark's built-in stateful streaming operators."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero, log_loss_from_probability
from learntrail.functions.timing import HOUR_MS, utc_date, utc_hour
from learntrail.operators.answers import (
    LABEL,
    is_answer,
    is_correct_answer,
    filter_answers,
)
from learntrail.operators.catalog import CONTENT_KEY, get_content_parts
from learntrail.operators.joins import attach
from learntrail.operators.questions import (
    compute_question_counts,
    with_difficulty_and_popularity,
)
from learntrail.session import checkpoint
from learntrail.sources.schemas import INTERACTIONS
from learntrail.sources.store import KeyedTable
from learntrail.streaming.live_table import LiveTable


def deduplicate_within_batches(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` in each Arrow batch, without a shuffle."""
    key = list(key)

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(batch.select(key)).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def deduplicate_stream(stream: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keep one row per ``key`` across the whole stream.

    Streaming deduplication has no partial aggregation step, so a heavily replayed message would overload one task. To
    avoid that skew, each Arrow batch is deduplicated before the shuffle.
    """
    return deduplicate_within_batches(stream, key).dropDuplicates(list(key))


def live_log(feed: DataFrame, folder: str) -> LiveTable:
    """Maintain the latest version of each log row, with its ``delivery_id`` and its number of ``versions``."""
    aggs = [
        F.max_by(name, "delivery_id").alias(name)
        for name in (*INTERACTIONS, "delivery_id")
        if name != "row_id"
    ]
    latest_df = (
        deduplicate_stream(feed, ["delivery_id"])
        .groupBy("row_id")
        .agg(*aggs, F.count("*").alias("versions"))
    )
    return LiveTable(latest_df, folder, ["row_id"], mode="update")


def live_question_stats(log: DataFrame, folder: str) -> LiveTable:
    """Maintain counts, difficulty and popularity per question.

    Popularity is relative to other questions, so each batch republishes all rows.
    """
    return LiveTable(
        compute_question_counts(log),
        folder,
        ["content_id"],
        mode="complete",
        schema="content_id long, attempts long, correct long, difficulty double, popularity double",
        update=lambda counts, table: with_difficulty_and_popularity(checkpoint(counts)),
    )


def live_hourly_activity(
    feed: DataFrame, questions: DataFrame, lectures: DataFrame, folder: str
) -> LiveTable:
    """Count messages, answers, correct answers, users and late arrivals per UTC hour of ``sent_at`` and exam part.

    Each message is expanded into two rows that share one deduplication step: one keyed by delivery ID and one by user
    ID. Counting the deduplicated user rows per hour and part gives exact distinct users without keeping a set per hour.
    """
    key = ["hour_start", "part"]
    is_message = F.col("is_message")
    events = attach(feed, get_content_parts(questions, lectures), CONTENT_KEY).select(
        utc_hour("sent_at").alias("hour_start"),
        coalesce_zero("part").alias("part"),
        is_answer().alias("is_answer"),
        is_correct_answer().alias("is_right"),
        (
            F.unix_micros("received_at") - F.unix_micros("sent_at") > HOUR_MS * 1000
        ).alias("is_late"),
        F.stack(F.lit(2), F.lit(True), "delivery_id", F.lit(False), "user_id").alias(
            "is_message", "id"
        ),
    )
    hourly_counts = (
        deduplicate_stream(events, [*key, "is_message", "id"])
        .groupBy(*key)
        .agg(
            F.count_if(is_message).alias("messages"),
            F.count_if(is_message & F.col("is_answer")).alias("answers"),
            F.count_if(is_message & F.col("is_right")).alias("correct"),
            F.count_if(~is_message).alias("learners"),
            F.count_if(is_message & F.col("is_late")).alias("late"),
        )
    )
    return LiveTable(hourly_counts, folder, key, mode="update")


def live_model_monitor(scores: DataFrame, log: DataFrame, folder: str) -> LiveTable:
    """Maintain each model's daily score and timeout counts, and its log loss on the scores that have a label.

    A score emits one event when it is served and another when it is joined to its answer, whichever arrives first.
    """
    key = ["model_name", "score_date"]
    label = F.col("label")
    probability = F.col("probability")
    served_df = scores.select(
        "row_id", "model_name", utc_date("scored_at").alias("score_date"), "probability"
    )
    served_df = deduplicate_stream(served_df, ["row_id", "model_name"])
    labels = filter_answers(log).select("row_id", F.col(LABEL).alias("label"))
    labelled_df = served_df.filter(probability.isNotNull()).join(labels, "row_id")
    events = served_df.unionByName(labelled_df, allowMissingColumns=True)
    measures = {
        "scores": label.isNull().cast("long"),
        "timeouts": probability.isNull().cast("long"),
        "labelled": label.isNotNull().cast("long"),
        "correct": label.cast("long"),
        "claimed": F.when(label.isNotNull(), probability),
        "loss": F.when(
            label.isNotNull(), log_loss_from_probability(probability, label)
        ),
    }

    def merge_totals(batch: DataFrame, table: KeyedTable) -> DataFrame:
        combined = batch.withColumn("changed", F.lit(True)).unionByName(
            table.read().withColumn("changed", F.lit(False))
        )
        totals = combined.groupBy(*key).agg(
            *[F.sum(name).alias(name) for name in measures],
            F.max("changed").alias("changed"),
        )
        return totals.filter("changed").drop("changed")

    def compute_metrics(totals: DataFrame) -> DataFrame:
        numerators = {
            "accuracy": "correct",
            "mean_probability": "claimed",
            "log_loss": "loss",
        }
        averages = [
            F.try_divide(numerator, "labelled").alias(name)
            for name, numerator in numerators.items()
        ]
        return totals.select(*key, "scores", "timeouts", "labelled", *averages)

    return LiveTable(
        events.withColumns(measures).select(*key, *measures),
        folder,
        key,
        update=merge_totals,
        view=compute_metrics,
    )

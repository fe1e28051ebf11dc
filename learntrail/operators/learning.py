"""Answer accuracy by timing, repeat attempts and lecture views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.functions.arrays import stack_columns
from learntrail.functions.numeric import floor_to_step
from learntrail.functions.timing import HOUR_MS
from learntrail.operators.answers import LABEL, is_answer, explode_question_tags
from learntrail.operators.catalog import CONTENT_KEY
from learntrail.operators.history import with_lag, with_time_features
from learntrail.operators.joins import attach
from learntrail.operators.ordering import POSITION, Blocks, Frame, Running, is_owned_row
from learntrail.session import checkpoint, materialize
from learntrail.sources.schemas import LECTURE_CONTENT_TYPE, QUESTION_CONTENT_TYPE

GAP_HOURS = (0, 1, 24, 168, 720)
MAX_ATTEMPT_BUCKET = 5


def accuracy_by_time_buckets(answers: DataFrame) -> DataFrame:
    """Compute accuracy per lag bucket and per elapsed-time bucket, with a baseline from per-question mean accuracy."""
    question_accuracy = checkpoint(
        answers.groupBy("content_id").agg(F.avg(LABEL).alias("ease"))
    )
    enriched = attach(
        with_time_features(with_lag(answers)), question_accuracy, ["content_id"]
    )
    buckets = stack_columns(
        {"lag": F.col("lag_bucket"), "elapsed": F.col("elapsed_bucket")},
        "feature",
        "bucket",
    )
    return (
        enriched.select(LABEL, "ease", buckets)
        .groupBy("feature", "bucket")
        .agg(
            F.count("*").alias("attempts"),
            F.avg(LABEL).alias("accuracy"),
            F.avg("ease").alias("expected"),
        )
    )


def repeat_attempt_curve(answers: DataFrame) -> DataFrame:
    """Compute accuracy on repeated questions by attempt number, previous result and hours since the last attempt."""
    attempts = answers.groupBy("user_id", "content_id", "timestamp").agg(
        F.min_by(LABEL, "row_id").alias(LABEL)
    )
    blocks = Blocks(materialize(attempts), ["user_id", "content_id"], "timestamp")
    gap_hours = (F.col("timestamp") - F.lag("timestamp").over(blocks.ordered)) / HOUR_MS
    repeat_attempts = (
        blocks.numbered(lead_in=1)
        .withColumns(
            {"previous_correct": F.lag(LABEL).over(blocks.ordered), "hours": gap_hours}
        )
        .filter(is_owned_row() & (F.col(POSITION) > 0))
    )
    return repeat_attempts.groupBy(
        F.least(F.col(POSITION) + 1, F.lit(MAX_ATTEMPT_BUCKET))
        .cast("int")
        .alias("attempt_no"),
        "previous_correct",
        floor_to_step(F.col("hours"), GAP_HOURS).alias("gap_hours"),
    ).agg(
        F.count("*").alias("attempts"),
        F.count_distinct("user_id").alias("learners"),
        F.avg(LABEL).alias("accuracy"),
    )


def compute_lecture_effect(
    log: DataFrame, questions: DataFrame, lectures: DataFrame
) -> DataFrame:
    """Compute accuracy on each skill before and after the user watched a lecture on it.

    Views and answers are sorted together per user and skill, so each answer is matched only to the latest prior view.
    """
    question_tags = explode_question_tags(questions).withColumn(
        "content_type_id", F.lit(QUESTION_CONTENT_TYPE)
    )
    lecture_tags = lectures.select(
        F.col("lecture_id").alias("content_id"),
        "tag",
        F.lit(LECTURE_CONTENT_TYPE).alias("content_type_id"),
    )
    events = attach(log, question_tags.unionByName(lecture_tags), CONTENT_KEY, "inner")
    latest_view = Running(F.max, F.when(~is_answer(), F.col("timestamp")), Frame.BELOW)
    answers = (
        Blocks(events, ["user_id", "tag"], "timestamp", "row_id")
        .scan(viewed_at=latest_view)
        .filter(is_answer())
    )
    return answers.groupBy("tag", F.col("viewed_at").isNotNull().alias("watched")).agg(
        F.count("*").alias("attempts"),
        F.avg(LABEL).alias("accuracy"),
        F.avg((F.col("timestamp") - F.col("viewed_at")) / HOUR_MS).alias(
            "mean_hours_since"
        ),
    )

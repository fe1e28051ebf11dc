"""Features of bundles (rows shown to a user together): time since the previous bundle and feedback from the next."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.answers import (
    PRIOR_ELAPSED,
    PRIOR_EXPLAINED,
    is_answer,
    is_correct_answer,
    filter_answers,
)
from learntrail.operators.joins import salted_join
from learntrail.operators.ordering import (
    BLOCK,
    Blocks,
    Frame,
    Running,
    build_user_blocks,
)
from learntrail.session import materialize

BUNDLE_KEY = ["user_id", "timestamp", "task_container_id"]
PRIOR_COLUMNS = [PRIOR_ELAPSED, PRIOR_EXPLAINED]
FEEDBACK_COLUMNS = ["question_elapsed_time", "question_had_explanation"]
BUNDLE_FEATURES = ["time_lag", *FEEDBACK_COLUMNS]


def first_row_values(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for a group's lowest ``row_id`` and that row's ``columns``, including nulls."""
    return [
        F.min("row_id").alias("row_id"),
        *[F.min_by(name, "row_id").alias(name) for name in columns],
    ]


def aggregate_bundles(
    log: DataFrame, columns: Sequence[str] = ("content_type_id", *PRIOR_COLUMNS)
) -> DataFrame:
    """Return each bundle's first ``row_id``, that row's ``columns``, and row, answer and correct answer counts."""
    return log.groupBy(*BUNDLE_KEY).agg(
        *first_row_values(columns),
        F.count("*").alias("n_rows"),
        F.count_if(is_answer()).alias("answers"),
        F.count_if(is_correct_answer()).alias("correct"),
    )


def compute_bundle_time_lag(log: DataFrame) -> DataFrame:
    """Return the milliseconds from the user's previous bundle to each bundle, including lectures; 0 for the first."""
    return _compute_bundle_features(log).select(*BUNDLE_KEY, "time_lag")


def compute_bundle_feedback(log: DataFrame) -> DataFrame:
    """Return each answer bundle's elapsed time and explanation flag, taken from the user's next answer bundle.

    These are look-ahead values, so using them to predict the bundle's own labels would cause data leakage.
    """
    return _compute_bundle_features(filter_answers(log)).select(
        *BUNDLE_KEY, *FEEDBACK_COLUMNS
    )


def attach_bundle_features(log: DataFrame) -> DataFrame:
    """Add the :func:`compute_bundle_time_lag` and :func:`compute_bundle_feedback` columns to every row.

    This normally takes one shuffle and no join. If a single timestamp has too many rows for one task, the bundles are
    aggregated first and joined back with a salted join.
    """
    blocks = build_user_blocks(log)
    if blocks.crowded:
        features = compute_bundle_time_lag(log).join(
            compute_bundle_feedback(log), BUNDLE_KEY, "left"
        )
        return salted_join(log, features, BUNDLE_KEY, "left", "row_id").select(
            *log.columns, *BUNDLE_FEATURES
        )
    return _with_bundle_features(blocks).select(*log.columns, *BUNDLE_FEATURES)


def _compute_bundle_features(log: DataFrame) -> DataFrame:
    first_rows = log.groupBy(*BUNDLE_KEY).agg(
        *first_row_values(["content_type_id", *PRIOR_COLUMNS])
    )
    return _with_bundle_features(build_user_blocks(materialize(first_rows)))


def _with_bundle_features(blocks: Blocks) -> DataFrame:
    """Add the bundle features. Assumes that no bundle spans multiple blocks."""
    feedback = F.when(is_answer(), F.struct("timestamp", "row_id", *PRIOR_COLUMNS))
    df = blocks.carry(
        _time_before=Running(F.max, "timestamp", Frame.BEFORE),
        _report_after=Running(F.min, feedback, Frame.AFTER),
    )

    bundle_window = Window.partitionBy(
        "user_id", BLOCK, "timestamp", "task_container_id"
    )
    previous_time = F.coalesce(F.lag("timestamp").over(blocks.ordered), "_time_before")
    df = df.withColumn("_row_lag", F.col("timestamp") - previous_time)
    df = df.withColumns(
        {
            "time_lag": coalesce_zero(
                F.min_by("_row_lag", "row_id").over(bundle_window)
            ),
            "_first_answer": F.min(F.when(is_answer(), F.col("row_id"))).over(
                bundle_window
            ),
        }
    )

    # In reverse order, each bundle's first answer sorts last, so its feedback fills the previous bundle in time.
    is_first_answer = F.col("row_id") == F.col("_first_answer")
    reverse_window = blocks.whole.orderBy(
        F.desc("timestamp"), F.desc("_first_answer"), is_first_answer
    )
    next_feedback = F.last(F.when(is_first_answer, feedback), ignorenulls=True).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    df = df.withColumn(
        "_report",
        F.when(
            F.col("_first_answer").isNotNull(),
            F.coalesce(next_feedback, "_report_after"),
        ),
    )
    return df.withColumns(
        {
            target: F.col("_report")[source]
            for target, source in zip(FEEDBACK_COLUMNS, PRIOR_COLUMNS)
        }
    )

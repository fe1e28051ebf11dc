"""Data quality, drift and leakage checks for the log, holdout and windows. Run them before relying on a model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from learntrail.functions.arrays import stack_columns
from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.answers import LABEL, PRIOR_ELAPSED, is_answer
from learntrail.operators.bundles import PRIOR_COLUMNS
from learntrail.operators.catalog import CONTENT_KEY
from learntrail.operators.history import with_time_features
from learntrail.operators.holdout import TRAIN, VALID
from learntrail.operators.joins import attach, salted_join
from learntrail.operators.ordering import Frame, Running, build_user_blocks
from learntrail.operators.windows import SLOT_GROUP
from learntrail.session import checkpoint
from learntrail.sources.schemas import (
    INTERACTIONS,
    LECTURE_CONTENT_TYPE,
    QUESTION_CONTENT_TYPE,
)


def check_log_quality(
    log: DataFrame, questions: DataFrame, lectures: DataFrame
) -> DataFrame:
    """Return the number of failing rows, the number of affected users and the lowest failing ``row_id`` per check."""
    content = questions.select(
        F.lit(QUESTION_CONTENT_TYPE), "question_id", "correct_answer"
    ).union(lectures.select(F.lit(LECTURE_CONTENT_TYPE), "lecture_id", F.lit(None)))
    catalog = content.toDF(*CONTENT_KEY, "correct_answer").withColumn(
        "listed", F.lit(True)
    )
    enriched_log = attach(_with_user_context(log), catalog, CONTENT_KEY)

    is_unknown = F.col("listed").isNull()
    matches_correct_answer = F.col("user_answer") == F.col("correct_answer")
    checks = {
        "unknown_question": is_answer() & is_unknown,
        "unknown_lecture": ~is_answer() & is_unknown,
        "label_mismatch": is_answer() & ((F.col(LABEL) == 1) != matches_correct_answer),
        "double_submission": F.col("row_id") > F.col("first_copy"),
        "late_row": F.col("row_id") > F.col("first_later_row"),
        "bundle_conflict": is_answer()
        & (F.struct(*PRIOR_COLUMNS) != F.col("bundle_priors")),
        "missing_elapsed": is_answer()
        & F.col(PRIOR_ELAPSED).isNull()
        & (F.col("timestamp") > F.col("started_at")),
    }
    violations = enriched_log.select(
        "row_id", "user_id", stack_columns(checks, "check_name", "hit")
    ).filter("hit")
    counts = violations.groupBy("check_name").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("user_id").alias("n_users"),
        F.min("row_id").alias("first_row_id"),
    )
    all_checks = _names_to_df(log.sparkSession, list(checks), "check_name")
    return all_checks.join(counts, "check_name", "left").fillna(
        0, ["n_rows", "n_users"]
    )


def compute_split_drift(answers: DataFrame) -> DataFrame:
    """Per feature, compute the train/validation total variation distance and count values unseen in training.

    ``answers`` must have ``split``, ``part`` and ``lag_minutes`` columns.
    """
    features = {
        "question": F.col("content_id"),
        "part": coalesce_zero("part"),
        "lag": F.col("lag_bucket"),
        "elapsed": F.col("elapsed_bucket"),
        "label": F.col(LABEL),
    }
    counts = checkpoint(
        with_time_features(answers)
        .select("split", stack_columns(features, "feature", "value"))
        .groupBy("feature", "value")
        .agg(
            *[F.count_if(F.col("split") == name).alias(name) for name in (TRAIN, VALID)]
        )
    )
    split_sizes = (
        counts.filter(F.col("feature") == "label")
        .agg(coalesce_zero(F.sum(TRAIN)), coalesce_zero(F.sum(VALID)))
        .first()
    )
    train_share, valid_share = (
        F.try_divide(name, F.lit(size))
        for name, size in zip((TRAIN, VALID), split_sizes)
    )
    is_unseen = F.col(TRAIN) == 0
    drift = counts.groupBy("feature").agg(
        (F.sum(F.abs(train_share - valid_share)) / 2).alias("distance"),
        F.count_if(is_unseen).alias("unseen_values"),
        F.sum(F.when(is_unseen, F.col(VALID))).alias("unseen_rows"),
    )
    all_features = _names_to_df(answers.sparkSession, list(features), "feature")
    return all_features.join(drift, "feature", "left").fillna(
        0, ["unseen_values", "unseen_rows"]
    )


def measure_simultaneous_leakage(slots: DataFrame) -> DataFrame:
    """Per part, measure how often a slot's shifted response has the same timestamp, and how often the labels agree."""
    window = Window.partitionBy(*SLOT_GROUP).orderBy("pos")
    flag_sources = {"exposed": "timestamp", "agrees": LABEL}
    flagged_slots = slots.withColumns(
        {
            name: F.col(source) == F.lag(source).over(window)
            for name, source in flag_sources.items()
        }
    )
    is_exposed = F.col("exposed")
    label_agreement = F.col("agrees").cast("int")
    return (
        flagged_slots.filter(F.col("pos") > 0)
        .groupBy(coalesce_zero("part").alias("part"))
        .agg(
            F.count("*").alias("slots"),
            F.count_if(is_exposed).alias("exposed"),
            F.avg(F.when(is_exposed, label_agreement)).alias("exposed_agreement"),
            F.avg(F.when(~is_exposed, label_agreement)).alias("other_agreement"),
        )
    )


def _with_user_context(log: DataFrame) -> DataFrame:
    """Add the per-user aggregates that the checks need. Takes one shuffle unless a timestamp is skewed."""
    blocks = build_user_blocks(log)

    def with_first_value(
        df: DataFrame, group_columns: Sequence[str], value: Column, name: str
    ) -> DataFrame:
        """Add ``value`` from the row with the lowest ``row_id`` per user and ``group_columns``."""
        first_value = F.min_by(value, "row_id")
        if not blocks.crowded:
            return df.withColumn(
                name,
                first_value.over(Window.partitionBy(*blocks.partition, *group_columns)),
            )
        # Wrap the join key in a struct to make the join null-safe.
        join_key = F.struct("user_id", *group_columns).alias("_group")
        first_values = log.groupBy(join_key).agg(first_value.alias(name))
        return salted_join(
            df.select("*", join_key), first_values, ["_group"], "inner", "row_id"
        ).drop("_group")

    df = blocks.scan(
        first_later_row=Running(F.min, "row_id", Frame.ABOVE),
        started_at=Running(F.min, F.when(is_answer(), F.col("timestamp")), Frame.ALL),
    )
    bundle_columns = ["timestamp", "task_container_id", "content_type_id"]
    other_columns = [
        name
        for name in INTERACTIONS
        if name not in ("row_id", "user_id", *bundle_columns)
    ]
    df = with_first_value(
        df, [*bundle_columns, *other_columns], F.col("row_id"), "first_copy"
    )
    return with_first_value(
        df, bundle_columns, F.struct(*PRIOR_COLUMNS), "bundle_priors"
    )


def _names_to_df(spark: SparkSession, names: Sequence[str], column: str) -> DataFrame:
    return spark.tvf.explode(F.lit(list(names))).toDF(column)

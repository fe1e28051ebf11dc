"""Data profiling jobs for the interaction log: column statistics, distinct user counts and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrail.operators import profile
from learntrail.operators.answers import (
    LABEL,
    PRIOR_ELAPSED,
    PRIOR_EXPLAINED,
    filter_answers,
    reserve_token_ids,
)
from learntrail.operators.audit import check_log_quality
from learntrail.operators.bundles import FEEDBACK_COLUMNS, attach_bundle_features
from learntrail.plans.inputs import read_answers, read_parts, with_part
from learntrail.session import materialize
from learntrail.sources.schemas import INTERACTIONS
from learntrail.sources.tables import read_table

NUMERIC_COLUMNS = [
    *(name for name in INTERACTIONS if name != PRIOR_EXPLAINED),
    "time_lag",
    "question_id",
    "part",
]
CODED_COLUMNS = ["content_type_id", "user_answer", LABEL, PRIOR_EXPLAINED]
SKETCHED_COLUMNS = [
    "timestamp",
    "user_id",
    "content_id",
    "task_container_id",
    PRIOR_ELAPSED,
]


def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics, including quartiles, for the numeric columns of the preprocessed answers."""
    interactions = read_table(spark, data_dir, "interactions")
    # Materialize only time_lag, since it is the only column that requires a shuffle.
    time_lags = materialize(
        filter_answers(attach_bundle_features(interactions)).select("time_lag")
    )
    answers = reserve_token_ids(with_part(filter_answers(interactions), data_dir))
    return profile.describe_numeric(
        answers.unionByName(time_lags, allowMissingColumns=True), NUMERIC_COLUMNS
    )


def profile_categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of the explanation flags and the question elapsed time."""
    answers = attach_bundle_features(read_answers(spark, data_dir))
    return profile.describe_categorical(answers, [PRIOR_EXPLAINED, *FEEDBACK_COLUMNS])


def distinct_code_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts, including nulls, for the coded categorical columns of the answers."""
    return profile.count_values_by_column(read_answers(spark, data_dir), CODED_COLUMNS)


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the answers in a single scan, using approximate quantiles and distinct counts."""
    return profile.describe_approximately(
        read_answers(spark, data_dir), SKETCHED_COLUMNS
    )


def approx_learner_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users per question, per exam part and overall."""
    return profile.estimate_distinct_learners(
        read_answers(spark, data_dir), read_parts(spark, data_dir)
    )


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows that violate training assumptions: referential integrity, time order, uniqueness and consistency."""
    return check_log_quality(
        *[
            read_table(spark, data_dir, name)
            for name in ("interactions", "questions", "lectures")
        ]
    )

"""Jobs that transform the raw log and catalogs into model input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrail.operators import catalog
from learntrail.operators.answers import LABEL, filter_answers, reserve_token_ids
from learntrail.operators.bundles import (
    BUNDLE_FEATURES,
    BUNDLE_KEY,
    PRIOR_COLUMNS,
    attach_bundle_features,
    compute_bundle_feedback,
    compute_bundle_time_lag,
    aggregate_bundles,
)
from learntrail.operators.questions import question_stats
from learntrail.plans.inputs import with_part
from learntrail.session import resolve_output_folder
from learntrail.sources.store import publish
from learntrail.sources.tables import read_table


def prepare_answer_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``answers``: one row per answer with model input ids, time lag, elapsed time and explanation flag."""
    answers = filter_answers(
        attach_bundle_features(read_table(spark, data_dir, "interactions"))
    )
    encoded = reserve_token_ids(with_part(answers, data_dir))
    table = encoded.withColumnsRenamed(
        {"content_id": "input_id", "part": "category_id"}
    ).select(
        "row_id",
        *BUNDLE_KEY,
        "input_id",
        "category_id",
        "user_answer",
        LABEL,
        *PRIOR_COLUMNS,
        *BUNDLE_FEATURES,
    )
    return publish(table, f"{resolve_output_folder(spark, output_dir)}/answers")


def encode_content_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``content_ids``, a shared id space for questions and lectures, and the ``compact_log`` that uses it."""
    folder = resolve_output_folder(spark, output_dir)
    content_ids = catalog.build_content_catalog(
        read_table(spark, data_dir, "questions"),
        read_table(spark, data_dir, "lectures"),
    )
    compact_log = catalog.build_compact_log(
        read_table(spark, data_dir, "interactions"),
        publish(content_ids, f"{folder}/content_ids"),
    )
    return publish(compact_log, f"{folder}/compact_log")


def question_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``encoded_questions``: dense ids, padded tag lists, difficulty and popularity."""
    stats = question_stats(read_table(spark, data_dir, "interactions"))
    encoded = catalog.build_question_catalog(
        read_table(spark, data_dir, "questions"), stats
    )
    return publish(
        encoded, f"{resolve_output_folder(spark, output_dir)}/encoded_questions"
    )


def lecture_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``encoded_lectures``: dense encodings of the lecture id, tag and type."""
    encoded = catalog.build_lecture_catalog(read_table(spark, data_dir, "lectures"))
    return publish(
        encoded, f"{resolve_output_folder(spark, output_dir)}/encoded_lectures"
    )


def bundle_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the log to one row per bundle, with its first row's values and its row, answer and correct counts."""
    return aggregate_bundles(
        read_table(spark, data_dir, "interactions")
    ).withColumnRenamed("row_id", "first_row_id")


def bundle_time_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag in milliseconds between each bundle and the user's previous one, including lectures."""
    return compute_bundle_time_lag(read_table(spark, data_dir, "interactions"))


def bundle_feedback_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question bundle's elapsed time and whether its explanation was viewed."""
    return compute_bundle_feedback(read_table(spark, data_dir, "interactions"))

"""Readers for the inputs shared by most jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrail.models.additive import AdditiveModel
from learntrail.operators.answers import attach_question_part, filter_answers
from learntrail.operators.metrics import join_scores_to_answers
from learntrail.sources.tables import read_table, scan_questions, resolve_table_path


def read_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_answers(read_table(spark, data_dir, "interactions"))


def read_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the exam part of each question."""
    return scan_questions(
        spark, resolve_table_path(spark, data_dir, "questions"), ("question_id", "part")
    )


def read_scored_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_scores_to_answers(
        read_table(spark, data_dir, "served_scores"), read_answers(spark, data_dir)
    )


def read_supplied_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    weights = [
        read_table(spark, data_dir, name)
        for name in ("question_weights", "feature_weights")
    ]
    return AdditiveModel(read_parts(spark, data_dir), *weights)


def with_part(answers: DataFrame, data_dir: str) -> DataFrame:
    return attach_question_part(answers, read_parts(answers.sparkSession, data_dir))

"""Extract answers from the raw log and encode their ids as model inputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.timing import elapsed_seconds
from learntrail.functions.tokens import (
    PART_OFFSET,
    QUESTION_OFFSET,
    category_id,
    input_id,
    response_id,
    parse_skill_tags,
)
from learntrail.operators.joins import Lookup, attach
from learntrail.sources.schemas import QUESTION_CONTENT_TYPE

LABEL = "answered_correctly"
PRIOR_ELAPSED = "prior_question_elapsed_time"
PRIOR_EXPLAINED = "prior_question_had_explanation"
TOKEN_OFFSETS = {
    "content_id": QUESTION_OFFSET,
    "question_id": QUESTION_OFFSET,
    "part": PART_OFFSET,
}


def is_answer() -> Column:
    return F.col("content_type_id") == QUESTION_CONTENT_TYPE


def is_correct_answer() -> Column:
    return is_answer() & (F.col(LABEL) == 1)


def filter_answers(log: DataFrame) -> DataFrame:
    """Keep only answer rows. Lecture ids overlap question ids, so apply this before any join on ``content_id``."""
    return log.filter(is_answer())


def build_question_part_lookup(questions: DataFrame) -> Lookup:
    return Lookup(
        questions.select(
            F.col("question_id").alias("content_id"), "question_id", "part"
        ),
        ["content_id"],
    )


def attach_question_part(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Add ``question_id`` and ``part``; both are null for questions missing from the catalog."""
    return build_question_part_lookup(questions).attach(answers)


def explode_question_tags(questions: DataFrame) -> DataFrame:
    """Explode the question catalog to one row per ``content_id`` and distinct ``tag``."""
    tags = F.explode(F.array_distinct(parse_skill_tags("tags")))
    return questions.select(F.col("question_id").alias("content_id"), tags.alias("tag"))


def explode_answers_by_tag(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Return one row per answer and distinct ``tag`` of its question."""
    return attach(answers, explode_question_tags(questions), ["content_id"], "inner")


def reserve_token_ids(
    df: DataFrame, offsets: Mapping[str, int] = TOKEN_OFFSETS
) -> DataFrame:
    """Offset the id columns to reserve 0 for padding and 1 for the start token."""
    return df.withColumns(
        {name: F.col(name) + offset for name, offset in offsets.items()}
    )


def with_model_inputs(answers: DataFrame) -> DataFrame:
    """Add ``input_id``, ``category_id``, ``result_id`` and ``elapsed_time`` in seconds. Requires a ``part`` column."""
    id_columns = {
        "input_id": input_id(),
        "category_id": category_id(),
        "result_id": response_id(F.col(LABEL)),
    }
    return answers.withColumns(
        id_columns | {"elapsed_time": elapsed_seconds(PRIOR_ELAPSED)}
    )

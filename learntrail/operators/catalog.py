"""Label encoding for the question and lecture catalogs, and the compact log that uses the encoded ids."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.functions.arrays import pad_left
from learntrail.functions.tokens import parse_tags
from learntrail.operators.answers import LABEL
from learntrail.operators.bundles import (
    BUNDLE_FEATURES,
    PRIOR_COLUMNS,
    attach_bundle_features,
)
from learntrail.operators.joins import attach
from learntrail.operators.ordering import POSITION, Blocks
from learntrail.sources.schemas import LECTURE_CONTENT_TYPE, QUESTION_CONTENT_TYPE

CONTENT_KEY = ["content_type_id", "content_id"]


def label_encode(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Encode columns as 0-based indices in sorted value order. ``column_map`` maps each output column to its input."""
    row_count, encoded = df.count(), df
    for output_col, input_col in column_map.items():
        values = Blocks(
            df.select(input_col).dropna().distinct(), [], input_col, max_rows=row_count
        ).numbered()
        encoded = encoded.join(
            values.select(input_col, F.col(POSITION).cast("int").alias(output_col)),
            input_col,
            "left",
        )
    return encoded.select(*df.columns, *column_map)


def left_pad_tags(df: DataFrame, column: str) -> DataFrame:
    """Left-pad the tag arrays in ``column`` with 0 to the maximum array length."""
    max_length = df.agg(F.max(F.size(column))).scalar()
    return df.withColumn(column, pad_left(F.col(column), max_length, F.lit(0)))


def build_question_catalog(questions: DataFrame, stats: DataFrame) -> DataFrame:
    """Return questions with encoded ids, padded tag ids, and difficulty and popularity (both 0 if never answered)."""
    encoded = label_encode(
        left_pad_tags(questions.withColumn("tag_ids", parse_tags("tags")), "tag_ids"),
        {"encoded_question_id": "question_id", "encoded_bundle_id": "bundle_id"},
    )
    metrics = stats.select(
        F.col("content_id").alias("question_id"), "difficulty", "popularity"
    )
    columns = [
        "question_id",
        "encoded_question_id",
        "encoded_bundle_id",
        "correct_answer",
        "part",
        "tag_ids",
    ]
    return (
        encoded.select(*columns)
        .join(metrics, "question_id", "left")
        .fillna(0.0, ["difficulty", "popularity"])
    )


def build_lecture_catalog(lectures: DataFrame) -> DataFrame:
    """Return lectures with a label-encoded id, tag and type."""
    column_map = {
        "encoded_lecture_id": "lecture_id",
        "encoded_tag": "tag",
        "encoded_type": "type_of",
    }
    encoded = label_encode(lectures, column_map)
    return encoded.select(
        "lecture_id", "encoded_lecture_id", "part", "encoded_tag", "encoded_type"
    )


def build_content_catalog(questions: DataFrame, lectures: DataFrame) -> DataFrame:
    """Assign contiguous 0-based ids to all content: questions first, then lectures, each in original id order."""

    def encode_ids(
        catalog: DataFrame, id_col: str, content_type: int, offset: int
    ) -> DataFrame:
        ids = Blocks(catalog.select(id_col), [], id_col).numbered()
        encoded_id = (F.col(POSITION) + offset).cast("int")
        return ids.select(F.lit(content_type), id_col, encoded_id).toDF(
            *CONTENT_KEY, "encoded_content_id"
        )

    encoded_lectures = encode_ids(
        lectures, "lecture_id", LECTURE_CONTENT_TYPE, questions.count()
    )
    return encode_ids(questions, "question_id", QUESTION_CONTENT_TYPE, 0).unionByName(
        encoded_lectures
    )


def get_content_parts(questions: DataFrame, lectures: DataFrame) -> DataFrame:
    """Return the exam ``part`` of every question and lecture."""
    question_parts = questions.select(
        F.lit(QUESTION_CONTENT_TYPE), "question_id", "part"
    )
    return question_parts.union(
        lectures.select(F.lit(LECTURE_CONTENT_TYPE), "lecture_id", "part")
    ).toDF(*CONTENT_KEY, "part")


def attach_content_key(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``encoded_content_id`` from the output of :func:`build_content_catalog`; null for unmatched content."""
    return attach(log, catalog, CONTENT_KEY)


def build_compact_log(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the full log with content id, type and container replaced by an encoded id and bundle features."""
    enriched = attach_content_key(attach_bundle_features(log), catalog)
    return enriched.select(
        "row_id",
        "user_id",
        "timestamp",
        "encoded_content_id",
        "user_answer",
        LABEL,
        *PRIOR_COLUMNS,
        *BUNDLE_FEATURES,
    )

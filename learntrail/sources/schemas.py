"""Schemas of the input tables."""

from __future__ import annotations

from collections.abc import Mapping

# Values of content_type_id.
QUESTION_CONTENT_TYPE = 0
LECTURE_CONTENT_TYPE = 1

INTERACTIONS = {
    "row_id": "bigint",
    "timestamp": "bigint",
    "user_id": "bigint",
    "content_id": "bigint",
    "content_type_id": "int",
    "task_container_id": "bigint",
    "user_answer": "int",
    "answered_correctly": "int",
    "prior_question_elapsed_time": "double",
    "prior_question_had_explanation": "boolean",
}
QUESTIONS = {
    "question_id": "bigint",
    "bundle_id": "bigint",
    "correct_answer": "int",
    "part": "int",
    "tags": "string",
}
LECTURES = {"lecture_id": "bigint", "tag": "int", "part": "int", "type_of": "string"}

TABLES = {
    "interactions": INTERACTIONS,
    "questions": QUESTIONS,
    "lectures": LECTURES,
    "export_lines": {"file_id": "bigint", "line_no": "bigint", "line": "string"},
    "catalog_lines": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "interaction_feed": {
        "delivery_id": "bigint",
        "sent_at": "timestamp",
        "received_at": "timestamp",
        **INTERACTIONS,
    },
    "served_scores": {
        "row_id": "bigint",
        "model_name": "string",
        "probability": "double",
        "scored_at": "timestamp",
    },
    "logit_dumps": {
        "row_id": "bigint",
        "model_name": "string",
        "epoch_no": "int",
        "logits": "array<float>",
        "loss_mask": "array<int>",
        "targets": "array<int>",
    },
    "question_weights": {
        "question_id": "bigint",
        "bias": "double",
        "embedding": "array<double>",
    },
    "feature_weights": {"feature": "string", "code": "int", "weight": "double"},
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())

"""Helpers for building and reading small input tables."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from learntrail.sources.schemas import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<int>": pa.list_(pa.int32()),
    "array<float>": pa.list_(pa.float32()),
    "array<double>": pa.list_(pa.float64()),
}


def make_arrow_table(table_name: str, rows: list) -> pa.Table:
    """Build an Arrow table with the declared schema of ``table_name``. Rows are dicts or tuples in column order."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLES[table_name].items()
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_arrow_table(table_name, rows), data_dir / f"{table_name}.parquet"
        )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def make_answer(
    row_id: int,
    user_id: int,
    timestamp: int,
    content_id: int = 0,
    label: int = 1,
    **overrides,
) -> dict:
    return {
        "row_id": row_id,
        "timestamp": timestamp,
        "user_id": user_id,
        "content_id": content_id,
        "content_type_id": 0,
        "task_container_id": 0,
        "user_answer": 0,
        "answered_correctly": label,
        "prior_question_elapsed_time": None,
        "prior_question_had_explanation": None,
    } | overrides


def read_ordered_answers(data_dir: str) -> pd.DataFrame:
    """Read all answers sorted by user, timestamp and row ID, with ``answered_correctly`` renamed to ``label``."""
    interactions = pd.read_parquet(f"{data_dir}/interactions.parquet").rename(
        columns={"answered_correctly": "label"}
    )
    return (
        interactions[interactions.content_type_id == 0]
        .sort_values(["user_id", "timestamp", "row_id"])
        .reset_index(drop=True)
    )


def read_scored_answers(data_dir: str) -> pd.DataFrame:
    scores = (
        pd.read_parquet(f"{data_dir}/served_scores.parquet")
        .drop_duplicates()
        .dropna(subset="probability")
    )
    return scores.merge(read_ordered_answers(data_dir), on="row_id")

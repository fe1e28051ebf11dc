"""Parse untrusted CSV text into typed rows. Each file has its own header, and a malformed line must not fail the load.

The input has one row per line, with a file ID, a 1-based ``line_no`` and the ``line``. Fields are never quoted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.operators.joins import attach
from learntrail.session import checkpoint
from learntrail.sources import schemas

# Regular expressions that validate raw field values.
SIGNED_INTEGER_PATTERN = "-?[0-9]+"
UNSIGNED_INTEGER_PATTERN = "[0-9]+"
DECIMAL_PATTERN = r"[0-9]+(\.[0-9]+)?"
BOOLEAN_PATTERN = "(?i)true|false"
TEXT_PATTERN = "(?s).+"

NO_HEADER_REASON = "file has no header"


@dataclass(frozen=True)
class Field:
    """The type and validation pattern of a CSV column. An optional field may be empty, which is parsed as null."""

    data_type: str
    pattern: str
    optional: bool = False


LOG_FIELDS = {
    name: Field(data_type, SIGNED_INTEGER_PATTERN)
    for name, data_type in schemas.INTERACTIONS.items()
} | {
    "prior_question_elapsed_time": Field("double", DECIMAL_PATTERN, optional=True),
    "prior_question_had_explanation": Field("boolean", BOOLEAN_PATTERN, optional=True),
}
QUESTION_FIELDS = {
    name: Field(data_type, UNSIGNED_INTEGER_PATTERN)
    for name, data_type in schemas.QUESTIONS.items()
} | {"tags": Field("string", TEXT_PATTERN, optional=True)}
LECTURE_FIELDS = {
    name: Field(data_type, UNSIGNED_INTEGER_PATTERN)
    for name, data_type in schemas.LECTURES.items()
} | {"type_of": Field("string", TEXT_PATTERN)}


def parse_lines(
    lines: DataFrame, file_column: str, fields: Mapping[str, Field]
) -> DataFrame:
    """Parse each non-header line into typed ``fields`` and a rejection ``reason``, which is null for valid lines.

    Each file's header is joined to its lines, so a large file can be parsed in parallel.
    """
    cells = F.split("line", ",")
    header_names = F.transform(cells, _strip)
    headers = lines.filter(F.col("line_no") == 1).select(
        file_column,
        F.size(cells).alias("_width"),
        F.array(
            *[F.array_position(header_names, name).cast("int") - 1 for name in fields]
        ).alias("_places"),
    )
    data_lines = attach(
        lines.filter(F.col("line_no") > 1),
        checkpoint(headers),
        [file_column],
        spread_by="line_no",
    )
    raw_values = {
        f"_{name}": _strip(F.get("_cells", F.col("_places")[index]))
        for index, name in enumerate(fields)
    }
    typed_values = {
        name: _parse_field(F.col(f"_{name}"), field) for name, field in fields.items()
    }

    reason = F.when(F.col("_width").isNull(), NO_HEADER_REASON)
    reason = reason.when(F.array_min("_places") < 0, "header lacks a column")
    reason = reason.when(F.size("_cells") != F.col("_width"), "wrong number of fields")
    for name, field in fields.items():
        is_empty_optional = (F.col(f"_{name}") == "") & F.lit(field.optional)
        reason = reason.when(F.col(name).isNull() & ~is_empty_optional, f"bad {name}")
    parsed_df = (
        data_lines.withColumn("_cells", cells)
        .withColumns(raw_values)
        .withColumns(typed_values)
    )
    return parsed_df.select(
        file_column, "line_no", "line", *fields, reason.alias("reason")
    )


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(" \r"))


def _parse_field(text: Column, field: Field) -> Column:
    return F.when(
        text.rlike(rf"\A(?:{field.pattern})\z"), text.try_cast(field.data_type)
    )

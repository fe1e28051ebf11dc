"""Token id encoding for the sequence models, and skill tag parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from learntrail.functions.arrays import drop_last

# Every vocabulary reserves 0 for padding and 1 for the start token; actual values are offset past both.
PAD_ID = 0
START_ID = 1
QUESTION_OFFSET = 2
PART_OFFSET = 1
RESPONSE_OFFSET = 2
# Sentinel timestamp that sorts before every answer.
START_TIME = -1

_TAG_PATTERN = r"(?<!\S)[0-9]{1,9}(?!\S)"


def input_id(content_id: str = "content_id") -> Column:
    return F.col(content_id) + QUESTION_OFFSET


def category_id(part: str = "part") -> Column:
    """Encode an exam part as a token id, or ``PAD_ID`` if the question is not in the catalog."""
    return F.coalesce(F.col(part) + PART_OFFSET, F.lit(PAD_ID))


def response_id(label: Column) -> Column:
    """Encode a label as a token id, or ``START_ID`` if it is null."""
    return F.coalesce(label + RESPONSE_OFFSET, F.lit(START_ID))


def shift_responses(response_ids: Column) -> Column:
    """Shift a window's response ids right by one and prepend ``START_ID``, to prevent label leakage."""
    return F.concat(F.array(F.lit(START_ID)), drop_last(response_ids))


def parse_skill_tags(tags: Column | str) -> Column:
    """Parse a tag list into integers, preserving order. Tokens other than 1 to 9 ASCII digits are ignored."""
    return F.regexp_extract_all(
        F.coalesce(tags, F.lit("")), F.lit(_TAG_PATTERN), 0
    ).cast("array<int>")


def parse_tags(tags: Column | str) -> Column:
    """Parse a tag list into embedding ids, adding one to each skill number to reserve 0 for padding."""
    return F.transform(parse_skill_tags(tags), lambda tag: tag + 1)

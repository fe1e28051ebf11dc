"""Array helpers."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType


def literal_array(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal that is sent to the JVM in a single call. Pass struct elements as tuples."""
    if isinstance(element_type, StructType):
        values = [dict(zip(element_type.names, value)) for value in values]
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def pad_right(array: Column, length: int, pad_value: Column) -> Column:
    return F.concat(array, F.array_repeat(pad_value, length - F.size(array)))


def pad_left(array: Column, length: int | Column, pad_value: Column) -> Column:
    return F.concat(F.array_repeat(pad_value, length - F.size(array)), array)


def drop_last(array: Column) -> Column:
    return F.slice(array, 1, F.size(array) - 1)


def take_last(array: Column, count: int) -> Column:
    return F.slice(array, F.greatest(F.size(array) - count + 1, F.lit(1)), count)


def index_range(stop: Column) -> Column:
    """Return the integers in ``[0, stop)``. Unlike ``sequence``, the result can be empty."""
    return F.slice(F.sequence(F.lit(0), stop), 1, stop)


def collect_sorted(*columns: str | Column) -> Column:
    """Aggregate a group of bounded size into an array of structs, sorted by the leading columns."""
    return F.sort_array(F.collect_list(F.struct(*columns)))


def stack_columns(
    columns: Mapping[str | int, Column], key_col: str, value_col: str
) -> Column:
    """Unpivot ``columns`` into one row per entry, with its key in ``key_col`` and its value in ``value_col``."""
    return F.inline(
        F.array(
            *[
                F.struct(F.lit(key).alias(key_col), column.alias(value_col))
                for key, column in columns.items()
            ]
        )
    )

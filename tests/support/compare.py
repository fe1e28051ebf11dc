"""Helpers for comparing a Spark result with a DuckDB SQL query over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from learntrail.sources.schemas import TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(result_df.toArrow(), run_sql(sql, data_dir))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    sort_columns = [
        f.name
        for f in actual.schema
        if not (pa.types.is_floating(f.type) or pa.types.is_nested(f.type))
    ]
    if sort_columns:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_columns])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        _assert_same_values(
            name, actual[name].combine_chunks(), expected[name].combine_chunks()
        )


def _assert_same_values(name: str, actual: pa.Array, expected: pa.Array) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert actual.value_lengths().equals(
            expected.value_lengths()
        ), f"lengths differ in {name}"
        _assert_same_values(name, actual.flatten(), expected.flatten())
        return
    if pa.types.is_timestamp(actual.type):
        actual = actual.cast(pa.timestamp("us"))
    assert (
        actual.type == expected.type
    ), f"{name} is {actual.type}, expected {expected.type}"
    actual_values, expected_values = (
        values.drop_null().to_numpy(zero_copy_only=False)
        for values in (actual, expected)
    )
    if pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual_values,
            expected_values,
            rtol=1e-9,
            atol=1e-11,
            equal_nan=False,
            err_msg=name,
        )
    else:
        np.testing.assert_array_equal(actual_values, expected_values, err_msg=name)

"""Typed readers for the input tables, from Parquet or from CSV with a header."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from learntrail.sources import files, schemas

_CSV_SUFFIXES = (".csv", ".csv.gz", ".csv.bz2")
# Machine learning datasets often name the interaction log "train".
_TABLE_ALIASES = {"interactions": ("train",)}


def conform_to_schema(
    df: DataFrame, schema: Mapping[str, str], source: str
) -> DataFrame:
    """Select and cast the schema's columns by name. A missing column raises an error instead of being null-filled."""
    actual_columns = set(df.columns)
    missing = [name for name in schema if name not in actual_columns]
    if missing:
        raise ValueError(f"{source} lacks the column(s) {', '.join(missing)}")
    return df.selectExpr(
        *[
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in schema.items()
        ]
    )


def scan(spark: SparkSession, path: str, schema: Mapping[str, str]) -> DataFrame:
    """Read a file or folder as CSV if it has a CSV extension, otherwise as Parquet.

    All CSV files in a folder must have the same header, and a malformed value fails the job. Use
    :mod:`learntrail.sources.csv_lines` for exports that may not meet these requirements.
    """
    if path.rstrip("/").endswith(_CSV_SUFFIXES):
        return conform_to_schema(
            spark.read.csv(path, header=True, enforceSchema=False, mode="FAILFAST"),
            schema,
            path,
        )
    return conform_to_schema(spark.read.parquet(path), schema, path)


def scan_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Read the interaction log, which has one row per question answered or lecture watched."""
    return scan(spark, path, schemas.INTERACTIONS)


def scan_questions(
    spark: SparkSession, path: str, columns: tuple[str, ...] = tuple(schemas.QUESTIONS)
) -> DataFrame:
    """Read the question catalog. Only ``columns`` are required."""
    return scan(spark, path, {name: schemas.QUESTIONS[name] for name in columns})


def scan_lectures(spark: SparkSession, path: str) -> DataFrame:
    """Read the lecture catalog."""
    return scan(spark, path, schemas.LECTURES)


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the table ``name`` in ``data_dir``."""
    for stem, suffix in product(
        (name, *_TABLE_ALIASES.get(name, ())), (".parquet", *_CSV_SUFFIXES)
    ):
        path = f"{data_dir}/{stem}{suffix}"
        if files.exists(spark, path):
            return path
    raise FileNotFoundError(f"{data_dir} holds neither {name}.parquet nor {name}.csv")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in :data:`schemas.TABLES` from a folder."""
    return scan(spark, resolve_table_path(spark, data_dir, name), schemas.TABLES[name])

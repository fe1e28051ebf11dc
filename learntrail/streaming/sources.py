"""File-based streaming sources for the input tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from learntrail.sources import schemas
from learntrail.sources.store import (
    require_latest_version,
    find_latest_version,
    new_version,
)
from learntrail.sources.tables import read_table, resolve_table_path

ROWS_PER_FILE = 100_000


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table_name]))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_table(
    spark: SparkSession, data_dir: str, table_name: str, folder: str, num_batches: int
) -> DataFrame:
    """Replay a stored table as a stream of about ``num_batches`` micro-batches, as in a backfill.

    A micro-batch consists of whole files, so a table with too few files is rewritten into more under ``folder``. The
    rewrite happens only once, so a restarted query sees the same files.
    """
    if num_batches < 1:
        raise ValueError("a replay needs at least one batch")
    path = resolve_table_path(spark, data_dir, table_name)
    df = read_table(spark, data_dir, table_name)
    if not path.endswith(".parquet") or len(df.inputFiles()) < max(num_batches, 2):
        staging_dir = f"{folder}/replay/{table_name}"
        if find_latest_version(spark, staging_dir) is None:
            row_count = df.count()
            file_count = num_batches * (row_count // (num_batches * ROWS_PER_FILE) + 1)
            with new_version(spark, staging_dir) as version:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(row_count / file_count)
                ).parquet(version.path)
        path = require_latest_version(spark, staging_dir).path
        df = spark.read.schema(df.schema).parquet(path)
    return read_folder_stream(
        spark, path, table_name, math.ceil(len(df.inputFiles()) / num_batches)
    )

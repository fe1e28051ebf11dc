"""Shuffle sizing and detection of skewed groups that are too large for one task.

Sampling only affects how the work is partitioned. Every row is processed regardless of what the sample contains.
"""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from learntrail.session import checkpoint, get_target_parallelism

MIN_BLOCK_ROWS_SETTING = "spark.learntrail.minBlockRows"
DEFAULT_MIN_BLOCK_ROWS = 65_536
TASKS_PER_MIN_BLOCK = 16
MAX_TASK_ROWS = 8_000_000
MAX_TASKS = 200_000
BLOCKS_PER_TASK = 8
MAX_BLOCKS = 65_536
SAMPLES_PER_BLOCK = 32
_INITIAL_SAMPLE_ROWS = 12_000


@dataclass(frozen=True)
class Sample:
    """Sampled ``rows``, the number of samples ``per_block`` of work, and the number of ``tasks`` for the full input."""

    rows: list[tuple]
    per_block: int
    tasks: int


def estimate_num_tasks(spark: SparkSession, rows: float) -> int:
    """Estimate a task count that saturates the cluster and fits each task in memory, while avoiding tiny tasks."""
    target_tasks = max(get_target_parallelism(spark), math.ceil(rows / MAX_TASK_ROWS))
    max_useful_tasks = math.ceil(
        TASKS_PER_MIN_BLOCK * rows / _get_min_block_rows(spark)
    )
    return max(min(target_tasks, max_useful_tasks, MAX_TASKS), 1)


def take_sample(df: DataFrame, max_rows: int | None = None) -> Sample:
    """Sample ``df`` in a single scan, skipping the scan if ``max_rows`` shows that it fits in one block.

    A block is a fraction of the average number of rows per task. The sample is capped at roughly
    ``MAX_BLOCKS * SAMPLES_PER_BLOCK`` rows, regardless of the size of ``df``.
    """
    spark = df.sparkSession
    min_block_rows = _get_min_block_rows(spark)
    samples_per_block = min(SAMPLES_PER_BLOCK, min_block_rows)
    if max_rows is not None and max_rows <= min_block_rows:
        return Sample([], samples_per_block, estimate_num_tasks(spark, max_rows))

    fraction = samples_per_block / min_block_rows
    sampled_df = checkpoint(df.sample(fraction=fraction, seed=0))
    rows = sampled_df.coalesce(1).take(_INITIAL_SAMPLE_ROWS)
    num_sampled = len(rows) if len(rows) < _INITIAL_SAMPLE_ROWS else sampled_df.count()
    num_tasks = estimate_num_tasks(spark, num_sampled / fraction)
    target_size = samples_per_block * min(
        BLOCKS_PER_TASK * max(num_tasks, get_target_parallelism(spark)), MAX_BLOCKS
    )
    if num_sampled > len(rows):
        downsampled = sampled_df.sample(
            fraction=min(target_size / num_sampled, 1.0), seed=1
        ).toArrow()
        rows = zip(*[column.to_pylist() for column in downsampled.columns])
    elif num_sampled > target_size:
        rows = random.Random(1).sample(rows, target_size)
    return Sample([tuple(row) for row in rows], samples_per_block, num_tasks)


def _get_min_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_BLOCK_ROWS_SETTING, str(DEFAULT_MIN_BLOCK_ROWS)))

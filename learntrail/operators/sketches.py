"""Table-wide quantile sketches, using two-level aggregation so that no single task has to merge all of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

# Approximate maximum fan-in of either merge level, for up to a million input partitions.
MERGE_GROUPS = 1024


def group_by_partition_bucket(df: DataFrame) -> GroupedData:
    """Group rows by bucketed partition ID. Scan parallelism is preserved; each task shuffles one partial aggregate."""
    return df.groupBy((F.spark_partition_id() % MERGE_GROUPS).alias("_merge_group"))


def merge_quantile_sketches(
    sketch: Column, count: Column, levels: Sequence[float], size: int
) -> Column:
    """Merge KLL sketches of the given ``size`` and return the quantiles at ``levels``.

    ``count`` is the number of values in each sketch. Returns null if all sketches are empty.
    """
    merged = F.kll_merge_agg_double(sketch, size)
    return F.when(
        F.sum(count) > 0, F.kll_sketch_get_quantile_double(merged, F.lit(list(levels)))
    )

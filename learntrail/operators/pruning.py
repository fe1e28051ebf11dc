"""Data skipping for reading a few keys from a large sorted table without a full scan.

A join alone would read every row. A filter on literal ranges is pushed down to the Parquet reader, which skips the row
groups and pages outside those ranges. The filter may return false positives, so the join is still required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.operators.joins import Lookup

MAX_RANGES = 128


def build_range_filter(
    keys_df: DataFrame, key: str, secondary_key: str | None = None
) -> Column:
    """Build a range predicate that matches a superset of the ``key`` values in the materialized ``keys_df``.

    If ``secondary_key`` is given, each row of ``keys_df`` also restricts that column to the range ``low`` to ``high``.
    If there are more than ``MAX_RANGES`` rows, they are merged into at most that many wider ranges.
    """
    secondary_bounds = ["low", "high"] if secondary_key else [F.lit(0), F.lit(0)]
    ranges_df = keys_df.select(key, key, *secondary_bounds).toDF(
        "first", "last", "low", "high"
    )
    count, min_key, max_key = ranges_df.agg(
        F.count("*"), F.min("first"), F.max("last")
    ).first()
    if count <= MAX_RANGES:
        ranges = ranges_df.collect()
    else:
        bucket_width = (max_key - min_key) // MAX_RANGES + 1
        buckets = ranges_df.groupBy(
            F.floor((F.col("first") - float(min_key)) / bucket_width)
        )
        ranges = []
        for _, *bucket_range in sorted(
            buckets.agg(
                F.min("first"), F.max("last"), F.min("low"), F.max("high")
            ).collect()
        ):
            if ranges and bucket_range[0] - ranges[-1][1] <= bucket_width // 2:
                bucket_range = [
                    merge_fn(pair)
                    for merge_fn, pair in zip(
                        (min, max, min, max), zip(bucket_range, ranges.pop())
                    )
                ]
            ranges.append(bucket_range)
    template = "`{key}` >= {0} AND `{key}` <= {1}" + (
        " AND `{inner}` >= {2} AND `{inner}` <= {3}" if secondary_key else ""
    )
    return F.expr(
        " OR ".join(
            template.format(*bounds, key=key, inner=secondary_key) for bounds in ranges
        )
        or "false"
    )


class KeySelection:
    """Filters sorted tables to the distinct ``key`` values in the materialized ``keys_df``, via pruning and a semi join."""

    def __init__(self, keys_df: DataFrame, key: str):
        self.in_range = build_range_filter(keys_df, key)
        self.lookup = Lookup(keys_df, [key])

    def pick(self, df: DataFrame, spread_by: str) -> DataFrame:
        return self.lookup.attach(df.filter(self.in_range), "left_semi", spread_by)

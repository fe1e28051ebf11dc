"""Time features for the models: lag and elapsed time, their buckets, time decay and relative position."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from learntrail.functions.arrays import literal_array
from learntrail.functions.numeric import clamp, int_div, coalesce_zero

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Default model settings: lag and elapsed time caps, attention head size, time decay weight and distance buckets.
MAX_LAG_MINUTES = 1440
MAX_ELAPSED_SECONDS = 300
HEAD_SIZE = 32
DECAY_ALPHA = 2.5
DISTANCE_BUCKETS = 32
MAX_DISTANCE = 100


def elapsed_seconds(milliseconds: Column | str) -> Column:
    """Convert the time spent on a question to seconds, treating null as 0."""
    return coalesce_zero(milliseconds) / 1000


def lag_minutes(
    timestamp: Column, prev_timestamp: Column, cap: int = MAX_LAG_MINUTES
) -> Column:
    """Return the minutes since ``prev_timestamp``, clamped to ``[0, cap]``, or 0 if it is null."""
    return clamp((timestamp - prev_timestamp) / MINUTE_MS, 0.0, cap)


def lag_bucket(minutes: Column) -> Column:
    """Bucket a lag into one-minute buckets below six minutes and ten-minute buckets from there on."""
    return (
        F.when(minutes < 6, F.floor(minutes))
        .otherwise(F.floor((minutes - 1) / 10) + 6)
        .cast("int")
    )


def elapsed_bucket(seconds: Column, cap: int = MAX_ELAPSED_SECONDS) -> Column:
    """Bucket elapsed time into one-second buckets numbered from 1 to ``cap``."""
    return clamp(seconds, 0.0, cap - 1).cast("int") + 1


def numeric_time_features(
    minutes: Column, seconds: Column, cap: int = MAX_ELAPSED_SECONDS
) -> dict[str, Column]:
    """Return lag and elapsed time as continuous features."""
    return {"log_lag": F.log1p(minutes), "elapsed_seconds": clamp(seconds, 0.0, cap)}


def time_features(
    minutes: Column, seconds: Column, cap: int = MAX_ELAPSED_SECONDS
) -> dict[str, Column]:
    """Return lag and elapsed time as both continuous and bucketed features."""
    buckets = {
        "lag_bucket": lag_bucket(minutes),
        "elapsed_bucket": elapsed_bucket(seconds, cap),
    }
    return numeric_time_features(minutes, seconds, cap) | buckets


def time_decay_scale(
    query_time: Column,
    key_time: Column,
    head_size: int = HEAD_SIZE,
    alpha: float = DECAY_ALPHA,
) -> Column:
    """Return the attention score divisor: ``sqrt(head_size)`` plus up to ``alpha`` as the time gap grows from 0."""
    minutes = F.greatest(query_time - key_time, F.lit(0)) / MINUTE_MS
    return math.sqrt(head_size) + alpha - alpha / (minutes + 1)


def distance_bucket_table(
    num_buckets: int = DISTANCE_BUCKETS, max_distance: int = MAX_DISTANCE
) -> list[int]:
    """Build a bucket lookup table for distances from 0 to ``max_distance``; larger distances share the last bucket.

    Half of the buckets hold one distance each and the rest are log-spaced. Boundaries are compared as integer
    powers, because some distances lie exactly on a boundary and a floating-point logarithm could round them down.
    """
    num_exact = num_buckets // 2
    num_log = num_buckets - num_exact
    if not 0 < num_exact < max_distance:
        raise ValueError(
            "need at least two buckets, and a max_distance above half of their number"
        )

    def log_bucket_offset(distance: int) -> int:
        return sum(
            distance**num_log >= max_distance**i * num_exact ** (num_log - i)
            for i in range(1, num_log)
        )

    return [
        min(distance, num_exact) + log_bucket_offset(distance)
        for distance in range(max_distance + 1)
    ]


def relative_position_bucket(
    offset: Column,
    bidirectional: bool = False,
    num_buckets: int = DISTANCE_BUCKETS,
    max_distance: int = MAX_DISTANCE,
) -> Column:
    """Return the log-scale bucket of ``offset``, the key position minus the query position.

    Keys after the query map to bucket 0, or to the upper half of the buckets if ``bidirectional`` is set.
    """
    if bidirectional:
        half = num_buckets // 2
        distance_bucket = relative_position_bucket(
            -F.abs(offset), False, half, max_distance
        )
        return distance_bucket + F.when(offset > 0, half).otherwise(0)
    table = literal_array(
        distance_bucket_table(num_buckets, max_distance), IntegerType()
    )
    return F.when(
        offset.isNotNull(), F.get(table, clamp(-offset, 0, max_distance).cast("int"))
    )


def _floor_to_utc_period(timestamp: Column | str, period_ms: int) -> Column:
    milliseconds = F.unix_millis(timestamp)
    return milliseconds - F.pmod(milliseconds, F.lit(period_ms))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    return F.timestamp_millis(_floor_to_utc_period(timestamp, HOUR_MS))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date, regardless of the session time zone."""
    return F.date_from_unix_date(
        int_div(_floor_to_utc_period(timestamp, DAY_MS), DAY_MS).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month as ``YYYY-MM``."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")

"""Exact order statistics without a global sort or collecting the data onto one node."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.operators.ordering import Blocks, Frame, Running

HISTOGRAM_CELLS = 4096


class _ValueRange(NamedTuple):
    """An inclusive range ``[low, high]`` of a column's values, with the count of values below it."""

    column: str
    low: float
    high: float
    below: int


def values_at_ranks(
    df: DataFrame,
    ranks: Mapping[str, Iterable[int]],
    bounds: Mapping[str, tuple[float, float]],
) -> dict[tuple[str, int], float]:
    """Return the value at each requested 0-based ascending rank of each column, keyed by ``(column, rank)``.

    Only values within the column's ``bounds`` are ranked. Each pass builds a histogram of the unresolved ranges and
    narrows every rank to one bin, so a few scans suffice for any number of rows, and only counts are shuffled.
    """
    resolved = {}
    pending = {
        _ValueRange(column, *map(float, bounds[column]), 0): set(target_ranks)
        for column, target_ranks in ranks.items()
    }
    while pending := {
        value_range: target_ranks
        for value_range, target_ranks in pending.items()
        if target_ranks
    }:
        narrowed = defaultdict(set)
        for value_range, bins in _compute_histograms(df, list(pending)).items():
            target_ranks = sorted(pending[value_range], reverse=True)
            count_below = value_range.below
            for low, high, count in bins:
                while target_ranks and target_ranks[-1] < count_below + count:
                    rank = target_ranks.pop()
                    if low == high or rank in (count_below, count_below + count - 1):
                        resolved[value_range.column, rank] = (
                            low if rank == count_below else high
                        )
                    else:
                        narrowed[
                            _ValueRange(value_range.column, low, high, count_below)
                        ].add(rank)
                count_below += count
            if target_ranks:
                raise ValueError(
                    f"{value_range.column} has no value at rank {target_ranks[0]}"
                )
        pending = narrowed
    return resolved


def _compute_histograms(
    df: DataFrame, ranges: Sequence[_ValueRange]
) -> dict[_ValueRange, list[tuple[float, float, int]]]:
    """Return the min, max and count of each non-empty bin per range. Ranges of the same column must not overlap."""
    columns = list(dict.fromkeys(value_range.column for value_range in ranges))
    value = F.col("value")
    bin_exprs = defaultdict(list)
    for range_index, value_range in enumerate(ranges):
        normalized = (value - value_range.low) / (
            value_range.high - value_range.low or 1.0
        )
        bin_id = (
            F.floor(normalized * (HISTOGRAM_CELLS - 1)) + range_index * HISTOGRAM_CELLS
        )
        bin_exprs[columns.index(value_range.column)].append(
            F.when(value.between(value_range.low, value_range.high), bin_id)
        )
    bin_col = F.coalesce(
        *[
            F.when(F.col("column") == index, F.coalesce(*exprs))
            for index, exprs in bin_exprs.items()
        ]
    )
    values = F.posexplode(
        F.array(*[F.col(name).cast("double") for name in columns])
    ).alias("column", "value")
    grouped = df.select(values).withColumn("cell", bin_col).groupBy("cell")
    histograms = {value_range: [] for value_range in ranges}
    bin_rows = grouped.agg(F.min(value), F.max(value), F.count("*")).collect()
    for bin_id, *stats in sorted(row for row in bin_rows if row.cell is not None):
        histograms[ranges[bin_id // HISTOGRAM_CELLS]].append(tuple(stats))
    return histograms


def compute_exact_quantiles(
    df: DataFrame,
    column_stats: Mapping[str, tuple[int, float, float]],
    probabilities: Sequence[float],
) -> dict[str, list[float | None]]:
    """Compute linearly interpolated quantiles of several columns, given each column's count, minimum and maximum."""
    positions = {
        column: [q * (count - 1) for q in probabilities]
        for column, (count, *_) in column_stats.items()
        if count
    }
    ranks = {
        column: {round_fn(p) for p in targets for round_fn in (math.floor, math.ceil)}
        for column, targets in positions.items()
    }
    values = values_at_ranks(
        df, ranks, {column: column_stats[column][1:] for column in positions}
    )

    def interpolate(column: str, position: float) -> float:
        low = values[column, math.floor(position)]
        high = values[column, math.ceil(position)]
        return low + (position - math.floor(position)) * (high - low)

    quantiles = {column: [None] * len(probabilities) for column in column_stats}
    return quantiles | {
        column: [interpolate(column, position) for position in targets]
        for column, targets in positions.items()
    }


def with_value_ranks(
    counts: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add the rank columns required by :func:`group_quantile`. ``counts`` must have one row per group and value."""
    ranks = {
        "_first_rank": Running(F.sum, weight_col, Frame.BEFORE),
        "_values": Running(F.sum, weight_col, Frame.ALL),
    }
    return Blocks(counts, keys, value_col).scan(**ranks)


def group_quantile(value_col: str, probability: float) -> Column:
    """Aggregate the output of :func:`with_value_ranks` into a group's exact, linearly interpolated quantile."""
    position = probability * (F.col("_values") - 1)
    low = F.max(F.when(F.col("_first_rank") <= F.floor(position), F.col(value_col)))
    high = F.max(F.when(F.col("_first_rank") <= F.ceil(position), F.col(value_col)))
    return low + F.max(position - F.floor(position)) * (high - low)

"""Skew-resistant window computations over groups of any size.

``Window.partitionBy("user_id")`` sends a user's entire history to one task, and one shared account can make up a third
of the log. :class:`Blocks` splits such groups into consecutive ranges (blocks) and partitions by group and block
instead. Cross-block state (a running total, the previous row) is passed through a summary with one row per block.
Normal-sized groups are not split, and in both cases the rows are shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from enum import Enum, auto
from functools import reduce
from itertools import groupby
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from learntrail.functions.arrays import literal_array
from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.skew import Sample, take_sample
from learntrail.session import checkpoint, get_target_parallelism

BLOCK = "_block"
POSITION = "position"
GROUP_SIZE = "group_size"
BLOCK_START = "_block_start"
BLOCK_END = "_block_end"
IS_OWNED = "_own"

_TIEBREAK = "_tie"
# Within a struct, null sorts before every value.
_MIN_TIEBREAK = None
_MAX_TIEBREAK = 2**63 - 1


class Frame(Enum):
    """The window frame of an aggregate, relative to the current row within its group.

    ``BEFORE`` and ``AFTER`` use both the order and tiebreak columns. ``BELOW`` and ``ABOVE`` exclude all rows with the
    same order value as the current row.
    """

    BEFORE = auto()
    AFTER = auto()
    BELOW = auto()
    ABOVE = auto()
    ALL = auto()


@dataclass(frozen=True)
class Running:
    """A running ``F.sum``, ``F.max`` or ``F.min``. Over an empty frame, the sum is 0 and the others are null."""

    aggregate: Callable[[Column], Column]
    value: Column | str
    frame: Frame

    def combine(self, in_block: Column, cross_block: Column) -> Column:
        if self.aggregate is F.sum:
            return coalesce_zero(in_block) + coalesce_zero(cross_block)
        return {F.max: F.greatest, F.min: F.least}[self.aggregate](
            in_block, cross_block
        )


class Blocks:
    """Range-partition ``df`` into blocks, grouped by ``keys`` and sorted by ``order``, then the unique integer ``tiebreak``.

    Rows with equal ``order`` share a block unless there are too many of them, in which case they are split across
    dedicated blocks and ``crowded`` is true. Groups with a null key are never split. A few columns of ``df`` are read
    more than once, so materialize it first if it is expensive to compute. Pass ``max_rows`` to skip sampling a table
    known to be small.

    Attributes:
        rows: ``df`` with the block ID column ``BLOCK``. The ID is 0 for unsplit groups; otherwise it increases in
            sort order and is never shared between groups.
        whole, ordered: unordered and ordered window specifications over one block of one group.
        large: a predicate that matches the groups that were split.
        tasks: the target partition count for the number of rows.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: str,
        tiebreak: str | None = None,
        max_rows: int | None = None,
    ):
        self.keys = list(keys)
        self.order = order
        self.sort_columns = [order, tiebreak] if tiebreak else [order]
        self.partition = [*keys, BLOCK]
        self.whole = Window.partitionBy(*self.partition)
        self.ordered = self.whole.orderBy(*self.sort_columns)

        sort_key = [
            *keys,
            order,
            (F.col(tiebreak) if tiebreak else F.lit(0)).cast("long").alias(_TIEBREAK),
        ]
        sort_key_df = df.select(*sort_key)
        sample = take_sample(sort_key_df, max_rows)
        boundaries, self.crowded = _choose_block_boundaries(sample)
        self.is_cut = bool(boundaries)
        self.tasks = sample.tasks
        self.large = _is_in_groups(
            self.keys,
            {boundary[: len(keys)] for boundary in boundaries},
            sort_key_df.schema,
        )
        self.rows = _with_block_id(
            df, F.when(self.large, F.struct(*sort_key)), boundaries, sort_key_df.schema
        )

    def spread(self, df: DataFrame) -> DataFrame:
        """Repartition by block. Later windows and aggregations that include the block key need no further shuffle."""
        partition_cols = self.partition if self.is_cut else self.keys
        return df.repartition(self.tasks, *partition_cols) if partition_cols else df

    def summary(self, carried: Mapping[str, Running], **totals: Column) -> DataFrame:
        """Return one row per block of each split group, with cross-block ``carried`` aggregates and per-block ``totals``.

        The row count is bounded by the sample size, so the summary can be broadcast.
        """
        block_aggs = [
            agg.aggregate(agg.value).alias(f"_own_{name}")
            for name, agg in carried.items()
        ]
        block_aggs += [total.alias(name) for name, total in totals.items()]
        per_block = (
            self.rows.filter(self.large)
            .groupBy(*self.partition)
            .agg(F.min(self.order).alias("_low"), *block_aggs)
        )
        cross_block_aggs = {
            name: Running(agg.aggregate, f"_own_{name}", agg.frame)
            for name, agg in carried.items()
        }
        return _with_running_aggregates(
            per_block, self.keys, ["_low", BLOCK], cross_block_aggs
        ).select(*self.partition, *carried, *totals)

    def carry(self, **carried: Running) -> DataFrame:
        """Add each aggregate's cross-block value: the part from outside the row's block, or null for unsplit groups."""
        df = self.spread(self.rows)
        if not self.is_cut:
            return df.withColumns(
                {
                    name: F.when(F.lit(False), _to_column(agg.value))
                    for name, agg in carried.items()
                }
            )
        return self._with_summary(df, self.summary(carried))

    def scan(self, **aggregates: Running) -> DataFrame:
        """Add running aggregates computed over each row's entire group."""
        cross_block_aggs = {f"_outside_{name}": agg for name, agg in aggregates.items()}
        df = _with_running_aggregates(
            self.carry(**cross_block_aggs),
            self.partition,
            self.sort_columns,
            aggregates,
        )
        merged = {}
        for (name, agg), carried_col in zip(aggregates.items(), cross_block_aggs):
            is_group_total = agg.frame is Frame.ALL
            merged[name] = (
                F.coalesce(carried_col, name)
                if is_group_total
                else agg.combine(F.col(name), F.col(carried_col))
            )
        return df.withColumns(merged).drop(*cross_block_aggs)

    def numbered(self, lead_in: int = 0, **carried: Running) -> DataFrame:
        """Add each row's 0-based ``POSITION`` in its group, the ``GROUP_SIZE``, and ``carried`` as in :meth:`carry`.

        A block owns the positions from ``BLOCK_START`` (inclusive) to ``BLOCK_END`` (exclusive). It also contains
        copies of the preceding ``lead_in`` rows, so that windows over the block can look back that far. Filter out
        these lookback rows with :func:`is_owned_row` afterwards.
        """
        block_size = F.count("*").over(
            self.ordered.rowsBetween(
                Window.unboundedPreceding, Window.unboundedFollowing
            )
        )
        row_index = F.row_number().over(self.ordered).cast("long") - 1
        if not self.is_cut:
            df = self.carry(**carried).withColumns(
                {POSITION: row_index, GROUP_SIZE: block_size}
            )
            return df.withColumns(
                {BLOCK_START: F.lit(0).cast("long"), BLOCK_END: F.col(GROUP_SIZE)}
            )

        df = self.rows
        summary = self._bounds(carried)
        start = coalesce_zero(BLOCK_START)
        if lead_in:
            summary = checkpoint(summary)
            df = df.unionByName(self._lead_in(summary, lead_in))
        position_cols = {
            POSITION: row_index + F.greatest(start - lead_in, F.lit(0)),
            GROUP_SIZE: F.coalesce(GROUP_SIZE, block_size),
            BLOCK_START: start,
        }
        df = self._with_summary(self.spread(df), summary).withColumns(position_cols)
        return df.withColumn(BLOCK_END, F.coalesce(BLOCK_END, GROUP_SIZE))

    def with_lead_in(self, count: int, **carried: Running) -> DataFrame:
        """Add to each block copies of the ``count`` rows that precede it, with ``IS_OWNED`` set to false.

        If any group was split, ``carried`` is added as in :meth:`carry`.
        """
        owned_df = self.rows.withColumn(IS_OWNED, F.lit(True))
        if not self.is_cut:
            return owned_df
        summary = checkpoint(self._bounds(carried))
        df = owned_df.unionByName(
            self._lead_in(summary, count).withColumn(IS_OWNED, F.lit(False))
        )
        return (
            self._with_summary(df, summary.select(BLOCK, *carried)) if carried else df
        )

    def _with_summary(self, df: DataFrame, summary: DataFrame) -> DataFrame:
        return df.join(F.broadcast(summary.drop(*self.keys)), BLOCK, "left")

    def _bounds(self, carried: Mapping[str, Running]) -> DataFrame:
        one, start = F.lit(1), coalesce_zero(BLOCK_START)
        counts = {
            BLOCK_START: Running(F.sum, one, Frame.BEFORE),
            GROUP_SIZE: Running(F.sum, one, Frame.ALL),
        }
        summary = self.summary({**counts, **carried}, _rows=F.count("*"))
        return summary.withColumns(
            {BLOCK_START: start, BLOCK_END: start + F.col("_rows")}
        ).drop("_rows")

    def _lead_in(self, summary: DataFrame, count: int) -> DataFrame:
        """Return the ``count`` rows that precede each block. They may span several short blocks."""
        bounds = summary.select(*self.partition, BLOCK_START, BLOCK_END)
        reverse_rank = F.row_number().over(
            self.whole.orderBy(*map(F.desc, self.sort_columns))
        )
        tails = (
            self.rows.filter(self.large)
            .withColumn("_from_end", reverse_rank)
            .filter(F.col("_from_end") <= count)
        )
        tails = self._with_summary(tails, bounds).withColumn(
            POSITION, F.col(BLOCK_END) - F.col("_from_end")
        )
        positions = F.sequence(F.col(BLOCK_START) - count, F.col(BLOCK_START) - 1)
        lookback_positions = bounds.select(
            *self.partition, F.explode(positions).alias(POSITION)
        )
        return (
            tails.drop(BLOCK)
            .join(lookback_positions, [*self.keys, POSITION])
            .select(*self.rows.columns)
        )


def build_user_blocks(df: DataFrame, max_rows: int | None = None) -> Blocks:
    """Group log rows into user histories sorted by timestamp, with ties broken by arrival order."""
    return Blocks(df, ["user_id"], "timestamp", "row_id", max_rows)


def is_owned_row() -> Column:
    """Return a predicate that excludes the lookback rows added by :meth:`Blocks.numbered`."""
    return F.col(POSITION) >= F.col(BLOCK_START)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a large group shuffles only ``count`` rows per input partition.
    That optimization only applies up to a threshold; above it, groups are salted and each bucket is limited first.
    """
    spark = df.sparkSession
    if count > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salted_window = Window.partitionBy(
            *keys, F.pmod(F.xxhash64(*df.columns), get_target_parallelism(spark))
        ).orderBy(*order)
        df = df.withColumn("place", F.row_number().over(salted_window)).filter(
            F.col("place") <= count
        )
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= count)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _choose_block_boundaries(sample: Sample) -> tuple[list[tuple], bool]:
    """Return the sorted block start keys for groups that need multiple blocks, and whether any ties were split.

    A boundary is moved before all rows that share its order value. Ties that span several boundaries are instead
    isolated in dedicated blocks and split by tiebreak.
    """
    boundaries, has_split_ties = [], False
    sort_keys = sorted(sort_key for sort_key in sample.rows if None not in sort_key)
    for group, group_rows in groupby(sort_keys, key=lambda sort_key: sort_key[:-2]):
        candidates = list(group_rows)[sample.per_block :: sample.per_block]
        if candidates:
            boundaries.append((*group, _MIN_TIEBREAK, _MIN_TIEBREAK))
        for prefix, ties in groupby(candidates, key=lambda candidate: candidate[:-1]):
            tied_candidates = list(ties)
            boundaries.append((*prefix, _MIN_TIEBREAK))
            if len(tied_candidates) > 1:
                boundaries += [*tied_candidates, (*prefix, _MAX_TIEBREAK)]
                has_split_ties = True
    return boundaries, has_split_ties


def _with_block_id(
    df: DataFrame,
    sort_key: Column,
    boundaries: list[tuple],
    sort_key_schema: StructType,
) -> DataFrame:
    """Add the block ID, the number of boundaries below each row, by binary search with one projection per level."""
    if not boundaries:
        return df.withColumn(BLOCK, F.lit(0))
    result = df.withColumns({BLOCK: F.lit(0), "_place": sort_key})
    for level in reversed(range(len(boundaries).bit_length())):
        step = 1 << level
        pivot = F.get(
            literal_array(boundaries[step - 1 :: 2 * step], sort_key_schema),
            F.col(BLOCK),
        )
        result = result.withColumn(
            BLOCK, 2 * F.col(BLOCK) + F.when(F.col("_place") > pivot, 1).otherwise(0)
        )
    # The explode prevents predicate pushdown: a filter on the block ID would double in size at each projection.
    return result.drop("_place").withColumn(BLOCK, F.explode(F.array(BLOCK)))


def _is_in_groups(
    keys: list[str], groups: set[tuple], sort_key_schema: StructType
) -> Column:
    """Return a predicate matching rows in ``groups``. Its single-column conditions can be pushed down to a scan."""
    if not groups or not keys:
        return F.lit(bool(groups))
    predicates = [
        F.col(key).isin(sorted(set(values))) for key, values in zip(keys, zip(*groups))
    ]
    if len(keys) > 1:
        key_schema = sort_key_schema[: len(keys)]
        predicates.append(
            F.struct(*keys).isin(
                [
                    F.struct(*map(F.lit, group)).cast(key_schema)
                    for group in sorted(groups)
                ]
            )
        )
    return reduce(and_, predicates)


def _with_running_aggregates(
    df: DataFrame,
    partition_cols: Sequence[str],
    sort_columns: Sequence[str],
    aggregates: Mapping[str, Running],
) -> DataFrame:
    """Add running aggregates per partition, using only expanding frames, which Spark evaluates in linear time."""
    base_window = Window.partitionBy(*partition_cols)
    order = sort_columns[0]
    start = Window.unboundedPreceding
    # A "strictly less than" range frame needs an integer column, so other types are dense-ranked first.
    is_integral = isinstance(df.schema[order].dataType, IntegralType)
    range_col = order if is_integral else "_step"
    range_window = base_window.orderBy(range_col)
    windows = {
        Frame.BEFORE: base_window.orderBy(*sort_columns).rowsBetween(start, -1),
        Frame.AFTER: base_window.orderBy(*map(F.desc, sort_columns)).rowsBetween(
            start, -1
        ),
        Frame.BELOW: range_window.rangeBetween(start, -1),
        Frame.ABOVE: base_window.orderBy(F.desc(range_col)).rangeBetween(start, -1),
    }
    # A total is order-independent, so it reuses another aggregate's sort.
    shared_window = next(
        (windows[agg.frame] for agg in aggregates.values() if agg.frame in windows),
        base_window,
    )
    windows[Frame.ALL] = shared_window.rowsBetween(start, Window.unboundedFollowing)

    def build_window_expr(agg: Running) -> Column:
        agg_expr = agg.aggregate(agg.value)
        if agg.aggregate is F.sum and agg.frame is Frame.ABOVE:
            # Subtract from the total to avoid a descending sort.
            return agg_expr.over(windows[Frame.ALL]) - coalesce_zero(
                agg_expr.over(range_window)
            )
        return agg_expr.over(windows[agg.frame])

    ranked_df = (
        df
        if is_integral
        else df.withColumn(range_col, F.dense_rank().over(base_window.orderBy(order)))
    )
    return ranked_df.withColumns(
        {name: build_window_expr(agg) for name, agg in aggregates.items()}
    ).drop("_step")

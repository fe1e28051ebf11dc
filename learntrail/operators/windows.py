"""Split user histories into sliding windows of consecutive answers.

Windows start every ``stride`` answers. A window that would overrun a history is shifted back to align with its end, and
duplicate starts are dropped. Windows come in long format (one row per slot) or array format (one row per window).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from learntrail.functions.arrays import collect_sorted, literal_array
from learntrail.functions.numeric import ceil_div, int_div, coalesce_zero
from learntrail.functions.timing import MAX_LAG_MINUTES, lag_minutes
from learntrail.operators.history import WINDOW_SIZE
from learntrail.operators.ordering import (
    BLOCK,
    BLOCK_END,
    BLOCK_START,
    GROUP_SIZE,
    POSITION,
    build_user_blocks,
)

WINDOW_KEY = ["user_id", "window_start"]
# All slots of a window are in the same block, so grouping by this key avoids an extra shuffle.
SLOT_GROUP = ["user_id", BLOCK, "window_start"]
SEQUENCE_BLOCK_SIZE = 1000


def explode_window_slots(
    answers: DataFrame, size: int = WINDOW_SIZE, stride: int | None = None
) -> DataFrame:
    """Explode answers to long format: one row per window containing them, with ``window_start`` and 0-based ``pos``."""
    stride = size if stride is None else stride
    _validate_window_args(size, stride)
    position = F.col(POSITION)
    length = F.col(GROUP_SIZE)
    tail_start = _tail_start(length, size)
    first_index = ceil_div(F.greatest(position - (size - 1), F.lit(0)), stride)
    last_index = F.when(
        position >= tail_start, _last_window_index(length, size, stride)
    ).otherwise(int_div(position, stride))
    rows = build_user_blocks(answers).numbered(size - 1)
    rows = rows.withColumn(
        "_window",
        F.explode(
            F.when(first_index <= last_index, F.sequence(first_index, last_index))
        ),
    )
    return _filter_owned_slots(
        rows, F.least(F.col("_window") * stride, tail_start), size, answers.columns
    )


def collect_windows(slots: DataFrame, arrays: Mapping[str, str]) -> DataFrame:
    """Collect slots into array format.

    ``arrays`` maps each output array column to its source column. ``GROUP_SIZE`` holds the length of the user's history.
    """
    windows = slots.groupBy(*SLOT_GROUP, GROUP_SIZE).agg(
        collect_sorted("pos", *arrays.values()).alias("_slots")
    )
    return windows.select(
        *WINDOW_KEY,
        GROUP_SIZE,
        *[F.col("_slots")[source].alias(name) for name, source in arrays.items()],
    )


def build_train_windows(
    answers: DataFrame,
    arrays: Mapping[str, str],
    size: int = WINDOW_SIZE,
    stride: int | None = None,
) -> DataFrame:
    """Return one row per window with unpadded ``arrays``, named as in :func:`collect_windows`."""
    return collect_windows(explode_window_slots(answers, size, stride), arrays)


def build_user_sequences(
    answers: DataFrame, arrays: Mapping[str, str], length: int = SEQUENCE_BLOCK_SIZE
) -> DataFrame:
    """Return full histories as aligned arrays, in consecutive chunks of ``length`` answers numbered by ``block_no``."""
    _validate_window_args(length, length)
    rows = build_user_blocks(answers).numbered(length - 1)
    slots = _filter_owned_slots(
        rows, int_div(F.col(POSITION), length) * length, length, answers.columns
    )
    block_no = int_div(F.col("window_start"), length).cast("int")
    return collect_windows(slots, arrays).select(
        "user_id", block_no.alias("block_no"), *arrays
    )


def new_answer_count(size: int, stride: int) -> Column:
    """Return the number of answers in an array-format window that do not appear in any earlier window."""
    start = F.col("window_start")
    step = start - (ceil_div(start, stride) - 1) * stride
    return F.least(
        F.when(start == 0, F.col(GROUP_SIZE)).otherwise(step), F.lit(size)
    ).cast("int")


def with_window_lag(slots: DataFrame, max_lag: int = MAX_LAG_MINUTES) -> DataFrame:
    """Add the ``lag_minutes`` model feature: the time since the previous distinct timestamp within the window."""
    preceding = (
        Window.partitionBy(*SLOT_GROUP)
        .orderBy("timestamp")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return slots.withColumn(
        "lag_minutes",
        lag_minutes(F.col("timestamp"), F.max("timestamp").over(preceding), max_lag),
    )


def with_time_position_ids(
    slots: DataFrame, wraparound: tuple[int, int] | None = None
) -> DataFrame:
    """Add ``position_id``, the 0-based dense rank of the timestamp within the window.

    ``wraparound=(size, timestamp_pad)`` supports models that count time steps circularly over the padded window: a
    padded window whose first timestamp exceeds the padding value then starts at 1.
    """
    by_time = Window.partitionBy(*SLOT_GROUP).orderBy("timestamp")
    position_id = F.dense_rank().over(by_time) - 1
    if wraparound:
        size, timestamp_pad = wraparound
        full_frame = by_time.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        starts_at_one = (F.count("*").over(full_frame) < size) & (
            F.min("timestamp").over(full_frame) > timestamp_pad
        )
        position_id += starts_at_one.cast("int")
    return slots.withColumn("position_id", position_id)


def compute_window_coverage(
    answers: DataFrame, settings: Sequence[tuple[int, int]]
) -> DataFrame:
    """Compute window count, padding and coverage for each ``(size, stride)``, using only history lengths."""
    length, totals = F.col("count"), []
    for size, stride in settings:
        _validate_window_args(size, stride)
        last_index = _last_window_index(length, size, stride)
        window_length = F.least(length, F.lit(size))
        last_step = (
            F.least(last_index * stride, _tail_start(length, size))
            - (last_index - 1) * stride
        )
        extra_covered = F.when(
            last_index > 0,
            (last_index - 1) * min(size, stride) + F.least(last_step, F.lit(size)),
        ).otherwise(0)
        metrics = {
            "windows": last_index + 1,
            "real_slots": (last_index + 1) * window_length,
            "covered": window_length + extra_covered,
        }
        totals.append(
            F.struct(
                *[
                    coalesce_zero(F.sum(value)).alias(name)
                    for name, value in metrics.items()
                ]
            )
        )
    settings_array = literal_array(
        settings, StructType().add("window_size", "integer").add("stride", "integer")
    )
    summary = (
        answers.groupBy("user_id")
        .count()
        .agg(F.array(*totals).alias("totals"), F.sum(length).alias("answers"))
    )
    rows = summary.select("answers", F.posexplode("totals")).select(
        F.get(settings_array, "pos").alias("setting"), "*"
    )
    return rows.select("setting.*", "col.*", "answers").select(
        "window_size",
        "stride",
        "windows",
        "real_slots",
        (F.col("windows") * F.col("window_size") - F.col("real_slots")).alias(
            "padded_slots"
        ),
        "covered",
        (coalesce_zero("answers") - F.col("covered")).alias("uncovered"),
    )


def _validate_window_args(size: int, stride: int) -> None:
    if size < 1 or stride < 1:
        raise ValueError(
            f"window size and stride must be positive, got {size} and {stride}"
        )


def _tail_start(length: Column, size: int) -> Column:
    return F.greatest(length - size, F.lit(0))


def _last_window_index(length: Column, size: int, stride: int) -> Column:
    """Return the 0-based index of a history's last window, which may not reach the end if ``stride > size``."""
    return F.least(
        ceil_div(_tail_start(length, size), stride), int_div(length - 1, stride)
    )


def _filter_owned_slots(
    rows: DataFrame, start: Column, size: int, columns: Sequence[str]
) -> DataFrame:
    """Keep each window only in the block that owns its last answer; the block's lookback rows supply the rest."""
    last_position = F.least(start + size, F.col(GROUP_SIZE)) - 1
    owned = rows.filter(
        (last_position >= F.col(BLOCK_START)) & (last_position < F.col(BLOCK_END))
    )
    pos = (F.col(POSITION) - start).cast("int")
    return owned.select(
        *columns, BLOCK, GROUP_SIZE, start.alias("window_start"), pos.alias("pos")
    )

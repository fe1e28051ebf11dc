"""Point-in-time features computed from a user's history before each answer."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.functions.timing import (
    MAX_LAG_MINUTES,
    elapsed_seconds,
    lag_minutes,
    time_features,
)
from learntrail.operators.answers import LABEL, PRIOR_ELAPSED
from learntrail.operators.ordering import (
    POSITION,
    Frame,
    Running,
    is_owned_row,
    top_n_per_group,
    build_user_blocks,
)

WINDOW_SIZE = 100
NEUTRAL_LABEL = 0.5
VARIANCE_EPSILON = 0.00001
SCALED_TIME_FEATURES = {"lag_z": "log_lag", "elapsed_z": "elapsed_seconds"}

_PREVIOUS_TIME = Running(F.max, "timestamp", Frame.BELOW)


def select_recent_with_lookback(
    answers: DataFrame, is_recent: Column, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Return the recent answers plus up to ``window_size`` preceding answers per user.

    The recent answers must be the last ones in their user's history.
    """
    lookback = top_n_per_group(
        answers.filter(~is_recent),
        ["user_id"],
        [F.desc("timestamp"), F.desc("row_id")],
        window_size,
    )
    return answers.filter(is_recent).unionByName(lookback.drop("place"))


def with_lag(answers: DataFrame, max_lag: int = MAX_LAG_MINUTES) -> DataFrame:
    """Add ``lag_minutes``, the time since the user's latest answer with a strictly earlier timestamp."""
    df = build_user_blocks(answers).scan(_previous=_PREVIOUS_TIME)
    return df.select(
        *answers.columns,
        lag_minutes(F.col("timestamp"), F.col("_previous"), max_lag).alias(
            "lag_minutes"
        ),
    )


def with_time_features(answers: DataFrame) -> DataFrame:
    """Add ``log_lag``, ``elapsed_seconds`` and their buckets. ``answers`` must have a ``lag_minutes`` column."""
    return answers.withColumns(
        time_features(F.col("lag_minutes"), elapsed_seconds(PRIOR_ELAPSED))
    )


def with_history(
    answers: DataFrame,
    window_size: int = WINDOW_SIZE,
    sums: Mapping[str, Column] | None = None,
    sum_windows: Sequence[int] = (),
    mark_repeats: bool = False,
) -> DataFrame:
    """Add features from each answer's history: the preceding ``window_size - 1`` answers, excluding timestamp ties.

    Answers with the same timestamp are excluded because their results are not known when the question is shown. Adds
    ``lag_minutes`` as in :func:`with_lag`, ``previous_label`` (null without history) and ``first_elapsed``, the prior
    elapsed time in seconds of the first answer in the window with the same timestamp.

    Each expression in ``sums`` gets a rolling sum over the history for each size in ``sum_windows``, named
    ``<name>_<size>``. These are differences of cumulative sums, so the cost per answer is independent of window size.

    ``mark_repeats`` adds ``is_repeated``, which flags answers whose previous or next row has the same ``row_id``.
    """
    if not all(1 <= size <= window_size for size in (window_size, *sum_windows)):
        raise ValueError(
            "window sizes must be positive, and none may exceed window_size"
        )
    blocks = build_user_blocks(answers)
    lookback = window_size - 1
    sums = sums or {}
    window = blocks.ordered
    seconds = elapsed_seconds(PRIOR_ELAPSED)

    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    prior_cols = {
        "_time": F.lag("timestamp").over(window),
        "_label": F.lag(LABEL).over(window),
        **{
            f"_{name}": F.sum(value).over(preceding_window)
            for name, value in sums.items()
        },
    }
    matches_prev, matches_next = (
        F.col("row_id").eqNullSafe(shift("row_id").over(window))
        for shift in (F.lag, F.lead)
    )
    flag_cols = {"is_repeated": matches_prev | matches_next} if mark_repeats else {}
    df = blocks.numbered(lookback, _time_outside=_PREVIOUS_TIME).withColumns(
        prior_cols | flag_cols | {"_seconds": seconds}
    )

    # Forward-fill from the first answer at each timestamp so that results do not leak between simultaneous answers.
    is_new_time = ~F.col("timestamp").eqNullSafe(F.col("_time"))
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    filled_cols = {
        f"_known{name}": F.last(F.when(is_new_time, F.col(name)), True).over(
            running_window
        )
        for name in (*prior_cols, "_seconds")
    }
    lagged_sums = {
        f"_{name}_{size}": F.lag(f"_{name}", size - 1).over(window)
        for name in sums
        for size in sum_windows
    }
    boundary_cols = {
        "_opened_at": F.last(F.when(is_new_time, F.col(POSITION)), True).over(
            running_window
        ),
        "_oldest_seconds": F.lag("_seconds", lookback).over(window),
    }
    df = df.withColumns(filled_cols | lagged_sums | boundary_cols).filter(
        is_owned_row()
    )

    def window_extends_past_ties(size: int) -> Column:
        return F.col(POSITION) - F.col("_opened_at") < size - 1

    def rolling_sum(name: str, size: int) -> Column:
        return F.when(
            window_extends_past_ties(size),
            coalesce_zero(f"_known_{name}") - coalesce_zero(f"_{name}_{size}"),
        ).otherwise(0)

    extends_past_ties = window_extends_past_ties(window_size)
    return df.select(
        *answers.columns,
        lag_minutes(
            F.col("timestamp"), F.coalesce("_known_time", "_time_outside")
        ).alias("lag_minutes"),
        F.when(extends_past_ties, F.col("_known_label")).alias("previous_label"),
        F.when(extends_past_ties, F.col("_known_seconds"))
        .otherwise(F.col("_oldest_seconds"))
        .alias("first_elapsed"),
        *[
            rolling_sum(name, size).alias(f"{name}_{size}")
            for name in sums
            for size in sum_windows
        ],
        *flag_cols,
    )


def with_answer_features(
    answers: DataFrame, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add the time features, ``history_size``, and the history's ``last_label`` and ``mean_label``."""
    df = with_history(
        answers, window_size, {"seen": F.lit(1), "right": F.col(LABEL)}, [window_size]
    )
    answer_count = F.col(f"seen_{window_size}")
    correct_count = F.col(f"right_{window_size}")
    return with_time_features(df).withColumns(
        {
            "history_size": answer_count.cast("int"),
            "last_label": F.coalesce("previous_label", F.lit(NEUTRAL_LABEL)),
            "mean_label": F.coalesce(
                F.try_divide(correct_count, answer_count), F.lit(NEUTRAL_LABEL)
            ),
        }
    )


def fit_scaling(df: DataFrame, features: Sequence[str]) -> dict[str, dict[str, float]]:
    """Compute the mean and population variance of each feature."""
    moments = [
        F.struct(F.avg(name).alias("mean"), F.var_pop(name).alias("variance")).alias(
            name
        )
        for name in features
    ]
    return df.agg(*moments).first().asDict(recursive=True)


def standardize_time_features(
    answers: DataFrame, scaling: Mapping[str, Mapping[str, float]]
) -> DataFrame:
    """Add ``lag_z`` and ``elapsed_z``, using training set statistics from :func:`fit_scaling`."""

    def z_score(name: str) -> Column:
        mean, variance = (
            F.lit(scaling[name][moment]).cast("double")
            for moment in ("mean", "variance")
        )
        return (F.col(name) - mean) / F.sqrt(variance + VARIANCE_EPSILON)

    return answers.withColumns(
        {
            scaled_name: z_score(name)
            for scaled_name, name in SCALED_TIME_FEATURES.items()
        }
    )

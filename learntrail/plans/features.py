"""Jobs that derive model features from timing and answer history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.operators import history
from learntrail.operators.answers import LABEL, with_model_inputs
from learntrail.operators.history import (
    SCALED_TIME_FEATURES,
    WINDOW_SIZE,
    with_time_features,
)
from learntrail.operators.holdout import DEFAULT_SPLIT, TRAIN, SplitSource, open_split
from learntrail.operators.updates import build_incremental_histories
from learntrail.operators.windows import (
    WINDOW_KEY,
    with_time_position_ids,
    explode_window_slots,
    with_window_lag,
)
from learntrail.plans.inputs import read_answers, with_part
from learntrail.session import materialize, resolve_output_folder
from learntrail.sources.store import read_report, write_report
from learntrail.sources.tables import read_table

TIME_FEATURES = ["log_lag", "lag_bucket", "elapsed_seconds", "elapsed_bucket"]
_SCALED_COLUMNS = list(SCALED_TIME_FEATURES.values())


def answer_features(
    spark: SparkSession, data_dir: str, *, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Build one feature row per answer for tabular models, without label leakage."""
    features = with_model_inputs(
        with_part(
            history.with_answer_features(read_answers(spark, data_dir), window_size),
            data_dir,
        )
    )
    base_columns = [
        "row_id",
        "user_id",
        F.col(LABEL).alias("label"),
        "input_id",
        "category_id",
    ]
    return features.select(
        *base_columns, *TIME_FEATURES, "history_size", "last_label", "mean_label"
    )


def window_time_features(
    spark: SparkSession, data_dir: str, *, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Compute sequence-model time features per window slot: lag, elapsed time, their buckets and the position id."""
    slots = with_time_position_ids(
        with_window_lag(
            explode_window_slots(read_answers(spark, data_dir), window_size)
        )
    )
    return with_time_features(slots).select(
        *WINDOW_KEY, "pos", "row_id", "lag_minutes", *TIME_FEATURES, "position_id"
    )


def standardized_time_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: SplitSource = DEFAULT_SPLIT,
) -> DataFrame:
    """Standardize each answer's lag and elapsed time with training-set statistics, written to ``time_scaling``."""
    features = materialize(
        _time_features_with_split(spark, data_dir, split).select(
            "row_id", "split", *_SCALED_COLUMNS
        )
    )
    scaling = history.fit_scaling(
        features.filter(F.col("split") == TRAIN), _SCALED_COLUMNS
    )
    write_report(
        spark, f"{resolve_output_folder(spark, output_dir)}/time_scaling", scaling
    )
    return history.standardize_time_features(features, scaling).drop(*_SCALED_COLUMNS)


def scale_new_answers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scaling_dir: str | None = None,
    split: SplitSource = DEFAULT_SPLIT,
) -> DataFrame:
    """Standardize lag and elapsed time for the feed's new and corrected answers with training-set statistics.

    Uses the statistics saved in ``scaling_dir``. If it is omitted, they are first fitted on the log's training split
    and written to ``time_scaling``.
    """
    if scaling_dir is None:
        scaling_dir = f"{resolve_output_folder(spark, output_dir)}/time_scaling"
        train = _time_features_with_split(spark, data_dir, split).filter(
            F.col("split") == TRAIN
        )
        write_report(spark, scaling_dir, history.fit_scaling(train, _SCALED_COLUMNS))
    log, feed = (
        read_table(spark, data_dir, name)
        for name in ("interactions", "interaction_feed")
    )
    feed_answers = history.with_lag(
        build_incremental_histories(log, feed, 1, with_corrections=True)
    ).filter("is_target")
    scaled = history.standardize_time_features(
        with_time_features(feed_answers), read_report(spark, scaling_dir)
    )
    return scaled.select("row_id", "user_id", *SCALED_TIME_FEATURES)


def _time_features_with_split(
    spark: SparkSession, data_dir: str, split: SplitSource
) -> DataFrame:
    answers = read_answers(spark, data_dir)
    return with_time_features(
        open_split(answers, split).split(history.with_lag(answers))
    )

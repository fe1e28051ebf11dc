"""Jobs that create, summarize and validate the time-based train/validation split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.operators import audit
from learntrail.operators.answers import filter_answers
from learntrail.operators.history import with_lag
from learntrail.operators.holdout import (
    DEFAULT_SEED,
    DEFAULT_SPLIT,
    TRAIN,
    Holdout,
    SavedSplit,
    SplitSettings,
    SplitSource,
    VirtualClock,
    estimate_split_cutoffs,
    open_split,
    compute_split_sizes,
)
from learntrail.operators.metrics import auc_from_counts
from learntrail.operators.questions import compute_question_baseline_counts
from learntrail.operators.updates import upsert_log
from learntrail.plans.inputs import read_answers, with_part
from learntrail.session import resolve_output_folder
from learntrail.sources.store import publish, write_report
from learntrail.sources.tables import read_table


def user_time_spans(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each user's answer count, time span and start offset on the shared virtual timeline."""
    return VirtualClock(read_answers(spark, data_dir), seed).spans


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: SplitSettings = DEFAULT_SPLIT,
) -> DataFrame:
    """Publish each answer's split assignment to ``split`` and report the split sizes.

    The output is partitioned so that each split can be read independently. The virtual clock and cutoffs are saved to
    ``saved_split``; downstream jobs accept that path as their ``split`` argument.
    """
    output_path = resolve_output_folder(spark, output_dir)
    answers = read_answers(spark, data_dir)
    holdout = Holdout(answers, split)
    holdout.save(f"{output_path}/saved_split")
    return _publish_split(holdout.assignments(answers), f"{output_path}/split")


def reuse_saved_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    split: SplitSource = DEFAULT_SPLIT,
) -> DataFrame:
    """Upsert the feed into the log, assign splits using the pre-upsert cutoffs and publish ``merged_split``.

    ``split`` is the path of a saved split. If settings are passed instead, the split is first computed from the log
    without the feed and saved to ``saved_split``. Also reports the split sizes.
    """
    output_path = resolve_output_folder(spark, output_dir)
    interactions, feed = (
        read_table(spark, data_dir, name)
        for name in ("interactions", "interaction_feed")
    )
    if isinstance(split, SplitSettings):
        Holdout(filter_answers(interactions), split).save(f"{output_path}/saved_split")
        split = f"{output_path}/saved_split"
    answers_with_split = SavedSplit(spark, split).timed(
        filter_answers(upsert_log(interactions, feed))
    )
    assignments = answers_with_split.select(
        "row_id", "user_id", "virtual_time", "split", "is_epoch_valid"
    )
    return _publish_split(assignments, f"{output_path}/merged_split")


def split_thresholds(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Return the exact cutoff times, the split sizes and the number of validation users unseen in training."""
    answers = read_answers(spark, data_dir)
    return Holdout(answers, split).describe(answers)


def approx_split_thresholds(
    spark: SparkSession, data_dir: str, *, split: SplitSettings = DEFAULT_SPLIT
) -> DataFrame:
    """Estimate the cutoff times with a quantile sketch and return the exact number of answers after each cutoff."""
    return estimate_split_cutoffs(read_answers(spark, data_dir), split)


def split_drift(
    spark: SparkSession, data_dir: str, *, split: SplitSource = DEFAULT_SPLIT
) -> DataFrame:
    """Measure distribution drift between training and validation for questions, parts, timing features and labels."""
    answers = read_answers(spark, data_dir)
    return audit.compute_split_drift(
        with_part(open_split(answers, split).split(with_lag(answers)), data_dir)
    )


def question_mean_baseline(
    spark: SparkSession, data_dir: str, *, split: SplitSource = DEFAULT_SPLIT
) -> DataFrame:
    """Compute the validation Brier score and AUC of a baseline that predicts each question's training accuracy."""
    answers = read_answers(spark, data_dir)
    question_counts = compute_question_baseline_counts(
        open_split(answers, split).split(answers), F.col("split") == TRAIN
    )
    n_correct = F.col("right")
    n_incorrect = F.col("wrong")
    probability = F.col("probability")
    counts_by_probability = question_counts.groupBy("probability").agg(
        F.sum(n_correct).alias("right"),
        F.sum(n_incorrect).alias("wrong"),
        F.sum(F.when(F.col("unseen"), n_correct + n_incorrect)).alias("unseen_rows"),
        F.sum(
            n_correct * (1 - probability) ** 2 + n_incorrect * probability**2
        ).alias("squared_error"),
    )
    return auc_from_counts(counts_by_probability, [], "probability").select(
        F.col("answers").alias("valid_rows"),
        "unseen_rows",
        F.try_divide("squared_error", "answers").alias("brier"),
        "auc",
    )


def _publish_split(assignments: DataFrame, output_path: str) -> DataFrame:
    published = publish(assignments, output_path, ["split", "is_epoch_valid"])
    write_report(
        assignments.sparkSession,
        f"{output_path}_report",
        compute_split_sizes(published).first().asDict(),
    )
    return published

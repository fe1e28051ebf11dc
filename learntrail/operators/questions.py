"""Aggregate statistics for questions and skill tags."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.answers import (
    LABEL,
    explode_answers_by_tag,
    explode_question_tags,
    filter_answers,
)
from learntrail.operators.bundles import attach_bundle_features
from learntrail.operators.ordering import Blocks, Frame, Running, top_n_per_group
from learntrail.operators.quantiles import group_quantile, with_value_ranks
from learntrail.session import checkpoint, materialize

POPULARITY_EXPONENT = 0.25


def difficulty(attempts_col: str = "attempts", correct_col: str = "correct") -> Column:
    """Return the square root of the error rate, or null if there are no attempts."""
    return F.sqrt(1 - F.try_divide(correct_col, attempts_col))


def compute_question_counts(log: DataFrame) -> DataFrame:
    """Count ``attempts`` and ``correct`` answers per answered ``content_id``. Also supports streaming input."""
    return (
        filter_answers(log)
        .groupBy("content_id")
        .agg(F.count("*").alias("attempts"), F.sum(LABEL).alias("correct"))
    )


def with_question_difficulty(counts: DataFrame) -> DataFrame:
    return counts.withColumn("difficulty", difficulty())


def with_question_popularity(counts: DataFrame) -> DataFrame:
    """Add ``popularity``: the fourth root of a question's attempts divided by the maximum over all questions."""
    max_attempts = counts.agg(F.max("attempts")).scalar()
    return counts.withColumn(
        "popularity", F.pow(F.col("attempts") / max_attempts, POPULARITY_EXPONENT)
    )


def with_difficulty_and_popularity(counts: DataFrame) -> DataFrame:
    """Add ``difficulty`` and ``popularity`` to materialized question counts."""
    return with_question_popularity(with_question_difficulty(counts))


def question_stats(log: DataFrame) -> DataFrame:
    """Compute counts, difficulty and popularity for every answered question in a single scan of the log."""
    return with_difficulty_and_popularity(checkpoint(compute_question_counts(log)))


def get_hardest_questions(
    stats: DataFrame, questions: DataFrame, count: int = 10, min_attempts: int = 10
) -> DataFrame:
    """Return the ``count`` hardest catalog questions per part, among those with at least ``min_attempts`` attempts."""
    eligible = stats.filter(F.col("attempts") >= min_attempts).withColumnRenamed(
        "content_id", "question_id"
    )
    with_part = eligible.join(questions.select("question_id", "part"), "question_id")
    return top_n_per_group(
        with_part,
        ["part"],
        [F.desc("difficulty"), F.desc("attempts"), "question_id"],
        count,
    )


def compute_tag_difficulty(
    answers: DataFrame, questions: DataFrame, lectures: DataFrame
) -> DataFrame:
    """Compute question and lecture counts, attempts, distinct users and difficulty per skill tag."""
    question_counts = (
        explode_question_tags(questions)
        .groupBy("tag")
        .agg(F.count("*").alias("n_questions"))
    )
    lecture_counts = lectures.groupBy("tag").agg(F.count("*").alias("n_lectures"))
    answer_counts = (
        explode_answers_by_tag(answers, questions)
        .groupBy("tag")
        .agg(
            F.count("*").alias("attempts"),
            F.sum(LABEL).alias("correct"),
            F.count_distinct("user_id").alias("learners"),
        )
    )
    return with_question_difficulty(
        question_counts.join(lecture_counts, "tag", "left")
        .join(answer_counts, "tag", "left")
        .fillna(0)
    )


def compute_solve_times(answers: DataFrame) -> DataFrame:
    """Compute per-question solve time quantiles, mean times by correctness, and the explanation view rate."""
    had_explanation = F.col("question_had_explanation")
    histogram = (
        attach_bundle_features(answers)
        .groupBy("content_id", (F.col("question_elapsed_time") / 1000).alias("seconds"))
        .agg(
            F.count("*").alias("attempts"),
            F.sum(LABEL).alias("correct"),
            F.count("question_elapsed_time").alias("timed"),
            F.count(had_explanation).alias("flagged"),
            F.count_if(had_explanation).alias("explained"),
        )
    )

    def weighted_mean_seconds(weight: Column) -> Column:
        return F.try_divide(
            F.sum(weight * F.col("seconds")), F.sum(F.when(F.col("timed") > 0, weight))
        )

    ranked = with_value_ranks(
        materialize(histogram), ["content_id"], "seconds", "timed"
    )
    return ranked.groupBy("content_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("timed").alias("timed"),
        group_quantile("seconds", 0.5).alias("median_seconds"),
        group_quantile("seconds", 0.9).alias("p90_seconds"),
        weighted_mean_seconds(F.col("correct")).alias("right_seconds"),
        weighted_mean_seconds(F.col("attempts") - F.col("correct")).alias(
            "wrong_seconds"
        ),
        F.try_divide(F.sum("explained"), F.sum("flagged")).alias("explained_share"),
    )


def analyze_answer_options(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Compute each answer option's selection rate and the accuracy on other questions of the users who select it.

    An incorrect option preferred by the most accurate users suggests an error in the answer key.
    """
    # Pre-aggregate so that each user has at most one row per catalog option, regardless of history length.
    selections = answers.groupBy("user_id", "content_id", "user_answer").agg(
        F.count("*").alias("picks"), F.sum(LABEL).alias("correct")
    )
    user_window = Window.partitionBy("user_id")
    user_question_window = Window.partitionBy("user_id", "content_id")
    selections = selections.withColumns(
        {f"_all_{name}": F.sum(name).over(user_window) for name in ("correct", "picks")}
    )
    other_totals = [
        F.col(f"_all_{name}") - F.sum(name).over(user_question_window)
        for name in ("correct", "picks")
    ]
    other_accuracy = F.col("_outside")
    weighted_accuracy = F.sum(other_accuracy * F.col("picks")) / F.sum(
        F.when(other_accuracy.isNotNull(), F.col("picks"))
    )
    option_stats = (
        selections.withColumn("_outside", F.try_divide(*other_totals))
        .groupBy("content_id", "user_answer")
        .agg(F.sum("picks").alias("picks"), weighted_accuracy.alias("chooser_accuracy"))
    )
    answer_keys = questions.select(
        F.col("question_id").alias("content_id"), "correct_answer"
    )
    return option_stats.join(answer_keys, "content_id", "left").select(
        "content_id",
        "user_answer",
        "picks",
        (F.col("picks") / F.sum("picks").over(Window.partitionBy("content_id"))).alias(
            "share"
        ),
        (F.col("user_answer") == F.col("correct_answer")).alias("is_key"),
        "chooser_accuracy",
    )


def with_running_difficulty(answers: DataFrame) -> DataFrame:
    """Add the question's counts and difficulty over all answers with a strictly smaller ``virtual_time``."""
    prior_counts = Blocks(answers, ["content_id"], "virtual_time", "row_id").scan(
        attempts_before=Running(F.sum, F.lit(1), Frame.BELOW),
        correct_before=Running(F.sum, LABEL, Frame.BELOW),
    )
    return prior_counts.withColumn(
        "difficulty", difficulty("attempts_before", "correct_before")
    )


def compute_question_baseline_counts(
    split_answers: DataFrame, is_training: Column
) -> DataFrame:
    """Return ``right`` and ``wrong`` validation counts and training accuracy for each question in the validation set.

    A question without training answers is flagged ``unseen``, and its ``probability`` falls back to the global accuracy.
    """
    is_correct = F.col(LABEL) == 1
    counts = checkpoint(
        split_answers.groupBy("content_id").agg(
            F.count_if(is_training).alias("attempts"),
            F.count_if(is_training & is_correct).alias("correct"),
            F.count_if(~is_training & is_correct).alias("right"),
            F.count_if(~is_training & ~is_correct).alias("wrong"),
        )
    )
    global_accuracy = counts.agg(
        coalesce_zero(F.try_divide(F.sum("correct"), F.sum("attempts")))
    ).scalar()
    return counts.filter(F.col("right") + F.col("wrong") > 0).select(
        F.coalesce(F.try_divide("correct", "attempts"), global_accuracy).alias(
            "probability"
        ),
        (F.col("attempts") == 0).alias("unseen"),
        "right",
        "wrong",
    )

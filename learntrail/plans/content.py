"""Content analytics jobs for questions, skills and lectures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from learntrail.operators import learning, questions, similarity
from learntrail.operators.answers import LABEL
from learntrail.operators.holdout import DEFAULT_SEED, VirtualClock
from learntrail.plans.inputs import read_answers, read_parts
from learntrail.sources.tables import read_table


def question_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attempts, correct answers, difficulty and popularity for every answered question."""
    return questions.question_stats(read_table(spark, data_dir, "interactions"))


def hardest_questions_by_part(
    spark: SparkSession, data_dir: str, *, count: int = 10, min_attempts: int = 10
) -> DataFrame:
    """Return the hardest questions in each exam part, with their popularity."""
    stats = question_stats(spark, data_dir)
    hardest = questions.get_hardest_questions(
        stats, read_parts(spark, data_dir), count, min_attempts
    )
    return hardest.select(
        "part", "place", "question_id", "attempts", "difficulty", "popularity"
    )


def tag_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute difficulty, learner count and lecture count for each skill tag."""
    catalogs = [read_table(spark, data_dir, name) for name in ("questions", "lectures")]
    return questions.compute_tag_difficulty(read_answers(spark, data_dir), *catalogs)


def question_solve_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each question's solve times and explanation view rate from the values logged with the next bundle."""
    return questions.compute_solve_times(read_answers(spark, data_dir))


def question_option_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misleading options and wrong answer keys from selection rates and users' accuracy on other questions."""
    return questions.analyze_answer_options(
        read_answers(spark, data_dir), read_table(spark, data_dir, "questions")
    )


def running_question_difficulty(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute point-in-time question difficulty for every answer, avoiding leakage from future labels."""
    answers = read_answers(spark, data_dir).select(
        "row_id", "user_id", "timestamp", "content_id", LABEL
    )
    with_difficulty = questions.with_running_difficulty(
        VirtualClock(answers, seed).virtual_time(answers, reused=True)
    )
    return with_difficulty.select(
        "row_id", "content_id", "attempts_before", "correct_before", "difficulty"
    )


def similar_questions(
    spark: SparkSession, data_dir: str, *, count: int = 10, min_learners: int = 20
) -> DataFrame:
    """Find each question's most similar questions by correlation of results across users."""
    return similarity.find_similar_questions(
        read_answers(spark, data_dir), count, min_learners
    )


def accuracy_by_time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per lag and solve time bucket, alongside the accuracy expected from the questions alone."""
    return learning.accuracy_by_time_buckets(read_answers(spark, data_dir))


def repeat_attempt_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute learning and forgetting curves: repeat accuracy by attempt, previous result and elapsed time."""
    return learning.repeat_attempt_curve(read_answers(spark, data_dir))


def lecture_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy on each skill before and after the user watched a lecture on it."""
    tables = [
        read_table(spark, data_dir, name)
        for name in ("interactions", "questions", "lectures")
    ]
    return learning.compute_lecture_effect(*tables)

"""Jobs that estimate user ability and mastery, segment users and recommend questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.models import elo
from learntrail.models.factors import fit_rasch
from learntrail.models.mastery import (
    DEFAULT_PARAMETERS,
    PartSequences,
    compute_tag_mastery,
)
from learntrail.models.segments import compute_learner_features, segment_learners
from learntrail.operators.answers import LABEL
from learntrail.operators.recommend import recommend_questions
from learntrail.plans.inputs import read_answers, read_parts
from learntrail.session import resolve_output_folder
from learntrail.sources.store import (
    fingerprint,
    find_latest_version,
    publish,
    read_version,
    write_report,
)
from learntrail.sources.tables import read_table


def ability_difficulty_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a Rasch model and publish ``abilities_and_difficulties``, both expressed as odds.

    They are estimated jointly so that difficulty does not depend on who answered. Reports the iteration count and
    convergence status.
    """
    folder = resolve_output_folder(spark, output_dir)
    model, report = fit_rasch(read_answers(spark, data_dir))
    write_report(spark, f"{folder}/ability_fit_report", report)
    logit = F.col("vector")[0]
    users = model.users.select(F.lit("user"), "user_id", "answers", F.exp(logit))
    questions = model.questions.select(
        F.lit("question"), "content_id", "answers", F.exp(-logit)
    )
    estimates = users.union(questions).toDF("kind", "entity_id", "answers", "odds")
    return publish(estimates, f"{folder}/abilities_and_difficulties")


def learner_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's final and peak Elo rating by replaying their history."""
    return elo.compute_learner_ratings(read_answers(spark, data_dir))


def user_tag_mastery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each user's mastery probability for every skill tag they have practised."""
    return compute_tag_mastery(
        read_answers(spark, data_dir), read_table(spark, data_dir, "questions")
    )


def mastery_parameters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = 10,
) -> DataFrame:
    """Fit the Bayesian knowledge tracing parameters (prior, learn, forget, guess and slip) for each exam part.

    The parameters are checkpointed to ``mastery_steps`` after each Baum-Welch iteration. An unfinished fit resumes
    from the latest checkpoint, unless any answer or part has changed since.
    """
    folder = f"{resolve_output_folder(spark, output_dir)}/mastery_steps"
    answers = read_answers(spark, data_dir).select(
        "row_id", "user_id", "timestamp", "content_id", LABEL
    )
    parts = read_parts(spark, data_dir)
    fingerprints = [fingerprint(answers), fingerprint(parts)]
    sequences = PartSequences(answers, parts)
    completed_iterations = 0
    params = sequences.starting_from(DEFAULT_PARAMETERS)
    latest_version = find_latest_version(spark, folder)
    if (
        latest_version
        and latest_version.manifest["iteration"] < iterations
        and latest_version.manifest["inputs"] == fingerprints
    ):
        completed_iterations = latest_version.manifest["iteration"]
        params = read_version(spark, latest_version)
    for iteration in range(completed_iterations + 1, iterations + 1):
        params = publish(
            sequences.reestimate(params),
            folder,
            iteration=iteration,
            inputs=fingerprints,
        )
    return params


def learner_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    count: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster users by volume, accuracy, pace and explanation use. Saves scaling and centroids as ``segment_model``."""
    users, model = segment_learners(
        compute_learner_features(read_answers(spark, data_dir)), count, seed
    )
    write_report(
        spark, f"{resolve_output_folder(spark, output_dir)}/segment_model", model
    )
    return users


def next_question_recommendations(
    spark: SparkSession, data_dir: str, *, count: int = 5, target: float = 0.7
) -> DataFrame:
    """Recommend for each user the unanswered questions whose predicted success probability is closest to ``target``."""
    candidates = read_table(spark, data_dir, "question_weights").join(
        read_parts(spark, data_dir), "question_id"
    )
    return recommend_questions(read_answers(spark, data_dir), candidates, count, target)

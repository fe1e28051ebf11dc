"""Recommend unanswered questions that match a user's skill level."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import sigmoid
from learntrail.operators.answers import LABEL
from learntrail.operators.joins import Lookup, attach
from learntrail.operators.ordering import (
    POSITION,
    Blocks,
    Frame,
    Running,
    top_n_per_group,
)
from learntrail.session import checkpoint, materialize


def estimate_recent_skill(answers: DataFrame, num_recent: int = 100) -> DataFrame:
    """Estimate each user's skill as the smoothed log odds of a correct answer over their last ``num_recent`` answers."""
    recent_answers = top_n_per_group(
        answers, ["user_id"], [F.desc("timestamp"), F.desc("row_id")], num_recent
    )
    odds = (F.sum(LABEL) + 1) / (F.count("*") - F.sum(LABEL) + 1)
    return recent_answers.groupBy("user_id").agg(F.log(odds).alias("skill"))


def recommend_questions(
    answers: DataFrame, candidates: DataFrame, count: int = 5, target: float = 0.7
) -> DataFrame:
    """Return each user's ``count`` unanswered questions whose success probability is closest to ``target``.

    ``candidates`` has ``question_id`` and ``bias``. The probability increases with the bias, so a nearest-neighbour
    search over the catalog sorted by bias finds the best questions without cross joining users and questions.
    """
    candidates = checkpoint(candidates.select("question_id", "bias"))
    num_candidates = candidates.count()
    ranked_candidates = _rank_candidates_by_bias(candidates, num_candidates)
    skills = materialize(estimate_recent_skill(answers))

    # Skill is derived from small counts, so its cardinality stays low regardless of the number of users.
    target_biases = skills.select(
        "skill", (math.log(target / (1 - target)) - F.col("skill")).alias("bias")
    ).distinct()
    combined = checkpoint(
        target_biases.unionByName(candidates, allowMissingColumns=True)
    )
    harder_count = Running(
        F.sum, F.col("question_id").isNotNull().cast("int"), Frame.BELOW
    )
    skill_offsets = (
        Blocks(combined, [], "bias")
        .scan(harder=harder_count)
        .filter(F.col("skill").isNotNull())
        .select("skill", "harder")
    )

    rank_lookup = Lookup(
        ranked_candidates.select(F.col("question_id").alias("content_id"), "rung"),
        ["content_id"],
        2 * num_candidates,
    )
    answered_ranks = (
        rank_lookup.attach(answers, "inner")
        .groupBy("user_id")
        .agg(F.collect_set("rung").alias("taken"))
    )
    users = attach(
        skills.join(answered_ranks, "user_id", "left"),
        skill_offsets,
        ["skill"],
        spread_by="user_id",
    )

    def find_unanswered_ranks(start_rank: Column, step: int) -> Column:
        answered = F.coalesce("taken", F.array())
        search_range = F.sequence(
            start_rank, start_rank + step * (count + F.size(answered))
        )
        return F.slice(F.array_except(search_range, answered), 1, count)

    nearest_ranks = F.concat(
        find_unanswered_ranks(F.col("harder") + 1, 1),
        find_unanswered_ranks(F.col("harder") - num_candidates - 1, -1),
    )
    user_candidates = users.select(
        "user_id", "skill", F.explode(nearest_ranks).alias("rung")
    )
    scored = Lookup(ranked_candidates, ["rung"], 2 * num_candidates).attach(
        user_candidates, "inner", spread_by="user_id"
    )
    scored = scored.withColumn("probability", sigmoid(F.col("skill") + F.col("bias")))
    recommendations = top_n_per_group(
        scored,
        ["user_id"],
        [F.abs(F.col("probability") - target), "question_id"],
        count,
    )
    return recommendations.select("user_id", "place", "question_id", "probability")


def _rank_candidates_by_bias(candidates: DataFrame, num_candidates: int) -> DataFrame:
    """Rank each question twice in ``rung``: 1, 2, ... by ascending bias and -1, -2, ... by descending bias.

    In both directions, ties are broken by ascending ``question_id``.
    """
    exploded = candidates.withColumn("side", F.explode(F.array(F.lit(1), F.lit(-1))))
    exploded = exploded.withColumn("height", F.col("side") * F.col("bias"))
    numbered = Blocks(
        exploded, ["side"], "height", "question_id", 2 * num_candidates
    ).numbered()
    return checkpoint(
        numbered.select(
            "question_id", "bias", (F.col("side") * (F.col(POSITION) + 1)).alias("rung")
        )
    )

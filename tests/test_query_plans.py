"""Tests that physical plans contain only the expected shuffles and joins."""

import re

import pytest

from learntrail.operators.bundles import attach_bundle_features
from learntrail.operators.holdout import Holdout
from learntrail.plans import content, features, learners, profiling
from learntrail.plans.inputs import read_answers
from learntrail.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def shuffles_after_block_partitioning(plan_text):
    """Count the shuffles downstream of the one that partitions rows into blocks."""
    return (
        plan_text[: plan_text.index("REPARTITION_BY_NUM")].count(
            "Exchange hashpartitioning"
        )
        - 1
    )


def test_bundle_features_use_one_shuffle_and_no_join(spark, small_dir, plan):
    plan_text = plan(
        attach_bundle_features(read_table(spark, small_dir, "interactions"))
    )
    assert plan_text.count("Exchange") == 1 and "Join" not in plan_text


def test_split_does_not_shuffle_log(spark, small_dir, plan):
    answers = read_answers(spark, small_dir)
    assert "Exchange hashpartitioning" not in plan(Holdout(answers).split(answers))


@pytest.mark.parametrize(
    "job",
    [
        content.question_stats,
        content.similar_questions,
        content.lecture_effect,
        learners.next_question_recommendations,
        profiling.log_quality_audit,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, small_dir, plan, job):
    assert not re.search("CartesianProduct|NestedLoop", plan(job(spark, small_dir)))

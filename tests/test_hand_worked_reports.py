"""Tests for reports on a log of seven answers, using hand-calculated expected values."""

import math
from datetime import UTC, datetime

import pytest

from learntrail.operators.holdout import SplitSettings
from learntrail.operators.similarity import find_similar_questions
from learntrail.plans import content, learners, splitting
from tests.support.tables import make_answer, make_arrow_table, write_tables

HOUR = 3_600_000


def make_row(
    row_id,
    user,
    hours,
    question,
    label,
    option,
    seconds=None,
    explained=None,
    **overrides,
):
    prior = {
        "prior_question_elapsed_time": seconds and 1000.0 * seconds,
        "prior_question_had_explanation": explained,
    }
    return make_answer(
        row_id,
        user,
        hours * HOUR,
        question,
        label,
        user_answer=option,
        **prior,
        **overrides,
    )


# User 1 answers two questions at the same timestamp, watches a lecture, and retries both. User 2 also answers
# question 9, which is missing from the questions table, and their last row arrives out of order.
LOG = [
    make_row(0, 1, 0, 1, 0, 3),
    make_row(1, 1, 0, 2, 0, 0, seconds=5),
    make_row(2, 1, 1, 50, -1, -1, content_type_id=1),
    make_row(3, 1, 3, 1, 1, 0, seconds=10, explained=True),
    make_row(4, 1, 30, 2, 1, 1, seconds=30, explained=False),
    make_row(5, 2, 0, 1, 1, 0),
    make_row(6, 2, 2, 9, 0, 2),
    make_row(7, 2, 1, 1, 1, 2, seconds=20, explained=True),
]
SCORES = {
    "a": {0: 0.1, 1: 0.6, 3: 0.6, 4: 0.9, 5: 1.0},
    "b": {0: 0.8, 1: 0.2, 3: 0.5, 4: 0.5, 5: None},
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    def make_embedding(first_value):
        return [first_value] + [0.0] * 31

    scored_at = datetime(2025, 1, 1, tzinfo=UTC)
    tables = {
        "interactions": LOG,
        "questions": [
            (1, 1, 0, 1, "7 7"),
            (2, 1, 1, 2, "7 8"),
            (3, 3, 0, 1, None),
            (4, 4, 0, 1, None),
        ],
        "lectures": [(50, 7, 1, "concept")],
        "served_scores": [
            (row_id, name, p, scored_at)
            for name, scores in SCORES.items()
            for row_id, p in scores.items()
        ]
        * 2,
        "question_weights": [
            (1, 0.5, make_embedding(2.0)),
            (2, 0.0, make_embedding(1.0)),
            (3, 1.0, make_embedding(0.0)),
        ],
        "feature_weights": [("distance", 2, -1.0)],
    }
    return write_tables(tmp_path_factory.mktemp("worked"), tables)


def sigmoid(logit):
    return 1 / (1 + math.exp(-logit))


def expected_mastery(*labels):
    p_known = 0.3
    for is_correct in labels:
        p_if_known, p_if_unknown = (0.9, 0.25) if is_correct else (0.1, 0.75)
        p_known = 0.05 + 0.94 * p_if_known * p_known / (
            p_if_known * p_known + p_if_unknown * (1 - p_known)
        )
    return p_known


def expected_last_recall():
    """Return the expected attention-weighted recall for row 4.

    The row attends to two incorrect answers (1800 minutes and two steps earlier) and a correct one (1620 minutes).
    """
    old, recent = (
        math.sqrt(32) + 2.5 - 2.5 / (minutes + 1) for minutes in (1800, 1620)
    )
    return math.exp(2 / recent) / (
        math.exp(2 / recent) + math.exp(2 / old - 1) + math.exp(1 / old - 1)
    )


def assert_rows(result, expected):
    assert sorted(map(tuple, result.collect())) == [
        pytest.approx(row) for row in expected
    ]


def test_split_drift_with_last_answer_held_out(spark, data_dir):
    expected = [
        ("elapsed", 1, 1, 1),
        ("label", 0.5, 0, 0),
        ("lag", 1, 1, 1),
        ("part", 5 / 6, 0, 0),
    ]
    actual = splitting.split_drift(spark, data_dir, split=SplitSettings(valid_size=1))
    assert_rows(actual, [*expected, ("question", 5 / 6, 0, 0)])


def test_similar_questions_use_first_attempts_only(spark):
    labels_by_question = {
        1: [1, 1, 0, 0],
        2: [1, 0, 0, 0],
        3: [0, 0, 1, 1],
        4: [1, 1, 1, 1],
    }
    log = [
        make_answer(10 * q + user, user, q, q, label)
        for q, labels in labels_by_question.items()
        for user, label in enumerate(labels)
    ]
    answers = spark.createDataFrame(
        make_arrow_table("interactions", [*log, make_answer(99, 0, 99, 1, 0)])
    )
    corr = math.sqrt(1 / 3)
    expected = [
        (1, 1, 2, 4, corr),
        (1, 2, 3, 4, -1),
        (2, 1, 1, 4, corr),
        (2, 2, 3, 4, -corr),
    ]
    assert_rows(
        find_similar_questions(answers, min_learners=4),
        [*expected, (3, 1, 2, 4, -corr), (3, 2, 1, 4, -1)],
    )

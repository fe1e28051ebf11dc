"""Tests that jobs with exact results match their reference SQL queries."""

import pytest

from learntrail.operators.similarity import find_similar_questions
from learntrail.plans import (
    content,
    content_sql,
    features,
    ingestion,
    learners,
    scoring,
    splitting,
    streams,
)
from learntrail.plans.inputs import read_answers
from tests.support.compare import assert_matches_sql
from tests.support.settings import NON_UTC_TIME_ZONE, NO_BROADCASTS, TINY_BLOCKS

JOBS_WITH_JOINS = [
    ingestion.ingest_log_export,
    ingestion.merge_feed_into_log,
    ingestion.refresh_windows,
    splitting.holdout_split,
    scoring.attention_scoring,
    scoring.score_windows,
    content.tag_difficulty,
    content.running_question_difficulty,
    learners.user_tag_mastery,
    learners.next_question_recommendations,
    streams.stream_hourly_activity,
]
SCENARIOS = {
    "sample_tables": ("small_dir", {}),
    "odd_tables_in_blocks": ("odd_dir", TINY_BLOCKS | NON_UTC_TIME_ZONE),
    "no_broadcasts": ("odd_dir", TINY_BLOCKS | NO_BROADCASTS),
    "no_adaptive_plans": (
        "odd_dir",
        TINY_BLOCKS | {"spark.sql.adaptive.enabled": "false"},
    ),
}


@pytest.mark.usefixtures("tiny_blocks")
def test_similar_questions_match_sql_with_sharded_tiles(spark, odd_dir):
    actual = find_similar_questions(read_answers(spark, odd_dir), shards=3)
    assert not actual.isEmpty()
    assert_matches_sql(actual, content_sql.SIMILAR_QUESTIONS, odd_dir)

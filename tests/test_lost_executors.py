"""Tests that jobs return the same rows after losing an executor's shuffle output and cached blocks."""

import pytest

from learntrail.plans import content, evaluation, features, learners


def get_shuffle_ids(spark):
    ids_text = (
        spark.sparkContext._jsc.env()
        .mapOutputTracker()
        .shuffleStatuses()
        .keys()
        .mkString(" ")
    )
    return set(map(int, ids_text.split()))


def simulate_executor_loss(spark, shuffle_ids):
    """Drop all cached blocks and the first map output of each given shuffle."""
    jsc = spark.sparkContext._jsc
    for rdd in list(jsc.getPersistentRDDs().values()):
        rdd.unpersist(True)
    block_manager_id = jsc.env().blockManager().shuffleServerId()
    for shuffle_id, num_outputs in count_available_outputs(
        spark, shuffle_ids & get_shuffle_ids(spark)
    ).items():
        if num_outputs:
            jsc.env().mapOutputTracker().unregisterMapOutput(
                shuffle_id, 0, block_manager_id
            )


def count_available_outputs(spark, shuffle_ids):
    tracker = spark.sparkContext._jsc.env().mapOutputTracker()
    return {
        shuffle_id: tracker.getNumAvailableOutputs(shuffle_id)
        for shuffle_id in shuffle_ids
    }


@pytest.mark.parametrize(
    "job",
    [
        features.answer_features,
        content.similar_questions,
        learners.learner_ratings,
        evaluation.score_calibration,
    ],
)
@pytest.mark.usefixtures("tiny_blocks")
def test_recomputes_same_result_after_executor_loss(spark, odd_dir, job):
    existing_ids = get_shuffle_ids(spark)
    result = job(spark, odd_dir)
    expected = sorted(result.collect(), key=str)
    shuffle_ids = get_shuffle_ids(spark) - existing_ids
    simulate_executor_loss(spark, shuffle_ids)
    remaining = count_available_outputs(spark, shuffle_ids)
    assert expected and sorted(result.collect(), key=str) == expected
    assert any(
        count > remaining[shuffle_id]
        for shuffle_id, count in count_available_outputs(spark, shuffle_ids).items()
    )

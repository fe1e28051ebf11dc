"""Tests against hand-computed results for a nine-row interaction log."""

import math

import pytest
from pyspark.sql import functions as F

from learntrail.operators import catalog, examples, windows
from learntrail.operators.answers import attach_question_part, filter_answers
from learntrail.operators.bundles import BUNDLE_FEATURES, attach_bundle_features
from learntrail.operators.history import with_time_features
from learntrail.operators.holdout import Holdout, SplitSettings, compute_split_sizes
from learntrail.operators.metrics import masked_log_loss, roc_auc
from learntrail.operators.questions import question_stats
from tests.support.tables import make_answer, make_arrow_table

# User 1 has a two-question bundle, a lecture whose ID collides with a question ID, and lag and elapsed times above their caps.
LOG = [
    (0, 0, 1, 0, 0, 0, 0, 1, None, None),
    (1, 60000, 1, 1, 0, 1, 2, 0, 20000.0, False),
    (2, 60000, 1, 2, 0, 1, 2, 1, 20000.0, False),
    (3, 300000, 1, 1, 1, 2, -1, -1, None, None),
    (4, 720000, 1, 3, 0, 3, 3, 1, 15500.0, True),
    (5, 90720000, 1, 0, 0, 4, 1, 0, 400000.0, True),
    (6, 0, 2, 0, 0, 0, 0, 1, None, None),
    (7, 360000, 2, 3, 0, 1, 0, 0, 9000.0, False),
    (8, 0, 3, 0, 0, 0, 0, 1, None, None),
]
QUESTIONS = [
    (0, 0, 0, 1, "5 0 12"),
    (1, 2, 1, 3, "7"),
    (2, 2, 2, 3, "7 9"),
    (3, 10, 3, 7, "1"),
    (4, 11, 0, 5, None),
]
LECTURES = [(1, 10, 3, "intro"), (20, 9, 5, "concept")]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(make_arrow_table("interactions", LOG))


@pytest.fixture(scope="module")
def questions(spark):
    return spark.createDataFrame(make_arrow_table("questions", QUESTIONS))


@pytest.fixture(scope="module")
def answers(log, questions):
    return attach_question_part(filter_answers(log), questions)


def columns(df, order_by, *names):
    rows = df.orderBy(*order_by).collect()
    return [[row[name] for row in rows] for name in names]


def test_bundle_features(log):
    lags, elapsed_times, had_explanation = columns(
        attach_bundle_features(log), ["row_id"], *BUNDLE_FEATURES
    )
    assert lags == [0, 60000, 60000, 240000, 420000, 90000000, 0, 360000, 0]
    assert elapsed_times == [20000, 15500, 15500, None, 400000, None, 9000, None, None]
    assert had_explanation == [False, True, True, None, True, None, False, None, None]


def test_question_stats(log):
    stats_df = question_stats(log)
    attempts, difficulty, popularity = columns(
        stats_df, ["content_id"], "attempts", "difficulty", "popularity"
    )
    assert attempts == [4, 1, 1, 2]
    assert difficulty == pytest.approx([0.5, 1, 0, 0.707107], abs=1e-6)
    assert popularity == pytest.approx([1, 0.707107, 0.707107, 0.840896], abs=1e-6)


@pytest.mark.parametrize(
    ("sizes", "thresholds", "valid", "epoch"),
    [
        ((6, 3), (45000, 17392500), [1, 2, 4, 5, 6, 7], [1, 2, 4]),
        ((5, 5), (60000, 90720000), [4, 5, 6, 7], [4, 6, 7]),
    ],
)
def test_holdout_with_fixed_random_draws(
    spark, answers, sizes, thresholds, valid, epoch
):
    draws_df = spark.createDataFrame(
        [(1, 0.0), (2, 0.5), (3, 0.0)], "user_id long, u double"
    )
    holdout = Holdout(answers, SplitSettings(0, *sizes), draws_df)
    assert holdout.thresholds() == thresholds
    assert columns(holdout.validation(answers), ["row_id"], "row_id") == [valid]
    assert columns(
        holdout.split(answers).filter("is_epoch_valid"), ["row_id"], "row_id"
    ) == [epoch]
    assert compute_split_sizes(holdout.split(answers)).first() == (
        8 - len(valid),
        len(valid),
        len(epoch),
    )


@pytest.mark.parametrize(
    "sizes", [(8, 1), (0, 0), (3, 4), (3, 0), (-1, None), (None, 5)]
)
def test_invalid_holdout_sizes_are_rejected(sizes):
    with pytest.raises(ValueError, match="valid_size"):
        SplitSettings(0, *sizes).sizes(answers=8)


def test_training_examples(answers):
    column_names = (
        "window_start",
        "input_ids",
        "category_ids",
        "elapsed_time",
        "response_ids",
        "target",
    )
    assert columns(
        examples.build_training_examples(answers, 4), windows.WINDOW_KEY, *column_names
    ) == [
        [0, 1, 0, 0],
        [[2, 3, 4, 5], [3, 4, 5, 2], [2, 5, 0, 0], [2, 0, 0, 0]],
        [[2, 4, 4, 8], [4, 4, 8, 2], [2, 8, 0, 0], [2, 0, 0, 0]],
        [[0, 20, 20, 15.5], [20, 20, 15.5, 400], [0, 9, 0, 0], [0, 0, 0, 0]],
        [[1, 3, 2, 3], [1, 2, 3, 3], [1, 3, 0, 0], [1, 0, 0, 0]],
        [[1, 0, 1, 1], [0, 1, 1, 0], [1, 0, 0, 0], [1, 0, 0, 0]],
    ]


@pytest.mark.parametrize(
    ("length", "size", "stride", "starts"),
    [
        (10, 4, 4, [0, 4, 6]),
        (8, 4, 2, [0, 2, 4]),
        (10, 2, 5, [0, 5]),
        (11, 2, 5, [0, 5, 9]),
        (3, 4, 2, [0]),
        (2, 1, 1, [0, 1]),
    ],
)
def test_window_starts_and_coverage(spark, length, size, stride, starts):
    history_df = spark.createDataFrame(
        make_arrow_table("interactions", [make_answer(n, 1, n) for n in range(length)])
    )
    expected = [list(range(start, min(start + size, length))) for start in starts]
    windows_df = windows.build_train_windows(
        history_df, {"ids": "row_id"}, size, stride
    )
    ids, new_answer_counts = columns(
        windows_df.withColumn("added", windows.new_answer_count(size, stride)),
        ["window_start"],
        "ids",
        "added",
    )
    assert ids == expected
    coverage = windows.compute_window_coverage(history_df, [(size, stride)]).first()
    assert coverage.windows == len(starts)
    assert (
        coverage.covered
        == sum(new_answer_counts)
        == len({row_id for window in expected for row_id in window})
    )


def test_time_features_reset_in_each_window(answers):
    slots_df = with_time_features(
        windows.with_time_position_ids(
            windows.with_window_lag(windows.explode_window_slots(answers, 4))
        )
    )
    column_names = ("lag_minutes", "lag_bucket", "elapsed_bucket", "position_id")
    assert columns(slots_df, [*windows.WINDOW_KEY, "pos"], *column_names) == [
        [0, 1, 1, 11, 0, 0, 11, 1440, 0, 6, 0],
        [0, 1, 1, 7, 0, 0, 7, 149, 0, 6, 0],
        [1, 21, 21, 16, 21, 21, 16, 300, 1, 10, 1],
        [0, 1, 1, 2, 0, 0, 1, 2, 0, 1, 0],
    ]


def test_wraparound_shifts_position_ids_only_in_padded_windows(answers):
    slots_df = windows.with_time_position_ids(
        windows.explode_window_slots(answers, 4), wraparound=(4, -1)
    )
    assert columns(slots_df, [*windows.WINDOW_KEY, "pos"], "position_id") == [
        [0, 1, 1, 2, 0, 0, 1, 2, 1, 2, 1]
    ]


def test_prediction_examples(answers):
    examples_df = examples.build_prediction_examples(
        answers, F.col("row_id").between(1, 7), 4
    )
    ids, timestamps, responses = columns(
        examples_df, ["row_id"], "input_ids", "timestamp", "response_ids"
    )
    assert ids == [
        [2, 3, 0, 0],
        [2, 4, 0, 0],
        [2, 3, 4, 5],
        [3, 4, 5, 2],
        [2, 0, 0, 0],
        [2, 5, 0, 0],
    ]
    assert responses == [
        [1, 3, 0, 0],
        [1, 3, 0, 0],
        [1, 3, 2, 3],
        [1, 2, 3, 3],
        [1, 0, 0, 0],
        [1, 3, 0, 0],
    ]
    assert timestamps[1] == [0, 60000, -1, -1]


def test_dropped_answer_is_not_backfilled_and_its_elapsed_time_is_retained(answers):
    is_target = F.col("row_id") == 2
    elapsed_col = "prior_question_elapsed_time"
    modified_df = answers.withColumn(
        elapsed_col, F.when(is_target, 30000.0).otherwise(F.col(elapsed_col))
    )
    example = examples.build_prediction_examples(modified_df, is_target, 2).first()
    assert (example.input_ids, example.elapsed_time) == ([4, 0], [20, 0])


def test_target_same_timestamp_and_future_labels_do_not_leak_into_features(answers):
    label = F.col("answered_correctly")
    flipped_df = answers.withColumn(
        "answered_correctly",
        F.when(F.col("timestamp") >= 60000, 1 - label).otherwise(label),
    )
    before, after = (
        examples.build_prediction_examples(df, F.col("row_id") == 2, 4).first()
        for df in (answers, flipped_df)
    )
    assert before[:-1] == after[:-1] and before.label != after.label


def test_dual_encoder_inputs(answers):
    example = (
        examples.with_dual_encoder_inputs(examples.build_training_examples(answers, 4))
        .orderBy(*windows.WINDOW_KEY)
        .first()
    )
    assert example.content_ids == [1, 2, 3, 4, 5]
    assert (example.knowledge_ids, example.knowledge_times) == (
        [1, 2, 3, 4],
        [-1, 0, 60000, 60000],
    )


def test_catalog_encoding(spark, log, questions):
    question_catalog_df = catalog.build_question_catalog(questions, question_stats(log))
    bundle_ids, tag_ids, popularity = columns(
        question_catalog_df,
        ["question_id"],
        "encoded_bundle_id",
        "tag_ids",
        "popularity",
    )
    assert bundle_ids == [0, 1, 1, 2, 3]
    assert tag_ids == [[6, 1, 13], [0, 0, 8], [0, 8, 10], [0, 0, 2], [0, 0, 0]]
    assert popularity[3:] == [pytest.approx(math.sqrt(math.sqrt(0.5))), 0]
    content_catalog_df = catalog.build_content_catalog(
        questions, spark.createDataFrame(make_arrow_table("lectures", LECTURES))
    )
    assert columns(
        content_catalog_df, ["encoded_content_id"], "content_id", "encoded_content_id"
    ) == [
        [0, 1, 2, 3, 4, 1, 20],
        [0, 1, 2, 3, 4, 5, 6],
    ]


def test_padding_lowers_mean_loss_without_adding_to_total_loss(spark):
    schema = (
        "row_id long, logits array<float>, loss_mask array<int>, targets array<int>"
    )
    outputs_df = spark.createDataFrame(
        [(1, [0.0] * 4, [1, 1, 0, 0], [1, 0, 0, 0])] * 2, schema
    )
    assert masked_log_loss(outputs_df, [], ["row_id"]).first() == pytest.approx(
        (1, 2, 0.346574, 0.693147), abs=1e-6
    )


def test_auc_with_tied_scores(spark):
    scores_df = spark.createDataFrame(
        [(0, 0.1), (0, 0.4), (1, 0.4), (1, 0.35), (1, 0.8)],
        "label int, probability double",
    )
    assert roc_auc(scores_df).first().auc == 0.75

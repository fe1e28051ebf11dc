"""Tests for holdout split properties, including non-default sizes and seeds."""

import numpy as np
import pytest

from learntrail.operators.holdout import Holdout, SplitSettings
from learntrail.plans.inputs import read_answers


@pytest.mark.parametrize(
    ("seed", "valid_size", "epoch_size"),
    [(1, 1, 1), (2, 12, 5), (3, 900, 899), (4, 3000, 10)],
)
def test_cutoffs_are_exact_for_valid_size_below_or_above_user_count(
    spark, odd_dir, seed, valid_size, epoch_size
):
    answers = read_answers(spark, odd_dir)
    rows = (
        Holdout(answers, SplitSettings(seed, valid_size, epoch_size))
        .assignments(answers)
        .toPandas()
    )
    times_desc = np.sort(rows.virtual_time)[::-1]
    is_valid = rows.virtual_time > times_desc[valid_size]
    is_before_epoch_cutoff = (
        rows.virtual_time < times_desc[max(valid_size - epoch_size - 1, 0)]
    )
    assert rows.row_id.is_unique and len(rows) == answers.count()
    assert (rows.split == "valid").equals(is_valid)
    assert rows.is_epoch_valid.equals(is_valid & is_before_epoch_cutoff)


def test_split_is_independent_of_partitioning(spark, odd_dir):
    answers = read_answers(spark, odd_dir)
    repartitioned = answers.repartition(7, "content_id")
    assert sorted(Holdout(answers).split(answers).collect()) == sorted(
        Holdout(repartitioned).split(repartitioned).collect()
    )


def test_validation_histories_exclude_rows_outside_window(spark, odd_dir):
    answers = read_answers(spark, odd_dir)
    holdout = Holdout(answers)
    all_rows = holdout.split(answers).toPandas().sort_values(["timestamp", "row_id"])
    valid = all_rows[all_rows.split == "valid"]
    train_history = all_rows[
        (all_rows.split == "train") & all_rows.user_id.isin(valid.user_id)
    ]
    actual = holdout.validation_histories(answers, window_size=3).toPandas()
    assert sorted(actual.row_id) == sorted(
        [*valid.row_id, *train_history.groupby("user_id").tail(3).row_id]
    )

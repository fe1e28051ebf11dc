"""Tests that approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from learntrail.operators import sketches
from learntrail.operators.holdout import estimate_split_cutoffs
from learntrail.operators.profile import describe_approximately
from learntrail.plans import evaluation, profiling, splitting, splitting_sql
from tests.support import brute_force
from tests.support.compare import run_sql
from tests.support.tables import read_ordered_answers, read_scored_answers


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_profile_is_within_error_bounds(spark, data_dir):
    answers = read_ordered_answers(data_dir)
    rows = profiling.approx_profile(spark, data_dir).collect()
    assert [row.column_name for row in rows] == profiling.SKETCHED_COLUMNS
    for row in rows:
        values = answers[row.column_name].dropna()
        assert (row.n, row.minimum, row.maximum) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.05, abs=2)
        for level, quantile in zip(
            (0.25, 0.5, 0.75, 0.99), (row.p25, row.p50, row.p75, row.p99)
        ):
            assert (values < quantile).sum() <= (level + 0.001) * row.n + 1
            assert (values <= quantile).sum() >= (level - 0.001) * row.n - 1


def test_compacted_sketches_stay_accurate_across_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGE_GROUPS", 3)
    num_rows = 1_000_000
    columns = {
        "row_id": F.col("id"),
        "user_id": F.col("id") % 97,
        "timestamp": F.col("id") * 7919 % num_rows,
    }
    answers = spark.range(0, num_rows, 1, 16).withColumns(columns)
    profile = describe_approximately(answers, ["timestamp"]).first()
    assert (profile.n, profile.minimum, profile.maximum) == (num_rows, 0, num_rows - 1)
    assert profile[-4:] == pytest.approx(
        [level * num_rows for level in (0.25, 0.5, 0.75, 0.99)], abs=0.001 * num_rows
    )
    for cutoff in estimate_split_cutoffs(answers).collect():
        assert cutoff.rows_above == pytest.approx(
            cutoff.wanted_above, abs=0.0001 * num_rows
        )


@pytest.mark.parametrize("rows", [0, 5])
def test_empty_or_all_null_column_has_empty_profile(spark, rows):
    df = spark.range(rows).select(F.lit(None).cast("double").alias("missing"))
    assert tuple(describe_approximately(df, ["missing"]).first()) == (
        "missing",
        0,
        None,
        None,
        0,
        *[None] * 4,
    )


def test_empty_log_has_null_split_cutoffs(spark):
    answers = spark.createDataFrame([], "row_id long, user_id long, timestamp long")
    assert [cutoff[1:] for cutoff in estimate_split_cutoffs(answers).collect()] == [
        (0, None, 0)
    ] * 2


def test_approx_learner_reach_is_within_error_bounds(spark, data_dir):
    parts = (
        pd.read_parquet(f"{data_dir}/questions.parquet").set_index("question_id").part
    )
    answers = read_ordered_answers(data_dir)
    levels = {
        "question": answers.content_id,
        "part": answers.content_id.map(parts).fillna(0),
        "all": answers.label * 0,
    }
    actual = {
        (row.level, row.group_id): row
        for row in profiling.approx_learner_reach(spark, data_dir).collect()
    }
    for level, group_ids in levels.items():
        for group_id, user_ids in answers.user_id.groupby(group_ids):
            row = actual.pop((level, group_id))
            assert row.answers == len(user_ids)
            assert row.learners == pytest.approx(user_ids.nunique(), rel=0.05, abs=2)
    assert not actual


def test_approx_split_thresholds_are_within_error_bounds(spark, data_dir):
    times = run_sql(splitting_sql.HOLDOUT_ASSIGNMENTS, data_dir)[
        "virtual_time"
    ].to_numpy()
    first, second = splitting.approx_split_thresholds(spark, data_dir).collect()
    assert (first.wanted_above, second.wanted_above) == (
        len(times) // 10,
        len(times) // 10 - len(times) // 25,
    )
    assert first.threshold <= second.threshold
    tolerance = 0.0001 * len(times) + 1
    for cutoff in (first, second):
        assert (
            cutoff.rows_above
            == (times > cutoff.threshold).sum()
            <= cutoff.wanted_above + tolerance
        )
        assert (times >= cutoff.threshold).sum() >= cutoff.wanted_above - tolerance


@pytest.mark.usefixtures("foreign_time_zone")
def test_approx_monthly_auc_is_within_error_bounds(spark, data_dir):
    scored = read_scored_answers(data_dir)
    periods = pd.concat(
        [
            scored.assign(period=scored.scored_at.dt.strftime("%Y-%m")),
            scored.assign(period="all"),
        ]
    )
    actual = {
        (row.model_name, row.period): row
        for row in evaluation.approx_model_auc(spark, data_dir).collect()
    }
    for key, group in periods.groupby(["model_name", "period"]):
        row = actual.pop(key)
        exact_auc = brute_force.auc(group.label, group.probability)
        assert (row.answers, row.correct) == (len(group), group.label.sum())
        if exact_auc is None:
            assert row.auc is None
            continue
        gaps = np.abs(
            np.subtract.outer(
                *[
                    group.probability[group.label == label].to_numpy()
                    for label in (0, 1)
                ]
            )
        )
        assert (
            abs(row.auc - exact_auc)
            <= 0.001 + ((gaps > 0) & (gaps <= 0.001)).mean() / 2
        )
    assert not actual


def test_bootstrap_error_matches_naive_resampling(spark, data_dir):
    actual = {
        row.model_name: row
        for row in evaluation.auc_bootstrap_error(spark, data_dir).collect()
    }
    rng = np.random.default_rng(0)
    for model, group in read_scored_answers(data_dir).groupby("model_name"):
        row = actual.pop(model)
        labels = group.label.to_numpy()
        scores = group.probability.to_numpy()
        users = list(group.groupby("user_id").indices.values())
        assert row.learners == len(users)
        if brute_force.auc(labels, scores) is None:
            assert row.auc is None and row.std_error is None
            continue
        samples = (
            np.concatenate(
                [users[u] for u in rng.integers(len(users), size=len(users))]
            )
            for _ in range(1000)
        )
        assert row.auc == pytest.approx(brute_force.auc(labels, scores), abs=1e-12)
        assert row.std_error == pytest.approx(
            np.std([brute_force.auc(labels[s], scores[s]) for s in samples]), rel=0.2
        )
    assert not actual


def test_bootstrap_error_is_independent_of_partitioning(spark, odd_dir, request):
    expected = sorted(
        evaluation.auc_bootstrap_error(spark, odd_dir, resamples=30).collect()
    )
    request.getfixturevalue("tiny_blocks")
    assert (
        sorted(evaluation.auc_bootstrap_error(spark, odd_dir, resamples=30).collect())
        == expected
    )

"""Tests for training and holdout evaluation: accuracy, label leakage, settings and saved runs."""

import tomllib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from learntrail.models.runs import RunSettings, load_run
from learntrail.operators.holdout import Holdout
from learntrail.plans import splitting_sql, training
from learntrail.plans.inputs import read_answers, with_part
from learntrail.sources.store import read_published, read_report, iter_versions
from tests.support import brute_force
from tests.support.compare import run_sql
from tests.support.tables import read_ordered_answers, read_rows, write_tables

EXAMPLE_RUNS = sorted((Path(__file__).parents[1] / "runs").glob("*.toml"))
SETTINGS = {"name": "trial", "model": "logistic", "seed": 1029, "window_size": 100}


def read_answers_with_split(data_dir):
    assignments = run_sql(splitting_sql.HOLDOUT_ASSIGNMENTS, data_dir).to_pandas()
    return (
        read_ordered_answers(data_dir)
        .merge(assignments, on=["row_id", "user_id"])
        .set_index("row_id")
        .sort_index()
    )


def to_pandas_by_row_id(df):
    return df.toPandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def valid(medium_dir):
    """Return the validation answers, with each question's mean training label as ``baseline``."""
    answers = read_answers_with_split(medium_dir)
    train = answers[answers.split == "train"]
    valid = answers[answers.split == "valid"]
    baseline = valid.content_id.map(train.groupby("content_id").label.mean()).fillna(
        train.label.mean()
    )
    seen_in_train = valid.user_id.isin(train.user_id) & valid.content_id.isin(
        train.content_id
    )
    return valid.assign(baseline=baseline, seen=seen_in_train)


def test_trained_model_beats_baseline_and_can_be_reloaded(
    spark, medium_dir, valid, tmp_path
):
    scores = to_pandas_by_row_id(
        training.train_and_evaluate(spark, medium_dir, str(tmp_path), settings=SETTINGS)
    )
    assert scores[["user_id", "label"]].equals(valid[["user_id", "label"]])
    auc = brute_force.auc(scores.label, scores.probability)
    assert auc > brute_force.auc(valid.label, valid.baseline) + 0.02

    run = load_run(spark, f"{tmp_path}/trial")
    epoch_scores = scores[valid.is_epoch_valid]
    assert run.report["train_rows"] == len(read_ordered_answers(medium_dir)) - len(
        valid
    )
    assert run.report["valid_auc"] == pytest.approx(auc)
    assert run.report["epoch_auc"] == pytest.approx(
        brute_force.auc(epoch_scores.label, epoch_scores.probability)
    )
    answers = read_answers(spark, medium_dir)
    reloaded_scores = to_pandas_by_row_id(
        run.model().predict(Holdout(answers).split(answers), F.col("split") == "valid")
    )
    np.testing.assert_allclose(
        reloaded_scores.probability, scores.probability, rtol=1e-12
    )


def test_failed_run_publishes_nothing_and_future_labels_do_not_leak(
    spark, odd_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr("learntrail.models.runs.holdout_figures", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            training.train_and_evaluate(
                spark, odd_dir, str(tmp_path), settings=SETTINGS
            )
    original_scores = to_pandas_by_row_id(
        training.train_and_evaluate(spark, odd_dir, str(tmp_path), settings=SETTINGS)
    )
    assert len(list(iter_versions(spark, f"{tmp_path}/trial"))) == 1

    held_out = read_answers_with_split(odd_dir).query("split == 'valid'")
    median_time = held_out.groupby("user_id").timestamp.transform(
        lambda times: times.sort_values().iloc[len(times) // 2]
    )
    flipped_row_ids = set(held_out.index[held_out.timestamp >= median_time])
    log = [
        (
            row | {"answered_correctly": 1 - row["answered_correctly"]}
            if row["row_id"] in flipped_row_ids
            else row
        )
        for row in read_rows(odd_dir, "interactions")
    ]
    flipped_dir = write_tables(
        tmp_path / "changed",
        {"interactions": log, "questions": read_rows(odd_dir, "questions")},
    )
    score_changed = (
        to_pandas_by_row_id(training.train_and_evaluate(spark, flipped_dir)).probability
        - original_scores.probability
    ).abs() > 1e-10
    assert not score_changed[held_out.timestamp <= median_time].any()
    assert score_changed.any()


def test_incremental_scores_match_scoring_full_merged_log(spark, odd_dir, tmp_path):
    training.train_and_evaluate(
        spark, odd_dir, str(tmp_path), settings=SETTINGS | {"window_size": 5}
    )
    actual = to_pandas_by_row_id(
        training.score_new_answers(
            spark, odd_dir, str(tmp_path), run_dir=f"{tmp_path}/trial"
        )
    )

    log = {row["row_id"]: row for row in read_rows(odd_dir, "interactions")}
    feed = sorted(
        read_rows(odd_dir, "interaction_feed"),
        key=lambda message: message["delivery_id"],
    )
    merged = log | {message["row_id"]: message for message in feed}
    merged_dir = write_tables(
        tmp_path / "merged", {"interactions": list(merged.values())}
    )
    answers = with_part(read_answers(spark, merged_dir), odd_dir)
    scores = to_pandas_by_row_id(
        load_run(spark, f"{tmp_path}/trial").model().predict(answers, F.lit(True))
    )
    expected = scores[~scores.index.isin(log)]
    assert len(actual) and actual[["user_id", "label"]].equals(
        expected[["user_id", "label"]]
    )
    np.testing.assert_allclose(actual.probability, expected.probability, atol=1e-6)
    auc = read_report(spark, f"{tmp_path}/new_answer_report")["auc"]
    assert auc == pytest.approx(brute_force.auc(actual.label, actual.probability))


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"seed": None}, "missing setting"),
        ({"model": "oracle"}, "unknown model"),
        ({"windowsize": 5}, "unknown setting"),
        ({"name": "../elsewhere"}, "folder name"),
        ({"window_size": 0}, "positive"),
        ({"valid_size": 10**9}, "valid_size"),
    ],
)
def test_invalid_settings_are_rejected(spark, odd_dir, change, message):
    with pytest.raises(ValueError, match=message):
        training.train_and_evaluate(spark, odd_dir, settings=SETTINGS | change)


@pytest.mark.parametrize("path", EXAMPLE_RUNS, ids=lambda path: path.stem)
def test_example_settings_are_valid(path):
    assert RunSettings.from_mapping(tomllib.loads(path.read_text())).name == path.stem


def test_selects_window_size_with_highest_auc(spark, medium_dir, valid, tmp_path):
    candidates = training.history_length_selection(
        spark, medium_dir, str(tmp_path)
    ).collect()
    assert [row.window_size for row in candidates] == [10, 25, 50, 100]
    for row in candidates:
        scores = read_published(
            spark, f"{tmp_path}/candidates/window_{row.window_size}"
        ).toPandas()
        assert row.valid_rows == len(scores) == len(valid)
        assert row.auc == pytest.approx(
            brute_force.auc(scores.label, scores.probability)
        )
    (chosen,) = [row for row in candidates if row.chosen]
    assert (
        chosen.auc
        == max(row.auc for row in candidates)
        > brute_force.auc(valid.label, valid.baseline)
    )
    assert (
        load_run(spark, f"{tmp_path}/chosen_model").model().window_size
        == chosen.window_size
    )
    assert training.score_new_answers(
        spark, medium_dir, str(tmp_path), run_dir=f"{tmp_path}/chosen_model"
    ).count()
    assert read_report(spark, f"{tmp_path}/new_answer_report")[
        "holdout_auc"
    ] == pytest.approx(chosen.auc)


def test_backtest_trains_each_fold_on_earlier_periods(spark, medium_dir, tmp_path):
    scores = to_pandas_by_row_id(
        training.backtest_over_time(spark, medium_dir, str(tmp_path), folds=2)
    )
    answers = read_answers_with_split(medium_dir)
    cutoffs = np.sort(answers.virtual_time)[::-1][
        [len(answers) // 10, 2 * (len(answers) // 10)]
    ]
    report = read_report(spark, f"{tmp_path}/backtest_report")
    for metrics, cutoff, end in zip(report["folds"], cutoffs, [np.inf, *cutoffs]):
        train = answers[answers.virtual_time <= cutoff]
        test = answers[answers.virtual_time.between(cutoff, end, "right")]
        fold_scores = scores[scores.fold == metrics["fold"]]
        assert fold_scores[["user_id", "label"]].equals(test[["user_id", "label"]])
        assert (metrics["train_rows"], metrics["scored_rows"]) == (
            len(train),
            len(test),
        )
        baseline = test.content_id.map(train.groupby("content_id").label.mean()).fillna(
            train.label.mean()
        )
        assert metrics["auc"] == pytest.approx(
            brute_force.auc(fold_scores.label, fold_scores.probability)
        )
        assert metrics["auc"] > brute_force.auc(test.label, baseline)
    aucs = [metrics["auc"] for metrics in report["folds"]]
    assert (report["mean_auc"], report["auc_spread"]) == pytest.approx(
        (np.mean(aucs), np.std(aucs))
    )
    with pytest.raises(ValueError, match="folds"):
        training.backtest_over_time(spark, medium_dir, folds=11)


def test_latent_factor_model_beats_baseline(spark, medium_dir, valid, tmp_path):
    scores = to_pandas_by_row_id(
        training.latent_factor_model(spark, medium_dir, str(tmp_path))
    )
    assert scores[["label", "seen"]].equals(valid[["label", "seen"]])
    seen = valid[valid.seen]
    assert brute_force.auc(
        seen.label, scores.probability[valid.seen]
    ) > brute_force.auc(seen.label, seen.baseline)
    assert read_report(spark, f"{tmp_path}/factor_report")["auc"] == pytest.approx(
        brute_force.auc(scores.label, scores.probability)
    )

    user_vectors, question_vectors = (
        {
            key: np.array(vector)
            for key, _, vector in read_published(
                spark, f"{tmp_path}/{name}_vectors"
            ).collect()
        }
        for name in ("user", "question")
    )
    cold_start_vector = np.zeros(4)
    pairs = [
        (
            user_vectors.get(u, cold_start_vector),
            question_vectors.get(q, cold_start_vector),
        )
        for u, q in zip(scores.user_id, scores.content_id)
    ]
    logits = np.array(
        [user[0] + question[0] + user[1:] @ question[1:] for user, question in pairs]
    )
    np.testing.assert_allclose(scores.probability, 1 / (1 + np.exp(-logits)))

"""Tests comparing iterative and sequential models with brute-force reference implementations."""

import numpy as np
import pandas as pd
import pytest

from learntrail.models.calibration import apply_calibration
from learntrail.models.factors import fit_latent_factors
from learntrail.models.mastery import (
    DEFAULT_PARAMETERS,
    KnowledgeTracingParameters,
    PartSequences,
)
from learntrail.models.segments import BEHAVIOR_FEATURES
from learntrail.plans import evaluation, features_sql, learners, training
from learntrail.plans.inputs import read_answers, read_parts
from learntrail.sources.store import read_published, read_report
from tests.support import brute_force
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import (
    make_answer,
    make_arrow_table,
    read_ordered_answers,
    read_rows,
    read_scored_answers,
    write_tables,
)


@pytest.fixture(params=["sample tables", "odd tables in blocks"])
def data_dir(request):
    if request.param == "sample tables":
        return request.getfixturevalue("small_dir")
    request.getfixturevalue("tiny_blocks")
    return request.getfixturevalue("odd_dir")


@pytest.fixture
def lopsided_dir(tmp_path):
    """Skewed tables with disconnected groups of users and questions, some with many repeats or only one label."""
    attempts = (
        [(1, 1, 1)] * 3000
        + [(2, 2, 0)] * 500
        + [(3, 3, 1), (3, 3, 0), (3, 4, 1), (4, 4, 0), (4, 3, 1)] * 400
    )
    attempts += [(user, 5, 1) for user in range(10, 60)] + [(1, 5, 0), (5, 6, 1)]
    log = [
        make_answer(i, user, i, question, label)
        for i, (user, question, label) in enumerate(attempts)
    ]
    questions = [(question, 0, 0, question, None) for question in (1, 2, 6)]
    return write_tables(
        tmp_path / "lopsided", {"interactions": log, "questions": questions}
    )


def test_elo_ratings_match_reference(spark, data_dir):
    actual = {
        user: values
        for user, *values in learners.learner_ratings(spark, data_dir).collect()
    }
    expected = brute_force.elo(read_ordered_answers(data_dir))
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[user] for user in expected], list(expected.values()), rtol=1e-11
    )


def assert_mastery_parameters(actual, data_dir):
    questions = pd.read_parquet(f"{data_dir}/questions.parquet")
    answers = read_ordered_answers(data_dir)
    answers_by_part = dict(
        list(
            answers.groupby(
                answers.content_id.map(questions.set_index("question_id").part)
            )
        )
    )
    assert {row.part for row in actual} == answers_by_part.keys()
    for row in actual:
        sequences = [
            labels.to_numpy()
            for _, labels in answers_by_part[row.part].groupby("user_id").label
        ]
        assert (row.sequences, row.answers) == (
            len(sequences),
            len(answers_by_part[row.part]),
        )
        expected = brute_force.baum_welch(sequences, 10)
        np.testing.assert_allclose(
            [row[name] for name in KnowledgeTracingParameters._fields],
            expected,
            atol=1e-10,
        )


def test_mastery_parameters_match_reference(spark, data_dir):
    assert_mastery_parameters(
        learners.mastery_parameters(spark, data_dir).collect(), data_dir
    )


def test_mastery_fit_resumes_and_handles_degenerate_parts(
    spark, lopsided_dir, tmp_path, monkeypatch
):
    learners.mastery_parameters(spark, lopsided_dir, str(tmp_path), iterations=4)
    calls, reestimate = [], PartSequences.reestimate
    monkeypatch.setattr(
        PartSequences,
        "reestimate",
        lambda self, params: calls.append(params) or reestimate(self, params),
    )
    assert_mastery_parameters(
        learners.mastery_parameters(spark, lopsided_dir, str(tmp_path)).collect(),
        lopsided_dir,
    )
    assert len(calls) == 6


def test_mastery_fit_restarts_after_label_corrections(spark, lopsided_dir, tmp_path):
    learners.mastery_parameters(spark, lopsided_dir, str(tmp_path), iterations=1)
    log = [
        row | {"answered_correctly": row["row_id"] % 3 % 2}
        for row in read_rows(lopsided_dir, "interactions")
    ]
    corrected = write_tables(
        tmp_path / "new",
        {"interactions": log, "questions": read_rows(lopsided_dir, "questions")},
    )
    rerun, fresh = (
        learners.mastery_parameters(spark, corrected, out, iterations=2)
        for out in (str(tmp_path), None)
    )
    assert_same_rows(rerun.toArrow(), fresh.toArrow())


def test_fits_match_with_and_without_broadcast_joins(spark, odd_dir, request):
    def fit_models():
        answers = read_answers(spark, odd_dir)
        sequences = PartSequences(answers, read_parts(spark, odd_dir))
        factors, _ = fit_latent_factors(answers, max_iterations=2)
        scores = factors.predict(answers).select("row_id", "probability")
        return (
            sequences.reestimate(sequences.starting_from(DEFAULT_PARAMETERS)).toArrow(),
            scores.toArrow(),
        )

    baseline = fit_models()
    request.getfixturevalue("no_broadcasts")
    request.getfixturevalue("tiny_blocks")
    for actual, expected in zip(fit_models(), baseline):
        assert_same_rows(actual, expected)


def test_latent_factors_capture_user_question_interactions(spark):
    """Users do well only on questions of the same ID parity, which a single ability per user cannot model."""
    rng = np.random.default_rng(0)
    pairs = [(user, question) for user in range(20) for question in range(8)]
    log = [
        make_answer(
            i,
            user,
            i,
            question,
            int(rng.random() < (0.05 if (user + question) % 2 else 0.95)),
        )
        for i, (user, question) in enumerate(pairs)
    ]
    answers = spark.createDataFrame(make_arrow_table("interactions", log))
    model, report = fit_latent_factors(
        answers.filter("row_id % 7 > 0"), factors=1, factor_penalty=1.0
    )
    scores = model.predict(answers.filter("row_id % 7 = 0")).toPandas()
    assert report["converged"]
    assert brute_force.auc(scores.answered_correctly, scores.probability) > 0.85


@pytest.mark.parametrize("tables", ["odd_dir", "lopsided_dir"])
def test_ability_difficulty_fit_matches_ridge_logistic_regression(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    actual = (
        learners.ability_difficulty_fit(spark, data_dir, str(tmp_path))
        .toPandas()
        .set_index(["kind", "entity_id"])
    )
    answers = read_ordered_answers(data_dir)
    one_hot = {
        "user": pd.get_dummies(answers.user_id) * 1.0,
        "question": pd.get_dummies(answers.content_id) * -1.0,
    }
    design = pd.concat(one_hot, axis=1)
    expected = np.exp(
        brute_force.ridge_logistic(design.to_numpy(), answers.label.to_numpy())
    )
    assert len(actual) == len(expected)
    np.testing.assert_array_equal(actual.answers[design.columns], design.abs().sum())
    np.testing.assert_allclose(actual.odds[design.columns], expected, rtol=0.002)
    assert read_report(spark, f"{tmp_path}/ability_fit_report")["converged"]


def test_correctness_coefficients_match_ridge_logistic_regression(
    spark, data_dir, tmp_path
):
    features = run_sql(features_sql.ANSWER_FEATURES, data_dir).to_pandas()
    biases = (
        pd.read_parquet(f"{data_dir}/question_weights.parquet")
        .set_index("question_id")
        .bias
    )
    bias = (features.input_id - 2).map(biases).fillna(0)
    features = features.assign(
        intercept=1.0, bias=bias, elapsed=features.elapsed_seconds / 300
    )
    actual = dict(
        training.correctness_coefficients(spark, data_dir, str(tmp_path)).collect()
    )
    assert list(actual) == [
        "intercept",
        "bias",
        "last_label",
        "mean_label",
        "log_lag",
        "elapsed",
    ]
    expected = brute_force.ridge_logistic(
        features[list(actual)].to_numpy(), features.label.to_numpy()
    )
    np.testing.assert_allclose(list(actual.values()), np.exp(expected), rtol=1e-5)
    assert read_report(spark, f"{tmp_path}/coefficients_report")["converged"]


def test_calibration_matches_isotonic_regression(spark, data_dir):
    actual = evaluation.score_calibration(spark, data_dir).toPandas()
    scored = read_scored_answers(data_dir)
    assert sorted(zip(actual.model_name, actual.row_id)) == sorted(
        zip(scored.model_name, scored.row_id)
    )
    for model, group in scored.groupby("model_name"):
        rows = actual[actual.model_name == model]
        expected = brute_force.isotonic(group.probability, group.label)
        np.testing.assert_allclose(
            rows.calibrated, expected.loc[rows.probability], atol=1e-12
        )


def test_saved_calibration_applies_to_new_scores(spark, small_dir, tmp_path):
    fitted = evaluation.score_calibration(spark, small_dir, str(tmp_path)).toPandas()
    model = fitted.model_name[0]
    new_rows = [
        (model, 1, 0.0),
        (model, 2, 1.0),
        (model, 3, None),
        ("never seen", 4, 0.5),
    ]
    scores = spark.createDataFrame(
        new_rows, "model_name string, row_id long, probability double"
    )
    actual = (
        apply_calibration(scores, read_published(spark, f"{tmp_path}/calibration"))
        .orderBy("row_id")
        .collect()
    )
    levels = fitted.calibrated[fitted.model_name == model]
    assert [row.calibrated for row in actual] == [
        levels.min(),
        levels.max(),
        None,
        None,
    ]


def median_scored_at(scores):
    return scores.scored_at.sort_values().iloc[len(scores) // 2]


def test_later_scores_use_calibration_fitted_before_cutoff(spark, data_dir, tmp_path):
    scored = read_scored_answers(data_dir)
    cutoff = median_scored_at(scored)
    evaluation.calibrate_later_scores(spark, data_dir, str(tmp_path), cutoff=cutoff)
    saved_dir = f"{tmp_path}/earlier_calibration"
    actual = evaluation.calibrate_later_scores(
        spark, data_dir, cutoff=cutoff, calibration_dir=saved_dir
    ).toPandas()
    served = (
        pd.read_parquet(f"{data_dir}/served_scores.parquet")
        .drop_duplicates()
        .query("scored_at >= @cutoff")
    )
    assert sorted(zip(actual.model_name, actual.row_id)) == sorted(
        zip(served.model_name, served.row_id)
    )
    np.testing.assert_array_equal(
        actual.label,
        actual.row_id.map(read_ordered_answers(data_dir).set_index("row_id").label),
    )
    for model, rows in actual.groupby("model_name"):
        train = scored[(scored.model_name == model) & (scored.scored_at < cutoff)]
        levels = (
            brute_force.isotonic(train.probability, train.label)
            if len(train)
            else pd.Series([np.nan], [0.0])
        )
        expected = np.where(
            rows.probability.isna(),
            np.nan,
            np.interp(rows.probability, levels.index, levels),
        )
        np.testing.assert_allclose(rows.calibrated, expected, atol=1e-12)


def test_blend_matches_ridge_logistic_regression_fitted_before_cutoff(
    spark, data_dir, tmp_path
):
    scored = read_scored_answers(data_dir)
    cutoff = median_scored_at(scored)
    actual = (
        evaluation.blend_model_scores(spark, data_dir, str(tmp_path), cutoff=cutoff)
        .toPandas()
        .set_index("row_id")
    )
    predictions = scored.pivot(
        index="row_id", columns="model_name", values="probability"
    )
    clipped = predictions.clip(0.0000001, 0.9999999)
    design = np.log(clipped / (1 - clipped)).fillna(0).assign(intercept=1.0)
    answers = scored.groupby("row_id").agg(
        {"label": "min", "scored_at": "min", "probability": "count"}
    )
    is_train = answers.scored_at < cutoff
    weights = brute_force.ridge_logistic(
        design[is_train].to_numpy(), answers.label[is_train].to_numpy()
    )
    expected = np.c_[
        answers.label, answers.probability, 1 / (1 + np.exp(-design @ weights))
    ][~is_train]
    np.testing.assert_allclose(actual.sort_index(), expected, rtol=1e-6)
    assert read_report(spark, f"{tmp_path}/blend")["converged"]
    row = (
        read_published(spark, f"{tmp_path}/blend_comparison")
        .orderBy("answers")
        .tail(1)[0]
    )
    model_scores = predictions[row.model_name][~is_train].dropna()
    aucs = [
        brute_force.auc(actual.label[model_scores.index], scores)
        for scores in (model_scores, actual.probability[model_scores.index])
    ]
    assert [row.model_auc, row.blend_auc] == pytest.approx(aucs)


def test_blend_predicts_one_half_without_training_data(spark, odd_dir):
    blended = evaluation.blend_model_scores(spark, odd_dir, cutoff="1960-01-01")
    assert {row.probability for row in blended.collect()} == {0.5}


def test_segments_are_compact_and_stable(spark, medium_dir, tmp_path):
    users = (
        learners.learner_segments(spark, medium_dir, str(tmp_path))
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    answers = read_ordered_answers(medium_dir)
    seconds = (answers.prior_question_elapsed_time.fillna(0) / 1000).clip(upper=300)
    per_user = answers.assign(
        seconds=seconds, read=answers.prior_question_had_explanation.eq(True)
    ).groupby("user_id")
    expected = np.column_stack(
        [np.log(per_user.size()), per_user[["label", "seconds", "read"]].mean()]
    )
    np.testing.assert_allclose(users[BEHAVIOR_FEATURES], expected)

    scaled = (users[BEHAVIOR_FEATURES] - users[BEHAVIOR_FEATURES].mean()) / users[
        BEHAVIOR_FEATURES
    ].std(ddof=0)
    centroids = scaled.groupby(users.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        distances[np.arange(len(users)), users.segment].sum()
        <= (scaled.to_numpy() ** 2).sum() / 2
    )
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.95
    np.testing.assert_allclose(
        read_report(spark, f"{tmp_path}/segment_model")["segment_means"],
        centroids,
        atol=0.05,
    )


def test_segmentation_handles_fewer_users_than_segments(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {
            "interactions": [
                make_answer(0, 1, 0),
                make_answer(1, 2, 0),
                make_answer(2, 3, 0, label=0),
            ]
        },
    )
    segments = {
        row.user_id: row.segment
        for row in learners.learner_segments(spark, data_dir).collect()
    }
    assert segments[1] == segments[2] != segments[3]

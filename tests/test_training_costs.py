"""Tests that training on shared, packed histories limits I/O and matches training on feature rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from learntrail.models import correctness, logistic
from learntrail.models.runs import backtest
from learntrail.operators.holdout import Holdout, SplitSettings
from learntrail.plans.inputs import read_answers, read_parts
from tests.support.costs import rows_moved
from tests.support.tables import make_answer, write_tables


def make_skewed_tables(spark, output_dir, num_rows):
    """Build skewed test data: shared account 0 has half the answers, many at one timestamp, and the catalog lacks some questions."""
    samples = (
        np.random.default_rng(0)
        .integers(0, [20, 60, 12, 2, 400], (num_rows, 5))
        .tolist()
    )
    log = [
        make_answer(
            n, n % 2 * user, 20_000 * (time if n % 6 else 9) ** 2, question, label
        )
        | {"prior_question_elapsed_time": 900.0 * elapsed if n % 7 else None}
        for n, (user, time, question, label, elapsed) in enumerate(samples)
    ]
    questions = [{"question_id": n, "part": n % 3 + 1} for n in range(2, 14)]
    data_dir = write_tables(output_dir, {"interactions": log, "questions": questions})
    return read_answers(spark, data_dir), read_parts(spark, data_dir)


def test_training_pass_scans_under_25_bytes_per_answer(spark, tmp_path, monkeypatch):
    scanned_dfs = []
    original_measure = logistic._measure

    def measure_spy(blocks, *args):
        scanned_dfs.append(blocks)
        return original_measure(blocks, *args)

    monkeypatch.setattr(logistic, "_measure", measure_spy)
    correctness.fit_correctness_models(
        *make_skewed_tables(spark, tmp_path, 3000), [10, 25, 50, 100]
    )
    assert scanned_dfs[0].agg(F.sum(F.octet_length("block"))).first()[0] < 25 * 3000


@pytest.mark.usefixtures("tiny_blocks")
def test_packed_histories_and_feature_rows_yield_same_weights(spark, tmp_path):
    answers, questions = make_skewed_tables(spark, tmp_path, 3000)
    window_sizes = [1, 5, 30]
    models = correctness.fit_correctness_models(answers, questions, window_sizes)
    feature_columns = {
        name: column
        for size in window_sizes
        for name, column in correctness._feature_columns(size).items()
    }
    features_df = correctness.add_features(
        models[0].ease.attach(answers, is_training=True), window_sizes
    ).withColumns(feature_columns)
    features_df = features_df.withColumnRenamed("answered_correctly", "label")
    for model, reference_fit in zip(
        models,
        logistic.fit_logistic(features_df, [list(model.weights) for model in models]),
    ):
        assert model.weights == pytest.approx(reference_fit.weights, abs=1e-9)


def test_backtest_folds_share_one_shuffle_and_match_separately_trained_model(
    spark, tmp_path
):
    answers, questions = make_skewed_tables(spark, tmp_path, 3000)
    with rows_moved(spark, tmp_path / "events") as row_counts:
        scores, train_rows = backtest(
            answers, questions, SplitSettings(valid_size=200), 3, 20
        )
        actual = {
            row.row_id: row.probability for row in scores.collect() if row.fold == 2
        }
    assert row_counts.shuffled < 2.5 * 3000

    holdout = Holdout(answers, SplitSettings(valid_size=400))
    model = correctness.fit_correctness_model(holdout.training(answers), questions, 20)
    expected = dict(
        model.predict(answers, F.col("row_id").isin(*actual))
        .select("row_id", "probability")
        .collect()
    )
    assert len(actual) == train_rows[0] - train_rows[1] > 0
    assert actual == pytest.approx(expected, abs=1e-9)

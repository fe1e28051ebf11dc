"""Tests for persisted job outputs, idempotent reruns and recovery after interruption."""

import numpy as np
import pytest

from learntrail.operators.updates import StoredLog, StoredQuestionCounts, StoredWindows
from learntrail.plans import (
    features,
    features_sql,
    ingestion,
    ingestion_sql,
    scoring,
    scoring_sql,
    training,
)
from learntrail.sources.store import read_published, read_report
from learntrail.sources.tables import read_table
from tests.support import brute_force
from tests.support.compare import assert_matches_sql, assert_same_rows
from tests.support.tables import make_answer, read_rows, write_tables


def test_export_lines_are_loaded_or_quarantined_exactly_once(spark, odd_dir, tmp_path):
    lines = read_rows(odd_dir, "export_lines")
    output_dir = f"{tmp_path}/out"
    partial_export_dir = write_tables(tmp_path / "earlier", {"export_lines": lines[:8]})
    for data_dir in (partial_export_dir, odd_dir, odd_dir):
        loaded_df = ingestion.ingest_log_export(spark, data_dir, output_dir)
    assert_matches_sql(loaded_df, ingestion_sql.VALID_EXPORT_LINES, odd_dir)

    quarantine_df = read_published(spark, f"{output_dir}/line_quarantine")
    reasons = {
        (row.file_id, row.line_no): row.reason for row in quarantine_df.collect()
    }
    assert reasons[1, 7] == "wrong number of fields"
    assert reasons[1, 14] == "bad user_id"
    assert reasons[3, 2] == "header lacks a column"
    assert reasons[4, 2] == "file has no header"
    counts = sorted(read_published(spark, f"{output_dir}/line_counts").collect())
    assert counts == [(1, 4, 17), (2, 1, 0), (3, 0, 1), (4, 0, 1), (5, 0, 0)]


@pytest.mark.parametrize("lines_come_again", [True, False])
def test_data_lines_are_loaded_when_header_arrives_late(
    spark, odd_dir, tmp_path, lines_come_again
):
    lines = read_rows(odd_dir, "export_lines")
    data_lines = [line for line in lines if line["line_no"] > 1]
    second_batch = (
        lines if lines_come_again else [line for line in lines if line["line_no"] == 1]
    )
    for name, batch in {"first": data_lines, "second": second_batch}.items():
        data_dir = write_tables(tmp_path / name, {"export_lines": batch})
        loaded_df = ingestion.ingest_log_export(spark, data_dir, f"{tmp_path}/out")
    assert_matches_sql(loaded_df, ingestion_sql.VALID_EXPORT_LINES, odd_dir)
    assert (
        read_published(spark, f"{tmp_path}/out/line_quarantine").count()
        == len(data_lines) - loaded_df.count()
    )
    counts = sorted(read_published(spark, f"{tmp_path}/out/line_counts").collect())
    assert counts == [(1, 4, 17), (2, 1, 0), (3, 0, 1), (4, 0, 1), (5, 0, 0)]


def test_merge_persists_full_log_after_refresh_in_same_output_dir(
    spark, odd_dir, tmp_path
):
    ingestion.refresh_question_stats(spark, odd_dir, str(tmp_path))
    ingestion.merge_feed_into_log(spark, odd_dir, str(tmp_path))
    stored_df = StoredLog(
        read_table(spark, odd_dir, "interactions").limit(0), f"{tmp_path}/log"
    ).rows()
    assert_matches_sql(
        stored_df,
        f"SELECT * EXCLUDE (action) FROM ({ingestion_sql.MERGED_LOG})",
        odd_dir,
    )


def test_catalog_ingestion_is_idempotent(spark, odd_dir, tmp_path):
    first, second = (
        ingestion.ingest_catalog_export(spark, odd_dir, str(tmp_path)).toArrow()
        for _ in range(2)
    )
    assert_same_rows(second.drop("action"), first.drop("action"))
    assert "inserted" not in second["action"].to_pylist()
    assert read_published(spark, f"{tmp_path}/lectures").count() == 15
    assert read_published(spark, f"{tmp_path}/quarantine").count() == 4


def test_feed_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    feed = read_rows(odd_dir, "interaction_feed")
    log = read_rows(odd_dir, "interactions")
    newer_tables = {
        "interactions": log,
        "interaction_feed": [
            message for message in feed if message["delivery_id"] > 200
        ],
    }
    output_dir = f"{tmp_path}/out"
    for data_dir in (write_tables(tmp_path / "newer", newer_tables), odd_dir, odd_dir):
        merged_df = ingestion.merge_feed_into_log(spark, data_dir, output_dir)
    assert_matches_sql(
        merged_df.drop("action"),
        f"SELECT * EXCLUDE (action) FROM ({ingestion_sql.MERGED_LOG})",
        odd_dir,
    )
    assert read_report(spark, f"{output_dir}/merge_report") == {
        "inserted": 0,
        "updated": 0,
        "kept": len(log) + 130,
    }


@pytest.mark.parametrize("derived", [StoredQuestionCounts, StoredWindows])
def test_incremental_refresh_matches_full_rebuild_after_multiple_merges(
    spark, odd_dir, tmp_path, derived
):
    log = StoredLog(read_table(spark, odd_dir, "interactions"), f"{tmp_path}/log")
    feed_table = "interaction_feed"
    derived(log, f"{tmp_path}/derived")
    log.merge(read_table(spark, odd_dir, feed_table).filter("delivery_id < 200"))
    log.merge(read_table(spark, odd_dir, feed_table))

    reopened = derived(log, f"{tmp_path}/derived")
    rebuilt = derived(log, f"{tmp_path}/rebuilt").table.read().toArrow()
    reopened.refresh()
    assert_same_rows(reopened.table.read().toArrow(), rebuilt)
    log.merge(read_table(spark, odd_dir, feed_table))
    for _ in range(2):
        changes_df = reopened.refresh()
        assert changes_df.filter(
            "attempts_change <> 0" if derived is StoredQuestionCounts else "true"
        ).isEmpty()
    assert_same_rows(reopened.table.read().toArrow(), rebuilt)


@pytest.mark.parametrize(
    ("delivered", "expected"),
    [
        (
            [make_answer(50, 1, 500)],
            [(10, "removed", []), (11, "added", [11, 12, 13, 50])],
        ),
        (
            [make_answer(n, 1, n, content_type_id=1) for n in (12, 13)],
            [(10, "removed", [])],
        ),
        (
            [make_answer(n, 1, n, content_type_id=1) for n in (9, 10, 11)],
            [(7, "added", [7, 8, 12, 13]), (8, "removed", []), (10, "removed", [])],
        ),
    ],
)
def test_change_near_end_of_history_updates_only_trailing_windows(
    spark, tmp_path, delivered, expected
):
    feed = [
        row | {"delivery_id": delivery_id} for delivery_id, row in enumerate(delivered)
    ]
    data_dir = write_tables(
        tmp_path,
        {
            "interactions": [make_answer(n, 1, n) for n in range(14)],
            "interaction_feed": feed,
        },
    )
    changes_df = ingestion.refresh_windows(spark, data_dir, window_size=4)
    assert (
        sorted(changes_df.select("window_start", "action", "row_ids").collect())
        == expected
    )


def test_score_windows_accepts_custom_model_and_validates_output_shape(
    spark, odd_dir, tmp_path
):
    def count_unpadded_slots(arrays):
        assert len(arrays) == 7
        return arrays["attention_mask"].cumsum(axis=1)

    scoring.score_windows(
        spark, odd_dir, str(tmp_path), load_model=lambda: count_unpadded_slots
    )
    assert all(
        row.logits[-1] == row.n_answers
        for row in read_published(spark, f"{tmp_path}/window_logits").collect()
    )
    with pytest.raises(Exception, match="one logit per slot"):
        scoring.score_windows(
            spark, odd_dir, load_model=lambda: lambda arrays: arrays["input_ids"][:, 0]
        )


def test_saved_scaling_params_invert_standardization(spark, odd_dir, tmp_path):
    scaled = features.standardized_time_features(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    scaling_params = read_report(spark, f"{tmp_path}/time_scaling")["elapsed_seconds"]
    restored = (
        scaled.elapsed_z * (scaling_params["variance"] + 0.00001) ** 0.5
        + scaling_params["mean"]
    )
    assert (restored.min(), restored.max()) == pytest.approx((0, 300))
    new_answers_df = features.scale_new_answers(
        spark, odd_dir, scaling_dir=f"{tmp_path}/time_scaling"
    )
    assert_matches_sql(new_answers_df, features_sql.SCALED_DELIVERED_ANSWERS, odd_dir)


def test_holdout_report_auc_matches_scores(spark, odd_dir, tmp_path):
    scores = scoring.score_holdout(spark, odd_dir, str(tmp_path)).toPandas()
    reported_auc = read_report(spark, f"{tmp_path}/holdout_report")["valid_auc"]
    assert reported_auc == pytest.approx(
        brute_force.auc(scores.label, scores.probability)
    )


def test_supplied_model_scores_match_equivalent_sequence_model(
    spark, odd_dir, tmp_path
):
    biases = {
        row["question_id"] + 2: row["bias"]
        for row in read_rows(odd_dir, "question_weights")
    }
    weights = {
        (row["feature"], row["code"]): row["weight"]
        for row in read_rows(odd_dir, "feature_weights")
    }
    weights["category", 0] = 0.0

    def predict_additive_logits(arrays):
        timestamps = arrays["timestamp"]
        lag_minutes = np.clip(
            np.diff(timestamps, prepend=timestamps[:, :1]) / 60_000, 0, 1440
        )
        feature_codes = {
            "category": arrays["category_ids"],
            "response": arrays["response_ids"],
            "lag": np.where(
                lag_minutes < 6, lag_minutes // 1, (lag_minutes - 1) // 10 + 6
            ),
            "elapsed": np.minimum(arrays["elapsed_time"] // 1 + 1, 300),
        }
        lookup_weight = np.vectorize(
            lambda feature, code: weights.get((feature, code), 0.0)
        )
        lookup_bias = np.vectorize(lambda input_id: biases.get(input_id, 0.0))
        return lookup_bias(arrays["input_ids"]) + sum(
            lookup_weight(*item) for item in feature_codes.items()
        )

    scores = scoring.score_holdout(
        spark, odd_dir, str(tmp_path), load_model=lambda: predict_additive_logits
    )
    assert_matches_sql(scores, scoring_sql.HOLDOUT_SCORES, odd_dir)
    epoch_scores = (
        read_published(spark, f"{tmp_path}/holdout_scores")
        .filter("is_epoch_valid")
        .toPandas()
    )
    reported_auc = read_report(spark, f"{tmp_path}/holdout_report")["epoch_auc"]
    assert reported_auc == pytest.approx(
        brute_force.auc(epoch_scores.label, epoch_scores.probability)
    )

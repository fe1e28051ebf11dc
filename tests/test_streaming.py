"""Tests for streaming tables with late-arriving data, restarts and replayed micro-batches."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from learntrail.plans import content_sql, streams, streams_sql
from learntrail.plans.inputs import read_supplied_model
from learntrail.session import materialize, new_scratch_path
from learntrail.sources.store import require_latest_version, read_version
from learntrail.sources.tables import read_table
from learntrail.streaming import aggregates, histories
from learntrail.streaming.sources import read_folder_stream
from tests.support.compare import assert_matches_sql
from tests.support.tables import make_answer, make_arrow_table, read_rows

LIVE_TABLES = {
    "log": (
        streams_sql.LATEST_LOG_VERSIONS,
        lambda zone: aggregates.live_log(zone.stream("interaction_feed"), zone.output),
    ),
    "question_stats": (
        content_sql.QUESTION_STATS,
        lambda zone: aggregates.live_question_stats(
            zone.stream("interactions"), zone.output
        ),
    ),
    "hourly_activity": (
        streams_sql.HOURLY_ACTIVITY,
        lambda zone: aggregates.live_hourly_activity(
            zone.stream("interaction_feed"),
            zone.static("questions"),
            zone.static("lectures"),
            zone.output,
        ),
    ),
    "model_monitor": (
        streams_sql.DAILY_MODEL_QUALITY,
        lambda zone: aggregates.live_model_monitor(
            zone.stream("served_scores"), zone.stream("interactions"), zone.output
        ),
    ),
    "user_contexts": (
        streams_sql.USER_CONTEXTS,
        lambda zone: histories.live_user_contexts(
            zone.stream("interactions"), zone.static("questions"), zone.output
        ),
    ),
    "study_sessions": (
        streams_sql.STUDY_SESSIONS,
        lambda zone: histories.live_study_sessions(
            zone.stream("interactions"), zone.output
        ),
    ),
    "bundle_features": (
        streams_sql.BUNDLE_FEATURES,
        lambda zone: histories.live_bundle_features(
            zone.stream("interactions"), zone.output
        ),
    ),
    "answer_scores": (
        streams_sql.ALL_ANSWER_SCORES,
        lambda zone: histories.live_answer_scores(
            zone.stream("interactions"),
            read_supplied_model(zone.spark, zone.data_dir),
            zone.output,
        ),
    ),
}


class LandingZone:
    """Input directories for file-based streaming sources, one per table."""

    def __init__(self, spark, data_dir, base_dir):
        self.spark = spark
        self.data_dir = data_dir
        self.folder = base_dir
        self.output = str(base_dir / "output")

    def drop(self, table_name, rows):
        (self.folder / table_name).mkdir(exist_ok=True)
        file_count = len(list((self.folder / table_name).iterdir()))
        pq.write_table(
            make_arrow_table(table_name, rows),
            self.folder / table_name / f"{file_count}.parquet",
        )

    def stream(self, table_name):
        return read_folder_stream(self.spark, str(self.folder / table_name), table_name)

    def static(self, table_name):
        return read_table(self.spark, self.data_dir, table_name)


@pytest.fixture
def inbox(spark, odd_dir, tmp_path):
    return LandingZone(spark, odd_dir, tmp_path)


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_handles_late_rows_and_failure_between_write_and_checkpoint(
    inbox, odd_dir, name
):
    sql, open_table = LIVE_TABLES[name]
    tables = {
        table: read_rows(odd_dir, table)
        for table in ("interactions", "interaction_feed", "served_scores")
    }
    for table, rows in tables.items():
        random.Random(1).shuffle(rows)
        inbox.drop(table, rows[25:])

    live_table = open_table(inbox)
    original_commit = live_table.commit

    def commit_then_fail(batch_df, batch_id):
        original_commit(batch_df, batch_id)
        raise RuntimeError("stopped for the test")

    live_table.commit = commit_then_fail
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        live_table.catch_up()
    for table, rows in tables.items():
        inbox.drop(table, rows[:25])
    assert_matches_sql(open_table(inbox).catch_up(), sql, odd_dir)


def test_late_row_rewrites_only_adjacent_bundles(spark, inbox):
    def make_bundle(index):
        return make_answer(
            index, 1, index * 10_000_000, prior_question_elapsed_time=float(index)
        )

    inbox.drop(
        "interactions", [make_bundle(index) for index in range(60) if index != 30]
    )
    live_table = histories.live_bundle_features(
        inbox.stream("interactions"), inbox.output
    )
    live_table.catch_up()
    inbox.drop("interactions", [make_bundle(30)])
    assert live_table.catch_up().count() == 60
    written_rows = (
        read_version(spark, require_latest_version(spark, live_table.table.folder))
        .orderBy("timestamp")
        .collect()
    )
    assert [(row.time_lag, row.question_elapsed_time) for row in written_rows] == [
        (10_000_000, n) for n in (30, 31, 32)
    ]


def test_late_row_merges_two_sessions(inbox):
    inbox.drop(
        "interactions",
        [
            make_answer(0, 1, 0),
            make_answer(1, 1, 3_600_000),
            make_answer(2, 1, 5_400_001),
        ],
    )
    live_table = histories.live_study_sessions(
        inbox.stream("interactions"), inbox.output
    )
    assert live_table.catch_up().count() == 3
    inbox.drop("interactions", [make_answer(3, 1, 1_800_000, label=0)])
    assert sorted(live_table.catch_up().collect()) == [
        (1, 0, 3_600_000, 3, 2, 0),
        (1, 5_400_001, 5_400_001, 1, 1, 0),
    ]


def test_hot_key_is_partially_deduplicated_before_shuffle(spark):
    messages_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, NULL, id) AS delivery_id", "'x' AS text"
    )
    deduplicated_df = aggregates.deduplicate_within_batches(
        messages_df, ["delivery_id"]
    )
    assert deduplicated_df.filter("delivery_id IS NOT NULL").count() == 60_000
    assert 1 <= deduplicated_df.filter("delivery_id IS NULL").count() <= 9


def test_micro_batch_cleans_up_only_its_own_scratch_tables(spark, inbox):
    unrelated_df = materialize(spark.range(3))
    scratch_dir = Path(new_scratch_path(spark, "table").removeprefix("file:")).parent
    initial_paths = set(scratch_dir.iterdir())
    inbox.drop("interactions", [make_answer(0, 1, 0), make_answer(1, 1, 70_000)])
    live_table = histories.live_bundle_features(
        inbox.stream("interactions"), inbox.output
    )
    assert sorted(row.time_lag for row in live_table.catch_up().collect()) == [
        0,
        70_000,
    ]
    assert set(scratch_dir.iterdir()) == initial_paths
    assert unrelated_df.count() == 3


def test_multi_file_table_is_replayed_without_copying(spark, odd_dir, tmp_path):
    read_table(spark, odd_dir, "interactions").repartition(4).write.parquet(
        f"{tmp_path}/interactions.parquet"
    )
    for _ in range(2):
        stats_df = streams.stream_question_stats(
            spark, str(tmp_path), f"{tmp_path}/out", batches=2
        )
    assert_matches_sql(stats_df, content_sql.QUESTION_STATS, odd_dir)
    assert (
        require_latest_version(
            spark, f"{tmp_path}/out/live_question_stats/table"
        ).number
        == 1
    )
    assert not (tmp_path / "out" / "live_question_stats" / "replay").exists()

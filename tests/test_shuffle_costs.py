"""Tests that large batches and change feeds shuffle little more than the rows they must sort or update."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from learntrail.operators.joins import BROADCAST_BYTES_SETTING, Lookup
from learntrail.operators import updates
from learntrail.plans.inputs import read_supplied_model
from learntrail.session import default_settings
from learntrail.sources.store import publish
from learntrail.streaming import histories
from tests.support.costs import rows_moved
from tests.support.settings import NO_BROADCASTS
from tests.support.tables import make_answer, write_tables

ROWS = 6000


@pytest.fixture
def log(spark, tmp_path):
    rows = [make_answer(n, n // 70, n % 70 * 60_000, n % 5, n % 2) for n in range(ROWS)]
    return spark.read.parquet(
        f"{write_tables(tmp_path / 'tables', {'interactions': rows})}/interactions.parquet"
    )


@pytest.fixture(autouse=True)
def small_broadcasts(spark):
    with default_settings(spark, NO_BROADCASTS | {BROADCAST_BYTES_SETTING: "4000"}):
        yield


def run_three_batches(live_table):
    for batch_id in range(3):
        live_table.commit(
            live_table.stream.filter(f"row_id DIV {ROWS // 3} = {batch_id}"), batch_id
        )
    return live_table.read().collect()


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_lookup_does_not_shuffle_unmatched_rows(spark, tmp_path, how):
    df = spark.range(ROWS).selectExpr("nullif(id, 20) AS row_id")
    keys = spark.range(0, ROWS, 20).selectExpr("int(nullif(id, 40)) AS row_id")
    lookup = Lookup(keys, ["row_id"])
    with rows_moved(spark, tmp_path / "events") as metrics:
        actual = lookup.attach(df, how).collect()
    assert sorted(actual, key=str) == sorted(
        df.join(keys, "row_id", how).collect(), key=str
    )
    assert not lookup.is_small and metrics.shuffled < ROWS / 4


def test_counting_and_reading_bundles_adds_no_shuffle(spark, log, tmp_path):
    with rows_moved(spark, tmp_path / "events") as metrics:
        actual = run_three_batches(
            histories.live_bundle_features(log, f"{tmp_path}/live")
        )
    expected = [
        (n // 70, n % 70 * 60_000, 60_000 if n % 70 else 0) for n in range(ROWS)
    ]
    assert (
        sorted((row.user_id, row.timestamp, row.time_lag) for row in actual) == expected
    )
    assert metrics.shuffled < 3 * ROWS


def make_feed(log, step):
    """Build a change feed with one label update and one insert for every ``step`` rows."""
    updated = log.filter(f"row_id % {step} = 0").withColumn(
        "answered_correctly", 1 - F.col("answered_correctly")
    )
    inserted = updated.withColumn("row_id", F.col("row_id") + ROWS)
    return updated.union(inserted).withColumn("delivery_id", F.col("row_id"))


def test_merge_does_not_shuffle_unchanged_rows(spark, log, tmp_path):
    with rows_moved(spark, tmp_path / "events") as metrics:
        merged = (
            updates.StoredLog(log, f"{tmp_path}/log")
            .merge(make_feed(log, 30))
            .collect()
        )
    assert Counter(row.action for row in merged) == {
        "inserted": 200,
        "updated": 200,
        "kept": ROWS - 200,
    }
    assert metrics.shuffled < ROWS


def test_reading_scores_deduplicates_replays_without_full_shuffle(
    spark, log, odd_dir, tmp_path
):
    live_table = histories.live_answer_scores(
        log, read_supplied_model(spark, odd_dir), f"{tmp_path}/live"
    )
    batches = [
        live_table.stream.filter(f"row_id DIV {ROWS // 3} = {batch_id}")
        for batch_id in range(3)
    ]
    batches[2] = batches[2].union(
        live_table.stream.filter(F.col("row_id").isin(5, ROWS // 2, ROWS - 1))
    )
    for batch_id, batch_df in enumerate(batches):
        live_table.commit(batch_df, batch_id)
    with rows_moved(spark, tmp_path / "events") as metrics:
        assert sorted(row.row_id for row in live_table.read().collect()) == list(
            range(ROWS)
        )
    assert metrics.shuffled < ROWS / 4


def test_refresh_computes_net_changes_in_one_shuffle(spark, log, tmp_path):
    stored_log = updates.StoredLog(log, f"{tmp_path}/log")
    windows = updates.StoredWindows(stored_log, f"{tmp_path}/windows", 36)
    stored_log.merge(make_feed(log, 70))
    with rows_moved(spark, tmp_path / "events") as metrics:
        windows.refresh()
    rebuilt = updates.StoredWindows(stored_log, f"{tmp_path}/rebuilt", 36)
    assert sorted(windows.table.read().collect()) == sorted(
        rebuilt.table.read().collect()
    )
    assert metrics.shuffled < 3 * ROWS


def test_partitioned_publish_does_not_buffer_rows(spark, log, tmp_path):
    with rows_moved(spark, tmp_path / "events") as metrics:
        published = publish(log, f"{tmp_path}/published", ["answered_correctly"])
    assert metrics.task_memory == 0
    assert sorted(published.collect()) == sorted(log.collect())

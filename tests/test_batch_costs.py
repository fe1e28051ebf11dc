"""A batch of one row costs about the same when the table and the shared account are ten times as large."""

import pytest
from pyspark.sql import functions as F

from learntrail.operators.answers import filter_answers
from learntrail.operators.pruning import MAX_RANGES, build_range_filter
from learntrail.operators.updates import StoredLog, StoredQuestionCounts, StoredWindows
from learntrail.plans.inputs import read_parts, read_supplied_model
from learntrail.sources.schemas import INTERACTIONS
from learntrail.sources.store import PAGE_ROWS
from learntrail.sources.tables import conform_to_schema
from learntrail.streaming import histories
from tests.support.costs import rows_moved
from tests.support.tables import make_answer

SIZES = (12_000, 120_000)
HOURS = 500
SPAN_MS = HOURS * 3_600_000


def make_skewed_log(spark, rows):
    """The shared account 0 has a third of the rows, and every other user two. All histories span the same hours."""
    number = F.col("id")
    own = {
        "row_id": number,
        "user_id": F.when(number % 3 == 0, 0).otherwise(F.floor(number / 3) + 1),
        "timestamp": number * (SPAN_MS // rows),
    }
    columns = {name: F.lit(value) for name, value in make_answer(0, 0, 0).items()} | own
    return conform_to_schema(
        spark.range(rows, numPartitions=2).withColumns(columns), INTERACTIONS, "log"
    )


def make_late_row(log):
    return log.filter("row_id = 0").withColumns(
        {"row_id": F.lit(10**10), "timestamp": F.lit(SPAN_MS - 7).cast("long")}
    )


def assert_cost_independent_of_size(small, large):
    """Only whole pages are read and whole hours worked on, so a few of each may be added."""
    assert 0 < large.scans.total() <= small.scans.total() + 3 * PAGE_ROWS
    assert 0 < large.written <= small.written + 6 * SIZES[-1] / 3 / HOURS


@pytest.mark.parametrize(
    "name", ["answer_scores", "bundle_features", "user_contexts", "study_sessions"]
)
def test_a_stream_batch(spark, odd_dir, tmp_path, name):
    open_table = {
        "answer_scores": lambda log, at: histories.live_answer_scores(
            log, read_supplied_model(spark, odd_dir), at
        ),
        "bundle_features": histories.live_bundle_features,
        "user_contexts": lambda log, at: histories.live_user_contexts(
            log, read_parts(spark, odd_dir), at
        ),
        "study_sessions": histories.live_study_sessions,
    }[name]

    def cost(rows):
        live = open_table(make_skewed_log(spark, rows), f"{tmp_path}/{rows}")
        live.commit(live.stream, 0)
        with rows_moved(spark, tmp_path / f"events_{rows}") as moved:
            live.commit(make_late_row(live.stream), 1)
        return moved

    assert_cost_independent_of_size(*map(cost, SIZES))


def test_a_refresh(spark, tmp_path):
    def cost(rows):
        log = StoredLog(make_skewed_log(spark, rows), f"{tmp_path}/{rows}/log")
        log.store_initial()
        derived = [
            kind(log, f"{tmp_path}/{rows}/{kind.__name__}")
            for kind in (StoredQuestionCounts, StoredWindows)
        ]
        with rows_moved(spark, tmp_path / f"events_{rows}") as moved:
            log.merge(
                make_late_row(filter_answers(make_skewed_log(spark, rows))).withColumn(
                    "delivery_id", F.lit(2**40)
                )
            )
            for table in derived:
                assert not table.refresh().isEmpty()
        return moved

    assert_cost_independent_of_size(*map(cost, SIZES))


def test_many_keys_are_covered_by_few_ranges(spark):
    keys = spark.range(-50_000, 50_000, numPartitions=2)
    wanted = keys.filter(f"id BETWEEN 0 AND {10 * MAX_RANGES} OR id % 20001 = 0")
    kept = keys.filter(build_range_filter(wanted, "id"))
    assert wanted.subtract(kept).isEmpty()
    assert kept.count() == wanted.count()

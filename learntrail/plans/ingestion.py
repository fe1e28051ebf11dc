"""Jobs that ingest exports and feeds and incrementally update the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from learntrail.operators.history import WINDOW_SIZE
from learntrail.operators.questions import with_difficulty_and_popularity
from learntrail.operators.updates import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    StoredLog,
    StoredQuestionCounts,
    StoredWindows,
    upsert_catalog,
)
from learntrail.operators.windows import WINDOW_KEY
from learntrail.session import checkpoint, resolve_output_folder
from learntrail.sources.csv_lines import (
    LECTURE_FIELDS,
    LOG_FIELDS,
    NO_HEADER_REASON,
    QUESTION_FIELDS,
    parse_lines,
)
from learntrail.sources.schemas import LECTURE_CONTENT_TYPE, QUESTION_CONTENT_TYPE
from learntrail.sources.store import (
    KeyedTable,
    find_latest_version,
    publish,
    read_appended,
    read_published,
    write_report,
)
from learntrail.sources.tables import read_table

LINE_KEY = ["file_id", "line_no"]


def ingest_log_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV exports of the log into a typed table, and quarantine invalid lines with a rejection reason.

    Each run appends the lines not yet accepted or quarantined to ``lines`` as one atomic version. A line whose file
    has no header yet stays pending and is retried on the next run. Publishes the current ``line_quarantine`` and
    per-file ``line_counts``, and returns all valid lines ingested so far.
    """
    folder = resolve_output_folder(spark, output_dir)

    def read_by_status(status: str) -> DataFrame:
        return read_appended(spark, f"{folder}/lines", f"status={status}")

    def read_pending() -> DataFrame:
        return read_published(spark, f"{folder}/lines").filter(
            F.col("status") == "waiting"
        )

    lines = read_table(spark, data_dir, "export_lines")
    if find_latest_version(spark, f"{folder}/lines"):
        lines = lines.union(
            read_pending()
            .join(lines.select(*LINE_KEY), LINE_KEY, "left_anti")
            .select(*lines.columns)
        )
        processed = read_by_status("good").unionByName(read_by_status("quarantined"))
        parsed = parse_lines(lines, "file_id", LOG_FIELDS).join(
            processed, LINE_KEY, "left_anti"
        )
    else:
        parsed = parse_lines(lines, "file_id", LOG_FIELDS)
    is_invalid = F.col("reason").isNotNull()
    status = (
        F.when(F.col("reason") == NO_HEADER_REASON, "waiting")
        .when(is_invalid, "quarantined")
        .otherwise("good")
    )
    publish(
        parsed.withColumns(
            {"status": status, "line": F.when(is_invalid, F.col("line"))}
        ),
        f"{folder}/lines",
        ["status"],
    )

    rejected = (
        read_by_status("quarantined")
        .unionByName(read_pending())
        .select(*LINE_KEY, "line", "reason")
    )
    all_lines = publish(rejected, f"{folder}/line_quarantine").unionByName(
        read_by_status("good"), allowMissingColumns=True
    )
    all_lines = all_lines.unionByName(
        lines.filter(F.col("line_no") == 1), allowMissingColumns=True
    )
    counts = [
        F.count_if(~is_invalid & (F.col("line_no") > 1)).alias("good_lines"),
        F.count_if(is_invalid).alias("bad_lines"),
    ]
    publish(all_lines.groupBy("file_id").agg(*counts), f"{folder}/line_counts")
    return read_by_status("good").select(*LINE_KEY, *LOG_FIELDS)


def ingest_catalog_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a CSV export into the stored ``questions`` and ``lectures``, and write invalid lines to ``quarantine``.

    Returns the union of both catalogs, with the upsert action for each row.
    """
    folder = resolve_output_folder(spark, output_dir)
    lines = read_table(spark, data_dir, "catalog_lines")

    def ingest_catalog(
        name: str, key: str, content_type: int, fields: dict
    ) -> tuple[DataFrame, DataFrame]:
        parsed = checkpoint(
            parse_lines(
                lines.filter(F.col("file_name") == f"{name}.csv"), "file_name", fields
            )
        )
        table = KeyedTable(read_table(spark, data_dir, name), f"{folder}/{name}", [key])
        catalog = upsert_catalog(table, parsed.filter(F.col("reason").isNull()))
        rejected = parsed.filter(F.col("reason").isNotNull()).select(
            "file_name", "line_no", "line", "reason"
        )
        return (
            catalog.withColumnRenamed(key, "content_id").withColumn(
                "content_type_id", F.lit(content_type)
            ),
            rejected,
        )

    questions, rejected_questions = ingest_catalog(
        "questions", "question_id", QUESTION_CONTENT_TYPE, QUESTION_FIELDS
    )
    lectures, rejected_lectures = ingest_catalog(
        "lectures", "lecture_id", LECTURE_CONTENT_TYPE, LECTURE_FIELDS
    )
    publish(rejected_questions.unionByName(rejected_lectures), f"{folder}/quarantine")
    return questions.unionByName(lectures, allowMissingColumns=True).select(
        "content_type_id",
        "content_id",
        "part",
        "bundle_id",
        "correct_answer",
        "tags",
        "tag",
        "type_of",
        "action",
    )


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a feed of new and corrected rows into the stored ``log``, and report the row count per action."""
    folder = resolve_output_folder(spark, output_dir)
    log = _open_stored_log(spark, data_dir, folder)
    log.store_initial()
    merged = log.merge(read_table(spark, data_dir, "interaction_feed"))
    counts = merged.agg(
        *[
            F.count_if(F.col("action") == action).alias(action)
            for action in (INSERTED, UPDATED, UNCHANGED)
        ]
    )
    write_report(spark, f"{folder}/merge_report", counts.first().asDict())
    return merged


def refresh_question_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the stored ``question_counts`` from a feed's rows and the rows they replace."""
    folder = resolve_output_folder(spark, output_dir)
    log = _open_stored_log(spark, data_dir, folder)
    counts = StoredQuestionCounts(log, f"{folder}/question_counts")
    log.merge(read_table(spark, data_dir, "interaction_feed"))
    return with_difficulty_and_popularity(counts.refresh()).select(
        "content_id",
        "attempts",
        "correct",
        "difficulty",
        "popularity",
        "attempts_change",
        "correct_change",
    )


def refresh_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    window_size: int = WINDOW_SIZE,
) -> DataFrame:
    """Rebuild the stored ``windows`` for the users affected by a feed, and return the windows that changed."""
    folder = resolve_output_folder(spark, output_dir)
    log = _open_stored_log(spark, data_dir, folder)
    windows = StoredWindows(log, f"{folder}/windows", window_size)
    log.merge(read_table(spark, data_dir, "interaction_feed"))
    return windows.refresh().select(*WINDOW_KEY, "action", "row_ids", "target")


def _open_stored_log(spark: SparkSession, data_dir: str, folder: str) -> StoredLog:
    return StoredLog(read_table(spark, data_dir, "interactions"), f"{folder}/log")

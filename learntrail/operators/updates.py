"""Upsert new and corrected rows into stored tables, and incrementally refresh the tables derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero
from learntrail.operators.answers import LABEL, PRIOR_ELAPSED, filter_answers
from learntrail.operators.history import WINDOW_SIZE, select_recent_with_lookback
from learntrail.operators.joins import Lookup, attach
from learntrail.operators.pruning import KeySelection, build_range_filter
from learntrail.operators.questions import compute_question_counts
from learntrail.operators.skew import estimate_num_tasks
from learntrail.operators.windows import WINDOW_KEY, build_train_windows
from learntrail.session import checkpoint, materialize
from learntrail.sources.schemas import INTERACTIONS
from learntrail.sources.store import DELETED_COLUMN, KeyedTable, find_latest_version

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "kept"
# Answer columns stored with each window, so that any change affecting model input can be detected.
WINDOW_ARRAYS = {
    "row_ids": "row_id",
    "timestamps": "timestamp",
    "content_ids": "content_id",
    "target": LABEL,
    "prior_elapsed_times": PRIOR_ELAPSED,
}


def upsert_catalog(table: KeyedTable, lines: DataFrame) -> DataFrame:
    """Upsert parsed release ``lines``, keeping the last line per key. Return the catalog with each row's ``action``."""
    existing = table.read()
    versions = existing.withColumn("line_no", F.lit(0)).unionByName(
        lines.select(*existing.columns, "line_no")
    )
    action = (
        F.when(F.max("line_no") == 0, UNCHANGED)
        .when(F.min("line_no") == 0, UPDATED)
        .otherwise(INSERTED)
    )
    latest_values = [
        F.max_by(name, "line_no").alias(name)
        for name in existing.columns
        if name not in table.key
    ]
    return table.replace(
        versions.groupBy(*table.key).agg(*latest_values, action.alias("action"))
    )


def get_latest_versions(feed: DataFrame) -> DataFrame:
    """Deduplicate a feed by ``row_id``, returning the log columns and ``delivery_id`` of the latest delivery."""
    latest_values = [
        F.max_by(name, "delivery_id").alias(name)
        for name in INTERACTIONS
        if name != "row_id"
    ]
    return feed.groupBy("row_id").agg(
        *latest_values, F.max("delivery_id").alias("delivery_id")
    )


def _get_replaced_ids(log: DataFrame, updates: DataFrame) -> DataFrame:
    """Return a superset of the log row IDs replaced by ``updates``, limited to the log's IDs if too large to broadcast."""
    id_lookup = Lookup(updates.select("row_id"), ["row_id"])
    return (
        id_lookup.table
        if id_lookup.is_small
        else materialize(id_lookup.attach(log.select("row_id"), "left_semi"))
    )


def upsert_log(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``log`` with the latest version of each ``row_id`` in ``feed`` upserted."""
    updates = materialize(get_latest_versions(feed).select(*INTERACTIONS))
    return updates.unionByName(
        attach(log, _get_replaced_ids(log, updates), ["row_id"], "left_anti")
    )


def build_incremental_histories(
    log: DataFrame,
    feed: DataFrame,
    window_size: int = WINDOW_SIZE,
    with_corrections: bool = False,
) -> DataFrame:
    """Return the answers that ``feed`` adds to ``log`` (``is_target``) and the merged history their windows need.

    ``with_corrections`` also marks corrected answers as targets. The result's size depends on the size of the feed
    and how far back it goes, so it is materialized for downstream steps.
    """
    updates = materialize(get_latest_versions(feed).select(*INTERACTIONS))
    updated_keys = KeySelection(updates.select("row_id"), "row_id")
    corrected = updated_keys.pick(
        log.select("row_id", F.lit(with_corrections).alias("is_target")), "row_id"
    )
    feed_answers = materialize(
        filter_answers(updates)
        .join(corrected, "row_id", "left")
        .fillna(True, ["is_target"])
    )
    first_target_times = checkpoint(
        feed_answers.filter("is_target")
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("since"))
    )
    unchanged = updated_keys.lookup.attach(filter_answers(log), "left_anti").withColumn(
        "is_target", F.lit(False)
    )
    affected = attach(
        feed_answers.unionByName(unchanged), first_target_times, ["user_id"], "inner"
    )
    return materialize(
        select_recent_with_lookback(
            affected, F.col("timestamp") >= F.col("since"), window_size
        ).drop("since")
    )


class StoredLog:
    """Persisted interaction log, updated from a feed of new and corrected rows.

    Each row stores the ``delivery_id`` that wrote it, so replayed and stale messages are ignored. Each update stores
    the previous version of the row, so derived tables can be refreshed incrementally without scanning the log.
    """

    def __init__(self, initial: DataFrame, folder: str):
        base_rows = initial.withColumn("delivery_id", F.lit(None).cast("long"))
        self.table = KeyedTable(base_rows, folder, ["row_id"], clustered=True)

    def store_initial(self) -> None:
        """Write a full snapshot of the initial rows with all updates so far applied, unless one already exists."""
        if self.table.rests_on_initial():
            self.table.replace(self.table.read())

    def version(self) -> int:
        """Return the current version, which can be passed to :meth:`changes_after` to read subsequent changes."""
        latest = find_latest_version(self.table.spark, self.table.folder)
        return latest.number if latest else -1

    def rows(self) -> DataFrame:
        return self.table.read().select(*INTERACTIONS)

    def merge(self, feed: DataFrame) -> DataFrame:
        """Upsert the latest version of each row in ``feed``. Return the merged log with each row's ``action``."""
        updates = materialize(get_latest_versions(feed))
        existing = self.rows()
        updated_keys = KeySelection(_get_replaced_ids(existing, updates), "row_id")
        row_struct = F.struct(*INTERACTIONS)
        matched = self.table.read(lambda df: updated_keys.pick(df, "row_id")).select(
            "row_id",
            row_struct.alias("previous"),
            F.col("delivery_id").alias("stored_delivery"),
        )
        is_newer = F.col("stored_delivery").isNull() | (
            F.col("delivery_id") > F.col("stored_delivery")
        )
        action = (
            F.when(F.col("previous").isNull(), INSERTED)
            .when(F.col("previous") == row_struct, UNCHANGED)
            .otherwise(UPDATED)
        )
        changes = (
            updates.join(matched, "row_id", "left")
            .filter(is_newer)
            .withColumn("action", action)
        )
        upserted = self.table.upsert(changes.drop("stored_delivery"))
        overwritten_ids = upserted.filter(F.col("action") != INSERTED).select("row_id")
        unchanged = attach(
            existing, overwritten_ids, ["row_id"], "left_anti"
        ).withColumn("action", F.lit(UNCHANGED))
        return upserted.select(*INTERACTIONS, "action").unionByName(unchanged)

    def changes_after(self, version: int) -> tuple[DataFrame | None, int]:
        """Return the rows added (``sign`` 1) and retracted (``sign`` -1) after ``version``, and the resulting version."""
        updates, latest_version = self.table.updates_after(version)
        if updates is None:
            return None, latest_version
        changed = updates.filter(F.col("action") != UNCHANGED)
        retractions = changed.filter(F.col("action") == UPDATED).select(
            "previous.*", F.lit(-1).alias("sign")
        )
        return (
            changed.select(*INTERACTIONS, F.lit(1).alias("sign")).unionByName(
                retractions
            ),
            latest_version,
        )


class StoredQuestionCounts:
    """Persisted attempt and correct answer counts per question, computed once in full and then updated incrementally."""

    def __init__(self, log: StoredLog, folder: str):
        self.log = log
        self.table = KeyedTable(
            compute_question_counts(log.rows()), folder, ["content_id"]
        )
        if self.table.is_unwritten():
            self.table.replace(self.table.initial, log_version=log.version())

    def refresh(self) -> DataFrame:
        """Apply pending log changes. Return the counts with ``attempts_change`` and ``correct_change``."""
        changes, version = self.log.changes_after(self.table.notes()["log_version"])
        previous_counts = self.table.read()
        if changes is not None:
            deltas = filter_answers(changes).select(
                "content_id", "sign", F.col("sign") * F.col(LABEL)
            )
            sums = [F.sum(name).alias(name) for name in ("attempts", "correct")]
            counts = (
                previous_counts.union(deltas)
                .groupBy("content_id")
                .agg(*sums)
                .filter(F.col("attempts") > 0)
            )
            self.table.replace(counts, log_version=version)
        joined = self.table.read().join(
            previous_counts.toDF("content_id", "_attempts", "_correct"),
            "content_id",
            "left",
        )
        change_cols = [
            (F.col(name) - coalesce_zero(f"_{name}")).alias(f"{name}_change")
            for name in ("attempts", "correct")
        ]
        return joined.select(*previous_counts.columns, *change_cols)


class StoredWindows:
    """Persisted windows for all users, built once in full and then rebuilt only from where a history changed.

    Stored windows contain all required answer columns, so a refresh reads the log's changes rather than the full log.
    """

    def __init__(self, log: StoredLog, folder: str, size: int = WINDOW_SIZE):
        self.log = log
        self.size = size
        answers = filter_answers(log.rows())
        self.table = KeyedTable(
            self._with_end(self._cut(answers.limit(0))),
            folder,
            WINDOW_KEY,
            clustered=True,
        )
        if self.table.is_unwritten():
            self.table.replace(
                self._with_end(self._cut(answers)), log_version=log.version(), size=size
            )
        if self.table.notes()["size"] != size:
            raise ValueError(
                f"{folder} holds windows of size {self.table.notes()['size']}, not {size}"
            )

    def refresh(self) -> DataFrame:
        """Apply pending log changes. Return the added, changed and removed windows, each with its ``action``."""
        changes, version = self.log.changes_after(self.table.notes()["log_version"])
        if changes is None:
            return self._differences(self.table.initial, self.table.initial)
        columns = ["user_id", *WINDOW_ARRAYS.values()]
        changes = filter_answers(changes).select(*columns, "sign")
        rebuild_offsets = self._origins(changes)
        in_range = build_range_filter(
            rebuild_offsets.table.withColumn("high", F.lit(2**63 - 1)),
            "user_id",
            "window_start",
        )

        def with_rebuild_offset(windows: DataFrame) -> DataFrame:
            return rebuild_offsets.attach(windows, "inner", spread_by="window_start")

        start = F.col("window_start")
        offset = F.col("low")
        old_windows = materialize(
            self.table.read(
                lambda df: with_rebuild_offset(df.filter(in_range)).filter(
                    start >= offset
                )
            )
        )
        slots = F.arrays_zip(
            *[F.col(array).alias(column) for array, column in WINDOW_ARRAYS.items()]
        )
        stored_answers = old_windows.select(
            "user_id", F.inline(slots), F.lit(0).alias("sign")
        )
        num_tasks = estimate_num_tasks(
            old_windows.sparkSession,
            old_windows.agg(coalesce_zero(F.sum(F.size("row_ids")))).first()[0]
            + changes.count(),
        )
        # Count each stored answer once, even if it appears in two overlapping windows.
        net_count = F.sum("sign") + F.max((F.col("sign") == 0).cast("int"))
        merged = (
            stored_answers.unionByName(changes)
            .repartition(num_tasks, "row_id")
            .groupBy(*columns)
            .agg(net_count.alias("sign"))
        )
        new_windows = self._cut(
            materialize(merged.filter(F.col("sign") > 0).drop("sign"))
        )
        diff = self._differences(
            old_windows,
            with_rebuild_offset(new_windows).withColumn("window_start", start + offset),
        )
        diff = self._with_end(diff).withColumn(
            DELETED_COLUMN, F.col("action") == "removed"
        )
        return self.table.upsert(diff, log_version=version, size=self.size).drop(
            DELETED_COLUMN, "full_at"
        )

    def _origins(self, changed_answers: DataFrame) -> Lookup:
        """Return each affected user's rebuild offset as ``low``.

        This is the start of the last full, stride-aligned window before the user's earliest change, or 0 if none exists.
        """
        first_change_times = checkpoint(
            changed_answers.groupBy("user_id").agg(F.min("timestamp").alias("since"))
        )
        affected_users = KeySelection(first_change_times, "user_id")
        window_ends = self.table.read(
            lambda df: affected_users.pick(df, "window_start")
        ).select(*WINDOW_KEY, "full_at")
        is_unaffected = (F.col("window_start") % self.size == 0) & (
            F.col("full_at") < F.col("since")
        )
        unaffected = affected_users.lookup.attach(
            window_ends, "inner", spread_by="window_start"
        ).filter(is_unaffected)
        offsets = unaffected.groupBy("user_id").agg(F.max("window_start").alias("low"))
        return Lookup(
            checkpoint(
                first_change_times.join(offsets, "user_id", "left")
                .drop("since")
                .fillna({"low": 0})
            ),
            ["user_id"],
        )

    def _cut(self, answers: DataFrame) -> DataFrame:
        return build_train_windows(answers, WINDOW_ARRAYS, self.size).select(
            *WINDOW_KEY, *WINDOW_ARRAYS
        )

    def _with_end(self, windows: DataFrame) -> DataFrame:
        return windows.withColumn("full_at", F.get("timestamps", self.size - 1))

    @staticmethod
    def _differences(old: DataFrame, new: DataFrame) -> DataFrame:
        payload = F.struct(*WINDOW_ARRAYS)
        joined = old.select(*WINDOW_KEY, payload.alias("old")).join(
            new.select(*WINDOW_KEY, payload.alias("new")), WINDOW_KEY, "full"
        )
        action = (
            F.when(F.col("old").isNull(), "added")
            .when(F.col("new").isNull(), "removed")
            .otherwise("changed")
        )
        arrays = [
            F.coalesce(F.col("new")[name], F.array()).alias(name)
            for name in WINDOW_ARRAYS
        ]
        return joined.filter(~F.col("old").eqNullSafe(F.col("new"))).select(
            *WINDOW_KEY, action.alias("action"), *arrays
        )

"""Live tables that depend on the order of a user's rows.

A late-arriving row can fall anywhere in a user's history, and a history can be too large for a single state value. The
stored table therefore acts as the state: each micro-batch reads the stored rows adjacent to its own, applies the batch
operators to them, and upserts the rows that changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from learntrail.functions.arrays import take_last, stack_columns
from learntrail.functions.numeric import int_div, coalesce_zero
from learntrail.functions.timing import HOUR_MS, MINUTE_MS
from learntrail.models.additive import AdditiveModel
from learntrail.operators.answers import (
    LABEL,
    PRIOR_ELAPSED,
    PRIOR_EXPLAINED,
    is_answer,
    is_correct_answer,
    build_question_part_lookup,
    filter_answers,
    with_model_inputs,
)
from learntrail.operators.bundles import (
    BUNDLE_FEATURES,
    BUNDLE_KEY,
    PRIOR_COLUMNS,
    attach_bundle_features,
)
from learntrail.operators.examples import INPUT_ARRAYS
from learntrail.operators.history import WINDOW_SIZE, with_history
from learntrail.operators.joins import Lookup
from learntrail.operators.ordering import top_n_per_group
from learntrail.operators.pruning import KeySelection, build_range_filter
from learntrail.session import checkpoint, materialize
from learntrail.sources.schemas import LECTURE_CONTENT_TYPE, QUESTION_CONTENT_TYPE
from learntrail.sources.store import DELETED_COLUMN, FRESH_COLUMN, KeyedTable
from learntrail.streaming.live_table import LiveTable

SESSION_GAP_MS = 30 * MINUTE_MS
_HOUR_KEY = ["user_id", "hour"]
_MAX_BITMAP_WORDS = 16


def live_user_contexts(
    log: DataFrame, questions: DataFrame, folder: str, window_size: int = WINDOW_SIZE
) -> LiveTable:
    """Maintain each user's totals and last ``window_size - 1`` answers, the history used to predict the next answer."""
    part_lookup = build_question_part_lookup(questions)
    array_fields = INPUT_ARRAYS | {LABEL: LABEL}
    entry = F.struct(
        "timestamp", "row_id", "input_id", "category_id", "elapsed_time", LABEL
    )
    entry_schema = f"timestamp long, row_id long, input_id long, category_id int, elapsed_time double, {LABEL} int"

    def update(answers: DataFrame, table: KeyedTable) -> DataFrame:
        latest = top_n_per_group(
            answers,
            ["user_id"],
            [F.desc("timestamp"), F.desc("row_id")],
            window_size - 1,
        )
        recent = (
            with_model_inputs(part_lookup.attach(latest))
            .groupBy("user_id")
            .agg(F.collect_list(entry).alias("recent"))
        )
        totals = answers.groupBy("user_id").agg(
            F.count("*").alias("answers"), F.sum(LABEL).alias("correct")
        )
        combined = _read_rows_for_batch_users(table, answers, "user_id").unionByName(
            totals.join(recent, "user_id", "left")
        )
        return combined.groupBy("user_id").agg(
            F.sum("answers").alias("answers"),
            F.sum("correct").alias("correct"),
            take_last(
                F.sort_array(F.flatten(F.collect_list("recent"))), window_size - 1
            ).alias("recent"),
        )

    return LiveTable(
        filter_answers(log),
        folder,
        ["user_id"],
        schema=f"user_id long, answers long, correct long, recent array<struct<{entry_schema}>>",
        update=update,
        clustered=True,
        view=lambda df: df.withColumns(
            {name: F.col("recent")[field] for name, field in array_fields.items()}
        ).drop("recent"),
    )


def live_study_sessions(
    log: DataFrame, folder: str, gap_ms: int = SESSION_GAP_MS
) -> LiveTable:
    """Sessionize each user's activity, starting a new session after an inactivity gap of more than ``gap_ms``."""
    count_conditions = {
        "answers": is_answer(),
        "correct": is_correct_answer(),
        "lecture_views": ~is_answer(),
    }
    start = F.col("session_start")
    end = F.col("session_end")

    def update(batch: DataFrame, table: KeyedTable) -> DataFrame:
        # Rows in the same gap_ms time bucket always share a session. Pre-aggregating them leaves at most one partial
        # session and one stored session per user and bucket, regardless of how many rows the user sends.
        intervals = batch.groupBy(
            "user_id", int_div(F.col("timestamp"), gap_ms).alias("period")
        ).agg(
            F.min("timestamp").alias("session_start"),
            F.max("timestamp").alias("session_end"),
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        intervals = intervals.unionByName(
            _read_rows_for_batch_users(table, batch, "session_start"),
            allowMissingColumns=True,
        )
        is_stored = F.col("period").isNull()
        user_window = Window.partitionBy("user_id").orderBy(start, is_stored)
        is_new_session = (
            start
            - F.max(end).over(user_window.rowsBetween(Window.unboundedPreceding, -1))
            > gap_ms
        )
        sessions = (
            intervals.withColumn("opens", is_new_session)
            .withColumn("session", F.count_if("opens").over(user_window))
            .groupBy("user_id", "session")
            .agg(
                F.min(start).alias("first"),
                F.max(end).alias("session_end"),
                *[F.sum(name).alias(name) for name in count_conditions],
                F.collect_list(F.when(is_stored, start)).alias("absorbed"),
                F.min(is_stored).alias("untouched"),
            )
            .filter(~F.col("untouched"))
            .withColumn(
                "session_start", F.explode(F.array_union("absorbed", F.array("first")))
            )
        )
        return sessions.select(
            *table.initial.columns, (start != F.col("first")).alias(DELETED_COLUMN)
        )

    schema = ", ".join(
        f"{name} long"
        for name in ("user_id", "session_start", "session_end", *count_conditions)
    )
    return LiveTable(
        log,
        folder,
        ["user_id", "session_start"],
        schema=schema,
        update=update,
        clustered=True,
    )


def live_bundle_features(log: DataFrame, folder: str) -> LiveTable:
    """Maintain each bundle's size, time lag and feedback. A late row updates its own bundle and the adjacent ones."""
    state_schema = f"first_row long, first_answer long, {PRIOR_ELAPSED} double, {PRIOR_EXPLAINED} boolean"
    feature_schema = (
        "time_lag long, question_elapsed_time double, question_had_explanation boolean"
    )
    row_id = F.col("row_id")
    first_row = F.col("first_row")
    first_answer = F.col("first_answer")

    def update(batch: DataFrame, table: KeyedTable) -> DataFrame:
        initial_state = {
            "n_rows": F.lit(1),
            "first_row": row_id,
            "first_answer": F.when(is_answer(), row_id),
        }
        new_rows = batch.withColumns(initial_state).select(
            *BUNDLE_KEY, *initial_state, *PRIOR_COLUMNS
        )
        bundles = materialize(
            _with_context_rows(new_rows, table, first_answer.isNotNull(), reach=1)
            .groupBy(*BUNDLE_KEY)
            .agg(
                F.sum("n_rows").alias("n_rows"),
                *[F.min(name).alias(name) for name in ("first_row", "first_answer")],
                *[F.min_by(name, first_answer).alias(name) for name in PRIOR_COLUMNS],
                *[F.max(name).alias(name) for name in ("affected", "is_new")],
                F.min("is_new").alias(FRESH_COLUMN),
                *[F.max(name).alias(f"old_{name}") for name in BUNDLE_FEATURES],
            )
        )
        # Represent each bundle by up to two proxy rows: its first answer, and its first row if that is a lecture.
        first_lecture = F.when(~first_row.eqNullSafe(first_answer), first_row)
        proxy_rows = stack_columns(
            {QUESTION_CONTENT_TYPE: first_answer, LECTURE_CONTENT_TYPE: first_lecture},
            "content_type_id",
            "row_id",
        )
        features = attach_bundle_features(
            bundles.select("*", proxy_rows).filter(row_id.isNotNull())
        )
        old_features = F.struct(
            *[F.col(f"old_{name}").alias(name) for name in BUNDLE_FEATURES]
        )
        is_changed = F.col("is_new") | (
            F.col("affected") & (F.struct(*BUNDLE_FEATURES) != old_features)
        )
        return features.filter(is_changed & (row_id == first_row)).select(
            *table.initial.columns, FRESH_COLUMN
        )

    return LiveTable(
        log,
        folder,
        BUNDLE_KEY,
        schema=f"user_id long, timestamp long, task_container_id long, n_rows long, {feature_schema}, {state_schema}",
        update=update,
        clustered=True,
        view=lambda df: df.select(*BUNDLE_KEY, "n_rows", *BUNDLE_FEATURES),
    )


def live_answer_scores(
    log: DataFrame, model: AdditiveModel, folder: str, window_size: int = WINDOW_SIZE
) -> LiveTable:
    """Maintain the model's probability for every answer. A late row rescores the answers whose history includes it."""

    def update(answers: DataFrame, table: KeyedTable) -> DataFrame:
        rows = _with_context_rows(
            answers, table, F.lit(True), window_size - 1
        ).withColumnRenamed("probability", "old")
        scored = model.predict(
            with_history(rows, window_size, mark_repeats=True).filter("affected")
        )
        is_fresh = (F.col("is_new") & ~F.col("is_repeated")).alias(FRESH_COLUMN)
        return scored.filter(~F.col("probability").eqNullSafe(F.col("old"))).select(
            *table.initial.columns, is_fresh
        )

    answers = filter_answers(log).select(
        "row_id", "user_id", "timestamp", "content_id", LABEL, PRIOR_ELAPSED
    )
    return LiveTable(
        answers,
        folder,
        ["user_id", "timestamp", "row_id"],
        schema=f"{answers.schema.toDDL()}, probability double",
        update=update,
        clustered=True,
        view=lambda df: df.select("row_id", "user_id", "probability"),
    )


def _read_rows_for_batch_users(
    table: KeyedTable, batch: DataFrame, spread_by: str
) -> DataFrame:
    """Read the stored rows for the users in ``batch``."""
    if table.is_unwritten():
        return table.read()
    batch_users = KeySelection(
        checkpoint(batch.select("user_id").distinct()), "user_id"
    )
    return table.read(lambda df: batch_users.pick(df, spread_by))


def _with_context_rows(
    new_rows: DataFrame, table: KeyedTable, count_condition: Column, reach: int
) -> DataFrame:
    """Union the new rows (flagged ``is_new``) with the stored rows needed to update the table.

    A stored row's result depends on at most ``reach`` preceding and following rows of the same user that match
    ``count_condition``. Rows that may be within that distance of a new row are flagged ``affected``; the rest only
    provide context for them. Distances are estimated from an auxiliary table of row counts per user and hour, so only
    the required hours are read. Hours with new rows are recounted from scratch, which keeps the counts correct when a
    batch is replayed after a restart. An undercount is safe: it only causes more rows to be read.
    """
    hour = int_div(F.col("timestamp"), HOUR_MS)

    def count_by_hour(df: DataFrame) -> DataFrame:
        key_count = _distinct_count_lower_bound(
            F.when(count_condition, F.xxhash64(*table.key)),
            min(reach // 32 + 1, _MAX_BITMAP_WORDS),
        )
        return df.groupBy(*_HOUR_KEY).agg(
            key_count.alias("rows"), F.max("is_new").alias("touched")
        )

    new_rows = new_rows.withColumns(
        {"is_new": F.lit(True), "affected": F.lit(True), "hour": hour}
    )
    hourly_counts = KeyedTable(
        count_by_hour(new_rows).drop("touched").limit(0),
        f"{table.folder}_hours",
        _HOUR_KEY,
        clustered=True,
    )
    if table.is_unwritten():
        hourly_counts.replace(count_by_hour(new_rows))
        return new_rows.unionByName(table.read(), allowMissingColumns=True)

    touched_hours = checkpoint(
        new_rows.select(*_HOUR_KEY, F.lit(True).alias("touched")).distinct()
    )
    hours_to_read = checkpoint(
        _select_hours_to_read(
            _read_rows_for_batch_users(hourly_counts, touched_hours, "hour"),
            touched_hours,
            reach,
        )
    )
    time_ranges = hours_to_read.groupBy("user_id", "stretch").agg(
        (F.min("hour") * HOUR_MS).alias("low"),
        F.try_add(F.max("hour") * HOUR_MS, F.lit(HOUR_MS)).alias("high"),
    )
    in_range = build_range_filter(
        time_ranges.fillna({"high": 2**63 - 1}), "user_id", "timestamp"
    )
    hour_lookup = Lookup(hours_to_read.drop("stretch"), _HOUR_KEY)

    def join_hours_to_read(df: DataFrame, how: str) -> DataFrame:
        return hour_lookup.attach(
            df.withColumn("hour", hour), how, spread_by="timestamp"
        )

    stored_rows = join_hours_to_read(
        table.read(lambda df: join_hours_to_read(df.filter(in_range), "left_semi")),
        "inner",
    )
    combined = materialize(
        new_rows.unionByName(
            stored_rows.withColumn("is_new", F.lit(False)), allowMissingColumns=True
        )
    )
    hourly_counts.upsert(count_by_hour(combined).filter("touched"))
    return combined


def _distinct_count_lower_bound(hashes: Column, num_words: int) -> Column:
    """Count the bits that the hashes set in a bitmap. Unlike an exact distinct count, this aggregate shuffles no rows."""
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), hashes.bitwiseAND(63).cast("int")
    )
    word_index = F.pmod(F.shiftright(hashes, 6), num_words)
    return sum(
        coalesce_zero(F.bit_count(F.bit_or(F.when(word_index == i, bit_mask))))
        for i in range(num_words)
    ).cast("long")


def _select_hours_to_read(
    hourly_counts: DataFrame, touched_hours: DataFrame, reach: int
) -> DataFrame:
    """Select the stored hours that are ``affected`` or needed as context. A user's adjacent ones share a ``stretch`` ID."""

    def is_within_reach(flag_col: str) -> Column:
        def is_within_reach_on_side(
            order: Column, flagged_offset_col: str, current_offset_col: str
        ) -> Column:
            preceding = (
                Window.partitionBy("user_id")
                .orderBy(order)
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return (
                F.abs(
                    F.col(current_offset_col)
                    - F.last(
                        F.when(F.col(flag_col), F.col(flagged_offset_col)), True
                    ).over(preceding)
                )
                < reach
            )

        is_near = (
            F.col(flag_col)
            | is_within_reach_on_side(F.asc("hour"), "end", "start")
            | is_within_reach_on_side(F.desc("hour"), "start", "end")
        )
        return F.coalesce(is_near, F.lit(False))

    user_window = Window.partitionBy("user_id").orderBy("hour")
    return (
        hourly_counts.unionByName(touched_hours, allowMissingColumns=True)
        .repartition("user_id")
        .groupBy(*_HOUR_KEY)
        .agg(
            coalesce_zero(F.sum("rows")).alias("rows"),
            F.max("touched").alias("touched"),
            F.count("rows").alias("stored"),
        )
        .withColumn("end", F.sum("rows").over(user_window))
        .withColumn("start", F.col("end") - F.col("rows"))
        .withColumn("affected", is_within_reach("touched"))
        .withColumn("needed", is_within_reach("affected"))
        .withColumn("stretch", F.count_if(~F.col("needed")).over(user_window))
        .filter(F.col("needed") & (F.col("stored") > 0))
        .select(*_HOUR_KEY, "affected", "stretch")
    )

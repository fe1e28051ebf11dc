"""Fixed-length examples for sequence models: seven aligned arrays per training window or predicted answer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.arrays import collect_sorted, drop_last, pad_right
from learntrail.functions.numeric import int_div, count_unpadded
from learntrail.functions.timing import lag_minutes
from learntrail.functions.tokens import PAD_ID, START_ID, START_TIME, shift_responses
from learntrail.operators.answers import LABEL, with_model_inputs
from learntrail.operators.history import WINDOW_SIZE
from learntrail.operators.ordering import POSITION, is_owned_row, build_user_blocks
from learntrail.operators.windows import WINDOW_KEY, build_train_windows
from learntrail.session import get_target_parallelism

# Maps each question feature array to the answer column it is collected from.
INPUT_ARRAYS = {
    "input_ids": "input_id",
    "category_ids": "category_id",
    "timestamp": "timestamp",
    "elapsed_time": "elapsed_time",
}
HISTORY_ARRAYS = {**INPUT_ARRAYS, "result_ids": "result_id", "target": LABEL}
MASKS = ["attention_mask", "decoder_attention_mask"]
EXAMPLE_ARRAYS = [*INPUT_ARRAYS, "response_ids", *MASKS]


def pad_and_mask(
    examples: DataFrame, size: int, timestamp_pad: int = PAD_ID
) -> DataFrame:
    """Add ``response_ids`` and both masks to unpadded :data:`HISTORY_ARRAYS`, and right-pad to ``size``."""
    arrays = {name: F.col(name) for name in (*INPUT_ARRAYS, "target")}
    arrays["response_ids"] = shift_responses(F.col("result_ids"))
    arrays |= dict.fromkeys(MASKS, F.array_repeat(F.lit(1), F.size("target")))
    pad_values = dict.fromkeys(arrays, PAD_ID) | {"timestamp": timestamp_pad}
    return examples.withColumns(
        {
            name: pad_right(array, size, F.lit(pad_values[name]))
            for name, array in arrays.items()
        }
    )


def build_training_examples(
    answers: DataFrame, size: int = WINDOW_SIZE, stride: int | None = None
) -> DataFrame:
    """Build one padded example with ``target`` labels per window. ``answers`` must have a ``part`` column."""
    windows = build_train_windows(
        with_model_inputs(answers), HISTORY_ARRAYS, size, stride
    )
    return pad_and_mask(windows, size).select(*WINDOW_KEY, *EXAMPLE_ARRAYS, "target")


def count_unknown_questions(examples: DataFrame) -> DataFrame:
    """Count the answers and distinct questions with no category, deduplicated across overlapping training windows."""
    unknown_indices = F.transform(
        "category_ids", lambda category, index: F.when(category == PAD_ID, index)
    )
    unpadded = F.slice(unknown_indices, 1, count_unpadded(F.col("attention_mask")))
    unknown_answers = examples.select(
        *WINDOW_KEY, "input_ids", F.explode(F.array_compact(unpadded)).alias("slot")
    )
    return unknown_answers.agg(
        F.count_distinct("user_id", F.col("window_start") + F.col("slot")).alias(
            "unknown_question_answers"
        ),
        F.count_distinct(F.get("input_ids", "slot")).alias("unknown_questions"),
    )


def build_prediction_contexts(
    answers: DataFrame,
    is_target: Column,
    size: int = WINDOW_SIZE,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Build unpadded :data:`HISTORY_ARRAYS` from each target answer and up to ``size - 1`` preceding answers.

    Adjacent targets share nearly all of their context. Answers are therefore shuffled once per chunk of ``size``
    targets, and each context is sliced from its chunk only after the last shuffle.
    """
    if size < 1:
        raise ValueError(f"window size must be positive, got {size}")
    blocks = build_user_blocks(with_model_inputs(answers))
    position = F.col(POSITION)
    is_owned_target = is_target & is_owned_row()
    chunk_id = int_div(position, size)
    context_rows = (
        blocks.numbered(size - 1)
        .withColumn(
            "_first_target", F.min(F.when(is_owned_target, position)).over(blocks.whole)
        )
        .filter(position > F.col("_first_target") - size)
        .withColumn("_stretch", F.explode(F.array(chunk_id, chunk_id + 1)))
    )
    target = F.when(
        is_owned_target & (chunk_id == F.col("_stretch")),
        F.struct(POSITION, "row_id", LABEL, *keep_cols),
    )
    chunks = (
        context_rows.groupBy(*blocks.partition, "_stretch")
        .agg(
            collect_sorted(POSITION, *HISTORY_ARRAYS.values()).alias("_rows"),
            F.min(position).alias("_origin"),
            F.collect_list(target).alias("_targets"),
        )
        .filter(F.size("_targets") > 0)
        .withColumns(
            {name: F.col("_rows")[source] for name, source in HISTORY_ARRAYS.items()}
        )
        .repartition(
            get_target_parallelism(answers.sparkSession), "user_id", "_stretch"
        )
    )
    end = (position - F.col("_origin") + 1).cast("int")
    length = F.least(end, F.lit(size))
    contexts = [
        F.slice(name, end - length + 1, length).alias(name) for name in HISTORY_ARRAYS
    ]
    targets = chunks.select("user_id", "_origin", *HISTORY_ARRAYS, F.inline("_targets"))
    return targets.select(
        "row_id", "user_id", *contexts, F.col(LABEL).alias("label"), *keep_cols
    )


def drop_simultaneous(contexts: DataFrame) -> DataFrame:
    """Remove preceding answers that share the target's timestamp, since their results are not known yet.

    Elapsed times refer to the previous bundle, so the target inherits the elapsed time of the first removed answer.
    """
    num_earlier = (
        F.array_position("timestamp", F.element_at("timestamp", -1)).cast("int") - 1
    )
    trimmed = {
        name: F.concat(F.slice(name, 1, num_earlier), F.slice(name, -1, 1))
        for name in HISTORY_ARRAYS
    }
    return contexts.withColumns(
        trimmed | {"elapsed_time": F.slice("elapsed_time", 1, num_earlier + 1)}
    )


def build_prediction_examples(
    answers: DataFrame,
    is_target: Column,
    size: int = WINDOW_SIZE,
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Build one padded, leakage-free example with a ``label`` per target. ``answers`` must have a ``part`` column."""
    contexts = drop_simultaneous(
        build_prediction_contexts(answers, is_target, size, keep_cols)
    )
    return pad_and_mask(contexts, size, START_TIME).select(
        "row_id", "user_id", *EXAMPLE_ARRAYS, "label", *keep_cols
    )


def with_dual_encoder_inputs(examples: DataFrame) -> DataFrame:
    """Add input sequences to padded examples for a model with separate content and knowledge encoders.

    The content sequence is the example with a start token prepended. Dropping its last element gives the knowledge
    sequence, which aligns each question with its own response; dropping its first gives the query sequence.
    """
    content_specs = {
        "content_ids": ("input_ids", START_ID),
        "content_categories": ("category_ids", START_ID),
        "content_times": ("timestamp", START_TIME),
        "content_mask": ("attention_mask", 1),
    }
    content = {
        name: F.concat(F.array(F.lit(start)), F.col(source))
        for name, (source, start) in content_specs.items()
    }
    sequences = examples.withColumns(content).withColumns(
        {
            "knowledge_ids": drop_last(F.col("content_ids")),
            "knowledge_times": drop_last(F.col("content_times")),
            "query_ids": F.col("input_ids"),
            "_latest": F.array_max("content_times"),
        }
    )
    times = F.col("knowledge_times")

    def compute_lag(time: Column, index: Column) -> Column:
        is_out_of_order_padding = (F.get("content_mask", index) == 0) & (
            time < F.col("_latest")
        )
        previous_time = F.get(times, (F.array_position(times, time) - 2).cast("int"))
        return F.when(is_out_of_order_padding, 0.0).otherwise(
            lag_minutes(time, previous_time)
        )

    return sequences.withColumn("knowledge_lag", F.transform(times, compute_lag)).drop(
        "_latest"
    )

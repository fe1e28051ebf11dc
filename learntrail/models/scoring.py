"""Batch inference with any sequence model."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from learntrail.functions.tokens import QUESTION_OFFSET
from learntrail.operators.batches import to_list_array, to_matrix
from learntrail.operators.examples import EXAMPLE_ARRAYS
from learntrail.session import materialize, get_target_parallelism

SequenceModel = Callable[[Mapping[str, np.ndarray]], np.ndarray]

BATCH_SIZE = 128
GROUP_EXAMPLES = 10_000


def score_sequences(
    examples: DataFrame,
    load_model: Callable[[], SequenceModel],
    keep_columns: Sequence[str],
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Score each example and return its ``keep_columns`` and ``logits``.

    ``load_model`` runs once per task. The loaded model receives the seven example arrays by name, each as a
    matrix with up to ``batch_size`` rows, and returns a matrix of the same shape.
    """
    inputs, schema = _prepare_inputs(examples, keep_columns)
    return inputs.mapInArrow(
        lambda batches: _score_batches(load_model(), batches, keep_columns, batch_size),
        schema,
    )


def score_with_question_weights(
    examples: DataFrame,
    weights: DataFrame,
    build_model: Callable[[pa.Table], SequenceModel],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Like :func:`score_sequences`, for a model whose ``weights`` are a table of any size keyed by ``question_id``.

    Examples are hash-partitioned into groups, and ``build_model`` receives only the weights for one group's questions.
    """
    inputs, schema = _prepare_inputs(examples, keep_columns)
    inputs = materialize(inputs)
    num_groups = max(
        math.ceil(inputs.count() / GROUP_EXAMPLES),
        4 * get_target_parallelism(examples.sparkSession),
    )
    inputs = inputs.withColumn("_group", F.pmod(F.xxhash64(*keep_columns), num_groups))
    group_input_ids = inputs.select(
        F.col("_group").alias("_asker"), F.explode("input_ids").alias("input_id")
    ).distinct()
    group_weights = group_input_ids.join(
        weights, F.col("input_id") == F.col("question_id") + QUESTION_OFFSET
    )

    def score_group(example_table: pa.Table, weight_table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _score_batches(
                build_model(weight_table),
                example_table.to_batches(),
                keep_columns,
                8 * BATCH_SIZE,
            )
        )

    return (
        inputs.groupBy("_group")
        .cogroup(group_weights.groupBy("_asker"))
        .applyInArrow(score_group, schema)
    )


def _prepare_inputs(
    examples: DataFrame, keep_columns: Sequence[str]
) -> tuple[DataFrame, StructType]:
    schema = StructType(
        [
            *examples.select(*keep_columns).schema,
            StructField("logits", ArrayType(DoubleType())),
        ]
    )
    return examples.select(*dict.fromkeys([*keep_columns, *EXAMPLE_ARRAYS])), schema


def _score_batches(
    model: SequenceModel,
    batches: Iterable[pa.RecordBatch],
    keep_columns: Sequence[str],
    batch_size: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, batch_size):
            minibatch = batch.slice(start, batch_size)
            arrays = {name: to_matrix(minibatch, name) for name in EXAMPLE_ARRAYS}
            logits = np.asarray(model(arrays), np.float64)
            if logits.shape != arrays["input_ids"].shape:
                raise ValueError(
                    f"expected one logit per slot, got an array of shape {logits.shape}"
                )
            yield minibatch.select(list(keep_columns)).append_column(
                "logits", to_list_array(logits)
            )

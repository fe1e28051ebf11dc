"""Isotonic calibration: a non-decreasing map from predicted probability to observed success rate for each model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learntrail.operators.batches import run_start_mask, to_vector
from learntrail.operators.ordering import Blocks, Frame, Running
from learntrail.session import materialize, get_target_parallelism

MERGE_FAN_IN = 64
_POOL_SCHEMA = (
    "model_name string, probability double, highest double, answers long, correct long"
)
_MIN_SORT_KEY = -(2**63)


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Fit an isotonic regression per model. Each step maps scores from ``probability`` to ``highest`` to ``calibrated``.

    The pool adjacent violators algorithm (PAVA) gives the same result in any merge order, so range partitions are
    pooled in parallel and the resulting pools are merged again over fewer, wider partitions. The result is exact.
    The remaining pools have distinct rational rates, so ``n`` answers leave fewer than ``n ** (2 / 3) + 2`` per range.
    """
    sort_columns = ["model_name", "probability"]

    def pool_within_partitions(partitioned: DataFrame) -> DataFrame:
        return partitioned.sortWithinPartitions(*sort_columns).mapInArrow(
            _pool_adjacent_violators, _POOL_SCHEMA
        )

    pools = scored.groupBy(*sort_columns).agg(
        F.col("probability").alias("highest"),
        F.count("*").alias("answers"),
        F.sum("label").alias("correct"),
    )
    n_partitions = get_target_parallelism(scored.sparkSession)
    while n_partitions > 1:
        pools = pool_within_partitions(
            materialize(pools).repartitionByRange(n_partitions, *sort_columns)
        )
        n_partitions = n_partitions // MERGE_FAN_IN
    steps = pool_within_partitions(pools.repartition("model_name"))
    return steps.withColumn("calibrated", F.col("correct") / F.col("answers"))


def apply_calibration(scores: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated`` to scores, interpolating linearly between steps and clamping outside their range.

    The value is null for models that have no steps.
    """
    probability = F.col("probability")
    knots = steps.withColumn(
        "probability", F.explode(F.array_distinct(F.array("probability", "highest")))
    )
    knots = knots.select(
        "model_name",
        "probability",
        F.struct("probability", "calibrated").alias("_knot"),
    )
    combined = scores.unionByName(
        knots.withColumn("row_id", F.lit(_MIN_SORT_KEY)), allowMissingColumns=True
    )
    rows = Blocks(
        combined.filter(probability.isNotNull()),
        ["model_name"],
        "probability",
        "row_id",
    ).scan(
        _lower=Running(F.max, "_knot", Frame.BEFORE),
        _upper=Running(F.min, "_knot", Frame.AFTER),
    )
    lower = F.coalesce("_lower", "_upper")
    upper = F.coalesce("_upper", "_lower")
    fraction = F.try_divide(
        probability - lower["probability"], upper["probability"] - lower["probability"]
    )
    increment = F.coalesce(fraction, F.lit(0.0)) * (
        upper["calibrated"] - lower["calibrated"]
    )
    calibrated = F.least(lower["calibrated"] + increment, upper["calibrated"]).alias(
        "calibrated"
    )
    calibrated_scores = rows.filter(F.col("_knot").isNull()).select(
        *scores.columns, calibrated
    )
    return calibrated_scores.unionByName(
        scores.filter(probability.isNull()), allowMissingColumns=True
    )


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    merged = []
    for batch in batches:
        merged = [_merge_until_monotonic(pa.concat_batches([*merged, batch]))]
    yield from merged


def _merge_until_monotonic(pools: pa.RecordBatch) -> pa.RecordBatch:
    """Merge runs of sorted pools with non-increasing rates until each model's rates are strictly increasing."""
    is_model_start = run_start_mask(
        pools["model_name"].dictionary_encode().indices.to_numpy()
    )
    cum_answers, cum_correct = (
        np.r_[0, np.cumsum(to_vector(pools, name))] for name in ("answers", "correct")
    )
    boundaries = np.arange(len(pools) + 1)
    while True:
        rates = np.diff(cum_correct[boundaries]) / np.diff(cum_answers[boundaries])
        keep_mask = np.r_[
            True, (np.diff(rates) > 0) | is_model_start[boundaries[1:-1]], True
        ]
        if keep_mask.all():
            break
        boundaries = boundaries[keep_mask]
    first = pools.take(boundaries[:-1])
    last = pools.take(boundaries[1:] - 1)
    totals = [np.diff(cum_answers[boundaries]), np.diff(cum_correct[boundaries])]
    return pa.record_batch(
        [first["model_name"], first["probability"], last["highest"], *totals],
        schema=pools.schema,
    )

"""Cluster bootstrap standard error for AUC. Users are resampled because one user's answers are not independent."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.operators.batches import runs, to_vector
from learntrail.operators.metrics import auc_from_counts, label_counts
from learntrail.session import materialize, get_target_parallelism
from learntrail.sources.schemas import to_ddl

RESAMPLES = 400
_RUN_COLUMNS = {
    "model_name": "string",
    "resample": "long",
    "probability": "double",
    "right": "double",
    "wrong": "double",
    "margin": "double",
}
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


def bootstrap_auc(
    predictions: DataFrame, resamples: int = RESAMPLES, seed: int = 0
) -> DataFrame:
    """Return the number of ``learners``, the exact ``auc`` and its ``std_error`` for each model.

    This is a Poisson bootstrap. A user's weight in a resample is a hash of both, so tasks need no coordination and
    all resamples are aggregated in one pass over the sorted scores. Resample 0 gives every user a weight of 1.
    """
    sort_columns = ["model_name", "probability", "user_id"]
    counts = materialize(predictions.groupBy(*sort_columns).agg(*label_counts()))
    partial_counts = (
        counts.repartitionByRange(
            get_target_parallelism(predictions.sparkSession), *sort_columns
        )
        .sortWithinPartitions(*sort_columns)
        .withColumn("user_hash", F.xxhash64("user_id", F.lit(seed)))
        .mapInArrow(
            partial(_aggregate_resampled_runs, resamples=resamples),
            to_ddl(_RUN_COLUMNS),
        )
    )
    merged_counts = partial_counts.groupBy("model_name", "resample", "probability").agg(
        *[F.sum(name).alias(name) for name in ("right", "wrong", "margin")]
    )
    aucs = auc_from_counts(
        materialize(merged_counts), ["model_name", "resample"], "probability"
    )
    is_original = F.col("resample") == 0
    model_aucs = aucs.groupBy("model_name").agg(
        F.max(F.when(is_original, F.col("auc"))).alias("auc"),
        F.sort_array(F.collect_list(F.when(~is_original, F.col("auc")))).alias(
            "resampled"
        ),
    )
    learner_counts = counts.groupBy("model_name").agg(
        F.count_distinct("user_id").alias("learners")
    )
    std_error = _sample_stddev(F.col("resampled"), F.col("auc"))
    return learner_counts.join(model_aucs, "model_name").select(
        "model_name", "learners", "auc", std_error.alias("std_error")
    )


def _sample_stddev(values: Column, approx_mean: Column) -> Column:
    """Compute the sample standard deviation of an array. Summing in array order keeps the result deterministic."""
    count = F.size(values)
    deviation_sum = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - approx_mean)
    )
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - approx_mean) ** 2
    )
    return F.when(
        count > 1,
        F.sqrt(
            F.greatest(
                (sum_of_squares - deviation_sum * deviation_sum / count) / (count - 1),
                F.lit(0.0),
            )
        ),
    )


def _draw_resample_weights(
    user_hashes: np.ndarray, resamples: int, poisson_table: np.ndarray
) -> np.ndarray:
    """Draw a Poisson weight per resample and user, each from 16 bits of a SplitMix64 stream seeded by the user hash."""
    increments = np.arange(1, resamples // 4 + 2, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = user_hashes.view(np.uint64)[:, None] + increments
    state = (state ^ (state >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> 27)) * np.uint64(0x94D049BB133111EB)
    weights = poisson_table.take((state ^ (state >> 31)).view(np.uint16))[
        :, : resamples + 1
    ]
    weights[:, 0] = 1
    return np.ascontiguousarray(weights.T)


def _aggregate_resampled_runs(
    batches: Iterator[pa.RecordBatch], resamples: int
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most three score runs per model and resample.

    The lowest and highest scores get their own runs because ties can span batches.
    """
    poisson_table = np.searchsorted(
        _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    for batch in batches:
        for model_batch in (
            batch[model_slice] for model_slice in runs(to_vector(batch, "model_name"))
        ):
            scores, positives, negatives = (
                to_vector(model_batch, name).astype(float)
                for name in ("probability", "right", "wrong")
            )
            tie_start, tie_end = (
                np.searchsorted(scores, scores, side) for side in ("left", "right")
            )
            starts = np.unique([0, tie_end[0] % len(scores), tie_start[-1]])
            run_stats = []
            for weights in _draw_resample_weights(
                to_vector(model_batch, "user_hash"), resamples, poisson_table
            ):
                weighted_positives = weights * positives
                cum_negatives = np.cumulative_sum(
                    weights * negatives, include_initial=True
                )
                run_positives = np.add.reduceat(weighted_positives, starts)
                boundary_negatives = cum_negatives[[*starts, -1]]
                concordance = np.add.reduceat(
                    weighted_positives
                    * (cum_negatives.take(tie_start) + cum_negatives.take(tie_end)),
                    starts,
                )
                run_stats.append(
                    (
                        run_positives,
                        np.diff(boundary_negatives),
                        concordance
                        - run_positives
                        * (boundary_negatives[:-1] + boundary_negatives[1:]),
                    )
                )
            resample_ids, run_ids = np.divmod(
                np.arange(len(run_stats) * len(starts)), len(starts)
            )
            model_names = pa.repeat(model_batch.column("model_name")[0], len(run_ids))
            yield pa.record_batch(
                [
                    model_names,
                    resample_ids,
                    scores[starts[run_ids]],
                    *np.hstack(run_stats),
                ],
                list(_RUN_COLUMNS),
            )

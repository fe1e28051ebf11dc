"""Logistic regression on a small number of dense features, using Newton's method.

With about a dozen features the Hessian is tiny and the fit converges in a few passes over the data, whereas a
quasi-Newton solver needs dozens. Multiple feature sets can share those passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.operators.batches import configure_malloc, to_vector
from learntrail.session import checkpoint, default_settings

# Deserialises a packed block into one set of examples per model: ``label`` and the feature arrays, keyed by name.
UnpackFn = Callable[[pa.Buffer], Iterable[Mapping[str, np.ndarray]]]

_EXAMPLES_PER_CHUNK = 4096
_SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "4000000"}


@dataclass(frozen=True)
class LogisticFit:
    weights: dict[str, float]
    iterations: int
    converged: bool


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Return the logit as a weighted sum of the columns named in ``weights``."""
    return sum(F.col(name) * weight for name, weight in weights.items())


def fit_logistic(
    df: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    penalty: float = 1.0,
    tolerance: float = 0.001,
    max_iterations: int = 100,
) -> list[LogisticFit]:
    """Fit one model per feature set, minimising log loss on ``label`` plus ``penalty`` times half the squared L2 norm.

    A fit converges once a full Newton step changes no weight by more than ``tolerance``. That final step is still
    applied, so the remaining error is roughly the square of the tolerance.
    """
    columns = [
        "label",
        *dict.fromkeys(name for names in feature_sets for name in names),
    ]
    blocks = checkpoint(df.select(*columns).mapInArrow(_pack_batches, "block binary"))

    def unpack(packed: pa.Buffer) -> list[dict[str, np.ndarray]]:
        return [
            dict(zip(columns, np.frombuffer(packed).reshape(len(columns), -1)))
        ] * len(feature_sets)

    return fit_packed(blocks, unpack, feature_sets, penalty, tolerance, max_iterations)


def fit_packed(
    blocks: DataFrame,
    unpack: UnpackFn,
    feature_sets: Sequence[Sequence[str]],
    penalty: float = 1.0,
    tolerance: float = 0.001,
    max_iterations: int = 100,
    stop_separately: bool = False,
) -> list[LogisticFit]:
    """Fit models as in :func:`fit_logistic`, on the examples that ``unpack`` extracts from each packed ``block``.

    With ``stop_separately``, each model stops updating once it converges, so its weights are independent of the others.
    """
    optimizers = [_NewtonOptimizer(list(names), penalty) for names in feature_sets]
    iterations = 0
    while iterations < max_iterations and any(
        optimizer.distance > tolerance for optimizer in optimizers
    ):
        iterations += 1
        for optimizer, sums in zip(optimizers, _measure(blocks, unpack, optimizers)):
            if optimizer.distance > tolerance or not stop_separately:
                optimizer.advance(sums)
    return [
        LogisticFit(
            dict(zip(names, optimizer.trial.tolist())),
            iterations,
            optimizer.distance <= tolerance,
        )
        for names, optimizer in zip(feature_sets, optimizers)
    ]


class _NewtonOptimizer:
    """Newton's method with backtracking: step from the best weights so far, halving any step that increases the loss."""

    def __init__(self, features: list[str], penalty: float):
        self.features = features
        self.penalty = penalty
        self.best = self.trial = np.zeros(len(features))
        self.lowest = self.distance = float("inf")

    def sums(self, examples: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the loss, log-likelihood gradient and loss Hessian at the trial weights, as one flat array."""
        num_features = len(self.trial)
        loss = 0.0
        gradient = np.zeros(num_features)
        hessian = np.zeros((num_features, num_features))
        for start in range(0, len(examples["label"]), _EXAMPLES_PER_CHUNK):
            columns = [
                examples[name][start : start + _EXAMPLES_PER_CHUNK]
                for name in ("label", *self.features)
            ]
            chunk = np.array(columns, float)
            labels, inputs = chunk[0], chunk[1:]
            logits = self.trial @ inputs
            softplus = np.maximum(logits, 0) + np.log1p(np.exp(-np.abs(logits)))
            probabilities = np.exp(logits - softplus)
            loss += softplus.sum() - labels @ logits
            gradient += inputs @ (labels - probabilities)
            hessian += (inputs * (probabilities * (1 - probabilities))) @ inputs.T
        return np.r_[loss, gradient, hessian.ravel()]

    def advance(self, sums: np.ndarray) -> None:
        num_features = len(self.trial)
        loss = sums[0] + self.penalty * self.trial @ self.trial / 2
        if loss > self.lowest * (1 + 1e-12):
            self.trial = (self.best + self.trial) / 2
            return
        hessian = sums[1 + num_features :].reshape(
            num_features, num_features
        ) + self.penalty * np.eye(num_features)
        step = np.linalg.solve(
            hessian, sums[1 : 1 + num_features] - self.penalty * self.trial
        )
        self.best, self.trial = self.trial, self.trial + step
        self.lowest, self.distance = loss, float(np.abs(step).max())


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialise each batch as one matrix, since repeated row-to-Arrow conversion would cost more than the arithmetic."""
    for batch in batches:
        block = np.stack(
            [to_vector(batch, name) for name in batch.column_names], dtype=float
        )
        yield pa.record_batch({"block": [block.tobytes()]})


def _measure(
    blocks: DataFrame, unpack: UnpackFn, searches: Sequence[_NewtonOptimizer]
) -> list[np.ndarray]:
    """Aggregate :meth:`_NewtonOptimizer.sums` over all blocks, for each optimizer."""
    end_offsets = np.cumsum(
        [
            1 + len(optimizer.features) + len(optimizer.features) ** 2
            for optimizer in searches
        ]
    )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        configure_malloc()
        sums = np.zeros(end_offsets[-1])
        for batch in batches:
            for packed in batch["block"]:
                sums += np.concatenate(
                    [
                        optimizer.sums(examples)
                        for optimizer, examples in zip(
                            searches, unpack(packed.as_buffer())
                        )
                    ]
                )
        yield pa.record_batch({"index": np.arange(len(sums)), "value": sums})

    with default_settings(blocks.sparkSession, _SMALL_BATCH_CONFIG):
        total_rows = (
            blocks.mapInArrow(sum_partition, "index long, value double")
            .groupBy("index")
            .sum("value")
            .collect()
        )
    totals = np.zeros(end_offsets[-1])
    for index, total in total_rows:
        totals[index] = total
    return np.split(totals, end_offsets[:-1])

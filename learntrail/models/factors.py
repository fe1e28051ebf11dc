"""Logistic latent factor models with one vector per user and per question.

The logit of a correct answer is ``user[0] + question[0] + user[1:] . question[1:]``: user ability, question easiness,
and any number of latent factors. With no latent factors this is the Rasch model.

Training uses alternating Newton steps and keeps both sets of vectors in DataFrames. Users are hash-partitioned into
blocks. Each iteration sends every question vector to the blocks that reference it, solves each block's user vectors
to convergence, and aggregates the gradient and Hessian per question. Only a few totals are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from learntrail.functions.numeric import coalesce_zero, sigmoid
from learntrail.operators.answers import LABEL
from learntrail.operators.batches import (
    to_list_array,
    split_batches_by_elements,
    to_matrix,
    to_ragged,
    to_vector,
)
from learntrail.operators.joins import attach
from learntrail.session import checkpoint, materialize, get_target_parallelism

BLOCK_CELLS = 2_000_000
_MIN_BLOCK_CELLS = 20_000
_CELLS_PER_BATCH = 200_000
_USER_TOLERANCE = 1e-9
_MAX_USER_STEPS = 100
_ACCELERATION_MEMORY = 12
# Latent factors are initialised to hash-based values up to this magnitude, since their gradient vanishes at zero.
_INIT_SCALE = 0.17
_PARTIAL_SUM_COLUMNS = ("row_sum", "loss", "ability", "users")


@dataclass(frozen=True)
class FactorModel:
    """Fitted user and question vectors. Each DataFrame has an id, an ``answers`` count and a ``vector`` column."""

    users: DataFrame
    questions: DataFrame

    def predict(self, answers: DataFrame) -> DataFrame:
        """Add ``probability`` and ``seen``. Unseen users and questions default to the zero vector (the prior mean)."""
        joined = attach(
            answers,
            self.users.select("user_id", F.col("vector").alias("_user")),
            ["user_id"],
        )
        joined = attach(
            joined,
            self.questions.select("content_id", F.col("vector").alias("_question")),
            ["content_id"],
        )
        user = F.col("_user")
        question = F.col("_question")
        products = F.slice(
            F.zip_with(user, question, lambda a, b: a * b), 2, F.size(user)
        )
        logit = (
            coalesce_zero(user[0])
            + coalesce_zero(question[0])
            + coalesce_zero(_array_sum(products))
        )
        is_seen = user.isNotNull() & question.isNotNull()
        return joined.select(
            *answers.columns, is_seen.alias("seen"), sigmoid(logit).alias("probability")
        )


def fit_rasch(
    answers: DataFrame, tolerance: float = 0.001, max_iterations: int = 200
) -> tuple[FactorModel, dict]:
    """Fit a Rasch model by minimising log loss plus half the squared L2 norm. Return it with a convergence report.

    ``tolerance`` bounds each logit's distance from the optimum. The Hessian with respect to easiness has no positive
    off-diagonal entries, so that distance is at most the largest ratio of a gradient entry to its Hessian row sum.
    """
    return _FactorSolver(answers, [1.0]).run(
        lambda totals: totals.distance, tolerance, max_iterations
    )


def fit_latent_factors(
    answers: DataFrame,
    factors: int = 3,
    factor_penalty: float = 12.0,
    tolerance: float = 0.0001,
    max_iterations: int = 200,
    seed: int = 0,
) -> tuple[FactorModel, dict]:
    """Fit ability, easiness and ``factors`` latent dimensions. Return the model and a convergence report.

    The fit converges once the predicted relative loss reduction of a Newton step is within ``tolerance``.
    """
    solver = _FactorSolver(answers, [1.0, *[factor_penalty] * factors], seed)
    return solver.run(
        lambda totals: totals.promise / totals.loss, tolerance, max_iterations
    )


class _FactorSolver:
    """Alternating Newton solver. ``ridge`` holds the L2 penalty for each vector element.

    ``users`` has one row per user with per-question counts. Repeat attempts are aggregated, so row size is bounded by
    the question catalog. ``questions`` has each question's ``blocks``, its ``vector``, and a ``history`` of its recent
    vectors and steps.
    """

    def __init__(self, answers: DataFrame, ridge: Sequence[float], seed: int = 0):
        self.ridge = np.array(ridge)
        counts = [F.count("*").alias("answers"), F.sum(LABEL).alias("correct")]
        cells = materialize(answers.groupBy("user_id", "content_id").agg(*counts))
        self.size = cells.count()
        parallelism = min(
            get_target_parallelism(answers.sparkSession), self.size // _MIN_BLOCK_CELLS
        )
        self.blocks = max(math.ceil(self.size / BLOCK_CELLS), parallelism, 2)
        cells = cells.withColumn(
            "block", F.pmod(F.xxhash64("user_id"), self.blocks).cast("int")
        )
        sorted_cells = F.sort_array(
            F.collect_list(F.struct("content_id", "answers", "correct"))
        ).alias("cells")
        users = cells.groupBy("block", "user_id").agg(sorted_cells)
        self.users = checkpoint(
            users.select(
                "block", "user_id", "cells.content_id", "cells.answers", "cells.correct"
            )
        )

        easiness = F.log(
            (F.sum("correct") + 2) / (F.sum("answers") - F.sum("correct") + 2)
        )
        draws = [
            F.hash("content_id", F.lit(seed), F.lit(index)) / 2**31
            for index in range(1, len(ridge))
        ]
        self.questions = checkpoint(
            cells.groupBy("content_id").agg(
                F.sum("answers").alias("answers"),
                F.collect_set("block").alias("blocks"),
                F.array(easiness, *[_INIT_SCALE * draw for draw in draws]).alias(
                    "vector"
                ),
                F.array()
                .cast("array<struct<vector: array<double>, step: array<double>>>")
                .alias("history"),
            )
        )

    def run(
        self, error_fn: Callable[[Row], float], tolerance: float, max_iterations: int
    ) -> tuple[FactorModel, dict]:
        """Iterate until ``error_fn`` of an iteration's totals is within ``tolerance``, up to ``max_iterations``."""
        iterations = 0
        error = 0.0
        best_loss = math.inf
        history_size = 0
        while self.size and iterations < max_iterations:
            iterations += 1
            steps_df = checkpoint(self._with_steps())
            sums = [F.sum(name).alias(name) for name in ("loss", "promise")]
            # Global shift shared by all logits, which is determined only by the penalty.
            shift = F.sum(
                F.col("ability") - F.col("vector")[0] - F.col("step")[0]
            ) / F.sum(F.col("users") + 1)
            totals = steps_df.agg(
                F.max("distance").alias("distance"), shift.alias("shift"), *sums
            ).first()
            if (error := error_fn(totals)) <= tolerance:
                break
            if totals.loss > best_loss * (1 + 1e-12) and history_size > 1:
                # The extrapolation overshot, so fall back to the last unaccelerated step and restart from there.
                self.questions, history_size = (
                    self._moved(steps_df, np.eye(history_size)[-1]),
                    0,
                )
                continue
            best_loss = totals.loss
            history_size = min(history_size + 1, _ACCELERATION_MEMORY)
            step = F.transform(
                "step",
                lambda value, index: value
                + F.when(index == 0, totals.shift).otherwise(0.0),
            )
            history = F.array_append("history", F.struct("vector", step.alias("step")))
            steps_df = steps_df.withColumn(
                "history", F.slice(history, -history_size, history_size)
            )
            self.questions = self._moved(
                steps_df, self._mixture(steps_df, history_size)
            )
        report = {
            "iterations": iterations,
            "converged": error <= tolerance,
            "remaining": error,
        }
        users = self._per_block(
            _solve_user_vectors, "user_id long, answers long, vector array<double>"
        )
        return (
            FactorModel(
                users, self.questions.select("content_id", "answers", "vector")
            ),
            report,
        )

    def _per_block(
        self,
        block_fn: Callable[[Iterator[_UserBatchSolution], np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        ridge = self.ridge

        def solve_block(users: pa.Table, questions: pa.Table) -> pa.Table:
            questions = questions.sort_by("content_id")
            ids = to_vector(questions, "content_id")
            vectors = to_matrix(questions, "vector")
            batches = split_batches_by_elements(
                users.to_batches(), "answers", _CELLS_PER_BATCH
            )
            return block_fn(
                (_UserBatchSolution(batch, ids, vectors, ridge) for batch in batches),
                ids,
            )

        block_questions = self.questions.select(
            F.explode("blocks").alias("block"), "content_id", "vector"
        )
        users, questions = (
            df.repartition(self.blocks, "block").groupBy("block")
            for df in (self.users, block_questions)
        )
        return users.cogroup(questions).applyInArrow(solve_block, schema)

    def _with_steps(self) -> DataFrame:
        """Return the questions with their Newton ``step`` and their contributions to the iteration totals."""
        names = [
            f"sum_{index}" for index in range(len(self.ridge) * (len(self.ridge) + 1))
        ] + list(_PARTIAL_SUM_COLUMNS)
        schema = ", ".join(["content_id long", *[f"{name} double" for name in names]])
        partial_sums = self._per_block(partial(_sum_by_question, names=names), schema)
        sums = partial_sums.groupBy("content_id").agg(
            *[F.sum(name).alias(name) for name in names]
        )
        schema = (
            "content_id long, step array<double>, stiffness array<double>, "
            + ", ".join(
                f"{name} double"
                for name in ("distance", "promise", "loss", "ability", "users")
            )
        )
        sums = sums.join(self.questions.select("content_id", "vector"), "content_id")
        return self.questions.join(
            sums.mapInArrow(partial(_compute_question_steps, ridge=self.ridge), schema),
            "content_id",
        )

    def _mixture(self, steps_df: DataFrame, history_size: int) -> np.ndarray:
        """Compute Anderson acceleration weights, which sum to 1 and minimise the norm of the combined recent steps."""
        if history_size == 1:
            return np.ones(1)

        def inner_product(left: Column, right: Column) -> Column:
            return sum(
                left[index] * right[index] * F.col("stiffness")[index]
                for index in range(len(self.ridge))
            )

        steps = F.col("history.step")
        products = F.flatten(
            F.transform(
                steps,
                lambda left: F.transform(
                    steps, lambda right: inner_product(left, right)
                ),
            )
        )
        sums = (
            steps_df.select(F.posexplode(products)).groupBy("pos").sum("col").collect()
        )
        gram = np.array([total for _, total in sorted(sums)]).reshape(
            history_size, history_size
        )
        scale = 1 / np.sqrt(np.diag(gram))
        weights = scale * np.linalg.solve(
            gram * np.outer(scale, scale) + 1e-12 * np.eye(history_size), scale
        )
        return weights / weights.sum()

    def _moved(self, steps_df: DataFrame, weights: np.ndarray) -> DataFrame:
        """Return the questions with ``vector`` set to the weighted mean of ``vector + step`` over their history."""

        def weighted_element(index: int) -> Column:
            iterates = F.transform(
                "history", lambda entry: entry["vector"][index] + entry["step"][index]
            )
            return _array_sum(
                F.zip_with(
                    iterates, F.lit(weights), lambda value, weight: value * weight
                )
            )

        updated_vector = F.array(*map(weighted_element, range(len(self.ridge))))
        return steps_df.withColumn("vector", updated_vector).select(
            *self.questions.columns
        )


class _UserBatchSolution:
    """Optimal vectors for a batch of users, with question vectors held fixed. A cell is one (user, question) pair."""

    def __init__(
        self,
        batch: pa.RecordBatch,
        ids: np.ndarray,
        questions: np.ndarray,
        ridge: np.ndarray,
    ):
        content_ids, self.cells = to_ragged(batch, "content_id")
        self.user_ids = batch["user_id"]
        self.answers = to_ragged(batch, "answers")[0]
        self.correct = to_ragged(batch, "correct")[0]
        self.question = np.searchsorted(ids, content_ids)
        self.ridge = ridge
        easiness = questions[self.question, 0]
        inputs = self._as_inputs(questions[self.question])
        self.vectors = np.zeros((batch.num_rows, len(ridge)))
        for _ in range(_MAX_USER_STEPS):
            self.logit = easiness + np.einsum(
                "ci,ic->c", self.per_cell(self.vectors), inputs
            )
            probability = np.exp(-np.logaddexp(0, -self.logit))
            self.residual = self.correct - self.answers * probability
            self.weight = self.answers * probability * (1 - probability)
            self.curvature = self.per_user(self.weight * inputs[:, None] * inputs).T
            step = _damped_newton_step(
                self.per_user(self.residual * inputs).T - ridge * self.vectors,
                self.curvature,
                ridge,
            )
            if np.abs(step).max() <= _USER_TOLERANCE:
                break
            self.vectors += step

    def per_user(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, np.cumsum(self.cells) - self.cells, axis=-1)

    def per_cell(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.cells, axis=0)

    def figures(self) -> list[np.ndarray]:
        """Return per-cell statistics: the log-likelihood gradient and loss Hessian with respect to the question vector,
        then the cell's contributions to the Hessian row sum, the loss, the user's ability and the user count.
        """
        inputs = self._as_inputs(self.per_cell(self.vectors))
        user_fraction = self.per_cell(1 / self.cells)
        loss = self.answers * np.logaddexp(0, self.logit) - self.correct * self.logit
        return [
            *(self.residual * inputs),
            *(self.weight * inputs[:, None] * inputs).reshape(-1, len(user_fraction)),
            self.weight / self.per_cell(self.curvature[:, 0, 0] + self.ridge[0]),
            loss + user_fraction * self.per_cell(self.vectors**2 @ self.ridge / 2),
            user_fraction * self.per_cell(self.vectors[:, 0]),
            user_fraction,
        ]

    @staticmethod
    def _as_inputs(vectors: np.ndarray) -> np.ndarray:
        """Build the transposed design matrix from the fixed side's vectors: a row of ones, then the latent factors."""
        return np.vstack([np.ones(len(vectors)), vectors[:, 1:].T])


def _solve_user_vectors(
    batches: Iterator[_UserBatchSolution], ids: np.ndarray
) -> pa.Table:
    results = [
        [batch.user_ids, batch.per_user(batch.answers), to_list_array(batch.vectors)]
        for batch in batches
    ]
    return pa.concat_tables(
        pa.table(columns, ["user_id", "answers", "vector"]) for columns in results
    )


def _sum_by_question(
    batches: Iterator[_UserBatchSolution], ids: np.ndarray, names: Sequence[str]
) -> pa.Table:
    totals = np.zeros((len(names), len(ids)))
    for batch in batches:
        totals += [
            np.bincount(batch.question, statistic, len(ids))
            for statistic in batch.figures()
        ]
    return pa.table([ids, *totals], ["content_id", *names])


def _compute_question_steps(
    batches: Iterator[pa.RecordBatch], ridge: np.ndarray
) -> Iterator[pa.RecordBatch]:
    dim = len(ridge)
    for batch in batches:
        sums = np.column_stack(
            [to_vector(batch, f"sum_{index}") for index in range(dim * (dim + 1))]
        )
        vectors = to_matrix(batch, "vector")
        hessian = sums[:, dim:].reshape(-1, dim, dim)
        gradient = sums[:, :dim] - ridge * vectors
        step = _damped_newton_step(gradient, hessian, ridge)
        yield pa.record_batch(
            {
                "content_id": batch["content_id"],
                "step": to_list_array(step),
                "stiffness": to_list_array(
                    np.diagonal(hessian, axis1=1, axis2=2) + ridge
                ),
                "distance": np.abs(gradient[:, 0]) / (1 + to_vector(batch, "row_sum")),
                "promise": (gradient * step).sum(axis=1) / 2,
                "loss": to_vector(batch, "loss") + vectors**2 @ ridge / 2,
                "ability": batch["ability"],
                "users": batch["users"],
            }
        )


def _damped_newton_step(
    gradient: np.ndarray, hessian: np.ndarray, ridge: np.ndarray
) -> np.ndarray:
    """Compute Newton steps, damping each norm d to ln(1 + d) to avoid overshooting on log loss."""
    steps = np.linalg.solve(hessian + np.diag(ridge), gradient[..., None])[..., 0]
    norms = np.linalg.norm(steps, axis=1, keepdims=True)
    return steps * np.divide(
        np.log1p(norms), norms, out=np.ones_like(norms), where=norms > 0
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

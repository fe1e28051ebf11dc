"""Blending of scores from multiple models into a single prediction."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from learntrail.functions.numeric import (
    PROBABILITY_CEILING,
    PROBABILITY_FLOOR,
    clamp,
    coalesce_zero,
    sigmoid,
)
from learntrail.models.logistic import fit_logistic


def group_scores_by_answer(scored: DataFrame) -> DataFrame:
    """Return one row per scored answer with ``label``, the ``first_scored`` time and a ``scores`` map keyed by model."""
    scores = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("model_name", "probability")))
    )
    return scored.groupBy("row_id", "label").agg(
        F.min("scored_at").alias("first_scored"), scores.alias("scores")
    )


@dataclass(frozen=True)
class BlendModel:
    """A logistic regression on the models' log odds. A model with a missing score or weight contributes 0."""

    intercept: float
    weights: dict[str, float]
    iterations: int
    converged: bool

    @classmethod
    def fit(cls, answers: DataFrame) -> BlendModel:
        """Fit on :func:`group_scores_by_answer` rows, minimising log loss plus the L2 penalty ``0.5 * sum(w ** 2)``."""
        model_names = sorted(
            name
            for (name,) in answers.select(F.explode(F.map_keys("scores")))
            .distinct()
            .collect()
        )
        features = {
            f"model_{index}": coalesce_zero(_log_odds()[name])
            for index, name in enumerate(model_names)
        }
        training_rows = answers.withColumns({"intercept": F.lit(1.0), **features})
        (result,) = fit_logistic(
            training_rows, [["intercept", *features]], tolerance=0.00001
        )
        intercept, *weights = result.weights.values()
        return cls(
            intercept,
            dict(zip(model_names, weights)),
            result.iterations,
            result.converged,
        )

    def predict(self, answers: DataFrame) -> DataFrame:
        """Add ``n_models`` and the blended ``probability`` to :func:`group_scores_by_answer` rows."""
        weights = F.from_json(F.lit(json.dumps(self.weights)), "map<string, double>")
        terms = F.map_values(
            F.transform_values(
                _log_odds(),
                lambda name, log_odds: log_odds * coalesce_zero(weights[name]),
            )
        )
        logit = F.aggregate(terms, F.lit(self.intercept), lambda acc, term: acc + term)
        return answers.withColumns(
            {"n_models": F.size("scores"), "probability": sigmoid(logit)}
        )


def _log_odds() -> Column:
    def to_log_odds(name: Column, probability: Column) -> Column:
        clamped = clamp(probability, PROBABILITY_FLOOR, PROBABILITY_CEILING)
        return F.log(clamped / (1 - clamped))

    return F.transform_values("scores", to_log_odds)

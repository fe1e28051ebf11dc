"""Simple, unoptimized reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import numpy as np
import pandas as pd


def auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    n_pos = labels.sum()
    n_neg = len(labels) - labels.sum()
    return (
        (ranks @ labels - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)
        if n_pos and n_neg
        else None
    )


def ridge_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the logistic regression weights that minimize log loss plus half their squared L2 norm."""
    weights = np.zeros(features.shape[1])
    for _ in range(200):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = (features.T * (probs * (1 - probs))) @ features + np.eye(len(weights))
        step = np.linalg.solve(hessian, features.T @ (labels - probs) - weights)
        weights += step / max(np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-10:
            return weights
    raise AssertionError("no convergence")


def elo(answers: pd.DataFrame) -> dict[int, tuple[int, float, float]]:
    """Return the update count, final Elo rating and peak rating for each user."""
    labels_by_question = answers.groupby("content_id").label
    n_correct = labels_by_question.transform("sum")
    n_answers = labels_by_question.transform("size")
    rated_answers = answers.assign(
        question=1500 + 400 * np.log10((n_answers - n_correct + 1) / (n_correct + 1))
    )
    stats_by_user = {}
    for user_id, history in rated_answers.groupby("user_id"):
        ratings = [1500.0]
        for _, batch in history.groupby("timestamp"):
            expected = 1 / (1 + 10 ** ((batch.question.to_numpy() - ratings[-1]) / 400))
            ratings.append(
                ratings[-1] + 16 * (batch.label.to_numpy() - expected).mean()
            )
        stats_by_user[user_id] = (len(ratings) - 1, ratings[-1], max(ratings))
    return stats_by_user


def baum_welch(sequences: list[np.ndarray], iterations: int) -> list[float]:
    """Estimate the start, learn, forget, guess and slip probabilities using the forward-backward algorithm."""
    params = [0.3, 0.05, 0.01, 0.25, 0.1]
    for _ in range(iterations):
        start, learn, forget, guess, slip = params
        transition = np.array([[1 - learn, learn], [forget, 1 - forget]])
        emission = np.array([[1 - guess, slip], [guess, 1 - slip]])
        start_counts = np.zeros(2)
        transition_counts = np.zeros((2, 2))
        emission_counts = np.zeros((2, 2))
        for labels in sequences:
            forward = np.zeros((len(labels), 2))
            backward = np.ones((len(labels), 2))
            for t, label in enumerate(labels):
                forward[t] = (
                    forward[t - 1] @ transition if t else np.array([1 - start, start])
                ) * emission[label]
                forward[t] /= forward[t].sum()
            for t in reversed(range(len(labels) - 1)):
                backward_terms = transition * emission[labels[t + 1]] * backward[t + 1]
                backward[t] = backward_terms.sum(axis=1) / backward_terms.sum()
                transition_counts += (
                    forward[t, :, None]
                    * backward_terms
                    / (forward[t] @ backward_terms).sum()
                )
            posteriors = (
                forward * backward / (forward * backward).sum(axis=1, keepdims=True)
            )
            start_counts += posteriors[0]
            np.add.at(emission_counts, labels, posteriors)
        param_counts = [
            (start_counts, 1),
            (transition_counts[0], 1),
            (transition_counts[1], 0),
            (emission_counts[:, 0], 1),
            (emission_counts[:, 1], 0),
        ]
        params = [
            counts[i] / counts.sum() if counts.sum() else previous
            for (counts, i), previous in zip(param_counts, params)
        ]
    return params


def isotonic(scores: pd.Series, labels: pd.Series) -> pd.Series:
    """Return the least-squares isotonic regression fit at each distinct score, using the max-min formula."""
    groups = labels.groupby(scores)
    cum_counts, cum_sums = (
        np.r_[0, np.cumsum(values.to_numpy())]
        for values in (groups.size(), groups.sum())
    )
    fitted = np.zeros(len(cum_counts) - 1)
    for start in range(len(fitted)):
        means = (cum_sums[start + 1 :] - cum_sums[start]) / (
            cum_counts[start + 1 :] - cum_counts[start]
        )
        fitted[start:] = np.maximum(
            fitted[start:], np.minimum.accumulate(means[::-1])[::-1]
        )
    return pd.Series(fitted, groups.size().index)

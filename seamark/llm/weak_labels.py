"""Weak supervision from noisy, overlapping labeling functions, using vote pattern counts aggregated in Spark."""

import warnings
from collections.abc import Callable

import numpy as np

_PRIOR_ACCURACY = 0.8
_PRIOR_VOTES = 10
_MIN_ACCURACY = 0.55
_MAX_ITERATIONS = 5000
_TOLERANCE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to a probability."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def logit(probability: np.ndarray | float) -> np.ndarray:
    """Convert a probability to log-odds."""
    return np.log(probability) - np.log1p(-probability)


def posterior(votes: np.ndarray, accuracies: np.ndarray, prior: float) -> np.ndarray:
    """Return the positive class probability for each row of votes (1 = positive, -1 = negative, 0 = abstain)."""
    return sigmoid(logit(prior) + votes @ logit(accuracies))


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeling function's accuracy by expectation-maximization over vote pattern counts.

    Only overlapping votes are informative about accuracy, so abstentions and single-vote patterns are ignored. Labeling
    functions are assumed to be better than random, with a prior accuracy of 80% that dominates when votes are scarce.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    vote_counts = counts[:, None] * (
        (votes != 0) & (np.count_nonzero(votes, axis=1) > 1)[:, None]
    )
    for _ in range(_MAX_ITERATIONS):
        positive_prob = posterior(votes, accuracies, prior)[:, None]
        expected_correct = (
            vote_counts * np.where(votes > 0, positive_prob, 1 - positive_prob)
        ).sum(axis=0)
        estimated = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            vote_counts.sum(axis=0) + _PRIOR_VOTES
        )
        accuracies, prev_accuracies = np.maximum(estimated, _MIN_ACCURACY), accuracies
        if np.abs(accuracies - prev_accuracies).max() < _TOLERANCE:
            return accuracies
    warnings.warn(
        "the accuracies of the labellers did not converge", RuntimeWarning, stacklevel=2
    )
    return accuracies


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit an L2-regularized logistic regression on soft targets using damped Newton steps, and return its weights."""

    def loss(weights: np.ndarray) -> float:
        scores = features @ weights
        return (
            counts @ (np.logaddexp(0, scores) - targets * scores)
            + penalty / 2 * weights @ weights
        )

    weights = np.zeros(features.shape[1])
    for _ in range(_MAX_ITERATIONS):
        predicted = sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - targets)) + penalty * weights
        scaled = features * np.sqrt(counts * predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        if gradient @ step < _TOLERANCE * max(counts.sum(), 1):
            return weights
        weights = _backtracking_step(loss, weights, step)
    warnings.warn(
        "the logistic regression did not converge", RuntimeWarning, stacklevel=2
    )
    return weights


def _backtracking_step(
    loss: Callable[[np.ndarray], float], weights: np.ndarray, step: np.ndarray
) -> np.ndarray:
    initial_loss = loss(weights)
    while loss(weights - step) > initial_loss:
        step = step / 2
    return weights - step

"""A label model that estimates the accuracy of noisy labelers from their agreement alone."""

import numpy as np

from loadbay.llm.logistic import sigmoid

# The prior for each labeler is equivalent to 8 correct votes out of 10.
_PRIOR_VOTES = 10
_PRIOR_ACCURACY = 0.8
# Clip accuracies so that no labeler's votes are inverted and no labeler can outvote all the others.
_ACCURACY_RANGE = (0.55, 0.98)
_MAX_ITERATIONS = 500


def estimate_accuracies(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy by expectation-maximization (Dawid and Skene, 1979).

    Each row of ``votes`` is a pattern of +1, -1 and 0 (abstain), with its frequency in ``counts``. Labeler
    errors are assumed independent. Patterns with a single vote say nothing about accuracy and are ignored.
    """
    counts = counts * (np.abs(votes).sum(axis=1) > 1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    for _ in range(_MAX_ITERATIONS):
        posterior = posterior_probability(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * posterior + (votes < 0) * (1 - posterior)
        )
        smoothed = (expected_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ np.abs(votes) + _PRIOR_VOTES
        )
        previous = accuracies
        accuracies = np.clip(smoothed, *_ACCURACY_RANGE)
        if np.abs(accuracies - previous).max() < 1e-9:
            break
    return accuracies


def posterior_probability(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the probability that the true label is positive for each vote pattern, assuming a uniform prior."""
    return sigmoid(votes @ np.log(accuracies / (1 - accuracies)))

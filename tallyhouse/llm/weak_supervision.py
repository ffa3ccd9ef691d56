"""Train a classifier from the votes of noisy labelling functions, without labelled data.

The label model follows Ratner et al., "Data Programming" (2016). Both models are fitted on counts
of each pattern of votes and features, so their input size is independent of the corpus size.
"""

import numpy as np

# Prior pseudo-counts for each labelling function: 16 correct votes out of 20.
_PRIOR_RIGHT, _PRIOR_VOTES = 16, 20
# Labelling functions are assumed to be better than chance, but never perfect.
_RELIABILITY_RANGE = (0.55, 0.99)

_MAX_STEPS = 500
_TOLERANCE = 1e-9


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, known_positive: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labelling function accuracies and each pattern's positive probability using EM.

    `votes` has one row per pattern and one column per labelling function: 1 for positive, -1 for
    negative, 0 to abstain. `known_positive` patterns are fixed at 1 to anchor the estimate.
    """
    accuracies = np.full(votes.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    n_votes = counts @ (votes != 0)
    for _ in range(_MAX_STEPS):
        posterior = np.where(
            known_positive, 1.0, _sigmoid(votes @ log_odds(accuracies))
        )
        n_correct = (counts * posterior) @ (votes > 0) + (counts * (1 - posterior)) @ (
            votes < 0
        )
        updated = np.clip(
            (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_VOTES), *_RELIABILITY_RANGE
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            break
        accuracies = updated
    return accuracies, posterior


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weight: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with a unit Gaussian centred on `prior`."""

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        log_loss = sample_weight @ (np.logaddexp(0, logits) - labels * logits)
        return log_loss + np.square(weights - prior).sum() / 2

    weights = prior.astype(float)
    for _ in range(_MAX_STEPS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weight * (predicted - labels)) + weights - prior
        hessian = (
            features.T * (sample_weight * predicted * (1 - predicted))
        ) @ features
        step = np.linalg.solve(hessian + np.eye(len(prior)), gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights


def log_odds(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log-odds, used to weight votes by their accuracy."""
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

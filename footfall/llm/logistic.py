"""In-memory logistic regression on a bounded feature matrix, for score calibration."""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def log_loss(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> float:
    """Return the weighted sum of negative log-likelihoods for labels in [0, 1]."""
    return float(np.sum(weights * (np.logaddexp(0, logits) - labels * logits)))


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float = 1.0,
    ridge: float = 0.05,
) -> np.ndarray:
    """Fit L2-regularized logistic regression coefficients by damped Newton steps. Return zeros for empty input."""

    def objective(candidate: np.ndarray) -> float:
        return (
            log_loss(features @ candidate, labels, weights)
            + ridge * candidate @ candidate / 2
        )

    coefficients = np.zeros(features.shape[1])
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (probs - labels)) + ridge * coefficients
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + ridge * np.eye(len(coefficients))
        step = np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < 1e-6:
            break
        coefficients = min(
            (coefficients - step / 4**damping for damping in range(4)), key=objective
        )
    return coefficients

"""Calibrate classifier margins to probabilities with Platt scaling (Platt, 1999)."""

import numpy as np

_NEWTON_STEPS = 50
_RIDGE = 1e-6


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without numerical overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept that map margins to log odds.

    Targets are smoothed away from 0 and 1 to keep the slope finite on separable data.
    """
    num_positives = labels.sum()
    num_negatives = (~labels).sum()
    targets = np.where(
        labels, (num_positives + 1) / (num_positives + 2), 1 / (num_negatives + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(params: np.ndarray) -> float:
        log_odds = design_matrix @ params
        return (np.logaddexp(0, log_odds) - targets * log_odds).sum()

    params = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ params)
        hessian = design_matrix.T @ (
            design_matrix * (probs * (1 - probs))[:, None]
        ) + _RIDGE * np.eye(2)
        newton_step = np.linalg.solve(hessian, design_matrix.T @ (targets - probs))
        params = min(
            (params + step_size * newton_step for step_size in (1, 0.5, 0.1, 0)),
            key=log_loss,
        )
        if np.abs(newton_step).max() < 1e-6:
            break
    return params

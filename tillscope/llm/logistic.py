"""Logistic regression on the sparse feature vectors of a bounded sample."""

import numpy as np

from tillscope.llm.labellers import sigmoid

_L2_PENALTY = 1e-5


def fit_logistic(
    targets: np.ndarray,
    sizes: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    n_features: int,
    n_steps: int,
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised weights and bias to soft ``targets`` by Nesterov accelerated gradient.

    Examples are concatenated CSR-style in ``features`` and ``values``. ``sizes`` gives the number
    of entries in each example, which may be zero. With no examples, the weights and bias are zero.
    """
    # The last entry is the bias.
    weights = prev_weights = np.zeros(n_features + 1)
    if not len(targets):
        return weights[:-1], 0.0
    non_empty = sizes > 0
    row_starts = (np.cumsum(sizes) - sizes)[non_empty]
    # The curvature of the loss is at most a quarter of the feature vectors' mean squared norm.
    step_size = 4 / (1 + values @ values / len(targets))

    for step in range(n_steps):
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
        margins = np.full(len(targets), lookahead[-1])
        margins[non_empty] += np.add.reduceat(lookahead[features] * values, row_starts)
        errors = (sigmoid(margins) - targets) / len(targets)
        feature_gradient = np.bincount(
            features, np.repeat(errors, sizes) * values, n_features
        )
        gradient = np.append(feature_gradient, errors.sum())
        prev_weights = weights
        weights = lookahead - step_size * (gradient + _L2_PENALTY * lookahead)
    return weights[:-1], float(weights[-1])

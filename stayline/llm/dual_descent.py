"""Dual coordinate descent for L2-regularised linear models."""

from collections.abc import Callable
from math import exp

import numpy as np

# Maps an example's (dual variable, signed margin, squared norm, cost) to its optimal dual variable.
Loss = Callable[[float, float, float, float], float]


def hinge(dual: float, margin: float, length: float, cost: float) -> float:
    return min(max(dual + (1 - margin) / length, 0.0), cost)


def logistic(dual: float, margin: float, length: float, cost: float) -> float:
    """Return the optimal dual variable, which equals cost times error probability, by bisecting on the margin."""
    base_margin = margin - dual * length
    low = base_margin
    high = base_margin + cost * length / (1 + exp(min(base_margin, 40)))
    while high - low > 1e-3:
        mid = (low + high) / 2
        if (mid - base_margin) * (1 + exp(min(mid, 40))) > cost * length:
            high = mid
        else:
            low = mid
    return (high - base_margin) / length


def fit_linear(
    examples: list[tuple[np.ndarray, np.ndarray]],
    labels: list[int],
    costs: list[float],
    num_features: int,
    loss: Loss,
    epochs: int = 12,
    tolerance: float = 0.05,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to sparse examples, each given as distinct feature indices and their values.

    Each step solves exactly for one example's dual variable. Training stops early once no step in an epoch changes
    a margin by more than ``tolerance``.
    """
    weights = np.zeros(num_features)
    bias = 0.0
    duals = [0.0] * len(examples)
    squared_norms = [float(values @ values) + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_margin_change = 0.0
        for row in rng.permutation(len(examples)).tolist():
            indices, values = examples[row]
            margin = labels[row] * (float(weights.take(indices) @ values) + bias)
            delta = (
                loss(duals[row], margin, squared_norms[row], costs[row]) - duals[row]
            )
            if delta:
                duals[row] += delta
                weights[indices] += labels[row] * delta * values
                bias += labels[row] * delta
                max_margin_change = max(
                    max_margin_change, abs(delta) * squared_norms[row]
                )
        if max_margin_change < tolerance:
            break
    return weights, bias

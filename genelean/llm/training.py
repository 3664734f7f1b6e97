"""Mini-batch gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

# Adam's moment decay rates, and an epsilon to prevent division by zero (Kingma and Ba 2015).
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_EPSILON = 1e-8


def minimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Update ``parameters`` in place using Adam, with linear decay from ``learning_rate``."""
    first_moments = [np.zeros_like(param) for param in parameters]
    second_moments = [np.zeros_like(param) for param in parameters]
    for step in range(1, steps + 1):
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = learning_rate * bias_correction * (1 - (step - 1) / steps)
        for param, grad, m, v in zip(
            parameters, gradient_fn(), first_moments, second_moments
        ):
            m += (1 - _MEAN_DECAY) * (grad - m)
            v += (1 - _SQUARE_DECAY) * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + _EPSILON)

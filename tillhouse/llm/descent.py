"""Gradient descent for the small NumPy models."""

from collections.abc import Sequence

import numpy as np

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) that updates parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self.parameters = parameters
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]
        self.steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        """Take one descent step, changing each parameter by at most about ``learning_rate``."""
        self.steps += 1
        learning_rate *= (1 - _SCALE_MOMENTUM**self.steps) ** 0.5 / (
            1 - _MOMENTUM**self.steps
        )
        states = zip(self.parameters, self.means, self.squares)
        for gradient, (parameter, first_moment, second_moment) in zip(
            gradients, states
        ):
            first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
            parameter -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)

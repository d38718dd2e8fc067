"""Gradient descent for the small NumPy models."""

from collections.abc import Sequence

import numpy as np


class Adam:
    """Updates parameters in place (Kingma and Ba, "Adam: A Method for Stochastic Optimization", 2015)."""

    def __init__(self, parameters: Sequence[np.ndarray]):
        self._parameters = parameters
        self._means = [np.zeros_like(parameter) for parameter in parameters]
        self._squares = [np.zeros_like(parameter) for parameter in parameters]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], rate: float) -> None:
        self._steps += 1
        corrected_rate = rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for parameter, gradient, first_moment, second_moment in zip(
            self._parameters, gradients, self._means, self._squares
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            parameter -= corrected_rate * first_moment / (np.sqrt(second_moment) + 1e-9)

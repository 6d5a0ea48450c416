"""The Adam optimizer (Kingma and Ba, 2015), for small models fitted on bounded samples."""

from collections.abc import Callable

import numpy as np


def run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | None = None,
) -> np.ndarray:
    """Run Adam from `initial_params` and return the fitted parameters.

    The learning rate decays linearly from `rate` towards zero. If given, `floor` is a lower bound on the parameters.
    """
    params = initial_params.copy()
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        gradient = gradient_fn(params)
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient * gradient - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params -= rate * (1 - (step - 1) / steps) * direction
        if floor is not None:
            np.maximum(params, floor, out=params)
    return params

"""BFGS optimiser for models with a small number of parameters."""

from collections.abc import Callable

import numpy as np

MAX_STEPS = 500
TOLERANCE = 1e-6
_SUFFICIENT_DECREASE = 1e-4
_SMALLEST_STEP = 1e-12

LossFunction = Callable[[np.ndarray], tuple[float, np.ndarray]]


def minimize(loss_fn: LossFunction, initial_params: np.ndarray) -> np.ndarray:
    """Minimise a strictly convex function with BFGS. ``loss_fn`` returns (value, gradient)."""
    params = initial_params
    identity = np.eye(len(initial_params))
    (loss, gradient), inverse_hessian = loss_fn(params), identity
    for _ in range(MAX_STEPS):
        if np.abs(gradient).max() < TOLERANCE:
            break
        step = -inverse_hessian @ gradient
        while (trial := loss_fn(params + step))[
            0
        ] > loss + _SUFFICIENT_DECREASE * gradient @ step:
            step = step / 2
            if np.abs(step).max() < _SMALLEST_STEP:
                return params
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if (curvature := gradient_delta @ step) > 0:
            update = identity - np.outer(step, gradient_delta) / curvature
            inverse_hessian = (
                update @ inverse_hessian @ update.T + np.outer(step, step) / curvature
            )
    return params

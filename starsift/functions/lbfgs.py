"""L-BFGS optimiser that updates model parameters between training passes (Liu and Nocedal, 1989)."""

import logging
import math
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

MAX_ITERATIONS = 1_000

_REMEMBERED_STEPS = 20
_FIRST_STEP_LENGTH = 0.05
_STALLED_STEPS = 10

# Returns the loss and gradient for the given parameters.
Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

# History entry: the parameter step, the resulting gradient difference, and their dot product.
_Step = tuple[np.ndarray, np.ndarray, float]

_log = logging.getLogger(__name__)


def minimise(
    objective: Objective,
    params: np.ndarray,
    hessian_diag: np.ndarray,
    min_curvature: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Return parameters that minimise a positive, convex objective to within the relative ``tolerance``.

    ``hessian_diag`` estimates each coordinate's curvature for preconditioning. The remaining improvement is at most
    gradient^2 / (2 * min_curvature). This bound is loose on very large datasets, so the search also stops when the
    total improvement over ten steps is at most a tenth of the tolerance.
    """
    loss, gradient = objective(params)
    history = deque(maxlen=_REMEMBERED_STEPS)
    recent_losses = deque([math.inf], maxlen=_STALLED_STEPS)
    for _ in range(MAX_ITERATIONS):
        max_improvement = np.sum(gradient**2 / min_curvature) / 2
        recent_improvement = recent_losses[0] - loss
        if (
            max_improvement <= tolerance * loss
            or recent_improvement <= tolerance * loss / 10
        ):
            return params

        step = -_compute_newton_step(gradient, history, hessian_diag)
        new_loss, new_gradient = objective(params + step)
        while new_loss > loss * (1 + 1e-12) + 1e-4 * np.sum(gradient * step):
            step /= 3
            new_loss, new_gradient = objective(params + step)

        gradient_diff = new_gradient - gradient
        if (curvature := np.sum(step * gradient_diff)) > 0:
            history.append((step, gradient_diff, curvature))
        recent_losses.append(loss)
        params = params + step
        loss = new_loss
        gradient = new_gradient
    _log.warning(
        "The fit was still improving when it ended after %d iterations.", MAX_ITERATIONS
    )
    return params


def _compute_newton_step(
    gradient: np.ndarray, history: Sequence[_Step], hessian_diag: np.ndarray
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian using the L-BFGS two-loop recursion."""
    if not history:
        return _FIRST_STEP_LENGTH * gradient / hessian_diag
    alphas = []
    for step, gradient_diff, curvature in reversed(history):
        alphas.append(np.sum(step * gradient) / curvature)
        gradient = gradient - alphas[-1] * gradient_diff
    _, gradient_diff, curvature = history[-1]
    result = (
        gradient / hessian_diag * (curvature / np.sum(gradient_diff**2 / hessian_diag))
    )
    for (step, gradient_diff, curvature), alpha in zip(history, reversed(alphas)):
        result += (alpha - np.sum(gradient_diff * result) / curvature) * step
    return result

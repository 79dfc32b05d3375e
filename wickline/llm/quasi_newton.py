"""Minimise a smooth loss with L1 penalties using orthant-wise L-BFGS (OWL-QN; Andrew and Gao, 2007).

When each loss evaluation is a Spark job, the number of evaluations matters far more than the computation between them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

_HISTORY_SIZE = 10
_SUFFICIENT_DECREASE = 1e-4
_TOLERANCE = 1e-4


def minimise(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    initial_point: np.ndarray,
    l1: np.ndarray,
    hessian_diag: np.ndarray,
    max_evaluations: int,
) -> tuple[np.ndarray, float]:
    """Return the best point and its objective value within ``max_evaluations``, stopping early if progress stalls.

    ``hessian_diag`` approximates the second derivatives and acts as a preconditioner to rescale the coordinates.
    """
    point = initial_point
    history = deque(maxlen=_HISTORY_SIZE)
    loss, gradient = loss_and_gradient(point)
    objectives = [loss + l1 @ np.abs(point)]
    scale = 1.0
    direction = None
    for _ in range(max_evaluations - 1):
        if direction is None:
            # A coordinate at zero moves only if its gradient exceeds its L1 penalty, and only in the descent direction.
            orthant = np.where(
                point != 0, np.sign(point), -np.sign(gradient) * (np.abs(gradient) > l1)
            )
            free = np.flatnonzero(orthant)
            pseudo_grad = (gradient + l1 * orthant)[free]
            direction = -_newton_step(
                pseudo_grad,
                [(s[free], y[free]) for s, y in history],
                hessian_diag[free],
            )
            step_size = (
                scale
                if history
                else min(
                    1.0, scale * objectives[-1] / max(-pseudo_grad @ direction, 1e-30)
                )
            )
        trial = point.copy()
        trial[free] += step_size * direction
        trial[(l1 > 0) & (trial * orthant < 0)] = 0
        loss, trial_gradient = loss_and_gradient(trial)
        objective = loss + l1 @ np.abs(trial)
        step = trial - point
        if not objective <= objectives[-1] + _SUFFICIENT_DECREASE * min(
            pseudo_grad @ step[free], 0
        ):
            step_size /= 4
            continue

        # If the curvature is not positive, e.g. near a saddle point, skip the history update and increase the step size.
        is_convex = step @ (trial_gradient - gradient) > 0
        if is_convex:
            history.append(
                (
                    step.astype(np.float32),
                    (trial_gradient - gradient).astype(np.float32),
                )
            )
        point = trial
        gradient = trial_gradient
        direction = None
        scale = 1.0 if is_convex else 4 * scale
        objectives.append(objective)
        if (
            len(objectives) > _HISTORY_SIZE // 2
            and objectives[-1 - _HISTORY_SIZE // 2] - objective
            <= _TOLERANCE * objective
        ):
            break
    return point, objectives[-1]


def _newton_step(
    gradient: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
    hessian_diag: np.ndarray,
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian, using the L-BFGS two-loop recursion.

    ``history`` holds recent ``(s, y)`` pairs, where ``s`` is a step and ``y`` is the resulting change in gradient.
    """
    corrections = [(s, y, 1 / float(s @ y)) for s, y in history if s @ y > 1e-12]
    result, alphas = gradient.copy(), []
    for s, y, rho in reversed(corrections):
        alphas.append(rho * (s @ result))
        result -= alphas[-1] * y
    result /= hessian_diag
    for _, y, rho in corrections[-1:]:
        result /= rho * (y @ (y / hessian_diag))
    for s, y, rho in corrections:
        result += (alphas.pop() - rho * (y @ result)) * s
    return result

"""Solvers that fit many small models in shared passes over the data.

Cross-validating the ensemble requires 90 SVMs, 90 sigmoids and 5 logistic regressions. Fitting them
sequentially, as Spark ML would, takes thousands of passes. Here each solver is a generator that yields
the next point to evaluate, so a single Spark job per step can evaluate all of them.
"""

import logging
from collections import deque
from collections.abc import Callable, Generator, Hashable

import numpy as np

Solver = Generator[np.ndarray, tuple, np.ndarray]
# Multiplies a vector by an approximate inverse Hessian, whose scale does not matter.
Preconditioner = Callable[[np.ndarray], np.ndarray]

_HISTORY_SIZE = 10
_STALL_STEPS = 3
_MAX_BACKTRACKS = 20
_SUFFICIENT_DECREASE = 1e-4

log = logging.getLogger(__name__)


def solve_in_lockstep(
    solvers: dict[Hashable, Solver], evaluate: Callable[[dict], dict]
) -> dict[Hashable, np.ndarray]:
    """Run all solvers in lockstep until each finishes. `evaluate` maps the active solvers' points to their results."""
    points = {key: next(solver) for key, solver in solvers.items()}
    solutions = {}
    while points:
        log.info("Starting a pass for %d of %d models", len(points), len(solvers))
        for key, result in evaluate(points).items():
            try:
                points[key] = solvers[key].send(result)
            except StopIteration as stop:
                solutions[key] = stop.value
                del points[key]
    return {key: solutions[key] for key in solvers}


def lbfgs(
    initial_point: np.ndarray,
    tolerance: float,
    max_iterations: int,
    precondition: Preconditioner = lambda vector: vector,
) -> Solver:
    """Minimize with limited-memory BFGS (Nocedal 1980), receiving (loss, gradient) for each yielded point.

    Stops when the squared gradient norm or the recent loss decrease is within `tolerance`, relative to the loss.
    `precondition` only affects the steps and may change between iterations.
    """
    point = initial_point
    loss, gradient = yield point
    history = deque(maxlen=_HISTORY_SIZE)
    losses = [loss]
    for _ in range(max_iterations):
        grad_norm_sq = gradient @ gradient
        recent_decrease = (
            losses[-1 - _STALL_STEPS] - loss if len(losses) > _STALL_STEPS else np.inf
        )
        if min(grad_norm_sq, recent_decrease) <= tolerance * max(loss, 1.0):
            break
        step = (
            _quasi_newton_step(gradient, history, precondition)
            if history
            else -gradient * (loss / grad_norm_sq)
        )
        search_result = yield from _backtracking_line_search(
            point, step, loss, gradient
        )
        if search_result is None:
            break
        next_point, (loss, next_gradient) = search_result
        # The history only affects the search direction, so single precision is sufficient.
        point_delta = np.float32(next_point - point)
        grad_delta = np.float32(next_gradient - gradient)
        if (curvature := point_delta @ grad_delta) > 0:
            history.append((point_delta, grad_delta, curvature))
        point, gradient = next_point, next_gradient
        losses.append(loss)
    return point


def newton(
    initial_point: np.ndarray, tolerance: float = 1e-12, max_iterations: int = 100
) -> Solver:
    """Minimize a low-dimensional problem with damped Newton's method, receiving (loss, gradient, Hessian) results."""
    point = initial_point
    loss, gradient, hessian = yield point
    for _ in range(max_iterations):
        step = -np.linalg.lstsq(hessian, gradient)[0]
        if -(gradient @ step) <= tolerance * loss:
            return point + step
        search_result = yield from _backtracking_line_search(
            point, step, loss, gradient
        )
        if search_result is None:
            break
        point, (loss, gradient, hessian) = search_result
    return point


def _quasi_newton_step(
    gradient: np.ndarray, history: deque, precondition: Preconditioner
) -> np.ndarray:
    """Compute the L-BFGS step from the update history using the two-loop recursion."""
    step = -np.float32(gradient)
    alphas = []
    for point_delta, grad_delta, curvature in reversed(history):
        alphas.append(point_delta @ step / curvature)
        step -= alphas[-1] * grad_delta
    _, grad_delta, curvature = history[-1]
    step = precondition(step) * (curvature / (grad_delta @ precondition(grad_delta)))
    for point_delta, grad_delta, curvature in history:
        step += (alphas.pop() - grad_delta @ step / curvature) * point_delta
    return step


def _backtracking_line_search(
    point: np.ndarray, step: np.ndarray, loss: float, gradient: np.ndarray
) -> Generator:
    """Shrink `step` until the Armijo condition holds. Return the new point and its result, or None on failure."""
    for _ in range(_MAX_BACKTRACKS):
        slope = gradient @ step
        result = yield point + step
        if result[0] <= loss + _SUFFICIENT_DECREASE * slope:
            return point + step, result
        step = step * np.clip(-slope / (2 * (result[0] - loss - slope)), 0.1, 0.5)
    return None

"""Newton's method for many small convex problems whose objectives are sums over a large table.

One pass over the table evaluates all unconverged problems. With few parameters the Hessian costs little more
than the gradient, and it reduces the dozens of passes that a quasi-Newton solver needs to just a few.
"""

from collections.abc import Callable, Hashable, Mapping
from typing import NamedTuple

import numpy as np

MAX_PASSES = 200

_SUFFICIENT_DECREASE = 1e-4

Points = Mapping[Hashable, np.ndarray]


class Objective(NamedTuple):
    """The value, gradient and Hessian of an objective function at one point."""

    value: float
    gradient: np.ndarray
    hessian: np.ndarray


def minimise(
    evaluate: Callable[[Points], Mapping[Hashable, Objective]],
    initial_points: Points,
    tolerance: float = 1e-10,
) -> dict[Hashable, np.ndarray]:
    """Return each problem's minimiser, stopping once the predicted relative decrease is within ``tolerance``."""
    searches = {
        key: _NewtonSearch(start, tolerance) for key, start in initial_points.items()
    }
    for _ in range(MAX_PASSES):
        trial_points = {
            key: search.trial for key, search in searches.items() if not search.finished
        }
        if not trial_points:
            return {key: search.trial for key, search in searches.items()}
        for key, objective in evaluate(trial_points).items():
            searches[key].advance(objective)
    raise ArithmeticError(f"no convergence in {MAX_PASSES} passes")


class _NewtonSearch:
    """State of a damped Newton iteration. The caller evaluates the objective at each ``trial`` point."""

    def __init__(self, start: np.ndarray, tolerance: float) -> None:
        self.trial, self.finished = start, False
        self._tolerance = tolerance
        self._accepted = start
        self._value = np.inf
        self._promised = 0.0

    def advance(self, objective: Objective) -> None:
        if objective.value <= self._value - _SUFFICIENT_DECREASE * self._promised:
            step = _newton_step(objective)
            self._accepted, self._value, self._promised = (
                self.trial,
                objective.value,
                -objective.gradient @ step,
            )
        else:
            # Backtrack to the minimum of the quadratic fitted to both values and the slope at the accepted point.
            excess = objective.value - self._value + self._promised
            step_scale = np.clip(np.nan_to_num(self._promised / (2 * excess)), 0.1, 0.5)
            step, self._promised = (
                step_scale * (self.trial - self._accepted),
                step_scale * self._promised,
            )
        self.trial = self._accepted + step
        self.finished = self._promised <= self._tolerance * max(abs(self._value), 1.0)


def _newton_step(objective: Objective) -> np.ndarray:
    # Scaling to a unit diagonal keeps the system well conditioned when feature scales differ widely.
    diagonal = np.diag(objective.hessian)
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1.0))
    scaled_hessian = objective.hessian * np.outer(scale, scale)
    np.fill_diagonal(scaled_hessian, 1 + 1e-13)
    return -scale * np.linalg.solve(scaled_hessian, scale * objective.gradient)

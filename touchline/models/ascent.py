"""Batched optimizers that maximize many concave objectives at once.

A pass over the data costs far more than the linear algebra on the parameters. Each pass therefore evaluates one
trial point for every unconverged model, so a batch needs no more passes than its slowest model.
"""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

# Maps model indices and one point per model to objective values, gradients and, for Newton, negative Hessians.
Objective = Callable[[np.ndarray, np.ndarray], Sequence[np.ndarray]]

# Armijo condition: a step must achieve this fraction of its first-order predicted gain, up to summation error.
_SUFFICIENT_GAIN = 1e-4
_ROUNDING_TOLERANCE = 1e-13


def _dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.einsum("md,md->m", left, right)


class Ascent:
    """Batched backtracking line search with one row of ``point`` per model. Subclasses choose search directions.

    A model has converged once the predicted gain of its next step is below ``tolerance``.
    """

    def __init__(
        self, objective: Objective, initial_points: np.ndarray, tolerance: float
    ):
        self._objective = objective
        self._tolerance = tolerance
        self.point = initial_points.copy()
        self.value = np.full(len(initial_points), -np.inf)
        self.converged = np.zeros(len(initial_points), dtype=bool)
        self.passes = np.zeros(len(initial_points), dtype=int)
        self._gradient = np.zeros_like(initial_points)
        self._direction = np.zeros_like(initial_points)

    def run(self, max_passes: int) -> "Ascent":
        """Run up to ``max_passes`` additional passes, stopping early once all models converge."""
        for _ in range(max_passes):
            if self.converged.all():
                break
            self._try_steps(np.flatnonzero(~self.converged))
        return self

    def _try_steps(self, models: np.ndarray) -> None:
        trial = self.point[models] + self._direction[models]
        value, gradient, *extras = self._objective(models, trial)
        self.passes[models] += 1
        slope = _dot(self._gradient[models], self._direction[models])
        with np.errstate(invalid="ignore", divide="ignore"):
            gain = value - self.value[models]
            accepted = np.isfinite(value) & (
                gain >= _SUFFICIENT_GAIN * slope - _ROUNDING_TOLERANCE * np.abs(value)
            )
            interpolated_step = np.nan_to_num(slope / (2 * (slope - gain)))
        self._direction[models[~accepted]] *= np.clip(
            interpolated_step[~accepted], 0.1, 0.5
        )[:, None]

        updated = models[accepted]
        self._direction[updated] = self._steer(
            updated, gradient[accepted], *(extra[accepted] for extra in extras)
        )
        self.point[updated], self.value[updated], self._gradient[updated] = (
            trial[accepted],
            value[accepted],
            gradient[accepted],
        )
        self.converged[updated] = (
            _dot(gradient[accepted], self._direction[updated]) / 2 < self._tolerance
        )

    def _steer(
        self, models: np.ndarray, gradient: np.ndarray, *extras: np.ndarray
    ) -> np.ndarray:
        """Compute the next search directions for models whose step was just accepted.

        ``_direction`` and ``_gradient`` still hold their last step and previous gradient.
        """
        raise NotImplementedError


class NewtonAscent(Ascent):
    """Exact Newton's method, for when the negative Hessian (stored in ``curvature``) is small or needed anyway."""

    def __init__(
        self, objective: Objective, initial_points: np.ndarray, tolerance: float
    ):
        super().__init__(objective, initial_points, tolerance)
        self.curvature = np.zeros((*initial_points.shape, initial_points.shape[1]))

    def _steer(
        self, models: np.ndarray, gradient: np.ndarray, curvature: np.ndarray
    ) -> np.ndarray:
        self.curvature[models] = curvature
        return np.linalg.solve(curvature, gradient[..., None])[..., 0]


class QuasiNewtonAscent(Ascent):
    """L-BFGS, which only needs gradients. ``precondition`` applies an approximate inverse of the negative Hessian."""

    def __init__(
        self,
        objective: Objective,
        initial_points: np.ndarray,
        tolerance: float,
        precondition: Callable[[np.ndarray, np.ndarray], np.ndarray],
        history_size: int = 20,
    ):
        super().__init__(objective, initial_points, tolerance)
        self._precondition = precondition
        self._history = [deque(maxlen=history_size) for _ in initial_points]

    def _steer(self, models: np.ndarray, gradient: np.ndarray) -> np.ndarray:
        steps = self._direction[models]
        grad_diffs = self._gradient[models] - gradient
        curvatures = _dot(steps, grad_diffs)
        for model, step, grad_diff, curvature in zip(
            models, steps, grad_diffs, curvatures, strict=True
        ):
            if curvature > 0:
                self._history[model].append((step, grad_diff, curvature))

        residual = gradient.copy()
        alphas = [[] for _ in models]
        for row, model in enumerate(models):
            for step, grad_diff, curvature in reversed(self._history[model]):
                alphas[row].append(step @ residual[row] / curvature)
                residual[row] -= alphas[row][-1] * grad_diff
        predicted_curvatures = _dot(grad_diffs, self._precondition(models, grad_diffs))
        scale = np.divide(
            curvatures,
            predicted_curvatures,
            out=np.ones(len(models)),
            where=curvatures > 0,
        )
        direction = scale[:, None] * self._precondition(models, residual)
        for row, model in enumerate(models):
            for step, grad_diff, curvature in self._history[model]:
                direction[row] += (
                    alphas[row].pop() - grad_diff @ direction[row] / curvature
                ) * step
        return direction


def inverse_cholesky_factor(matrix: np.ndarray) -> np.ndarray:
    """Return the lower-triangular R such that R'R is the inverse of a positive definite matrix.

    The same holds for each leading block of R and the matching block of the matrix. Only the lower triangle is read.
    """
    return _invert_lower(_cholesky(matrix))


def whiten(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Left-multiply a few columns by the matrix's :func:`inverse_cholesky_factor` without forming it explicitly."""
    return _solve_lower(_cholesky(matrix), columns)


def _cholesky(matrix: np.ndarray) -> np.ndarray:
    """Compute the Cholesky factor, adding diagonal jitter for stability when one match's counts dominate."""
    jittered = matrix.copy()
    np.fill_diagonal(jittered, matrix.diagonal() * (1 + 1e-12))
    return np.linalg.cholesky(jittered)


def _solve_lower(lower: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a lower-triangular system by recursive block forward substitution, as NumPy has no triangular solver."""
    half = len(lower) // 2
    if half < 32:
        return np.linalg.solve(lower, rhs)
    x_top = _solve_lower(lower[:half, :half], rhs[:half])
    return np.vstack(
        [
            x_top,
            _solve_lower(lower[half:, half:], rhs[half:] - lower[half:, :half] @ x_top),
        ]
    )


def _invert_lower(lower: np.ndarray) -> np.ndarray:
    """Invert a lower-triangular matrix blockwise in place. NumPy's general inverse takes four times as long."""
    half = len(lower) // 2
    if half < 32:
        lower[:] = np.tril(np.linalg.inv(lower))
    else:
        top_inverse = _invert_lower(lower[:half, :half])
        bottom_inverse = _invert_lower(lower[half:, half:])
        lower[half:, :half] = -bottom_inverse @ lower[half:, :half] @ top_inverse
    return lower

"""Ordered probit likelihood: a latent score plus Gaussian noise, thresholded into loss, draw and win.

During fitting, the parameter vector is ``[half gap, intercept, weights...]``. A draw corresponds to the interval
within the half gap of zero, so the cutoffs are ``-intercept - half gap`` and ``-intercept + half gap``.
This parameterisation makes the cutoff location an ordinary weight, so only the half gap needs special handling.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

from touchline.models import gaussian
from touchline.models.ascent import NewtonAscent
from touchline.models.inputs import column_to_numpy
from touchline.models.passes import TrainingSet
from touchline.vocabulary import DRAW, LOSS, WIN

# Maps (half gap, intercept) to the two cutoffs.
TO_CUTOFFS = np.array([[-1.0, -1.0], [1.0, -1.0]])

CUTOFF_DEVIATION = 200.0
NEWTON_TOLERANCE = 1e-13
NEWTON_PASSES = 60


def extract_cutoffs(params: np.ndarray) -> np.ndarray:
    """Return the two cutoffs for each parameter vector."""
    return params[..., :2] @ TO_CUTOFFS.T


def cutoff_prior_precision(cutoff_stddev: float) -> float:
    """Return the prior precision of the half gap and intercept implied by independent cutoff priors."""
    return 2 / cutoff_stddev**2


def initial_parameters(
    outcome_counts: Sequence[int], width: int, noise: float
) -> np.ndarray:
    """Return parameters with zero weights and cutoffs that reproduce the observed outcome frequencies."""
    params = np.zeros(width)
    cutoffs = noise * gaussian.quantile(
        np.cumsum(outcome_counts[:2]) / sum(outcome_counts)
    )
    params[:2] = np.linalg.solve(TO_CUTOFFS, cutoffs)
    return params


class Likelihood:
    """Log-likelihoods of the outcomes for a block of matches (rows) under several models (columns).

    A non-positive half gap produces non-finite values, which cause the line search to backtrack.
    """

    def __init__(
        self,
        outcomes: np.ndarray,
        latent: np.ndarray,
        half_gap: np.ndarray,
        noise: float,
    ):
        self._outcomes, self._noise = outcomes, noise
        self._lower = (-half_gap - latent) / noise
        self._upper = (half_gap - latent) / noise
        is_loss = outcomes == LOSS
        is_draw = outcomes == DRAW
        is_win = outcomes == WIN
        self.log_chance = np.empty_like(latent)
        self.log_chance[is_loss] = gaussian.log_cdf(self._lower[is_loss])
        self.log_chance[is_win] = gaussian.log_cdf(-self._upper[is_win])
        with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
            self.log_chance[is_draw] = gaussian.log_interval_probability(
                self._lower[is_draw], self._upper[is_draw]
            )

    def _pull(self, cutoff: np.ndarray, below: int, above: int) -> np.ndarray:
        """Return the log-likelihood derivative with respect to the standardised cutoff between two classes."""
        gradient = np.zeros_like(cutoff)
        for outcome, sign in ((below, 1), (above, -1)):
            mask = self._outcomes == outcome
            gradient[mask] = sign * np.exp(
                gaussian.log_pdf(cutoff[mask]) - self.log_chance[mask]
            )
        return gradient

    def _pulls(self) -> tuple[np.ndarray, np.ndarray]:
        return self._pull(self._lower, LOSS, DRAW), self._pull(self._upper, DRAW, WIN)

    def slopes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the first derivatives with respect to the half gap and the latent score."""
        lower_grad, upper_grad = self._pulls()
        return (upper_grad - lower_grad) / self._noise, -(
            upper_grad + lower_grad
        ) / self._noise

    def bends(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the negative second derivatives: the half gap, mixed and latent score terms."""
        lower_grad, upper_grad = self._pulls()
        lower_term = lower_grad * (lower_grad + self._lower)
        upper_term = upper_grad * (upper_grad + self._upper)
        cross_term = 2 * lower_grad * upper_grad
        curvatures = (
            lower_term + upper_term - cross_term,
            lower_term - upper_term,
            np.maximum(lower_term + upper_term + cross_term, 0),
        )
        return tuple(curvature / self._noise**2 for curvature in curvatures)


def with_intercept(features: np.ndarray) -> np.ndarray:
    """Prepend a column of ones to the features."""
    return np.concatenate(
        [np.ones((*features.shape[:-1], 1), features.dtype), features], axis=-1
    )


def newton_terms(
    design: np.ndarray, outcomes: np.ndarray, params: np.ndarray, noise: float
) -> list[np.ndarray]:
    """Return each model's log-likelihood, gradient and negative Hessian. ``design`` is models x matches x weights."""
    likelihood = Likelihood(
        outcomes, (design @ params[:, 1:, None])[..., 0].T, params[:, 0], noise
    )
    gap_grad, latent_grad = likelihood.slopes()
    gap_curvature, mixed_curvature, latent_curvature = likelihood.bends()

    def apply_chain_rule(gap_term: np.ndarray, latent_term: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [gap_term.sum(axis=0), (latent_term.T[:, None, :] @ design)[:, 0]]
        )

    neg_hessian = np.empty((*params.shape, params.shape[1]))
    neg_hessian[:, 0, :] = neg_hessian[:, :, 0] = apply_chain_rule(
        gap_curvature, mixed_curvature
    )
    weighted_design = design * np.sqrt(latent_curvature.T)[..., None]
    neg_hessian[:, 1:, 1:] = weighted_design.swapaxes(1, 2) @ weighted_design
    return [
        likelihood.log_chance.sum(axis=0),
        apply_chain_rule(gap_grad, latent_grad),
        neg_hessian,
    ]


def fit_by_newton(
    training: TrainingSet,
    features: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    n_models: int,
    precision: np.ndarray,
    noise: float,
) -> NewtonAscent:
    """Find the posterior modes of one fold's models and the exact negative Hessians at those modes.

    ``features`` takes a block and model indices and returns a models x matches x weights array. ``precision``
    is the precision matrix of the zero-mean normal prior on the parameters.
    """

    def objective(model_indices: np.ndarray, params: np.ndarray) -> list[np.ndarray]:
        def compute_newton_terms(block: pa.RecordBatch) -> list[np.ndarray]:
            return newton_terms(
                with_intercept(features(block, model_indices)),
                column_to_numpy(block, "outcome"),
                params,
                noise,
            )

        log_likelihood, gradient, neg_hessian = training.sum(
            compute_newton_terms, values=len(params) * precision.size
        )
        penalty_grad = params @ precision
        return [
            log_likelihood - (params * penalty_grad).sum(axis=1) / 2,
            gradient - penalty_grad,
            neg_hessian + precision,
        ]

    (fold,) = training.folds
    initial_params = np.tile(
        initial_parameters(fold.outcome_counts, len(precision), noise), (n_models, 1)
    )
    return NewtonAscent(objective, initial_params, NEWTON_TOLERANCE).run(NEWTON_PASSES)

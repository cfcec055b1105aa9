"""Full model: a Bayesian ordered probit for minute t that uses the counts of all minutes up to t.

Minute 90 has 1,444 parameters, and the Hessians of all minutes together would take half a gigabyte per
task. Fitting therefore aggregates only gradients, for all models in the same pass, and approximates the
curvature from one Gram matrix. Parameters are ordered ``[half cutoff gap, intercept, strengths, minute 1
counts, minute 2 counts, ...]``, so every model's design matrix is a prefix of the last model's and they
can all share a single factorisation.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.models.ascent import QuasiNewtonAscent, inverse_cholesky_factor
from touchline.models.inputs import (
    N_SERIES,
    extract_counts,
    standardise_strengths,
    column_to_numpy,
)
from touchline.models.passes import Fold, TrainingSet
from touchline.models.probit import (
    CUTOFF_DEVIATION,
    Likelihood,
    cutoff_prior_precision,
    extract_cutoffs,
    fit_by_newton,
    initial_parameters,
    with_intercept,
)
from touchline.schemas import validate_minutes
from touchline.session import create_local_dataframe
from touchline.vocabulary import (
    ALL_MINUTES,
    MATCH_MINUTES,
    MODELLED_TYPES,
    NOISE_VARIANCE,
    SIDES,
)

log = logging.getLogger(__name__)

STRENGTH_SLICE = slice(2, 4)
FIRST_COUNT_INDEX = 4

# Typical fraction of the latent score's Fisher information that the outcome retains. Only used for preconditioning.
TYPICAL_INFORMATION = 0.5


class ConvergenceError(RuntimeError):
    """Raised when a fit does not converge within the maximum number of passes."""


def parameter_count(minute: int | np.ndarray) -> int | np.ndarray:
    """Return the number of parameters in the given minute's model."""
    return FIRST_COUNT_INDEX + N_SERIES * minute


def parameter_mask(minutes: np.ndarray, width: int) -> np.ndarray:
    """Return a mask for models padded to ``width``: True for parameters, False for padding."""
    return np.arange(width) < parameter_count(minutes)[:, None]


def weights_in_saved_order(params: np.ndarray) -> np.ndarray:
    """Return the weights in saved-model order: counts first, then strengths."""
    return np.concatenate(
        [params[..., FIRST_COUNT_INDEX:], params[..., STRENGTH_SLICE]], axis=-1
    )


def build_feature_matrix(
    batch: pa.RecordBatch, fold: Fold, max_minute: int, running: bool = True
) -> np.ndarray:
    """Build a (matches, features) matrix: strengths standardised for the fold, then counts in minute order."""
    counts = extract_counts(batch, max_minute, running).reshape(
        batch.num_rows, max_minute * N_SERIES
    )
    return np.hstack(
        [standardise_strengths(batch, fold.means, fold.scales)[:, 0], counts]
    )


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the zero-mean normal priors, the noise variance and the stopping criteria.

    The weights of one series at minutes i and j have covariance
    ``weight_variance * correlation ** abs(i - j)``. ``tolerance`` is in units of log posterior.
    """

    weight_variance: float = 1.0
    correlation: float = math.exp(-1)
    strength_variance: float = 1.0
    cutoff_deviation: float = CUTOFF_DEVIATION
    noise_variance: float = NOISE_VARIANCE
    tolerance: float = 1e-3
    max_passes: int = 200

    def __post_init__(self):
        scale_params = (
            self.weight_variance,
            self.strength_variance,
            self.cutoff_deviation,
            self.noise_variance,
        )
        if (
            min(*scale_params, self.tolerance, self.max_passes) <= 0
            or not abs(self.correlation) < 1
        ):
            raise ValueError(
                f"the correlation must lie between -1 and 1, and all else must be positive: {self}"
            )

    @property
    def noise(self) -> float:
        """The standard deviation of the noise."""
        return math.sqrt(self.noise_variance)

    @property
    def step_variance(self) -> float:
        """The prior variance of a weight conditional on the previous minute's weight."""
        return self.weight_variance * (1 - self.correlation**2)

    def prior_drag(self, params: np.ndarray, minutes: np.ndarray) -> np.ndarray:
        """Multiply each parameter vector by its model's prior precision matrix, without materialising the matrix."""
        weights = params[:, FIRST_COUNT_INDEX:]
        penalty_gradient = weights / self.weight_variance
        penalty_gradient[:, N_SERIES:] = (
            weights[:, N_SERIES:] - self.correlation * weights[:, :-N_SERIES]
        ) / self.step_variance
        penalty_gradient *= parameter_mask(minutes, params.shape[1])[
            :, FIRST_COUNT_INDEX:
        ]
        penalty_gradient[:, :-N_SERIES] -= (
            self.correlation * penalty_gradient[:, N_SERIES:]
        )
        leading_precisions = np.repeat(
            [cutoff_prior_precision(self.cutoff_deviation), 1 / self.strength_variance],
            2,
        )
        return np.hstack(
            [params[:, :FIRST_COUNT_INDEX] * leading_precisions, penalty_gradient]
        )

    def prior_precision(self, minute: int) -> np.ndarray:
        """Return the prior precision matrix of the given minute's model."""
        return self.add_prior_precision(
            np.zeros((parameter_count(minute), parameter_count(minute)))
        )

    def add_prior_precision(self, matrix: np.ndarray) -> np.ndarray:
        """Add the prior precision of matching size to ``matrix`` in place. Only three diagonals are updated."""
        leading_indices, current_indices = np.split(
            np.arange(len(matrix)), [parameter_count(1)]
        )
        previous_indices = current_indices - N_SERIES
        precisions = [
            cutoff_prior_precision(self.cutoff_deviation),
            1 / self.strength_variance,
            1 / self.weight_variance,
        ]
        matrix[leading_indices, leading_indices] += np.repeat(
            precisions, [2, 2, N_SERIES]
        )
        matrix[current_indices, current_indices] += 1 / self.step_variance
        matrix[previous_indices, previous_indices] += (
            self.correlation**2 / self.step_variance
        )
        matrix[previous_indices, current_indices] -= (
            self.correlation / self.step_variance
        )
        matrix[current_indices, previous_indices] -= (
            self.correlation / self.step_variance
        )
        return matrix


@dataclass(frozen=True)
class MinuteFit:
    """The fitted posterior mode for one fold and minute."""

    fold: Fold
    minute: int
    point: np.ndarray
    log_posterior: float
    passes: int

    def saved_form(self) -> tuple:
        """Return the fit as a row of the saved models table."""
        (home_mean, away_mean), (home_scale, away_scale) = (
            self.fold.means,
            self.fold.scales,
        )
        weights = weights_in_saved_order(self.point).tolist()
        cutoffs = extract_cutoffs(self.point).tolist()
        return (
            self.minute,
            weights,
            cutoffs,
            home_mean,
            home_scale,
            away_mean,
            away_scale,
        )


def fit_in_waves(
    training: TrainingSet,
    minutes: Sequence[int],
    settings: ModelSettings,
    wave_passes: int,
) -> Iterator[list[MinuteFit]]:
    """Fit a model for each fold and minute, yielding the newly converged fits every ``wave_passes`` passes.

    Fits that do not converge are never yielded. They raise :class:`ConvergenceError` after the last wave.
    """
    fold_minute_pairs = [
        (fold, minute)
        for fold in training.folds
        for minute in validate_minutes(minutes)
    ]
    if not fold_minute_pairs:
        return
    folds = [fold for fold, _ in fold_minute_pairs]
    model_minutes = np.array([minute for _, minute in fold_minute_pairs])
    width = parameter_count(model_minutes.max())
    optimiser = QuasiNewtonAscent(
        _make_log_posterior(training, folds, model_minutes, settings),
        np.stack(
            [
                initial_parameters(fold.outcome_counts, width, settings.noise)
                for fold in folds
            ]
        ),
        settings.tolerance,
        make_preconditioner(training, folds, model_minutes, settings),
    )
    pending = np.ones(len(fold_minute_pairs), dtype=bool)
    while pending.any() and optimiser.passes.max() < settings.max_passes:
        optimiser.run(min(wave_passes, settings.max_passes - optimiser.passes.max()))
        newly_converged = pending & optimiser.converged
        pending &= ~newly_converged
        yield [
            MinuteFit(
                *fold_minute_pairs[model_index],
                optimiser.point[
                    model_index, : parameter_count(model_minutes[model_index])
                ].copy(),
                float(optimiser.value[model_index]),
                int(optimiser.passes[model_index]),
            )
            for model_index in np.flatnonzero(newly_converged)
        ]
    require_convergence(model_minutes, optimiser.converged, optimiser.passes)


def fit_minutes(
    training: TrainingSet,
    minutes: Sequence[int] = ALL_MINUTES,
    settings: ModelSettings = ModelSettings(),
) -> list[MinuteFit]:
    """Fit a model for each fold and minute, and return the fits ordered by fold, then minute."""
    return [
        fit
        for wave in fit_in_waves(training, minutes, settings, settings.max_passes)
        for fit in wave
    ]


def require_convergence(
    minutes: Sequence[int], converged: Sequence[bool], passes: Sequence[int]
) -> None:
    """Log each fit's convergence status and raise :class:`ConvergenceError` listing any unconverged minutes."""
    for minute, is_converged, num_passes in zip(
        minutes, converged, passes, strict=True
    ):
        level, status = (
            (logging.INFO, "converged")
            if is_converged
            else (logging.WARNING, "did not converge")
        )
        log.log(level, "minute %d %s in %d passes", minute, status, num_passes)
    failed_minutes = sorted(
        {
            int(minute)
            for minute, is_converged in zip(minutes, converged, strict=True)
            if not is_converged
        }
    )
    if failed_minutes:
        raise ConvergenceError(
            f"the fits of minutes {failed_minutes} did not converge in {max(passes)} passes"
        )


def _make_log_posterior(
    training: TrainingSet,
    folds: Sequence[Fold],
    minutes: np.ndarray,
    settings: ModelSettings,
):
    fold_indices = np.array([fold.place for fold in folds])
    means = np.array([fold.means for fold in folds])
    scales = np.array([fold.scales for fold in folds])
    max_minute = int(minutes.max())
    noise_std = settings.noise

    def objective(model_indices: np.ndarray, params: np.ndarray) -> list[np.ndarray]:
        def compute_likelihood_terms(batch: pa.RecordBatch) -> list[np.ndarray]:
            train_mask = column_to_numpy(batch, "trains")[
                :, fold_indices[model_indices]
            ]
            is_active = train_mask.any(axis=0)
            train_mask, active_params = train_mask[:, is_active], params[is_active]
            counts = extract_counts(batch, max_minute).reshape(batch.num_rows, -1)
            strengths = standardise_strengths(
                batch, means[model_indices[is_active]], scales[model_indices[is_active]]
            )
            strength_term = np.einsum(
                "nms,ms->nm", strengths, active_params[:, STRENGTH_SLICE]
            )
            latent = (
                active_params[:, 1]
                + strength_term
                + counts @ active_params[:, FIRST_COUNT_INDEX:].T
            )
            likelihood = Likelihood(
                column_to_numpy(batch, "outcome"),
                latent,
                active_params[:, 0],
                noise_std,
            )
            gap_gradient, latent_gradient = (
                np.where(train_mask, term, 0) for term in likelihood.slopes()
            )
            leading_gradients = [
                gap_gradient.sum(axis=0),
                latent_gradient.sum(axis=0),
                np.einsum("nm,nms->ms", latent_gradient, strengths),
            ]
            log_likelihood = np.zeros(len(params))
            gradient = np.zeros_like(params)
            log_likelihood[is_active] = likelihood.log_chance.sum(
                axis=0, where=train_mask
            )
            gradient[is_active] = np.column_stack(
                [*leading_gradients, latent_gradient.T @ counts]
            ) * parameter_mask(
                minutes[model_indices[is_active]], active_params.shape[1]
            )
            return [log_likelihood, gradient]

        log_likelihood, gradient = training.sum(
            compute_likelihood_terms, values=params.size
        )
        penalty_gradient = settings.prior_drag(params, minutes[model_indices])
        return [
            log_likelihood - (params * penalty_gradient).sum(axis=1) / 2,
            gradient - penalty_gradient,
        ]

    return objective


def make_preconditioner(
    training: TrainingSet,
    folds: Sequence[Fold],
    minutes: np.ndarray,
    settings: ModelSettings,
):
    """Return a function that applies each model's inverse curvature, assuming all matches are equally informative.

    Match outcomes are not used. Heavily overlapping folds share the Gram matrix of all matches, and also share its
    factorisation if their sizes are within a factor of two. Mostly disjoint folds each get their own.
    """
    largest_fold = max(folds, key=lambda fold: fold.size)
    max_minute = int(minutes.max())
    mostly_disjoint = sum(fold.size for fold in training.folds) < 2 * training.size
    factor_keys = np.array(
        [
            (
                fold.place
                if mostly_disjoint
                else round(math.log2(training.size / fold.size))
            )
            for fold in folds
        ]
    )
    folds_by_index = {fold.place: fold for fold in folds}
    prior_precision = settings.prior_precision(max_minute)

    def estimate_information(fold: Fold | None) -> np.ndarray:
        def compute_gram(batch: pa.RecordBatch) -> list[np.ndarray]:
            design = with_intercept(
                build_feature_matrix(batch, fold or largest_fold, max_minute)
            )
            return [design.T @ design]

        (gram,) = (
            training.sum_fold(fold, compute_gram, prior_precision.size)
            if fold
            else training.sum(compute_gram, values=prior_precision.size)
        )
        gram = np.pad(gram, (1, 0))
        gram[0, 0] = gram[1, 1]
        return gram * (TYPICAL_INFORMATION / settings.noise_variance)

    pooled_information = None if mostly_disjoint else estimate_information(None)

    @cache
    def get_inverse_factor(key: int) -> np.ndarray:
        return inverse_cholesky_factor(
            prior_precision
            + (
                estimate_information(folds_by_index[key])
                if mostly_disjoint
                else pooled_information / 2**key
            )
        )

    def precondition(model_indices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        result = np.empty_like(vectors)
        for key in np.unique(factor_keys[model_indices]):
            row_mask = factor_keys[model_indices] == key
            whitened = (
                vectors[row_mask]
                @ get_inverse_factor(key).T
                * parameter_mask(minutes[model_indices[row_mask]], vectors.shape[1])
            )
            result[row_mask] = whitened @ get_inverse_factor(key)
        return result

    return precondition


def event_effects(
    training: TrainingSet, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Estimate the full-match model's weight and standard error for each side, event type and minute.

    This model uses per-minute rather than cumulative counts, so a weight is the effect of one event at that minute.
    """
    rows = []
    if training.folds:
        (fold,) = training.folds
        fit = fit_by_newton(
            training,
            lambda batch, _: build_feature_matrix(
                batch, fold, MATCH_MINUTES, running=False
            )[None],
            1,
            settings.prior_precision(MATCH_MINUTES),
            settings.noise,
        )
        require_convergence([MATCH_MINUTES], fit.converged, fit.passes)
        effects = fit.point[0, FIRST_COUNT_INDEX:]
        std_errors = np.sqrt(np.diag(np.linalg.inv(fit.curvature[0])))[
            FIRST_COUNT_INDEX:
        ]
        keys = [
            (side, event_type, minute)
            for minute in ALL_MINUTES
            for side in SIDES
            for event_type in MODELLED_TYPES
        ]
        rows = [
            (*key, *stats)
            for key, *stats in zip(
                keys, effects, std_errors, effects / std_errors, strict=True
            )
        ]
    schema = "team_ha string, type string, minute int, effect double, std_error double, scaled_effect double"
    return create_local_dataframe(training.rows.sparkSession, rows, schema)

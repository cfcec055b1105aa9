"""Compact model: an ordered probit for minute t that uses only the match state at t.

It has 18 weights with independent priors: 16 for the cumulative counts and 2 for the team strengths.
"""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, explode, map_from_arrays

from touchline.functions.columns import array_literal
from touchline.models.ascent import NewtonAscent, inverse_cholesky_factor
from touchline.models.full import require_convergence
from touchline.models.inputs import build_compact_features, column_to_numpy
from touchline.models.passes import TrainingSet
from touchline.models.probit import (
    CUTOFF_DEVIATION,
    TO_CUTOFFS,
    Likelihood,
    cutoff_prior_precision,
    extract_cutoffs,
    fit_by_newton,
    with_intercept,
)
from touchline.operators.chains import BURN_IN, CUTOFFS, THINNING
from touchline.operators.splits import DEFAULT_SEED
from touchline.schemas import MODEL_DRAWS_SCHEMA, validate_minutes
from touchline.session import create_local_dataframe
from touchline.vocabulary import (
    ALL_MINUTES,
    MODELLED_SERIES,
    NOISE_VARIANCE,
    QUARTER_HOURS,
    STRENGTH_COLUMNS,
)

log = logging.getLogger(__name__)

WEIGHT_NAMES = (*MODELLED_SERIES, *STRENGTH_COLUMNS)

# Degrees of freedom of the Student t proposal. Heavier tails than the posterior keep the chain from getting stuck.
_PROPOSAL_DEGREES_OF_FREEDOM = 30

# Batch sizes (matches, proposals) for evaluating the likelihood, chosen to fit in the CPU cache.
_WEIGHING_ROWS, _WEIGHING_PROPOSALS = 128, 512


@dataclass(frozen=True)
class CompactSettings:
    """Standard deviations of the zero-mean normal priors, and the noise variance."""

    weight_deviation: float = 20.0
    cutoff_deviation: float = CUTOFF_DEVIATION
    noise_variance: float = NOISE_VARIANCE

    def __post_init__(self):
        if min(self.weight_deviation, self.cutoff_deviation, self.noise_variance) <= 0:
            raise ValueError(f"deviations and variance must be positive: {self}")

    @property
    def noise(self) -> float:
        """The standard deviation of the noise."""
        return math.sqrt(self.noise_variance)

    @property
    def precisions(self) -> np.ndarray:
        """The prior precision of each parameter."""
        return np.repeat(
            [cutoff_prior_precision(self.cutoff_deviation), self.weight_deviation**-2],
            [2, len(WEIGHT_NAMES)],
        )


def _find_modes(
    training: TrainingSet, minutes: np.ndarray, settings: CompactSettings
) -> NewtonAscent:
    (fold,) = training.folds
    fit = fit_by_newton(
        training,
        lambda batch, model_indices: build_compact_features(
            batch, minutes[model_indices], fold.means, fold.scales
        ),
        len(minutes),
        np.diag(settings.precisions),
        settings.noise,
    )
    require_convergence(minutes, fit.converged, fit.passes)
    return fit


def estimate_parameters(
    training: TrainingSet,
    minutes: Sequence[int] = ALL_MINUTES,
    settings: CompactSettings = CompactSettings(),
) -> DataFrame:
    """Return the posterior mode and Laplace standard errors as ``minute, parameter, estimate, std_error``."""
    minutes, rows = validate_minutes(minutes), []
    if training.folds:
        fit = _find_modes(training, np.array(minutes), settings)
        transform = np.eye(len(settings.precisions))
        transform[:2, :2] = TO_CUTOFFS
        for minute, mode, curvature in zip(
            minutes, fit.point, fit.curvature, strict=True
        ):
            std_errors = np.sqrt(
                np.diag(transform @ np.linalg.inv(curvature) @ transform.T)
            )
            estimates = zip(
                (*CUTOFFS, *WEIGHT_NAMES), transform @ mode, std_errors, strict=True
            )
            rows += [(minute, *estimate) for estimate in estimates]
    schema = "minute int, parameter string, estimate double, std_error double"
    return create_local_dataframe(training.rows.sparkSession, rows, schema)


def draw_parameters(
    training: TrainingSet,
    minutes: Sequence[int] = QUARTER_HOURS,
    num_draws: int = 1_000,
    seed: int = DEFAULT_SEED,
    burn_in: int = BURN_IN,
    thinning: int = THINNING,
    settings: CompactSettings = CompactSettings(),
) -> DataFrame:
    """Sample the exact posterior given all matches, returning ``minute, draw, beta, delta``.

    Uses an independence Metropolis-Hastings sampler with a Student t proposal centred on the mode.
    Proposals do not depend on the chain's state, so a single pass over the matches evaluates all of them.
    The accept/reject steps then run on the precomputed log weights.
    """
    if min(num_draws, thinning) < 1 or burn_in < 0:
        raise ValueError(
            "draws and thinning must be positive, and the burn-in must not be negative"
        )
    minutes, rows = np.array(validate_minutes(minutes)), []
    if training.folds:
        fit = _find_modes(training, minutes, settings)
        rngs = [np.random.default_rng([seed, minute]) for minute in minutes]
        proposal_results = map(
            partial(_sample_proposals, steps=burn_in + num_draws * thinning),
            fit.point,
            fit.curvature,
            rngs,
        )
        proposals, log_densities = map(np.stack, zip(*proposal_results, strict=True))
        log_weights = (
            _log_posteriors(training, minutes, proposals, settings) - log_densities
        )
        for minute, minute_proposals, minute_log_weights, rng in zip(
            minutes.tolist(), proposals, log_weights, rngs, strict=True
        ):
            chain = _run_metropolis_hastings(minute_log_weights, rng)
            log.info(
                "minute %d: %d of %d proposals accepted",
                minute,
                len(set(chain)),
                len(chain),
            )
            samples = minute_proposals[chain[burn_in + thinning - 1 :: thinning]]
            rows += [
                (minute, draw, sample[2:], extract_cutoffs(sample))
                for draw, sample in enumerate(samples, 1)
            ]
    return create_local_dataframe(training.rows.sparkSession, rows, MODEL_DRAWS_SCHEMA)


def unpivot_draws(draws_df: DataFrame) -> DataFrame:
    """Unpivot draws to ``minute, draw, parameter, value``, with one row per weight and cutoff."""
    values_by_name = map_from_arrays(
        array_literal([*WEIGHT_NAMES, *CUTOFFS]), concat("beta", "delta")
    )
    return draws_df.select(
        "minute", "draw", explode(values_by_name).alias("parameter", "value")
    )


def _sample_proposals(
    mode: np.ndarray, curvature: np.ndarray, random: np.random.Generator, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial state (the mode) and one proposal per step, with their unnormalised log densities.

    The location and scale are rounded to a grid. This is harmless for a proposal distribution, and it keeps
    the draws independent of the order in which the tasks' floating-point results were summed.
    """
    inverse_factor = inverse_cholesky_factor(curvature)
    grid_step = 2.0 ** np.floor(np.log2(np.diag(inverse_factor).min()) - 10)
    location = np.rint(mode / grid_step) * grid_step
    scale = np.rint(inverse_factor / grid_step) * grid_step
    t_multipliers = np.sqrt(
        _PROPOSAL_DEGREES_OF_FREEDOM
        / random.chisquare(_PROPOSAL_DEGREES_OF_FREEDOM, (steps + 1, 1))
    )
    offsets = random.standard_normal((steps + 1, len(mode))) * t_multipliers
    offsets[0] = 0
    log_density = (
        -(_PROPOSAL_DEGREES_OF_FREEDOM + len(mode))
        / 2
        * np.log1p((offsets**2).sum(axis=1) / _PROPOSAL_DEGREES_OF_FREEDOM)
    )
    return location + offsets @ scale, log_density


def _log_posteriors(
    training: TrainingSet,
    minutes: np.ndarray,
    proposals: np.ndarray,
    settings: CompactSettings,
) -> np.ndarray:
    (fold,), noise_std = training.folds, settings.noise

    def compute_log_likelihoods(batch: pa.RecordBatch) -> list[np.ndarray]:
        outcomes = column_to_numpy(batch, "outcome")
        totals = np.empty(proposals.shape[:2])
        for model_index, design in enumerate(
            with_intercept(
                build_compact_features(batch, minutes, fold.means, fold.scales)
            )
        ):
            for start in range(0, proposals.shape[1], _WEIGHING_PROPOSALS):
                params = proposals[model_index, start : start + _WEIGHING_PROPOSALS]
                likelihood = Likelihood(
                    outcomes, design @ params[:, 1:].T, params[:, 0], noise_std
                )
                totals[model_index, start : start + len(params)] = (
                    likelihood.log_chance.sum(axis=0)
                )
        return [totals]

    (log_likelihood,) = training.sum(compute_log_likelihoods, _WEIGHING_ROWS)
    return np.where(
        proposals[..., 0] > 0,
        log_likelihood - proposals**2 @ settings.precisions / 2,
        -np.inf,
    )


def _run_metropolis_hastings(
    log_weights: np.ndarray, random: np.random.Generator
) -> list[int]:
    """Run the accept/reject steps and return the chain's state after each, as a proposal index."""
    current, chain = 0, []
    for proposal, neg_log_uniform in enumerate(
        random.standard_exponential(len(log_weights) - 1), 1
    ):
        if log_weights[proposal] + neg_log_uniform >= log_weights[current]:
            current = proposal
        chain.append(current)
    return chain

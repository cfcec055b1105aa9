"""A variant of the full model that replaces lineup strengths with one weight per team.

A team's weight is added to the latent score in home matches and subtracted in away matches. Team weights are
appended to the full model's parameter vector. Each match uses only two, so they are looked up by index rather than
one-hot encoded in the design matrix, and a pass costs the same as for the full model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from touchline.models import full
from touchline.models.ascent import Objective, QuasiNewtonAscent
from touchline.models.forecasts import MinuteModels
from touchline.models.full import FIRST_COUNT_INDEX, MinuteFit, ModelSettings
from touchline.models.inputs import extract_counts, column_to_numpy
from touchline.models.passes import Fold, TrainingSet
from touchline.models.probit import Likelihood, initial_parameters
from touchline.operators.layout import collect_at_most
from touchline.operators.splits import match_team_ids
from touchline.schemas import validate_minutes
from touchline.vocabulary import STRENGTH_COLUMNS

TEAM_COLUMNS = ("home_team_api_id", "away_team_api_id")
TEAM_DEVIATION = 20.0

# Cap the number of teams because every model's weights are sent to each task.
MAX_TEAMS = 50_000


@dataclass(frozen=True)
class TeamModels(MinuteModels):
    """Per-minute models with team ``effects`` (models x ``teams``). Null or unknown teams have zero effect."""

    teams: pa.Array
    effects: np.ndarray

    def latents(self, block: pa.RecordBatch) -> dict[str, np.ndarray]:
        return {
            "latents": super().latents(block)["latents"]
            + _team_effect_difference(_places(block, self.teams), self.effects)
        }

    def effects_table(self, spark: SparkSession, folds: Sequence[int]) -> DataFrame:
        """Return a DataFrame of ``fold, minute, team_api_id, effect``, given each model's fold."""
        model_keys = {
            "fold": np.array(folds, np.int32),
            "minute": self.minutes.astype(np.int32),
        }
        columns = {
            name: values.repeat(len(self.teams)) for name, values in model_keys.items()
        }
        columns |= {
            "team_api_id": np.tile(self.teams.to_numpy(), len(folds)),
            "effect": self.effects.ravel(),
        }
        return spark.createDataFrame(pa.table(columns))


def fit_team_effects(
    inputs: DataFrame,
    trains: Column | None,
    minutes: Sequence[int],
    prior_stddev: float = TEAM_DEVIATION,
    settings: ModelSettings = ModelSettings(),
) -> tuple[list[MinuteFit], TeamModels]:
    """Find the posterior mode for each fold in ``trains`` at each minute. ``inputs`` must have both team IDs.

    Each team effect has a zero-mean normal prior with standard deviation ``prior_stddev``, so a team absent from a
    fold keeps an effect of 0. Raises an error listing the affected minutes if any fit does not converge.
    """
    if not prior_stddev > 0:
        raise ValueError(
            f"the teams' prior deviation must be positive, not {prior_stddev}"
        )
    team_rows = collect_at_most(
        inputs.select(explode(match_team_ids())).distinct(), MAX_TEAMS, "teams"
    )
    teams = pa.array(sorted(row[0] for row in team_rows), pa.int64())
    null_strengths_df = inputs.withColumns(
        dict.fromkeys(STRENGTH_COLUMNS, lit(None).cast("double"))
    )
    with TrainingSet(null_strengths_df, trains, keep=TEAM_COLUMNS) as training:
        fold_minutes = [
            (fold, minute)
            for fold in training.folds
            for minute in validate_minutes(minutes)
        ]
        fits, effects = (
            _fit(training, fold_minutes, teams, prior_stddev, settings)
            if fold_minutes
            else ([], np.zeros((0, len(teams))))
        )
    base_models = MinuteModels.from_rows(
        (fit.saved_form() for fit in fits), settings.noise_variance
    )
    return fits, TeamModels(**vars(base_models), teams=teams, effects=effects)


def _fit(
    training: TrainingSet,
    fold_minutes: list[tuple[Fold, int]],
    teams: pa.Array,
    prior_stddev: float,
    settings: ModelSettings,
) -> tuple[list[MinuteFit], np.ndarray]:
    folds = [fold for fold, _ in fold_minutes]
    minutes = np.array([minute for _, minute in fold_minutes])
    fold_indices = np.array([fold.place for fold in folds])
    width = full.parameter_count(minutes.max())

    def count_appearances(block: pa.RecordBatch) -> list[np.ndarray]:
        train_mask = column_to_numpy(block, "trains")[:, fold_indices].astype(float)
        return [
            sum(
                _sum_by_team(indices, train_mask, len(teams))
                for indices in _places(block, teams)
            )
        ]

    # The preconditioner treats team effects as independent of each other and of the count weights.
    (appearance_counts,) = training.sum(count_appearances)
    team_curvature = prior_stddev**-2 + appearance_counts * (
        full.TYPICAL_INFORMATION / settings.noise_variance
    )
    base_preconditioner = full.make_preconditioner(training, folds, minutes, settings)

    def precondition(model_indices: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return np.hstack(
            [
                base_preconditioner(model_indices, vectors[:, :width]),
                vectors[:, width:] / team_curvature[model_indices],
            ]
        )

    initial_params = np.stack(
        [
            initial_parameters(fold.outcome_counts, width + len(teams), settings.noise)
            for fold in folds
        ]
    )
    objective = _make_log_posterior(
        training, fold_indices, minutes, teams, prior_stddev, settings
    )
    optimiser = QuasiNewtonAscent(
        objective, initial_params, settings.tolerance, precondition
    ).run(settings.max_passes)
    full.require_convergence(minutes, optimiser.converged, optimiser.passes)
    results = zip(
        fold_minutes,
        optimiser.point,
        optimiser.value.tolist(),
        optimiser.passes.tolist(),
        strict=True,
    )
    fits = [
        MinuteFit(fold, minute, params[: full.parameter_count(minute)], *diagnostics)
        for (fold, minute), params, *diagnostics in results
    ]
    return fits, optimiser.point[:, width:]


def _make_log_posterior(
    training: TrainingSet,
    fold_indices: np.ndarray,
    minutes: np.ndarray,
    teams: pa.Array,
    prior_stddev: float,
    settings: ModelSettings,
) -> Objective:
    max_minute = int(minutes.max())
    width = full.parameter_count(minutes.max())
    noise = settings.noise

    def objective(model_indices: np.ndarray, params: np.ndarray) -> list[np.ndarray]:
        base_params = params[:, :width]
        effects = params[:, width:]

        def compute_likelihood_terms(block: pa.RecordBatch) -> list[np.ndarray]:
            counts = extract_counts(block, max_minute).reshape(block.num_rows, -1)
            team_indices = _places(block, teams)
            latent = (
                base_params[:, 1]
                + counts @ base_params[:, FIRST_COUNT_INDEX:].T
                + _team_effect_difference(team_indices, effects)
            )
            likelihood = Likelihood(
                column_to_numpy(block, "outcome"), latent, base_params[:, 0], noise
            )
            train_mask = column_to_numpy(block, "trains")[
                :, fold_indices[model_indices]
            ]
            gap_grad, latent_grad = (
                np.where(train_mask, term, 0) for term in likelihood.slopes()
            )
            home_grad, away_grad = (
                _sum_by_team(indices, latent_grad, len(teams))
                for indices in team_indices
            )
            leading_grads = [
                gap_grad.sum(axis=0),
                latent_grad.sum(axis=0),
                np.zeros((len(model_indices), len(STRENGTH_COLUMNS))),
            ]
            log_likelihood = likelihood.log_chance.sum(axis=0, where=train_mask)
            return [
                log_likelihood,
                np.column_stack([*leading_grads, latent_grad.T @ counts]),
                home_grad - away_grad,
            ]

        log_likelihood, base_grad, team_grad = training.sum(compute_likelihood_terms)
        gradient = np.hstack(
            [base_grad * full.parameter_mask(minutes[model_indices], width), team_grad]
        )
        penalty_grad = np.hstack(
            [
                settings.prior_drag(base_params, minutes[model_indices]),
                effects / prior_stddev**2,
            ]
        )
        return [
            log_likelihood - (params * penalty_grad).sum(axis=1) / 2,
            gradient - penalty_grad,
        ]

    return objective


def _places(block: pa.RecordBatch, teams: pa.Array) -> list[np.ndarray]:
    """Return the home and away team indices into ``teams``. Null or unknown teams map to ``len(teams)``."""
    return [
        pc.index_in(block[name].cast(pa.int64()), teams)
        .fill_null(len(teams))
        .to_numpy()
        for name in TEAM_COLUMNS
    ]


def _team_effect_difference(
    team_indices: Sequence[np.ndarray], effects: np.ndarray
) -> np.ndarray:
    """Return the home team effect minus the away team effect (matches x models)."""
    home_effect, away_effect = (
        np.pad(effects.T, ((0, 1), (0, 0)))[indices] for indices in team_indices
    )
    return home_effect - away_effect


def _sum_by_team(
    team_indices: np.ndarray, values: np.ndarray, n_teams: int
) -> np.ndarray:
    """Sum ``values`` (matches x models) by one side's team index, returning models x teams."""
    sums = np.zeros((n_teams + 1, values.shape[1]))
    np.add.at(sums, team_indices, values)
    return sums[:-1].T

"""Forecasts from saved full models.

There is at most one model per minute, so the weights total about a megabyte and are shipped to the executors.
One matrix product per batch computes the latent scores for all minutes, and Spark expressions derive the forecasts.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, inline, posexplode, signum

from touchline.functions.columns import array_literal
from touchline.functions.outcomes import outcome_from_latent, outcome_probabilities
from touchline.models.inputs import (
    FEATURE_COLUMNS,
    N_SERIES,
    extract_counts,
    standardise_strengths,
    with_array_columns,
)
from touchline.operators.layout import collect_at_most
from touchline.schemas import SAVED_MODELS_SCHEMA, require_columns
from touchline.vocabulary import (
    MATCH_MINUTES,
    MODELLED_TYPES,
    NOISE_VARIANCE,
    SIDES,
    STRENGTH_COLUMNS,
)


@dataclass(frozen=True)
class MinuteModels:
    """Model parameters as arrays with one row per model. Count weights are zero-padded to the latest minute."""

    minutes: np.ndarray
    count_weights: np.ndarray
    strength_weights: np.ndarray
    cutoffs: np.ndarray
    means: np.ndarray
    scales: np.ndarray
    noise: float

    @classmethod
    def from_table(
        cls, models_df: DataFrame, noise_variance: float = NOISE_VARIANCE
    ) -> "MinuteModels":
        """Load a table of saved models, one per minute, with their scalers."""
        require_columns(models_df, SAVED_MODELS_SCHEMA.names, "saved models")
        rows = sorted(
            collect_at_most(
                models_df.select(SAVED_MODELS_SCHEMA.names),
                MATCH_MINUTES,
                "saved models",
            )
        )
        if len({row.minute for row in rows}) < len(rows):
            raise ValueError("a minute has more than one saved model")
        return cls.from_rows(rows, noise_variance)

    @classmethod
    def from_rows(
        cls, rows: Iterable[Sequence], noise_variance: float = NOISE_VARIANCE
    ) -> "MinuteModels":
        """Build from saved-model rows, raising ``ValueError`` for an invalid minute, weight count or cutoffs."""
        rows = list(rows)
        for minute, weights, cutoffs, *_ in rows:
            num_features = N_SERIES * minute + len(STRENGTH_COLUMNS)
            if not 1 <= minute <= MATCH_MINUTES or len(weights) != num_features:
                raise ValueError(
                    f"the model of minute {minute} has {len(weights)} weights for {num_features} features"
                )
            if len(cutoffs) != 2 or not cutoffs[0] <= cutoffs[1]:
                raise ValueError(
                    f"the model of minute {minute} needs two ascending cutoffs, not {cutoffs}"
                )
        minutes = np.array([row[0] for row in rows], dtype=int)
        count_weights = np.zeros((len(rows), N_SERIES * minutes.max(initial=1)))
        for padded_weights, (_, weights, *_) in zip(count_weights, rows, strict=True):
            padded_weights[: len(weights) - 2] = weights[:-2]
        params = np.array(
            [
                (*weights[-2:], *cutoffs, *scaler_stats)
                for _, weights, cutoffs, *scaler_stats in rows
            ]
        ).reshape(-1, 8)
        noise_std = math.sqrt(noise_variance)
        return cls(
            minutes,
            count_weights,
            params[:, :2],
            params[:, 2:4],
            params[:, 4::2],
            params[:, 5::2],
            noise_std,
        )

    def latents(self, batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        """Compute the latent scores for a batch, with shape (matches, models)."""
        counts = extract_counts(batch, self.minutes.max(initial=1)).reshape(
            batch.num_rows, -1
        )
        strength_term = np.einsum(
            "nms,ms->nm",
            standardise_strengths(batch, self.means, self.scales),
            self.strength_weights,
        )
        return {"latents": counts @ self.count_weights.T + strength_term}


def _cutoff_columns(cutoffs: np.ndarray) -> dict[str, Column]:
    bounds = zip(("_lower", "_upper"), cutoffs.T, strict=True)
    return {
        name: array_literal(values, "DOUBLE")[col("model_place")]
        for name, values in bounds
    }


def with_forecast(
    scores_df: DataFrame,
    minutes: np.ndarray,
    cutoffs: np.ndarray,
    latent_std: str | float,
) -> DataFrame:
    """Add ``minute``, the predicted outcome and the probabilities to rows with ``latent`` and ``model_place``."""
    latent_and_cutoffs = ("latent", "_lower", "_upper")
    model_cols = {
        "minute": array_literal(minutes, "INT")[col("model_place")],
        **_cutoff_columns(cutoffs),
    }
    prediction_cols = {
        "predicted_outcome": outcome_from_latent(*latent_and_cutoffs),
        **outcome_probabilities(*latent_and_cutoffs, latent_std),
    }
    return (
        scores_df.withColumns(model_cols)
        .withColumns(prediction_cols)
        .drop("_lower", "_upper")
    )


def forecast(
    inputs_df: DataFrame, models: MinuteModels, model_indices: Column | None = None
) -> DataFrame:
    """Return one forecast row per match and model.

    Each row has the match's non-feature columns, ``model_place, latent, minute`` and the prediction columns.
    ``model_indices`` is an optional array column that selects the models to apply to each match.
    """
    latents_df = with_array_columns(inputs_df, ["latents"], models.latents)
    if model_indices is None:
        scores_df = latents_df.select(
            "*", posexplode("latents").alias("model_place", "latent")
        )
    else:
        scores_df = latents_df.withColumn(
            "model_place", explode(model_indices)
        ).selectExpr("*", "latents[model_place] AS latent")
    return with_forecast(
        scores_df.drop("latents"), models.minutes, models.cutoffs, models.noise
    )


def event_contributions(inputs_df: DataFrame, models: MinuteModels) -> DataFrame:
    """Compute how much each minute's events, per side and type, changed that minute's win probabilities.

    The events enter that minute's model through a single weight, so removing them only shifts the latent score.
    """
    model_index_by_minute = np.full(MATCH_MINUTES + 1, -1)
    model_index_by_minute[models.minutes] = np.arange(len(models.minutes))
    last_minute_indices = (models.minutes[:, None] - 1) * N_SERIES + np.arange(N_SERIES)
    weights = array_literal(
        np.take_along_axis(models.count_weights, last_minute_indices, axis=1).ravel(),
        "DOUBLE",
    )

    model_index = col("model_place")
    series = col("series")
    shift = col("shift")
    events_df = (
        with_array_columns(
            inputs_df.select("game_id", *FEATURE_COLUMNS),
            ["latents"],
            models.latents,
            drop=STRENGTH_COLUMNS,
        )
        .select("game_id", "latents", inline("events"))
        .withColumn(
            "model_place", array_literal(model_index_by_minute, "INT")[col("minute")]
        )
        .filter(model_index >= 0)
        .withColumns(
            {
                "latent": col("latents")[model_index],
                "shift": col("n") * weights[model_index * N_SERIES + series],
            }
        )
        .withColumns(_cutoff_columns(models.cutoffs))
    )
    probs_after, probs_before = (
        outcome_probabilities(expr, "_lower", "_upper", models.noise)
        for expr in ("latent", "latent - shift")
    )
    # Take the sign from the shift, since subtracting two nearly equal probabilities can give the wrong one.
    return events_df.select(
        "game_id",
        "minute",
        array_literal(MODELLED_TYPES)[series % len(MODELLED_TYPES)].alias("type"),
        array_literal(SIDES)[(series >= len(MODELLED_TYPES)).cast("int")].alias(
            "team_ha"
        ),
        "n",
        (
            signum(shift) * F.abs(probs_after["prob_win"] - probs_before["prob_win"])
        ).alias("home_win_change"),
        (
            signum(-shift) * F.abs(probs_after["prob_loss"] - probs_before["prob_loss"])
        ).alias("away_win_change"),
    )

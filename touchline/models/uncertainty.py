"""Forecasts with uncertainty estimates from the compact model's stored posterior draws."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_size,
    col,
    concat,
    posexplode,
    raise_error,
    when,
)

from touchline.functions.columns import array_literal
from touchline.functions.outcomes import with_predictions
from touchline.models import gaussian
from touchline.models.by_minute import Scorer, score_by_minute
from touchline.models.compact import WEIGHT_NAMES
from touchline.models.forecasts import MinuteModels, with_forecast
from touchline.models.inputs import (
    FEATURE_COLUMNS,
    build_compact_features,
    column_to_numpy,
    with_array_columns,
)
from touchline.models.passes import sum_blocks
from touchline.schemas import require_columns
from touchline.vocabulary import (
    INTERVAL_QUANTILES,
    MATCH_MINUTES,
    MODELLED_SERIES,
    OUTCOME_NAMES,
    PROBABILITY_COLUMNS,
)
from touchline.workspace import checkpoint_table

N_WEIGHTS = len(WEIGHT_NAMES)
INTERVAL_COLUMNS = tuple(
    f"{name}_{bound}" for name in OUTCOME_NAMES for bound in INTERVAL_QUANTILES
)

_GOAL_SERIES = {
    f"{side.lower()}_goals": MODELLED_SERIES.index(f"{side}_goal")
    for side in ("Home", "Away")
}

# Number of (match, draw) pairs processed at once, sized to fit in the CPU cache.
_PAIRS = 16_384


def _prepare_draws(draws: DataFrame, models: MinuteModels) -> DataFrame:
    """Return ``minute, parameters`` (weights, then cutoffs) for draws whose minute has a saved scaler."""
    require_columns(draws, ["minute", "beta", "delta"], "model draws")
    has_valid_shape = (array_size("beta") == N_WEIGHTS) & (array_size("delta") == 2)
    shape_error = raise_error(f"a draw needs {N_WEIGHTS} weights and two cutoffs")
    params = (
        when(has_valid_shape, concat("beta", "delta"))
        .otherwise(shape_error)
        .alias("parameters")
    )
    return draws.filter(
        array_contains(array_literal(models.minutes, "INT"), col("minute"))
    ).select(col("minute").cast("int"), params)


def _posterior_moments(draws: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the count, mean and sample covariance of the draws in two passes, indexed by minute."""
    width = N_WEIGHTS + 2
    partitions = draws.rdd.getNumPartitions()

    def sum_centred_products(centres: np.ndarray) -> np.ndarray:
        def compute_cross_products(block: pa.RecordBatch) -> list[np.ndarray]:
            minutes = column_to_numpy(block, "minute")
            products = np.zeros((len(centres), width + 1, width + 1))
            centred = np.column_stack(
                [
                    np.ones(len(minutes)),
                    column_to_numpy(block, "parameters") - centres[minutes],
                ]
            )
            for minute in np.unique(minutes):
                products[minute] = (
                    centred[minutes == minute].T @ centred[minutes == minute]
                )
            return [products]

        return sum(
            sum_blocks(draws, compute_cross_products, partitions),
            np.zeros((len(centres), width + 1, width + 1)),
        )

    raw_sums = sum_centred_products(np.zeros((MATCH_MINUTES + 1, width)))
    counts = raw_sums[:, 0, 0]
    means = raw_sums[:, 0, 1:] / np.maximum(counts, 1)[:, None]
    return (
        counts,
        means,
        sum_centred_products(means)[:, 1:, 1:]
        / np.maximum(counts - 1, 1)[:, None, None],
    )


def predictive_forecast(
    inputs: DataFrame, models: MinuteModels, draws: DataFrame
) -> DataFrame:
    """Return forecasts whose ``spread`` combines the noise with the posterior variance of the latent score.

    That variance is a quadratic form in the draws' covariance, so matches are never scored against individual draws.
    ``models`` provides the strength scalers.
    """
    counts, means, covariances = _posterior_moments(_prepare_draws(draws, models))
    has_draws = counts[models.minutes] > 0
    minutes = models.minutes[has_draws]
    scaler = (models.means[has_draws], models.scales[has_draws])
    noise = models.noise
    weights, covariances = (
        means[minutes, :N_WEIGHTS],
        covariances[minutes, :N_WEIGHTS, :N_WEIGHTS],
    )

    def score_block(block: pa.RecordBatch) -> dict[str, np.ndarray]:
        features = build_compact_features(block, minutes, *scaler)
        variance = np.einsum("mnw,mnw->nm", features @ covariances, features)
        return {
            "latent": np.einsum("mnw,mw->nm", features, weights),
            "spread": np.sqrt(noise**2 + variance.clip(0)),
        }

    score_arrays_df = with_array_columns(
        inputs.select("game_id", *FEATURE_COLUMNS), ["latent", "spread"], score_block
    )
    scores = score_arrays_df.select(
        "game_id", "spread", posexplode("latent").alias("model_place", "latent")
    )
    scores = scores.withColumn("spread", col("spread")[col("model_place")])
    forecasts = with_forecast(scores, minutes, means[minutes, N_WEIGHTS:], "spread")
    return forecasts.select(
        "game_id",
        "minute",
        "latent",
        "spread",
        "predicted_outcome",
        *PROBABILITY_COLUMNS,
    )


def forecast_from_draws(
    inputs: DataFrame, n_matches: int, models: MinuteModels, draws: DataFrame
) -> DataFrame:
    """Return goal counts, :func:`predictive_forecast` and :func:`credible_intervals` per match and minute.

    Other input columns are preserved. ``n_matches`` is used to size the tasks. Each block of matches is scored
    against a minute's draws within a single task, so per-draw probabilities are never shuffled or collected.
    """

    def make_scorer(minute: int, minute_draws: pa.RecordBatch) -> Scorer:
        params = column_to_numpy(minute_draws, "parameters")
        minute_mask = models.minutes == minute
        means = params.mean(axis=0)
        centred = (params - means)[:, :N_WEIGHTS]
        covariance = centred.T @ centred / max(len(centred) - 1, 1)

        def score_block(block: pa.RecordBatch) -> dict[str, np.ndarray]:
            (features,) = build_compact_features(
                block,
                models.minutes[minute_mask],
                models.means[minute_mask],
                models.scales[minute_mask],
            )
            variance = np.einsum("nw,nw->n", features @ covariance, features).clip(0)
            return {
                **{
                    name: features[:, series_index]
                    for name, series_index in _GOAL_SERIES.items()
                },
                "latent": features @ means[:N_WEIGHTS],
                "spread": np.sqrt(models.noise**2 + variance),
                "lower": means[-2],
                "upper": means[-1],
                **dict(
                    zip(
                        INTERVAL_COLUMNS,
                        _interval_bounds(features, params / models.noise),
                        strict=True,
                    )
                ),
            }

        return score_block

    output_columns = [
        *_GOAL_SERIES,
        "latent",
        "spread",
        "lower",
        "upper",
        *INTERVAL_COLUMNS,
    ]
    scores = score_by_minute(
        inputs, n_matches, _prepare_draws(draws, models), make_scorer, output_columns
    )
    return with_predictions(scores).withColumns(
        {name: col(name).cast("long") for name in _GOAL_SERIES}
    )


def credible_intervals(
    inputs: DataFrame, models: MinuteModels, draws: DataFrame
) -> DataFrame:
    """Compute the exact 95% credible interval of each class probability over all draws, per match and minute."""
    inputs = checkpoint_table(inputs.select("game_id", *FEATURE_COLUMNS))
    return forecast_from_draws(inputs, inputs.count(), models, draws).select(
        "game_id", "minute", *INTERVAL_COLUMNS
    )


def _interval_bounds(features: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Return one minute's interval bounds (6 x matches), given draws divided by the noise standard deviation."""
    ranks = np.array(list(INTERVAL_QUANTILES.values())) * (len(draws) - 1)
    lower_index = np.floor(ranks).astype(int)
    upper_index = np.ceil(ranks).astype(int)
    fraction = ranks % 1
    bounds = np.empty((len(OUTCOME_NAMES), len(ranks), len(features)))
    chunk_size = max(_PAIRS // len(draws), 1)
    for start in range(0, len(features), chunk_size):
        latent = features[start : start + chunk_size] @ draws[:, :N_WEIGHTS].T
        p_loss = gaussian.cdf(draws[:, -2] - latent)
        p_win = gaussian.cdf(latent - draws[:, -1])
        for outcome_index, probs in enumerate(
            (p_loss, np.maximum(1 - p_loss - p_win, 0), p_win)
        ):
            probs.sort(axis=1)
            quantiles = probs[:, lower_index] + fraction * (
                probs[:, upper_index] - probs[:, lower_index]
            )
            bounds[outcome_index, :, start : start + chunk_size] = quantiles.T
    return bounds.reshape(len(INTERVAL_COLUMNS), -1)

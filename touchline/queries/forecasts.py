"""Queries that forecast all matches with the saved models and the stored posterior draws."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.normal import normal_cdf_sql
from touchline.models import forecasts, uncertainty
from touchline.models.inputs import build_model_inputs
from touchline.plans.prediction import predict
from touchline.queries import shared_sql as sql
from touchline.sources.exports import read_match_data
from touchline.sources.tables import read_table
from touchline.vocabulary import MODELLED_SERIES
from touchline.workspace import new_scratch_path

_MATCH_STATE_CTES = f"""{sql.EVENT_COUNT_CTES}, {sql.MODELLED_GRID_CTE}, {sql.STRENGTH_CTES},
histories AS (SELECT game_id, list(total::DOUBLE ORDER BY minute, team_ha, type) AS history FROM modelled GROUP BY ALL),
states AS (
    SELECT game_id, minute, beta_mean, delta_mean, history[:16 * minute] || [
               coalesce((home_team_strength - home_mean) / home_scale, 0),
               coalesce((away_team_strength - away_mean) / away_scale, 0)] AS x
    FROM histories LEFT JOIN strengths USING (game_id), saved_models
),
latents AS (
    SELECT game_id, minute, list_dot_product(x, beta_mean) AS latent, delta_mean[1] AS d1, delta_mean[2] AS d2,
           sqrt(200) AS spread, beta_mean[-18:-3] AS newest
    FROM states
),
drawn AS (
    SELECT game_id, minute, list_dot_product(x, beta) AS latent, delta[1] AS d1, delta[2] AS d2, sqrt(200) AS spread
    FROM (SELECT game_id, minute, x[-18:] AS x FROM states) JOIN model_draws USING (minute)
)"""
_PREDICTED_OUTCOME_EXPR = "CASE WHEN latent < d1 THEN -1 WHEN latent >= d2 THEN 1 ELSE 0 END AS predicted_outcome"
_LOSS = normal_cdf_sql("(d1 - latent) / spread")
_WIN = normal_cdf_sql("(latent - d2) / spread")
_PROBABILITY_EXPRS = (
    f"{_LOSS} AS prob_loss, 1 - {_LOSS} - {_WIN} AS prob_draw, {_WIN} AS prob_win"
)


def _load_inputs_and_models(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, forecasts.MinuteModels]:
    models = forecasts.MinuteModels.from_table(
        read_table(spark, folder, "saved_models")
    )
    return build_model_inputs(*read_match_data(spark, folder)), models


def predict_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Write loss, draw and win forecasts for every match and minute to CSV and return them."""
    inputs_df, models = _load_inputs_and_models(spark, folder)
    return predict(models, inputs_df, new_scratch_path(spark, "prediction"))


PREDICTIONS_SQL = f"""
WITH {_MATCH_STATE_CTES}
SELECT game_id, minute, {sql.OUTCOME_EXPR} AS true_outcome, {_PREDICTED_OUTCOME_EXPR}, latent, {_PROBABILITY_EXPRS}
FROM latents JOIN match_details ON id = game_id"""


def event_contributions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in both teams' win probabilities attributable to each minute's events."""
    return forecasts.event_contributions(*_load_inputs_and_models(spark, folder))


EVENT_CONTRIBUTIONS_SQL = f"""
WITH {_MATCH_STATE_CTES},
variants AS (
    SELECT game_id, minute, type, team_ha, n, d1, d2, spread, unnest([1, -1]) AS direction,
           list_position({list(MODELLED_SERIES)}, team_ha || '_' || type) AS series,
           unnest([latent, latent - n * newest[series]]) AS latent
    FROM counts JOIN latents USING (game_id, minute) WHERE type IN (SELECT type FROM modelled)
)
SELECT game_id, minute, type, team_ha, n, sum(direction * {_WIN}) AS home_win_change,
       sum(direction * {_LOSS}) AS away_win_change
FROM variants GROUP BY ALL"""


def predict_with_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Return posterior predictive forecasts, which account for uncertainty in the model weights."""
    return uncertainty.predictive_forecast(
        *_load_inputs_and_models(spark, folder),
        read_table(spark, folder, "model_draws"),
    )


PREDICTIVE_FORECASTS_SQL = f"""
WITH {_MATCH_STATE_CTES}
SELECT game_id, minute, latent, spread, {_PREDICTED_OUTCOME_EXPR}, {_PROBABILITY_EXPRS}
FROM (SELECT game_id, minute, sqrt(200 + coalesce(var_samp(latent), 0)) AS spread, avg(latent) AS latent,
             avg(d1) AS d1, avg(d2) AS d2
      FROM drawn GROUP BY game_id, minute)"""


def forecast_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute 95% credible intervals for the loss, draw and win probabilities per match and minute."""
    return uncertainty.credible_intervals(
        *_load_inputs_and_models(spark, folder),
        read_table(spark, folder, "model_draws"),
    )


CREDIBLE_INTERVALS_SQL = f"""
WITH {_MATCH_STATE_CTES}
SELECT game_id, minute,
       quantile_cont(prob_loss, 0.025) AS loss_lo, quantile_cont(prob_loss, 0.975) AS loss_hi,
       quantile_cont(prob_draw, 0.025) AS draw_lo, quantile_cont(prob_draw, 0.975) AS draw_hi,
       quantile_cont(prob_win, 0.025) AS win_lo, quantile_cont(prob_win, 0.975) AS win_hi
FROM (SELECT game_id, minute, {_PROBABILITY_EXPRS} FROM drawn) GROUP BY game_id, minute"""

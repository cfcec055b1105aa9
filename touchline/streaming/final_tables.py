"""DuckDB reference queries that the tests compare with each stream's output once all input has been processed."""

from touchline.queries import shared_sql as sql
from touchline.queries.forecasts import (
    CREDIBLE_INTERVALS_SQL,
    PREDICTIONS_SQL,
    PREDICTIVE_FORECASTS_SQL,
)

STREAMED_COUNTS_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.GRID_CTE}
SELECT game_id, type, team_ha, max(minute) FILTER (n > 0) AS last_minute, list(total ORDER BY minute) AS counts
FROM grid GROUP BY game_id, type, team_ha HAVING sum(n) > 0"""

CURRENT_INCIDENTS_SQL = """
SELECT * FROM incidents
QUALIFY row_number() OVER (
    PARTITION BY game_id, id
    ORDER BY received_at DESC, type DESC, subtype1 DESC, subtype2 DESC, player1 DESC, player2 DESC, team DESC,
             lon DESC, lat DESC, elapsed DESC, elapsed_plus DESC, event_time DESC) = 1"""

STREAMED_SCORES_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT model, minute, count(*) AS n, count(*) FILTER (predicted_outcome = truth) AS n_correct, avg(error) AS brier
FROM scored GROUP BY ALL"""

_GOAL_CTES = f"""{sql.EVENT_COUNT_CTES}, {sql.MODELLED_GRID_CTE},
goals AS (
    SELECT game_id, minute, max(total) FILTER (team_ha = 'Home') AS home_goals,
           max(total) FILTER (team_ha = 'Away') AS away_goals
    FROM modelled WHERE type = 'goal' GROUP BY game_id, minute
)"""

LIVE_FORECASTS_SQL = f"""
WITH {_GOAL_CTES}
SELECT goals.*, predicted_outcome, prob_loss, prob_draw, prob_win
FROM goals JOIN ({PREDICTIONS_SQL}) USING (game_id, minute)"""

LIVE_INTERVALS_SQL = f"""
WITH {_GOAL_CTES}
SELECT * EXCLUDE (latent, spread)
FROM goals JOIN ({PREDICTIVE_FORECASTS_SQL}) USING (game_id, minute)
JOIN ({CREDIBLE_INTERVALS_SQL}) USING (game_id, minute)"""

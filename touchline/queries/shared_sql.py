"""Shared DuckDB common table expressions (CTEs) used to build the ``*_SQL`` statements.

They favour clarity over performance. Always check for NaN with ``isnan``: DuckDB may evaluate a comparison
using Parquet min/max statistics, which exclude NaN.
"""

from touchline.vocabulary import LINEUP_SLOTS, MODELLED_TYPES


def timestamp_sql(column: str) -> str:
    """Build a SQL expression that parses a date string column as a timestamp, yielding null for invalid values."""
    format_check = rf"regexp_full_match({column}, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?')"
    return f"CASE WHEN {format_check} AND {column} NOT LIKE '0000%' THEN try_cast({column} AS TIMESTAMP) END"


OUTCOME_EXPR = "sign(home_team_goal::HUGEINT - away_team_goal)::INT"

CREDITED_TEAM_EXPR = """
CASE WHEN i.type = 'goal' AND i.subtype1 = 'o' AND i.team = m.home_team_api_id THEN m.away_team_api_id
     WHEN i.type = 'goal' AND i.subtype1 = 'o' AND i.team = m.away_team_api_id THEN m.home_team_api_id
     ELSE i.team END"""

EVENT_COUNT_CTES = f"""
cleaned AS (
    SELECT i.game_id, CASE WHEN i.type = 'card' AND i.subtype1 = 'y' THEN 'card_y' ELSE i.type END AS type,
           {CREDITED_TEAM_EXPR} AS team, least(greatest(i.elapsed, 1), 90)::INT AS minute,
           i.player1, i.elapsed, i.elapsed_plus, i.event_time, i.received_at, m.home_team_api_id, m.away_team_api_id
    FROM incidents i LEFT JOIN match_details m ON m.id = i.game_id
    WHERE i.elapsed IS NOT NULL AND i.type <> 'special'
      AND (i.type <> 'card' OR i.subtype1 IS NOT NULL)
      AND (i.type <> 'goal' OR i.subtype1 IS NULL OR i.subtype1 IN ('n', 'o', 'p'))
),
counted AS (
    SELECT *, CASE WHEN team = home_team_api_id THEN 'Home' ELSE 'Away' END AS team_ha
    FROM cleaned WHERE team = home_team_api_id OR team = away_team_api_id
),
counts AS (SELECT game_id, type, team_ha, minute, count(*) AS n FROM counted GROUP BY ALL),
minutes AS (SELECT range::INT AS minute FROM range(1, 91)),
sides AS (SELECT unnest(['Away', 'Home']) AS team_ha)"""


def _build_grid_cte(cte_name: str, event_types_sql: str) -> str:
    return f"""
{cte_name} AS (
    SELECT game_id, type, team_ha, minute, coalesce(n, 0) AS n,
           (sum(coalesce(n, 0)) OVER (PARTITION BY game_id, type, team_ha ORDER BY minute))::BIGINT AS total
    FROM (SELECT * FROM (SELECT DISTINCT game_id FROM counts), ({event_types_sql}), sides, minutes)
    LEFT JOIN counts USING (game_id, type, team_ha, minute)
)"""


GRID_CTE = _build_grid_cte("grid", "SELECT DISTINCT type FROM counts")
MODELLED_GRID_CTE = _build_grid_cte(
    "modelled", f"SELECT unnest({list(MODELLED_TYPES)}) AS type"
)

STARTERS_CTE = f"""
starters AS (
    SELECT * FROM (
        SELECT id AS game_id, {timestamp_sql("date")} AS match_date,
               unnest({list(LINEUP_SLOTS)}) AS player_slot, unnest([{", ".join(LINEUP_SLOTS)}]) AS player_api_id
        FROM match_details
    ) WHERE match_date IS NOT NULL AND player_api_id IS NOT NULL
)"""

SNAPSHOTS_CTE = f"""
snapshots AS (
    SELECT * FROM (SELECT player_api_id, {timestamp_sql("date")} AS rating_date, overall_rating FROM player_attributes)
    WHERE player_api_id IS NOT NULL AND rating_date IS NOT NULL AND NOT isnan(overall_rating)
)"""

STRENGTH_CTES = f"""{STARTERS_CTE}, {SNAPSHOTS_CTE},
rated AS (
    SELECT game_id, player_slot, s.player_api_id, rating_date, overall_rating
    FROM starters s JOIN snapshots r ON r.player_api_id = s.player_api_id AND r.rating_date < s.match_date
    QUALIFY row_number() OVER (PARTITION BY game_id, player_slot ORDER BY rating_date DESC, overall_rating DESC) = 1
),
strengths AS (
    SELECT game_id, avg(overall_rating) FILTER (player_slot LIKE 'home%') AS home_team_strength,
           avg(overall_rating) FILTER (player_slot LIKE 'away%') AS away_team_strength
    FROM rated GROUP BY game_id
)"""

SCORED_CTE = f"""
scored AS (
    SELECT f.*, m.country_id, m.home_team_api_id, m.away_team_api_id, {OUTCOME_EXPR} AS truth,
           (prob_loss - (truth = -1)::INT) ^ 2 + (prob_draw - (truth = 0)::INT) ^ 2
               + (prob_win - (truth = 1)::INT) ^ 2 AS error
    FROM forecast_log f JOIN match_details m ON m.id = f.game_id
    WHERE home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL AND predicted_outcome IN (-1, 0, 1)
      AND prob_loss BETWEEN 0 AND 1 AND prob_draw BETWEEN 0 AND 1 AND prob_win BETWEEN 0 AND 1
      AND NOT isnan(prob_loss + prob_draw + prob_win)
)"""


def standardised_sql(column: str) -> str:
    """Build a SQL expression that imputes nulls with the mean, then standardises the column over all rows."""
    stddev_expr = (
        f"sqrt(var_pop({column}) OVER () * count({column}) OVER () / count(*) OVER ())"
    )
    variance_check = f"min({column}) OVER () < max({column}) OVER ()"
    return f"coalesce(CASE WHEN {variance_check} THEN ({column} - avg({column}) OVER ()) / {stddev_expr} END, 0)"

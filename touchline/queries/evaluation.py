"""Queries that score the logged forecasts against final results."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import scoring
from touchline.operators.counts import minute_counts
from touchline.operators.splits import get_finished_matches
from touchline.plans.prediction import evaluate
from touchline.queries import shared_sql as sql
from touchline.sources.tables import read_tables
from touchline.workspace import new_scratch_path


def _read_forecasts_and_matches(
    spark: SparkSession, folder: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(spark, folder, "forecast_log", "match_details", *extra_tables)


def class_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrix counts, sensitivity, specificity and F1 for each model, minute and class."""
    forecasts, matches = _read_forecasts_and_matches(spark, folder)
    return scoring.class_metrics(
        scoring.join_results(forecasts, get_finished_matches(matches)),
        "model",
        "minute",
    )


CLASS_METRICS_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT model, minute, outcome,
       count(*) FILTER (truth = outcome AND predicted_outcome = outcome) AS tp,
       count(*) FILTER (truth <> outcome AND predicted_outcome = outcome) AS fp,
       count(*) FILTER (truth = outcome AND predicted_outcome <> outcome) AS fn,
       count(*) FILTER (truth <> outcome AND predicted_outcome <> outcome) AS tn,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       if(sensitivity + specificity = 0, 0, 2 * sensitivity * specificity / (sensitivity + specificity)) AS f1,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_precision
FROM scored, (SELECT unnest([-1, 0, 1]) AS outcome) GROUP BY model, minute, outcome"""


def evaluate_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Brier and F1 scores for each model and minute, and save them as JSON."""
    return evaluate(
        *_read_forecasts_and_matches(spark, folder),
        new_scratch_path(spark, "evaluation"),
    )


FORECAST_METRICS_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT * FROM (SELECT model, minute, count(*) AS n, avg(error) AS brier FROM scored GROUP BY ALL)
JOIN (SELECT model, minute, max(f1) FILTER (outcome = -1) AS f1_loss, max(f1) FILTER (outcome = 0) AS f1_draw,
             max(f1) FILTER (outcome = 1) AS f1_win
      FROM ({CLASS_METRICS_SQL}) GROUP BY ALL) USING (model, minute)"""


def forecast_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each model's calibration by comparing predicted probabilities with observed frequencies."""
    forecasts, matches = _read_forecasts_and_matches(spark, folder)
    return scoring.calibration(
        scoring.join_results(forecasts, get_finished_matches(matches)), "model"
    )


CALIBRATION_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT model, outcome, least(floor(chance * 10), 9)::INT AS band, count(*) AS n, avg(chance) AS stated,
       avg((truth = outcome)::INT) AS observed
FROM (SELECT *, unnest([-1, 0, 1]) AS outcome, unnest([prob_loss, prob_draw, prob_win]) AS chance FROM scored)
GROUP BY ALL"""


def brier_by_goal_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Brier scores by the home team's goal difference at the forecast minute."""
    forecasts, matches, incidents = _read_forecasts_and_matches(
        spark, folder, "incidents"
    )
    return scoring.brier_by_goal_difference(
        forecasts, matches, minute_counts(incidents, matches)
    )


BRIER_BY_LEAD_SQL = f"""
WITH {sql.SCORED_CTE}, {sql.EVENT_COUNT_CTES}
SELECT model, minute, least(greatest(lead, -3), 3)::INT AS goal_difference, count(*) AS n, avg(error) AS brier
FROM (SELECT *, (SELECT coalesce(sum(if(team_ha = 'Home', n, -n)), 0) FROM counts c
                 WHERE c.game_id = s.game_id AND c.minute <= s.minute AND type = 'goal') AS lead
      FROM scored s WHERE game_id IN (SELECT game_id FROM counts))
GROUP BY ALL"""


def brier_by_top_six(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Brier scores by whether each team is among its country's top six clubs by wins."""
    return scoring.brier_by_top_clubs(*_read_forecasts_and_matches(spark, folder))


_TOP_CLUB_PAIRING_CTES = f"""{sql.SCORED_CTE},
winners AS (
    SELECT country_id, CASE {sql.OUTCOME_EXPR} WHEN 1 THEN home_team_api_id WHEN -1 THEN away_team_api_id END AS team
    FROM match_details
),
leaders AS (
    SELECT country_id, team FROM winners WHERE team IS NOT NULL GROUP BY country_id, team
    QUALIFY row_number() OVER (PARTITION BY country_id ORDER BY count(*) DESC, team) <= 6
),
paired AS (
    SELECT s.*, h.team IS NOT NULL AS home_top, a.team IS NOT NULL AS away_top
    FROM scored s
    LEFT JOIN leaders h ON h.country_id = s.country_id AND h.team = home_team_api_id
    LEFT JOIN leaders a ON a.country_id = s.country_id AND a.team = away_team_api_id
)"""

BRIER_BY_TOP_CLUBS_SQL = f"""
WITH {_TOP_CLUB_PAIRING_CTES}
SELECT model, minute, home_top, away_top, count(*) AS n, avg(error) AS brier FROM paired GROUP BY ALL"""

SEGMENTS = {
    "all": (),
    "minute": ("minute",),
    "country": ("country_id",),
    "season": ("season",),
    "country_season": ("country_id", "season"),
    "pairing": ("home_top", "away_top"),
    "minute_pairing": ("minute", "home_top", "away_top"),
}


def brier_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's Brier score overall and by minute, country, season and top-club pairing."""
    forecasts, matches = _read_forecasts_and_matches(spark, folder)
    scored_forecasts = scoring.join_results(
        forecasts, scoring.get_top_club_results(matches, keep=["season"])
    )
    return scoring.brier_by_segments(scored_forecasts, ["model"], SEGMENTS)


BRIER_BY_SEGMENT_SQL = f"""
WITH {_TOP_CLUB_PAIRING_CTES}, seasoned AS (SELECT paired.*, season FROM paired JOIN match_details ON id = game_id)
SELECT model, segment, minute, country_id, season, home_top, away_top, n, brier FROM ({{}})""".format(
    " UNION ALL BY NAME ".join(
        f"SELECT '{name}' AS segment, count(*) AS n, avg(error) AS brier, {', '.join(['model', *keys])} "
        "FROM seasoned GROUP BY ALL"
        for name, keys in SEGMENTS.items()
    )
)


def brier_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Brier scores for each model, team and minute."""
    return scoring.brier_by_team(*_read_forecasts_and_matches(spark, folder, "teams"))


BRIER_BY_TEAM_SQL = f"""
WITH {sql.SCORED_CTE}
SELECT model, team_api_id, minute, team_long_name, count(*) AS n, avg(error) AS brier
FROM (SELECT *, unnest(list_distinct([home_team_api_id, away_team_api_id])) AS team_api_id FROM scored)
LEFT JOIN teams USING (team_api_id) GROUP BY ALL"""


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the models' Brier scores per minute, using only the matches that all of them forecast."""
    return scoring.compare_models(*_read_forecasts_and_matches(spark, folder))


MODEL_COMPARISON_SQL = f"""
WITH {sql.SCORED_CTE},
merged AS (
    SELECT minute, model, game_id, avg(error) AS error FROM scored GROUP BY minute, model, game_id
    QUALIFY count(*) OVER (PARTITION BY minute, game_id) = count(DISTINCT model) OVER (PARTITION BY minute)
)
SELECT minute, model, count(*) AS n_matches, avg(error) AS brier, min(brier) OVER (PARTITION BY minute) AS best_brier
FROM merged GROUP BY minute, model"""

"""Queries that clean, aggregate and profile the event feed."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import counts, event_rules, profiles
from touchline.operators.ratings import compute_team_strengths
from touchline.queries import shared_sql as sql
from touchline.sources.exports import read_match_data
from touchline.sources.tables import read_table, read_tables
from touchline.vocabulary import MODELLED_SERIES


def _read_incidents_and_matches(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "incidents", "match_details")


def clean_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid events, with cards split by colour, own goals reassigned and minutes clamped to 1-90."""
    return event_rules.clean_incidents(*_read_incidents_and_matches(spark, folder))


CLEAN_INCIDENTS_SQL = f"WITH {sql.EVENT_COUNT_CTES} SELECT game_id, type, team, minute::BIGINT AS elapsed FROM cleaned"


def count_events_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Count events per match, type, side and minute. All count features derive from this sparse table."""
    return counts.minute_counts(*_read_incidents_and_matches(spark, folder))


MINUTE_COUNTS_SQL = f"WITH {sql.EVENT_COUNT_CTES} SELECT * FROM counts"


def running_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return dense per-minute event counts and running totals for each match, type and side."""
    return counts.running_counts(count_events_by_minute(spark, folder))


RUNNING_COUNTS_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.GRID_CTE} SELECT game_id, type, team_ha, minute, n, total AS cumulative_count FROM grid"""


def match_state_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Return each match's score, cards and other cumulative counts at the end of each minute."""
    return counts.build_match_states(count_events_by_minute(spark, folder))


_STATE_COLUMNS = ", ".join(
    f"max(total) FILTER (team_ha || '_' || type = '{name}') AS {name.lower()}"
    for name in MODELLED_SERIES
)
MATCH_STATES_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.MODELLED_GRID_CTE}
SELECT game_id, minute, {_STATE_COLUMNS}, home_goal - away_goal AS goal_difference
FROM modelled GROUP BY game_id, minute"""


def incident_rule_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many raw events of each type were counted and how many each cleaning rule dropped."""
    return event_rules.audit_rules(*_read_incidents_and_matches(spark, folder))


RULE_AUDIT_SQL = f"""
SELECT i.type,
       CASE WHEN i.type = 'goal' AND i.subtype1 NOT IN ('n', 'o', 'p') THEN 'invalid_goal'
            WHEN i.type = 'card' AND i.subtype1 IS NULL THEN 'untyped_card'
            WHEN i.type = 'special' THEN 'special'
            WHEN i.elapsed IS NULL THEN 'no_minute'
            WHEN m.id IS NULL THEN 'unknown_match'
            WHEN {sql.CREDITED_TEAM_EXPR} IN (m.home_team_api_id, m.away_team_api_id) THEN 'counted'
            ELSE 'no_side' END AS verdict,
       count(*) AS n, count(DISTINCT i.game_id) AS n_matches,
       count(*) FILTER (i.type = 'goal' AND i.subtype1 = 'o') AS n_own_goals,
       count(*) FILTER (i.elapsed < 1 OR i.elapsed > 90) AS n_out_of_range
FROM incidents i LEFT JOIN match_details m ON m.id = i.game_id GROUP BY 1, 2"""


def score_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each match's final score and outcome label with its goal events."""
    return profiles.reconcile_scores(*_read_incidents_and_matches(spark, folder))


SCORE_RECONCILIATION_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}
SELECT m.id AS game_id, coalesce({sql.OUTCOME_EXPR}, -1) AS outcome,
       count(*) FILTER (type = 'goal' AND team_ha = 'Home') AS home_counted,
       count(*) FILTER (type = 'goal' AND team_ha = 'Away') AS away_counted,
       CASE WHEN home_team_goal IS NULL OR away_team_goal IS NULL THEN 'no_score'
            WHEN count(c.game_id) = 0 THEN 'no_events'
            WHEN home_counted = home_team_goal AND away_counted = away_team_goal THEN 'agrees'
            WHEN sign(home_counted - away_counted) = outcome THEN 'same_outcome'
            ELSE 'other_outcome' END AS status
FROM match_details m LEFT JOIN counted c ON c.game_id = m.id GROUP BY m.id, home_team_goal, away_team_goal"""


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model input's mean, standard deviation and percentage of zeros across matches, by side."""
    incidents, matches, attributes = read_match_data(spark, folder)
    return profiles.summarise_inputs(
        incidents, matches, compute_team_strengths(matches, attributes)
    )


INPUT_SUMMARY_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.MODELLED_GRID_CTE}, {sql.STRENGTH_CTES},
inputs AS (
    SELECT game_id, type AS variable, team_ha, total::DOUBLE AS value FROM modelled WHERE minute = 90
    UNION ALL
    SELECT game_id, 'team_strength', team_ha, if(team_ha = 'Home', home_team_strength, away_team_strength)
    FROM (SELECT DISTINCT game_id FROM counts) LEFT JOIN strengths USING (game_id), sides
)
SELECT variable, team_ha, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS sd,
       CASE WHEN variable <> 'team_strength' THEN 100 * avg((value = 0)::INT) END AS zero_pct
FROM inputs JOIN match_details ON id = game_id WHERE {sql.OUTCOME_EXPR} IS NOT NULL GROUP BY variable, team_ha"""


def event_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Sum event counts across all matches by type, side and minute."""
    return profiles.event_timeline(*_read_incidents_and_matches(spark, folder))


EVENT_TIMELINE_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.GRID_CTE} SELECT type, team_ha, minute, sum(n)::BIGINT AS total FROM grid GROUP BY ALL"""


def approx_event_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate distinct counts of matches and players for each event type that remains after cleaning."""
    return profiles.event_domains(*_read_incidents_and_matches(spark, folder))


def approx_feed_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate event arrival latency, which determines how long late data can still revise a live forecast."""
    return profiles.compute_feed_delays(read_table(spark, folder, "incidents"))

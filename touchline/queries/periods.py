"""Queries that assign events to periods of play using the match clock."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators.periods import (
    PERIODS,
    compute_period_impact,
    assign_event_periods,
)
from touchline.queries import shared_sql as sql
from touchline.sources.tables import read_tables
from touchline.workspace import new_scratch_path, save_parquet


def stoppage_time_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Save every counted event with its period of play and return each period's impact on the match score."""
    period_events_df = assign_event_periods(
        *read_tables(spark, folder, "incidents", "match_details", "match_clock")
    )
    return compute_period_impact(
        save_parquet(period_events_df, new_scratch_path(spark, "placed-events"))
    )


PERIOD_IMPACT_SQL = f"""
WITH {sql.EVENT_COUNT_CTES},
placed AS (
    SELECT *, CASE WHEN kick_off IS NULL THEN 'no_clock'
                   WHEN event_time < kick_off THEN 'before'
                   WHEN event_time < second_half THEN
                       CASE WHEN event_time >= coalesce(half_time, kick_off + INTERVAL 1 HOUR) THEN 'break'
                            WHEN event_time >= kick_off + INTERVAL 45 MINUTE THEN 'first_stoppage'
                            ELSE 'first_half' END
                   WHEN event_time >= coalesce(full_time, second_half + INTERVAL 1 HOUR) THEN 'after'
                   WHEN event_time >= second_half + INTERVAL 45 MINUTE THEN 'second_stoppage'
                   ELSE 'second_half' END AS period
    FROM counted LEFT JOIN match_clock USING (game_id)
),
periods AS (
    SELECT game_id, period, count(*) AS n, count(*) FILTER (elapsed_plus > 0 OR elapsed > 90) AS n_marked,
           count(*) FILTER (type = 'goal' AND team_ha = 'Home') AS home_goals,
           count(*) FILTER (type = 'goal' AND team_ha = 'Away') AS away_goals
    FROM placed GROUP BY game_id, period
)
SELECT *, (sum(home_goals - away_goals) OVER so_far)::BIGINT AS goal_difference,
       sign(goal_difference) <> sign(goal_difference - home_goals + away_goals) AS result_changed
FROM periods WINDOW so_far AS (PARTITION BY game_id ORDER BY list_position({list(PERIODS)}, period))"""

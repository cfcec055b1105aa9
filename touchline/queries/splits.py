"""Queries that split matches into training and test sets."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import splits
from touchline.queries import shared_sql as sql
from touchline.sources.tables import read_table


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random 90/10 train/test split of the finished matches."""
    return splits.holdout_split(read_table(spark, folder, "match_details"))


def leave_team_out_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Build one fold per team, testing on that team's matches and training on the other matches in its country."""
    return splits.leave_team_out_folds(read_table(spark, folder, "match_details"))


TEAM_FOLDS_SQL = f"""
WITH games AS (SELECT * FROM match_details WHERE country_id IS NOT NULL AND {sql.OUTCOME_EXPR} IS NOT NULL),
folds AS (SELECT DISTINCT country_id, unnest([home_team_api_id, away_team_api_id]) AS held_out_team FROM games)
SELECT country_id, held_out_team, id AS game_id,
       if(held_out_team IN (home_team_api_id, away_team_api_id), 'test', 'train') AS role
FROM folds JOIN games USING (country_id) WHERE held_out_team IS NOT NULL"""


def earlier_match_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each match's training set, limited to earlier finished matches in its country to avoid leakage."""
    return splits.earlier_match_folds(read_table(spark, folder, "match_details"))


EARLIER_MATCHES_SQL = f"""
WITH dated AS (
    SELECT id, country_id, {sql.timestamp_sql("date")} AS match_date, {sql.OUTCOME_EXPR} AS outcome
    FROM match_details WHERE country_id IS NOT NULL AND match_date IS NOT NULL
)
SELECT m.id AS game_id, m.match_date, count(e.id) AS n_train, count(*) FILTER (e.outcome = -1) AS n_loss,
       count(*) FILTER (e.outcome = 0) AS n_draw, count(*) FILTER (e.outcome = 1) AS n_win,
       max(e.match_date) AS last_train_date
FROM dated m LEFT JOIN dated e ON e.country_id = m.country_id AND e.match_date < m.match_date AND e.outcome IS NOT NULL
GROUP BY m.id, m.match_date"""

"""Queries on lineups and player rating history."""

from pyspark.sql import DataFrame, SparkSession

from touchline.operators import ratings
from touchline.queries import shared_sql as sql
from touchline.sources.tables import read_table, read_tables


def _read_matches_and_ratings(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "match_details", "player_attributes")


def unpivot_lineups(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot lineups to one row per starter for each match with a valid date."""
    return ratings.get_appearances(read_table(spark, folder, "match_details"))


APPEARANCES_SQL = f"""
WITH {sql.STARTERS_CTE}
SELECT game_id, match_date, player_slot, if(player_slot LIKE 'home%', 'Home', 'Away') AS team_ha, player_api_id
FROM starters"""


def latest_player_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest rating for each player, for use in upcoming matches."""
    return ratings.get_latest_ratings(read_table(spark, folder, "player_attributes"))


LATEST_RATINGS_SQL = f"""
WITH {sql.SNAPSHOTS_CTE}
SELECT * FROM snapshots
QUALIFY row_number() OVER (PARTITION BY player_api_id ORDER BY rating_date DESC, overall_rating DESC) = 1"""


def asof_player_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Return each starter's latest rating before the match (an as-of join)."""
    return ratings.get_pre_match_ratings(*_read_matches_and_ratings(spark, folder))


PRE_MATCH_RATINGS_SQL = f"WITH {sql.STRENGTH_CTES} SELECT * FROM rated"


def prior_rating_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count, date range and mean of each starter's pre-match ratings."""
    return ratings.summarise_rating_histories(*_read_matches_and_ratings(spark, folder))


RATING_HISTORIES_SQL = f"""
WITH {sql.STARTERS_CTE}, {sql.SNAPSHOTS_CTE}
SELECT game_id, player_slot, s.player_api_id, count(rating_date) AS n_ratings, min(rating_date) AS first_date,
       max(rating_date) AS last_date, avg(overall_rating) AS mean_rating
FROM starters s LEFT JOIN snapshots r ON r.player_api_id = s.player_api_id AND r.rating_date < s.match_date
GROUP BY ALL"""


def team_strength(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean pre-match rating of the home and away starting lineups."""
    return ratings.compute_team_strengths(*_read_matches_and_ratings(spark, folder))


TEAM_STRENGTHS_SQL = f"WITH {sql.STRENGTH_CTES} SELECT * FROM strengths"

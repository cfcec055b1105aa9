"""Point-in-time player ratings before each match, and the team strengths derived from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, struct, when

from touchline.functions.columns import array_literal
from touchline.functions.parsing import parse_timestamp
from touchline.operators.asof import Measure, aggregate_before
from touchline.schemas import RATINGS_SCHEMA, require_columns
from touchline.vocabulary import LINEUP_SLOTS

LINEUP_COLUMNS = ("id", "date", *LINEUP_SLOTS)


def _select_rating_snapshots(attributes: DataFrame) -> DataFrame:
    """Select ``player_api_id, rating_date, overall_rating``, dropping snapshots with no player id or no rating."""
    require_columns(attributes, RATINGS_SCHEMA.names, "player attributes")
    return attributes.select(
        col("player_api_id").try_cast("long"),
        parse_timestamp(col("date")).alias("rating_date"),
        col("overall_rating").try_cast("double"),
    ).dropna(subset=["player_api_id", "overall_rating"])


def _unpivot_lineups(matches: DataFrame) -> DataFrame:
    """Return one row per filled lineup slot. The slot is an integer index to reduce shuffle size."""
    require_columns(matches, LINEUP_COLUMNS, "matches")
    player_ids_sql = ", ".join(f"try_cast({slot} AS BIGINT)" for slot in LINEUP_SLOTS)
    dated_matches = matches.withColumn("match_date", parse_timestamp(col("date")))
    slots = dated_matches.selectExpr(
        "id AS game_id",
        "match_date",
        f"posexplode(array({player_ids_sql})) AS (slot, player_api_id)",
    )
    return slots.filter("player_api_id IS NOT NULL")


def _slot_name() -> Column:
    return array_literal(LINEUP_SLOTS)[col("slot")].alias("player_slot")


def _is_home_slot() -> Column:
    return col("slot") < len(LINEUP_SLOTS) // 2


def _latest_rating_key() -> Column:
    """Return a sort key whose maximum is the latest snapshot, with ties broken by the highest rating."""
    return struct("rating_date", "overall_rating")


def _aggregate_prior_ratings(
    matches: DataFrame, attributes: DataFrame, **measures: Measure
) -> DataFrame:
    starters = _unpivot_lineups(matches)
    snapshots = _select_rating_snapshots(attributes)
    return aggregate_before(
        starters, snapshots, "player_api_id", "match_date", "rating_date", measures
    )


def _get_rated_starters(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    return _aggregate_prior_ratings(
        matches, attributes, newest=Measure(_latest_rating_key(), F.max)
    ).filter("newest IS NOT NULL")


def get_appearances(matches: DataFrame) -> DataFrame:
    """Unpivot the 22 lineup columns to one row per starter, for each match with a valid date."""
    side = when(_is_home_slot(), "Home").otherwise("Away").alias("team_ha")
    starters = _unpivot_lineups(matches).filter("match_date IS NOT NULL")
    return starters.select("game_id", "match_date", _slot_name(), side, "player_api_id")


def get_latest_ratings(attributes: DataFrame) -> DataFrame:
    """Return the latest rating for each player."""
    snapshots = _select_rating_snapshots(attributes).filter("rating_date IS NOT NULL")
    latest_ratings = snapshots.groupBy("player_api_id").agg(
        F.max(_latest_rating_key()).alias("newest")
    )
    return latest_ratings.select("player_api_id", "newest.*")


def get_pre_match_ratings(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return each starter's latest rating from strictly before the match, excluding starters without one."""
    return _get_rated_starters(matches, attributes).select(
        "game_id", _slot_name(), "player_api_id", "newest.*"
    )


def summarise_rating_histories(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return the count, date range and mean of each starter's ratings from before the match."""
    histories = _aggregate_prior_ratings(
        matches,
        attributes,
        n=Measure(lit(1), F.sum),
        total=Measure(col("overall_rating"), F.sum),
        first_date=Measure(col("rating_date"), F.min),
        last_date=Measure(col("rating_date"), F.max),
    )
    return histories.select(
        "game_id",
        _slot_name(),
        "player_api_id",
        coalesce("n", lit(0)).alias("n_ratings"),
        "first_date",
        "last_date",
        (col("total") / col("n")).alias("mean_rating"),
    )


def compute_team_strengths(matches: DataFrame, attributes: DataFrame) -> DataFrame:
    """Compute each lineup's mean pre-match rating for matches with a rated starter. A side with none gets null."""
    rating = col("newest.overall_rating")
    return (
        _get_rated_starters(matches, attributes)
        .groupBy("game_id")
        .agg(
            avg(when(_is_home_slot(), rating)).alias("home_team_strength"),
            avg(when(~_is_home_slot(), rating)).alias("away_team_strength"),
        )
    )

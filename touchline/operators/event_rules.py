"""Rules for validating raw events and assigning their type, side and minute."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from touchline.operators.layout import find_skewed_keys
from touchline.schemas import require_columns
from touchline.vocabulary import MATCH_MINUTES

log = logging.getLogger(__name__)

INCIDENT_COLUMNS = ("game_id", "id", "type", "subtype1", "team", "elapsed")
RESULT_COLUMNS = (
    "id",
    "home_team_api_id",
    "away_team_api_id",
    "home_team_goal",
    "away_team_goal",
)

# Row-level rejection predicates, in order of precedence; none evaluates to null. Valid goals are
# normal goals (n), own goals (o), penalties (p) and those without a code.
REJECTION_RULES = {
    "invalid_goal": "type <=> 'goal' AND subtype1 IS NOT NULL AND subtype1 NOT IN ('n', 'o', 'p')",
    "untyped_card": "type <=> 'card' AND subtype1 IS NULL",
    "special": "type <=> 'special'",
    "no_minute": "elapsed IS NULL",
}
OWN_GOAL = "type <=> 'goal' AND subtype1 <=> 'o'"
YELLOW_CARD = "type <=> 'card' AND subtype1 <=> 'y'"

_FIRST_REJECTION_REASON = (
    "CASE "
    + " ".join(
        f"WHEN {predicate} THEN '{name}'" for name, predicate in REJECTION_RULES.items()
    )
    + " END"
)
_CREDITED_TEAM = """CASE WHEN own_goal AND team = home_team_api_id THEN away_team_api_id
                         WHEN own_goal AND team = away_team_api_id THEN home_team_api_id
                         ELSE team END"""
_CREDITED_SIDE = f"CASE {_CREDITED_TEAM} WHEN home_team_api_id THEN 'Home' WHEN away_team_api_id THEN 'Away' END"


def _select_match_teams(matches: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    require_columns(matches, RESULT_COLUMNS, "matches")
    return matches.selectExpr(
        "id AS game_id", "home_team_api_id", "away_team_api_id", *keep
    )


def _normalise_missing_minutes(incidents: DataFrame) -> DataFrame:
    """Replace NaN minutes with null, since tables built in pandas use NaN for missing values."""
    require_columns(incidents, INCIDENT_COLUMNS, "incidents")
    if dict(incidents.dtypes)["elapsed"] in ("float", "double"):
        return incidents.replace(float("nan"), None, "elapsed")
    return incidents


def valid_events(incidents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the events that pass all row-level rules, as ``game_id, type, team, own_goal, minute`` plus ``keep``.

    Yellow cards get the type ``card_y``. Minutes are clamped to regulation time, so stoppage time is not added.
    """
    valid_df = _normalise_missing_minutes(incidents).where(
        " AND ".join(f"NOT ({predicate})" for predicate in REJECTION_RULES.values())
    )
    return valid_df.selectExpr(
        "game_id",
        f"if({YELLOW_CARD}, 'card_y', type) AS type",
        "team",
        f"{OWN_GOAL} AS own_goal",
        f"int(least(greatest(elapsed, 1), {MATCH_MINUTES})) AS minute",
        *keep,
    )


def tag_sides(
    events: DataFrame, matches: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Replace each valid event's team with ``team_ha``, the side it is credited to; drop events with no side.

    ``keep`` lists extra match columns to include.
    """
    tagged_df = events.join(_select_match_teams(matches, keep), "game_id").withColumn(
        "team_ha", expr(_CREDITED_SIDE)
    )
    valid_df = tagged_df.where("team_ha IS NOT NULL AND type IS NOT NULL")
    return valid_df.drop("team", "own_goal", "home_team_api_id", "away_team_api_id")


def drop_unmatched_team_events(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Drop incidents in skewed matches whose team is neither side. Other incidents pass through without a shuffle.

    :func:`tag_sides` drops the same events, but only after they have all been shuffled to their match's partition.
    """
    incidents = _normalise_missing_minutes(incidents)
    match_teams = _select_match_teams(matches)
    skewed_game_ids = find_skewed_keys(incidents, "game_id")
    if not skewed_game_ids:
        return incidents
    is_skewed = col("game_id").isin(skewed_game_ids)
    team = explode(array("home_team_api_id", "away_team_api_id")).alias("team")
    valid_teams = (
        match_teams.where(is_skewed)
        .select("game_id", team)
        .distinct()
        .withColumn("_plays", lit(True))
    )
    joined_df = incidents.join(broadcast(valid_teams), ["game_id", "team"], "left")
    return joined_df.where(~is_skewed | col("_plays")).drop("_plays")


def report_missing_minutes(incidents: DataFrame, strict: bool = False) -> int:
    """Count and log the events rejected only for a missing minute. If ``strict``, raise when there are any."""
    missing_minute_df = _normalise_missing_minutes(incidents).where(
        col("elapsed").isNull()
    )
    n_rejected = missing_minute_df.where(
        expr(_FIRST_REJECTION_REASON) == "no_minute"
    ).count()
    if n_rejected and strict:
        raise ValueError(f"{n_rejected} events have no minute")
    if n_rejected:
        log.warning("%d events have no minute and are left out", n_rejected)
    return n_rejected


def clean_incidents(
    incidents: DataFrame, matches: DataFrame, strict: bool = False
) -> DataFrame:
    """Return valid events as ``game_id, type, team, elapsed``, with own goals credited to the opponent.

    Only own goals need the join to matches, so all other events avoid a shuffle.
    """
    events = valid_events(incidents)
    match_teams = _select_match_teams(matches)
    report_missing_minutes(incidents, strict)
    own_goals = (
        events.where("own_goal")
        .join(match_teams, "game_id", "left")
        .withColumn("team", expr(_CREDITED_TEAM))
    )
    columns = ["game_id", "type", "team", col("minute").cast("long").alias("elapsed")]
    return (
        events.where("NOT own_goal")
        .select(columns)
        .unionByName(own_goals.select(columns))
    )


def audit_rules(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Count events and matches per raw type and verdict, which is either a rejection reason or ``counted``."""
    grouped_events = _normalise_missing_minutes(incidents).groupBy(
        "game_id",
        "type",
        "team",
        expr(OWN_GOAL).alias("own_goal"),
        expr(_FIRST_REJECTION_REASON).alias("fault"),
    )
    event_counts = grouped_events.agg(
        count("*").alias("n"),
        count_if(~col("elapsed").between(1, MATCH_MINUTES)).alias("off_clock"),
    )
    verdict = coalesce(
        "fault",
        when(col("known").isNull(), "unknown_match"),
        when(expr(_CREDITED_SIDE).isNull(), "no_side"),
        lit("counted"),
    )
    return (
        event_counts.join(
            _select_match_teams(matches).withColumn("known", lit(True)),
            "game_id",
            "left",
        )
        .groupBy("type", verdict.alias("verdict"))
        .agg(
            F.sum("n").alias("n"),
            count_distinct("game_id").alias("n_matches"),
            F.sum(when(col("own_goal"), col("n")).otherwise(0)).alias("n_own_goals"),
            F.sum("off_clock").alias("n_out_of_range"),
        )
    )

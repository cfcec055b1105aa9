"""Periods of play derived from the match clock, which captures the stoppage time that match minutes omit."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    signum,
    when,
)

from touchline.functions.columns import array_literal
from touchline.operators.event_rules import RESULT_COLUMNS, tag_sides, valid_events
from touchline.schemas import MATCH_CLOCK_SCHEMA, require_columns
from touchline.vocabulary import HALF_TIME, MATCH_MINUTES
from touchline.workspace import checkpoint_table

# Periods in chronological order. All events of a match without clock data are assigned to ``no_clock``.
PERIODS = (
    "before",
    "first_half",
    "first_stoppage",
    "break",
    "second_half",
    "second_stoppage",
    "after",
    "no_clock",
)

REGULAR_HALF_DURATION = timedelta(minutes=HALF_TIME)

# Assumed duration of a half whose end time was not recorded.
UNCLOSED_HALF_DURATION = timedelta(hours=1)


def period_at(timestamp: Column) -> Column:
    """Return the period containing ``timestamp``, based on the row's clock columns. Period starts are inclusive."""

    def period_in_half(
        start_col: str, end_col: str, regular: str, stoppage: str, after_end: str
    ) -> Column:
        half_end = coalesce(end_col, col(start_col) + lit(UNCLOSED_HALF_DURATION))
        stoppage_start = col(start_col) + lit(REGULAR_HALF_DURATION)
        return (
            when(timestamp >= half_end, after_end)
            .when(timestamp >= stoppage_start, stoppage)
            .otherwise(regular)
        )

    return (
        when(isnull("kick_off"), "no_clock")
        .when(timestamp < col("kick_off"), "before")
        .when(
            timestamp < col("second_half"),
            period_in_half(
                "kick_off", "half_time", "first_half", "first_stoppage", "break"
            ),
        )
        .otherwise(
            period_in_half(
                "second_half", "full_time", "second_half", "second_stoppage", "after"
            )
        )
    )


def assign_event_periods(
    incidents: DataFrame, matches: DataFrame, clock: DataFrame
) -> DataFrame:
    """Return each counted event with its ``period`` and whether the feed ``marked`` it as stoppage time.

    All period boundaries of a match are in one row, so the range lookup is a single equi-join. Matches and clock data
    are joined first, so that adaptive query execution can split a skewed match in the join with the events.
    """
    require_columns(incidents, ["event_time", "elapsed_plus"], "incidents")
    require_columns(matches, RESULT_COLUMNS, "matches")
    require_columns(clock, MATCH_CLOCK_SCHEMA.names, "the match clock")
    period_boundaries = clock.select(MATCH_CLOCK_SCHEMA.names).withColumnRenamed(
        "game_id", "id"
    )
    matches_with_clock = checkpoint_table(
        matches.select(*RESULT_COLUMNS).join(period_boundaries, "id", "left")
    )
    stoppage_flag = (
        f"coalesce(elapsed_plus > 0 OR elapsed > {MATCH_MINUTES}, false) AS marked"
    )
    events = tag_sides(
        valid_events(incidents, ["id", "event_time", stoppage_flag]),
        matches_with_clock,
        keep=MATCH_CLOCK_SCHEMA.names[1:],
    )
    period = period_at(col("event_time")).alias("period")
    return events.select(
        "game_id", "id", "type", "team_ha", "minute", "event_time", period, "marked"
    )


def compute_period_impact(events: DataFrame) -> DataFrame:
    """Aggregate :func:`assign_event_periods` output to event counts, goals and running home lead per match and period.

    ``result_changed`` indicates whether the period's goals changed which side, if any, was ahead.
    """
    goal_counts = (
        count_if((col("type") == "goal") & (col("team_ha") == side)).alias(
            f"{side.lower()}_goals"
        )
        for side in ("Home", "Away")
    )
    event_counts = count("*").alias("n"), count_if("marked").alias("n_marked")
    period_window = Window.partitionBy("game_id").orderBy(
        array_position(array_literal(PERIODS), col("period"))
    )
    lead_change = col("home_goals") - col("away_goals")
    home_lead = col("goal_difference")
    return (
        events.groupBy("game_id", "period")
        .agg(*event_counts, *goal_counts)
        .withColumn("goal_difference", F.sum(lead_change).over(period_window))
        .withColumn(
            "result_changed", signum(home_lead) != signum(home_lead - lead_change)
        )
    )

"""Tests for event rules, counts and the wide feature matrix, using one match small enough to verify by hand."""

import pytest
from pyspark.sql.functions import col, when

from tests.builders import NAN, make_event, match, table
from tests.comparing import collect_sorted_rows
from touchline.operators.counts import minute_counts, running_counts
from touchline.operators.event_rules import clean_incidents
from touchline.operators.matrix import (
    assemble_features,
    build_cumulative_counts,
    save_wide,
    build_sparse_counts,
)
from touchline.schemas import MissingColumnsError
from touchline.session import create_local_dataframe

EVENTS = [
    make_event(1, "goal", 10, 0, "n"),
    make_event(1, "goal", 10, 30, "o"),
    make_event(1, "goal", 10, 94),
    make_event(1, "goal", 20, 50, "x"),
    make_event(1, "card", 20, 45, "y"),
    make_event(1, "card", 20, 60, "y2"),
    make_event(1, "card", 10, 61),
    make_event(1, "special", 10, 5),
    make_event(1, "corner", 99, 7),
    make_event(3, "corner", 10, 7),
]


@pytest.fixture
def incidents(spark):
    return table(spark, "incidents", EVENTS)


@pytest.fixture
def matches(spark):
    return table(spark, "match_details", [match(1), match(2)])


def test_cleaning_keeps_valid_events_and_credits_own_goals_to_opponent(
    incidents, matches
):
    assert collect_sorted_rows(clean_incidents(incidents, matches)) == [
        (1, "card", 20, 60),
        (1, "card_y", 20, 45),
        (1, "corner", 99, 7),
        (1, "goal", 10, 1),
        (1, "goal", 10, 90),
        (1, "goal", 20, 30),
        (3, "corner", 10, 7),
    ]


def test_null_minutes_are_logged_or_raise_in_strict_mode(spark, matches, caplog):
    null_minutes_df = table(
        spark,
        "incidents",
        [make_event(1, "corner", 10, None), make_event(1, "special", 10, None)],
    )
    assert clean_incidents(null_minutes_df, matches).count() == 0
    assert "1 events have no minute" in caplog.text
    with pytest.raises(ValueError, match="1 events have no minute"):
        clean_incidents(null_minutes_df, matches, strict=True)


def test_nan_minutes_are_dropped_and_fractional_minutes_are_truncated(
    incidents, matches
):
    float_minutes_df = incidents.filter("type = 'corner'").withColumn(
        "elapsed", when(col("game_id") == 1, NAN).otherwise(7.9)
    )
    assert collect_sorted_rows(clean_incidents(float_minutes_df, matches)) == [
        (3, "corner", 10, 7)
    ]


def test_error_lists_missing_columns(incidents, matches):
    with pytest.raises(MissingColumnsError, match="incidents: id, team"):
        clean_incidents(incidents.drop("id", "team"), matches)
    with pytest.raises(MissingColumnsError, match="matches: away_team_goal"):
        build_cumulative_counts(incidents, matches.drop("away_team_goal"))


def test_grid_covers_observed_matches_and_types_unless_types_are_specified(
    incidents, matches
):
    counts = minute_counts(incidents, matches)
    assert running_counts(counts).count() == 1 * 3 * 2 * 90
    final_counts = running_counts(counts, ["goal", "dive"]).filter("minute = 90")
    assert collect_sorted_rows(
        final_counts, "type", "team_ha", "n", "cumulative_count"
    ) == [
        ("dive", "Away", 0, 0),
        ("dive", "Home", 0, 0),
        ("goal", "Away", 0, 1),
        ("goal", "Home", 1, 2),
    ]


def test_wide_matrix_orders_columns_by_minute_and_name(spark, incidents, matches):
    counts = build_cumulative_counts(incidents, matches)
    strengths = create_local_dataframe(
        spark,
        [(1, 71.0, None)],
        "game_id long, home_team_strength double, away_team_strength double",
    )
    matrix = assemble_features(
        counts.select(sorted(counts.columns)), strengths, matches
    )
    assert len(matrix.columns) == 545
    assert matrix.columns[:5] == [
        "game_id",
        "Away_card_cum_1",
        "Away_card_y_cum_1",
        "Away_goal_cum_1",
        "Home_card_cum_1",
    ]
    assert matrix.columns[-5:] == [
        "Home_goal_cum_90",
        "home_team_strength",
        "away_team_strength",
        "intercept",
        "Outcome",
    ]
    (row,) = matrix.collect()
    assert (
        row.Home_goal_cum_89,
        row.Home_goal_cum_90,
        row.Away_goal_cum_29,
        row.Away_goal_cum_30,
    ) == (1, 2, 0, 1)
    assert row[-4:] == (71.0, None, 1, 1)


def test_save_wide_writes_wide_format_and_overwrites_existing_output(
    spark, incidents, matches, tmp_path
):
    for event_types in (["card", "goal"], ["goal"]):
        save_wide(
            *build_sparse_counts(incidents, matches, event_types),
            str(tmp_path / "counts"),
        )
    saved_df = spark.read.parquet(str(tmp_path / "counts"))
    assert saved_df.columns == [
        "game_id",
        *(
            f"{side}_goal_cum_{minute}"
            for minute in range(1, 91)
            for side in ("Away", "Home")
        ),
    ]
    assert collect_sorted_rows(saved_df, "game_id", "Home_goal_cum_90") == [(1, 2)]

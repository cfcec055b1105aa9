"""Partition sizes stay bounded for skewed matches, however many teams their events reference."""

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.builders import make_event, match, write_folder
from tests.comparing import assert_matches_sql, collect_sorted_rows
from touchline.operators import counts, layout
from touchline.operators.event_rules import tag_sides, drop_unmatched_team_events
from touchline.queries import events, features
from touchline.sources.tables import read_tables

TASK_ROWS = 500


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(layout, "TASK_FILE_BYTES", 2_000)
    monkeypatch.setattr(layout, "TASK_ROWS", TASK_ROWS)


def feed() -> list[dict]:
    """Build a feed in which matches 1 and 9 are skewed by events from 1,000 unrelated teams."""
    unmatched_events = [
        make_event(game_id, "cross", team, 3)
        for game_id in (1, 9)
        for team in (None, *range(100, 1_100))
    ]
    goals = [
        make_event(game_id, "goal", team, 5, code)
        for game_id in (1, 2, 9)
        for team in (10, 20, 100)
        for code in "nno"
    ]
    return [*unmatched_events, *goals, make_event(1, "corner", 10, 94)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {"incidents": feed(), "match_details": [match(1), match(2, home=100)]}
    return write_folder(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture
def task_rows(monkeypatch):
    """Record the number of aggregated rows in each partition passed to the join with matches."""
    partition_sizes = []

    def tag_sides_spy(event_counts, matches):
        partition_sizes.extend(
            row["count"]
            for row in event_counts.groupBy(spark_partition_id()).count().collect()
        )
        return tag_sides(event_counts, matches)

    monkeypatch.setattr(counts, "tag_sides", tag_sides_spy)
    return partition_sizes


def test_skewed_match_counts_handle_duplicate_or_null_teams(spark, tmp_path):
    matches = [match(1), match(1), match(1, 100, 100), match(9, home=None)]
    folder = write_folder(tmp_path, {"incidents": feed(), "match_details": matches})
    assert_matches_sql(
        events.count_events_by_minute(spark, folder), folder, events.MINUTE_COUNTS_SQL
    )


def test_unmatched_events_are_prefiltered_only_for_skewed_matches(spark, folder):
    filtered_df = drop_unmatched_team_events(
        *read_tables(spark, folder, "incidents", "match_details")
    )
    assert collect_sorted_rows(filtered_df.select("game_id", "team").distinct()) == [
        (1, 10),
        (1, 20),
        (2, 10),
        (2, 20),
        (2, 100),
    ]


def test_skewed_feed_reports_missing_columns(spark, folder):
    incidents, matches = read_tables(spark, folder, "incidents", "match_details")
    with pytest.raises(ValueError, match="game_id.*team"):
        counts.minute_counts(incidents.drop("game_id", "team"), matches)


def test_wide_table_partition_size_is_bounded(spark, folder, task_rows):
    assert_matches_sql(
        features.cumulative_event_counts(spark, folder),
        folder,
        features.COUNT_SERIES_SQL,
    )
    assert max(task_rows) <= TASK_ROWS


def test_match_states_partition_size_is_bounded(spark, folder, task_rows):
    assert_matches_sql(
        events.match_state_by_minute(spark, folder), folder, events.MATCH_STATES_SQL
    )
    assert max(task_rows) <= TASK_ROWS


def test_running_counts_partition_size_is_bounded(spark, folder, task_rows):
    assert_matches_sql(
        events.running_event_counts(spark, folder), folder, events.RUNNING_COUNTS_SQL
    )
    assert max(task_rows) <= TASK_ROWS


def test_timeline_partition_size_is_bounded(spark, folder, task_rows):
    assert_matches_sql(
        events.event_timeline(spark, folder), folder, events.EVENT_TIMELINE_SQL
    )
    assert max(task_rows) <= TASK_ROWS

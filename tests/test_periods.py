"""Tests for periods of play, using hand-computed expected values."""

from datetime import timedelta

from tests.builders import KICK_OFF, make_event, match, table, write_folder
from tests.comparing import collect_sorted_rows
from touchline.cli import main
from touchline.operators.periods import assign_event_periods


def after_kick_off(minutes):
    return None if minutes is None else KICK_OFF + timedelta(minutes=minutes)


def make_clock(game_id, half_time, full_time):
    period_boundaries = {
        "kick_off": 0,
        "half_time": half_time,
        "second_half": 65,
        "full_time": full_time,
    }
    return {"game_id": game_id} | {
        name: after_kick_off(minutes) for name, minutes in period_boundaries.items()
    }


def test_event_on_boundary_is_assigned_to_next_period(spark):
    expected = {
        1: {
            -0.01: "before",
            0: "first_half",
            44.99: "first_half",
            45: "first_stoppage",
            50: "break",
            64.99: "break",
        },
        2: {
            65: "second_half",
            109.99: "second_half",
            110: "second_stoppage",
            115: "after",
        },
        3: {
            59.99: "first_stoppage",
            60: "break",
            124.99: "second_stoppage",
            125: "after",
        },
        4: {39.99: "first_half", 40: "break", 46: "break", 100: "after"},
        5: {10: "no_clock"},
    }
    clocks = [
        make_clock(1, 50, 115),
        make_clock(2, 50, 115),
        make_clock(3, None, None),
        make_clock(4, 40, 100),
        make_clock(404, 50, 115),
    ]
    cases = [
        (game_id, minutes, period)
        for game_id, period_by_minute in expected.items()
        for minutes, period in period_by_minute.items()
    ]
    events = [
        make_event(game_id, "corner", 10, 1, id=n, event_time=after_kick_off(minutes))
        for n, (game_id, minutes, _) in enumerate(cases)
    ]
    input_tables = {
        "incidents": events,
        "match_details": list(map(match, expected)),
        "match_clock": clocks,
    }
    event_periods = assign_event_periods(
        *(table(spark, name, rows) for name, rows in input_tables.items())
    )
    assert collect_sorted_rows(event_periods, "id", "period") == [
        (n, period) for n, (*_, period) in enumerate(cases)
    ]


def test_late_own_goal_turns_win_into_draw(spark, tmp_path):
    events = [
        make_event(1, "goal", 10, 20, event_time=after_kick_off(20)),
        make_event(1, "corner", 20, 45, elapsed_plus=2, event_time=after_kick_off(47)),
        make_event(1, "goal", 20, 60, "disallowed", event_time=after_kick_off(80)),
        make_event(1, "goal", 10, 93, "o", event_time=after_kick_off(113)),
        make_event(1, "cross", 10, 90, event_time=after_kick_off(114)),
    ]
    input_tables = {
        "incidents": events,
        "match_details": [match(1)],
        "match_clock": [make_clock(1, 50, 115)],
    }
    main(
        ["periods", write_folder(tmp_path / "in", input_tables), str(tmp_path / "out")]
    )
    assert spark.read.parquet(str(tmp_path / "out" / "events")).count() == 4
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out" / "impact"))
    ) == [
        (1, "first_half", 1, 0, 1, 0, 1, True),
        (1, "first_stoppage", 1, 1, 0, 0, 1, False),
        (1, "second_stoppage", 2, 1, 0, 1, 0, True),
    ]

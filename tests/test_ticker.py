"""Tests for the ticker's match clock: watermark-driven progress, state recovery across restarts, and closing on timeout."""

from dataclasses import astuple
from datetime import timedelta
from itertools import count

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.builders import KICK_OFF, make_event, one_match_setup, write_table
from tests.comparing import assert_same_table, collect_sorted_rows
from touchline.operators.layout import pre_aggregate_partitions
from touchline.session import temporary_setting
from touchline.streaming.clocks import NUM_CLOCK_GROUPS, MatchClock, track_match_clocks
from touchline.streaming.counts import build_match_lookup
from touchline.streaming.forecasts import (
    ForecastTicker,
    LiveForecast,
    build_strength_lookup,
)

MINUTE = 60_000
event_lists = st.lists(
    st.tuples(st.integers(0, 100), st.integers(0, 120 * MINUTE)).map(
        lambda row: (*row, row[1])
    )
)


class TickerHarness:
    """Sends events to a ticker, restarting it for each event. Times are minutes after kick-off."""

    def __init__(self, setup, folder, **settings):
        self.setup = setup
        self.folder = folder
        self.settings = settings
        self.inbox = folder / "inbox"
        self.deliveries = count()
        self.seen = set()

    def ticker(self) -> ForecastTicker:
        return ForecastTicker(str(self.folder / "ticker"), *self.setup, **self.settings)

    def deliver(
        self, game_id, event_type, minute, event_time, received_at=None
    ) -> list[tuple]:
        """Process one event and return the newly emitted ``(minute, kind, closed)`` rows."""
        times = {"event_time": event_time, "received_at": received_at or event_time}
        row = make_event(
            game_id,
            event_type,
            10,
            minute,
            **{
                name: KICK_OFF + timedelta(minutes=offset)
                for name, offset in times.items()
            },
        )
        write_table(self.inbox / f"{next(self.deliveries)}.parquet", "incidents", [row])
        ticker = self.ticker()
        ticker.catch_up(str(self.inbox))
        new_rows = (
            set(
                collect_sorted_rows(
                    ticker.result(), "minute", "kind", "closed", "batch"
                )
            )
            - self.seen
        )
        self.seen |= new_rows
        return sorted(entry[:3] for entry in new_rows)

    def wait_until(self, time) -> list[tuple]:
        return self.deliver(None, None, None, time)

    def open_matches(self) -> list[tuple]:
        state = (
            self.ticker()
            .spark.read.format("statestore")
            .load(str(self.folder / "ticker" / "checkpoint"))
        )
        return collect_sorted_rows(state.where("NOT key.is_heartbeat"), "key.game_id")


def expected_ticks(kind, first_minute, last_minute, closed=False):
    return [(minute, kind, closed) for minute in range(first_minute, last_minute + 1)]


@pytest.fixture
def setup(spark):
    matches, strengths, models = one_match_setup(spark)
    with temporary_setting(spark, "spark.sql.shuffle.partitions", "2"):
        yield build_match_lookup(matches), build_strength_lookup(strengths), models


@given(event_lists, st.integers(0, 200 * MINUTE))
def test_clock_returns_next_minute_boundary(events, now):
    clock = MatchClock()
    reverse_order_clock = MatchClock()
    clock.hear(events)
    reverse_order_clock.hear(reversed(events))
    assert astuple(clock) == astuple(reverse_order_clock)
    completed_minutes = clock.ended_by(now)
    next_end = clock.next_end(now)
    if next_end is None:
        assert clock.ended_by(now + 1_000 * MINUTE) == completed_minutes in (0, 44, 89)
    else:
        assert next_end > now and (
            clock.ended_by(next_end - 1),
            clock.ended_by(next_end),
        ) == (completed_minutes, completed_minutes + 1)


def test_ticker_tracks_match_from_kick_off_to_close(setup, tmp_path):
    harness = TickerHarness(setup, tmp_path, allowed_delay=timedelta(0))
    other_game_id = 404
    assert harness.deliver(1, "corner", 3, 2.5, 2.6) == expected_ticks("forecast", 1, 2)
    assert harness.deliver(other_game_id, "corner", 1, 10.6) == expected_ticks(
        "forecast", 3, 10
    )
    assert harness.deliver(1, "goal", 8, 7.5, 11.6) == expected_ticks("revision", 8, 10)
    assert harness.deliver(1, "cross", 999, 11.7) == expected_ticks("forecast", 11, 11)
    assert harness.deliver(1, "cross", 95, 11.8) == []
    assert harness.deliver(1, "cross", 45, 46) == expected_ticks("forecast", 12, 44)
    assert harness.wait_until(61) == []
    assert harness.open_matches() == [(1,)]
    assert harness.deliver(1, "shoton", 47, 63.5) == expected_ticks("forecast", 45, 46)
    assert harness.wait_until(150) == expected_ticks("forecast", 47, 90, closed=True)
    assert harness.deliver(1, "goal", 88, 105, 4_000) == expected_ticks(
        "revision", 88, 90, closed=True
    )
    assert harness.open_matches() == []

    live = LiveForecast(str(tmp_path / "live"), *setup)
    live.catch_up(str(harness.inbox))
    assert_same_table(
        harness.ticker().current().select(live.result().columns).toArrow(),
        live.result().toArrow(),
    )


def test_event_within_allowed_delay_emits_no_revision(setup, tmp_path):
    harness = TickerHarness(setup, tmp_path, allowed_delay=timedelta(minutes=3))
    assert harness.deliver(1, "corner", 10, 9.5) == expected_ticks("forecast", 1, 6)
    assert harness.deliver(1, "goal", 8, 7.5, 9.6) == []
    assert harness.deliver(1, "corner", 12, 50_000, 11.5) == expected_ticks(
        "forecast", 7, 8
    )
    assert collect_sorted_rows(
        harness.ticker().result().where("minute >= 7"), "minute", "home_goals"
    ) == [(7, 0), (8, 1)]


def test_match_first_seen_behind_watermark_emits_all_minutes(setup, tmp_path):
    harness = TickerHarness(setup, tmp_path)
    assert harness.wait_until(500) == []
    assert harness.deliver(1, "goal", 5, 4.5, 501) == expected_ticks(
        "forecast", 1, 90, closed=True
    )
    assert harness.open_matches() == []


def test_wall_clock_closes_match_while_source_is_idle(setup, tmp_path, capsys):
    write_table(
        tmp_path / "inbox" / "0.parquet", "incidents", [make_event(1, "corner", 10, 3)]
    )
    ticker = ForecastTicker(str(tmp_path / "ticker"), *setup, wall_clock=True)
    query = ticker.start(ticker.watch(str(tmp_path / "inbox")), interval="1 second")
    try:
        for _ in range(120):
            if query.awaitTermination(1) or ticker.result().count() == 90:
                break
        query.explain()
    finally:
        query.stop()
    assert collect_sorted_rows(ticker.result(), "minute", "kind") == [
        (minute, "forecast") for minute in range(1, 91)
    ]
    plan = capsys.readouterr().out
    assert all(
        operator in plan
        for operator in ("FlatMapGroupsInPandasWithState", "EventTimeWatermark", "Join")
    )


def test_pre_aggregation_reduces_hot_key_to_one_row_per_partition(spark):
    skewed_df = spark.range(0, 90_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, NULL, id % 50) AS key", "id", "1L AS n"
    )
    aggregated_df = pre_aggregate_partitions(
        skewed_df, ["key"], {"n": "sum", "id": "max"}
    )
    assert collect_sorted_rows(aggregated_df.where("key IS NULL")) == [
        (None, 15_000, 44_997),
        (None, 15_000, 89_997),
    ]
    assert (
        pre_aggregate_partitions(skewed_df, ["id"], {"n": "sum"})
        .groupBy()
        .sum("n")
        .first()[0]
        == 90_000
    )


def test_matches_in_same_state_group_have_independent_clocks(spark, setup, tmp_path):
    early_game_id = 1
    late_game_id = 1 + NUM_CLOCK_GROUPS * 2**50
    input_dir = tmp_path / "inbox"
    checkpoint = str(tmp_path / "checkpoint")

    def process_events(*events):
        times = (
            dict.fromkeys(
                ("event_time", "received_at"), KICK_OFF + timedelta(minutes=offset)
            )
            for *_, offset in events
        )
        rows = [
            make_event(game_id, "corner", 10, minute, **timestamps)
            for (game_id, minute, _), timestamps in zip(events, times, strict=True)
        ]
        write_table(input_dir / f"{events[-1][-1]}.parquet", "incidents", rows)
        stream_df = spark.readStream.schema(ForecastTicker.schema).parquet(
            str(input_dir)
        )
        minute_by_game = {}
        writer = track_match_clocks(
            stream_df, timedelta(0), timedelta(minutes=40)
        ).writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda batch_df, _: minute_by_game.update(batch_df.collect())
        )
        writer.start(checkpointLocation=checkpoint).awaitTermination()
        return minute_by_game

    assert process_events((early_game_id, 45, 44.5), (late_game_id, 3, 62.5)) == {
        early_game_id: 44,
        late_game_id: 2,
    }
    assert spark.read.format("statestore").load(checkpoint).count() == 1
    assert process_events((late_game_id, 10, 69.5)) == {late_game_id: 9}
    assert process_events((None, None, 90)) == {early_game_id: 90, late_game_id: 29}

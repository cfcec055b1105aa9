"""Match clocks held in Spark's state store, advanced by the watermark and expired by an event-time timeout.

The feed has no start or end markers, so each clock is inferred from the match's events. A clock is five numbers and
exists only while the match is active, so state size depends on the matches in progress, not on past matches.

Serialising a state to Python and back takes milliseconds, far longer than advancing a clock. Matches therefore share
state keys, which bounds the number of round trips per micro-batch regardless of how many matches it updates or expires.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from touchline.operators.layout import pre_aggregate_partitions
from touchline.vocabulary import HALF_TIME, MATCH_MINUTES

_MILLISECOND = timedelta(milliseconds=1)
_MILLIS_PER_MINUTE = timedelta(minutes=1) // _MILLISECOND

# Extra time, including stoppage time, ends before this minute. Events with a later minute only keep the match active.
_MAX_MINUTE = 150

# The state key is the match ID modulo this number. A prime avoids skew when IDs increase in round increments.
NUM_CLOCK_GROUPS = 509

_CLOCK_FIELDS = "last_heard long, opened_at long, opened_minute int, reached_minute int, reached_at long"
_STATE_SCHEMA = f"clocks array<struct<match_id long, due long, {_CLOCK_FIELDS}>>"
_READINGS_SCHEMA = "game_id long, ended int"


@dataclass
class MatchClock:
    """Tracks a match's latest event, earliest first-half event and highest minute. Timestamps are in milliseconds.

    The clock never advances faster than the event time elapsed since it started. An event whose minute exceeds
    that bound does not advance it.
    """

    last_heard: int = 0
    opened_at: int | None = None
    opened_minute: int | None = None
    reached_minute: int = 0
    reached_at: int = 0

    def hear(self, observations: Iterable[tuple[int, int, int]]) -> None:
        """Update the clock from unordered (minute, first event time, last event time) tuples. Minute 0 means unknown."""
        latest_by_minute = {}
        for minute, first_ms, last_ms in observations:
            latest_by_minute[minute] = max(
                last_ms, latest_by_minute.get(minute, last_ms)
            )
            is_earliest = self.opened_at is None or (first_ms, minute) < (
                self.opened_at,
                self.opened_minute,
            )
            if 1 <= minute <= HALF_TIME and is_earliest:
                self.opened_at, self.opened_minute = first_ms, minute
        self.last_heard = max([self.last_heard, *latest_by_minute.values()])
        plausible = (
            observation
            for observation in latest_by_minute.items()
            if self._is_credible(*observation)
        )
        self.reached_minute, self.reached_at = max(
            [(self.reached_minute, self.reached_at), *plausible]
        )

    def ended_by(self, now_ms: int) -> int:
        """Return the last completed minute. Stoppage time is unknown, so time alone never ends a half's final minute."""
        if not self.reached_minute:
            return 0
        return max(
            min(
                self.reached_minute
                - 1
                + (now_ms - self.reached_at) // _MILLIS_PER_MINUTE,
                self._last_of_half - 1,
            ),
            0,
        )

    def next_end(self, now_ms: int) -> int | None:
        """Return the timestamp at which the next minute completes without further events, or None if it will not."""
        minute = self.ended_by(now_ms) + 1
        if not self.reached_minute or minute == self._last_of_half:
            return None
        return self.reached_at + (minute + 1 - self.reached_minute) * _MILLIS_PER_MINUTE

    @property
    def _last_of_half(self) -> int:
        return HALF_TIME if self.reached_minute <= HALF_TIME else MATCH_MINUTES

    def _is_credible(self, minute: int, event_ms: int) -> bool:
        return (
            self.opened_at is not None
            and 1
            <= minute
            <= self.opened_minute
            + (event_ms - self.opened_at) // _MILLIS_PER_MINUTE
            + 1
        )


def track_match_clocks(
    events_df: DataFrame, allowed_delay: timedelta, quiet_after: timedelta
) -> DataFrame:
    """Emit ``game_id`` and its last ``ended`` minute whenever a match receives events or another minute completes.

    The watermark lags the latest ``event_time`` by ``allowed_delay``. Once it is ``quiet_after`` past a match's
    latest event, all 90 minutes are treated as complete and the clock is evicted. Event times are capped at
    ``received_at``, and a row with only ``received_at`` is a heartbeat that advances the watermark.
    """
    if allowed_delay < timedelta(0) or quiet_after <= timedelta(0):
        raise ValueError(
            "allowed_delay must not be negative, and quiet_after must be positive"
        )
    idle_timeout_ms = quiet_after // _MILLISECOND

    def update_clocks(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        watermark_ms, (stored_clocks,) = (
            state.getCurrentWatermarkMs(),
            state.getOption or ([],),
        )
        clocks = {match_id: clock_state for match_id, *clock_state in stored_clocks}
        updates = defaultdict(
            list,
            {
                match_id: []
                for match_id, due_ms, *_ in stored_clocks
                if due_ms <= watermark_ms
            },
        )
        for pdf in pdf_iter:
            match_ids, *columns = (
                pdf[name].tolist() for name in ("match_id", "minute", "first", "last")
            )
            for match_id, observation in zip(
                match_ids, zip(*columns, strict=True), strict=True
            ):
                updates[match_id].append(observation)
        ended_minutes = dict.fromkeys(updates, MATCH_MINUTES)
        for match_id, observations in updates.items():
            clock = MatchClock(*clocks.pop(match_id, ())[1:])
            clock.hear(observations)
            if clock.last_heard + idle_timeout_ms > watermark_ms:
                ended_minutes[match_id] = clock.ended_by(watermark_ms)
                clocks[match_id] = min(
                    filter(
                        None,
                        (
                            clock.next_end(watermark_ms),
                            clock.last_heard + idle_timeout_ms,
                        ),
                    )
                ), *astuple(clock)
        if clocks:
            state.update(
                (
                    [
                        (match_id, *clock_state)
                        for match_id, clock_state in clocks.items()
                    ],
                )
            )
            # A timeout fires only once the watermark is strictly past it.
            state.setTimeoutTimestamp(min(due_ms for due_ms, *_ in clocks.values()) - 1)
        else:
            state.remove()
        _, is_heartbeat = key
        if ended_minutes and not is_heartbeat:
            yield pd.DataFrame(
                {"game_id": list(ended_minutes), "ended": list(ended_minutes.values())}
            )

    event_ms = greatest(unix_millis(least("event_time", "received_at")), lit(0))
    minute = when(
        col("elapsed").between(1, _MAX_MINUTE), col("elapsed").cast("int")
    ).otherwise(0)
    # A null ID would make pandas convert the whole column to double and lose precision.
    match_id_col = zeroifnull("game_id")
    group_keys = {
        "game_id": pmod(match_id_col, lit(NUM_CLOCK_GROUPS)),
        "is_heartbeat": isnull("game_id"),
    }
    observations_df = events_df.withColumns(
        {
            **group_keys,
            "match_id": match_id_col,
            "minute": minute,
            "first": event_ms,
            "last": event_ms,
        }
    )
    aggregated_df = pre_aggregate_partitions(
        observations_df,
        [*group_keys, "match_id", "minute"],
        {"first": "min", "last": "max"},
    )
    # Spark drops rows behind the watermark before they reach the clock. Watermarking on each row's expiry time
    # limits this to rows whose match would time out immediately anyway.
    with_expiry_df = aggregated_df.withColumn(
        "open_until", timestamp_millis(col("last") + idle_timeout_ms)
    )
    watermarked_df = with_expiry_df.withWatermark(
        "open_until", f"{idle_timeout_ms + allowed_delay // _MILLISECOND} milliseconds"
    )
    return watermarked_df.groupBy(*group_keys).applyInPandasWithState(
        update_clocks,
        _READINGS_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )

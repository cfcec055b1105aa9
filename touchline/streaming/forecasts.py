"""Streaming forecasts from the event feed: continuously updated tables and an append-only forecast log.

Each micro-batch is first merged with the stored counts. Only the affected matches are then forecast, using the
same code as the batch pipeline, so the results always agree. A micro-batch's writes depend only on state from
earlier batches, so they run concurrently and are safe to retry after a partial failure.
"""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    element_at,
    expr,
    greatest,
    inline,
    lit,
    when,
    zeroifnull,
)

from touchline.functions.series import running_totals_sql
from touchline.models.forecasts import MinuteModels, forecast
from touchline.models.inputs import attach_strengths, aggregate_match_events
from touchline.models.uncertainty import INTERVAL_COLUMNS, forecast_from_draws
from touchline.operators.counts import partial_minute_counts
from touchline.operators.event_rules import tag_sides, valid_events
from touchline.operators.layout import BatchIdFilter, pre_aggregate_partitions
from touchline.schemas import LIVE_INCIDENTS_SCHEMA
from touchline.session import cached, run_concurrently
from touchline.sources.batch_tables import BatchTable, build_bucketed_lookup
from touchline.streaming.clocks import track_match_clocks
from touchline.streaming.counts import CountStore, build_match_lookup
from touchline.streaming.job import StreamJob
from touchline.vocabulary import MATCH_MINUTES, MODELLED_SERIES, STRENGTH_COLUMNS
from touchline.workspace import child, scratch_folder

_FORECAST_SCHEMA = (
    "game_id long, minute int, home_goals long, away_goals long, predicted_outcome int, "
    "prob_loss double, prob_draw double, prob_win double"
)


def build_strength_lookup(strengths: DataFrame) -> DataFrame:
    """Build a lookup table of pre-match team strengths, bucketed by ``game_id``."""
    return build_bucketed_lookup(strengths, "game_id", ["game_id", *STRENGTH_COLUMNS])


class _Forecaster(StreamJob):
    """Base forecast job holding the trained models, the count store, and the match and strength lookup tables."""

    schema = LIVE_INCIDENTS_SCHEMA
    columns = _FORECAST_SCHEMA

    def __init__(
        self,
        folder: str,
        matches: DataFrame,
        strengths: DataFrame,
        models: MinuteModels,
    ):
        super().__init__(matches.sparkSession, folder)
        self.matches = build_match_lookup(matches)
        self.strengths = build_strength_lookup(strengths)
        self.models = models
        self.counts = CountStore(self.spark, child(folder, "counts"))
        self.table = BatchTable(
            self.spark,
            child(folder, "forecasts"),
            self.columns,
            "game_id",
            ["game_id", "minute"],
        )

    def _inputs(
        self, series: DataFrame, batch_id: int, id_filter: BatchIdFilter
    ) -> DataFrame:
        """Build each match's model inputs, with whether it is new in this batch and its earliest changed minute."""
        change_aggs = (F.min("inserted_in") == batch_id).alias("is_new"), F.min(
            "changed_from"
        ).alias("changed_from")
        events = aggregate_match_events(
            series.select("*", inline("steps")), *change_aggs
        )
        return attach_strengths(events, id_filter(self.strengths, "game_id"))

    def _forecasts(self, inputs: DataFrame, id_filter: BatchIdFilter) -> DataFrame:
        def cumulative_goals(side: str) -> Column:
            series_index = MODELLED_SERIES.index(f"{side}_goal")
            return expr(
                running_totals_sql(
                    f"filter(events, event -> event.series = {series_index})"
                )
            )

        goal_cols = {
            "home_goals": cumulative_goals("Home"),
            "away_goals": cumulative_goals("Away"),
        }
        forecasts = forecast(inputs.withColumns(goal_cols), self.models)
        return forecasts.withColumns(
            {name: element_at(name, col("minute")) for name in goal_cols}
        )

    def _write_together(
        self, batch_id: int, *writes: tuple[Callable[[DataFrame, int], None], DataFrame]
    ) -> None:
        run_concurrently(self.spark, lambda write: write[0](write[1], batch_id), writes)


class LiveForecast(_Forecaster):
    """Maintain the latest forecast for each match and minute, based on the events received so far.

    An event updates the forecasts for its minute and all later minutes, no matter how late it arrives.
    """

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        id_filter = BatchIdFilter(batch_df.select("game_id"))
        batch_counts = partial_minute_counts(batch_df, id_filter(self.matches, "id"))
        with cached(self.counts.merged(batch_counts, batch_id, id_filter)) as series:
            changed_inputs = self._inputs(series, batch_id, id_filter).filter(
                "changed_from IS NOT NULL"
            )
            updated_forecasts = self._forecasts(changed_inputs, id_filter).filter(
                "is_new OR minute >= changed_from"
            )
            self._write_together(
                batch_id,
                (self.counts.save, series),
                (self.table.write, updated_forecasts),
            )

    def result(self) -> DataFrame:
        return self.table.read()


class LiveIntervals(LiveForecast):
    """A :class:`LiveForecast` that uses stored posterior ``draws`` and adds a 95% interval for each probability.

    ``models`` provides the strength scalers. Only minutes that have both a model and draws are forecast.
    """

    columns = ", ".join(
        [_FORECAST_SCHEMA, *(f"{name} double" for name in INTERVAL_COLUMNS)]
    )

    def __init__(
        self,
        folder: str,
        matches: DataFrame,
        strengths: DataFrame,
        models: MinuteModels,
        draws: DataFrame,
    ):
        super().__init__(folder, matches, strengths, models)
        self.draws = draws

    def _forecasts(self, inputs: DataFrame, id_filter: BatchIdFilter) -> DataFrame:
        return forecast_from_draws(inputs, len(id_filter), self.models, self.draws)


class ForecastTicker(_Forecaster):
    """Append each forecast to a log when its minute ends, and append a revision whenever a late event changes it.

    The watermark determines when a minute ends, so an event arriving within ``allowed_delay`` is included in its
    minute's first forecast. Output pauses during stoppage time and half-time until a second-half event arrives.
    A match that is idle for ``quiet_after`` is closed, and all its remaining minutes are emitted. See
    :func:`track_match_clocks`.

    Events are counted on a branch of the stream with no watermark, so late events are never dropped and the final
    entry for each minute matches :class:`LiveForecast`. With ``wall_clock``, heartbeats advance the watermark even
    while the feed is idle.
    """

    columns = f"{_FORECAST_SCHEMA}, kind string, closed boolean"

    def __init__(
        self,
        folder: str,
        matches: DataFrame,
        strengths: DataFrame,
        models: MinuteModels,
        allowed_delay: timedelta = timedelta(seconds=30),
        quiet_after: timedelta = timedelta(minutes=40),
        wall_clock: bool = False,
    ):
        super().__init__(folder, matches, strengths, models)
        self.allowed_delay = allowed_delay
        self.quiet_after = quiet_after
        self.wall_clock = wall_clock
        progress_schema = "game_id long, published int"
        self.progress = BatchTable(
            self.spark,
            child(folder, "progress"),
            progress_schema,
            "game_id",
            ["game_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Union event counts per match, type, side and minute with the match clock updates."""
        events = valid_events(stream_df)
        counts = pre_aggregate_partitions(
            events.withColumn("n", lit(1).cast("long")), events.columns, {"n": "sum"}
        )
        if self.wall_clock:
            heartbeats = (
                self.spark.readStream.format("rate")
                .load()
                .select(col("timestamp").alias("received_at"))
            )
            stream_df = stream_df.unionByName(heartbeats, allowMissingColumns=True)
        clock_updates = track_match_clocks(
            stream_df, self.allowed_delay, self.quiet_after
        )
        return tag_sides(counts, self.matches).unionByName(
            clock_updates, allowMissingColumns=True
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch so its stateful plan runs only once and downstream queries can use adaptive execution.
        with scratch_folder(self.spark, "ticks") as staging_dir:
            batch_df.write.mode("append").parquet(staging_dir)
            staged_df = self.spark.read.schema(batch_df.schema).parquet(staging_dir)
            if id_filter := BatchIdFilter(staged_df.select("game_id")):
                self._issue(staged_df, batch_id, id_filter)

    def _issue(
        self, batch_df: DataFrame, batch_id: int, id_filter: BatchIdFilter
    ) -> None:
        progress = self._progress(batch_df, batch_id, id_filter)
        with cached(
            self.counts.merged(batch_df.filter("n IS NOT NULL"), batch_id, id_filter)
        ) as series:
            inputs = self._inputs(series, batch_id, id_filter).join(progress, "game_id")
            last_issued_minute = when(col("is_new"), 0).otherwise(col("issued"))
            pending = inputs.withColumn("issued", last_issued_minute).filter(
                "published > issued OR changed_from <= issued"
            )
            entries = self._forecasts(pending, id_filter).filter(
                "minute BETWEEN least(issued + 1, changed_from) AND published"
            )
            entry_kind = when(col("minute") > col("issued"), "forecast").otherwise(
                "revision"
            )
            entries = entries.withColumns(
                {"kind": entry_kind, "closed": col("published") == MATCH_MINUTES}
            )
            writes = (
                (self.counts.save, series),
                (self.table.write, entries),
                (self.progress.write, progress),
            )
            self._write_together(batch_id, *writes)

    def _progress(
        self, batch_df: DataFrame, batch_id: int, id_filter: BatchIdFilter
    ) -> DataFrame:
        """Return each match's last emitted minute before (``issued``) and after (``published``) this batch.

        A match with no clock updates is treated as closed: all its events arrived after it would have timed out.
        """
        previous_progress = self.progress.read(before=batch_id, only=id_filter)
        combined = batch_df.select("game_id", "ended").unionByName(
            previous_progress, allowMissingColumns=True
        )
        last_published_minute = coalesce(
            greatest(F.max("published"), F.max("ended")), lit(MATCH_MINUTES)
        )
        last_issued_minute = zeroifnull(F.max("published")).alias("issued")
        return combined.groupBy("game_id").agg(
            last_issued_minute, last_published_minute.alias("published")
        )

    def result(self) -> DataFrame:
        """Return all log entries, each with the ``batch`` that emitted it."""
        return self.table.history()

    def current(self) -> DataFrame:
        """Return the latest entry for each match and completed minute."""
        return self.table.read()

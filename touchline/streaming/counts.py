"""Stored running counts, updated incrementally by a stream or batch refresh, with no limit on event lateness.

Counts are kept in a table rather than the state store because a late event may update any historical match.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, expr, inline, lit, when

from touchline.functions.series import collect_steps, running_totals_sql
from touchline.operators.counts import partial_minute_counts
from touchline.operators.event_rules import RESULT_COLUMNS
from touchline.operators.layout import BatchIdFilter
from touchline.schemas import LIVE_INCIDENTS_SCHEMA
from touchline.sources.batch_tables import BatchTable, build_bucketed_lookup
from touchline.streaming.job import StreamJob
from touchline.workspace import child

SERIES_KEY = ("game_id", "type", "team_ha")

# Each series stores its steps and the IDs of the batches that inserted and last updated it.
_STORED_SERIES_SCHEMA = (
    "game_id long, type string, team_ha string, steps array<struct<minute: int, n: long>>, "
    "inserted_in long, updated_in long"
)


def build_match_lookup(matches: DataFrame) -> DataFrame:
    """Build a lookup table of teams and scores for all matches, bucketed by match ID."""
    return build_bucketed_lookup(matches, "id", RESULT_COLUMNS)


class CountStore:
    """Stores one row per match, event type and side that has counted events."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = BatchTable(
            spark, folder, _STORED_SERIES_SCHEMA, "game_id", SERIES_KEY
        )

    def refresh(self, incidents: DataFrame, matches: DataFrame, batch_id: int) -> None:
        """Merge a batch of raw incidents, reading only the affected matches and writing only the affected series.

        ``batch_id`` must increase from one batch to the next. Replaying a batch with the same ID is idempotent.
        """
        match_filter = BatchIdFilter(incidents.select("game_id"))
        self.save(
            self.merged(
                partial_minute_counts(incidents, match_filter(matches, "id")),
                batch_id,
                match_filter,
            ),
            batch_id,
        )

    def merged(
        self, new_counts_df: DataFrame, batch_id: int, match_filter: BatchIdFilter
    ) -> DataFrame:
        """Add a batch's per-minute counts to the stored counts and return all series for the filtered matches.

        ``changed_from`` is the first minute that the batch changed, if any. The result is partitioned by match.
        """
        audit_columns = dict.fromkeys(
            ("inserted_in", "updated_in"), lit(batch_id).cast("long")
        )
        existing_df = (
            self.table.read(before=batch_id, only=match_filter)
            .select("*", inline("steps"))
            .drop("steps")
        )
        combined_df = match_filter.cluster(
            new_counts_df.withColumns(audit_columns)
            .select(existing_df.columns)
            .union(existing_df),
            "game_id",
        )
        audit_aggs = F.min("inserted_in").alias("inserted_in"), F.max(
            "updated_in"
        ).alias("updated_in")
        minute_counts_df = combined_df.groupBy(*SERIES_KEY, "minute").agg(
            F.sum("n").alias("n"), *audit_aggs
        )
        changed_from = F.min(when(col("updated_in") == batch_id, col("minute"))).alias(
            "changed_from"
        )
        return minute_counts_df.groupBy(*SERIES_KEY).agg(
            collect_steps().alias("steps"), *audit_aggs, changed_from
        )

    def save(self, merged_df: DataFrame, batch_id: int) -> None:
        """Upsert the series from :meth:`merged` that the batch changed."""
        self.table.write(merged_df.filter("changed_from IS NOT NULL"), batch_id)

    def running_counts(self, changed_by: int | None = None) -> DataFrame:
        """Return each series with its ``last_minute`` and its 90 running ``counts``.

        Pass the latest batch ID as ``changed_by`` to add a ``change`` column: inserted, updated or unchanged.
        """
        last_minute = element_at("steps", -1)["minute"].alias("last_minute")
        columns = [
            *SERIES_KEY,
            last_minute,
            expr(running_totals_sql("steps")).alias("counts"),
        ]
        if changed_by is not None:
            is_inserted, is_updated = (
                col(name) == changed_by for name in ("inserted_in", "updated_in")
            )
            columns.append(
                when(is_inserted, "inserted")
                .when(is_updated, "updated")
                .otherwise("unchanged")
                .alias("change")
            )
        return self.table.read().select(columns)


class RunningCounts(StreamJob):
    """Keeps every match's running counts up to date from the live event feed."""

    schema = LIVE_INCIDENTS_SCHEMA

    def __init__(self, folder: str, matches: DataFrame):
        super().__init__(matches.sparkSession, folder)
        self.matches = build_match_lookup(matches)
        self.store = CountStore(self.spark, child(folder, "counts"))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.refresh(batch_df, self.matches, batch_id)

    def result(self) -> DataFrame:
        return self.store.running_counts()

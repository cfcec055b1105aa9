"""Streaming ingestion jobs for the base tables: incidents (from event logs or the live feed) and team strengths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, struct

from touchline.operators.event_logs import incidents_of, malformed_logs, parse_logs
from touchline.operators.layout import BatchIdFilter
from touchline.operators.ratings import compute_team_strengths
from touchline.schemas import (
    INCIDENTS_SCHEMA,
    LIVE_INCIDENTS_SCHEMA,
    MATCHES_SCHEMA,
    RATINGS_SCHEMA,
    select_fields,
)
from touchline.session import cached
from touchline.sources.batch_tables import BatchTable, build_bucketed_lookup
from touchline.streaming.job import StreamJob
from touchline.vocabulary import LINEUP_SLOTS, LOG_COLUMNS
from touchline.workspace import child


def build_rating_lookup(attributes: DataFrame) -> DataFrame:
    """Build a lookup table of all rating snapshots, bucketed by ``player_api_id``."""
    return build_bucketed_lookup(attributes, "player_api_id", RATINGS_SCHEMA.names)


class EventExtraction(StreamJob):
    """Append the events of newly archived matches to ``incidents`` and malformed logs to ``quarantine``.

    Matches are deduplicated by ID, both within and across batches.
    """

    schema = select_fields(MATCHES_SCHEMA, ["id", *LOG_COLUMNS])

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.incidents = BatchTable(spark, child(folder, "incidents"), INCIDENTS_SCHEMA)
        self.quarantine = BatchTable(
            spark,
            child(folder, "quarantine"),
            "game_id long, kind string, excerpt string",
        )
        self.archived = BatchTable(spark, child(folder, "matches"), "id long", "id")

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        processed_ids = self.archived.read(
            before=batch_id, only=BatchIdFilter(batch_df.select("id"))
        )
        new_matches = batch_df.join(processed_ids, "id", "left_anti")
        deduplicated = (
            new_matches.groupBy("id")
            .agg(F.max(struct(*LOG_COLUMNS)).alias("logs"))
            .select("id", "logs.*")
        )
        with cached(parse_logs(deduplicated)) as parsed:
            self.incidents.write(incidents_of(parsed), batch_id)
            self.quarantine.write(malformed_logs(parsed), batch_id)
        self.archived.write(new_matches.select("id").distinct(), batch_id)

    def result(self) -> DataFrame:
        return self.incidents.read()


class IncidentUpsert(StreamJob):
    """Upsert events, keeping the version with the latest ``received_at`` regardless of arrival order.

    Ties are broken on the remaining columns, so the result is deterministic.
    """

    schema = LIVE_INCIDENTS_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys = ["game_id", "id"]
        ordering_cols = [
            "received_at",
            *(name for name in self.schema.names if name not in (*keys, "received_at")),
        ]
        self.table = BatchTable(
            spark,
            child(folder, "incidents"),
            self.schema,
            "game_id",
            keys,
            ordering_cols,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class TeamStrengths(StreamJob):
    """Compute home and away team strengths as lineups arrive, reading ratings only for the players in each batch."""

    schema = select_fields(MATCHES_SCHEMA, ["id", "date", *LINEUP_SLOTS])

    def __init__(self, folder: str, attributes: DataFrame):
        super().__init__(attributes.sparkSession, folder)
        self.attributes = build_rating_lookup(attributes)
        output_schema = (
            "game_id long, home_team_strength double, away_team_strength double"
        )
        self.table = BatchTable(
            self.spark,
            child(folder, "strengths"),
            output_schema,
            "game_id",
            ["game_id"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        player_filter = BatchIdFilter(
            batch_df.select(explode(array(*LINEUP_SLOTS)).alias("player_api_id"))
        )
        self.table.write(
            compute_team_strengths(batch_df, player_filter(self.attributes)), batch_id
        )

    def result(self) -> DataFrame:
        return self.table.read()

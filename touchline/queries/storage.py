"""Queries that write tables to storage and update them incrementally."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, unix_seconds

from touchline.queries import shared_sql as sql
from touchline.schemas import FORECAST_LOG_SCHEMA
from touchline.session import run_concurrently
from touchline.sources.minute_store import FORMAT_OPTIONS, MinutePartitionedStore
from touchline.sources.tables import read_table, read_tables
from touchline.streaming.counts import CountStore
from touchline.vocabulary import HALF_TIME
from touchline.workspace import child, new_scratch_path

_SECONDS_PER_DAY = 86_400


def stage_store(spark: SparkSession, folder: str) -> DataFrame:
    """Write the forecast log by minute in every format, overwrite the half-time partition and read all rows back."""
    forecasts_df = read_table(spark, folder, "forecast_log")
    output_path = new_scratch_path(spark, "forecasts")

    def write_and_reload(file_format: str) -> DataFrame:
        store = MinutePartitionedStore(
            spark, child(output_path, file_format), FORECAST_LOG_SCHEMA, file_format
        )
        store.save(forecasts_df)
        store.save(forecasts_df.filter(col("minute") == HALF_TIME))
        return store.load().select(lit(file_format).alias("format"), "*")

    return reduce(
        DataFrame.union, run_concurrently(spark, write_and_reload, FORMAT_OPTIONS)
    )


STORED_FORECASTS_SQL = """
SELECT unnest(['parquet', 'csv', 'json']) AS format, game_id, nullif(model, '') AS model, minute, predicted_outcome,
       if(isnan(COLUMNS('^prob_')), NULL, COLUMNS('^prob_'))
FROM forecast_log"""


def incremental_count_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Store cumulative counts of events received by the end of their UTC day, then merge in late-arriving events."""
    incidents_df, matches_df = read_tables(spark, folder, "incidents", "match_details")
    received_day, event_day = (
        floor(unix_seconds(name) / _SECONDS_PER_DAY)
        for name in ("received_at", "event_time")
    )
    store = CountStore(spark, new_scratch_path(spark, "counts"))
    store.refresh(incidents_df.filter(received_day <= event_day), matches_df, 0)
    store.refresh(incidents_df.filter(received_day > event_day), matches_df, 1)
    return store.running_counts(changed_by=1).drop("last_minute")


REFRESHED_COUNTS_SQL = f"""
WITH {sql.EVENT_COUNT_CTES}, {sql.GRID_CTE},
changes AS (
    SELECT game_id, type, team_ha,
           CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'unchanged' END AS change
    FROM (SELECT *, floor(epoch(received_at) / 86400) > floor(epoch(event_time) / 86400) AS late FROM counted)
    GROUP BY ALL
)
SELECT game_id, type, team_ha, list(total ORDER BY minute) AS counts, change
FROM grid JOIN changes USING (game_id, type, team_ha) GROUP BY ALL"""

"""Tests that streaming jobs match their batch equivalents regardless of arrival order and restarts."""

import random
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.builders import (
    make_event,
    match,
    make_edge_case_tables,
    one_match_setup,
    table,
    write_table,
)
from tests.comparing import assert_matches_sql, sort_rows, collect_sorted_rows
from touchline.models.forecasts import MinuteModels
from touchline.operators.layout import IDS_PER_BUCKET, BatchIdFilter
from touchline.queries import extraction, ratings
from touchline.sources.tables import read_table
from touchline.streaming import final_tables
from touchline.streaming.counts import CountStore, RunningCounts
from touchline.streaming.forecasts import ForecastTicker, LiveForecast, LiveIntervals
from touchline.streaming.ingest import EventExtraction, IncidentUpsert, TeamStrengths
from touchline.streaming.scores import ForecastScores

TABLES = make_edge_case_tables()


def replay(make_job, table_name, tmp_path):
    """Stream a table's rows in random order as three micro-batches, failing and restarting after the second is written."""
    rows = random.Random(1).sample(TABLES[table_name], len(TABLES[table_name]))
    input_dir = tmp_path / "inbox"
    for batch_id in range(3):
        write_table(input_dir / f"{batch_id}.parquet", table_name, rows[batch_id::3])
    job = make_job(str(tmp_path / "job"))
    original_absorb = job.absorb

    def process_then_fail(batch_df, batch_id):
        original_absorb(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    job.absorb = process_then_fail
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(str(input_dir), files_per_batch=1)
    assert not job.result().isEmpty()
    restarted = make_job(str(tmp_path / "job"))
    restarted.catch_up(str(input_dir), files_per_batch=1)
    return restarted


@pytest.fixture
def matches(spark, odd_folder):
    return read_table(spark, odd_folder, "match_details")


@pytest.fixture
def forecasting(spark, odd_folder, matches):
    models = MinuteModels.from_table(read_table(spark, odd_folder, "saved_models"))
    return matches, ratings.team_strength(spark, odd_folder), models


def test_running_counts(matches, odd_folder, tmp_path):
    job = replay(lambda folder: RunningCounts(folder, matches), "incidents", tmp_path)
    assert_matches_sql(job.result(), odd_folder, final_tables.STREAMED_COUNTS_SQL)


def test_event_extraction(spark, odd_folder, tmp_path):
    job = replay(
        lambda folder: EventExtraction(spark, folder), "match_details", tmp_path
    )
    assert collect_sorted_rows(job.result()) == sort_rows(
        brute_force.incidents_in(TABLES["match_details"])
    )
    assert collect_sorted_rows(job.quarantine.read()) == collect_sorted_rows(
        extraction.quarantine_bad_xml(spark, odd_folder)
    )


def test_incident_upsert(spark, odd_folder, tmp_path):
    job = replay(lambda folder: IncidentUpsert(spark, folder), "incidents", tmp_path)
    assert_matches_sql(job.result(), odd_folder, final_tables.CURRENT_INCIDENTS_SQL)


def test_team_strengths(spark, odd_folder, tmp_path):
    attributes = read_table(spark, odd_folder, "player_attributes")
    job = replay(
        lambda folder: TeamStrengths(folder, attributes), "match_details", tmp_path
    )
    assert_matches_sql(job.result(), odd_folder, ratings.TEAM_STRENGTHS_SQL)


def test_forecast_scores(matches, odd_folder, tmp_path):
    job = replay(
        lambda folder: ForecastScores(folder, matches), "forecast_log", tmp_path
    )
    assert_matches_sql(job.result(), odd_folder, final_tables.STREAMED_SCORES_SQL)


def test_live_forecast(forecasting, odd_folder, tmp_path):
    job = replay(
        lambda folder: LiveForecast(folder, *forecasting), "incidents", tmp_path
    )
    assert_matches_sql(job.result(), odd_folder, final_tables.LIVE_FORECASTS_SQL)


def test_live_intervals(spark, forecasting, odd_folder, tmp_path):
    draws = read_table(spark, odd_folder, "model_draws")
    job = replay(
        lambda folder: LiveIntervals(folder, *forecasting, draws), "incidents", tmp_path
    )
    assert_matches_sql(job.result(), odd_folder, final_tables.LIVE_INTERVALS_SQL)


def test_ticker_emits_each_minute_once_and_latest_revision_matches_batch(
    forecasting, odd_folder, tmp_path
):
    job = replay(
        lambda folder: ForecastTicker(folder, *forecasting), "incidents", tmp_path
    )
    write_table(
        tmp_path / "inbox" / "end.parquet",
        "incidents",
        [{"received_at": datetime(2021, 1, 1, tzinfo=UTC)}],
    )
    job.catch_up(str(tmp_path / "inbox"))
    assert_matches_sql(
        job.current().drop("kind", "closed"),
        odd_folder,
        final_tables.LIVE_FORECASTS_SQL,
    )
    initial_forecasts = job.result().filter("kind = 'forecast'")
    assert collect_sorted_rows(
        initial_forecasts, "game_id", "minute"
    ) == collect_sorted_rows(job.current(), "game_id", "minute")
    assert job.result().count() > initial_forecasts.count()


def test_refresh_is_idempotent_and_writes_only_affected_series(spark, tmp_path):
    matches = table(spark, "match_details", [match(1), match(2)])
    store = CountStore(spark, str(tmp_path))
    store.refresh(
        table(
            spark,
            "incidents",
            [make_event(1, "goal", 10, 50), make_event(2, "goal", 10, 5)],
        ),
        matches,
        0,
    )
    for _ in range(2):
        store.refresh(
            table(
                spark,
                "incidents",
                [make_event(1, "goal", 20, 2, "o"), make_event(1, "corner", 20, 90)],
            ),
            matches,
            1,
        )
    counts_df = store.running_counts(changed_by=1)
    assert collect_sorted_rows(
        counts_df.selectExpr("game_id", "type", "counts[1]", "counts[89]", "change")
    ) == [
        (1, "corner", 0, 1, "inserted"),
        (1, "goal", 1, 2, "updated"),
        (2, "goal", 0, 1, "unchanged"),
    ]
    assert spark.read.parquet(str(tmp_path)).filter("batch = 1").count() == 2


def test_redelivered_matches_are_deduplicated(spark, tmp_path):
    job = EventExtraction(spark, str(tmp_path))
    logs = {"goal": "<goal><value><id>5</id></value></goal>", "card": "<card>"}
    for batch_id, ids in enumerate([[1, 1], [1, 2]]):
        job.absorb(
            table(spark, "match_details", [match(game_id, **logs) for game_id in ids]),
            batch_id,
        )
    assert (
        collect_sorted_rows(job.result(), "game_id")
        == collect_sorted_rows(job.quarantine.read(), "game_id")
        == [(1,), (2,)]
    )


@pytest.fixture
def one_match(spark):
    return one_match_setup(spark)


def test_single_match_batch_prunes_other_buckets(spark, one_match, tmp_path):
    ids, (_, strengths, models) = [1, IDS_PER_BUCKET + 1, 5 * IDS_PER_BUCKET], one_match
    job = LiveForecast(
        str(tmp_path),
        table(spark, "match_details", list(map(match, ids))),
        strengths,
        models,
    )
    job.absorb(
        table(
            spark, "incidents", [make_event(game_id, "goal", 10, 5) for game_id in ids]
        ),
        0,
    )
    id_filter = BatchIdFilter(spark.range(ids[1], ids[1] + 1))
    files = [
        *tmp_path.rglob("*.parquet"),
        *map(Path.from_uri, job.matches.inputFiles()),
    ]
    other_bucket_files = [file for file in files if "id_bucket=1" not in file.parts]
    assert len(other_bucket_files) == 6

    # Corrupt the other buckets' files so that any attempt to read them fails.
    for file in other_bucket_files:
        file.write_bytes(b"garbage")
    job.absorb(table(spark, "incidents", [make_event(ids[1], "goal", 10, 7)]), 1)
    assert collect_sorted_rows(
        job.table.read(only=id_filter).filter("minute IN (6, 7)"),
        "minute",
        "home_goals",
    ) == [(6, 1), (7, 2)]


@pytest.mark.parametrize(
    ("lost", "stored"), [("forecasts", (1, 0)), ("counts", (0, 1))]
)
def test_partially_written_batch_recovers_without_loss_or_duplicates(
    spark, one_match, tmp_path, lost, stored
):
    def fail_write(*_):
        raise InterruptedError

    first_batch, second_batch = (
        table(spark, "incidents", [make_event(1, "goal", 10, minute)])
        for minute in (5, 7)
    )
    job = LiveForecast(str(tmp_path), *one_match)
    job.absorb(first_batch, 0)
    {"forecasts": job.table, "counts": job.counts.table}[lost].write = fail_write
    with pytest.raises(InterruptedError):
        job.absorb(second_batch, 1)
    restarted = LiveForecast(str(tmp_path), *one_match)
    assert (
        tuple(
            collect_sorted_rows(sink.history(), "batch")[-1][0]
            for sink in (restarted.counts.table, restarted.table)
        )
        == stored
    )
    restarted.absorb(second_batch, 1)
    goals = collect_sorted_rows(
        restarted.result().filter("minute IN (4, 6, 90)"), "minute", "home_goals"
    )
    assert goals == [(4, 0), (6, 1), (90, 2)]
    assert collect_sorted_rows(
        restarted.counts.running_counts().selectExpr("counts[5]", "counts[89]")
    ) == [(1, 2)]

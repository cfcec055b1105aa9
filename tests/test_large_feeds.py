"""The partition count scales with the size of the feed without changing the results."""

import re

import pytest

from tests.builders import (
    make_event,
    match,
    make_edge_case_tables,
    write_folder,
    write_table,
)
from tests.comparing import assert_same_table
from touchline.operators import counts, layout
from touchline.operators.matrix import build_sparse_counts
from touchline.queries import events
from touchline.sources.tables import read_tables
from touchline.workspace import checkpoint_table


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("feed")
    write_folder(path, make_edge_case_tables())
    return path


def configure_two_waves(spark, folder, monkeypatch) -> int:
    cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        layout,
        "TASK_FILE_BYTES",
        (folder / "incidents.parquet").stat().st_size / (1.5 * cores),
    )
    return 2 * cores


def test_partition_count_is_estimated_only_for_large_files(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "100% of a+b"
    write_table(
        folder / "incidents.parquet", "incidents", [make_event(1, "corner", 10, 3)]
    )
    incidents = spark.read.parquet(str(folder / "incidents.parquet"))
    assert layout.estimate_grouping_partitions(incidents) is None
    num_partitions = configure_two_waves(spark, folder, monkeypatch)
    assert (
        layout.estimate_grouping_partitions(incidents),
        layout.estimate_grouping_partitions(spark.range(10)),
    ) == (num_partitions, None)


def test_player_totals_for_skewed_match_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    incidents = [
        make_event(1, "corner", 10, 3, player1=i % 1_000) for i in range(2_000)
    ]
    write_folder(tmp_path, {"incidents": incidents, "match_details": [match(1)]})
    num_partitions = configure_two_waves(spark, tmp_path, monkeypatch)
    totals = counts.player_totals(
        *read_tables(spark, str(tmp_path), "incidents", "match_details")
    )
    rows = totals.selectExpr("player1", "n", "spark_partition_id() AS task").collect()
    assert sorted(row[:2] for row in rows) == [(player, 2) for player in range(1_000)]
    assert len({row.task for row in rows}) > num_partitions / 2


@pytest.mark.parametrize(
    "query",
    [
        events.approx_event_domains,
        events.count_events_by_minute,
        events.match_state_by_minute,
        events.event_timeline,
    ],
    ids=lambda query: query.__name__,
)
def test_both_event_shuffles_scale_with_file_size(
    spark, folder, monkeypatch, capsys, query
):
    expected = query(spark, str(folder)).toArrow()
    num_partitions = configure_two_waves(spark, folder, monkeypatch)
    repartitioned_df = query(spark, str(folder))
    repartitioned_df.explain()
    assert (
        re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
        == [str(num_partitions)] * 2
    )
    assert_same_table(repartitioned_df.toArrow(), expected)


def test_wide_table_partitions_scale_with_file_size(spark, folder, monkeypatch):
    input_tables = read_tables(spark, str(folder), "incidents", "match_details")
    expected, expected_columns = build_sparse_counts(*input_tables)
    num_partitions = configure_two_waves(spark, folder, monkeypatch)
    repartitioned_df, actual_columns = build_sparse_counts(*input_tables)
    assert (repartitioned_df.rdd.getNumPartitions(), actual_columns) == (
        num_partitions,
        expected_columns,
    )
    assert dict(repartitioned_df.collect()) == dict(expected.collect())


def test_running_counts_partitions_scale_with_file_size(spark, folder, monkeypatch):
    expected = events.running_event_counts(spark, str(folder)).toArrow()
    num_partitions = configure_two_waves(spark, folder, monkeypatch)
    repartitioned_df = events.running_event_counts(spark, str(folder))
    assert repartitioned_df.rdd.getNumPartitions() == num_partitions
    assert_same_table(repartitioned_df.toArrow(), expected)


def configure_three_waves_by_rows(spark, folder, monkeypatch) -> int:
    """Simulate a highly compressed feed that needs three task waves by row count but only two by file size."""
    cores = configure_two_waves(spark, folder, monkeypatch) // 2
    num_rows = len(make_edge_case_tables()["incidents"])
    monkeypatch.setattr(layout, "TASK_ROWS", num_rows / (2.5 * cores))
    return 3 * cores


def get_planned_partition_counts(df, capsys) -> list[int]:
    df.explain()
    return [
        int(num_partitions)
        for num_partitions in re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
        )
    ]


def test_partition_size_is_bounded_for_large_feed_without_input_files(
    spark, folder, capsys
):
    (matches,) = read_tables(spark, str(folder), "match_details")
    select_exprs = [
        "id div 100 AS game_id",
        "'corner' AS type",
        "'short' AS subtype1",
        "10L AS team",
        "id % 90 AS elapsed",
    ]
    for num_rows in (20_000_000, 200_000_000):
        partition_counts = get_planned_partition_counts(
            counts.minute_counts(
                spark.range(num_rows).selectExpr("id", *select_exprs), matches
            ),
            capsys,
        )
        assert (
            len(partition_counts) == 2 and num_rows / min(partition_counts) <= 400_000
        )


@pytest.mark.parametrize("checkpointed", [False, True])
def test_minute_counts_partitions_scale_with_row_count(
    spark, folder, monkeypatch, capsys, checkpointed
):
    incidents, matches = read_tables(spark, str(folder), "incidents", "match_details")
    expected = counts.minute_counts(incidents, matches).toArrow()
    num_partitions = configure_three_waves_by_rows(spark, folder, monkeypatch)
    repartitioned_df = counts.minute_counts(
        checkpoint_table(incidents) if checkpointed else incidents, matches
    )
    assert (
        get_planned_partition_counts(repartitioned_df, capsys) == [num_partitions] * 2
    )
    assert_same_table(repartitioned_df.toArrow(), expected)


def test_wide_table_partitions_scale_with_row_count_of_compressed_feed(
    spark, folder, monkeypatch
):
    input_tables = read_tables(spark, str(folder), "incidents", "match_details")
    expected, expected_columns = build_sparse_counts(*input_tables)
    num_partitions = configure_three_waves_by_rows(spark, folder, monkeypatch)
    repartitioned_df, actual_columns = build_sparse_counts(*input_tables)
    assert (repartitioned_df.rdd.getNumPartitions(), actual_columns) == (
        num_partitions,
        expected_columns,
    )
    assert dict(repartitioned_df.collect()) == dict(expected.collect())


def test_match_states_partitions_scale_with_row_count_of_compressed_feed(
    spark, folder, monkeypatch, capsys
):
    expected = events.match_state_by_minute(spark, str(folder)).toArrow()
    num_partitions = configure_three_waves_by_rows(spark, folder, monkeypatch)
    repartitioned_df = events.match_state_by_minute(spark, str(folder))
    assert (
        get_planned_partition_counts(repartitioned_df, capsys) == [num_partitions] * 2
    )
    assert_same_table(repartitioned_df.toArrow(), expected)


def test_running_counts_partitions_scale_with_row_count_of_compressed_feed(
    spark, folder, monkeypatch
):
    expected = events.running_event_counts(spark, str(folder)).toArrow()
    num_partitions = configure_three_waves_by_rows(spark, folder, monkeypatch)
    repartitioned_df = events.running_event_counts(spark, str(folder))
    assert repartitioned_df.rdd.getNumPartitions() == num_partitions
    assert_same_table(repartitioned_df.toArrow(), expected)


def test_timeline_partitions_scale_with_row_count_of_compressed_feed(
    spark, folder, monkeypatch, capsys
):
    expected = events.event_timeline(spark, str(folder)).toArrow()
    num_partitions = configure_three_waves_by_rows(spark, folder, monkeypatch)
    repartitioned_df = events.event_timeline(spark, str(folder))
    assert (
        get_planned_partition_counts(repartitioned_df, capsys) == [num_partitions] * 2
    )
    assert_same_table(repartitioned_df.toArrow(), expected)

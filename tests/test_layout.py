"""Tests for physical plans when tables are too large to broadcast: shuffles, pushdown and key skew."""

import re
from contextlib import ExitStack

import pytest
from pyspark.sql.functions import col

from tests.comparing import collect_sorted_rows
from touchline.operators import profiles, scoring
from touchline.operators.layout import BatchIdFilter, collect_at_most, join_lookup
from touchline.operators.splits import get_finished_matches
from touchline.queries import evaluation, events, ratings
from touchline.session import create_local_dataframe, temporary_setting
from touchline.sources.tables import read_table

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def large(spark):
    with ExitStack() as stack:
        for setting in LARGE_TABLE_CONF.items():
            stack.enter_context(temporary_setting(spark, *setting))
        yield spark


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (ratings.unpivot_lineups, 0),
        (ratings.asof_player_rating, 1),
        (ratings.team_strength, 2),
        (events.count_events_by_minute, 3),
        (events.match_state_by_minute, 3),
        (evaluation.class_metrics, 3),
    ],
)
def test_plan_has_no_unnecessary_shuffles(
    large, small_folder, plan_of, query, shuffles
):
    plan = plan_of(query(large, small_folder))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan)


def test_event_counts_use_column_pruning_and_predicate_pushdown(
    spark, small_folder, plan_of
):
    plan = plan_of(events.count_events_by_minute(spark, small_folder), "formatted")
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "type:string,subtype1:string,team:bigint,elapsed:bigint,game_id:bigint",
        "id:bigint,home_team_api_id:bigint,away_team_api_id:bigint",
    ]
    assert "IsNotNull(elapsed)" in plan and "Not(EqualNullSafe(type,special))" in plan


def test_skewed_match_is_preaggregated_or_uses_skew_join(large, plan_of):
    team_exprs = [
        "1L AS home_team_api_id",
        "2L AS away_team_api_id",
        "1 AS home_team_goal",
        "id % 3 AS away_team_goal",
    ]
    matches = large.range(0, 200, numPartitions=4).selectExpr(
        "id + 1 AS id", *team_exprs
    )
    skewed_df = large.range(0, 80_000, numPartitions=8).selectExpr(
        "if(id % 11 = 0, id % 200, 7) AS game_id",
        "id",
        "pmod(hash(id), 90) + 1 AS minute",
    )
    incidents = skewed_df.selectExpr(
        "*",
        "minute AS elapsed",
        "'corner' AS type",
        "'short' AS subtype1",
        "id % 3 AS team",
    )
    probability_exprs = [f"rand(1) AS prob_{name}" for name in ("loss", "draw", "win")]
    scored_df = scoring.join_results(
        skewed_df.selectExpr("*", "1 AS predicted_outcome", *probability_exprs),
        get_finished_matches(matches),
    )
    metrics = scoring.summary_metrics(scored_df, "minute")
    metrics.collect()
    assert "skew=true" in plan_of(metrics)
    for report in (profiles.event_timeline, profiles.event_domains):
        plan = plan_of(report(incidents.selectExpr("*", "id % 22 AS player1"), matches))
        assert "partial_count" in plan.partition("Join")[2]


def test_salted_join_matches_broadcast_join(spark):
    facts = create_local_dataframe(
        spark, [(n, n % 3 * n % 4) for n in range(100)], "id long, key long"
    )
    lookup = create_local_dataframe(
        spark, [(0, "a"), (0, "b"), (2, "c"), (9, "d")], "key long, label string"
    )
    salted_df, broadcast_df = (
        join_lookup(facts, lookup, ["key"], 4, col("id"), limit) for limit in (3, 4)
    )
    assert (
        collect_sorted_rows(salted_df)
        == collect_sorted_rows(broadcast_df)
        == collect_sorted_rows(facts.join(lookup, "key"))
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")


@pytest.mark.parametrize(
    ("limits", "marker"),
    [((5, 5), "In(id"), ((1, 5), "Broadcast"), ((1, 1), "SortMergeJoin")],
)
def test_batch_id_filter_returns_same_rows_for_every_strategy(
    large, small_folder, plan_of, limits, marker
):
    matches = read_table(large, small_folder, "match_details").select("id")
    expected = collect_sorted_rows(matches)[3:6]
    filtered_df = BatchIdFilter(
        create_local_dataframe(
            large, [*expected, *expected, (None,), (-1,)], "game_id long"
        ),
        *limits,
    )(matches, "id")
    assert collect_sorted_rows(filtered_df) == expected
    assert marker in plan_of(filtered_df, "formatted")

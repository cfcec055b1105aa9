"""Event counts per match, from sparse per-minute rows to dense running totals.

Raw events are pre-aggregated before the join to matches. However many events a match has, it contributes
only one row per type, team and minute to joins and per-match aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, map_keys

from touchline.functions.columns import array_literal
from touchline.functions.series import (
    SERIES_NAME,
    explode_minutes,
    collect_steps,
    running_totals_sql,
)
from touchline.operators.event_rules import (
    tag_sides,
    valid_events,
    drop_unmatched_team_events,
)
from touchline.operators.layout import collect_at_most, estimate_grouping_partitions
from touchline.vocabulary import MODELLED_SERIES, SIDES
from touchline.workspace import checkpoint_table

# Each type adds 180 values per match. More types than this indicates a corrupt type column.
MAX_EVENT_TYPES = 10_000


def _repartition_and_group(
    df: DataFrame, group_keys: list[str], num_partitions: int | None
) -> GroupedData:
    # At a fine grain most groups have one row, so map-side aggregation would buffer nearly all of a task's input.
    return (
        df.repartition(num_partitions, *group_keys) if num_partitions else df
    ).groupBy(group_keys)


def _count_by_team(
    incidents: DataFrame,
    grain: Sequence[str],
    num_partitions: int | None,
    keep: Sequence[str] = (),
) -> DataFrame:
    group_keys = ["game_id", "type", "team", "own_goal", *grain]
    return _repartition_and_group(
        valid_events(incidents, keep), group_keys, num_partitions if grain else None
    ).count()


def _count_by_side(
    incidents: DataFrame, matches: DataFrame, grain: Sequence[str]
) -> DataFrame:
    num_partitions = estimate_grouping_partitions(incidents)
    # A match's counts go to one partition, and a skewed match's events can reference any number of teams.
    by_team = _count_by_team(
        drop_unmatched_team_events(incidents, matches) if num_partitions else incidents,
        grain,
        num_partitions,
    )
    # The join and all later per-match aggregations reuse this partitioning.
    by_side = tag_sides(
        (
            by_team.repartition(num_partitions, "game_id")
            if num_partitions
            else by_team.repartition("game_id")
        ),
        matches,
    )
    return by_side.groupBy("game_id", "type", "team_ha", *grain).agg(
        F.sum("count").alias("n")
    )


def partial_minute_counts(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return partial aggregates of :func:`minute_counts` for callers to sum. Own goals stay in separate rows."""
    # The streaming source controls the batch size, and counting rows would add a pass over every batch.
    by_team = _count_by_team(
        incidents, ["minute"], estimate_grouping_partitions(incidents, count_rows=False)
    )
    return tag_sides(by_team, matches).withColumnRenamed("count", "n")


def minute_counts(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``game_id, type, team_ha, minute, n`` for every minute with valid events."""
    return _count_by_side(incidents, matches, ["minute"])


def match_totals(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Count valid events per match, as ``game_id, type, team_ha, n``."""
    return _count_by_side(incidents, matches, [])


def player_totals(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Count valid events per match and acting player, as ``game_id, type, team_ha, player1, n``."""
    num_partitions = estimate_grouping_partitions(incidents)
    by_team = _count_by_team(incidents, ["player1"], num_partitions, keep=["player1"])
    # Unlike minutes, players per match are unbounded, so large inputs use a hash join to avoid sorting by match.
    by_side = tag_sides(
        by_team, matches.hint("shuffle_hash") if num_partitions else matches
    )
    return _repartition_and_group(
        by_side, ["game_id", "type", "team_ha", "player1"], num_partitions
    ).agg(F.sum("count").alias("n"))


def series_steps(counts: DataFrame) -> DataFrame:
    """Aggregate per-minute counts into ``game_id, type, team_ha, steps``."""
    return counts.groupBy("game_id", "type", "team_ha").agg(
        collect_steps().alias("steps")
    )


def match_series(counts: DataFrame) -> DataFrame:
    """Return one row per match, where ``series`` maps names such as ``Home_goal`` to their steps."""
    steps_by_name = expr(
        f"map_from_entries(collect_list(struct({SERIES_NAME}, steps)))"
    )
    return series_steps(counts).groupBy("game_id").agg(steps_by_name.alias("series"))


def event_types(series: DataFrame) -> list[str]:
    """Return the distinct event types in the output of :func:`match_series`, in ascending order."""
    names = series.select(explode(map_keys("series")).alias("name")).distinct()
    rows = collect_at_most(names, len(SIDES) * MAX_EVENT_TYPES, "event series")
    return sorted({row.name.split("_", 1)[1] for row in rows})


def running_counts(counts: DataFrame, types: Sequence[str] | None = None) -> DataFrame:
    """Return the count ``n`` and ``cumulative_count`` for every match, type, side and minute.

    The dense grid is exploded from each match's row after the last shuffle. If ``types`` is not given,
    it is inferred from the data.
    """
    series = match_series(counts)
    if types is None:
        series = checkpoint_table(series)
        types = event_types(series)
    return (
        series.withColumn("type", explode(array_literal(sorted(set(types)))))
        .withColumn("team_ha", explode(array_literal(SIDES)))
        .selectExpr(
            "game_id",
            "type",
            "team_ha",
            f"{running_totals_sql(f'series[{SERIES_NAME}]')} AS totals",
        )
        .withColumn("minute", explode_minutes())
        .withColumn(
            "n", expr("totals[minute - 1] - coalesce(get(totals, minute - 2), 0)")
        )
        .withColumn("cumulative_count", expr("totals[minute - 1]"))
        .drop("totals")
    )


def expand_series(table: DataFrame, series_names: Sequence[str]) -> DataFrame:
    """Convert the ``series`` map to an array with the running totals of each named series."""
    totals = expr(f"transform(_names, name -> {running_totals_sql('series[name]')})")
    return (
        table.withColumn("_names", array_literal(series_names))
        .withColumn("series", totals)
        .drop("_names")
    )


def build_match_states(counts: DataFrame) -> DataFrame:
    """Build each match's state after every minute: the 16 modelled running counts and the goal difference."""
    columns = [
        f"series[{index}][minute - 1] AS {name.lower()}"
        for index, name in enumerate(MODELLED_SERIES)
    ]
    return (
        expand_series(match_series(counts), MODELLED_SERIES)
        .withColumn("minute", explode_minutes())
        .selectExpr("game_id", "minute", *columns)
        .withColumn("goal_difference", col("home_goal") - col("away_goal"))
    )

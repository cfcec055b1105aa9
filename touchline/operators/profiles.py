"""Event data profiling: model input statistics and reconciliation of the feed against recorded results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    map_from_entries,
    percentile_approx,
    stddev_samp,
    struct,
    unix_micros,
    when,
)

from touchline.functions.outcomes import (
    matrix_label,
    outcome_from_goals,
    recorded_outcome,
)
from touchline.functions.series import explode_minutes
from touchline.operators.counts import match_totals, minute_counts, player_totals
from touchline.operators.splits import get_finished_matches
from touchline.vocabulary import MODELLED_TYPES, SIDES

# HyperLogLog distinct counts use 2^14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
DELAY_ACCURACY = 10_000


def _total(side: str, event_type: str) -> Column:
    return expr(f"sum(if(team_ha = '{side}' AND type = '{event_type}', n, 0))")


def summarise_inputs(
    incidents: DataFrame, matches: DataFrame, strengths: DataFrame
) -> DataFrame:
    """Compute the per-side mean and standard deviation of each modelled event type and of team strength.

    Event types also get a percentage of zeros. Only finished matches with counted events are included.
    """
    totals = (
        match_totals(incidents, matches)
        .groupBy("game_id")
        .agg(
            *(
                _total(side, event_type).alias(f"{side}_{event_type}")
                for side in SIDES
                for event_type in MODELLED_TYPES
            )
        )
    )
    inputs = totals.join(get_finished_matches(matches), "game_id", "left_semi").join(
        strengths, "game_id", "left"
    )
    source_columns = {
        (event_type, side): f"{side}_{event_type}"
        for side in SIDES
        for event_type in MODELLED_TYPES
    }
    source_columns |= {
        ("team_strength", side): f"{side.lower()}_team_strength" for side in SIDES
    }
    stack_args = ", ".join(
        f"'{variable}', '{side}', double({column})"
        for (variable, side), column in source_columns.items()
    )
    unpivoted = inputs.selectExpr(
        f"stack({len(source_columns)}, {stack_args}) AS (variable, team_ha, value)"
    )
    zero_fraction = count_if(col("value") == 0) / count("*")
    return unpivoted.groupBy("variable", "team_ha").agg(
        count("value").alias("n"),
        avg("value").alias("mean"),
        stddev_samp("value").alias("sd"),
        when(col("variable") != "team_strength", 100 * zero_fraction).alias("zero_pct"),
    )


def event_timeline(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Sum counted events by type, side and minute across all matches, filling gaps with zero."""
    totals = (
        minute_counts(incidents, matches)
        .groupBy("type", "team_ha", "minute")
        .agg(F.sum("n").alias("count"))
    )
    map_key = struct("team_ha", "minute")
    by_type = totals.groupBy("type").agg(
        map_from_entries(collect_list(struct(map_key, "count"))).alias("cells")
    )
    grid = by_type.withColumn("team_ha", explode(lit(list(SIDES)))).withColumn(
        "minute", explode_minutes()
    )
    return grid.select(
        "type",
        "team_ha",
        "minute",
        coalesce(col("cells")[map_key], lit(0)).alias("total"),
    )


def event_domains(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the exact event count and approximate distinct match and player counts per counted event type."""

    def approx_distinct(column: str) -> Column:
        return coalesce(
            hll_sketch_estimate(hll_sketch_agg(column, SKETCH_BITS)), lit(0)
        )

    return (
        player_totals(incidents, matches)
        .groupBy("type")
        .agg(
            F.sum("n").alias("n_events"),
            approx_distinct("game_id").alias("n_matches"),
            approx_distinct("player1").alias("n_players"),
        )
    )


def compute_feed_delays(incidents: DataFrame) -> DataFrame:
    """Compute approximate quantiles and the maximum of the arrival delay, in seconds, per raw event type."""
    delay = (unix_micros("received_at") - unix_micros("event_time")) / 1e6
    approx_quantiles = percentile_approx(
        delay, list(DELAY_QUANTILES.values()), DELAY_ACCURACY
    )
    quantile_columns = [
        approx_quantiles[index].alias(name)
        for index, name in enumerate(DELAY_QUANTILES)
    ]
    return incidents.groupBy("type").agg(
        count("*").alias("n"), *quantile_columns, F.max(delay).alias("max_delay")
    )


def reconcile_scores(incidents: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each match's label, its counted goals and a status comparing them with the recorded score."""
    goal_counts = (
        match_totals(incidents, matches)
        .groupBy("game_id")
        .agg(
            _total("Home", "goal").alias("home_counted"),
            _total("Away", "goal").alias("away_counted"),
        )
    )
    home_goals = col("home_counted")
    away_goals = col("away_counted")
    status = (
        when(recorded_outcome().isNull(), "no_score")
        .when(home_goals.isNull(), "no_events")
        .when(
            (home_goals == col("home_team_goal"))
            & (away_goals == col("away_team_goal")),
            "agrees",
        )
        .when(
            outcome_from_goals("home_counted", "away_counted") == recorded_outcome(),
            "same_outcome",
        )
        .otherwise("other_outcome")
    )
    joined = matches.withColumnRenamed("id", "game_id").join(
        goal_counts, "game_id", "left"
    )
    reconciled = joined.select(
        "game_id",
        matrix_label().alias("outcome"),
        home_goals,
        away_goals,
        status.alias("status"),
    )
    return reconciled.fillna(0, ["home_counted", "away_counted"])

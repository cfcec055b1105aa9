"""Forecast evaluation: Brier scores, confusion counts and model comparisons, overall and by segment.

Segment attributes are added to the matches first, so the much larger forecasts table is joined only once and
then aggregated map-side. Nothing downstream depends on that join's partitioning, so adaptive query execution
can split skewed partitions when one match accounts for a large share of the forecasts.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    grouping,
    least,
    lit,
    row_number,
    struct,
    when,
)

from touchline.functions.outcomes import brier_score
from touchline.operators.layout import join_lookup
from touchline.operators.splits import get_finished_matches, match_team_ids
from touchline.schemas import require_columns
from touchline.vocabulary import LOSS, OUTCOME_NAMES, OUTCOMES, PROBABILITY_COLUMNS, WIN
from touchline.workspace import checkpoint_table

MAX_GOAL_DIFFERENCE = 3
NUM_TOP_CLUBS = 6


def is_valid_forecast() -> Column:
    """Check that a forecast has a valid class and three probabilities in [0, 1]."""
    is_valid = col("predicted_outcome").isin(*OUTCOMES)
    for name in PROBABILITY_COLUMNS:
        is_valid &= col(name).between(0.0, 1.0)
    return is_valid


def join_results(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join valid forecasts to match results, adding ``true_outcome`` and the other result columns."""
    require_columns(
        forecasts,
        ["game_id", "minute", "predicted_outcome", *PROBABILITY_COLUMNS],
        "forecasts",
    )
    valid_forecasts = forecasts.filter(is_valid_forecast()).drop("true_outcome")
    return valid_forecasts.join(
        results.withColumnRenamed("outcome", "true_outcome"), "game_id"
    )


def brier_score_expr() -> Column:
    """Return an aggregate expression for the mean Brier score of rows with a ``true_outcome``."""
    return avg(brier_score())


def brier_scores(labeled_df: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Compute the row count ``n`` and Brier score ``brier`` per group."""
    return labeled_df.groupBy(*group_cols).agg(
        count("*").alias("n"), brier_score_expr().alias("brier")
    )


def brier_by_segments(
    labeled_df: DataFrame,
    group_cols: Sequence[str],
    segments: Mapping[str, Sequence[str]],
) -> DataFrame:
    """Compute ``n`` and ``brier`` per group for several segments in a single scan.

    ``segments`` maps each segment name to its additional grouping columns; an empty list gives the totals. The
    ``segment`` column identifies each row's grouping set. Columns outside that set are null, while a null in a
    column within the set is an ordinary grouping value.
    """
    if len(set(map(frozenset, segments.values()))) < max(len(segments), 1):
        raise ValueError(
            "expected one or more segments, each with its own set of columns"
        )
    keys = list(dict.fromkeys(name for cols in segments.values() for name in cols))
    # Grouping sets duplicate each row once per set, so pre-aggregate the forecasts to the finest grain.
    pre_aggregated = labeled_df.groupBy(*group_cols, *keys).agg(
        count("*").alias("n"), F.sum(brier_score()).alias("error")
    )
    grouping_mask = concat(lit(""), *(grouping(key).cast("string") for key in keys))
    segment_masks = {
        name: "".join(str(int(key not in cols)) for key in keys)
        for name, cols in segments.items()
    }
    segment = coalesce(
        *(when(grouping_mask == mask, name) for name, mask in segment_masks.items())
    )
    scores = pre_aggregated.groupingSets(
        [[*group_cols, *cols] for cols in segments.values()], *group_cols, *keys
    ).agg(
        segment.alias("segment"),
        F.sum("n").alias("n"),
        (F.sum("error") / F.sum("n")).alias("brier"),
    )
    return scores.select(*group_cols, "segment", *keys, "n", "brier")


def _class_metrics_sql(outcome: int) -> dict[str, str]:
    """Build one-vs-rest SQL aggregates with ``outcome`` as the positive class."""
    tp, fp, fn, tn = (
        f"count_if(true_outcome {actual_op} {outcome} AND predicted_outcome {predicted_op} {outcome})"
        for actual_op, predicted_op in [
            ("=", "="),
            ("<>", "="),
            ("=", "<>"),
            ("<>", "<>"),
        ]
    )
    sensitivity = f"try_divide({tp}, {tp} + {fn})"
    specificity = f"try_divide({tn}, {tn} + {fp})"
    denominator = f"{sensitivity} + {specificity}"
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "sensitivity": sensitivity,
        "specificity": specificity,
        "f1": f"if({denominator} = 0, 0, 2 * {sensitivity} * {specificity} / ({denominator}))",
        "f1_precision": f"try_divide(2 * {tp}, 2 * {tp} + {fp} + {fn})",
    }


def class_metrics(labeled_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute confusion counts, sensitivity, specificity and two F1 scores per group and class.

    ``f1`` is the harmonic mean of sensitivity and specificity; ``f1_precision`` is the standard precision-recall F1.
    """
    stack_args = ", ".join(
        ", ".join([str(outcome), *_class_metrics_sql(outcome).values()])
        for outcome in OUTCOMES
    )
    return labeled_df.groupBy(*group_cols).agg(
        expr(f"stack({len(OUTCOMES)}, {stack_args})").alias(
            "outcome", *_class_metrics_sql(WIN)
        )
    )


def summary_metrics(labeled_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``n``, ``brier`` and each class's harmonic mean of sensitivity and specificity per group."""
    classes = zip(OUTCOME_NAMES, OUTCOMES, strict=True)
    f1_cols = [
        expr(_class_metrics_sql(outcome)["f1"]).alias(f"f1_{name}")
        for name, outcome in classes
    ]
    return labeled_df.groupBy(*group_cols).agg(
        count("*").alias("n"), brier_score_expr().alias("brier"), *f1_cols
    )


def calibration(
    labeled_df: DataFrame, *group_cols: str, num_bins: int = 10
) -> DataFrame:
    """Compute the mean predicted probability and observed frequency per group, class and probability bin.

    Bins (the ``band`` column) are equal-width and zero-indexed; a probability of 1 falls into the last bin.
    """
    stack_args = ", ".join(
        f"{outcome}, {name}"
        for outcome, name in zip(OUTCOMES, PROBABILITY_COLUMNS, strict=True)
    )
    probabilities = labeled_df.selectExpr(
        *group_cols,
        "true_outcome",
        f"stack({len(OUTCOMES)}, {stack_args}) AS (outcome, chance)",
    )
    bin_index = expr(f"int(least(floor(chance * {num_bins}), {num_bins - 1}))").alias(
        "band"
    )
    return probabilities.groupBy(*group_cols, "outcome", bin_index).agg(
        count("*").alias("n"),
        avg("chance").alias("stated"),
        expr("avg(int(true_outcome = outcome))").alias("observed"),
    )


def _aggregate_match_errors(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Return the forecast count (``issues``), mean ``error`` and result columns per match, minute and model.

    Intended for query plans that stay partitioned by match, where Spark cannot split a skewed join partition.
    Forecasts are therefore aggregated before the join, with an error for each of the three possible outcomes.
    """
    errors = array(*(avg(brier_score(outcome)) for outcome in OUTCOMES))
    grouped = forecasts.filter(is_valid_forecast()).groupBy(
        "game_id", "minute", "model"
    )
    aggregated = grouped.agg(
        count("*").alias("issues"), errors.alias("error")
    ).repartition("game_id")
    return aggregated.join(results, "game_id").withColumn(
        "error", col("error")[col("outcome") - LOSS]
    )


def brier_by_goal_difference(
    forecasts: DataFrame, matches: DataFrame, event_counts: DataFrame
) -> DataFrame:
    """Compute Brier scores by the home team's goal difference at forecast time, for matches with event counts."""
    goal_delta = when(col("team_ha") == "Home", col("n")).otherwise(-col("n"))
    goal = when(col("type") == "goal", struct("minute", goal_delta.alias("swing")))
    goals = event_counts.groupBy("game_id").agg(collect_list(goal).alias("goals"))
    goals_so_far = F.filter("goals", lambda event: event["minute"] <= col("minute"))
    goal_diff = aggregate(
        goals_so_far, lit(0).cast("long"), lambda acc, event: acc + event["swing"]
    )
    clamped_diff = least(
        greatest(goal_diff, lit(-MAX_GOAL_DIFFERENCE)), lit(MAX_GOAL_DIFFERENCE)
    ).cast("int")
    match_errors = _aggregate_match_errors(
        forecasts, get_finished_matches(matches).join(goals, "game_id")
    )
    return match_errors.groupBy(
        "model", "minute", clamped_diff.alias("goal_difference")
    ).agg(
        F.sum("issues").alias("n"),
        (F.sum(col("issues") * col("error")) / F.sum("issues")).alias("brier"),
    )


def brier_by_team(
    forecasts: DataFrame, matches: DataFrame, teams: DataFrame
) -> DataFrame:
    """Compute Brier scores per model, team and minute. Each forecast counts for both teams in the match."""
    labeled_df = join_results(
        forecasts, get_finished_matches(matches, match_team_ids().alias("teams"))
    )
    scores = brier_scores(
        labeled_df.withColumn("team_api_id", explode("teams")),
        "model",
        "team_api_id",
        "minute",
    )
    with_names = scores.join(
        teams.select("team_api_id", "team_long_name"), "team_api_id", "left"
    )
    return with_names.select(
        "model", "team_api_id", "minute", "team_long_name", "n", "brier"
    )


def get_top_clubs(matches: DataFrame, top_n: int = NUM_TOP_CLUBS) -> DataFrame:
    """Return ``country_id, clubs``: each country's ``top_n`` teams by wins, with ties broken by lowest id."""
    winner = when(col("outcome") == WIN, col("home_team_api_id")).when(
        col("outcome") == LOSS, col("away_team_api_id")
    )
    results = get_finished_matches(
        matches, "country_id", "home_team_api_id", "away_team_api_id"
    )
    wins = (
        results.select("country_id", winner.alias("team"))
        .dropna()
        .groupBy("country_id", "team")
        .count()
    )
    rank = row_number().over(
        Window.partitionBy("country_id").orderBy(desc("count"), "team")
    )
    top_clubs = wins.withColumn("place", rank).filter(col("place") <= top_n)
    return top_clubs.groupBy("country_id").agg(collect_list("team").alias("clubs"))


def get_top_club_results(
    matches: DataFrame, club_ids: Sequence[int] | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return ``game_id, outcome, country_id, home_top, away_top`` and the ``keep`` columns for finished matches.

    Top clubs are given by ``club_ids`` and default to each country's clubs from :func:`get_top_clubs`.
    """
    results = get_finished_matches(
        matches, "country_id", "home_team_api_id", "away_team_api_id", *keep
    )
    if club_ids is None:
        top_clubs = checkpoint_table(get_top_clubs(matches))
        results = join_lookup(
            results,
            top_clubs,
            ["country_id"],
            top_clubs.count(),
            col("game_id"),
            how="left",
        )
    else:
        results = results.withColumn("clubs", lit(list(club_ids)).cast("array<long>"))
    flags = [
        coalesce(array_contains("clubs", col(f"{side}_team_api_id")), lit(False)).alias(
            f"{side}_top"
        )
        for side in ("home", "away")
    ]
    return results.select("game_id", "outcome", "country_id", *flags, *keep)


def brier_by_top_clubs(
    forecasts: DataFrame, matches: DataFrame, club_ids: Sequence[int] | None = None
) -> DataFrame:
    """Compute Brier scores by whether each team is a top club; see :func:`get_top_club_results`."""
    labeled_df = join_results(forecasts, get_top_club_results(matches, club_ids))
    return brier_scores(labeled_df, "model", "minute", "home_top", "away_top")


def compare_models(forecasts: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each model's Brier score per minute, using only matches forecast by all models present at that minute."""
    match_errors = _aggregate_match_errors(forecasts, get_finished_matches(matches))
    with_model_count = match_errors.withColumn(
        "entrants", count("*").over(Window.partitionBy("game_id", "minute"))
    )
    # Grouping by the per-match model count yields both the set of models and their scores in a single pass.
    totals = with_model_count.groupBy("minute", "model", "entrants").agg(
        count("*").alias("n_matches"), avg("error").alias("brier")
    )
    minute_window = Window.partitionBy("minute")
    return (
        totals.withColumn("place", dense_rank().over(minute_window.orderBy("model")))
        .withColumn("competitors", F.max("place").over(minute_window))
        .filter("entrants = competitors")
        .select(
            "minute",
            "model",
            "n_matches",
            "brier",
            F.min("brier").over(minute_window).alias("best_brier"),
        )
    )

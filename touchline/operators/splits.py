"""Train/test splits and cross-validation folds for matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    col,
    explode,
    lit,
    pmod,
    when,
    xxhash64,
)

from touchline.functions.outcomes import recorded_outcome
from touchline.functions.parsing import parse_timestamp
from touchline.operators.asof import Measure, aggregate_before
from touchline.operators.layout import join_lookup
from touchline.schemas import require_columns
from touchline.vocabulary import OUTCOME_NAMES, OUTCOMES

TEST_FRACTION = 0.1
DEFAULT_SEED = 42
_HASH_BUCKETS = 1 << 40


def get_finished_matches(matches: DataFrame, *extra_cols: str | Column) -> DataFrame:
    """Return ``game_id, outcome`` and ``extra_cols`` for matches where both scores are non-null."""
    require_columns(matches, ["id", "home_team_goal", "away_team_goal"], "matches")
    finished = matches.filter(
        "home_team_goal IS NOT NULL AND away_team_goal IS NOT NULL"
    )
    return finished.select(
        col("id").alias("game_id"), recorded_outcome().alias("outcome"), *extra_cols
    )


def match_team_ids() -> Column:
    """Return an array of a match's distinct, non-null team ids."""
    return array_distinct(array_compact(array("home_team_api_id", "away_team_api_id")))


def holdout_role(test_share: float = TEST_FRACTION, seed: int = DEFAULT_SEED) -> Column:
    """Assign ``test`` or ``train`` by hashing the seed and ``game_id``, independently of the other rows."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie within 0..1, not at {test_share}")
    bucket = pmod(
        xxhash64(lit(seed).cast("long"), col("game_id").cast("long")),
        lit(_HASH_BUCKETS),
    )
    return when(bucket < test_share * _HASH_BUCKETS, "test").otherwise("train")


def validation_flag(
    matches: DataFrame, validation_share: float, seed: int = DEFAULT_SEED
) -> Column:
    """Flag training matches for grid search validation. The lowest and highest ids are always in different sets."""
    min_id, max_id = matches.agg(F.min("game_id"), F.max("game_id")).first()
    # Reusing the train/test split's seed would select no training matches for validation.
    is_sampled = holdout_role(validation_share, ~seed) == "test"
    return (is_sampled | (col("game_id") == max_id)) & (col("game_id") != min_id)


def holdout_split(
    matches: DataFrame, test_share: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Split finished matches into train and test sets, returning ``game_id, outcome, role``."""
    return get_finished_matches(matches).withColumn(
        "role", holdout_role(test_share, seed)
    )


def leave_team_out_folds(matches: DataFrame) -> DataFrame:
    """Build a fold per team from its country's finished matches: ``test`` if the team played, else ``train``."""
    finished = get_finished_matches(
        matches, "country_id", match_team_ids().alias("teams")
    ).filter("country_id IS NOT NULL")
    folds = finished.select(
        "country_id", explode("teams").alias("held_out_team")
    ).distinct()
    role = when(array_contains("teams", col("held_out_team")), "test").otherwise(
        "train"
    )
    fold_matches = join_lookup(
        finished, folds, ["country_id"], folds.count(), spread_by=col("game_id")
    )
    return fold_matches.select(
        "country_id", "held_out_team", "game_id", role.alias("role")
    )


def earlier_match_folds(matches: DataFrame) -> DataFrame:
    """For each dated match, return the count, outcome counts and latest date of its country's earlier finished matches."""
    dated_matches = matches.select(
        col("id").alias("game_id"),
        "country_id",
        parse_timestamp(col("date")).alias("match_date"),
        recorded_outcome().alias("outcome"),
    ).dropna(subset=["country_id", "match_date"])
    outcome_counts = {
        f"n_{name}": Measure((col("outcome") == outcome).cast("long"), F.sum)
        for name, outcome in zip(OUTCOME_NAMES, OUTCOMES, strict=True)
    }
    measures = {**outcome_counts, "last_train_date": Measure(col("match_date"), F.max)}
    probes = dated_matches.drop("outcome")
    history = dated_matches.filter("outcome IS NOT NULL")
    history_stats = aggregate_before(
        probes, history, "country_id", "match_date", "match_date", measures, hot_rows=0
    )
    train_size = sum(map(col, outcome_counts)).alias("n_train")
    return history_stats.fillna(0, list(outcome_counts)).select(
        "game_id", "match_date", train_size, *measures
    )

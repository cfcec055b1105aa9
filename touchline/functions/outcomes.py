"""Expressions for match outcomes and outcome forecasts. Arguments are column names or SQL expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, when

from touchline.functions.normal import normal_cdf
from touchline.vocabulary import DRAW, LOSS, OUTCOMES, PROBABILITY_COLUMNS, WIN


def outcome_from_goals(home_goals: str, away_goals: str) -> Column:
    """Return win, draw or loss for the home team, or null if either goal count is null."""
    return expr(f"int({home_goals} > {away_goals}) - int({home_goals} < {away_goals})")


def recorded_outcome() -> Column:
    """Return the outcome from a match's recorded score, or null if the score is missing."""
    return outcome_from_goals("home_team_goal", "away_team_goal")


def matrix_label() -> Column:
    """Return the non-null label for the feature matrix. A missing outcome is labelled as a loss."""
    return coalesce(recorded_outcome(), lit(LOSS))


def outcome_from_latent(latent: str, lower: str, upper: str) -> Column:
    """Return the class whose interval contains the latent score. This may differ from the most probable class."""
    return expr(
        f"CASE WHEN {latent} < {lower} THEN {LOSS} WHEN {latent} >= {upper} THEN {WIN} ELSE {DRAW} END"
    )


def outcome_probabilities(
    latent: str, lower: str, upper: str, stddev: str | float
) -> dict[str, Column]:
    """Return the three probability columns for a latent score with normal noise of the given standard deviation."""
    loss = normal_cdf(f"({lower} - ({latent})) / double({stddev})")
    win = normal_cdf(f"({latent} - ({upper})) / double({stddev})")
    return dict(
        zip(
            PROBABILITY_COLUMNS,
            (loss, greatest(1.0 - loss - win, lit(0.0)), win),
            strict=True,
        )
    )


def with_predictions(scores: DataFrame) -> DataFrame:
    """Add the predicted class and probabilities from ``latent``, ``spread`` and the ``lower`` and ``upper`` cutoffs."""
    input_cols = ("latent", "lower", "upper")
    return scores.withColumns(
        {
            "predicted_outcome": outcome_from_latent(*input_cols),
            **outcome_probabilities(*input_cols, "spread"),
        }
    )


def likeliest_outcome() -> Column:
    """Return the class with the highest probability, breaking ties in favour of the lowest class."""
    loss, draw, win = map(col, PROBABILITY_COLUMNS)
    return (
        when((loss >= draw) & (loss >= win), LOSS)
        .when(draw >= win, DRAW)
        .otherwise(WIN)
    )


def brier_score(label: str | int = "true_outcome") -> Column:
    """Return a forecast's squared error summed over the three classes, from 0 (best) to 2 (worst)."""
    classes = zip(PROBABILITY_COLUMNS, OUTCOMES, strict=True)
    return expr(
        " + ".join(
            f"pow({name} - double({label} = {outcome}), 2)" for name, outcome in classes
        )
    )

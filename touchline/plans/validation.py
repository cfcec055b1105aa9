"""Cross-validation: refit the full model on each fold and forecast its held-out matches.

Training sets overlap, so each match has one membership flag per fold instead of being duplicated. The models
for all folds are fitted in shared passes over the data.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_overlap,
    avg,
    col,
    count_if,
    explode,
    lit,
    pmod,
    row_number,
    transform,
    when,
)

from touchline.functions.columns import array_literal
from touchline.functions.outcomes import brier_score
from touchline.functions.parsing import parse_timestamp
from touchline.models.forecasts import MinuteModels, forecast
from touchline.models.full import MinuteFit, ModelSettings, fit_minutes
from touchline.models.inputs import finished_match_inputs
from touchline.models.passes import TrainingSet
from touchline.models.team_effects import TEAM_COLUMNS, TEAM_DEVIATION, fit_team_effects
from touchline.operators.layout import collect_at_most
from touchline.operators.scoring import brier_scores
from touchline.operators.splits import match_team_ids
from touchline.plans.prediction import save_metrics
from touchline.schemas import validate_minutes
from touchline.session import run_concurrently
from touchline.sources.exports import MatchData
from touchline.vocabulary import (
    DEFAULT_COUNTRY_ID,
    MATCH_MINUTES,
    PROBABILITY_COLUMNS,
    QUARTER_HOURS,
)
from touchline.workspace import child, checkpoint_table, save_parquet

# Maximum number of models fitted in shared passes. Limits the parameter data sent to and from each task.
MODELS_AT_ONCE = 256

# Fold keys are a league's teams or calendar years, so exceeding this limit indicates a corrupt column.
MAX_FOLDS = 100_000

# Adjacent prior variances can have very similar Brier scores, so tuning uses a tighter convergence tolerance.
PRIOR_VARIANCES = (0.01, 0.1, 1.0, 10.0)
TUNING_SETTINGS = ModelSettings(tolerance=1e-8)


def _forecast_folds(
    inputs: DataFrame,
    test_folds: Column,
    trains: Callable[[Column], Column],
    minutes: Sequence[int],
    settings: ModelSettings,
) -> DataFrame:
    """Fit models per fold and forecast each match with the models of the folds in its ``test_folds`` array.

    ``trains`` maps a fold key to a predicate that is true for the matches in that fold's training set.
    """
    inputs, minutes = checkpoint_table(
        inputs.withColumn("tested_in", test_folds)
    ), validate_minutes(minutes)
    distinct_folds = inputs.select(explode("tested_in")).distinct()
    fold_keys = sorted(
        row[0] for row in collect_at_most(distinct_folds, MAX_FOLDS, "folds")
    )

    def fit_and_forecast(fold_batch: Sequence[int]) -> DataFrame:
        with TrainingSet(
            inputs, transform(array_literal(fold_batch, "BIGINT"), trains)
        ) as training_set:
            fits = fit_minutes(training_set, minutes, settings)
        models = MinuteModels.from_rows(
            (fit.saved_form() for fit in fits), settings.noise_variance
        )
        model_folds = array_literal(
            (fold_batch[fit.fold.place] for fit in fits), "BIGINT"
        )
        fold_columns = {
            "fold": model_folds[col("model_place")],
            "n_train": array_literal((fit.fold.size for fit in fits), "BIGINT")[
                col("model_place")
            ],
        }
        test_inputs = inputs.filter(
            arrays_overlap("tested_in", array_literal(fold_batch, "BIGINT"))
        )
        model_indices = F.filter(
            array_literal(range(len(fits)), "INT"),
            lambda index: array_contains("tested_in", model_folds[index]),
        )
        return forecast(test_inputs, models, model_indices).withColumns(fold_columns)

    fold_batches = list(batched(fold_keys, MODELS_AT_ONCE // len(minutes))) or [()]
    return reduce(
        DataFrame.unionByName, map(fit_and_forecast, fold_batches)
    ).withColumnRenamed("outcome", "true_outcome")


def _save_fold_results(forecasts: DataFrame, fold: str, output: str) -> DataFrame:
    saved_forecasts = save_parquet(forecasts, child(output, "forecasts"))
    save_metrics(brier_scores(saved_forecasts, fold, "minute"), child(output, "brier"))
    return saved_forecasts


def leave_team_out(
    data: MatchData,
    output: str,
    country_id: int = DEFAULT_COUNTRY_ID,
    minutes: Sequence[int] = QUARTER_HOURS,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Forecast each team's matches with models trained on the country's matches that do not involve that team.

    Writes forecasts to ``output/forecasts`` and Brier scores per team and minute to ``output/brier``.
    """
    league_data = data._replace(
        matches=data.matches.filter(col("country_id") == country_id)
    )
    inputs = finished_match_inputs(*league_data, keep=[match_team_ids().alias("teams")])
    forecasts = _forecast_folds(
        inputs,
        col("teams"),
        lambda team: ~array_contains("teams", team),
        minutes,
        settings,
    )
    columns = [
        "game_id",
        "minute",
        "n_train",
        "true_outcome",
        "predicted_outcome",
        *PROBABILITY_COLUMNS,
    ]
    return _save_fold_results(
        forecasts.select(col("fold").alias("held_out_team"), *columns),
        "held_out_team",
        output,
    )


def walk_forward(
    data: MatchData,
    output: str,
    minutes: Sequence[int] = QUARTER_HOURS,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Forecast each calendar year's matches with models trained only on earlier years.

    Writes forecasts to ``output/forecasts`` and Brier scores per year and minute to ``output/brier``.
    """
    year = col("year")
    inputs = finished_match_inputs(
        *data, keep=[F.year(parse_timestamp(col("date"))).alias("year")]
    ).filter(year.isNotNull())
    forecasts = _forecast_folds(
        inputs, array(year.cast("long")), lambda fold: year < fold, minutes, settings
    )
    columns = [
        "game_id",
        "minute",
        "year",
        "n_train",
        "true_outcome",
        "predicted_outcome",
        *PROBABILITY_COLUMNS,
    ]
    return _save_fold_results(forecasts.select(columns), "year", output)


def tune_prior(
    inputs: DataFrame,
    output: str,
    variances: Sequence[float] = PRIOR_VARIANCES,
    minutes: Sequence[int] = QUARTER_HOURS,
    folds: int = 5,
    settings: ModelSettings = TUNING_SETTINGS,
) -> DataFrame:
    """Cross-validate the prior variance of the event weights, assigning folds by ``game_id`` modulo ``folds``.

    Writes to ``output``, and returns, one row per ``minute`` and ``prior_variance`` with the forecast count ``n`` and
    the ``brier`` score. ``chosen`` flags the best score for each minute, with ties broken by the smallest variance.
    """
    if folds < 2 or not variances:
        raise ValueError("tuning needs at least two folds and one variance")
    inputs, test_fold = checkpoint_table(inputs.filter("outcome IS NOT NULL")), pmod(
        "game_id", lit(folds)
    )

    def evaluate_variance(variance: float) -> DataFrame:
        trial_settings = replace(settings, weight_variance=variance)
        forecasts = _forecast_folds(
            inputs,
            array(test_fold),
            lambda fold: test_fold != fold,
            minutes,
            trial_settings,
        )
        return brier_scores(
            forecasts.withColumn("prior_variance", lit(float(variance))),
            "minute",
            "prior_variance",
        )

    scores = reduce(
        DataFrame.union,
        run_concurrently(
            inputs.sparkSession, evaluate_variance, sorted(set(variances))
        ),
    )
    rank = row_number().over(
        Window.partitionBy("minute").orderBy("brier", "prior_variance")
    )
    return save_parquet(scores.withColumn("chosen", rank == 1), output)


def load_best_priors(spark: SparkSession, path: str) -> dict[int, float]:
    """Load the variance :func:`tune_prior` selected for each minute, for use as ``weight_variances`` in training."""
    best_priors = (
        spark.read.parquet(path).filter("chosen").select("minute", "prior_variance")
    )
    return dict(collect_at_most(best_priors, MATCH_MINUTES, "chosen priors"))


def compare_team_effects(
    data: MatchData,
    output: str,
    minutes: Sequence[int] = QUARTER_HOURS,
    team_deviation: float = TEAM_DEVIATION,
    folds: int = 5,
    settings: ModelSettings = TUNING_SETTINGS,
) -> DataFrame:
    """Cross-validate the lineup-strength and team-effects models, assigning folds by ``game_id`` modulo ``folds``.

    Writes to ``output/brier``, and returns, one row per ``model`` and ``minute`` with the held-out forecast count
    ``n``, the out-of-sample ``test_brier`` and the in-sample ``train_brier`` across all folds. A gap between the two
    scores indicates overfitting. Team effects per fold and minute are written to ``output/effects``.
    """
    if folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    inputs = checkpoint_table(finished_match_inputs(*data, keep=TEAM_COLUMNS))
    test_fold = pmod("game_id", lit(folds))
    spark = inputs.sparkSession
    train_mask = array(*(test_fold != fold for fold in range(folds)))

    def score_models(
        model_name: str, fits: Sequence[MinuteFit], models: MinuteModels
    ) -> DataFrame:
        is_held_out = (
            test_fold
            == array_literal((fit.fold.place for fit in fits), "INT")[
                col("model_place")
            ]
        )
        return (
            forecast(inputs, models)
            .groupBy(lit(model_name).alias("model"), "minute")
            .agg(
                count_if(is_held_out).alias("n"),
                avg(when(~is_held_out, brier_score("outcome"))).alias("train_brier"),
                avg(when(is_held_out, brier_score("outcome"))).alias("test_brier"),
            )
        )

    def evaluate_strength_model() -> DataFrame:
        with TrainingSet(inputs, train_mask) as training_set:
            fits = fit_minutes(training_set, minutes, settings)
        models = MinuteModels.from_rows(
            (fit.saved_form() for fit in fits), settings.noise_variance
        )
        return score_models("strength", fits, models)

    def evaluate_team_effects_model() -> DataFrame:
        fits, models = fit_team_effects(
            inputs, train_mask, minutes, team_deviation, settings
        )
        save_parquet(
            models.effects_table(spark, [fit.fold.place for fit in fits]),
            child(output, "effects"),
        )
        return score_models("team_effects", fits, models)

    scores = reduce(
        DataFrame.union,
        run_concurrently(
            spark,
            lambda evaluate: evaluate(),
            (evaluate_strength_model, evaluate_team_effects_model),
        ),
    )
    return save_parquet(scores.filter("n > 0"), child(output, "brier"))

"""Holdout trials: train the Bayesian model and its baselines on one split and test them on the rest."""

import logging
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from touchline.functions.outcomes import likeliest_outcome
from touchline.models.forecasts import MinuteModels, forecast
from touchline.models.forest import ForestSettings, random_forest
from touchline.models.full import ModelSettings, fit_minutes
from touchline.models.passes import TrainingSet
from touchline.models.svm import SvmSettings, linear_svm, radial_svm
from touchline.operators.scoring import brier_scores, class_metrics
from touchline.operators.splits import DEFAULT_SEED, TEST_FRACTION, holdout_role
from touchline.plans.prediction import save_metrics
from touchline.session import create_local_dataframe, run_concurrently
from touchline.vocabulary import PROBABILITY_COLUMNS, QUARTER_HOURS
from touchline.workspace import child, checkpoint_table, save_parquet

log = logging.getLogger(__name__)

MODEL_NAMES = ("bayesian", "probit_glm", "linear_svm", "radial_svm", "random_forest")

# The plain probit has a ridge penalty in place of the prior that links minutes. Running counts are nearly
# collinear and may outnumber the matches, so without any penalty it would have no finite solution.
PROBIT_GLM_SETTINGS = ModelSettings(
    correlation=0.0, weight_variance=0.1, strength_variance=100.0
)

BASELINE_PREDICTIONS_SCHEMA = (
    "model string, game_id long, minute int, role string, true_outcome int, predicted_outcome int, "
    + ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)
)


def evaluate_baselines(
    inputs: DataFrame,
    output: str,
    models: Sequence[str] = MODEL_NAMES,
    minutes: Sequence[int] = QUARTER_HOURS,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> tuple[DataFrame, DataFrame]:
    """Every model's predictions for all finished matches, and its test metrics per minute and class.

    Below ``output`` go the ``split``, the ``predictions``, the test ``class_metrics`` and ``brier`` scores,
    the forest's ``grid_search`` and each support vector model's ``cost_search``. Scalers and tuning see training
    matches only. Support vector models give no probabilities.

    Nothing is predicted unless the training matches have all three outcomes.
    """
    unknown = sorted(set(models) - set(MODEL_NAMES))
    if unknown:
        raise ValueError(f"unknown models {unknown}; choose from {MODEL_NAMES}")
    spark = inputs.sparkSession
    split = checkpoint_table(
        inputs.filter("outcome IS NOT NULL").withColumn(
            "role", holdout_role(test_share, seed)
        )
    )
    save_parquet(split.select("game_id", "outcome", "role"), child(output, "split"))

    def probit(settings: ModelSettings) -> DataFrame:
        fits = fit_minutes(training, minutes, settings)
        return forecast(split, MinuteModels.from_rows(fit.saved_form() for fit in fits))

    def tuned_forest() -> DataFrame:
        forecasts, search = random_forest(
            training, split, minutes, ForestSettings(seed=seed)
        )
        save_metrics(search.coalesce(1), child(output, "grid_search"))
        return forecasts

    def tuned_svm(fit: Callable) -> DataFrame:
        classes, search = fit(training, split, minutes, SvmSettings(seed=seed))
        save_metrics(search.coalesce(1), child(output, "cost_search", fit.__name__))
        return classes

    contenders = {
        "bayesian": lambda: probit(ModelSettings()),
        "probit_glm": lambda: probit(PROBIT_GLM_SETTINGS).withColumn(
            "predicted_outcome", likeliest_outcome()
        ),
        "linear_svm": lambda: tuned_svm(linear_svm),
        "radial_svm": lambda: tuned_svm(radial_svm),
        "random_forest": tuned_forest,
    }
    with TrainingSet(split.filter("role = 'train'")) as training:
        entries = run_concurrently(
            spark,
            lambda name: contenders[name]().withColumns(
                {"model": lit(name), "true_outcome": col("outcome")}
            ),
            dict.fromkeys(models) if training.folds else (),
        )
    blank = create_local_dataframe(spark, [], BASELINE_PREDICTIONS_SCHEMA)
    together = reduce(
        lambda rows, more: rows.unionByName(more, allowMissingColumns=True),
        entries,
        blank,
    )
    predictions = save_parquet(
        together.select(blank.columns), child(output, "predictions")
    )

    is_test = col("role") == "test"
    # Training rows lose their result instead of being dropped, so that an empty test set gives zero counts.
    tested = predictions.withColumn("true_outcome", when(is_test, col("true_outcome")))
    reports = {
        "class_metrics": class_metrics(tested, "model", "minute"),
        "brier": brier_scores(
            predictions.filter(is_test).dropna(subset=list(PROBABILITY_COLUMNS)),
            "model",
            "minute",
        ),
    }
    metrics, _ = run_concurrently(
        spark, lambda name: save_metrics(reports[name], child(output, name)), reports
    )
    log.info("the test metrics of %s are saved below %s", ", ".join(models), output)
    return predictions, metrics

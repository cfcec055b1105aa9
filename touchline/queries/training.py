"""Queries that fit, sample, validate and compare models."""

from pyspark.sql import DataFrame, SparkSession

from touchline.models import compact, full
from touchline.models.inputs import finished_match_inputs, build_model_inputs
from touchline.models.passes import TrainingSet
from touchline.operators.chains import summarise_draws
from touchline.plans import posteriors, sheets, validation
from touchline.plans.baselines import evaluate_baselines
from touchline.plans.end_to_end import ForecastRun
from touchline.plans.training import train_models
from touchline.schemas import MODEL_DRAWS_SCHEMA
from touchline.sources.exports import read_match_data
from touchline.sources.tables import read_table
from touchline.vocabulary import PROBABILITY_COLUMNS
from touchline.workspace import checkpoint_table, new_scratch_path


def _inputs(spark: SparkSession, folder: str) -> DataFrame:
    return finished_match_inputs(*read_match_data(spark, folder))


def train_minute_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the 90 full models and return each minute's weights and cutoffs."""
    models_df = train_models(_inputs(spark, folder), new_scratch_path(spark, "models"))
    return models_df.select("minute", "n_train", "beta_mean", "delta_mean")


def fit_ordered_probit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the compact model for every minute and return parameter estimates and standard errors."""
    with TrainingSet(checkpoint_table(_inputs(spark, folder))) as training_set:
        return compact.estimate_parameters(training_set)


def event_effects_by_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the effect of each event type on the match outcome, by minute and side."""
    with TrainingSet(checkpoint_table(_inputs(spark, folder))) as training_set:
        return full.event_effects(training_set)


def sample_posterior(spark: SparkSession, folder: str) -> DataFrame:
    """Draw and save 1,000 posterior samples of the compact model at each 15-minute mark."""
    path = new_scratch_path(spark, "draws")
    with TrainingSet(checkpoint_table(_inputs(spark, folder))) as training_set:
        compact.draw_parameters(training_set).coalesce(1).write.parquet(path)
    return spark.read.schema(MODEL_DRAWS_SCHEMA).parquet(path)


def weight_credible_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the posterior mean and 95% credible interval of every weight at each 15-minute mark."""
    return summarise_draws(compact.unpivot_draws(sample_posterior(spark, folder)))


def full_model_uncertainty(spark: SparkSession, folder: str) -> DataFrame:
    """Save the 90 full models with their covariances and forecast every match, including parameter uncertainty."""
    inputs_df = checkpoint_table(build_model_inputs(*read_match_data(spark, folder)))
    path = new_scratch_path(spark, "posteriors")
    posteriors.train_posteriors(inputs_df, path)
    return posteriors.forecast_with_posteriors(spark, path, inputs_df)


def match_case_study(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each country's latest match with credible intervals, using models trained on earlier matches."""
    return posteriors.study_matches(read_match_data(spark, folder))


def tune_prior(spark: SparkSession, folder: str) -> DataFrame:
    """Compare four prior variances by cross-validated Brier score at each 15-minute mark and identify the best."""
    return validation.tune_prior(
        _inputs(spark, folder), new_scratch_path(spark, "priors")
    )


def team_effects_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether per-team effects outperform lineup strengths on held-out matches or only overfit."""
    return validation.compare_team_effects(
        read_match_data(spark, folder), new_scratch_path(spark, "team-effects")
    )


def sheets_to_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a pipeline on the raw feature sheets, save and reload it, and return its half-time forecasts."""
    return sheets.train_and_forecast(
        read_table(spark, folder, "feature_sheets"), new_scratch_path(spark, "sheets")
    )


def leave_team_out_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast the default country's matches using leave-one-team-out cross-validation."""
    return validation.leave_team_out(
        read_match_data(spark, folder), new_scratch_path(spark, "leave-team-out")
    )


def walk_forward_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each year's matches using models trained on the preceding years."""
    return validation.walk_forward(
        read_match_data(spark, folder), new_scratch_path(spark, "backtest")
    )


def _run_baseline(spark: SparkSession, folder: str, model_name: str) -> DataFrame:
    predictions_df, _ = evaluate_baselines(
        _inputs(spark, folder), new_scratch_path(spark, model_name), [model_name]
    )
    return predictions_df.drop("model")


def baseline_probit_glm(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecasts from a plain ordered probit, without the prior that correlates weights across minutes."""
    return _run_baseline(spark, folder, "probit_glm")


def baseline_linear_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Return class predictions from a linear support vector classifier."""
    return _run_baseline(spark, folder, "linear_svm").drop(*PROBABILITY_COLUMNS)


def baseline_radial_svm(spark: SparkSession, folder: str) -> DataFrame:
    """Return class predictions from a support vector classifier with a Gaussian (RBF) kernel."""
    return _run_baseline(spark, folder, "radial_svm").drop(*PROBABILITY_COLUMNS)


def baseline_random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecasts from a random forest tuned by grid search."""
    return _run_baseline(spark, folder, "random_forest")


def compare_with_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Return test-set sensitivity and specificity for the Bayesian model and all four baselines on the same split."""
    _, metrics_df = evaluate_baselines(
        _inputs(spark, folder), new_scratch_path(spark, "comparison")
    )
    return metrics_df.drop("f1", "f1_precision")


def archive_to_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on the default country's XML logs and return the training and test forecasts."""
    pipeline = ForecastRun(spark, folder, new_scratch_path(spark, "run"))
    pipeline.run()
    return pipeline.forecasts()

"""Run a batch job from the command line. Spark's settings come from ``spark-submit`` or its defaults."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from touchline.models.compact import CompactSettings, draw_parameters
from touchline.models.full import ModelSettings
from touchline.models.passes import TrainingSet
from touchline.models.team_effects import TEAM_DEVIATION
from touchline.operators.periods import compute_period_impact, assign_event_periods
from touchline.operators.splits import DEFAULT_SEED, TEST_FRACTION
from touchline.plans import (
    baselines,
    end_to_end,
    extraction,
    posteriors,
    prediction,
    training,
    validation,
)
from touchline.plans.preprocessing import prepare_features, read_model_inputs
from touchline.plans.sheets import train_and_forecast
from touchline.session import build_session
from touchline.sources.exports import read_match_data
from touchline.sources.tables import read_tables
from touchline.vocabulary import (
    ALL_MINUTES,
    DEFAULT_COUNTRY_ID,
    HALF_TIME,
    QUARTER_HOURS,
)
from touchline.workspace import child, checkpoint_table, exists, save_parquet

ARCHIVE_HELP = "a SQLite file, a folder of them, or a folder of Parquet tables"
MATCH_DATA_HELP = "a folder that the extract job wrote, or a folder of Parquet tables"
FEATURES_HELP = "a folder that the preprocess or the extract job wrote, or a folder of Parquet tables"


def _build_settings(kind: type, options: argparse.Namespace):
    return kind(**{field.name: getattr(options, field.name) for field in fields(kind)})


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """write one country's incidents, matches, players, ratings and teams as CSV"""
    extraction.export_league(spark, options.source, options.output, options.country)


def preprocess(spark: SparkSession, options: argparse.Namespace) -> None:
    """build, clean, scale and save the wide feature matrix"""
    data = read_match_data(spark, options.source, line_breaks=options.line_breaks)
    prepare_features(data, options.output, options.impute, options.strict)


def train(spark: SparkSession, options: argparse.Namespace) -> None:
    """fit and save one model per minute, keeping those already saved"""
    inputs = read_model_inputs(spark, options.source)
    settings = _build_settings(ModelSettings, options)
    priors = options.priors and validation.load_best_priors(spark, options.priors)
    training.train_models(
        inputs,
        options.output,
        settings,
        options.minutes,
        options.test_share,
        options.seed,
        priors,
    )


def tune(spark: SparkSession, options: argparse.Namespace) -> None:
    """choose each minute's prior variance of the event weights by cross-validation"""
    inputs = read_model_inputs(spark, options.source)
    validation.tune_prior(
        inputs, options.output, options.variances, options.minutes, options.folds
    )


def sample(spark: SparkSession, options: argparse.Namespace) -> None:
    """save draws from the exact posterior of the compact models"""
    with TrainingSet(
        checkpoint_table(read_model_inputs(spark, options.source))
    ) as matches:
        draws = draw_parameters(
            matches,
            options.minutes,
            options.draws,
            settings=_build_settings(CompactSettings, options),
        )
    save_parquet(draws, options.output)


def uncertainty(spark: SparkSession, options: argparse.Namespace) -> None:
    """save the full models with their covariances, and forecasts that carry this uncertainty"""
    inputs = read_model_inputs(spark, options.source)
    models = child(options.output, "posteriors")
    posteriors.train_posteriors(inputs, models, minutes=options.minutes)
    save_parquet(
        posteriors.forecast_with_posteriors(spark, models, inputs),
        child(options.output, "forecasts"),
    )


def study(spark: SparkSession, options: argparse.Namespace) -> None:
    """forecast chosen matches, with credible intervals, from the matches before them"""
    data = read_match_data(spark, options.source, ["country_id"])
    save_parquet(
        posteriors.study_matches(data, options.matches, minutes=options.minutes),
        options.output,
    )


def predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """forecast every match and minute with saved models"""
    inputs = read_model_inputs(spark, options.source)
    prediction.predict(
        training.load_models(spark, options.models), inputs, options.output
    )


def evaluate(spark: SparkSession, options: argparse.Namespace) -> None:
    """score forecasts against final results"""
    if exists(spark, child(options.forecasts, prediction.PREDICTIONS_FOLDER)):
        forecasts = prediction.read_predictions(spark, options.forecasts)
    else:
        forecasts = spark.read.parquet(options.forecasts)
    prediction.evaluate(
        forecasts, read_match_data(spark, options.source).matches, options.output
    )


def compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """train and test the Bayesian model and its baselines on one split"""
    inputs = read_model_inputs(spark, options.source)
    baselines.evaluate_baselines(
        inputs,
        options.output,
        options.models,
        options.minutes,
        options.test_share,
        options.seed,
    )


def leave_team_out(spark: SparkSession, options: argparse.Namespace) -> None:
    """forecast each team's matches with models that never saw that team"""
    data = read_match_data(spark, options.source, ["country_id"])
    settings = _build_settings(ModelSettings, options)
    validation.leave_team_out(
        data, options.output, options.country, options.minutes, settings
    )


def backtest(spark: SparkSession, options: argparse.Namespace) -> None:
    """forecast each year's matches with models of the years before"""
    data = read_match_data(spark, options.source)
    settings = _build_settings(ModelSettings, options)
    validation.walk_forward(data, options.output, options.minutes, settings)


def team_effects(spark: SparkSession, options: argparse.Namespace) -> None:
    """cross-validate one effect per team against the lineup strengths"""
    data = read_match_data(spark, options.source)
    validation.compare_team_effects(
        data, options.output, options.minutes, options.team_deviation
    )


def sheets(spark: SparkSession, options: argparse.Namespace) -> None:
    """fit and save gap filling, scaling and a model as one pipeline, and forecast a feature table with it"""
    train_and_forecast(
        spark.read.parquet(options.source), options.output, options.minute
    )


def periods(spark: SparkSession, options: argparse.Namespace) -> None:
    """place every counted event in its period of play, and show what stoppage time did to each match"""
    placed = assign_event_periods(
        *read_tables(spark, options.source, "incidents", "match_details", "match_clock")
    )
    save_parquet(
        compute_period_impact(save_parquet(placed, child(options.output, "events"))),
        child(options.output, "impact"),
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """run all stages from the archive to evaluated forecasts, skipping finished ones"""
    scope = (options.country, options.test_share, options.seed, tuple(options.minutes))
    settings = _build_settings(ModelSettings, options)
    end_to_end.ForecastRun(spark, options.source, options.output, *scope, settings).run(
        options.stage
    )


def build_parser() -> argparse.ArgumentParser:
    """The command line: a job, its source, its output folder and its options."""
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__)
    jobs = parser.add_subparsers(required=True, metavar="job")
    shared = {
        "country": {"type": int, "help": "the id of the country and its league"},
        "minutes": {"type": int, "nargs": "+", "help": "the match minutes to model"},
        "test_share": {"type": float, "help": "the share of matches to hold out"},
        "seed": {"type": int, "help": "picks the matches to hold out"},
    }

    def add(
        job: Callable, source: str, *settings: type, **defaults
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        command.add_argument("source", help=source)
        command.add_argument("output", help="the folder to write to")
        for name, default in defaults.items():
            command.add_argument(
                f"--{name.replace('_', '-')}", default=default, **shared[name]
            )
        for field in (field for kind in settings for field in fields(kind)):
            flag = f"--{field.name.replace('_', '-')}"
            command.add_argument(
                flag,
                type=field.type,
                default=field.default,
                help="default: %(default)g",
            )
        return command

    holdout = {"test_share": TEST_FRACTION, "seed": DEFAULT_SEED}
    add(extract, ARCHIVE_HELP, country=DEFAULT_COUNTRY_ID)
    cleaning = add(preprocess, MATCH_DATA_HELP)
    cleaning.add_argument(
        "--impute", default="mean", choices=["mean", "median", "approx_median", "zero"]
    )
    cleaning.add_argument(
        "--strict", action="store_true", help="fail on events with no minute"
    )
    one_line = "promise that no CSV field holds a line break, so that one large file is read in parallel"
    cleaning.add_argument(
        "--no-line-breaks", dest="line_breaks", action="store_false", help=one_line
    )
    fitting = add(
        train,
        FEATURES_HELP,
        ModelSettings,
        minutes=ALL_MINUTES,
        test_share=0.0,
        seed=DEFAULT_SEED,
    )
    fitting.add_argument("--priors", help="the tune job's output")
    tuning = add(tune, FEATURES_HELP, minutes=QUARTER_HOURS)
    tuning.add_argument(
        "--variances", type=float, nargs="+", default=validation.PRIOR_VARIANCES
    )
    tuning.add_argument("--folds", type=int, default=5)
    add(sample, FEATURES_HELP, CompactSettings, minutes=QUARTER_HOURS).add_argument(
        "--draws", type=int, default=1_000
    )
    add(uncertainty, FEATURES_HELP, minutes=ALL_MINUTES)
    cases = add(study, MATCH_DATA_HELP, minutes=ALL_MINUTES)
    cases.add_argument(
        "--matches",
        type=int,
        nargs="+",
        help="match ids; by default each country's latest",
    )
    add(predict, FEATURES_HELP).add_argument(
        "--models", required=True, help="a table of saved models"
    )
    add(evaluate, MATCH_DATA_HELP).add_argument(
        "--forecasts", required=True, help="the predict job's output, or Parquet"
    )
    trial = add(compare, FEATURES_HELP, minutes=QUARTER_HOURS, **holdout)
    trial.add_argument(
        "--models",
        nargs="+",
        default=baselines.MODEL_NAMES,
        choices=baselines.MODEL_NAMES,
    )
    add(
        leave_team_out,
        MATCH_DATA_HELP,
        ModelSettings,
        country=DEFAULT_COUNTRY_ID,
        minutes=QUARTER_HOURS,
    )
    add(backtest, MATCH_DATA_HELP, ModelSettings, minutes=QUARTER_HOURS)
    effects = add(team_effects, MATCH_DATA_HELP, minutes=QUARTER_HOURS)
    effects.add_argument(
        "--team-deviation",
        type=float,
        default=TEAM_DEVIATION,
        help="of each team's prior",
    )
    add(sheets, "a Parquet table of feature sheets").add_argument(
        "--minute", type=int, default=HALF_TIME
    )
    add(periods, "a folder of Parquet tables, with the match clock")
    stages = add(
        run,
        ARCHIVE_HELP,
        ModelSettings,
        country=DEFAULT_COUNTRY_ID,
        minutes=ALL_MINUTES,
        **holdout,
    )
    stages.add_argument(
        "--stage", choices=end_to_end.STAGES, help="run only this stage"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse the command line and run its job."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("touchline").setLevel(logging.INFO)
    options.job(SparkSession.getActiveSession() or build_session(), options)


if __name__ == "__main__":
    main()

"""Tests for held-out accuracy and data leakage in holdout evaluation, leave-team-out validation and backtesting."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, when

from tests import brute_force
from tests.builders import simulate_league
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from touchline.models.full import ModelSettings
from touchline.models.inputs import finished_match_inputs
from touchline.models.passes import TrainingSet
from touchline.models.svm import SvmSettings, linear_svm, radial_svm
from touchline.operators.splits import holdout_role
from touchline.plans import validation
from touchline.plans.baselines import MODEL_NAMES, evaluate_baselines
from touchline.queries import shared_sql as sql
from touchline.queries import training
from touchline.sources.exports import read_match_data
from touchline.vocabulary import PROBABILITY_COLUMNS, QUARTER_HOURS

MINUTE = 10
PRECISE_SETTINGS = ModelSettings(tolerance=1e-10)


@pytest.fixture(scope="module")
def inputs(spark):
    return simulate_league(1_500, seed=6, minutes=12).inputs(spark)


@pytest.fixture(scope="module")
def trial(inputs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("trial")
    return output_dir, *evaluate_baselines(
        inputs, str(output_dir), minutes=[2, MINUTE], test_share=0.3
    )


def test_every_model_beats_majority_class_on_held_out_matches(trial):
    _, predictions, _ = trial
    test_df = predictions.filter("role = 'test'")
    class_counts = test_df.groupBy("true_outcome").count().collect()
    majority_accuracy = max(row["count"] for row in class_counts) / sum(
        row["count"] for row in class_counts
    )
    accuracy_expr = avg((col("predicted_outcome") == col("true_outcome")).cast("int"))
    accuracy = {
        row[:2]: row[2]
        for row in test_df.groupBy("model", "minute").agg(accuracy_expr).collect()
    }
    for model in MODEL_NAMES:
        assert accuracy[model, MINUTE] > max(
            majority_accuracy + 0.2, accuracy[model, 2]
        ), model


def test_probabilities_are_valid_and_baselines_predict_most_likely_class(trial):
    _, predictions, _ = trial
    assert collect_sorted_rows(predictions.groupBy("model").count()) == [
        (model, 3_000) for model in sorted(MODEL_NAMES)
    ]
    for row in predictions.filter("model IN ('probit_glm', 'random_forest')").collect():
        probabilities = [row[name] for name in PROBABILITY_COLUMNS]
        assert min(probabilities) >= 0 and sum(probabilities) == pytest.approx(1)
        assert row.predicted_outcome == probabilities.index(max(probabilities)) - 1


def test_evaluation_saves_split_metrics_and_grid_search(spark, trial):
    output_dir, predictions, metrics = trial
    split = spark.read.parquet(str(output_dir / "split"))
    assert collect_sorted_rows(split) == collect_sorted_rows(
        predictions.select("game_id", "true_outcome", "role").distinct()
    )
    assert collect_sorted_rows(metrics.selectExpr("tp + fp + fn + tn").distinct()) == [
        (split.filter("role = 'test'").count(),)
    ]
    assert spark.read.json(str(output_dir / "brier")).count() == 3 * 2
    search = spark.read.json(str(output_dir / "grid_search")).filter(
        col("minute") == MINUTE
    )
    assert [row.chosen for row in search.sort("validation_brier").collect()] == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    ("model", "searched"), [("linear_svm", [MINUTE]), ("radial_svm", [2, MINUTE])]
)
def test_svm_selects_cost_with_best_validation_accuracy(spark, trial, model, searched):
    search = spark.read.json(str(trial[0] / "cost_search" / model))
    for minute in searched:
        ranked = (
            search.filter(col("minute") == minute)
            .sort(desc("validation_accuracy"), "cost")
            .collect()
        )
        assert [row.chosen for row in ranked] == [True, False, False]
    assert search.select("validation_accuracy").distinct().count() > len(searched)


@pytest.mark.parametrize("fit", [linear_svm, radial_svm])
def test_svm_predicts_with_selected_cost(inputs, fit):
    with TrainingSet(inputs) as training_set:
        tuned, search = fit(
            training_set, inputs, [MINUTE], SvmSettings(costs=(1e-7, 1.0))
        )
        fixed, _ = fit(training_set, inputs, [MINUTE], SvmSettings(costs=(1.0,)))
    assert collect_sorted_rows(search, "cost", "chosen") == [(1e-7, False), (1.0, True)]
    assert collect_sorted_rows(tuned) == collect_sorted_rows(fixed)


def test_held_out_labels_do_not_leak_into_predictions(inputs, trial, tmp_path):
    flipped_test_labels = when(holdout_role(0.3) == "test", -col("outcome")).otherwise(
        col("outcome")
    )
    rerun_predictions, _ = evaluate_baselines(
        inputs.withColumn("outcome", flipped_test_labels),
        str(tmp_path),
        minutes=[2, MINUTE],
        test_share=0.3,
    )
    assert_same_table(
        rerun_predictions.drop("true_outcome").toArrow(),
        trial[1].drop("true_outcome").toArrow(),
    )
    searches = (
        inputs.sparkSession.read.json(str(folder / "cost_search" / "*"))
        for folder in (tmp_path, trial[0])
    )
    assert_same_table(*(search.toArrow() for search in searches))


def test_grid_search_runs_with_one_match_per_class(spark, inputs, tmp_path):
    one_per_class = inputs.join(
        inputs.groupBy("outcome").agg(F.min("game_id").alias("game_id")),
        ["outcome", "game_id"],
    )
    evaluate_baselines(
        one_per_class,
        str(tmp_path),
        ["random_forest", "linear_svm", "radial_svm"],
        [2],
        test_share=0.0,
    )
    assert spark.read.json(str(tmp_path / "cost_search" / "*")).dropna().count() == 6
    assert spark.read.json(str(tmp_path / "grid_search")).dropna().count() == 4


@pytest.mark.parametrize(
    "query",
    [
        training.baseline_probit_glm,
        training.baseline_linear_svm,
        training.baseline_radial_svm,
        training.baseline_random_forest,
    ],
    ids=lambda query: query.__name__,
)
def test_baseline_query_predicts_every_finished_match_at_each_quarter_hour(
    spark, small_folder, query
):
    expected = [
        (row["game_id"], minute, row["outcome"])
        for row in FinishedMatchArrays(small_folder).rows
        for minute in QUARTER_HOURS
    ]
    predictions = query(spark, small_folder).filter(
        "predicted_outcome IN (-1, 0, 1) AND role IN ('train', 'test')"
    )
    assert collect_sorted_rows(
        predictions, "game_id", "minute", "true_outcome"
    ) == sorted(expected)


def test_every_model_beats_majority_class_at_minute_75_on_large_dataset(
    spark, large_folder, tmp_path
):
    predictions, _ = evaluate_baselines(
        finished_match_inputs(*read_match_data(spark, large_folder)),
        str(tmp_path),
        minutes=[75],
    )
    rows = predictions.collect()
    train_class_counts = Counter(
        row.true_outcome
        for row in rows
        if row.role == "train" and row.model == "bayesian"
    )
    assert train_class_counts.total() >= 2_000
    for model in MODEL_NAMES:
        test_rows = [row for row in rows if row.role == "test" and row.model == model]
        majority_correct = sum(
            row.true_outcome == max(train_class_counts, key=train_class_counts.get)
            for row in test_rows
        )
        assert (
            sum(row.predicted_outcome == row.true_outcome for row in test_rows)
            > majority_correct
        ), model


def test_comparison_evaluates_all_models_on_same_matches(spark, small_folder):
    metrics = training.compare_with_baselines(spark, small_folder)
    assert collect_sorted_rows(metrics.groupBy("model").count()) == [
        (model, 15) for model in sorted(MODEL_NAMES)
    ]
    ((n_test,),) = collect_sorted_rows(
        metrics.selectExpr("tp + fp + fn + tn").distinct()
    )
    assert n_test > 0


class FinishedMatchArrays:
    """Loads a folder's finished matches with SQL and exposes them as NumPy arrays."""

    def __init__(self, folder):
        self.rows = run_sql(
            folder,
            f"""WITH {sql.EVENT_COUNT_CTES}, {sql.MODELLED_GRID_CTE}, {sql.STRENGTH_CTES}
            SELECT game_id, x, home_team_strength, away_team_strength, {sql.OUTCOME_EXPR} AS outcome, country_id,
                   [home_team_api_id, away_team_api_id] AS teams, year({sql.timestamp_sql("date")}) AS year
            FROM (SELECT game_id, list(total ORDER BY minute, team_ha, type) AS x FROM modelled
                  WHERE minute <= {MINUTE} GROUP BY game_id)
            LEFT JOIN strengths USING (game_id) JOIN match_details ON id = game_id WHERE outcome NOT NULL""",
        ).to_pylist()

    def column(self, name, dtype=None):
        return np.array([row[name] for row in self.rows], dtype=dtype)

    def forecasts(self, train_mask, test_mask):
        """Return ``{game_id: (n_train, *probabilities)}`` for the test matches, or ``{}`` if training lacks an outcome class."""
        outcomes = self.column("outcome")
        if len(set(outcomes[train_mask])) < 3:
            return {}
        strengths = np.column_stack(
            [self.column(f"{side}_team_strength", float) for side in ("home", "away")]
        )
        x = np.hstack(
            [self.column("x"), brute_force.standardise(strengths, train_mask)]
        )
        mode, _ = brute_force.Posterior(
            x[train_mask], outcomes[train_mask], brute_force.full_covariance(MINUTE)
        ).mode()
        game_ids = self.column("game_id")[test_mask]
        probabilities = brute_force.predict_probabilities(x[test_mask], mode)
        return {
            game_id: (train_mask.sum(), *row)
            for game_id, row in zip(game_ids, probabilities, strict=True)
        }


def assert_forecasts(actual, fold_column, expected):
    actual = {
        (row[fold_column], row.game_id): (row.n_train, *row[-3:])
        for row in actual.collect()
    }
    assert actual.keys() == expected.keys() and actual
    np.testing.assert_allclose(
        [actual[key] for key in expected], list(expected.values()), atol=1e-4
    )


@pytest.mark.parametrize("tables", ["medium_folder", "odd_folder"])
def test_leave_team_out_excludes_held_out_team_from_training(
    spark, request, tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(validation, "MODELS_AT_ONCE", 16)
    folder = request.getfixturevalue(tables)
    matches, expected = FinishedMatchArrays(folder), {}
    league_mask = matches.column("country_id") == 1729
    for team in {team for row in matches.rows for team in row["teams"]} - {None}:
        team_mask = np.array([team in row["teams"] for row in matches.rows])
        if (league_mask & team_mask).any():
            expected |= {
                (team, game_id): row
                for game_id, row in matches.forecasts(
                    league_mask & ~team_mask, league_mask & team_mask
                ).items()
            }
    actual = validation.leave_team_out(
        read_match_data(spark, folder), str(tmp_path), 1729, [MINUTE], PRECISE_SETTINGS
    )
    assert_forecasts(actual, "held_out_team", expected)
    assert spark.read.json(str(tmp_path / "brier")).count() == len(
        {team for team, _ in expected}
    )


def test_walk_forward_trains_only_on_earlier_years(spark, medium_folder, tmp_path):
    matches, expected = FinishedMatchArrays(medium_folder), {}
    years = matches.column("year", float)
    for year in set(years[~np.isnan(years)]):
        expected |= {
            (year, game_id): row
            for game_id, row in matches.forecasts(years < year, years == year).items()
        }
    actual = validation.walk_forward(
        read_match_data(spark, medium_folder), str(tmp_path), [MINUTE], PRECISE_SETTINGS
    )
    assert_forecasts(actual, "year", expected)
    assert spark.read.json(str(tmp_path / "brier")).count() == len(
        {year for year, _ in expected}
    )


@pytest.mark.parametrize(
    "query",
    [
        training.train_minute_models,
        training.fit_ordered_probit,
        training.event_effects_by_minute,
        training.sample_posterior,
        training.full_model_uncertainty,
        training.match_case_study,
        training.tune_prior,
        training.team_effects_validation,
        training.leave_team_out_validation,
        training.walk_forward_backtest,
        training.baseline_random_forest,
        training.compare_with_baselines,
        training.archive_to_forecasts,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, empty_folder, query):
    assert query(spark, empty_folder).isEmpty()

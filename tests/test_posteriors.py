"""Tests for predictive variance, case studies and prior tuning against single-machine reference fits."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests import brute_force
from tests.builders import simulate_league
from tests.comparing import run_sql
from touchline.models import passes
from touchline.models.full import (
    ConvergenceError,
    ModelSettings,
    fit_minutes,
    parameter_count,
)
from touchline.plans import validation
from touchline.plans.training import train_models
from touchline.queries import shared_sql as sql
from touchline.queries import training
from touchline.sources.exports import read_match_data


class MatchArrays:
    """NumPy arrays for every match in a folder that has counted events, loaded with SQL."""

    def __init__(self, folder):
        columns = run_sql(
            folder,
            f"""WITH {sql.EVENT_COUNT_CTES}, {sql.MODELLED_GRID_CTE}, {sql.STRENGTH_CTES}
            SELECT game_id, x, home_team_strength, away_team_strength, {sql.OUTCOME_EXPR} AS outcome, country_id,
                   epoch({sql.timestamp_sql("date")}) AS moment, [home_team_api_id, away_team_api_id] AS teams
            FROM (SELECT game_id, list(total ORDER BY minute, team_ha, type) AS x FROM modelled GROUP BY game_id)
            LEFT JOIN strengths USING (game_id) JOIN match_details ON id = game_id ORDER BY game_id""",
        ).to_pydict()
        (
            self.ids,
            self.counts,
            home,
            away,
            self.outcomes,
            self.countries,
            self.moments,
            self.teams,
        ) = (np.array(values, float) for values in columns.values())
        self.strengths, self.finished = np.column_stack([home, away]), ~np.isnan(
            self.outcomes
        )

    def fit(self, minute, train_mask, variance=1.0):
        """Fit on `train_mask` and return the features of all matches, the posterior mode and the covariance."""
        x = np.hstack(
            [
                self.counts[:, : 16 * minute],
                brute_force.standardise(self.strengths, train_mask),
            ]
        )
        prior = brute_force.full_covariance(minute)
        prior[:-4, :-4] *= variance
        return (
            x,
            *brute_force.Posterior(
                x[train_mask], self.outcomes[train_mask], prior
            ).mode(),
        )


@pytest.fixture(scope="module")
def sample(medium_folder):
    return MatchArrays(medium_folder)


def test_all_forecasts_use_full_model_predictive_variance(spark, medium_folder, sample):
    forecasts = (
        training.full_model_uncertainty(spark, medium_folder)
        .toArrow()
        .to_pandas()
        .sort_values("game_id")
    )
    assert len(forecasts) == 90 * len(sample.ids) and not sample.finished.all()
    for minute in (1, 40):
        x, mode, covariance = sample.fit(minute, sample.finished)
        latent = x @ mode[:-2]
        predictive_std = np.sqrt(200 + (x @ covariance[:-2, :-2] * x).sum(axis=1))
        actual = forecasts[forecasts.minute == minute]
        np.testing.assert_allclose(
            actual[["latent", "spread"]].T, [latent, predictive_std], atol=1e-3
        )
        np.testing.assert_allclose(
            actual.prob_win,
            brute_force.normal_cdf((latent - mode[-1]) / predictive_std),
            atol=1e-6,
        )


@pytest.mark.parametrize("minute", [1, 2, 7])
def test_banded_prior_precision_matches_prior_drag(minute):
    settings = ModelSettings(weight_variance=0.3, correlation=0.6, strength_variance=4)
    n_params = parameter_count(minute)
    expected = settings.prior_drag(np.eye(n_params), np.full(n_params, minute))
    np.testing.assert_allclose(settings.prior_precision(minute), expected)


def test_priors_are_scored_on_held_out_folds(spark, medium_folder, sample):
    scores = training.tune_prior(spark, medium_folder).collect()
    assert len(scores) == 20 and {row.n for row in scores} == {sample.finished.sum()}
    best = [
        min((row for row in scores if row.minute == m), key=lambda row: row.brier)
        for m in (15, 30, 45, 60, 75)
    ]
    assert sorted(row for row in scores if row.chosen) == best
    for row in (row for row in scores if row.minute == 15):
        squared_error = 0
        for fold in range(5):
            test_mask = sample.finished & (sample.ids % 5 == fold)
            x, mode, _ = sample.fit(
                15, sample.finished & ~test_mask, row.prior_variance
            )
            squared_error += (
                (
                    brute_force.predict_probabilities(x[test_mask], mode)
                    - (sample.outcomes[test_mask, None] == [-1, 0, 1])
                )
                ** 2
            ).sum()
        assert row.brier == pytest.approx(squared_error / row.n, abs=1e-5)


def test_training_uses_tuned_priors(spark, tmp_path):
    inputs = simulate_league(200, minutes=2).inputs(spark)
    validation.tune_prior(inputs, str(tmp_path / "priors"), [1e-6, 1e-5], [2], folds=2)
    best_priors = validation.load_best_priors(spark, str(tmp_path / "priors"))
    assert best_priors == {2: 1e-5}
    models = train_models(
        inputs, str(tmp_path / "models"), minutes=[1, 2], weight_variances=best_priors
    )
    default_model, tuned_model = sorted(models.collect())
    assert (
        np.abs(tuned_model.beta_mean[:-2]).max()
        < 0.01
        < np.abs(default_model.beta_mean[:-2]).max()
    )


def test_team_effects_and_strength_scores_match_reference_fits(
    spark, medium_folder, sample, tmp_path
):
    data = read_match_data(spark, medium_folder)
    minute = 15
    effect_std = 12.0
    compare = partial(
        validation.compare_team_effects, data, str(tmp_path), [minute], effect_std
    )
    scores = {row.model: row for row in compare().collect()}
    saved_effects = (
        spark.read.parquet(str(tmp_path / "effects"))
        .toPandas()
        .sort_values("team_api_id")
    )
    teams = np.unique(sample.teams[sample.finished[:, None] & ~np.isnan(sample.teams)])
    team_indicators = (sample.teams[:, :1] == teams) * 1.0 - (
        sample.teams[:, 1:] == teams
    )
    team_features = np.hstack([sample.counts[:, : 16 * minute], team_indicators])
    count_slice = slice(16 * minute)
    prior = np.diag([0.0] * 16 * minute + [effect_std**2] * len(teams) + [200**2] * 2)
    prior[count_slice, count_slice] = brute_force.full_covariance(minute)[
        count_slice, count_slice
    ]
    errors = {model: ([], []) for model in scores}
    for fold in range(5):
        train_mask, test_mask = (
            sample.finished & ((sample.ids % 5 == fold) == held_out)
            for held_out in (False, True)
        )
        mode, _ = brute_force.Posterior(
            team_features[train_mask], sample.outcomes[train_mask], prior
        ).mode()
        np.testing.assert_allclose(
            saved_effects[saved_effects.fold == fold].effect,
            mode[16 * minute : -2],
            atol=0.01,
        )
        for model, (x, params) in {
            "team_effects": (team_features, mode),
            "strength": sample.fit(minute, train_mask)[:2],
        }.items():
            squared_errors = (
                (
                    brute_force.predict_probabilities(x, params)
                    - (sample.outcomes[:, None] == [-1, 0, 1])
                )
                ** 2
            ).sum(axis=1)
            for pooled_errors, mask in zip(
                errors[model], (train_mask, test_mask), strict=True
            ):
                pooled_errors.extend(squared_errors[mask])
    for model, (train_errors, test_errors) in errors.items():
        assert scores[model][2:] == pytest.approx(
            (len(test_errors), np.mean(train_errors), np.mean(test_errors)), abs=1e-5
        )
    assert scores["team_effects"].train_brier < scores["strength"].train_brier

    with pytest.raises(ConvergenceError, match=r"minutes \[15\]"):
        compare(settings=replace(validation.TUNING_SETTINGS, max_passes=1))


def test_both_team_models_are_evaluated_on_all_finished_matches_every_15_minutes(
    spark, odd_folder
):
    scores = training.team_effects_validation(spark, odd_folder).collect()
    n_finished = MatchArrays(odd_folder).finished.sum()
    models = ("strength", "team_effects")
    assert sorted(row[:3] for row in scores) == [
        (model, minute, n_finished)
        for model in models
        for minute in (15, 30, 45, 60, 75)
    ]


def test_small_fold_avoids_coalescing_full_scan_into_one_task(spark, monkeypatch):
    monkeypatch.setattr(passes, "MOST_TASK_ROWS", 50)
    inputs = simulate_league(200, minutes=2).inputs(spark)
    with passes.TrainingSet(
        inputs, expr("array(game_id % 5 = 0, game_id % 5 != 0)")
    ) as training_set:
        monkeypatch.setattr(passes, "sum_blocks", lambda df, *args, **kwargs: df)
        fold_df = training_set.sum_fold(training_set.folds[0], None)
        assert (
            training_set.partitions,
            fold_df.rdd.getNumPartitions(),
            fold_df.count(),
        ) == (4, 1, 40)
        assert "Coalesce" not in fold_df._jdf.queryExecution().executedPlan().toString()

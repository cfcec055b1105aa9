"""Tests comparing fitted models with a single-machine Newton reference fit of the same posterior."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.builders import League, simulate_league
from touchline.models import compact, full, gaussian, passes, probit, svm
from touchline.models.features import build_feature_vectors
from touchline.models.forecasts import MinuteModels
from touchline.models.inputs import column_to_numpy
from touchline.models.passes import TrainingSet
from touchline.models.uncertainty import credible_intervals
from touchline.queries import features, training
from touchline.sources.tables import read_table
from touchline.vocabulary import MODELLED_SERIES

LEAGUE = simulate_league(400)


def full_posterior(
    league: League, minute: int, running: bool = True
) -> brute_force.Posterior:
    counts = (league.counts.cumsum(axis=1) if running else league.counts)[:, :minute]
    x = np.hstack(
        [counts.reshape(len(counts), -1), brute_force.standardise(league.strengths)]
    )
    return brute_force.Posterior(
        x, league.outcomes, brute_force.full_covariance(minute)
    )


def get_saved_parameters(fit: full.MinuteFit) -> np.ndarray:
    return np.concatenate(fit.saved_form()[1:3])


@pytest.fixture(scope="module")
def league(spark):
    with TrainingSet(LEAGUE.inputs(spark)) as training_set:
        yield training_set


def test_gaussian_functions_are_accurate_in_extreme_tails():
    z = np.linspace(-37, 37, 1_481)
    expected_cdf = brute_force.normal_cdf(z)
    np.testing.assert_allclose(gaussian.cdf(z), expected_cdf, rtol=0, atol=1e-15)
    np.testing.assert_allclose(
        gaussian.log_cdf(z), np.log(expected_cdf), rtol=1e-9, atol=1e-15
    )
    np.testing.assert_allclose(
        gaussian.quantile(expected_cdf[z < 5]), z[z < 5], rtol=0, atol=1e-6
    )


def test_tree_aggregation_combines_partial_sums(spark, monkeypatch):
    monkeypatch.setattr(passes, "FAN_IN", 2)
    total, num_rows = passes.sum_blocks(
        spark.range(0, 5_000, numPartitions=7),
        lambda block: [column_to_numpy(block, "id").sum(), block.num_rows],
        7,
    )
    assert (total, num_rows) == (sum(range(5_000)), 5_000)


def test_full_models_converge_to_posterior_mode(league):
    for fit in full.fit_minutes(league, [1, 2, 30, 90]):
        posterior = full_posterior(LEAGUE, fit.minute)
        assert fit.fold.size == 400
        assert fit.log_posterior == pytest.approx(
            posterior.value(get_saved_parameters(fit))
        )
        assert fit.log_posterior == pytest.approx(
            posterior.value(posterior.mode()[0]), abs=0.02
        )


def test_fit_is_stable_with_extreme_event_counts_in_one_match(spark):
    counts = LEAGUE.counts.copy()
    counts[0] = 100_000 * (1 + counts[1:].sum(axis=0))
    with TrainingSet(LEAGUE._replace(counts=counts).inputs(spark)) as training_set:
        assert [fit.minute for fit in full.fit_minutes(training_set, [1, 45, 90])] == [
            1,
            45,
            90,
        ]
        assert (
            compact.estimate_parameters(training_set, [1, 45, 90])
            .filter("isnan(std_error)")
            .isEmpty()
        )


def test_fit_raises_convergence_error_at_iteration_limit(league, monkeypatch):
    monkeypatch.setattr(probit, "NEWTON_PASSES", 2)
    for fit in (
        lambda: full.fit_minutes(league, [45], full.ModelSettings(max_passes=2)),
        lambda: compact.estimate_parameters(league, [45]),
        lambda: svm.linear_svm(
            league, league.rows, [45], svm.SvmSettings(max_passes=1)
        ),
    ):
        with pytest.raises(
            full.ConvergenceError, match=r"minutes \[45\] did not converge"
        ):
            fit()


def test_event_effects_and_standard_errors_match_reference(league):
    mode, covariance = full_posterior(LEAGUE, 90, running=False).mode()
    effects = np.array(
        full.event_effects(league)
        .sort("minute", "team_ha", "type")
        .select("effect", "std_error")
        .collect()
    )
    np.testing.assert_allclose(
        effects,
        np.column_stack([mode, np.sqrt(np.diag(covariance))])[:1_440],
        atol=1e-6,
    )


@pytest.mark.parametrize("deviation", [20.0, 0.5])
def test_compact_estimates_and_standard_errors_match_reference(league, deviation):
    estimates = compact.estimate_parameters(
        league, [1, 60, 89], compact.CompactSettings(weight_deviation=deviation)
    ).collect()
    parameter_names = [
        *MODELLED_SERIES,
        "home_team_strength",
        "away_team_strength",
        "delta1",
        "delta2",
    ]
    for minute in (1, 60, 89):
        x = np.hstack(
            [
                LEAGUE.counts[:, :minute].sum(axis=1),
                brute_force.standardise(LEAGUE.strengths),
            ]
        )
        mode, covariance = brute_force.Posterior(
            x, LEAGUE.outcomes, np.diag([deviation**2] * 18 + [200.0**2] * 2)
        ).mode()
        actual = {
            row.parameter: (row.estimate, row.std_error)
            for row in estimates
            if row.minute == minute
        }
        expected = np.column_stack([mode, np.sqrt(np.diag(covariance))])
        np.testing.assert_allclose(
            [actual[name] for name in parameter_names], expected, rtol=1e-6, atol=1e-5
        )


def test_trained_models_maximise_posterior_for_feature_query_vectors(
    spark, medium_folder
):
    vectors = (
        features.features_at_minute(spark, medium_folder)
        .filter("minute = 30")
        .collect()
    )
    x = np.array([row.x for row in vectors])
    outcomes = np.array([row.outcome for row in vectors])
    posterior = brute_force.Posterior(x, outcomes, brute_force.full_covariance(30))
    models = sorted(training.train_minute_models(spark, medium_folder).collect())
    assert [(row.minute, row.n_train, len(row.beta_mean)) for row in models] == [
        (t, len(x), 16 * t + 2) for t in range(1, 91)
    ]
    log_posterior = posterior.value(
        np.array(models[29].beta_mean + models[29].delta_mean)
    )
    assert log_posterior == pytest.approx(
        posterior.value(posterior.mode()[0]), abs=0.02
    )


def test_no_models_are_fitted_without_all_three_outcomes(spark):
    with TrainingSet(LEAGUE.inputs(spark).filter("outcome <> 0")) as training_set:
        assert full.fit_minutes(training_set) == []
        for result in (
            full.event_effects(training_set),
            compact.estimate_parameters(training_set),
            compact.draw_parameters(training_set),
        ):
            assert result.isEmpty()


def test_builds_feature_vectors_for_valid_minutes_only(spark):
    inputs = LEAGUE.inputs(spark)
    rows = (
        build_feature_vectors(inputs, [90, 1])
        .filter(col("game_id") == 3)
        .sort("minute")
        .collect()
    )
    assert [len(row.x) for row in rows] == [18, 1_442]
    assert rows[1].x_per_minute[:-2] == LEAGUE.counts[3].ravel().tolist()
    with pytest.raises(ValueError, match="1..90"):
        build_feature_vectors(inputs, [91])


def test_saved_model_weight_count_must_match_feature_count():
    with pytest.raises(ValueError, match="minute 2 has 18 weights for 34 features"):
        MinuteModels.from_rows([(2, [0.0] * 18, [-1.0, 1.0], 0.0, 1.0, 0.0, 1.0)])


def test_newton_pass_collects_one_hessian_triangle_regardless_of_partition_count(
    spark, monkeypatch
):
    inputs = LEAGUE.inputs(spark)
    collected_tables = []
    original_to_arrow = type(inputs).toArrow

    def to_arrow_spy(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(passes, "MOST_TASK_ROWS", 200)
    monkeypatch.setattr(type(inputs), "toArrow", to_arrow_spy)
    with TrainingSet(inputs) as training_set:
        assert (
            training_set.partitions == 2
            and full.event_effects(training_set).count() == 1_440
        )
    assert (
        collected_tables
        and max(sums.nbytes for sums in collected_tables)
        < 0.51 * 8 * full.parameter_count(90) ** 2
    )

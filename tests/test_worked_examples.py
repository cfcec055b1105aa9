"""Tests for report queries on a synthetic four-match league, with all expected values calculated by hand."""

import math

import pytest

from tests.brute_force import normal_cdf
from tests.builders import make_event, match, make_rating, write_folder
from tests.comparing import collect_sorted_rows
from touchline.queries import evaluation, events, forecasts, splits

HOME_GOAL_INDEX = 13


def make_forecast(game_id, model, predicted_outcome, *probabilities):
    return {
        "game_id": game_id,
        "model": model,
        "minute": 10,
        "predicted_outcome": predicted_outcome,
    } | dict(zip(("prob_loss", "prob_draw", "prob_win"), probabilities, strict=True))


def make_weights(home_goal_weight):
    return [
        home_goal_weight if index == HOME_GOAL_INDEX else 0.0 for index in range(18)
    ]


@pytest.fixture(scope="module")
def ask(spark, tmp_path_factory):
    scaler = {
        "home_mean": 70.0,
        "home_scale": 5.0,
        "away_mean": 70.0,
        "away_scale": 5.0,
    }
    tables = {
        "match_details": [
            match(1, 10, 20, (2, 1), date="2015-06-01", home_player_1=7),
            match(2, 20, 30, (0, 0), date="2015-06-08"),
            match(3, 10, 30, (0, 1), date="2015-06-08 00:00:00"),
            match(4, 30, 10, (None, None), date="2015-06-15"),
        ],
        "incidents": [
            make_event(1, "goal", 10, 1, "n"),
            make_event(1, "goal", 20, 95, "o"),
            make_event(1, "goal", 10, 30, "offside"),
            make_event(2, "goal", 30, 11, "p"),
            make_event(2, "card", 30, 5),
            make_event(2, "corner", 99, 5),
            make_event(2, "corner", 20, None),
            make_event(9, "corner", 20, 5),
        ],
        "player_attributes": [make_rating(7, "2015-01-01", 80.0)],
        "teams": [{"id": 1, "team_api_id": 10, "team_long_name": "Ten"}],
        # Brier scores are 0.5, 0, 2, 0.5 and 0. Of the last two rows, one has no result and one has invalid probabilities.
        "forecast_log": [
            make_forecast(1, "a", 1, 0.0, 0.5, 0.5),
            make_forecast(1, "a", 1, 0.0, 0.0, 1.0),
            make_forecast(1, "b", -1, 1.0, 0.0, 0.0),
            make_forecast(2, "a", 0, 0.5, 0.5, 0.0),
            make_forecast(3, "a", -1, 1.0, 0.0, 0.0),
            make_forecast(4, "a", 1, 0.0, 0.0, 1.0),
            make_forecast(2, "b", 1, 0.0, 0.0, 1.5),
        ],
        "saved_models": [
            {
                "minute": 1,
                "beta_mean": make_weights(10.0),
                "delta_mean": [-5.0, 5.0],
                **scaler,
            }
        ],
        "model_draws": [
            {"minute": 1, "draw": 1, "beta": make_weights(2.0), "delta": [-6.0, 4.0]},
            {"minute": 1, "draw": 2, "beta": make_weights(7.0), "delta": [-5.0, 5.0]},
            {"minute": 1, "draw": 3, "beta": make_weights(12.0), "delta": [-4.0, 6.0]},
        ],
    }
    folder = write_folder(tmp_path_factory.mktemp("league"), tables)
    return lambda query: query(spark, folder)


def approx_rows(*rows):
    return [pytest.approx(row) for row in rows]


def test_brier_by_goal_difference(ask):
    assert collect_sorted_rows(ask(evaluation.brier_by_goal_difference)) == [
        ("a", 10, 0, 1, 0.5),
        ("a", 10, 1, 2, 0.25),
        ("b", 10, 1, 1, 2.0),
    ]


def test_brier_by_team(ask):
    assert collect_sorted_rows(ask(evaluation.brier_by_team)) == approx_rows(
        ("a", 10, 10, "Ten", 3, 0.5 / 3),
        ("a", 20, 10, None, 3, 1 / 3),
        ("a", 30, 10, None, 2, 0.25),
        ("b", 10, 10, "Ten", 1, 2.0),
        ("b", 20, 10, None, 1, 2.0),
    )


def test_model_comparison(ask):
    assert collect_sorted_rows(ask(evaluation.model_comparison)) == [
        (10, "a", 1, 0.25, 0.25),
        (10, "b", 1, 2.0, 0.25),
    ]


def test_forecast_calibration(ask):
    bands = ask(evaluation.forecast_calibration).filter("model = 'a' AND outcome = 0")
    assert collect_sorted_rows(bands, "band", "n", "stated", "observed") == [
        (0, 2, 0.0, 0.0),
        (5, 2, 0.5, 0.5),
    ]


def test_incident_rule_audit(ask):
    assert collect_sorted_rows(ask(events.incident_rule_audit)) == [
        ("card", "untyped_card", 1, 1, 0, 0),
        ("corner", "no_minute", 1, 1, 0, 0),
        ("corner", "no_side", 1, 1, 0, 0),
        ("corner", "unknown_match", 1, 1, 0, 0),
        ("goal", "counted", 3, 2, 1, 1),
        ("goal", "invalid_goal", 1, 1, 0, 0),
    ]


def test_score_reconciliation(ask):
    assert collect_sorted_rows(ask(events.score_reconciliation)) == [
        (1, 1, 2, 0, "same_outcome"),
        (2, 0, 0, 1, "other_outcome"),
        (3, -1, 0, 0, "no_events"),
        (4, -1, 0, 0, "no_score"),
    ]


def test_event_summary(ask):
    assert collect_sorted_rows(
        ask(events.event_summary).filter("variable IN ('goal', 'team_strength')")
    ) == approx_rows(
        ("goal", "Away", 2, 0.5, math.sqrt(0.5), 50.0),
        ("goal", "Home", 2, 1.0, math.sqrt(2), 50.0),
        ("team_strength", "Away", 0, None, None, None),
        ("team_strength", "Home", 1, 80.0, None, None),
    )


def test_event_contributions(ask):
    cdf = {
        cutpoint: float(normal_cdf(cutpoint / math.sqrt(200)))
        for cutpoint in (-15, -5, 5)
    }
    changes = cdf[5] - cdf[-5], cdf[-15] - cdf[-5]
    assert collect_sorted_rows(ask(forecasts.event_contributions)) == approx_rows(
        (1, 1, "goal", "Home", 1, *changes)
    )


def test_predict_with_uncertainty(ask):
    prob_loss, prob_win, prob_tail = normal_cdf([-12 / 15, 2 / 15, -5 / math.sqrt(200)])
    assert collect_sorted_rows(ask(forecasts.predict_with_uncertainty)) == approx_rows(
        (1, 1, 7.0, 15.0, 1, prob_loss, 1 - prob_loss - prob_win, prob_win),
        (2, 1, 0.0, math.sqrt(200), 0, prob_tail, 1 - 2 * prob_tail, prob_tail),
    )


def test_leave_team_out_folds(ask):
    train_game_by_team = {10: 2, 20: 3, 30: 1}
    assert collect_sorted_rows(ask(splits.leave_team_out_folds)) == [
        (
            1729,
            team,
            game_id,
            "train" if train_game_by_team[team] == game_id else "test",
        )
        for team in train_game_by_team
        for game_id in (1, 2, 3)
    ]


def test_earlier_match_folds(ask):
    folds = ask(splits.earlier_match_folds)
    assert collect_sorted_rows(
        folds.selectExpr(
            "game_id", "n_train", "n_loss", "n_draw", "n_win", "day(last_train_date)"
        )
    ) == [
        (1, 0, 0, 0, 0, None),
        (2, 1, 0, 0, 1, 1),
        (3, 1, 0, 0, 1, 1),
        (4, 3, 1, 1, 1, 8),
    ]

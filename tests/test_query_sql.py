"""Tests comparing every query that has a SQL equivalent with DuckDB on typical, edge-case and empty tables."""

import pytest

from tests.comparing import assert_matches_sql
from touchline.queries import (
    chains,
    cleaning,
    evaluation,
    events,
    extraction,
    features,
    forecasts,
    periods,
    ratings,
    splits,
    storage,
)

STATEMENTS = {
    extraction.extract_tables: extraction.CATALOG_ROWS_SQL,
    events.clean_incidents: events.CLEAN_INCIDENTS_SQL,
    events.count_events_by_minute: events.MINUTE_COUNTS_SQL,
    events.running_event_counts: events.RUNNING_COUNTS_SQL,
    events.match_state_by_minute: events.MATCH_STATES_SQL,
    events.incident_rule_audit: events.RULE_AUDIT_SQL,
    events.score_reconciliation: events.SCORE_RECONCILIATION_SQL,
    events.event_summary: events.INPUT_SUMMARY_SQL,
    events.event_timeline: events.EVENT_TIMELINE_SQL,
    periods.stoppage_time_impact: periods.PERIOD_IMPACT_SQL,
    ratings.unpivot_lineups: ratings.APPEARANCES_SQL,
    ratings.latest_player_rating: ratings.LATEST_RATINGS_SQL,
    ratings.asof_player_rating: ratings.PRE_MATCH_RATINGS_SQL,
    ratings.prior_rating_history: ratings.RATING_HISTORIES_SQL,
    ratings.team_strength: ratings.TEAM_STRENGTHS_SQL,
    features.cumulative_event_counts: features.COUNT_SERIES_SQL,
    features.feature_matrix: features.FEATURE_MATRIX_SQL,
    features.fit_scaler: features.MATRIX_SCALER_SQL,
    features.features_at_minute: features.INPUT_VECTORS_SQL,
    cleaning.null_audit: cleaning.MISSING_COUNTS_SQL,
    cleaning.fill_missing: cleaning.FILLED_SHEETS_SQL,
    cleaning.impute_median: cleaning.MEDIAN_FILLED_SQL,
    cleaning.impute_zero: cleaning.ZERO_FILLED_SQL,
    cleaning.scale_columns: cleaning.SCALED_SHEETS_SQL,
    cleaning.apply_saved_scaler: cleaning.SCALED_STRENGTHS_SQL,
    cleaning.enforce_types: cleaning.TYPED_COLUMNS_SQL,
    splits.leave_team_out_folds: splits.TEAM_FOLDS_SQL,
    splits.earlier_match_folds: splits.EARLIER_MATCHES_SQL,
    evaluation.evaluate_forecasts: evaluation.FORECAST_METRICS_SQL,
    evaluation.forecast_calibration: evaluation.CALIBRATION_SQL,
    evaluation.class_metrics: evaluation.CLASS_METRICS_SQL,
    evaluation.brier_by_goal_difference: evaluation.BRIER_BY_LEAD_SQL,
    evaluation.brier_by_top_six: evaluation.BRIER_BY_TOP_CLUBS_SQL,
    evaluation.brier_by_team: evaluation.BRIER_BY_TEAM_SQL,
    evaluation.brier_by_segment: evaluation.BRIER_BY_SEGMENT_SQL,
    evaluation.model_comparison: evaluation.MODEL_COMPARISON_SQL,
    chains.geweke_diagnostic: chains.GEWEKE_TEST_SQL,
    chains.burn_in_search: chains.BURN_IN_SQL,
    chains.posterior_summary: chains.POSTERIOR_SUMMARY_SQL,
    storage.stage_store: storage.STORED_FORECASTS_SQL,
    storage.incremental_count_refresh: storage.REFRESHED_COUNTS_SQL,
    forecasts.predict_outcomes: forecasts.PREDICTIONS_SQL,
    forecasts.event_contributions: forecasts.EVENT_CONTRIBUTIONS_SQL,
    forecasts.predict_with_uncertainty: forecasts.PREDICTIVE_FORECASTS_SQL,
    forecasts.forecast_intervals: forecasts.CREDIBLE_INTERVALS_SQL,
}


@pytest.mark.parametrize("tables", ["small_folder", "odd_folder", "empty_folder"])
@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, tables, query):
    folder = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, folder), folder, STATEMENTS[query])

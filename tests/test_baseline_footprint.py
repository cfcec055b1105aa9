"""Test the executor memory footprint of the baseline models during training."""

import pytest

from tests.builders import simulate_league
from touchline.models import forest, svm
from touchline.models.passes import TrainingSet
from touchline.operators.scoring import brier_score_expr


@pytest.fixture(scope="module")
def inputs(spark):
    return simulate_league(600, seed=3, minutes=6).inputs(spark)


def test_linear_svm_does_not_persist_dense_copy_of_training_data(inputs, monkeypatch):
    def fail_on_persist(df, *args):
        raise AssertionError(f"{df.columns} would be stored")

    with TrainingSet(inputs) as training_set:
        for method in ("persist", "cache", "checkpoint"):
            monkeypatch.setattr(type(inputs), method, fail_on_persist)
        predictions_df, _ = svm.linear_svm(training_set, inputs, [2, 4, 6])
    assert predictions_df.count() == 3 * 600
    assert (
        predictions_df.filter("minute = 6 AND predicted_outcome = outcome").count()
        > 0.8 * 600
    )


def test_forests_are_trained_sequentially_when_memory_is_limited(inputs, monkeypatch):
    original_fit = forest.RandomForestClassifier.fit
    active_fits = []
    concurrency_counts = []

    def track_concurrency(classifier, train_df):
        active_fits.append(classifier)
        concurrency_counts.append(len(active_fits))
        try:
            return original_fit(classifier, train_df)
        finally:
            active_fits.remove(classifier)

    monkeypatch.setattr(forest.RandomForestClassifier, "fit", track_concurrency)
    monkeypatch.setattr(forest, "CORE_VALUES", 1)
    with TrainingSet(inputs) as training_set:
        _, search_df = forest.random_forest(
            training_set,
            inputs,
            [1, 2],
            forest.ForestSettings(trees=2, max_depths=(1,)),
        )
    assert search_df.count() == 4 and max(concurrency_counts) == 1


def test_shallow_forests_are_scored_correctly_without_retraining(inputs, monkeypatch):
    original_fit = forest.RandomForestClassifier.fit
    original_score = forest._errors_by_depth
    fit_calls = []
    expected = []

    def record_fit(classifier, train_df):
        fit_calls.append((classifier, train_df))
        return original_fit(classifier, train_df)

    def record_reference_scores(deepest_model, validation_df, depths):
        ((classifier, train_df),) = fit_calls
        for depth in depths:
            model = original_fit(
                classifier.copy({classifier.maxDepth: depth}), train_df
            )
            expected.append(
                forest._predict_probabilities(model, validation_df)
                .agg(brier_score_expr())
                .first()[0]
            )
        return original_score(deepest_model, validation_df, depths)

    monkeypatch.setattr(forest.RandomForestClassifier, "fit", record_fit)
    monkeypatch.setattr(forest, "_errors_by_depth", record_reference_scores)
    settings = forest.ForestSettings(feature_shares=(0.2,), max_depths=(1, 4, 6))
    with TrainingSet(inputs) as training_set:
        _, search_df = forest.random_forest(training_set, inputs, [4], settings)
    assert len(fit_calls) == 2
    assert [
        row.validation_brier for row in search_df.sort("max_depth").collect()
    ] == pytest.approx(expected, rel=1e-12)

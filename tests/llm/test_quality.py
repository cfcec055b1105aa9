"""Test both quality filters: features against known values or SQL, and models against brute force and labels."""

import math
import re
import zlib
from functools import partial
from itertools import pairwise

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_table
from tests.llm.corpus import documents, make_labelled_rows, make_edge_case_rows
from touchline.llm.boosting import BoostingSettings, fit_trees
from touchline.llm.decision_lists import Condition, DecisionList, learn_decision_list
from touchline.llm.quality_classifier import (
    fit_quality_model,
    keep_good_documents,
    score_quality,
)
from touchline.llm.quality_rules import apply_quality_rules, learn_quality_rules
from touchline.llm.queries import quality_scores, quality_verdicts
from touchline.llm.sql import TEXT_STATISTICS_SQL
from touchline.llm.tables import sample_labelled_texts
from touchline.llm.text_features import (
    FEATURES,
    build_character_class_table,
    compute_text_features,
)
from touchline.session import create_local_dataframe

LABELS_SCHEMA = "doc_id long, quality int"
ROWS = make_labelled_rows(240)


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, [row[:2] for row in ROWS] + make_edge_case_rows())


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (900, None), (905, 1), (905, 1), (77_777, 0)]
    return create_local_dataframe(
        spark,
        [(doc_id, quality) for doc_id, _, quality in ROWS[:160]] + edge_cases,
        LABELS_SCHEMA,
    )


def test_text_features_match_hand_computed_values():
    rows = compute_text_features(
        pa.array(["a a a a\nÉ! 7|\na a a a", None, "b"]), build_character_class_table()
    )
    actual = dict(zip(FEATURES, rows[0], strict=True))
    expected = {
        "characters": 21,
        "words": 10,
        "lines": 3,
        "upper_share": 1 / 21,
        "bar_share": 1 / 21,
    }
    expected |= {
        "echoed_word_share": 0.6,
        "repeated_word_share": 0.7,
        "top_word_share": 0.8,
        "bytes_per_word": 1.3,
    }
    expected |= {"repeated_trigram_share": 0.3, "repeated_line_share": 1 / 3}
    assert {name: actual[name] for name in expected} == pytest.approx(
        expected
    ) and not rows[1].any()


def test_flattened_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).random((4_000, 5))
    true_labels = (features[:, 1] > 0.3) ^ (features[:, 3] > 0.6)
    model = fit_trees(
        features[:3_000], true_labels[:3_000].astype(int), BoostingSettings(trees=30)
    )
    assert (
        (model.predict(features[3_000:]) >= 0.5) == true_labels[3_000:]
    ).mean() > 0.97

    def traverse(row, tree, node=0):
        if node >= 15:
            return model.leaf[tree, node - 15]
        return traverse(
            row,
            tree,
            2 * node
            + 1
            + int(row[model.feature[tree, node]] > model.threshold[tree, node]),
        )

    log_odds = np.array(
        [
            model.prior + sum(traverse(row, tree) for tree in range(30))
            for row in features[:50]
        ]
    )
    assert model.predict(features[:50]) == pytest.approx(1 / (1 + np.exp(-log_odds)))


def boosting_by_brute_force(features, labels, settings):
    """Return each row's log odds from boosted trees fitted by exhaustive split search, without histograms."""
    log_odds = np.full(
        len(labels), math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    )

    def compute_newton_step(rows):
        return gradient[rows].sum() / (hessian[rows].sum() + settings.ridge)

    def score_nodes(*nodes):
        return sum(gradient[rows].sum() * compute_newton_step(rows) for rows in nodes)

    def split_into_leaves(rows, depth):
        splits = [
            (rows[values <= threshold], rows[values > threshold])
            for values in features[rows].T
            for threshold in np.unique(values)
        ]
        valid_splits = [
            children
            for children in splits
            if depth and min(map(len, children)) >= settings.min_leaf_rows
        ]
        best_split = max(
            valid_splits, key=lambda children: score_nodes(*children), default=None
        )
        if (
            best_split is None
            or score_nodes(*best_split) - score_nodes(rows) < settings.min_gain
        ):
            return [rows]
        return [
            leaf for child in best_split for leaf in split_into_leaves(child, depth - 1)
        ]

    for _ in range(settings.trees):
        probs = 1 / (1 + np.exp(-log_odds))
        gradient, hessian = probs - labels, probs * (1 - probs)
        for rows in split_into_leaves(np.arange(len(labels)), settings.depth):
            log_odds[rows] -= settings.learning_rate * compute_newton_step(rows)
    return log_odds


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 8, (600, 4)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] + rng.normal(0, 8, 600) > 3 * features[:, 2]
    ).astype(int)
    settings = BoostingSettings(trees=5, depth=3, min_leaf_rows=15, feature_share=1.0)
    expected = 1 / (1 + np.exp(-boosting_by_brute_force(features, labels, settings)))
    assert fit_trees(features, labels, settings).predict(features) == pytest.approx(
        expected
    )


def test_conflicting_labels_resolve_to_low_quality(spark):
    labels = create_local_dataframe(
        spark, [(1, 1), (1, 0), (2, 1), (2, 7), (3, None)], LABELS_SCHEMA
    )
    sampled_df = sample_labelled_texts(
        documents(spark, [(1, "a"), (2, "b"), (3, "c")]), labels, max_rows=10
    )
    assert sorted(sampled_df.collect()) == [(1, "a", 0), (2, "b", 1)]


def test_classifier_scores_unlabelled_and_edge_case_rows(spark, docs, labels):
    model = fit_quality_model(docs, labels, max_rows=150)
    scored_rows = score_quality(docs, model).collect()
    assert len(scored_rows) == docs.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    scores = {row.doc_id: row.score for row in scored_rows}
    assert [scores[doc_id] >= 0.5 for doc_id, _, _ in ROWS[160:]] == [
        bool(quality) for *_, quality in ROWS[160:]
    ]
    assert scores[900] == scores[901]
    filtered_df = keep_good_documents(docs, model)
    assert filtered_df.schema == docs.schema and filtered_df.count() == sum(
        row.score >= 0.5 for row in scored_rows
    )


def test_handles_empty_labels_and_empty_documents(spark, docs):
    empty_docs = documents(spark, [])
    empty_labels = create_local_dataframe(spark, [], LABELS_SCHEMA)
    model = fit_quality_model(docs, empty_labels)
    assert {row.score for row in score_quality(docs, model).collect()} == {0.5}
    assert learn_quality_rules(empty_docs, empty_labels) == DecisionList(())
    assert (
        score_quality(empty_docs, model).collect()
        == apply_quality_rules(empty_docs, DecisionList(())).collect()
        == []
    )


def test_sequential_covering_recovers_two_rules_from_noisy_labels():
    rng = np.random.default_rng(1)
    statistics = dict(zip("abcd", rng.random((4, 6_000)), strict=True))
    true_labels = ((statistics["a"] > 0.6) & (statistics["b"] <= 0.4)) | (
        statistics["c"] > 0.9
    )
    model = learn_decision_list(statistics, true_labels ^ (rng.random(6_000) < 0.03))
    assert len(model.rules) <= 4 and {"a", "b", "c"} <= {
        c.statistic for rule in model.rules for c in rule.conditions
    }
    assert (
        np.any([rule.covers(statistics) for rule in model.rules], axis=0) == true_labels
    ).mean() > 0.99


def covering_by_brute_force(rows, least):
    """Learn rules, as lists of conditions, from (statistics, rejected) rows by trying every threshold."""

    def filter_rows(rows, conditions):
        return [
            (values, rejected)
            for values, rejected in rows
            if all(condition.holds(values) for condition in conditions)
        ]

    def count_rejected(rows):
        return sum(rejected for _, rejected in rows)

    def compute_gain(rows, condition):
        covered = filter_rows(rows, [condition])
        return (
            count_rejected(covered)
            * math.log2(
                count_rejected(covered)
                * len(rows)
                / len(covered)
                / count_rejected(rows)
            )
            if 2 * count_rejected(covered) >= least
            else 0
        )

    def grow_rule(rows):
        distinct_values = {
            name: sorted({values[name] for values, _ in rows}) for name in rows[0][0]
        }
        thresholds = [
            (name, sum(pair) / 2)
            for name in distinct_values
            for pair in pairwise(distinct_values[name])
        ]
        candidates = [
            Condition(name, above, threshold)
            for name, threshold in thresholds
            for above in (False, True)
        ]
        best = max(candidates, key=partial(compute_gain, rows), default=None)
        return (
            [best, *grow_rule(filter_rows(rows, [best]))]
            if best and compute_gain(rows, best) > 0
            else []
        )

    def score_rule(rows, conditions):
        return sum(
            1 if rejected else -1 for _, rejected in filter_rows(rows, conditions)
        )

    numbered_rows = [
        pair
        for label in (False, True)
        for pair in enumerate((row for row in rows if row[1] == label), 1)
    ]
    unpruned_rule = grow_rule([row for n, row in numbered_rows if n % 3])
    pruning_rows = [row for n, row in numbered_rows if not n % 3]
    rule = max(
        (unpruned_rule[: n + 1] for n in range(len(unpruned_rule))),
        key=partial(score_rule, pruning_rows),
        default=None,
    )
    if (
        rule is None
        or count_rejected(filter_rows(rows, rule)) < least
        or score_rule(rows, rule) <= 0
        or score_rule(pruning_rows, rule) < 0
    ):
        return []
    return [
        rule,
        *covering_by_brute_force(
            [row for row in rows if not filter_rows([row], rule)], least
        ),
    ]


def test_sequential_covering_matches_exhaustive_search():
    rng = np.random.default_rng(4)
    statistics = dict(
        zip("abc", rng.integers(0, 12, (3, 900)).astype(float), strict=True)
    )
    rejected = (
        ((statistics["a"] > 6) & (statistics["b"] < 5)) | (statistics["c"] > 9)
    ) ^ (rng.random(900) < 0.1)
    rows = [
        ({name: values[n] for name, values in statistics.items()}, bool(rejected[n]))
        for n in range(900)
    ]
    actual = [
        list(rule.conditions)
        for rule in learn_decision_list(statistics, rejected, min_rows=20).rules
    ]
    assert len(actual) >= 2 and actual == covering_by_brute_force(rows, least=20)


def test_learned_rules_classify_unlabelled_rows(docs, labels):
    rules = learn_quality_rules(docs, labels)
    verdicts = {row.doc_id: row for row in apply_quality_rules(docs, rules).collect()}
    assert [verdicts[doc_id].kept for doc_id, _, _ in ROWS[160:]] == [
        bool(quality) for *_, quality in ROWS[160:]
    ]
    assert {row.rule for row in verdicts.values()} == {None, *map(str, rules.rules)}


def test_text_statistics_match_reference_sql_on_edge_cases(spark):
    texts = ["a b c d a b c\n \nx\r\nx\nx\r\n \n<#>", "a a", "a a a a", "ab c d a bc d"]
    rows = [*make_edge_case_rows()[:6], *enumerate(texts, 1)]
    table = pa.table(list(map(list, zip(*rows, strict=True))), ["doc_id", "text"])
    expected = pa.table(
        duckdb.connect().register("documents", table).sql(TEXT_STATISTICS_SQL)
    )
    actual_df = apply_quality_rules(documents(spark, rows), DecisionList(()))
    assert_same_table(actual_df.select(expected.column_names).toArrow(), expected)
    expected_counts = {
        "n_words": 11,
        "n_symbols": 3,
        "n_dup_lines": 1,
        "n_repeat_words": 6,
    }
    assert (
        actual_df.where("doc_id = 1").select(*expected_counts).first().asDict()
        == expected_counts
    )


def test_both_queries_agree_with_held_out_labels(spark, medium_folder):
    labels = pq.read_table(f"{medium_folder}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1
    }
    scores = [
        row
        for row in quality_scores(spark, medium_folder).collect()
        if row.doc_id in held_out
    ]
    assert all(row.held_out for row in scores)
    assert np.mean([row.predicted == held_out[row.doc_id] for row in scores]) > 0.96

    verdicts_df = quality_verdicts(spark, medium_folder)
    assert not re.search(
        "Python|Pandas|Arrow",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )
    eval_rows = [
        row
        for row in verdicts_df.collect()
        if row.doc_id in held_out and row.n_words >= 50
    ]
    assert np.mean([row.kept == held_out[row.doc_id] for row in eval_rows]) > 0.96
    connection = duckdb.connect().register(
        "documents", pq.read_table(f"{medium_folder}/documents.parquet")
    )
    expected = pa.table(connection.sql(TEXT_STATISTICS_SQL))
    assert_same_table(verdicts_df.select(expected.column_names).toArrow(), expected)

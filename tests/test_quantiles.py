"""Tests for exact quantiles against NumPy and approximate queries against their error bounds."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.brute_force import read_rows
from tests.comparing import assert_near_rank, collect_sorted_rows, run_sql
from touchline.operators.quantiles import exact_quantiles
from touchline.queries import chains, cleaning, events, shared_sql
from touchline.session import create_local_dataframe

LEVELS = {"least": 0.0, "lo": 0.025, "median": 0.5, "hi": 0.975, "most": 1.0}
parametrize_folders = pytest.mark.parametrize(
    "tables", ["medium_folder", "odd_folder", "empty_folder"]
)


@pytest.mark.parametrize(
    "sort_rows",
    [100_000, 1_000, 10],
    ids=["unnarrowed", "narrowed once", "narrowed twice"],
)
def test_exact_quantiles_match_numpy(spark, sort_rows):
    rng = np.random.default_rng(2)
    groups = {
        "large": rng.lognormal(0, 3, 60_000),
        "one third tied": np.append(rng.normal(size=20_000), np.zeros(10_001)),
        "gap at the median": np.append(
            rng.normal(-1e9, 1, 5_000), rng.normal(1e9, 1, 5_000)
        ),
        "constant": np.full(500, 0.1),
        "few": np.array([1.0, 2.0, 3.0, 10.0]),
        "single": np.array([7.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values, None, math.nan]
    ]
    df = create_local_dataframe(
        spark, [*rows, ("no value", None)], "name string, value double"
    ).repartition(5)
    actual = {
        name: quantiles
        for name, *quantiles in exact_quantiles(
            df, ["name"], "value", LEVELS, sort_rows
        ).collect()
    }
    assert actual.keys() == groups.keys()
    for name, group in groups.items():
        np.testing.assert_allclose(
            actual[name],
            np.quantile(group, list(LEVELS.values())),
            rtol=1e-12,
            atol=1e-6 * ("gap" in name),
        )


def test_exact_quantiles_include_infinite_values(spark):
    df = create_local_dataframe(
        spark,
        [(1, -math.inf), (1, 2.0), (1, math.inf), (1, math.inf), (1, 1.0)],
        "key int, value double",
    )
    levels = {"least": 0.0, "median": 0.5, "hi": 0.975}
    assert collect_sorted_rows(
        exact_quantiles(df, ["key"], "value", levels, sort_rows=1)
    ) == [(1, -math.inf, 2.0, math.inf)]


@parametrize_folders
def test_approx_feed_delays_are_within_rank_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    delays = defaultdict(list)
    for row in read_rows(folder, "incidents"):
        delays[row["type"]].append(
            (row["received_at"] - row["event_time"]).total_seconds()
        )
    rows = events.approx_feed_delay(spark, folder).collect()
    assert {row.type: (row.n, row.max_delay) for row in rows} == {
        event_type: (len(values), max(values)) for event_type, values in delays.items()
    }
    for row in rows:
        for value, level in ((row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)):
            assert_near_rank(value, delays[row.type], level)


@parametrize_folders
def test_approx_posterior_intervals_are_within_rank_error(spark, request, tables):
    folder = request.getfixturevalue(tables)
    valid_draws_sql = "(SELECT DISTINCT * FROM chain_traces WHERE iteration > 100 AND isfinite(value))"
    groups = run_sql(
        folder,
        f"SELECT minute, parameter, list(value) AS kept FROM {valid_draws_sql} GROUP BY ALL",
    ).to_pylist()
    draws = {(group["minute"], group["parameter"]): group["kept"] for group in groups}
    rows = chains.approx_posterior_intervals(spark, folder).collect()
    assert {row[:2]: row.n for row in rows} == {
        group: len(values) for group, values in draws.items()
    }
    for row in rows:
        for name in ("lo", "median", "hi"):
            assert_near_rank(row[name], draws[row[:2]], LEVELS[name])


@parametrize_folders
def test_approx_median_imputes_only_missing_values(spark, request, tables):
    folder = request.getfixturevalue(tables)
    sheets = read_rows(folder, "feature_sheets")
    imputed = {
        row.match_id: row
        for row in cleaning.approx_impute_median(spark, folder).collect()
    }
    assert len(imputed) == len(sheets)
    for side in ("home", "away"):
        column = f"{side}_team_strength"
        observed = {
            row["match_id"]: row[column]
            for row in sheets
            if row[column] is not None and not math.isnan(row[column])
        }
        assert {
            key: row[column]
            for key, row in imputed.items()
            if not row[f"{side}_missing"]
        } == observed
        fill_values = {
            row[column] for row in imputed.values() if row[f"{side}_missing"]
        }
        assert len(fill_values) == min(len(sheets), 1)
        for fill_value in fill_values:
            assert_near_rank(fill_value, list(observed.values()), 0.5)


@parametrize_folders
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    folder = request.getfixturevalue(tables)
    counts_sql = "count(*) AS events, count(DISTINCT game_id) AS games, count(DISTINCT player1) AS players"
    exact_counts = run_sql(
        folder,
        f"WITH {shared_sql.EVENT_COUNT_CTES} SELECT type, {counts_sql} FROM counted GROUP BY type ORDER BY type",
    )
    for actual, expected in zip(
        collect_sorted_rows(events.approx_event_domains(spark, folder)),
        exact_counts.to_pylist(),
        strict=True,
    ):
        assert actual[:2] == (expected["type"], expected["events"])
        assert actual[2:] == pytest.approx(
            (expected["games"], expected["players"]), rel=0.05, abs=2
        )

"""Tests for point-in-time lookups and team strengths."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import NAN, match, make_rating, table
from tests.comparing import sort_rows, collect_sorted_rows
from touchline.operators import asof
from touchline.operators.ratings import get_pre_match_ratings, compute_team_strengths
from touchline.schemas import MissingColumnsError
from touchline.session import create_local_dataframe

SNAPSHOTS = [
    make_rating(1, "2015-01-01", 70.0),
    make_rating(1, "2015-05-01 00:00:00", 80.0),
    make_rating(1, "2015-06-01", 99.0),
    make_rating(2, "2015-01-01", 60.0),
    make_rating(2, "2015-05-01", None),
    make_rating(2, "2015-05-02", NAN),
    make_rating(3, "2015-02-01", 71.0),
    make_rating(3, "2015-02-01 00:00:00", 73.0),
    make_rating(4, "2015-07-01", 90.0),
    make_rating(4, "not-a-date", 50.0),
]


@pytest.fixture
def lineup(spark):
    return table(
        spark,
        "match_details",
        [match(1, home_player_1=1, home_player_2=2, home_player_11=3, away_player_1=4)],
    )


@pytest.fixture
def attributes(spark):
    return table(spark, "player_attributes", SNAPSHOTS)


def test_uses_latest_rating_strictly_before_match_and_highest_on_ties(
    lineup, attributes
):
    ratings = collect_sorted_rows(
        get_pre_match_ratings(lineup, attributes),
        "player_api_id",
        "player_slot",
        "overall_rating",
    )
    assert ratings == [
        (1, "home_player_1", 80.0),
        (2, "home_player_2", 60.0),
        (3, "home_player_11", 73.0),
    ]
    assert collect_sorted_rows(compute_team_strengths(lineup, attributes)) == [
        (1, 71.0, None)
    ]


def test_reports_missing_date_and_lineup_columns(lineup, attributes):
    with pytest.raises(MissingColumnsError, match="matches: date, away_player_7"):
        compute_team_strengths(lineup.drop("date", "away_player_7"), attributes)
    with pytest.raises(MissingColumnsError, match="player attributes: date"):
        compute_team_strengths(lineup, attributes.drop("date"))


@pytest.mark.parametrize(
    ("hot_rows", "listed_keys"),
    [(10_000, 10), (150, 10), (5, 2), (0, 10)],
    ids=["none", "one", "too many", "all"],
)
def test_asof_lookup_is_independent_of_hot_key_handling(
    spark, monkeypatch, hot_rows, listed_keys
):
    monkeypatch.setattr(asof, "MAX_LISTED_KEYS", listed_keys)
    rng = random.Random(5)

    def make_row(index):
        timestamp = datetime(2020, 1, 1) + timedelta(hours=6 * rng.randint(0, 40))
        return index, rng.choice([0, rng.randint(1, 40)]), timestamp

    probes = [make_row(n) for n in range(300)]
    history = [make_row(n) for n in range(200)]
    measures = {
        "total": asof.Measure(col("amount"), F.sum),
        "last": asof.Measure(col("since"), F.max),
    }
    result_df = asof.aggregate_before(
        create_local_dataframe(spark, probes, "probe long, key long, at timestamp_ntz"),
        create_local_dataframe(
            spark, history, "amount long, key long, since timestamp_ntz"
        ),
        *("key", "at", "since", measures, hot_rows),
    )
    expected = []
    for probe_id, key, as_of in probes:
        prior_rows = [
            (since, amount)
            for amount, history_key, since in history
            if history_key == key and since < as_of
        ]
        aggregates = (
            (sum(amount for _, amount in prior_rows), max(prior_rows)[0])
            if prior_rows
            else (None, None)
        )
        expected.append((probe_id, key, as_of, *aggregates))
    assert collect_sorted_rows(result_df) == sort_rows(expected)

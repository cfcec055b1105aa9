"""Tests for per-segment and overall Brier scores."""

import pytest

from tests.comparing import collect_sorted_rows
from touchline.operators.scoring import brier_by_segments
from touchline.queries.evaluation import brier_by_segment
from touchline.session import create_local_dataframe

SCORED_SCHEMA = "model string, country long, true_outcome int, prob_loss double, prob_draw double, prob_win double"


def test_null_grouping_key_is_distinct_from_total_row(spark):
    rows = [
        ("a", 7, 1, 0.0, 0.0, 1.0),
        ("a", 7, 1, 0.5, 0.0, 0.5),
        *[("a", None, 0, 1.0, 0.0, 0.0)] * 2,
    ]
    scores = brier_by_segments(
        create_local_dataframe(spark, rows, SCORED_SCHEMA),
        ["model"],
        {"all": [], "country": ["country"]},
    )
    assert collect_sorted_rows(scores) == [
        ("a", "all", None, 4, 1.125),
        ("a", "country", None, 2, 2),
        ("a", "country", 7, 2, 0.25),
    ]


def test_rejects_segments_with_identical_grouping_columns(spark):
    with pytest.raises(ValueError, match="own set of columns"):
        brier_by_segments(
            create_local_dataframe(spark, [], SCORED_SCHEMA),
            [],
            {"one": ["country"], "other": ["country"]},
        )


def test_segments_share_one_scan_and_aggregate_before_expand(
    spark, small_folder, capsys
):
    brier_by_segment(spark, small_folder).explain()
    above_expand, below_expand = capsys.readouterr().out.split("Expand")
    assert "FileScan" not in above_expand and "partial_count" in below_expand
    assert (
        sum(
            "FileScan" in line and "prob_win" in line
            for line in below_expand.splitlines()
        )
        == 1
    )

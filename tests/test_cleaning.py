"""Test imputation, scaling and type enforcement for feature tables."""

import math

import pytest

from tests.builders import INF, NAN
from tests.comparing import collect_sorted_rows
from touchline.operators import cleaning
from touchline.operators.cleaning import (
    enforce_types,
    fill_missing,
    find_columns_with_missing,
    impute,
    get_categorical_levels,
)
from touchline.operators.scaling import Scaler, scale_columns
from touchline.session import create_local_dataframe


def column(spark, values, dtype="double", name="a"):
    return create_local_dataframe(spark, enumerate(values), f"id int, `{name}` {dtype}")


def collect_values(df):
    return [row[1] for row in collect_sorted_rows(df)]


@pytest.mark.parametrize(
    ("strategy", "fill"),
    [("mean", 4.0), ("median", 2.5), ("zero", 0.0), ("whatever", 0.0)],
)
def test_each_strategy_fills_null_and_nan(spark, strategy, fill):
    filled_df = impute(
        column(spark, [1.0, 2.0, 3.0, 10.0, None, NAN], name="a.b"),
        ["a.b", "absent"],
        strategy,
    )
    assert collect_values(filled_df) == [1.0, 2.0, 3.0, 10.0, fill, fill]


@pytest.mark.parametrize("strategy", ["mean", "median", "approx_median"])
def test_all_missing_column_stays_null_and_is_logged(spark, strategy, caplog):
    filled_df = fill_missing(
        column(spark, [None, NAN]), columns=["a"], strategy=strategy
    )
    assert collect_values(filled_df) == [None, None]
    assert "{'a': 2}" in caplog.text


def test_fill_missing_matches_count_mark_literally_and_preserves_types(spark):
    counts_df = create_local_dataframe(
        spark, [(None, NAN, None)], "`a.*` int, `b.*` double, ab int"
    )
    filled_df = fill_missing(counts_df, count_mark=".*")
    assert (filled_df.dtypes, collect_sorted_rows(filled_df)) == (
        counts_df.dtypes,
        [(0, 0.0, None)],
    )
    assert find_columns_with_missing(filled_df) == {"ab": 1}


def test_scaling_drops_non_numeric_rows_and_uses_population_stddev(spark):
    scaled_df, scaler = scale_columns(
        column(spark, ["1", " 2", "3.", "1e1", "x", None], "string", "a.b"),
        ["a.b", "absent"],
    )
    assert collect_values(scaled_df) == pytest.approx(
        [-0.848528, -0.565685, -0.282843, 1.697056], abs=1e-6
    )
    assert scaler.columns == (("a.b", 2, 4, 4.0, pytest.approx(math.sqrt(12.5))),)


def test_constant_column_scales_to_exactly_zero_after_imputation(spark):
    scaled_df, _ = scale_columns(
        impute(column(spark, [0.1] * 1_000 + [None]).repartition(3), ["a"]), ["a"]
    )
    assert set(collect_values(scaled_df)) == {0.0}


@pytest.mark.parametrize(
    ("values", "columns", "returned"),
    [
        ([1.0, INF, None], ["a"], [1.0, INF, None]),
        ([None, NAN], ["a"], []),
        ([1.0, None], ["absent"], [1.0, None]),
    ],
    ids=["infinite value", "no row", "no column"],
)
def test_returns_no_scaler_when_fitting_is_not_possible(
    spark, values, columns, returned
):
    result_df, scaler = scale_columns(column(spark, values), columns)
    assert (collect_values(result_df), scaler) == (returned, None)


def test_saved_scaler_transforms_new_data_without_refitting(spark, tmp_path):
    _, scaler = scale_columns(column(spark, [-3.0, 1.0]), ["a"])
    scaler.save_table(spark, str(tmp_path / "scaler"))
    loaded_scaler = Scaler.load_table(spark, str(tmp_path / "scaler"))
    assert loaded_scaler.columns == scaler.columns
    assert collect_values(loaded_scaler.transform(column(spark, [9, None], "int"))) == [
        5.0,
        None,
    ]


def test_only_whole_number_columns_are_cast_to_integers(spark, caplog):
    rows = [
        (1.0, 1.5, 2.0**63, -(2.0**63), "7", 1.0, 0.5, 1),
        (NAN, 2.0, 0.0, None, None, None, 0.5, -1),
    ]
    schema = "a_cum_1 double, b_cum_1 double, c_cum_1 double, d_cum_1 double, e_cum_1 string, intercept double"
    typed_df = enforce_types(
        create_local_dataframe(spark, rows, f"{schema}, other double, Outcome int")
    )
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "double",
        "bigint",
        "bigint",
        "bigint",
        "double",
        "int",
    ]
    assert collect_sorted_rows(typed_df) == [
        (None, 2.0, 0.0, None, None, None, 0.5, -1),
        (1, 1.5, 2.0**63, -(2**63), 7, 1, 0.5, 1),
    ]
    assert get_categorical_levels(typed_df.schema["Outcome"]) == ["-1", "1"]
    assert "cannot become integers: b_cum_1, c_cum_1" in caplog.text


def test_cleaning_handles_wide_tables(spark):
    count_exprs = [f"double(id * {minute}) AS a_cum_{minute}" for minute in range(200)]
    wide_df = spark.range(4).selectExpr(
        *count_exprs,
        "id / 2 AS b_cum_1",
        "nullif(id, 1) AS c_cum_1",
        "nullif(id, 2) AS other",
    )
    assert find_columns_with_missing(wide_df) == {"c_cum_1": 1, "other": 1}
    typed_df = enforce_types(fill_missing(wide_df))
    assert [name for name, dtype in typed_df.dtypes if dtype != "bigint"] == ["b_cum_1"]
    _, scaler = scale_columns(typed_df, typed_df.columns[:200])
    assert [stats.mean for stats in scaler.columns] == [
        1.5 * minute for minute in range(200)
    ]


def test_enforce_types_raises_when_label_exceeds_max_levels(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "MAX_LEVELS", 2)
    with pytest.raises(ValueError, match="at most 2 levels of column Outcome"):
        enforce_types(column(spark, [-1, 0, 1], "int", "Outcome"))

"""Helpers for comparing query results against DuckDB and hand-written expected rows."""

from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``folder`` and return an Arrow table."""
    with connect(folder) as connection:
        return pa.table(connection.sql(query))


def _sort_table(table: pa.Table) -> pa.Table:
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_keys])


def assert_same_table(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order. Floats use ``tolerance``; null is not NaN."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col, expected_col = (
            actual[name].combine_chunks(),
            expected[name].combine_chunks(),
        )
        if pa.types.is_list(actual_col.type):
            assert actual_col.value_lengths().equals(expected_col.value_lengths()), name
            actual_col, expected_col = actual_col.flatten(), expected_col.flatten()
        if pa.types.is_timestamp(actual_col.type) and actual_col.type.tz:
            actual_col = actual_col.cast(pa.timestamp("us", "UTC"))
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            values = (
                column.to_numpy(zero_copy_only=False)
                for column in (actual_col, expected_col)
            )
            np.testing.assert_allclose(*values, rtol=1e-9, atol=tolerance, err_msg=name)
        else:
            assert actual_col.equals(
                expected_col
            ), f"{name}: {actual_col.diff(expected_col)[:500]}"


def assert_matches_sql(
    actual_df: DataFrame, folder: str, query: str, tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame equals the result of a DuckDB query against the tables in ``folder``."""
    assert_same_table(actual_df.toArrow(), run_sql(folder, query), tolerance)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as a sorted list of tuples, optionally selecting only ``columns``."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def assert_near_rank(estimate: float, values: Sequence[float], quantile: float) -> None:
    """Assert that an approximate quantile is one of ``values`` and within a relative rank error of 0.001."""
    ranks = [rank for rank, value in enumerate(sorted(values), 1) if value == estimate]
    assert any(
        abs(rank - quantile * len(values)) <= 0.001 * len(values) + 1 for rank in ranks
    )

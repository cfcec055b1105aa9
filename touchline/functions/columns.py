"""Helpers for quoting column names, building array literals and handling missing values."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnan, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names derived from data may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, escaping special characters."""
    return col(quoted(name))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions, ignoring names that are not in the DataFrame."""
    if not expressions:
        return df
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def array_literal(values: Iterable, element_type: str = "STRING") -> Column:
    """Build a typed array literal from a single SQL expression, avoiding the per-element call that ``lit`` makes."""
    literals = (
        "'" + re.sub(r"([\\'{])", r"\\\1", str(value)) + "'" for value in values
    )
    return expr(f"CAST(array({', '.join(literals)}) AS ARRAY<{element_type}>)")


def is_floating(field: StructField) -> bool:
    """Return whether a field has a floating-point type and can therefore contain NaN."""
    return isinstance(field.dataType, DoubleType | FloatType)


def is_missing_sql(field: StructField) -> str:
    """Return a SQL predicate for null or NaN. SQL strings are much cheaper to build than Columns for wide tables."""
    name = quoted(field.name)
    return (
        f"({name} IS NULL OR isnan({name}))"
        if is_floating(field)
        else f"({name} IS NULL)"
    )


def nan_to_null(column: Column) -> Column:
    """Replace NaN with null, since Spark orders NaN above every number."""
    return when(~isnan(column), column)


def is_finite(column: Column) -> Column:
    """Check whether a value is neither NaN nor infinite. Returns null for null input."""
    return F.abs(column) < float("inf")


def normalise_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null, the only missing value that every format supports."""
    float_cols = [field.name for field in df.schema if is_floating(field)]
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    sentinels = dict.fromkeys(float_cols, "float('NaN')") | dict.fromkeys(
        string_cols, "''"
    )
    return replace_columns(
        df,
        {
            name: f"nullif({quoted(name)}, {sentinel})"
            for name, sentinel in sentinels.items()
        },
    )

"""Missing-value detection, imputation and type enforcement for feature tables.

Null and NaN both mean missing. Statistics for all columns are computed in one pass, and only those
aggregates are collected to the driver.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnan,
    least,
    lit,
    percentile_approx,
    posexplode,
    when,
)
from pyspark.sql.types import FractionalType, IntegralType, StructField

from touchline.functions.columns import (
    array_literal,
    is_floating,
    is_missing_sql,
    named,
    nan_to_null,
    quoted,
    replace_columns,
)
from touchline.operators.layout import collect_at_most
from touchline.operators.matrix import COUNT_COLUMN_MARKER, LABEL_COLUMN
from touchline.operators.quantiles import exact_quantiles
from touchline.operators.scaling import cast_to_double
from touchline.operators.stages import ParamsStage, param
from touchline.schemas import require_columns
from touchline.vocabulary import STRENGTH_COLUMNS

log = logging.getLogger(__name__)

# An approximate median has a relative rank error of at most 1 / MEDIAN_ACCURACY.
MEDIAN_ACCURACY = 10_000

# Categorical levels are stored in schema metadata, so their cardinality must be bounded.
MAX_LEVELS = 100_000

# With more aggregate expressions than this, Spark skips code generation for them and planning is very slow.
_MAX_AGGREGATES = 96


def _count_where(table: DataFrame, tests: Mapping[str, str]) -> DataFrame:
    """Count the rows matching each column's SQL predicate, as ``column_name, n, n_rows``.

    For wide tables, the predicates are exploded into rows so that a single aggregate handles any number of them.
    """
    if len(tests) <= _MAX_AGGREGATES:
        counts = ", ".join(f"count_if({predicate})" for predicate in tests.values())
        totals = table.selectExpr(
            f"posexplode(array({counts})) AS (place, n)", "count(*) AS n_rows"
        )
    else:
        exploded_df = table.selectExpr(
            f"posexplode(array({', '.join(tests.values())})) AS (place, holds)"
        )
        totals = exploded_df.groupBy("place").agg(
            count_if("holds").alias("n"), count("*").alias("n_rows")
        )
    return totals.select(
        array_literal(tests)[col("place")].alias("column_name"), "n", "n_rows"
    )


def count_missing(table: DataFrame) -> DataFrame:
    """Return ``column_name, n_missing, n_rows`` for every column of a non-empty table."""
    tests = {field.name: is_missing_sql(field) for field in table.schema}
    return _count_where(table, tests).withColumnRenamed("n", "n_missing")


def _collect_nonzero_counts(counts: DataFrame) -> dict[str, int]:
    """Return nonzero counts by column. Filters on the driver, as Spark would infer constraints for all column pairs."""
    return {name: n for name, n, _ in sorted(counts.collect()) if n}


def find_columns_with_missing(table: DataFrame) -> dict[str, int]:
    """Return the number of missing values for each column that has any."""
    return _collect_nonzero_counts(count_missing(table))


def _to_double_or_null(name: str) -> Column:
    return nan_to_null(named(name).try_cast("double"))


def exact_mean(value: Column) -> Column:
    """Return a mean aggregate, clamped to the values' range so that a constant column stays constant."""
    return least(greatest(avg(value), F.min(value)), F.max(value))


def compute_fill_values(
    table: DataFrame, columns: Sequence[str], strategy: str
) -> dict[str, float | None]:
    """Compute each column's ``mean``, exact ``median`` or ``approx_median``; use zero for any other strategy.

    Columns absent from the table are ignored. The statistic is None if all of a column's values are missing.
    """
    columns = [name for name in columns if name in table.columns]
    if not columns or strategy not in ("mean", "median", "approx_median"):
        return dict.fromkeys(columns, 0)
    if strategy == "median":
        unpivoted_df = table.select(
            posexplode(array(*map(_to_double_or_null, columns))).alias("place", "value")
        )
        medians = dict(
            exact_quantiles(unpivoted_df, ["place"], "value", {"median": 0.5}).collect()
        )
        return {name: medians.get(index) for index, name in enumerate(columns)}

    def build_agg(value: Column) -> Column:
        if strategy == "approx_median":
            return percentile_approx(value, 0.5, MEDIAN_ACCURACY)
        return when(~isnan(avg(value)), exact_mean(value))

    return dict(
        zip(
            columns,
            table.agg(
                *(build_agg(_to_double_or_null(name)) for name in columns)
            ).first(),
            strict=True,
        )
    )


def _filled(table: DataFrame, fills: Mapping[str, float | None]) -> DataFrame:
    def normalise_missing(name: str) -> Column:
        return (
            nan_to_null(named(name)) if is_floating(table.schema[name]) else named(name)
        )

    log.info("imputing %s", fills)
    return table.withColumns(
        {
            name: coalesce(normalise_missing(name), lit(fill))
            for name, fill in fills.items()
        }
    )


def impute(
    table: DataFrame, columns: Sequence[str] = STRENGTH_COLUMNS, strategy: str = "mean"
) -> DataFrame:
    """Impute missing values in ``columns`` using :func:`compute_fill_values`."""
    return _filled(table, compute_fill_values(table, columns, strategy))


class MissingValueImputer(ParamsStage, Estimator, HasInputCols):
    """A ``pyspark.ml`` estimator that runs :func:`compute_fill_values` on the input columns; empty columns get 0.

    The output feeds a model, so infinities and non-numeric strings also count as missing. MLlib's ``Imputer``
    supports neither an exact median nor a constant, and fails on an empty column.
    """

    strategy = param(
        "strategy", "mean, median or approx_median; anything else fills with zero"
    )
    defaults = {"strategy": "mean"}

    def _fit(self, table: DataFrame) -> "GapFillerModel":
        input_cols = self.getInputCols()
        fills = compute_fill_values(
            _to_finite_numbers(table, input_cols),
            input_cols,
            self.getOrDefault("strategy"),
        )
        return GapFillerModel(
            fills={name: float(fill or 0) for name, fill in fills.items()}
        )


class GapFillerModel(ParamsStage, Model):
    """Casts the fitted columns to double and imputes their missing values in place. Fails if a column is absent."""

    fills = param("fills", "each column's fill value")

    def _transform(self, table: DataFrame) -> DataFrame:
        fills = self.getOrDefault("fills")
        return _filled(_to_finite_numbers(table, list(fills)), fills)


def _to_finite_numbers(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    require_columns(table, columns, "the table to fill")
    finite_exprs = {
        name: f"if(abs({quoted(name)}) < double('inf'), {quoted(name)}, NULL)"
        for name in columns
    }
    return replace_columns(cast_to_double(table, columns), finite_exprs)


def fill_missing(
    table: DataFrame,
    count_mark: str = COUNT_COLUMN_MARKER,
    columns: Sequence[str] = STRENGTH_COLUMNS,
    strategy: str = "mean",
) -> DataFrame:
    """Fill missing event counts with zero, impute ``columns``, and log columns that still have missing values.

    Count columns are those whose name contains ``count_mark`` as a literal substring. Only those with missing
    values are rewritten, which keeps the query plan small for wide tables.
    """
    missing_counts = find_columns_with_missing(table)
    zero_fill_exprs = {
        field.name: f"if({is_missing_sql(field)}, CAST(0 AS {field.dataType.simpleString()}), {quoted(field.name)})"
        for field in table.schema
        if count_mark in field.name and field.name in missing_counts
    }
    zero_filled_df = replace_columns(table, zero_fill_exprs)
    fills = compute_fill_values(zero_filled_df, columns, strategy)
    still_missing = {
        name: n
        for name, n in missing_counts.items()
        if name not in zero_fill_exprs and fills.get(name) is None
    }
    if still_missing:
        log.warning("columns that still hold missing values: %s", still_missing)
    return _filled(zero_filled_df, fills)


def cast_to_integers(table: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast ``columns`` to 64-bit integers where the cast is lossless; log the others and leave them unchanged."""
    columns_to_cast = set(columns) & {
        name for name, dtype in table.dtypes if dtype != "bigint"
    }
    fields_to_check = [
        f
        for f in table.schema
        if f.name in columns_to_cast and not isinstance(f.dataType, IntegralType)
    ]
    if fields_to_check:
        lossy_checks = {
            field.name: f"NOT ({is_missing_sql(field)} OR {_is_integer_sql(field)})"
            for field in fields_to_check
        }
        lossy_columns = _collect_nonzero_counts(_count_where(table, lossy_checks))
        if lossy_columns:
            log.warning(
                "columns that cannot become integers: %s", ", ".join(lossy_columns)
            )
        columns_to_cast.difference_update(lossy_columns)
    return replace_columns(
        table, {name: f"try_cast({quoted(name)} AS BIGINT)" for name in columns_to_cast}
    )


def _is_integer_sql(field: StructField) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, FractionalType):
        return f"({name} % 1 = 0 AND {name} >= {-(2**63)} AND {name} < {2**63})"
    return f"try_cast({name} AS BIGINT) IS NOT NULL"


def mark_categorical(table: DataFrame, column: str) -> DataFrame:
    """Store a column's levels in its metadata as an MLlib nominal attribute, leaving its values unchanged.

    Fails if the column has more than :data:`MAX_LEVELS` levels, which is too many for a label.
    """
    rows = collect_at_most(
        table.select(named(column)).dropna().distinct(),
        MAX_LEVELS,
        f"levels of column {column}",
    )
    levels = [str(level) for level in sorted(row[0] for row in rows)]
    nominal_col = named(column).alias(
        column,
        metadata={"ml_attr": {"type": "nominal", "name": column, "vals": levels}},
    )
    return table.withColumn(column, nominal_col)


def get_categorical_levels(field: StructField) -> list[str] | None:
    """Return the levels stored by :func:`mark_categorical`, or None for any other column."""
    return field.metadata.get("ml_attr", {}).get("vals")


def enforce_types(
    table: DataFrame,
    count_mark: str = COUNT_COLUMN_MARKER,
    label: str = LABEL_COLUMN,
    intercept: str = "intercept",
) -> DataFrame:
    """Cast counts and the intercept to integers where possible and mark the label categorical. Ignores absent columns."""
    integer_cols = [
        name for name in table.columns if count_mark in name or name == intercept
    ]
    typed_df = cast_to_integers(table, integer_cols)
    return (
        mark_categorical(typed_df, label)
        if label in table.columns and label not in integer_cols
        else typed_df
    )

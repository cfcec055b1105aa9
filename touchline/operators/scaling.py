"""Standard scaling by mean and population standard deviation, as a ``pyspark.ml`` estimator and model.

MLlib's ``StandardScaler`` divides by the sample standard deviation and works on a single vector column, so it gives
different results and loses the column names.
"""

import logging
import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param.shared import HasInputCols
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, expr, posexplode, stddev_pop, when
from pyspark.sql.types import StringType

from touchline.functions.columns import named, quoted, replace_columns
from touchline.functions.parsing import parse_double
from touchline.operators.layout import collect_at_most
from touchline.operators.stages import ParamsStage, param
from touchline.session import create_local_dataframe
from touchline.workspace import safe_overwrite_writer

log = logging.getLogger(__name__)

SCALER_SCHEMA = "column_name string, position int, n long, mean double, scale double"
MAX_SCALED_COLUMNS = 2_000_000


class ScalingError(ValueError):
    """Raised when a column has no finite mean and standard deviation."""


class ColumnScale(NamedTuple):
    """Fitted statistics for one column: 1-based position in the input, row count, mean and standard deviation."""

    column_name: str
    position: int
    n: int
    mean: float
    scale: float


class Scaler(ParamsStage, Model):
    """Model holding fitted means and standard deviations. A constant column has scale 1 and maps to exactly 0.

    ``transform`` standardises, in place, the fitted columns present in a batch or streaming DataFrame. Nulls are
    preserved and no rows are dropped. In addition to MLlib's ``save`` and ``load``, the statistics can be persisted
    as a table that any tool can read.
    """

    fits = param("fits", "each column's name, position, number of rows, mean and scale")

    def __init__(self, columns: Iterable[ColumnScale] = ()):
        super().__init__(
            fits=[
                list(stats)
                for stats in sorted(columns, key=lambda stats: stats.position)
            ]
        )

    @property
    def columns(self) -> tuple[ColumnScale, ...]:
        """The per-column statistics, in the column order of the training data."""
        return tuple(ColumnScale(*stats) for stats in self.getOrDefault("fits"))

    def _transform(self, df: DataFrame) -> DataFrame:
        scaling_exprs = {
            name: f"({quoted(name)} - {mean!r}D) / {scale!r}D"
            for name, _, _, mean, scale in self.columns
        }
        return replace_columns(cast_to_double(df, list(scaling_exprs)), scaling_exprs)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per fitted column."""
        return create_local_dataframe(spark, self.columns, SCALER_SCHEMA)

    def save_table(self, spark: SparkSession, path: str) -> None:
        """Write the scaler as Parquet, overwriting any existing output."""
        safe_overwrite_writer(self.to_table(spark).coalesce(1), path).parquet(path)

    @classmethod
    def load_table(cls, spark: SparkSession, path: str) -> "Scaler":
        """Load a scaler written by :meth:`save_table`."""
        rows = collect_at_most(
            spark.read.schema(SCALER_SCHEMA).parquet(path),
            MAX_SCALED_COLUMNS,
            "scaled columns",
        )
        return cls(ColumnScale(*row) for row in rows)


class Standardizer(ParamsStage, Estimator, HasInputCols):
    """Fits a :class:`Scaler` in one pass, using the rows with a numeric value in every input column.

    Input columns missing from the DataFrame are ignored. With no columns or no rows, the scaler is a no-op. An
    infinite value raises :class:`ScalingError`.
    """

    def _fit(self, df: DataFrame) -> Scaler:
        positions = {name: position for position, name in enumerate(df.columns, 1)}
        input_columns = [
            name for name in dict.fromkeys(self.getInputCols()) if name in positions
        ]
        if not input_columns:
            return Scaler()
        values = expr(f"array({', '.join(map(quoted, input_columns))})")
        scaler = fit_array_scaler(
            _drop_incomplete_rows(df, input_columns), values, input_columns, positions
        )
        invalid_columns = [
            name
            for name, *_, mean, scale in scaler.columns
            if not (math.isfinite(mean) and 0 < scale < math.inf)
        ]
        if invalid_columns:
            raise ScalingError(
                f"these columns have no finite mean and deviation: {', '.join(invalid_columns)}"
            )
        return scaler


def cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the given columns to double, skipping any missing from ``df``. Non-numeric strings become null."""
    target_columns = set(columns)
    string_columns = [
        field.name
        for field in df.schema
        if field.name in target_columns and isinstance(field.dataType, StringType)
    ]
    parsed = df.withColumns(
        {name: parse_double(named(name)) for name in string_columns}
    )
    return replace_columns(
        parsed, {name: f"double({quoted(name)})" for name in target_columns}
    )


def _drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return cast_to_double(df, columns).dropna(subset=[quoted(name) for name in columns])


def fit_array_scaler(
    df: DataFrame, values: Column, names: Sequence[str], positions: Mapping[str, int]
) -> Scaler:
    """Fit a scaler on an array column whose elements correspond to ``names``. Empty input gives an empty scaler.

    Grouping by array index keeps the query plan as small for 1,600 columns as for two, and each task emits
    one partial aggregate per column.
    """
    elements = df.select(
        posexplode(values.cast("array<double>")).alias("place", "value")
    )
    is_constant = F.min("value") == F.max("value")
    column_stats = elements.groupBy("place").agg(
        count("value"),
        when(is_constant, F.min("value")).otherwise(avg("value")),
        when(is_constant, 1.0).otherwise(stddev_pop("value")),
    )
    return Scaler(
        ColumnScale(names[index], positions[names[index]], *stats)
        for index, *stats in column_stats.collect()
    )


def scale_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, Scaler | None]:
    """Standardise the given columns that are present in ``df``, and return the result with the fitted scaler.

    Rows with a null or non-numeric value in any of them are dropped first. The scaler is None if no columns or rows
    remain. It is also None if fitting fails on an infinite value, in which case all rows are returned unscaled.
    """
    existing_columns = set(df.columns)
    input_columns = [name for name in columns if name in existing_columns]
    if not input_columns:
        log.warning("none of the columns to scale is in the table")
        return df, None
    try:
        scaler = Standardizer(inputCols=input_columns).fit(df)
        complete_df = _drop_incomplete_rows(df, input_columns)
    except ScalingError as error:
        log.warning("nothing is scaled, since %s", error)
        return cast_to_double(df, input_columns), None
    if not scaler.columns:
        log.warning("no row has a number in all columns to scale")
        return complete_df, None
    return scaler.transform(complete_df), scaler

"""The wide feature matrix: one row per match and one column per side, event type and minute.

Query planning over 1,600 columns is slow and shuffling them is wasteful. A match's counts therefore stay in one
sparse ``series`` column while the matrix is joined, imputed and scaled, and are widened in the final projection.
"""

from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, flatten, posexplode, transform

from touchline.functions.columns import array_literal, quoted
from touchline.functions.outcomes import matrix_label
from touchline.operators.counts import (
    event_types,
    expand_series,
    match_series,
    minute_counts,
)
from touchline.operators.ratings import compute_team_strengths
from touchline.schemas import require_columns
from touchline.session import temporary_setting
from touchline.vocabulary import ALL_MINUTES, MATCH_MINUTES, SIDES, STRENGTH_COLUMNS
from touchline.workspace import checkpoint_table, safe_overwrite_writer, save_parquet

COUNT_COLUMN_MARKER = "_cum_"
LABEL_COLUMN = "Outcome"

# Statistics on the count columns never enable data skipping, and they slow down the write.
_WIDE_PARQUET_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#game_id": "true",
}


def _column_sort_key(name: str) -> tuple[int, str]:
    minute = name.rpartition(COUNT_COLUMN_MARKER)[2]
    return int(minute) if minute.isdecimal() else 0, name


@dataclass(frozen=True)
class CountLayout:
    """Defines the count columns for a list of event types and converts to and from the wide format."""

    types: tuple[str, ...]

    @cached_property
    def series(self) -> list[str]:
        """The series names, such as ``Home_goal``."""
        return [f"{side}_{event_type}" for side in SIDES for event_type in self.types]

    @property
    def differs_in_case(self) -> bool:
        """Whether any two event types differ only in case."""
        return len({event_type.lower() for event_type in self.types}) < len(self.types)

    @cached_property
    def _places(self) -> dict[str, int]:
        """Each column's index in the flattened array of cumulative counts for all series."""
        names = (
            f"{series}{COUNT_COLUMN_MARKER}{minute}"
            for series in self.series
            for minute in ALL_MINUTES
        )
        return {name: index for index, name in enumerate(names)}

    @cached_property
    def columns(self) -> list[str]:
        """The count column names, such as ``Home_goal_cum_1``, sorted by minute and then by name."""
        return sorted(self._places, key=_column_sort_key)

    def _with_totals(self, sparse_df: DataFrame) -> DataFrame:
        return expand_series(sparse_df, self.series).withColumn(
            "series", flatten("series")
        )

    def widen(self, sparse_df: DataFrame) -> DataFrame:
        """Replace the ``series`` column with the individual count columns, at the same position.

        A single generator expression produces them. With separate aliases, the optimizer would infer constraints
        for every pair of columns at each downstream filter or join.
        """
        values_sql = ", ".join(
            f"get(series, {self._places[name]})" for name in self.columns
        )
        counts_expr = f"inline(array(struct({values_sql}))) AS ({', '.join(map(quoted, self.columns))})"
        select_exprs = [quoted(name) for name in sparse_df.columns]
        series_index = sparse_df.columns.index("series")
        select_exprs[series_index : series_index + 1] = (
            [counts_expr] if self.columns else []
        )
        with _disable_variable_substitution(sparse_df):
            return self._with_totals(sparse_df).selectExpr(select_exprs)

    def totals(self, sparse_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame with all counts flattened into the ``series`` array, and each element's column name."""
        return self._with_totals(sparse_df), list(self._places)

    def pack(self, wide_df: DataFrame) -> DataFrame:
        """Replace the count columns of a wide matrix with a single ``counts`` array."""
        passthrough_columns = [
            name
            for name in wide_df.columns
            if name not in self._places and name != "game_id"
        ]
        return _pack_count_columns(wide_df, self.columns, passthrough_columns)

    def pack_sparse(self, sparse_df: DataFrame) -> DataFrame:
        """Return the equivalent of :meth:`widen` followed by :meth:`pack`, without creating the wide columns."""
        indices = array_literal((self._places[name] for name in self.columns), "INT")
        counts = transform(
            array("series"),
            lambda totals: transform(indices, lambda index: totals[index]),
        )[0]
        return (
            self._with_totals(sparse_df)
            .withColumn("series", counts)
            .withColumnRenamed("series", "counts")
        )

    def narrow(self, wide_df: DataFrame) -> DataFrame:
        """Unpivot to ``game_id, series, counts``: one row per match and series, with its 90 columns as an array."""
        exploded = _pack_count_columns(wide_df, list(self._places)).select(
            "*", posexplode(array_literal(self.series))
        )
        counts_expr = (
            f"slice(counts, pos * {MATCH_MINUTES} + 1, {MATCH_MINUTES}) AS counts"
        )
        return exploded.selectExpr("game_id", "col AS series", counts_expr)


def _disable_variable_substitution(df: DataFrame) -> AbstractContextManager:
    """Temporarily disable ``${name}`` substitution in SQL, because count column names are derived from data."""
    return temporary_setting(df.sparkSession, "spark.sql.variable.substitute", "false")


def _pack_count_columns(
    wide_df: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Select ``game_id``, ``columns`` packed into a ``counts`` array, and ``passthrough_columns`` unchanged."""
    counts_expr = (
        f"CAST(array({', '.join(map(quoted, columns))}) AS ARRAY<BIGINT>) AS counts"
    )
    with _disable_variable_substitution(wide_df):
        return wide_df.selectExpr(
            "game_id", counts_expr, *map(quoted, passthrough_columns)
        )


def _with_layout(
    sparse_df: DataFrame, types: Sequence[str] | None
) -> tuple[DataFrame, CountLayout]:
    if types is None:
        sparse_df = checkpoint_table(sparse_df)
        types = event_types(sparse_df)
    return sparse_df, CountLayout(tuple(sorted(set(types))))


def build_sparse_counts(
    incidents: DataFrame, matches: DataFrame, types: Sequence[str] | None = None
) -> tuple[DataFrame, CountLayout]:
    """Return ``game_id, series`` for each match with counted events, and the layout needed to widen it.

    Event types are inferred from the data by default. Passing ``types`` keeps the schema stable and saves a job.
    """
    return _with_layout(match_series(minute_counts(incidents, matches)), types)


def build_cumulative_counts(
    incidents: DataFrame, matches: DataFrame, types: Sequence[str] | None = None
) -> DataFrame:
    """Build the wide table of cumulative counts from raw incidents."""
    sparse_df, layout = build_sparse_counts(incidents, matches, types)
    return layout.widen(sparse_df)


def assemble_features(
    counts: DataFrame, strengths: DataFrame, matches: DataFrame
) -> DataFrame:
    """Add both team strengths, an intercept and the label to wide or sparse counts.

    The result contains the matches in ``counts``. Nothing is imputed or scaled.
    """
    require_columns(counts, ["game_id"], "counts")
    require_columns(strengths, ["game_id", *STRENGTH_COLUMNS], "strengths")
    require_columns(matches, ["id", "home_team_goal", "away_team_goal"], "matches")
    labels = matches.select(
        col("id").alias("game_id"), matrix_label().alias(LABEL_COLUMN)
    )
    count_columns = sorted(
        (name for name in counts.columns if name != "game_id"), key=_column_sort_key
    )
    joined = counts.join(
        strengths.select("game_id", *STRENGTH_COLUMNS), "game_id", "left"
    ).join(labels, "game_id", "left")
    return joined.selectExpr(
        "game_id",
        *map(quoted, count_columns),
        *STRENGTH_COLUMNS,
        "1L AS intercept",
        LABEL_COLUMN,
    )


def build_sparse_features(
    incidents: DataFrame,
    matches: DataFrame,
    attributes: DataFrame,
    types: Sequence[str] | None = None,
) -> tuple[DataFrame, CountLayout]:
    """Return the feature matrix with sparse counts, and the layout needed to widen it."""
    counts = match_series(minute_counts(incidents, matches))
    return _with_layout(
        assemble_features(counts, compute_team_strengths(matches, attributes), matches),
        types,
    )


def _case_sensitive_scope(df: DataFrame, layout: CountLayout) -> AbstractContextManager:
    """Temporarily enable case sensitivity if event types differ only in case, to avoid ambiguous column names."""
    case_sensitive = temporary_setting(
        df.sparkSession, "spark.sql.caseSensitive", "true"
    )
    return case_sensitive if layout.differs_in_case else nullcontext()


def write_wide(sparse_df: DataFrame, layout: CountLayout, path: str) -> None:
    """Write the wide table as Parquet, overwriting any existing output."""
    with _case_sensitive_scope(sparse_df, layout):
        safe_overwrite_writer(layout.widen(sparse_df), path).options(
            **_WIDE_PARQUET_OPTIONS
        ).parquet(path)


def save_wide(
    sparse_df: DataFrame,
    layout: CountLayout,
    path: str,
    reshape: Callable = CountLayout.pack,
) -> DataFrame:
    """Write the wide table like :func:`write_wide`, then read it back and apply ``reshape``."""
    with _case_sensitive_scope(sparse_df, layout):
        saved = reshape(
            layout, save_parquet(layout.widen(sparse_df), path, **_WIDE_PARQUET_OPTIONS)
        )
        return checkpoint_table(saved) if layout.differs_in_case else saved

"""Model inputs for each match: a sparse list of modelled events, both team strengths and the outcome.

Only about 100 of a match's 1,440 (series, minute) cells contain an event. Events are therefore shuffled,
stored and cached in sparse form, and tasks convert them to dense arrays one block of matches at a time.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, when
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from touchline.functions.columns import array_literal, is_finite
from touchline.functions.outcomes import recorded_outcome
from touchline.functions.series import SERIES_NAME
from touchline.operators.counts import minute_counts
from touchline.operators.ratings import compute_team_strengths
from touchline.vocabulary import MATCH_MINUTES, MODELLED_SERIES, STRENGTH_COLUMNS

N_SERIES = len(MODELLED_SERIES)
FEATURE_COLUMNS = ("events", *STRENGTH_COLUMNS)
EVENTS_TYPE = ArrayType(
    StructType().add("minute", "integer").add("series", "integer").add("n", "long")
)

# Number of matches a task converts to dense arrays at once (about 6 MB of counts).
BLOCK_ROWS = 512


def aggregate_match_events(counts: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate per-minute counts by match into ``game_id, events`` and any extra aggregates.

    ``events`` is an array of ``(minute, series, n)`` structs for the modelled event types, sorted by minute.
    """
    series_index = (
        array_position(array_literal(MODELLED_SERIES), expr(SERIES_NAME)).cast("int")
        - 1
    )
    events = expr(
        "sort_array(collect_list(struct(minute, series, n)) FILTER (WHERE series >= 0))"
    )
    return (
        counts.withColumn("series", series_index)
        .groupBy("game_id")
        .agg(events.alias("events"), *aggregates)
    )


def attach_strengths(events: DataFrame, strengths: DataFrame) -> DataFrame:
    """Left join both team strengths to each match. Missing or non-finite strengths become null."""
    finite_strengths = [
        when(is_finite(col(name)), col(name)).alias(name) for name in STRENGTH_COLUMNS
    ]
    return events.join(
        strengths.select("game_id", *finite_strengths), "game_id", "left"
    )


def build_model_inputs(
    incidents: DataFrame,
    matches: DataFrame,
    attributes: DataFrame,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Return ``game_id, events``, both strengths, ``outcome`` and the ``keep`` columns per match.

    Only matches with counted events are included. The outcome is null for a match without a score.
    """
    features_df = attach_strengths(
        aggregate_match_events(minute_counts(incidents, matches)),
        compute_team_strengths(matches, attributes),
    )
    outcomes_df = matches.select(
        col("id").alias("game_id"), recorded_outcome().alias("outcome"), *keep
    )
    return features_df.join(outcomes_df, "game_id")


def finished_match_inputs(
    incidents: DataFrame,
    matches: DataFrame,
    attributes: DataFrame,
    keep: Sequence[str | Column] = (),
) -> DataFrame:
    """Return :func:`build_model_inputs` for matches that have both a home and an away score."""
    return build_model_inputs(
        incidents,
        matches.dropna(subset=["home_team_goal", "away_team_goal"]),
        attributes,
        keep,
    )


def iter_blocks(
    batches: Iterator[pa.RecordBatch], block_rows: int = BLOCK_ROWS
) -> Iterator[pa.RecordBatch]:
    """Slice Arrow batches into blocks small enough to fit in memory as dense arrays."""
    for batch in batches:
        for start in range(0, batch.num_rows, block_rows):
            yield batch.slice(start, block_rows)


def column_to_numpy(block: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a scalar column to a vector, or a column of equal-length arrays to a matrix. Nulls become NaN."""
    column = block[name]
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols,
        matrix.astype(np.float64).ravel(),
    )


def counts_to_events(counts: np.ndarray) -> pa.ListArray:
    """Convert dense per-minute counts (matches x minutes x series) to a sparse ``events`` column."""
    match_index, minute_index, series_index = counts.nonzero()
    fields = [
        minute_index.astype(np.int32) + 1,
        series_index.astype(np.int32),
        counts[match_index, minute_index, series_index].astype(np.int64),
    ]
    offsets = match_index.searchsorted(np.arange(len(counts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields, EVENTS_TYPE.elementType.names)
    )


def extract_counts(
    block: pa.RecordBatch, max_minute: int = MATCH_MINUTES, cumulative: bool = True
) -> np.ndarray:
    """Return cumulative or per-minute event counts as a dense array (matches x minutes x series)."""
    events = block["events"].flatten()
    match_index = np.repeat(
        np.arange(block.num_rows), block["events"].value_lengths().to_numpy()
    )
    minute, series_index, n = (
        events.field(name).to_numpy() for name in ("minute", "series", "n")
    )
    in_range = minute <= max_minute
    counts = np.zeros((block.num_rows, max_minute, N_SERIES))
    counts[match_index[in_range], minute[in_range] - 1, series_index[in_range]] = n[
        in_range
    ]
    if cumulative:
        for minute_index in range(1, max_minute):
            counts[:, minute_index] += counts[:, minute_index - 1]
    return counts


def standardise_strengths(
    block: pa.RecordBatch, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Standardise strengths with each scaler, returning matches x scalers x sides. Missing values become 0."""
    strengths = np.stack(
        [column_to_numpy(block, name) for name in STRENGTH_COLUMNS], axis=1
    )[:, None, :]
    return np.where(
        np.isnan(strengths),
        0.0,
        (strengths - np.atleast_2d(means)) / np.atleast_2d(scales),
    )


def build_compact_features(
    block: pa.RecordBatch, minutes: np.ndarray, means: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Build the compact model's features (minutes x matches x 18): cumulative counts, then strengths."""
    counts = extract_counts(block, minutes.max(initial=1))[:, minutes - 1]
    strengths = np.broadcast_to(
        standardise_strengths(block, means, scales),
        (*counts.shape[:2], len(STRENGTH_COLUMNS)),
    )
    return np.concatenate([counts.swapaxes(0, 1), strengths.swapaxes(0, 1)], axis=2)


def with_array_columns(
    inputs: DataFrame,
    names: Sequence[str],
    compute: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    drop: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Add array columns from the matrices ``compute`` returns for each block, with one matrix row per match."""
    new_fields = [StructField(name, ArrayType(DoubleType())) for name in names]
    schema = StructType([*inputs.drop(*drop).schema, *new_fields])

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            matrices = compute(block)
            columns = [
                *block.drop_columns(list(drop)).columns,
                *(matrix_to_list_array(matrices[name]) for name in names),
            ]
            yield pa.record_batch(columns, schema.names)

    return inputs.mapInArrow(append_columns, schema)

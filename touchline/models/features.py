"""Conversions between sparse model inputs and dense formats: per-minute feature vectors and the wide matrix."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit

from touchline.models.inputs import (
    EVENTS_TYPE,
    N_SERIES,
    counts_to_events,
    iter_blocks,
    extract_counts,
    standardise_strengths,
    column_to_numpy,
    with_array_columns,
)
from touchline.models.passes import Fold, describe_folds
from touchline.operators.matrix import LABEL_COLUMN, CountLayout
from touchline.operators.scaling import Scaler
from touchline.schemas import validate_minutes, require_columns
from touchline.vocabulary import MODELLED_TYPES, STRENGTH_COLUMNS

# Maps each vector column to whether its counts are cumulative (True) or per-minute (False).
VECTORS = {"x": True, "x_per_minute": False}


def build_feature_vectors(
    inputs_df: DataFrame,
    minutes: Sequence[int],
    fold: Fold | None = None,
    vector_cols: Sequence[str] = tuple(VECTORS),
) -> DataFrame:
    """Build feature vectors of length 16t + 2, with one row per match and minute t.

    Each vector holds the counts in minute order, followed by both strengths standardised with ``fold``'s scaler.
    By default the scaler is fitted on the inputs. Each match is densified once and then sliced for each minute.
    """
    minutes = validate_minutes(minutes)
    fold = fold or next(iter(describe_folds(inputs_df)), None)

    def densify(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        counts = {
            name: extract_counts(batch, minutes[-1], VECTORS[name]).reshape(
                batch.num_rows, -1
            )
            for name in vector_cols
        }
        return {
            **counts,
            "strengths": standardise_strengths(batch, fold.means, fold.scales)[:, 0],
        }

    sliced_cols = {
        name: concat(F.slice(name, 1, col("minute") * N_SERIES), "strengths")
        for name in vector_cols
    }
    dense_df = with_array_columns(inputs_df, [*vector_cols, "strengths"], densify)
    return (
        dense_df.withColumn("minute", explode(lit(minutes)))
        .withColumns(sliced_cols)
        .drop("strengths")
    )


def inputs_from_matrix(matrix_df: DataFrame, scaler: Scaler = Scaler()) -> DataFrame:
    """Convert a wide feature matrix to model inputs, inverting any scaling of the strengths by ``scaler``.

    Only the modelled event types are read. Missing count columns default to zero.
    """
    require_columns(
        matrix_df, ["game_id", *STRENGTH_COLUMNS, LABEL_COLUMN], "the feature matrix"
    )
    available_cols = set(matrix_df.columns)
    scaler_stats = {stats.column_name: stats for stats in scaler.columns}
    count_exprs = [
        name if name in available_cols else "0"
        for name in CountLayout(MODELLED_TYPES).columns
    ]
    strength_cols = [
        (
            col(name) * scaler_stats[name].scale + scaler_stats[name].mean
            if name in scaler_stats
            else col(name)
        ).alias(name)
        for name in STRENGTH_COLUMNS
    ]
    totals_col = expr(f"CAST(array({', '.join(count_exprs)}) AS ARRAY<BIGINT>)").alias(
        "totals"
    )
    dense_df = matrix_df.select(
        "game_id", *strength_cols, col(LABEL_COLUMN).alias("outcome"), totals_col
    )

    def to_sparse_events(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches):
            cumulative_counts = column_to_numpy(batch, "totals").reshape(
                batch.num_rows, -1, N_SERIES
            )
            yield batch.drop_columns("totals").append_column(
                "events",
                counts_to_events(np.diff(cumulative_counts, axis=1, prepend=0)),
            )

    return dense_df.mapInArrow(
        to_sparse_events, dense_df.drop("totals").schema.add("events", EVENTS_TYPE)
    )

"""Distributed aggregation passes over training data.

Every model is fitted from sums over matches: likelihoods, gradients and cross products. Each task computes a
partial sum, a tree aggregation merges the results, and only model-sized arrays are collected to the driver.
"""

import logging
import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    sqrt,
    var_pop,
    when,
)

from touchline.models.inputs import BLOCK_ROWS, FEATURE_COLUMNS, iter_blocks
from touchline.operators.cleaning import exact_mean
from touchline.vocabulary import OUTCOMES, STRENGTH_COLUMNS

log = logging.getLogger(__name__)

Kernel = Callable[[pa.RecordBatch], Sequence[np.ndarray]]

# Number of partial sums merged at each node of the aggregation tree.
FAN_IN = 16

# Collect partial sums directly up to this many values in total (8 MB). Above that, merge them on an executor first.
MAX_COLLECTED_VALUES = 1 << 20

# Bounds on matches per task: enough to amortise task startup, but few enough to keep retries cheap.
MIN_ROWS_PER_TASK = 750
MOST_TASK_ROWS = 200_000


def sum_elementwise(array_lists: Iterable[Sequence[np.ndarray]]) -> list[np.ndarray]:
    """Sum several lists of arrays element-wise."""
    totals = []
    for arrays in array_lists:
        if totals:
            for total, array in zip(totals, arrays, strict=True):
                total += array
        else:
            totals = [np.array(array, dtype=np.float64) for array in arrays]
    return totals


def _pack_array(total: np.ndarray) -> tuple[tuple[int, ...], np.ndarray]:
    """Return an array's shape and values, keeping only the lower triangles of symmetric matrices."""
    is_symmetric = total.ndim > 1 and np.array_equal(total, total.mT)
    return total.shape, (
        total[..., np.tri(total.shape[-1], dtype=bool)] if is_symmetric else total
    )


def _unpack_array(shape: tuple[int, ...], values: np.ndarray) -> np.ndarray:
    if values.shape == shape:
        return values
    total = np.empty(shape)
    lower_mask = np.tri(shape[-1], dtype=bool)
    total[..., lower_mask] = total.mT[..., lower_mask] = values
    return total


def _serialize_sums(totals: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    if totals:
        yield pa.record_batch(
            {"sums": [pickle.dumps([_pack_array(total) for total in totals])]}
        )


def _merge_partial_sums(batches: Iterable[pa.RecordBatch]) -> list[np.ndarray]:
    partial_sums = (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["sums"]
    )
    return sum_elementwise(
        [_unpack_array(*packed) for packed in partial_sum]
        for partial_sum in partial_sums
    )


def sum_blocks(
    table: DataFrame,
    kernel: Kernel,
    partitions: int,
    block_rows: int = BLOCK_ROWS,
    values: int = 0,
) -> list[np.ndarray]:
    """Sum the arrays ``kernel`` returns for each block of a table. Return an empty list for an empty table.

    For large arrays, set ``values`` to their approximate element count so that only the final sum is collected.
    """
    partial_sums = table.mapInArrow(
        lambda batches: _serialize_sums(
            sum_elementwise(map(kernel, iter_blocks(batches, block_rows)))
        ),
        "sums binary",
    )
    while partitions > FAN_IN or (
        partitions > 1 and partitions * values > MAX_COLLECTED_VALUES
    ):
        partitions = math.ceil(partitions / FAN_IN)
        partial_sums = partial_sums.repartition(partitions).mapInArrow(
            lambda batches: _serialize_sums(_merge_partial_sums(batches)), "sums binary"
        )
    return _merge_partial_sums(partial_sums.toArrow().to_batches())


@dataclass(frozen=True)
class Fold:
    """A training fold: its index in the ``trains`` flags (``place``), outcome counts and scaler statistics."""

    place: int
    outcome_counts: tuple[int, int, int]
    means: tuple[float, float]
    scales: tuple[float, float]

    @property
    def size(self) -> int:
        """The number of matches."""
        return sum(self.outcome_counts)


def describe_folds(inputs: DataFrame, trains: Column | None = None) -> list[Fold]:
    """Summarise each non-empty fold. ``trains`` has one flag per fold; by default all matches form one fold.

    Scaler statistics are those of the mean-imputed strengths. A strength with zero variance gets a scale of 1.
    """
    fold_flags = posexplode(F.array(lit(True)) if trains is None else trains).alias(
        "place", "member"
    )
    membership_df = inputs.select("outcome", *STRENGTH_COLUMNS, fold_flags).filter(
        "member"
    )

    def compute_scale(name: str) -> Column:
        stddev = sqrt(var_pop(name) * count(name) / count("*"))
        return when(F.min(name) < F.max(name), stddev).otherwise(1.0)

    stats_df = membership_df.groupBy("place").agg(
        F.array(*(count_if(col("outcome") == outcome) for outcome in OUTCOMES)),
        F.array(
            *(coalesce(exact_mean(col(name)), lit(0.0)) for name in STRENGTH_COLUMNS)
        ),
        F.array(*map(compute_scale, STRENGTH_COLUMNS)),
    )
    return [
        Fold(fold_index, *map(tuple, statistics))
        for fold_index, *statistics in sorted(stats_df.collect())
    ]


class TrainingSet:
    """Context manager that caches the training matches of one or more folds for repeated passes.

    ``inputs`` should be a checkpoint or a stored table, so partitions lost with an executor are reread rather
    than recomputed. ``folds`` includes only folds with all three outcomes, since the others cannot be fitted.
    """

    def __init__(
        self, inputs: DataFrame, trains: Column | None = None, keep: Sequence[str] = ()
    ):
        trains = F.array(lit(True)) if trains is None else trains
        train_df = inputs.select(
            "game_id", *FEATURE_COLUMNS, "outcome", *keep, trains.alias("trains")
        ).filter(col("outcome").isNotNull() & array_contains("trains", True))
        self.folds = [
            fold
            for fold in describe_folds(train_df, col("trains"))
            if all(fold.outcome_counts)
        ]
        if not self.folds:
            log.warning("nothing can be fitted: no training set has all three outcomes")
        n_matches = self.size = (
            train_df.count()
            if len(self.folds) > 1
            else sum(fold.size for fold in self.folds) or 1
        )
        parallelism = inputs.sparkSession.sparkContext.defaultParallelism
        self.partitions = max(
            min(parallelism, math.ceil(n_matches / MIN_ROWS_PER_TASK)),
            math.ceil(n_matches / MOST_TASK_ROWS),
        )
        self.rows = train_df.repartition(
            self.partitions, "game_id"
        ).sortWithinPartitions("trains", "game_id")

    def __enter__(self) -> "TrainingSet":
        self.rows.persist()
        return self

    def __exit__(self, *exc_info) -> None:
        self.rows.unpersist()

    def sum(
        self, kernel: Kernel, block_rows: int = BLOCK_ROWS, values: int = 0
    ) -> list[np.ndarray]:
        """Sum the kernel's output arrays over all training matches in one pass."""
        return sum_blocks(self.rows, kernel, self.partitions, block_rows, values)

    def sum_fold(self, fold: Fold, kernel: Kernel, values: int = 0) -> list[np.ndarray]:
        """Sum the kernel's output arrays over one fold, using a partition count proportional to its size."""
        partitions = math.ceil(self.partitions * fold.size / self.size)
        fold_df = self.rows.filter(col("trains")[fold.place])
        if partitions < self.partitions:
            # Without a shuffle, a small fold's few tasks would have to scan the rows of every fold.
            fold_df = fold_df.repartition(partitions, "game_id").sortWithinPartitions(
                "game_id"
            )
        return sum_blocks(fold_df, kernel, partitions, values=values)

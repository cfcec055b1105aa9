"""Convergence diagnostics and summaries of MCMC traces: ``chain_id, minute, parameter, iteration, value``.

A chain may be far too large for a single task, so no step puts a whole chain into one window partition.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    count,
    expr,
    floor,
    min_by,
    percentile_approx,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.columns import is_finite
from touchline.operators.quantiles import exact_quantiles
from touchline.vocabulary import INTERVAL_QUANTILES
from touchline.workspace import checkpoint_table

SERIES_KEY = ("chain_id", "minute", "parameter")
CUTOFFS = ("delta1", "delta2")
BURN_IN = 100
THINNING = 10

# Geweke test thresholds: the minimum series length and the largest |z| that passes.
MIN_SERIES_LENGTH = 20
CRITICAL_Z = 1.96

# Candidate burn-in lengths, in tenths of a series.
BURN_IN_TENTHS = (0, 1, 2, 3, 4, 5)

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Chunk size: the number of iterations collected into one array.
STRETCH = 4_096

_SEGMENT_FIELDS = {
    "tenths": pa.int32(),
    "early": pa.bool_(),
    "kept": pa.int64(),
    "length": pa.int64(),
}
_SUM_COLUMNS = (
    "anchor",
    "total_total",
    "total_size",
    "size_size",
    "own_sum",
    "smallest",
    "largest",
)
_BLOCK_SUMS_SCHEMA = pa.schema(
    _SEGMENT_FIELDS | dict.fromkeys(_SUM_COLUMNS, pa.float64())
)


def _blocks(traces: DataFrame, chunk_size: int) -> DataFrame:
    """Split each series of ``n`` finite, deduplicated draws into blocks from ``start`` to ``end``.

    A block's ``values`` include the preceding sqrt(``n``) draws, the maximum lag the test can need.
    Only chunk sizes go through a window; the values themselves are shuffled as bounded arrays.
    """
    chunks = checkpoint_table(
        traces.where(is_finite(col("value")))
        .groupBy(*SERIES_KEY, floor(col("iteration") / chunk_size).alias("stretch"))
        .agg(expr("sort_array(collect_set(struct(iteration, value))).value AS values"))
        .withColumn("size", array_size("values"))
    )
    window = Window.partitionBy(*SERIES_KEY)
    size_sum = F.sum("size")
    offsets = chunks.select(
        *SERIES_KEY,
        "stretch",
        size_sum.over(window.orderBy("stretch")).alias("through"),
        size_sum.over(window).alias("n"),
    )
    slices = (
        chunks.join(offsets, [*SERIES_KEY, "stretch"])
        .selectExpr(
            "*",
            "through - size AS since",
            "floor(sqrt(n)) AS lags",
            f"greatest(lags, {chunk_size}) AS width",
        )
        .withColumn(
            "start",
            expr(
                "explode(sequence(since div width * width, least(through + lags, n) - 1, width))"
            ),
        )
        .selectExpr(
            "*",
            "least(start + width, n) AS end",
            "greatest(start - lags, since) AS first",
        )
        .withColumn(
            "values", expr("slice(values, int(first - since + 1), int(end - first))")
        )
    )
    ordered_values = expr(
        "flatten(sort_array(collect_list(struct(first, values))).values) AS values"
    )
    return slices.groupBy(*SERIES_KEY, "n", "start", "end").agg(ordered_values)


def _segment_sums(
    values: np.ndarray, n: int, start: int, end: int, tenths: int
) -> Iterator[tuple]:
    """Yield a block's partial sums for the first tenth and last half of a series, after ``tenths`` of burn-in.

    Over L lags, the Bartlett-weighted sum of autocovariances equals the sum of squares of all centred moving
    sums of L + 1 values, divided by m(L + 1). A block contributes the moving sums that end in it. They are centred
    on its own mean (``anchor``) and shifted to the segment mean later, which preserves precision.
    Segments are never empty, so a series that is too short for the test still produces a row.
    """
    n_dropped = tenths * n // 10
    n_retained = n - n_dropped
    offset = end - len(values)
    for is_early, low, high in (
        (True, n_dropped, n_dropped + max(n_retained // 10, 1)),
        (False, n - max(n_retained // 2, 1), n),
    ):
        first = max(low, start)
        last = min(high, end)
        lags = math.isqrt(high - low)
        if first < last:
            lag_start = max(low, first - lags)
            block = values[first - offset : last - offset]
            prefix_sums = np.append(
                0, np.cumsum(values[lag_start - offset : last - offset] - block.mean())
            )
            window_ends = np.arange(first, last + lags * (last == high))
            upper = np.minimum(window_ends + 1, last) - lag_start
            lower = np.maximum(window_ends - lags, low) - lag_start
            window_sums = prefix_sums[upper] - prefix_sums[lower]
            window_sizes = (upper - lower).astype(float)
            dot_products = (
                window_sums @ window_sums,
                window_sums @ window_sizes,
                window_sizes @ window_sizes,
            )
            yield tenths, is_early, n_retained, high - low, block.mean(), *dot_products, block.sum(), block.min(), block.max()


def _segment_moments(blocks: DataFrame, burn_in_tenths: Sequence[int]) -> DataFrame:
    """Compute the mean, the variance of the mean and a ``constant`` flag per series, burn-in and segment."""

    def compute_block_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = batch.select(["n", "start", "end"]).to_pylist()
            indexed_sums = [
                (row_index, sums)
                for row_index, values in enumerate(
                    batch["values"].to_numpy(zero_copy_only=False)
                )
                for tenths in burn_in_tenths
                for sums in _segment_sums(values, **bounds[row_index], tenths=tenths)
            ]
            keys = batch.select(list(SERIES_KEY)).take(
                pa.array([row_index for row_index, _ in indexed_sums], pa.int64())
            )
            sums = pa.array(
                [sums for _, sums in indexed_sums], pa.struct(_BLOCK_SUMS_SCHEMA)
            )
            yield pa.record_batch([*keys.columns, *sums.flatten()], schema.names)

    schema = StructType(
        [*blocks.select(*SERIES_KEY).schema, *from_arrow_schema(_BLOCK_SUMS_SCHEMA)]
    )
    segment_keys = [*SERIES_KEY, *_SEGMENT_FIELDS]
    sum_of_squares = "sum(total_total + 2 * (anchor - mean) * total_size + pow(anchor - mean, 2) * size_size)"
    return (
        blocks.mapInArrow(compute_block_sums, schema)
        .repartition("chain_id", "minute")
        .withColumn(
            "mean",
            F.sum("own_sum").over(Window.partitionBy(*segment_keys)) / col("length"),
        )
        .groupBy(*segment_keys)
        .agg(
            F.first("mean").alias("mean"),
            expr(
                f"{sum_of_squares} / (floor(sqrt(length)) + 1) / length / length AS variance"
            ),
            expr("min(smallest) = max(largest) AS constant"),
        )
    )


def _z_scores(
    traces: DataFrame, burn_in_tenths: Sequence[int], chunk_size: int
) -> DataFrame:
    moments = _segment_moments(_blocks(traces, chunk_size), burn_in_tenths)
    mean_diff = F.sum(when(col("early"), col("mean")).otherwise(-col("mean")))
    variance = F.sum(when(~col("constant"), col("variance")))
    z = when(col("kept") >= MIN_SERIES_LENGTH, try_divide(mean_diff, sqrt(variance)))
    return moments.groupBy(*SERIES_KEY, "tenths", "kept").agg(z.alias("z"))


def _is_converged(z_col: str) -> Column:
    return F.abs(z_col) <= CRITICAL_Z


def geweke_test(traces: DataFrame, chunk_size: int = STRETCH) -> DataFrame:
    """Compute Geweke's ``z`` and a ``converged`` flag per series, comparing the means of its first tenth and last half.

    Both are null for a series that is too short, or constant in both segments.
    """
    scores = _z_scores(traces, [0], chunk_size)
    return scores.select(
        *SERIES_KEY, col("kept").alias("n"), "z", _is_converged("z").alias("converged")
    )


def find_burn_in(traces: DataFrame, chunk_size: int = STRETCH) -> DataFrame:
    """Find each chain's shortest burn-in, in tenths, at which both cutoffs converge. Tests all candidates in one pass."""
    scores = _z_scores(
        traces.where(col("parameter").isin(*CUTOFFS)), BURN_IN_TENTHS, chunk_size
    )
    by_burn_in = scores.groupBy(
        "chain_id", "minute", col("tenths").alias("burn_in_tenths")
    ).agg(
        *(
            F.max(when(col("parameter") == name, col("z"))).alias(f"z_{name}")
            for name in CUTOFFS
        )
    )
    converged_df = by_burn_in.where(
        _is_converged("z_delta1") & _is_converged("z_delta2")
    )
    all_chains = converged_df.unionByName(
        traces.select("chain_id", "minute"), allowMissingColumns=True
    )
    return all_chains.groupBy("chain_id", "minute").agg(
        (count("burn_in_tenths") > 0).alias("converged"),
        F.min("burn_in_tenths").alias("burn_in_tenths"),
        *(min_by(f"z_{name}", "burn_in_tenths").alias(f"z_{name}") for name in CUTOFFS),
    )


def thin_draws(
    traces: DataFrame, burn_in: int = BURN_IN, thinning: int = THINNING
) -> DataFrame:
    """Return the finite, deduplicated draws from every ``thinning``-th iteration after the burn-in."""
    if thinning < 1:
        raise ValueError(f"thinning must be at least 1, not {thinning}")
    is_retained = (
        (col("iteration") > burn_in)
        & (col("iteration") % thinning == 0)
        & is_finite(col("value"))
    )
    return (
        traces.where(is_retained).select(*SERIES_KEY, "iteration", "value").distinct()
    )


def summarise_posterior(
    traces: DataFrame, burn_in: int = BURN_IN, thinning: int = THINNING
) -> DataFrame:
    """Thin the chains and apply :func:`summarise_draws`, pooling chains for the same minute."""
    return summarise_draws(thin_draws(traces, burn_in, thinning))


def summarise_draws(values: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation, exact 95% interval and mean / sd per minute and parameter."""
    keys = ["minute", "parameter"]
    draws = checkpoint_table(values.select(*keys, "value"))
    has_variance = F.min("value") < F.max("value")
    moments = draws.groupBy(*keys).agg(
        count("*").alias("n"),
        avg("value").alias("mean"),
        when(has_variance, stddev_samp("value")).when(count("*") > 1, 0.0).alias("sd"),
    )
    summary = moments.join(
        exact_quantiles(draws, keys, "value", INTERVAL_QUANTILES), keys
    )
    return summary.withColumn("scaled", try_divide("mean", "sd"))


def approximate_intervals(traces: DataFrame, burn_in: int = BURN_IN) -> DataFrame:
    """Estimate the median and 95% interval of unthinned chains per minute and parameter, using a mergeable sketch."""
    levels = {
        "lo": INTERVAL_QUANTILES["lo"],
        "median": 0.5,
        "hi": INTERVAL_QUANTILES["hi"],
    }
    sketch = percentile_approx("value", list(levels.values()), QUANTILE_ACCURACY)
    quantiles = [sketch[index].alias(name) for index, name in enumerate(levels)]
    return (
        thin_draws(traces, burn_in, 1)
        .groupBy("minute", "parameter")
        .agg(count("*").alias("n"), *quantiles)
    )

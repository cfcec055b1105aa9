"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all values of a group in one task. This module first uses quantile sketches to find
lower and upper bounds for each quantile. Clamping the values to those bounds preserves the target ranks and leaves
few distinct values to sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    try_divide,
    when,
)

from touchline.operators.layout import join_lookup

# Maximum number of distinct values a task sorts per quantile.
MAX_SORT_ROWS = 50_000

# A sketch splits the range between the bounds into this many slices, accurate to a tenth of a slice. The next range
# is the slice containing the target ranks plus a margin on both sides, at most five slices in total.
_NUM_SLICES = 1_000
_SHRINK_FACTOR = _NUM_SLICES // 5


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    levels: Mapping[str, float],
    sort_rows: int = MAX_SORT_ROWS,
) -> DataFrame:
    """Return one row per group with a quantile column per entry in ``levels``, ignoring null and NaN values.

    Quantile q is linearly interpolated at position ``q * (n - 1)`` of the sorted values. Keys must not be null.
    """
    values = df.select(*keys, col(value_col).cast("double").alias("_value")).dropna(
        subset="_value"
    )
    group_counts = values.groupBy(*keys).count()
    num_groups, max_rows_in_bounds = group_counts.agg(
        count("*"), coalesce(F.max("count"), lit(0))
    ).first()

    quantile_keys = [*keys, "_level"]
    # Salt by partition id: it spreads equal values across salts too, and is stable across task retries.
    salt_source = spark_partition_id()
    candidates = values.withColumn("_level", explode(lit(sorted(set(levels.values())))))
    bounded_df = candidates.withColumns(
        {"_low": lit(float("-inf")), "_high": lit(float("inf"))}
    )
    while max_rows_in_bounds > sort_rows:
        bounds = _narrow_brackets(bounded_df, quantile_keys)
        bounded_df = join_lookup(
            candidates, bounds, quantile_keys, num_groups * len(levels), salt_source
        )
        max_rows_in_bounds //= _SHRINK_FACTOR

    quantiles = _interpolate(bounded_df, quantile_keys)
    columns = [
        F.max(when(col("_level") == q, col("_quantile"))).alias(name)
        for name, q in levels.items()
    ]
    return quantiles.groupBy(*keys).agg(*columns)


def _narrow_brackets(bounded_df: DataFrame, quantile_keys: Sequence[str]) -> DataFrame:
    value = col("_value")
    low = col("_low")
    high = col("_high")
    value_in_bounds = when((value > low) & (value < high), value)
    probabilities = expr(
        f"array({', '.join(f'{edge / _NUM_SLICES}D' for edge in range(_NUM_SLICES + 1))})"
    )
    sketches = bounded_df.groupBy(*quantile_keys, low, high).agg(
        (col("_level") * (count("*") - 1) - count_if(value <= low)).alias("_rank"),
        count(value_in_bounds).alias("_inside"),
        percentile_approx(value_in_bounds, probabilities, 10 * _NUM_SLICES).alias(
            "_edges"
        ),
    )

    def rank_to_slice_position(rank: Column) -> Column:
        fraction = try_divide(rank, col("_inside"))
        return least(greatest(fraction, lit(0.0)), lit(1.0)) * _NUM_SLICES

    lower_index = floor(rank_to_slice_position(col("_rank") - 1)) - 1
    upper_index = ceil(rank_to_slice_position(col("_rank") + 2)) + 1
    return sketches.select(
        *quantile_keys,
        coalesce(get("_edges", lower_index.cast("int")), low).alias("_low"),
        coalesce(get("_edges", upper_index.cast("int")), high).alias("_high"),
    )


def _interpolate(bounded_df: DataFrame, quantile_keys: Sequence[str]) -> DataFrame:
    clamped = least(greatest("_value", "_low"), "_high").alias("_value")
    group_window = Window.partitionBy(*quantile_keys)
    ranked = (
        bounded_df.groupBy(*quantile_keys, clamped)
        .count()
        .withColumn("_through", F.sum("count").over(group_window.orderBy("_value")))
        .withColumn("_rank", col("_level") * (F.sum("count").over(group_window) - 1))
    )
    rank = col("_rank")
    lower, upper = (
        F.min(when(col("_through") > index, col("_value")))
        for index in (floor(rank), ceil(rank))
    )
    fraction = rank - floor(rank)
    quantile = when(lower == upper, lower).otherwise(
        (1 - fraction) * lower + fraction * upper
    )
    return ranked.groupBy(*quantile_keys, rank).agg(quantile.alias("_quantile"))

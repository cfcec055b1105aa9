"""Point-in-time lookups: aggregate a key's history strictly before a given timestamp.

Probe and history rows are unioned into one timeline and processed with a running aggregate. This costs a
sort and avoids joining each probe to its key's entire history.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import asc_nulls_first, asc_nulls_last, col, lit, to_date

# Keys with more rows than this are split across tasks.
HOT_KEY_ROWS = 100_000

# If more keys than this are hot, all keys are treated as hot.
MAX_LISTED_KEYS = 1_000


class Measure(NamedTuple):
    """An expression over history rows, and an aggregate function that merges its values or partial aggregates."""

    value: Column
    merge: Callable[[str], Column]


def aggregate_before(
    probes: DataFrame,
    history: DataFrame,
    key: str,
    probe_time_col: str,
    history_time_col: str,
    measures: Mapping[str, Measure],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add the measures to each probe, aggregated over its key's strictly earlier history (null if there is none).

    For an as-of join, use the measure ``max(struct(time, value))``. Keys with more than ``hot_rows`` rows are
    partitioned by day; 0 does so for all keys without counting them first. Keys must not be null. Rows with a null
    timestamp are dropped here. Callers should not pre-filter them, so the key count can skip reading and parsing
    timestamps.
    """
    measure_cols = [measure.value.alias(name) for name, measure in measures.items()]
    facts = history.select(
        key, col(history_time_col).alias(probe_time_col), *measure_cols
    )
    if hot_rows == 0:
        return _aggregate_by_day(probes, facts, key, probe_time_col, measures)
    key_counts = probes.select(key).union(facts.select(key)).groupBy(key).count()
    hot_keys = [
        row[key]
        for row in key_counts.filter(col("count") > hot_rows).take(MAX_LISTED_KEYS + 1)
    ]
    if not hot_keys:
        return _aggregate_by_key(probes, facts, key, probe_time_col, measures)
    if len(hot_keys) > MAX_LISTED_KEYS:
        return _aggregate_by_day(probes, facts, key, probe_time_col, measures)
    is_hot = col(key).isin(hot_keys)
    non_hot_df = _aggregate_by_key(
        probes.filter(~is_hot), facts.filter(~is_hot), key, probe_time_col, measures
    )
    return non_hot_df.unionByName(
        _aggregate_by_day(
            probes.filter(is_hot), facts.filter(is_hot), key, probe_time_col, measures
        )
    )


def _running_aggregates(
    measures: Mapping[str, Measure], order: WindowSpec
) -> dict[str, Column]:
    preceding_rows = order.rowsBetween(Window.unboundedPreceding, -1)
    return {
        name: measure.merge(name).over(preceding_rows)
        for name, measure in measures.items()
    }


def _aggregate_by_key(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Aggregate per key in one shuffle. Probes sort first on ties, which excludes facts with the same timestamp."""
    timeline = probes.withColumn("_is_fact", lit(False)).unionByName(
        facts.withColumn("_is_fact", lit(True)), allowMissingColumns=True
    )
    order = Window.partitionBy(key).orderBy(asc_nulls_last(time_col), "_is_fact")
    aggregated_df = timeline.withColumns(_running_aggregates(measures, order))
    return aggregated_df.filter(~col("_is_fact") & col(time_col).isNotNull()).drop(
        "_is_fact"
    )


def _aggregate_by_day(
    probes: DataFrame,
    facts: DataFrame,
    key: str,
    time_col: str,
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Compute the same result as :func:`_aggregate_by_key` with two bounded windows: across days and within a day.

    Each day gets an opening row that holds the aggregate of all earlier days. Its null timestamp sorts first.
    """
    agg_exprs = [measure.merge(name).alias(name) for name, measure in measures.items()]
    timeline = facts.unionByName(
        probes.select(key, time_col), allowMissingColumns=True
    ).filter(col(time_col).isNotNull())
    by_time = (
        timeline.groupBy(key, time_col)
        .agg(*agg_exprs)
        .withColumn("_day", to_date(time_col))
    )
    by_day = by_time.groupBy(key, "_day").agg(*agg_exprs)
    opening_rows = by_day.withColumns(
        _running_aggregates(measures, Window.partitionBy(key).orderBy("_day"))
    )
    day_window = Window.partitionBy(key, "_day").orderBy(asc_nulls_first(time_col))
    states = by_time.unionByName(opening_rows, allowMissingColumns=True).withColumns(
        _running_aggregates(measures, day_window)
    )
    return probes.join(states, [key, time_col]).select(*probes.columns, *measures)

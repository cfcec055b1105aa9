"""Native column expression helpers for operators that run no Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    coalesce,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running aggregate (e.g. sum or max) of an array of non-negative integers in O(log n) passes."""

    def scan_step(totals: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            totals,
            lambda total, i: combine(total, coalesce(get(totals, i - stride), lit(0))),
        )

    return let(
        values,
        lambda v: aggregate(
            sequence(lit(0), log2(size(v) + 1).cast("int")), v, scan_step
        ),
    )


def find_all(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match the empty string.

    Each match has its ``value``, its ``start`` and exclusive ``end`` in code points, and the text ``before`` and
    ``after`` it, up to the adjacent matches.
    """

    def build_matches(segments: Column) -> Column:
        values = segments["values"]
        gaps = segments["gaps"]
        ends = prefix_scan(
            transform(values, lambda value, i: length(gaps[i]) + length(value)),
            lambda a, b: a + b,
        )
        return transform(
            ends,
            lambda end, i: struct(
                values[i].alias("value"),
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                gaps[i].alias("before"),
                gaps[i + 1].alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(struct(values.alias("values"), gaps.alias("gaps")), build_matches)

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)

"""Per-minute event count series for one side and event type.

A series is shuffled in sparse form as *steps*: ``(minute, n)`` pairs for the few minutes that have events.
It is expanded to a dense array of 90 running totals only where needed.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from touchline.vocabulary import MATCH_MINUTES

# SQL expression for a row's series name, such as ``Away_card_y``.
SERIES_NAME = "concat(team_ha, '_', type)"


def explode_minutes() -> Column:
    """Generate one row per match minute."""
    return expr(f"explode(sequence(1, {MATCH_MINUTES}))")


def collect_steps() -> Column:
    """Aggregate per-minute counts into a sorted array of steps. Expects at most one input row per minute."""
    return expr("sort_array(collect_list(struct(minute, n)))")


def running_totals_sql(steps: str) -> str:
    """Return SQL that expands steps into 90 forward-filled running totals, or all zeros if ``steps`` is null."""
    return f"""coalesce(
        aggregate(
            {steps},
            struct(CAST(array() AS ARRAY<ARRAY<BIGINT>>) AS stretches, 1 AS since, 0L AS total),
            (sums, step) -> struct(
                sums.stretches || array(array_repeat(sums.total, step.minute - sums.since)) AS stretches,
                step.minute AS since,
                sums.total + step.n AS total),
            sums -> flatten(sums.stretches || array(array_repeat(sums.total, {MATCH_MINUTES + 1} - sums.since)))),
        array_repeat(0L, {MATCH_MINUTES}))"""

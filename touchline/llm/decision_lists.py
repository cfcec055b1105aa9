"""Learns an ordered list of rejection rules by sequential covering (Fürnkranz and Widmer 1994; Cohen 1995).

Each rule is grown on two thirds of the rows, one threshold at a time by information gain, and pruned on the other
third. The rows it covers are then removed, and the process repeats until no rule exceeds 50% precision.
"""

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Condition:
    """A comparison of a statistic with a threshold."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping):
        """Evaluate the condition on NumPy arrays or Spark columns."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def covers(self, statistics: Mapping):
        """Return whether all conditions hold, evaluated on NumPy arrays or Spark columns."""
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rejection rules. Rows that match no rule are kept."""

    rules: tuple[Rule, ...]

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
        case = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case = case.when(rule.covers(statistics), str(rule))
        return case


def learn_decision_list(
    statistics: Mapping[str, np.ndarray],
    rejected: np.ndarray,
    min_rows: int = 2,
    min_fraction: float = 0.001,
) -> DecisionList:
    """Learn rules that predict the ``rejected`` rows.

    The rejected rows covered by each rule must number at least ``min_rows`` and at least ``min_fraction`` of all rows.
    """
    rules = []
    min_support = max(min_rows, min_fraction * len(rejected))
    while np.count_nonzero(rejected) >= min_support:
        grow_mask = (
            np.where(rejected, np.cumsum(rejected), np.cumsum(~rejected)) % 3 != 0
        )
        conditions = _grow_rule(
            _rows(statistics, grow_mask), rejected[grow_mask], min_support / 2
        )
        if not conditions:
            break
        rule = _prune_rule(
            conditions, _rows(statistics, ~grow_mask), rejected[~grow_mask]
        )
        covered = rule.covers(statistics)
        holdout = rejected[covered & ~grow_mask]
        if (
            rejected[covered].sum() < min_support
            or rejected[covered].mean() <= 0.5
            or 2 * holdout.sum() < len(holdout)
        ):
            break
        rules.append(rule)
        statistics = _rows(statistics, ~covered)
        rejected = rejected[~covered]
    return DecisionList(tuple(rules))


def _rows(
    statistics: Mapping[str, np.ndarray], mask: np.ndarray
) -> dict[str, np.ndarray]:
    return {name: values[mask] for name, values in statistics.items()}


def _grow_rule(
    statistics: Mapping[str, np.ndarray], rejected: np.ndarray, min_support: float
) -> list[Condition]:
    """Greedily add conditions until only rejected rows are covered or no split has a positive gain."""
    conditions = []
    while not rejected.all():
        splits = (
            s
            for name, values in statistics.items()
            for s in _best_splits(name, values, rejected, min_support)
        )
        gain, _, condition = max(
            splits, key=lambda split: split[:2], default=(0, 0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.holds(statistics)
        statistics, rejected = _rows(statistics, covered), rejected[covered]
    return conditions


def _best_splits(
    name: str, values: np.ndarray, rejected: np.ndarray, min_support: float
):
    """Yield the FOIL gain, relative margin (the tie-breaker) and condition of the best split in each direction."""
    order = np.argsort(values)
    values = values[order]
    cum_pos = np.cumsum(rejected[order])
    cuts = np.flatnonzero(values[1:] > values[:-1])
    if not len(cuts) or not cum_pos[-1]:
        return
    for above, tp, n in (
        (False, cum_pos[cuts], cuts + 1),
        (True, cum_pos[-1] - cum_pos[cuts], len(values) - cuts - 1),
    ):
        gains = np.where(
            tp >= min_support,
            tp * np.log2(np.maximum(tp, 1) / n / (cum_pos[-1] / len(values))),
            0,
        )
        low = values[cuts[gains.argmax()]]
        high = values[cuts[gains.argmax()] + 1]
        yield gains.max(), (high - low) / (values[-1] - values[0]), Condition(
            name, above, float((low + high) / 2)
        )


def _prune_rule(
    conditions: list[Condition],
    statistics: Mapping[str, np.ndarray],
    rejected: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the conditions that maximizes true minus false positives on the holdout rows."""
    prefixes = [
        Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)
    ]
    return max(
        prefixes,
        key=lambda rule: np.where(rejected, 1, -1)[rule.covers(statistics)].sum(),
    )

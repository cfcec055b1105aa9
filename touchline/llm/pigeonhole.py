"""Search plans for 64-bit fingerprints using the generalised pigeonhole principle (Qin et al. 2018).

Partition the bits into m parts and assign each a threshold of at least -1, so that the thresholds sum to
``radius - m + 1``. Two fingerprints within the Hamming radius are then within the threshold of at least one part.
Any such allocation finds all neighbours, so each fingerprint uses the one with the fewest expected candidates.
Correlated bits are grouped together, which confines a dense cluster's skew to a few parts that its members can skip.

Statistics affect only the cost of a search, never its result.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import batched, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 64

# Approximate cost of one index lookup, relative to verifying one candidate.
PROBE_COST = 8.0

# Each part is split into segments of this width for histograms. Estimates assume the segments are independent.
_PIECE_BITS = 11

Bits = tuple[int, ...]


def bits_to_mask(bits: Sequence[int]) -> np.uint64:
    """Return a bitmask with only the given bits set."""
    return np.uint64(sum(1 << bit for bit in bits))


@cache
def flips_of(bits: Bits, most: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``most`` of the given bits."""
    return np.array(
        [
            bits_to_mask(subset)
            for count in range(most + 1)
            for subset in combinations(bits, count)
        ],
        np.uint64,
    )


def to_bit_matrix(values: np.ndarray) -> np.ndarray:
    """Unpack 64-bit values into a (values, bits) matrix, least significant bit first."""
    return np.unpackbits(
        values.astype("<u8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


@dataclass(frozen=True)
class SearchPlan:
    """The bit partitioning (``parts``) and statistics for searching ``size`` distinct fingerprints.

    ``shares`` maps each segment of a part to a (values, distances) array holding the fraction of fingerprints at
    each Hamming distance from each value.
    """

    size: int
    radius: int
    parts: tuple[Bits, ...]
    shares: dict[Bits, np.ndarray]

    def candidates(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate candidate counts as a (fingerprints, parts, thresholds) array, with thresholds starting at 0."""
        estimates = []
        for part in self.parts:
            joint_pmf = np.tile(np.eye(1, self.radius + 1), (len(fingerprints), 1))
            for segment in batched(part, _PIECE_BITS):
                segment_pmf = self.shares[segment][_extract_bits(fingerprints, segment)]
                convolved = [
                    (joint_pmf[:, : dist + 1] * segment_pmf[:, dist::-1]).sum(axis=1)
                    for dist in range(self.radius + 1)
                ]
                joint_pmf = np.column_stack(convolved)
            estimates.append(self.size * joint_pmf.cumsum(axis=1))
        return np.stack(estimates, axis=1)

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's minimum-cost threshold allocation as a (fingerprints, parts) array."""
        probe_counts = _hamming_ball_sizes(
            [len(part) for part in self.parts], self.radius
        )
        return allocate_thresholds(
            self.candidates(fingerprints) + PROBE_COST * probe_counts
        )[0]


def plan_search(
    fingerprints: DataFrame, radius: int, n_parts: int | None = None
) -> SearchPlan:
    """Build a search plan in two full passes over a materialized table of distinct ``fingerprint`` values.

    ``n_parts`` defaults to the optimal count for the same number of uniformly distributed fingerprints.
    """

    def count_cooccurrences(values: np.ndarray) -> np.ndarray:
        bits = np.column_stack([to_bit_matrix(values), np.ones(len(values))])
        return (bits.T @ bits).ravel()

    cooccurrences = _sum_batch_counts(
        fingerprints, count_cooccurrences, (BITS + 1) ** 2
    ).reshape(BITS + 1, BITS + 1)
    size = int(cooccurrences[BITS, BITS])
    parts = partition_bits(
        cooccurrences[:BITS, :BITS] / max(size, 1),
        n_parts or optimal_part_count(size, radius),
    )
    segments = [segment for part in parts for segment in batched(part, _PIECE_BITS)]

    def build_histograms(values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_extract_bits(values, segment), minlength=1 << _PIECE_BITS)
                for segment in segments
            ]
        )

    histograms = _sum_batch_counts(
        fingerprints, build_histograms, len(segments) << _PIECE_BITS
    ).reshape(len(segments), -1)
    shares = {
        segment: _histogram_by_distance(counts / max(size, 1), radius)
        for segment, counts in zip(segments, histograms, strict=True)
    }
    return SearchPlan(size, radius, parts, shares)


def partition_bits(cooccurrence_rates: np.ndarray, n_parts: int) -> tuple[Bits, ...]:
    """Partition the bits into equal-width parts, given the fraction of fingerprints with each pair of bits set.

    Each part starts with the most correlated unassigned bit and greedily adds the bit most correlated with its
    members. Within a part the least correlated bits come first, since they split the fingerprints most evenly.
    """
    means = cooccurrence_rates.diagonal()
    std_devs = np.sqrt(means * (1 - means)).clip(1e-12)
    abs_correlation = np.abs(cooccurrence_rates - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    unassigned, parts = list(range(BITS)), []
    for width in _part_widths(n_parts):
        part = []
        while len(part) < width:
            part.append(
                unassigned.pop(
                    abs_correlation[np.ix_(unassigned, part or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        parts.append(tuple(reversed(part)))
    return tuple(parts)


def allocate_thresholds(costs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-cost thresholds and their cost, given ``costs`` of shape (rows, parts, radius + 1).

    A threshold of t uses t + 1 units of a ``radius + 1`` budget, and a threshold of -1 costs nothing. Dynamic
    programming tracks the minimum cost of allocating each number of units to the parts processed so far.
    """
    n_rows, n_parts, budget = costs.shape
    padded_costs = np.pad(costs, ((0, 0), (0, 0), (1, 0)))
    min_costs = np.tile(np.where(np.arange(budget + 1) == 0, 0.0, np.inf), (n_rows, 1))
    best_units = np.zeros((n_parts, n_rows, budget + 1), np.int8)
    for part in range(n_parts):
        for used in range(budget, -1, -1):
            option_costs = min_costs[:, used::-1] + padded_costs[:, part, : used + 1]
            best_units[part, :, used], min_costs[:, used] = option_costs.argmin(
                axis=1
            ), option_costs.min(axis=1)
    thresholds = np.empty((n_rows, n_parts), np.int8)
    remaining = np.full(n_rows, budget)
    for part in reversed(range(n_parts)):
        part_units = best_units[part, np.arange(n_rows), remaining]
        thresholds[:, part], remaining = part_units - 1, remaining - part_units
    return thresholds, min_costs[:, budget]


def optimal_part_count(n_fingerprints: int, radius: int) -> int:
    """Return the lowest-cost part count. Larger inputs need fewer, wider parts: fewer candidates but more probes."""

    def estimate_cost(n_parts: int) -> float:
        widths = _part_widths(n_parts)
        cost_per_probe = PROBE_COST + n_fingerprints / np.exp2(widths)
        return allocate_thresholds(
            (_hamming_ball_sizes(widths, radius) * cost_per_probe[:, None])[None]
        )[1][0]

    return min(range(1, radius + 2), key=estimate_cost)


def _part_widths(n_parts: int) -> list[int]:
    return [(BITS + i) // n_parts for i in range(n_parts)]


def _hamming_ball_sizes(widths: Sequence[int], radius: int) -> np.ndarray:
    return np.cumsum(
        [
            [float(math.comb(width, dist)) for dist in range(radius + 1)]
            for width in widths
        ],
        axis=1,
    )


def _extract_bits(values: np.ndarray, bits: Bits) -> np.ndarray:
    """Extract the given bits from each value and pack them into the low-order bits."""
    signed = values.view(np.int64)
    return sum((signed >> bit & 1) << position for position, bit in enumerate(bits))


def _histogram_by_distance(histogram: np.ndarray, radius: int) -> np.ndarray:
    """Return a (values, distances) array of the histogram's mass at each exact Hamming distance from each value."""
    masses = np.pad(histogram[:, None], ((0, 0), (0, radius)))
    values = np.arange(len(histogram))
    for bit in range(_PIECE_BITS):
        masses[:, 1:] += masses[values ^ 1 << bit, :-1]
    return masses


def _sum_batch_counts(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], width: int
) -> np.ndarray:
    """Apply ``count_fn`` to each batch of fingerprints and sum the resulting vectors of ``width`` counts."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (
                count_fn(batch["fingerprint"].to_numpy().view(np.uint64))
                for batch in batches
            ),
            np.zeros(width),
        )
        yield pa.record_batch({"place": np.flatnonzero(sums), "n": sums[sums != 0]})

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        sum_partition, "place long, n double"
    )
    sparse_totals = partial_sums.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(width)
    totals[sparse_totals["place"].to_numpy()] = sparse_totals["n"].to_numpy()
    return totals

"""Clusters 64-bit fingerprints by Hamming distance, using a probe-and-verify similarity join.

Every fingerprint is an index *entry* in each part of a :class:`SearchPlan`, and a *probe* in the parts for which it
has a threshold. Both are routed to *cells*, keyed by a part and the value of its leading bits. A probe is also
replicated to the neighbouring cells within its threshold, where the remaining budget applies to the part's other bits.

A cell with too many rows is skewed. Its rows are first linked within blocks, which takes linear time and connects
most of them. Only the rows still outside the cell's largest component are then compared with the other blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from touchline.llm.arrays import ranges, find_run_offsets
from touchline.llm.components import connected_components, contract
from touchline.llm.pigeonhole import (
    BITS,
    SearchPlan,
    flips_of,
    bits_to_mask,
    plan_search,
)
from touchline.llm.tables import broadcast_if_small, join_aggregate, materialize

# Target number of entries per cell.
ENTRIES_PER_CELL = 1_024

# Block size as a multiple of the typical cell size. A cell that exceeds one block is treated as skewed.
_HEADROOM = 2

# Number of values looked up, or candidates verified, per batch.
_BATCH_SIZE = 1 << 19

_CELL_KEY = ["part", "cell"]
_ROUTED_SCHEMA = "part int, cell long, fingerprint long, budget int"
_LINKS_SCHEMA = pa.schema({"child": pa.int64(), "parent": pa.int64()})
_ENTRY = -1


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    n_parts: int | None = None,
    entries_per_cell: int = ENTRIES_PER_CELL,
) -> DataFrame:
    """Map each ``fingerprint`` to its ``root``, the smallest fingerprint in its connected component.

    The input must be a materialized table of distinct fingerprints. Two fingerprints are linked if they differ in at
    most ``radius`` bits. Roots have no output row. The other parameters affect only performance.
    """
    if not 0 <= radius < BITS or not 1 <= (n_parts or 1) <= BITS:
        raise ValueError(
            f"{BITS} bits allow neither a radius of {radius} nor {n_parts} parts"
        )
    plan = plan_search(fingerprints, radius, n_parts)
    search = _Search(plan, max(plan.size // entries_per_cell, 1).bit_length() - 1)
    routed = fingerprints.select("fingerprint").mapInArrow(search.route, _ROUTED_SCHEMA)

    sizes = materialize(routed.groupBy(_CELL_KEY).count(), "cell-sizes")
    mean_cell_size = (sizes.agg(F.sum("count")).first()[0] or 0) / search.n_cells
    block_rows = math.ceil(_HEADROOM * max(mean_cell_size, entries_per_cell))
    skewed = sizes.select(
        *_CELL_KEY, ceil(col("count") / block_rows).alias("blocks")
    ).filter("blocks > 1")
    n_skewed = skewed.count()
    skewed = broadcast_if_small(skewed, n_skewed)

    salted = routed.join(skewed, _CELL_KEY, "left").withColumn(
        "block", _assign_block(coalesce("blocks", lit(1)))
    )
    groups = connected_components(search.links(salted, "block"))
    if n_skewed:
        tiles = _unsettled_tiles(
            routed.join(skewed, _CELL_KEY, "left_semi"), groups, block_rows // 2
        )
        groups = connected_components(
            groups.union(search.links(tiles, "side", "probe_block", "entry_block"))
        )
    return groups.toDF("fingerprint", "root")


def _assign_block(n_blocks: Column) -> Column:
    """Hash each row to a block. The hash includes the cell key, so blocks of different cells overlap and connect."""
    return pmod(xxhash64(*_CELL_KEY, "fingerprint"), n_blocks)


def _unsettled_tiles(
    crowded: DataFrame, groups: DataFrame, block_rows: int
) -> DataFrame:
    """Split skewed cells into bounded tiles that pair probes with entries, unless both are in the largest component.

    Side 0 has the probes outside that component and all entries; side 1 has the probes inside and the entries outside.
    """
    with_roots = crowded.join(groups.toDF("fingerprint", "root"), "fingerprint", "left")
    rows = materialize(
        with_roots.withColumn("root", coalesce("root", "fingerprint")), "crowds"
    )
    component_sizes = rows.groupBy(*_CELL_KEY, "root").count()
    largest = component_sizes.groupBy(_CELL_KEY).agg(
        F.max(struct("count", "root"))["root"].alias("largest")
    )

    in_largest = col("root") == col("largest")
    is_probe = col("budget") != _ENTRY
    sides = when(is_probe, array(in_largest.cast("int"))).otherwise(
        sequence(lit(0), (~in_largest).cast("int"))
    )
    tagged = rows.join(
        broadcast_if_small(materialize(largest, "largest")), _CELL_KEY
    ).withColumn("side", explode(sides))
    roles = {"probe": is_probe, "entry": ~is_probe}
    counts = (
        ceil(count_if(has_role) / block_rows).alias(f"{role}_blocks")
        for role, has_role in roles.items()
    )
    grid_sizes = (
        tagged.groupBy(*_CELL_KEY, "side")
        .agg(*counts)
        .filter("probe_blocks > 0 AND entry_blocks > 0")
    )
    tiles = join_aggregate(tagged, grid_sizes, [*_CELL_KEY, "side"])
    for role, has_role in roles.items():
        n_blocks = col(f"{role}_blocks")
        block_ids = when(has_role, array(_assign_block(n_blocks))).otherwise(
            sequence(lit(0), n_blocks - 1)
        )
        tiles = tiles.withColumn(f"{role}_block", explode(block_ids))
    return tiles


@dataclass(frozen=True)
class _Search:
    """A search plan and the number of leading bits of each part that form the cell key."""

    plan: SearchPlan
    cell_bits: int

    @property
    def n_cells(self) -> int:
        return sum(1 << len(part[: self.cell_bits]) for part in self.plan.parts)

    def route(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each fingerprint's entry rows, and its probe rows with their remaining bit-flip ``budget``."""

        def build_batch(
            part_idx: int, values: np.ndarray, flips: np.ndarray, budgets: np.ndarray
        ) -> pa.RecordBatch:
            cells = (
                values & bits_to_mask(self.plan.parts[part_idx][: self.cell_bits])
            )[:, None] ^ flips
            keys = (
                cells.ravel().view(np.int64),
                values.repeat(len(flips)).view(np.int64),
            )
            columns = [
                np.full(cells.size, part_idx, np.int32),
                *keys,
                np.tile(budgets.astype(np.int32), len(values)),
            ]
            return pa.record_batch(columns, [*_CELL_KEY, "fingerprint", "budget"])

        for batch in batches:
            values = batch["fingerprint"].to_numpy().view(np.uint64)
            for part_idx, thresholds in enumerate(self.plan.thresholds(values).T):
                yield build_batch(
                    part_idx, values, np.zeros(1, np.uint64), np.array([_ENTRY])
                )
                for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                    flips = flips_of(
                        self.plan.parts[part_idx][: self.cell_bits], threshold
                    )
                    for chunk in _split_into_batches(
                        values[thresholds == threshold], len(flips)
                    ):
                        yield build_batch(
                            part_idx, chunk, flips, threshold - np.bitwise_count(flips)
                        )

    def links(self, routed: DataFrame, *tile: str) -> DataFrame:
        """Return edges with the same connected components as the verified pairs within each tile of a cell."""
        tiles = routed.select(*_CELL_KEY, *tile, "fingerprint", "budget").groupBy(
            *_CELL_KEY, *tile
        )
        return tiles.applyInArrow(
            lambda rows: self._link_tile(rows), "child long, parent long"
        )

    def _link_tile(self, rows: pa.Table) -> pa.Table:
        forest = _LINKS_SCHEMA.empty_table()
        for probes, entries in self._candidates(rows):
            is_match = (np.bitwise_count(probes ^ entries) <= self.plan.radius) & (
                probes != entries
            )
            if is_match.any():
                verified = pa.table(
                    [probes[is_match].view(np.int64), entries[is_match].view(np.int64)],
                    _LINKS_SCHEMA,
                )
                forest = contract(pa.concat_tables([forest, verified]))
        return forest

    def _candidates(self, rows: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a tile's probe-entry pairs that differ by at most the probe's budget in the part's remaining bits."""
        bits = self.plan.parts[rows["part"][0].as_py()][self.cell_bits :]
        values = rows["fingerprint"].to_numpy().view(np.uint64)
        budgets = rows["budget"].to_numpy()
        entries = values[budgets == _ENTRY]
        mask = bits_to_mask(bits)
        entries = entries[np.argsort(entries & mask)]
        entry_keys = entries & mask
        for budget in np.unique(budgets[budgets != _ENTRY]).tolist():
            flips = flips_of(bits, budget)
            for probes in _split_into_batches(values[budgets == budget], len(flips)):
                probe_keys = ((probes & mask)[:, None] ^ flips).ravel()
                starts = entry_keys.searchsorted(probe_keys)
                counts = entry_keys.searchsorted(probe_keys, "right") - starts
                hits = np.flatnonzero(counts)
                for idx in np.split(
                    hits, find_run_offsets(counts[hits].cumsum() // _BATCH_SIZE)[1:-1]
                ):
                    yield probes[idx // len(flips)].repeat(counts[idx]), entries[
                        ranges(starts[idx], counts[idx])
                    ]


def _split_into_batches(values: np.ndarray, copies: int) -> list[np.ndarray]:
    """Split ``values`` into batches that stay small when each value is replicated ``copies`` times."""
    return np.array_split(
        values, min(len(values), len(values) * copies // _BATCH_SIZE + 1)
    )

"""Per-task logic for the Jaccard join: building shingle sets and comparing the sets within a tile.

Each set in a tile gets a bitmap in which every shingle flips one hashed bit. Shared shingles cancel in the XOR of
two bitmaps, so its popcount is at most the size of the symmetric difference, which gives an upper bound on the
overlap (Sandes, Teodoro and Melo 2020). Only pairs that pass this filter have their sorted arrays intersected.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa

from touchline.llm.arrays import chain, find_run_offsets, word_hashes

BITS_PER_SHINGLE = 4
MAX_BITMAP_WIDTH = 1 << 16


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct ``width``-word shingles as sorted hashes.

    A text with fewer than ``width`` words yields a single shingle, or none if it has no words.
    """
    words, offsets = word_hashes(texts)
    n_windows = max(len(words) - width + 1, 0)
    shingles = reduce(
        chain, (words[shift : shift + n_windows] for shift in range(width))
    )
    for start, end in pairwise(offsets.tolist()):
        if end - start >= width:
            sorted_shingles = np.sort(shingles[start : end - width + 1])
            yield sorted_shingles[find_run_offsets(sorted_shingles)[:-1]]
        else:
            yield reduce(chain, words[start:end, None]) if end > start else words[:0]


@dataclass(frozen=True)
class Tile:
    """A tile's shingle sets, sorted by size, with their bitmap signatures."""

    rows: pa.Table
    sets: list[np.ndarray]
    sizes: np.ndarray
    bitmaps: np.ndarray
    threshold: Fraction

    @classmethod
    def of(cls, rows: pa.Table, threshold: Fraction) -> "Tile":
        """Build a tile from rows with ``doc_id``, ``n_shingles`` and ``shingles`` columns."""
        rows = rows.sort_by([("n_shingles", "ascending"), ("doc_id", "ascending")])
        sizes = rows["n_shingles"].to_numpy()
        sets = np.split(
            rows["shingles"].combine_chunks().flatten().to_numpy().view(np.uint64),
            np.cumsum(sizes)[:-1],
        )
        n_bits = min(
            MAX_BITMAP_WIDTH, 64 * (BITS_PER_SHINGLE * int(sizes[-1]) // 64 + 1)
        )
        flip_counts = (
            np.bincount(
                (shingles % np.uint64(n_bits)).astype(np.intp), minlength=n_bits
            )
            for shingles in sets
        )
        bitmaps = np.array([np.packbits(count & 1) for count in flip_counts]).view(
            np.uint64
        )
        return cls(rows, sets, sizes, bitmaps, threshold)

    def large_enough(self, row: int) -> np.ndarray:
        """Return the indices before ``row`` whose sets are large enough to match it (length filter)."""
        min_size = -(
            -int(self.sizes[row])
            * self.threshold.numerator
            // self.threshold.denominator
        )
        return np.arange(np.searchsorted(self.sizes, min_size), row)

    def promising(self, row: int, candidates: np.ndarray) -> list[int]:
        """Return the ``candidates`` that pass the bitmap filter, in order of increasing Hamming distance."""
        distances = np.bitwise_count(self.bitmaps[candidates] ^ self.bitmaps[row]).sum(
            axis=1, dtype=np.int64
        )
        passes_filter = self.suffices(
            row, candidates, (self.sizes[candidates] + self.sizes[row] - distances) // 2
        )
        return candidates[passes_filter][
            np.argsort(distances[passes_filter], kind="stable")
        ].tolist()

    def overlap(self, row: int, candidate: int) -> int:
        """Return the exact number of shingles that two rows share."""
        larger = self.sets[row]
        smaller = self.sets[candidate]
        return int(
            np.count_nonzero(
                larger.take(np.searchsorted(larger, smaller), mode="clip") == smaller
            )
        )

    def suffices(
        self, row: int, candidates: np.ndarray | int, overlap: np.ndarray | int
    ) -> np.ndarray:
        """Return whether ``overlap`` meets the Jaccard threshold, using integer arithmetic."""
        union_size = self.sizes[row] + self.sizes[candidates] - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def spanning_links(self) -> pa.Table:
        """Return the edges of a spanning forest over the ``group`` values connected by matching rows."""
        groups = self.rows["group"].to_numpy().copy()
        edges = []
        for row in range(1, len(groups)):
            candidates = self.large_enough(row)
            for candidate in self.promising(
                row, candidates[groups[candidates] != groups[row]]
            ):
                if groups[candidate] != groups[row] and self.suffices(
                    row, candidate, self.overlap(row, candidate)
                ):
                    low, high = sorted((groups[row], groups[candidate]))
                    edges.append((low, high))
                    groups[groups == high] = low
                    if (groups[candidates] == low).all():
                        break
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["left_id", "right_id"]
        )

    def all_links(self) -> pa.Table:
        """Return all matching pairs between the tile's two blocks where the smaller set is in its primary band."""
        doc_ids, blocks, in_primary_band = (
            self.rows[name].to_numpy() for name in ("doc_id", "block", "at_home")
        )
        block_id_sum = self.rows["low"][0].as_py() + self.rows["high"][0].as_py()
        matches = []
        for row in range(1, len(doc_ids)):
            candidates = self.large_enough(row)
            for candidate in self.promising(
                row,
                candidates[
                    in_primary_band[candidates]
                    & (blocks[candidates] + blocks[row] == block_id_sum)
                ],
            ):
                overlap = self.overlap(row, candidate)
                if self.suffices(row, candidate, overlap):
                    union_size = self.sizes[row] + self.sizes[candidate] - overlap
                    matches.append(
                        (
                            *sorted((doc_ids[row], doc_ids[candidate])),
                            overlap,
                            union_size,
                        )
                    )
        return pa.table(
            list(np.array(matches, np.int64).reshape(-1, 4).T),
            ["left_id", "right_id", "shared", "total"],
        )

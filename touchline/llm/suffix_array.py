"""Two-stage suffix sort (Itoh and Tanaka, 1999) for the text shard processed by a single task.

Suffixes are ordered by their first ``depth`` bytes, zero-padded past the end of the text.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    ranges,
    find_run_offsets,
)

# Number of suffixes per prefix comparison batch, sized to fit in the CPU cache.
_BATCH_SIZE = 1_024


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order.

    Only S-type suffixes (smaller than their successor) are sorted directly; they fill the end of their first
    byte's bucket. The rest are placed by induced sorting: each is larger than its successor, so a left-to-right
    scan of the buckets reaches the successor first and appends the suffix to the front section of its own bucket.
    """
    suffix_array = np.empty(len(data), np.int64)
    is_s_type = is_s_type_suffix(data)
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_suffixes = _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    s_counts = np.bincount(data[s_suffixes], minlength=256)
    suffix_array[ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        suffixes = successors[successors > 0] - 1
        suffixes = suffixes[~is_s_type[suffixes]]
        counts = np.bincount(data[suffixes], minlength=256)
        suffix_array[ranges(bucket_heads, counts)] = suffixes[
            np.argsort(data[suffixes], kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := bucket_heads[byte]):
            induce(suffix_array[scan_start:scan_end])
            scan_start = scan_end
        induce(suffix_array[scan_start : bucket_offsets[byte + 1]])
    return suffix_array


def is_s_type_suffix(data: np.ndarray) -> np.ndarray:
    """Return a mask of suffixes that sort before their successor, as determined by the next differing byte."""
    run_offsets = find_run_offsets(data)
    run_values = data[run_offsets[:-1]]
    return np.repeat(run_values < np.append(run_values, 0)[1:], np.diff(run_offsets))


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with the previous entry in ``suffixes``.

    Lengths are capped at ``depth`` bytes, and the first is 0.
    """
    prefixes = sliding_window_view(np.pad(data, (0, depth + 1)), depth + 1)
    lcp = np.zeros(len(suffixes), np.int64)
    for start in range(1, len(suffixes), _BATCH_SIZE):
        batch = prefixes[suffixes[start - 1 : start + _BATCH_SIZE]]
        mismatches = batch[1:] != batch[:-1]
        mismatches[:, depth] = True
        lcp[start : start + _BATCH_SIZE] = mismatches.argmax(axis=1)
    return lcp


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort suffixes by MSD radix sort. Each key packs the ID of a tied run with as many further bytes as fit.

    Duplicates never stop tying, so every third round stops refining runs that are equal over the full depth.
    """
    blocks = sliding_uint64(data, ">", padding=depth)
    round_counter = count(1)
    tied = np.arange(len(suffixes))
    run_ids = np.zeros(len(suffixes), np.uint64)
    offset = 0
    while len(tied) and offset < depth:
        n_bytes = min((63 - int(run_ids[-1]).bit_length()) // 8, depth - offset)
        keys = run_ids << np.uint64(8 * n_bytes) | blocks[
            suffixes[tied] + offset
        ] >> np.uint64(64 - 8 * n_bytes)
        # After two rounds the keys are nearly sorted, which the stable sort exploits.
        order = np.argsort(keys, stable=offset > 8)
        suffixes[tied] = suffixes[tied[order]]
        run_offsets = find_run_offsets(keys[order])
        may_differ = np.ones(len(tied), bool)
        if next(round_counter) % 3 == 0:
            may_differ = common_prefix_lengths(data, suffixes[tied], depth) < depth
        may_differ[run_offsets[:-1]] = False
        unresolved = np.logical_or.reduceat(may_differ, run_offsets[:-1])
        run_lengths = np.diff(run_offsets)
        tied = tied[np.repeat(unresolved, run_lengths)]
        run_lengths = run_lengths[unresolved]
        run_ids = np.repeat(np.arange(len(run_lengths), dtype=np.uint64), run_lengths)
        offset = offset + n_bytes
    return suffixes

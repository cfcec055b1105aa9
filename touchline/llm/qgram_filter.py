"""Finds approximate matches of passages in texts using a q-gram filter over diagonal bands, then banded alignment.

By the q-gram lemma, a copy of a passage of ``m`` characters with at most ``k`` edits preserves at least
``m + 1 - q * (k + 1)`` of its q-grams, and they lie on ``k + 1`` adjacent diagonals (a diagonal is the
position in the text minus the position in the passage). Bands overlap by ``k`` diagonals, so one band contains
them all and the filter has no false negatives (Rasmussen, Stoye and Myers 2006).
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from touchline.llm.arrays import (
    lengths_to_offsets,
    code_points,
    merge_spans,
    offsets_to_row_indices,
    ranges,
    find_run_offsets,
)

# Characters of text searched per chunk, and the maximum number of q-gram hits per chunk.
STRETCH = 1 << 18
MOST_HITS = 1 << 21

# Regions that pass the filter are rechecked with q-grams of this length, for which the lemma is much stricter.
_SHORT_Q = 3

_ALIGNMENT_BATCH_SIZE = 2048
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = 0x20


@dataclass(frozen=True)
class MatchRule:
    """Criteria for deciding whether a text contains a benchmark item.

    Both are lowercased, and each run of non-alphanumeric characters is collapsed to one space. An item's
    *passages* are all its substrings of at least ``passage_chars`` characters; a shorter item is a single
    passage. A text matches the item if it contains any passage with at most ``error_rate`` edits per character.
    An item shorter than ``min_chars`` characters must match exactly, on word boundaries.

    A rule is rejected if its edit budget could alter every q-gram of a passage, as the filter would miss matches.
    """

    passage_chars: int = 50
    error_rate: float = 0.08
    q: int = 8
    min_chars: int = 24

    def __post_init__(self):
        if not (
            0 < self.q <= self.min_chars <= self.passage_chars and self.error_rate >= 0
        ):
            raise ValueError(
                "expected 0 < q <= min_chars <= passage_chars and error_rate >= 0"
            )
        if self.needed(np.arange(self.min_chars, 2 * self.passage_chars)).min() < 1:
            raise ValueError(
                f"an error rate of {self.error_rate} needs a smaller q than {self.q}, or more min_chars"
            )

    def budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum number of edits allowed in a passage of the given length."""
        return np.floor(self.error_rate * length).astype(np.int64)

    def needed(self, length: np.ndarray, q: int | None = None) -> np.ndarray:
        """Return the minimum number of q-grams a passage shares with any match within the edit budget."""
        return length + 1 - (q or self.q) * (self.budget(length) + 1)

    def lengths(self) -> np.ndarray:
        """Return the passage lengths to search: the shortest for each edit budget, below ``2 * passage_chars``.

        These cover all other lengths: a match of a passage also matches any prefix with the same budget, and one
        half of a longer passage always has at most its proportional share of the edits.
        """
        lengths = np.arange(self.passage_chars, 2 * self.passage_chars)
        return lengths[find_run_offsets(self.budget(lengths))[:-1]]


class TextNormalizer:
    """Normalizes texts for comparison, using a lazily populated character lookup table."""

    def __init__(self):
        self._table = np.zeros(sys.maxunicode + 1, np.uint32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalized code points, the per-text offsets, and each code point's position in its source text."""
        chars, offsets = code_points(texts)
        normalized = self._table.take(chars)
        if not normalized.all():
            for code_point in np.unique(chars[normalized == 0]).tolist():
                self._table[code_point] = (
                    ord(chr(code_point).lower()[0])
                    if chr(code_point).isalnum()
                    else _SPACE
                )
            normalized = self._table.take(chars)
        is_alnum = normalized != _SPACE
        follows_alnum = np.append(False, is_alnum)
        follows_alnum[offsets] = False
        source_indices = np.flatnonzero(is_alnum | follows_alnum[:-1])
        new_offsets = np.searchsorted(source_indices, offsets)
        return (
            normalized[source_indices],
            new_offsets,
            source_indices - np.repeat(offsets[:-1], np.diff(new_offsets)),
        )


class _ShortItemIndex:
    """An Aho-Corasick index for short items, which allow no edits and so are matched whole."""

    def __init__(self, items: dict[int, str]):
        self._automaton = ahocorasick.Automaton()
        for item_idx, item in items.items():
            # Most caseless scripts do not separate words with spaces, so their letters need no word boundary.
            left_pad, right_pad = (
                " " * (char.isascii() or char.islower()) for char in (item[0], item[-1])
            )
            padded = left_pad + item + right_pad
            self._automaton.add_word(
                padded,
                [
                    *self._automaton.get(padded, []),
                    (item_idx, len(item), len(right_pad)),
                ],
            )
        self._automaton.make_automaton()

    def search(self, chars: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a (text, item, start, end, 0) row for each exact match in the normalized texts."""
        matches = [
            (
                text_idx,
                item_idx,
                text_start + match_end - pad_length - length,
                text_start + match_end - pad_length,
                0,
            )
            for text_idx, (text_start, text_end) in enumerate(
                pairwise(offsets.tolist()) if len(self._automaton) else ()
            )
            for match_end, items in self._automaton.iter(
                f" {_decode_code_points(chars[text_start:text_end])} "
            )
            for item_idx, length, pad_length in items
        ]
        return np.array(matches, np.int64).reshape(-1, 5)


def _decode_code_points(chars: np.ndarray) -> str:
    return chars.tobytes().decode("utf-32-le")


class QGramIndex:
    """An index of the q-grams and passages in a block of benchmark items, concatenated into one string."""

    def __init__(self, items: Sequence[str], rule: MatchRule):
        self._rule, self._fold = rule, TextNormalizer()
        self._chars, offsets, _ = self._fold(
            pa.array([f"{item} " for item in items], pa.string())
        )
        lengths = np.maximum(np.diff(offsets) - 1, 0)
        is_long = lengths >= rule.min_chars
        short_indices = np.flatnonzero(~is_long & (lengths > 0)).tolist()
        self._short = _ShortItemIndex(
            {
                i: _decode_code_points(self._chars[offsets[i] : offsets[i + 1] - 1])
                for i in short_indices
            }
        )

        # Record every passage start position and the number of characters remaining in its item.
        start_counts = np.where(
            is_long, np.maximum(lengths - rule.passage_chars, 0) + 1, 0
        )
        self._item = offsets_to_row_indices(lengths_to_offsets(start_counts))
        self._start = ranges(offsets[:-1], start_counts)
        self._room = (offsets[:-1] + lengths)[self._item] - self._start
        self._lengths = rule.lengths()
        self._least = rule.needed(self._lengths)
        self._least[0] = rule.needed(np.minimum(self._room, rule.passage_chars)).min(
            initial=self._least[0]
        )
        self._overlap = int(rule.budget(self._lengths[-1]))
        self._band_step, self._span = (
            2 * self._overlap + 4,
            len(self._chars) + self._lengths[-1],
        )
        self._width = self._band_step + self._overlap

        positions = ranges(offsets[:-1], np.where(is_long, lengths - rule.q + 1, 0))
        hashes = _hash_qgrams(self._chars, rule.q)[positions]
        self._short_hashes = _hash_qgrams(self._chars, _SHORT_Q)
        order = np.argsort(hashes)
        self._places = positions[order]
        self._hashes = hashes[order]
        self._shift = np.uint32(32 - min(len(positions).bit_length() + 5, 23))
        slot_counts = np.bincount(
            self._hashes >> self._shift, minlength=1 << (32 - int(self._shift))
        )
        self._occupied = slot_counts > 0
        self._slots = lengths_to_offsets(slot_counts).astype(np.int32)

    def search(self, texts: pa.Array) -> np.ndarray:
        """Return a (text, item, start, end, edits) row per verified passage, with positions in source code points."""
        chars, offsets, source_positions = self._fold(texts)
        max_match_length = self._lengths[-1] + self._overlap
        match_batches = [np.empty((0, 5), np.int64)]
        short_hashes = np.pad(_hash_qgrams(chars, _SHORT_Q), self._width)
        pending_chunks = [
            (start, STRETCH)
            for start in range(0, len(chars), STRETCH)
            if len(self._item)
        ]
        while pending_chunks:
            start, size = pending_chunks.pop()
            hashes = _hash_qgrams(
                chars[start : start + size + max_match_length], self._rule.q
            )
            positions = np.flatnonzero(self._occupied.take(hashes >> self._shift))
            slots = hashes[positions] >> self._shift
            counts = self._slots[slots + 1] - self._slots[slots]
            if counts.sum() > MOST_HITS and size > max_match_length:
                pending_chunks += [
                    (start, size // 2),
                    (start + size // 2, size - size // 2),
                ]
                continue
            positions = np.repeat(positions, counts)
            entries = ranges(self._slots[slots], counts)
            is_hit = hashes[positions] == self._hashes[entries]
            keys = self._banded(
                positions[is_hit] + start, self._places[entries[is_hit]]
            )
            hit_thresholds = zip(self._lengths, self._least, strict=True)
            candidates = np.concatenate(
                [
                    self._filter(keys, size, min_hits, offsets)
                    for size, min_hits in hit_thresholds
                ]
            )
            candidates = _keep_longest_candidates(
                candidates[self._keep_enough(candidates, short_hashes)]
            )
            for batch_start in range(0, len(candidates), _ALIGNMENT_BATCH_SIZE):
                match_batches += self._verify(
                    candidates[batch_start : batch_start + _ALIGNMENT_BATCH_SIZE],
                    chars,
                    offsets,
                )
        matches = np.concatenate(match_batches)
        matches[:, 1] = self._item[matches[:, 1]]
        text_idx, item_idx, start, end, edits = np.concatenate(
            [matches, self._short.search(chars, offsets)]
        ).T
        return np.column_stack(
            [
                text_idx,
                item_idx,
                source_positions[start],
                source_positions[end - 1] + 1,
                edits,
            ]
        )

    def _banded(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> np.ndarray:
        """Return sorted keys encoding (band, item position), one for each band that a hit falls in."""
        band, band_offset = np.divmod(text_positions - item_positions, self._band_step)
        keys = band * self._span + item_positions
        return np.sort(
            np.concatenate([keys, keys[band_offset < self._overlap] - self._span])
        )

    def _filter(
        self, keys: np.ndarray, size: int, least: int, offsets: np.ndarray
    ) -> np.ndarray:
        """Return (text, passage, length, lowest diagonal) rows for bands that meet the q-gram lemma's hit threshold.

        Considers passages of ``size`` characters. Shorter items are handled with the smallest size.
        """
        key_stride, q = self._span, self._rule.q

        # A passage's first hit must be closely followed by its other required hits, which prunes most hits.
        first_hits = keys[: max(len(keys) - least + 1, 0)]
        band, position = np.divmod(
            first_hits[keys[least - 1 :] - first_hits <= size - q], key_stride
        )
        lo = np.searchsorted(self._start, position - (size - q))
        hi = np.searchsorted(self._start, position, "right")
        # Deduplicate within a band: each hit adds only the passages that do not contain the previous hit.
        lo[1:] = np.where(band[1:] == band[:-1], np.maximum(lo[1:], hi[:-1]), lo[1:])
        band = np.repeat(band, hi - lo)
        passage = ranges(lo, hi - lo)

        start_key = band * key_stride + self._start[passage]
        length = np.minimum(self._room[passage], size)
        hit_counts = np.searchsorted(
            keys, start_key + length - q, "right"
        ) - np.searchsorted(keys, start_key)
        is_candidate = (hit_counts >= self._rule.needed(length)) & (
            (length == size) | (size == self._lengths[0])
        )
        passage = passage[is_candidate]
        length = length[is_candidate]
        diagonal = band[is_candidate] * self._band_step

        # The texts are also concatenated, so a band is aligned against every text it overlaps.
        band_start = self._start[passage] + diagonal
        lo = np.searchsorted(offsets[1:], band_start, "right")
        text_counts = (
            np.searchsorted(offsets[:-1], band_start + length + self._width) - lo
        )
        return np.column_stack(
            [
                ranges(lo, text_counts),
                *np.repeat([passage, length, diagonal], text_counts, axis=1),
            ]
        )

    def _keep_enough(
        self, candidates: np.ndarray, short_hashes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of candidates whose band has enough short q-gram hits. Overlapping regions are scanned once."""
        _, passage, length, diagonal = candidates.T
        start_key = diagonal * self._span + self._start[passage]
        n_grams = np.maximum(length - _SHORT_Q + 1, 0)
        starts, ends = merge_spans(start_key, start_key + n_grams)
        region_keys = ranges(starts, ends - starts)
        shift, position = np.divmod(region_keys, self._span)
        windows = sliding_window_view(short_hashes, self._width)
        band_hashes = windows[
            (position + shift + self._width).clip(0, len(windows) - 1)
        ]
        cumulative_hits = lengths_to_offsets(
            (band_hashes == self._short_hashes[position, None]).any(axis=1)
        )
        start_idx = region_keys.searchsorted(start_key)
        return cumulative_hits[start_idx + n_grams] - cumulative_hits[
            start_idx
        ] >= self._rule.needed(length, _SHORT_Q)

    def _verify(
        self, candidates: np.ndarray, chars: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield (text, passage, start, end, edits) rows for candidates that align within their band and edit budget."""
        text_idx, passage, length, diagonal = candidates.T
        width, max_length = self._width, int(length.max())
        positions = (self._start[passage] + diagonal) + np.arange(max_length + width)[
            :, None
        ]
        text_chars = np.where(
            (positions >= offsets[text_idx]) & (positions < offsets[text_idx + 1]),
            chars.take(positions, mode="clip"),
            0,
        )
        rows = np.arange(max_length)[:, None]
        passage_chars = self._chars.take(self._start[passage] + rows, mode="clip")
        char_dtype = np.min_scalar_type(max(text_chars.max(), passage_chars.max()))
        text_chars, passage_chars = text_chars.astype(char_dtype), passage_chars.astype(
            char_dtype
        )

        # Fast path: most matches are exact from their first q-gram onwards and need no alignment.
        band_offset = np.all(
            [
                text_chars[row : row + width] == passage_chars[row]
                for row in range(self._rule.q)
            ],
            axis=0,
        ).argmax(axis=0)
        is_exact = (
            (
                np.take_along_axis(text_chars, rows + band_offset, axis=0)
                == passage_chars
            )
            | (rows >= length)
        ).all(axis=0)
        yield np.column_stack(
            [
                text_idx,
                passage,
                positions[0] + band_offset,
                positions[0] + band_offset + length,
                0 * band_offset,
            ]
        )[is_exact]
        if not is_exact.all():
            yield from self._align(
                candidates[~is_exact],
                text_chars.compress(~is_exact, 1),
                passage_chars.compress(~is_exact, 1),
                offsets,
            )

    def _align(
        self,
        candidates: np.ndarray,
        text_chars: np.ndarray,
        passage_chars: np.ndarray,
        offsets: np.ndarray,
    ) -> Iterator[np.ndarray]:
        """Align ``passage_chars`` with ``text_chars`` column by column, checking shorter passages in the same pass."""
        text_idx, passage, length, diagonal = candidates.T
        width = len(text_chars) - len(passage_chars)
        max_length = int(length.max())
        band_start = self._start[passage] + diagonal

        # Each DP cell packs edits * width + the alignment's starting band offset, so one minimum selects both.
        edit_cost = np.min_scalar_type((max_length + self._overlap + 2) * width).type(
            width
        )
        cells = np.repeat(
            np.arange(width, dtype=edit_cost.dtype)[:, None], len(text_idx), axis=1
        )
        # Power-of-two gaps combine to cover any run of insertions within the edit budget.
        gap_lengths = [1 << power for power in range(self._overlap.bit_length())]
        lengths_to_check = {*self._lengths.tolist(), *length.tolist()}
        for prefix_length in range(1, max_length + 1):
            next_cells = (
                cells
                + (
                    text_chars[prefix_length - 1 : prefix_length - 1 + width]
                    != passage_chars[prefix_length - 1]
                )
                * edit_cost
            )
            np.minimum(next_cells[:-1], cells[1:] + edit_cost, out=next_cells[:-1])
            for gap in gap_lengths:
                np.minimum(
                    next_cells[gap:],
                    next_cells[:-gap] + gap * edit_cost,
                    out=next_cells[gap:],
                )
            cells = next_cells
            if prefix_length in lengths_to_check:
                edits, start_offset = np.divmod(
                    cells.min(axis=0).astype(np.int64), width
                )
                is_passage = (
                    length >= prefix_length
                    if prefix_length >= self._rule.passage_chars
                    else length == prefix_length
                )
                start = np.maximum(band_start + start_offset, offsets[text_idx])
                end = np.minimum(
                    band_start + prefix_length + cells.argmin(axis=0),
                    offsets[text_idx + 1],
                )
                yield np.column_stack([text_idx, passage, start, end, edits])[
                    is_passage & (edits <= self._rule.budget(prefix_length))
                ]


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    """Compute a 32-bit hash of each q-gram. Collisions only add false positives, which alignment rejects."""
    hashes, width = chars * _HASH_MULTIPLIER, 1
    while width < q:
        step = min(width, q - width)
        hashes = (
            (hashes[:-step] ^ hashes[:-step] >> np.uint32(15)) * _HASH_MULTIPLIER
            + hashes[step:]
        ) * _HASH_MULTIPLIER
        width += step
    return hashes


def _keep_longest_candidates(candidates: np.ndarray) -> np.ndarray:
    """Deduplicate candidates by (text, passage, diagonal), keeping the longest."""
    text_idx, passage, length, diagonal = candidates.T
    sorted_candidates = candidates[np.lexsort([length, diagonal, passage, text_idx])]
    return sorted_candidates[
        np.diff(sorted_candidates[:, [0, 1, 3]], axis=0, append=-1).any(axis=1)
    ]

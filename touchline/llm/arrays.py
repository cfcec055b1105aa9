"""NumPy views of Arrow columns, and the hashing that tasks do on them.

A *ragged* array is one flat array plus ``bounds``: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

SLICE_BYTES = 1 << 19

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_SPAN = 48


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of rows of the given lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of every value of a ragged array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for every pair, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    edges = np.ones(len(values) + 1, bool)
    edges[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(edges)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover, in order. Spans that touch are joined."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    gap = starts[1:] > reach[:-1]
    return starts[np.append(True, gap)], reach[np.append(gap, True)]


def to_ragged_bytes(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """A string or binary column as ragged bytes. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column that holds the raw bytes of each row of a ragged array."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_column(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """A ragged array as a list column."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def slice_bounds(
    texts: pa.Array, limit: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes of text beside their last row. No text is ever cut."""
    return pairwise(find_run_offsets(to_ragged_bytes(texts)[1][:-1] // limit).tolist())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Batches cut by the size of their ``text`` column, so that a task's arrays stay small."""
    for batch in batches:
        for start, end in slice_bounds(batch["text"], limit):
            yield batch.slice(start, end - start)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A string column as ragged code points. Null is empty, and broken UTF-8 becomes U+FFFD."""
    decoded = [
        (raw or b"").decode(errors="replace")
        for raw in texts.cast(pa.large_binary()).to_pylist()
    ]
    return np.frombuffer(
        "".join(decoded).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets([len(text) for text in decoded])


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection of unsigned 64-bit values whose output looks random."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chain(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The hash of an ordered pair of hashes."""
    return mix64(left * _GOLDEN_RATIO + right)


def factorise_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashes in order, and the number of each hash among them.

    Sorting their high bits with their places in the low ones beats ``argsort``. A stable sort then mends the rest.
    """
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = hashes & ~low
    order |= np.arange(len(hashes), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, low, out=order).view(np.int64)
    ordered = hashes.take(order)
    if (ordered[1:] < ordered[:-1]).any():
        mended = np.argsort(ordered, kind="stable")
        order = order.take(mended)
        ordered = ordered.take(mended)
    fresh = np.ones(len(hashes), bool)
    numbers = np.empty(len(hashes), np.int64)
    fresh[1:] = ordered[1:] != ordered[:-1]
    numbers[order] = fresh.cumsum() - 1
    return ordered.compress(fresh), numbers


def representative_indices(numbers: np.ndarray, size: int) -> np.ndarray:
    """For each number below ``size``, one of the places where it stands, or 0."""
    places = np.zeros(size, np.int64)
    places[numbers] = np.arange(len(numbers))
    return places


def sliding_uint64(
    data: np.ndarray, byte_order: str = "<", padding: int = 0
) -> np.ndarray:
    """The eight bytes from every position on, as numbers, and from ``padding`` positions of zeros behind."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding + 1, f"{byte_order}u8", padded, strides=(1,))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes."""
    blocks = sliding_uint64(data)
    hashes = chain(
        lengths.astype(np.uint64),
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    rest = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_SPAN, 8):
        left = lengths[rest] - done
        hashes[rest] = chain(
            hashes[rest],
            blocks[starts[rest] + done] & _LOW_BYTE_MASKS[np.minimum(left, 8)],
        )
        rest = rest[left > 8]
    for span, start, length in zip(
        rest.tolist(), starts[rest].tolist(), lengths[rest].tolist(), strict=True
    ):
        hashes[span] = xxhash.xxh3_64_intdigest(data[start : start + length])
    return hashes


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every run of bytes other than ASCII white space. Words end with their row."""
    solid = (data != 0x20) & (data - np.uint8(0x09) > 0x0D - 0x09)
    apart = np.ones(len(data) + 1, bool)
    apart[1:-1] = solid[1:] != solid[:-1]
    apart[bounds] = True
    starts = np.flatnonzero(solid & apart[:-1])
    return starts, np.flatnonzero(solid & apart[1:]) + 1 - starts


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with A to Z in lower case."""
    return data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(0x20)


def join_words_with_spaces(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Spans of bytes as ragged bytes, each followed by one space."""
    bounds = lengths_to_offsets(lengths + 1)
    spaced = data.take(ranges(starts, lengths + 1), mode="clip")
    spaced[bounds[1:] - 1] = 0x20
    return spaced, bounds


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text, with A to Z in lower case, as ragged 64-bit hashes."""
    data, bounds = to_ragged_bytes(texts)
    data = lower_ascii(data)
    starts, lengths = word_spans(data, bounds)
    return hash_spans(data, starts, lengths), np.searchsorted(starts, bounds)

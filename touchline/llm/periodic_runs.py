"""Detect periodic runs of words, such as repetition loops from a broken crawler or a stuck text generator.

A *run* is a maximal span of words with smallest period ``q`` that covers at least two periods and ``min_length``
words. Its positions ``i`` with ``word[i] == word[i + q]`` form a single interval.

1. For each octave of periods, ``2**k <= q < 2**(k + 1)``, a document is split into overlapping tiles, each around one
   boundary. Boundaries are spaced so that every run in the octave crosses one.
2. Tiles are distributed across tasks. Two Z-functions, one in each direction from the boundary, give the fragment of
   the interval within the tile for every period in the octave.
3. Fragments are shuffled by document and period, and overlapping fragments are merged.

A text of n words takes O(n log n) work, however repetitive it is. Word comparison is exact and case-sensitive.
"""

from collections.abc import Iterator
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, StructField, StructType

from touchline.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    to_ragged_bytes,
    chain,
    to_list_column,
    merge_spans,
    offsets_to_row_indices,
    ranges,
    join_words_with_spaces,
    slice_text_batches,
    word_spans,
)
from touchline.llm.tables import broadcast_if_small, materialize, row_key, select_texts

MIN_LENGTH = 12

# A tile is processed only if this many words, starting at its boundary, recur one period later.
_PROBE_WORDS = 4

_DOCUMENT_FIELD = "document struct<doc_id: long, text_hash: long>"
_TILES_SCHEMA = f"{_DOCUMENT_FIELD}, octave int, boundary long, words array<int>"
_FRAGMENTS_SCHEMA = f"{_DOCUMENT_FIELD}, period long, start long, end long"


class Octave(NamedTuple):
    """The periods in ``[shortest, 2 * shortest)``. Each of their runs has at least ``reach`` matching positions."""

    shortest: int
    reach: int

    @property
    def longest(self) -> int:
        """The longest period."""
        return 2 * self.shortest - 1

    @property
    def probe(self) -> int:
        """The number of positions, starting at a boundary, that must match for a fragment to be emitted."""
        return min(_PROBE_WORDS, self.reach)

    @property
    def stride(self) -> int:
        """The maximum boundary spacing at which every run still contains a full probe."""
        return self.reach - self.probe + 1


@cache
def octave_of(number: int, min_length: int) -> Octave:
    """Return the octave whose shortest period is ``2**number``."""
    min_period = 1 << number
    worst_case_period = min(max(min_length // 2, min_period), 2 * min_period - 1)
    return Octave(min_period, max(min_length - worst_case_period, worst_case_period))


def find_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return one row per run: ``doc_id``, ``start`` (a zero-based word index), ``length`` and ``period``.

    Null and empty texts have no runs, and runs of duplicate rows are reported once. Distinct texts with the same or
    a null id are searched separately. Tiles of a very long text are processed in parallel. Extra columns are ignored.
    """
    return _detect_runs(_with_document_key(docs), min_length).select(
        "document.doc_id", "start", "length", "period"
    )


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return each row's ``doc_id``, its ``runs`` sorted by start and period, and its ``collapsed`` text.

    Collapsing removes each run's words after its first period and joins the remaining words with single spaces. Null,
    empty or blank texts collapse to an empty string. The output has exactly one row per input row, including
    duplicates and null ids. Long texts are not truncated. Extra columns are ignored.
    """
    texts = _with_document_key(docs)
    sorted_runs = sort_array(collect_list(struct("start", "period", "length"))).alias(
        "runs"
    )
    # A text has fewer runs than words, so the collected array is bounded by the size of the row it joins to.
    runs = materialize(
        _detect_runs(texts, min_length).groupBy("document").agg(sorted_runs), "runs"
    )
    joined = texts.join(
        broadcast_if_small(runs, runs.agg(F.sum(F.size("runs"))).first()[0] or 0),
        "document",
        "left",
    )
    with_runs = joined.select(
        "document.doc_id", coalesce("runs", array()).alias("runs"), "text"
    )
    schema = StructType(
        [*with_runs.drop("text").schema, StructField("collapsed", BinaryType())]
    )
    return with_runs.mapInArrow(_collapse, schema).withColumn(
        "collapsed", col("collapsed").cast("string")
    )


def _with_document_key(docs: DataFrame) -> DataFrame:
    return select_texts(docs).select(
        row_key().cast(_DOCUMENT_FIELD.partition(" ")[2]).alias("document"), "text"
    )


def _detect_runs(texts: DataFrame, min_length: int) -> DataFrame:
    if min_length < 2:
        raise ValueError(
            f"a run has at least two words, so min_length cannot be {min_length}"
        )
    tiles = texts.mapInArrow(
        partial(_split_into_tiles, min_length=min_length), _TILES_SCHEMA
    )
    # distinct() deduplicates tiles of duplicate rows map-side, and its shuffle spreads a long text across tasks.
    fragments = tiles.distinct().mapInArrow(
        partial(_find_fragments, min_length=min_length), _FRAGMENTS_SCHEMA
    )
    return _merge_fragments(fragments).filter(
        col("length") >= greatest(lit(min_length), 2 * col("period"))
    )


def _split_into_tiles(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the tiles for every octave, skipping those whose probe does not recur at any of the octave's periods."""
    for batch in slice_text_batches(batches):
        words, offsets = _encode_words(batch["text"])
        word_counts = np.diff(offsets)
        ngram_hashes = [words.astype(np.uint64)]
        for shift in range(1, _PROBE_WORDS):
            ngram_hashes.append(
                chain(ngram_hashes[-1], np.roll(ngram_hashes[0], -shift))
            )
        for exponent in range(int(word_counts.max() // 2).bit_length()):
            octave = octave_of(exponent, min_length)
            tile_counts = (
                word_counts - octave.shortest - octave.probe
            ) // octave.stride + 1
            tile_offsets = lengths_to_offsets(
                np.where(
                    word_counts >= max(min_length, 2 * octave.shortest), tile_counts, 0
                )
            )
            rows = offsets_to_row_indices(tile_offsets)
            boundaries = (np.arange(len(rows)) - tile_offsets[rows]) * octave.stride

            probes = np.pad(ngram_hashes[octave.probe - 1], (0, octave.shortest))
            positions = offsets[rows] + boundaries
            shifted = sliding_window_view(probes, octave.shortest)[
                positions + octave.shortest
            ]
            has_match = (shifted == probes[positions, None]).any(axis=1)
            rows = rows[has_match]
            boundaries = boundaries[has_match]

            starts = np.maximum(boundaries - octave.stride + 1, 0)
            lengths = (
                np.minimum(
                    boundaries + octave.reach + octave.longest, word_counts[rows]
                )
                - starts
            )
            tile_words = to_list_column(
                words[ranges(offsets[rows] + starts, lengths)],
                lengths_to_offsets(lengths),
            )
            columns = [
                batch["document"].take(rows),
                np.full(len(rows), exponent, np.int32),
                boundaries,
                tile_words,
            ]
            yield pa.record_batch(columns, ["document", "octave", "boundary", "words"])


def _encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Encode texts as a ragged array of word ids, each the index of the word's first occurrence in its text."""
    data, text_offsets = to_ragged_bytes(texts)
    starts, lengths = word_spans(data, text_offsets)
    offsets = np.searchsorted(starts, text_offsets)
    word_ids = (
        to_binary_column(*join_words_with_spaces(data, starts, lengths))
        .dictionary_encode()
        .indices.to_numpy()
    )
    rows = offsets_to_row_indices(offsets)
    row_word_ids = (
        pa.array(rows << 32 | word_ids).dictionary_encode().indices.to_numpy()
    )
    first_positions = np.full(len(row_word_ids), len(row_word_ids))
    np.minimum.at(first_positions, row_word_ids, np.arange(len(row_word_ids)))
    return (first_positions[row_word_ids] - offsets[rows]).astype(np.int32), offsets


def _find_fragments(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["words"].values.to_numpy()
        offsets = batch["words"].offsets.to_pylist()
        fragments = []
        tile_keys = zip(
            batch["octave"].to_pylist(), batch["boundary"].to_pylist(), strict=True
        )
        for row, (exponent, boundary) in enumerate(tile_keys):
            octave = octave_of(exponent, min_length)
            tile = words[offsets[row] : offsets[row + 1]].tolist()
            for period, backward, forward in tile_fragments(
                tile, min(boundary, octave.stride - 1), octave
            ):
                fragments.append((row, period, boundary - backward, boundary + forward))
        rows, *columns = np.array(fragments, np.int64).reshape(-1, 4).T.copy()
        yield pa.record_batch(
            [batch["document"].take(rows), *columns],
            ["document", "period", "start", "end"],
        )


def tile_fragments(
    tile: list[int], boundary: int, octave: Octave
) -> list[tuple[int, int, int]]:
    """Return each period that matches at a tile's boundary, with its backward and forward match lengths.

    Periods that only repeat a shorter period are excluded.
    """
    forward_z = z_function(tile[boundary:])
    max_period = min(octave.longest, len(forward_z) - 1)
    multiples = set()
    for root in range(1, max_period // 2 + 1):
        if forward_z[root] >= root and root not in multiples:
            multiples.update(range(2 * root, root + forward_z[root] + 1, root))
    periods = [
        q
        for q in range(octave.shortest, max_period + 1)
        if forward_z[q] >= octave.probe and q not in multiples
    ]
    if not periods:
        return []
    reversed_prefix = tile[:boundary][::-1]
    last_period = periods[-1]
    backward_z = z_function(
        [*reversed_prefix, -1, *tile[periods[0] : boundary + last_period][::-1], -2]
    )
    return [
        (period, backward_z[boundary + 1 + last_period - period], forward_z[period])
        for period in periods
    ]


def z_function(items: list[int]) -> list[int]:
    """Return the length of the longest common prefix of ``items`` and ``items[i:]`` for each index ``i``."""
    size, padded = len(items), [*items, None]
    z, left, right = [size] * size, 0, 0
    for i in range(1, size):
        if i < right and z[i - left] < right - i:
            z[i] = z[i - left]
            continue
        left = i
        if right < i:
            right = i
        while padded[right] == padded[right - left]:
            right += 1
        z[i] = right - left
    return z


def _merge_fragments(fragments: DataFrame) -> DataFrame:
    """Merge the overlapping fragments of each document and period into word spans (gaps and islands)."""
    window = Window.partitionBy("document", "period").orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    island_start = when(
        prev_max_end.isNull() | (col("start") > prev_max_end), col("start")
    )
    islands = fragments.withColumn("opens", island_start).withColumn(
        "first", F.max("opens").over(window)
    )
    return (
        islands.groupBy("document", "period", "first")
        .agg((F.max("end") - col("first") + col("period")).alias("length"))
        .withColumnRenamed("first", "start")
    )


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        data, text_offsets = to_ragged_bytes(batch["text"])
        starts, lengths = word_spans(data, text_offsets)
        runs = batch["runs"].flatten()
        start, period, length = (
            runs.field(name).to_numpy() for name in ("start", "period", "length")
        )
        start = start + np.repeat(
            np.searchsorted(starts, text_offsets[:-1]), batch["runs"].value_lengths()
        )
        drop_starts, drop_ends = merge_spans(start + period, start + length)
        starts, lengths = (
            np.delete(values, ranges(drop_starts, drop_ends - drop_starts))
            for values in (starts, lengths)
        )
        joined, word_offsets = join_words_with_spaces(data, starts, lengths)
        texts = to_binary_column(
            joined, word_offsets[np.searchsorted(starts, text_offsets)]
        )
        yield batch.drop_columns("text").append_column(
            "collapsed", pc.binary_replace_slice(texts, -1, 1 << 31, b"")
        )

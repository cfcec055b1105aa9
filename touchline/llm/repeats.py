"""Exact substring deduplication with sharded suffix arrays, keeping the first occurrence of each long byte string.

A corpus-wide suffix array would not fit in one task, so windows are sharded by their *anchor*: the minimum hash of
the short substrings they contain (a minimizer). Identical windows share an anchor, so they are always co-located.
Consecutive windows with the same anchor are grouped into a *segment*.

Hashes only select candidates; every removal is based on a byte-level match in a suffix array. Before any text is
shuffled, segments with a unique anchor are dropped, and the rest are grouped into equivalence *classes* by anchor
and 64-bit content hash. Two kinds of shard then detect the duplicates:

- The first and last members of a class are compared, and the result applies to every member after the first.
  Adjacent classes from the same document pair are merged into a *stretch*, so a long duplicate is sorted only once.
- The first members of classes that share an anchor (*anchor collisions*) are compared to find their common windows.
  An anchor with too many collisions for one shard is split by recomputing anchors over longer substrings.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    length,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from touchline.llm.arrays import (
    to_binary_column,
    lengths_to_offsets,
    to_ragged_bytes,
    chain,
    sliding_uint64,
    to_list_column,
    merge_spans,
    offsets_to_row_indices,
    ranges,
    find_run_offsets,
    mix64,
    slice_text_batches,
)
from touchline.llm.suffix_array import common_prefix_lengths, build_suffix_array
from touchline.llm.tables import (
    join_aggregate,
    materialize,
    get_parallelism,
    materialize_with_cleanup,
    select_texts,
)

SEGMENTS_PER_SHARD = 8192

# Documents are keyed by rank and text hash. A piece (a slice of a document) is also keyed by its offset.
_DOCUMENT_KEY = ["rank", "text_hash"]
_PIECE_KEY = [*_DOCUMENT_KEY, "offset"]
_MAX_RANK = 2**63 - 1
_CACHE_BYTES = 1 << 16

# Batch size for map-side detection of repeated anchors: about 20 MB of segments.
_SEGMENTS_PER_BATCH = 500_000

# All segments in a stretch start within this many window lengths of each other.
_STRETCH_WINDOWS = 20

_CLASS_KEY = ["anchor", "content"]
_SPANS_SCHEMA = "rank long, text_hash long, start int, end int"


def deduplicate_substrings(
    docs: DataFrame, window: int = 100, shard_segments: int = SEGMENTS_PER_SHARD
) -> DataFrame:
    """Remove every UTF-8 byte covered by a ``window``-byte substring that also starts earlier in the input.

    Occurrences are ordered by ``doc_id``, then by offset within the document. Each output row has ``doc_id``,
    ``n_bytes``, ``removed`` (maximal byte ranges as ``start`` and exclusive ``end``) and ``kept`` (the remaining
    bytes). A removed range may split a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and texts shorter than the window are unchanged. Null ids sort last. Different
    texts with the same id are ordered by hash. Duplicate rows count as one document, but each gets an output row.
    Segments of very long texts are spread across shards. Other columns are ignored, and empty input gives no rows.
    """
    if window < 1:
        raise ValueError("window must be positive")
    texts = select_texts(docs).select(
        "doc_id",
        coalesce("doc_id", lit(_MAX_RANK)).alias("rank"),
        xxhash64("text").alias("text_hash"),
        col("text").cast("binary").alias("text"),
    )
    spans = materialize_with_cleanup(
        docs.sparkSession,
        "repeats",
        partial(_find_duplicate_spans, texts, window, shard_segments),
    )
    texts_with_spans = texts.join(spans, _DOCUMENT_KEY, "left").select(
        "doc_id", "text", "spans"
    )
    schema = "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    return texts_with_spans.mapInArrow(_remove_spans, schema)


def _find_duplicate_spans(
    texts: DataFrame, window: int, shard_segments: int
) -> DataFrame:
    """Return the possibly overlapping ``spans`` to remove from each document that contains duplicates."""
    pieces = texts.select(*_DOCUMENT_KEY, lit(0).alias("offset"), "text")
    span_dfs = []
    shard_bytes = shard_segments * window
    text_length = length("text")
    for anchor_bytes in sorted({window // 3 or 1, window - window // 8, window}):
        segments, classes = _group_segments(pieces, window, anchor_bytes)
        locations = _find_anchor_collisions(classes).unionByName(
            _find_candidate_stretches(classes, window), allowMissingColumns=True
        )
        excerpts = _extract_excerpts(pieces, locations)
        is_stretch = isnull("rivals")
        is_skewed = (
            ~is_stretch & (col("rivals") > shard_segments) & lit(anchor_bytes < window)
        )
        conditions = is_stretch, ~is_stretch & ~is_skewed, is_skewed
        stretch_bytes, collision_bytes, skewed_bytes = excerpts.agg(
            *(F.sum(when(cond, text_length)) for cond in conditions)
        ).first()
        stretches, collisions, pieces = map(excerpts.where, conditions)

        span_dfs.append(
            _confirmed_duplicate_spans(
                segments, _group_by_shard(stretches, stretch_bytes, shard_bytes), window
            )
        )
        shards = _group_by_shard(
            collisions.drop("claims"), collision_bytes, shard_bytes
        )
        span_dfs.append(
            shards.applyInArrow(
                lambda shard: _find_shard_duplicate_spans(shard, window), _SPANS_SCHEMA
            )
        )
        if not skewed_bytes:
            break
        pieces = pieces.select(*_PIECE_KEY, "text")
    spans = collect_set(struct("start", "end")).alias("spans")
    return reduce(DataFrame.union, span_dfs).groupBy(_DOCUMENT_KEY).agg(spans)


def _group_segments(
    pieces: DataFrame, window: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return segments with a repeated anchor, and their classes with ``first`` and, if different, ``last`` members."""
    schema = "rank long, text_hash long, offset int, start int, length int, anchor long, content long, turn int"
    split_segments = partial(_segments, window, anchor_bytes)
    segments = pieces.mapInArrow(
        lambda batches: map(
            _number_segments_by_anchor, _coalesce_batches(split_segments(batches))
        ),
        schema,
    )
    # Every batch containing an anchor contributes to its first window partition. Each partition gets at most one
    # row per batch, which limits skew from frequent anchors.
    window_spec = Window.partitionBy("anchor", greatest("turn", lit(1)))
    is_repeated = (col("turn") > 0) | (count("*").over(window_spec) > 1)
    segments = materialize(
        segments.withColumn("recurs", is_repeated)
        .filter("recurs")
        .drop("turn", "recurs"),
        "segments",
    )
    location = struct(*_DOCUMENT_KEY, "start", "offset")
    classes = segments.groupBy(*_CLASS_KEY, "length").agg(
        F.min(location).alias("first"), F.max(location).alias("last")
    )
    return segments, materialize(
        classes.withColumn("last", nullif("last", "first")), "classes"
    )


def _find_anchor_collisions(classes: DataFrame) -> DataFrame:
    """Locate the first members of classes that share an anchor, with the anchor's class count in ``rivals``."""
    shared_anchors = (
        classes.groupBy("anchor").agg(count("*").alias("rivals")).filter("rivals > 1")
    )
    return join_aggregate(
        classes.select("anchor", "first.*", "length"), shared_anchors, "anchor"
    )


def _find_candidate_stretches(classes: DataFrame, window: int) -> DataFrame:
    """Return the locations of both occurrences of each stretch, keyed by the same ``anchor``.

    The later occurrence lists its candidate duplicate classes in ``claims``.
    """

    def get_piece_key(member: str) -> Column:
        return col(member).dropFields("start").alias(f"{member}_piece")

    start = col("last.start")
    shift = (start - col("first.start")).alias("shift")
    bucket = floor(start / (_STRETCH_WINDOWS * window))
    pairs = classes.filter("last IS NOT NULL").groupBy(
        get_piece_key("first"), get_piece_key("last"), shift, bucket
    )
    stretches = pairs.agg(
        F.min(start).alias("start"),
        (F.max(start + col("length")) - F.min(start)).alias("length"),
        collect_list(struct(*_CLASS_KEY, "first", start, "length")).alias("claims"),
    )
    occurrences = stretches.selectExpr(
        "xxhash64(first_piece, last_piece, shift, start) AS anchor",
        "length",
        "stack(2, first_piece, start - shift, NULL, last_piece, start, claims) AS (piece, start, claims)",
    )
    return occurrences.select("anchor", "piece.*", "start", "length", "claims")


def _extract_excerpts(pieces: DataFrame, locations: DataFrame) -> DataFrame:
    """Extract the text at each location as a new piece, shuffling each source piece only once."""
    requests = collect_list(
        struct("anchor", "rivals", "claims", "start", "length")
    ).alias("wanted")
    excerpt_sql = "struct(w.anchor, w.rivals, w.claims, w.start, substring(text, w.start - offset + 1, w.length))"
    joined = pieces.join(
        locations.groupBy(_PIECE_KEY).agg(requests), _PIECE_KEY
    ).dropDuplicates(_PIECE_KEY)
    excerpts = joined.select(
        *_DOCUMENT_KEY, inline(expr(f"transform(wanted, w -> {excerpt_sql})"))
    )
    return materialize(
        excerpts.toDF(*_DOCUMENT_KEY, "anchor", "rivals", "claims", "offset", "text"),
        "excerpts",
    )


def _group_by_shard(
    excerpts: DataFrame, total_bytes: int | None, shard_bytes: int
) -> GroupedData:
    n_shards = max(get_parallelism(excerpts), (total_bytes or 0) // shard_bytes + 1)
    sharded = excerpts.withColumn("shard", pmod(xxhash64("anchor"), lit(n_shards)))
    return sharded.drop("anchor", "rivals").groupBy("shard")


def _confirmed_duplicate_spans(
    segments: DataFrame, stretches: GroupedData, window: int
) -> DataFrame:
    """Return the spans of all but the first member of each class whose last member is a verified duplicate."""
    schema = "anchor long, content long, first struct<rank: long, text_hash: long, start: int, offset: int>"
    confirmed = stretches.applyInArrow(
        lambda shard: _verify_duplicate_classes(shard, window), schema
    )
    duplicates = segments.join(confirmed, _CLASS_KEY).filter(
        struct(*_DOCUMENT_KEY, "start", "offset") != col("first")
    )
    return duplicates.select(
        *_DOCUMENT_KEY, "start", (col("start") + col("length")).alias("end")
    )


def _segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each piece into segments of at most ``window`` consecutive windows with the same anchor."""
    for batch in slice_text_batches(batches):
        data, bounds = to_ragged_bytes(batch["text"])
        if len(data) < window:
            continue
        hashes, anchors = _compute_anchors(data, window, anchor_bytes)
        stops = np.maximum(bounds[1:] - window + 1, bounds[:-1])
        run_offsets = np.unique(
            np.concatenate([find_run_offsets(anchors), bounds, stops])
        )
        # In periodic text, a run can extend past its anchor's first occurrence and contain duplicate windows.
        # Splitting there creates an anchor collision, so these segments are checked by a suffix array.
        split_points = np.append(
            np.flatnonzero(hashes[: len(anchors)] == anchors) + 1, len(data)
        )
        run_offsets = np.union1d(
            run_offsets,
            split_points[np.searchsorted(split_points, run_offsets[:-1], "right")],
        )
        rows = np.searchsorted(bounds, run_offsets[:-1], "right") - 1
        segment_counts = np.where(
            run_offsets[:-1] < stops[rows], -(-np.diff(run_offsets) // window), 0
        )
        run_indices = offsets_to_row_indices(lengths_to_offsets(segment_counts))
        starts = run_offsets[run_indices] + window * ranges(
            np.zeros_like(segment_counts), segment_counts
        )
        lengths = np.minimum(run_offsets[run_indices + 1] - starts, window) + window - 1
        max_offsets = lengths - anchor_bytes
        block_hashes = (
            hashes[starts + np.minimum(pos, max_offsets)]
            for pos in range(0, 2 * window, anchor_bytes)
        )
        content_hashes = reduce(chain, block_hashes, lengths.astype(np.uint64))
        piece_keys = batch.select(_PIECE_KEY).take(rows[run_indices])
        doc_offsets = (
            starts - bounds[rows[run_indices]] + piece_keys["offset"].to_numpy()
        )
        columns = [doc_offsets.astype(np.int32), lengths.astype(np.int32)]
        columns += [anchors[starts].view(np.int64), content_hashes.view(np.int64)]
        yield pa.record_batch(
            [*piece_keys.columns, *columns],
            [*_PIECE_KEY, "start", "length", "anchor", "content"],
        )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _SEGMENTS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)


def _number_segments_by_anchor(segments: pa.RecordBatch) -> pa.RecordBatch:
    """Add ``turn``, a 1-based row number per anchor within the batch, or 0 if the anchor is unique in the batch."""
    anchors = segments["anchor"].to_numpy()
    order = np.argsort(anchors)
    row_numbers = np.empty(len(anchors), np.int32)
    group_sizes = np.diff(find_run_offsets(anchors[order]))
    row_numbers[order] = ranges(group_sizes > 1, group_sizes)
    return segments.append_column("turn", pa.array(row_numbers))


def _compute_anchors(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every substring of ``anchor_bytes`` bytes, and the minimum hash within each window."""
    hashes, anchors = (
        np.empty(len(data) - width + 1, np.uint64) for width in (anchor_bytes, window)
    )
    block_bytes = min(8, anchor_bytes)
    for start in range(0, len(anchors), _CACHE_BYTES):
        chunk = data[start : start + _CACHE_BYTES + window - 1]
        block_hashes = mix64(
            sliding_uint64(chunk)[: len(chunk) - block_bytes + 1]
            << np.uint64(64 - 8 * block_bytes)
        )
        chunk_hashes = _sliding_reduce(block_hashes, block_bytes, anchor_bytes, chain)
        hashes[start : start + len(chunk_hashes)] = chunk_hashes
        anchors[start : start + _CACHE_BYTES] = _sliding_reduce(
            chunk_hashes, 1, window - anchor_bytes + 1, np.minimum
        )
    return hashes, anchors


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _find_duplicate_windows(
    shard: pa.Table, window: int
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the shard in corpus order, its text offsets, and the starts of windows that duplicate an earlier one.

    Excerpts may overlap, so windows are identified by their position in the corpus rather than in the shard.
    """
    shard = shard.sort_by([(name, "ascending") for name in _PIECE_KEY])
    data, bounds = to_ragged_bytes(shard["text"])
    doc_indices = offsets_to_row_indices(
        np.union1d(
            *(find_run_offsets(shard[name].to_numpy()) for name in _DOCUMENT_KEY)
        )
    )
    positions = np.full(len(data), -1)
    n_windows = np.diff(bounds) - window + 1
    positions[ranges(bounds[:-1], n_windows)] = ranges(
        doc_indices << 32 | shard["offset"].to_numpy(), n_windows
    )
    suffixes = build_suffix_array(data, window)
    suffixes = suffixes[(positions >= 0)[suffixes]]
    run_offsets = np.append(
        np.flatnonzero(common_prefix_lengths(data, suffixes, window) < window),
        len(suffixes),
    )
    positions = positions[suffixes]
    return (
        shard,
        bounds,
        suffixes[
            positions
            > np.repeat(
                np.minimum.reduceat(positions, run_offsets[:-1]), np.diff(run_offsets)
            )
        ],
    )


def _verify_duplicate_classes(stretches: pa.Table, window: int) -> pa.Table:
    """Return the shard's classes for which every window of the last member duplicates an earlier window."""
    stretches, bounds, duplicate_starts = _find_duplicate_windows(stretches, window)
    candidate_lists = stretches["claims"].combine_chunks()
    candidates = pa.Table.from_struct_array(candidate_lists.flatten())
    shift = np.repeat(
        bounds[:-1] - stretches["offset"].to_numpy(),
        candidate_lists.value_lengths().fill_null(0).to_numpy(),
    )
    starts = candidates["start"].to_numpy() + shift
    n_windows = candidates["length"].to_numpy() - window + 1
    duplicate_starts.sort()
    is_duplicate = (
        duplicate_starts.searchsorted(starts + n_windows)
        - duplicate_starts.searchsorted(starts)
        == n_windows
    )
    return candidates.select([*_CLASS_KEY, "first"]).filter(is_duplicate)


def _find_shard_duplicate_spans(segments: pa.Table, window: int) -> pa.Table:
    """Return the merged spans of windows that duplicate an earlier window in the shard."""
    segments, bounds, duplicate_starts = _find_duplicate_windows(segments, window)
    # Offset by the row index so that spans from adjacent segments are not merged.
    shifted = duplicate_starts + np.searchsorted(bounds, duplicate_starts, "right") - 1
    starts, ends = merge_spans(shifted, shifted + window)
    row_starts = bounds + np.arange(len(bounds))
    rows = np.searchsorted(row_starts, starts, "right") - 1
    piece_keys = segments.select(_PIECE_KEY).take(rows)
    shift = piece_keys["offset"].to_numpy() - row_starts[rows]
    spans = [(endpoints + shift).astype(np.int32) for endpoints in (starts, ends)]
    return pa.table(
        [piece_keys["rank"], piece_keys["text_hash"], *spans],
        [*_DOCUMENT_KEY, "start", "end"],
    )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by ``spans`` from each text."""
    for batch in slice_text_batches(batches):
        data, bounds = to_ragged_bytes(batch["text"])
        row_starts = bounds + np.arange(len(bounds))
        shift = np.repeat(
            row_starts[:-1], batch["spans"].value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = merge_spans(
            *(
                endpoints.to_numpy() + shift
                for endpoints in batch["spans"].flatten().flatten()
            )
        )
        span_offsets = np.searchsorted(starts, row_starts)
        rows = offsets_to_row_indices(span_offsets)
        keep_mask = np.ones(len(data), bool)
        keep_mask[ranges(starts - rows, ends - starts)] = False
        removed = pa.StructArray.from_arrays(
            [starts - row_starts[rows], ends - row_starts[rows]], ["start", "end"]
        )
        deduplicated = to_binary_column(
            data[keep_mask], bounds - lengths_to_offsets(ends - starts)[span_offsets]
        )
        columns = [
            batch["doc_id"],
            np.diff(bounds),
            to_list_column(removed, span_offsets),
            deduplicated,
        ]
        yield pa.record_batch(columns, ["doc_id", "n_bytes", "removed", "kept"])
